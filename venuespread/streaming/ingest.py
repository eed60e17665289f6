"""Continuous quote ingest from captured venue responses.

Responses are de-duplicated on ``seq`` in streaming state (a copy arriving in
a later micro-batch adds nothing, and no watermark is used, so no response is
ever dropped for arriving late).  Each micro-batch is then parsed with the
batch rules and fanned out: rejected items to the quarantine, clean quotes
appended to the quotes table; both replace a replayed batch's earlier files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import feeds
from ..sources import fs
from .triggers import with_trigger


def start_quote_ingest(spark: SparkSession, responses: DataFrame, feed_symbols: DataFrame,
                       watch_pairs: DataFrame, out_dir: str, checkpoint: str,
                       trigger: str = "available_now") -> StreamingQuery:
    lookups = feeds.feed_lookups(feed_symbols, watch_pairs)
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch: persist the parsed entries so the
        # de-duplication state and the parsing run once per micro-batch.
        entries = feeds.feed_entries(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            (feeds.rejected_quotes(entries).select("*", tag)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/quarantine"))
            (feeds.normalise_quotes(entries, lookups=lookups).select("*", tag)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/quotes"))
        finally:
            entries.unpersist()

    writer = (responses.dropDuplicates(["seq"]).writeStream
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def quotes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return fs.read_written(spark, f"{out_dir.rstrip('/')}/quotes",
                           "seq bigint, ts timestamp, exchange string, trading_pair string, price double")
