"""Best venues as a standalone update-mode stream.

Each micro-batch emits the (event time, pair) keys it touched, aggregated over
every message seen so far; the sink appends them per batch, and the current
answer for a key is its row from the latest batch that emitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import fs
from .detection import WATERMARK, best_venues_stream
from .triggers import with_trigger

EMITTED = ("timestamp timestamp, trading_pair string, buy_exchange string, sell_exchange string, "
           "buy_price double, sell_price double, profit_pct double, batch_id bigint")


def start_best_venues(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str,
                      watermark: str = WATERMARK, trigger: str = "available_now") -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))

    writer = (best_venues_stream(messages, watermark).writeStream
              .outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def latest_emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last emitted row of every key."""
    emitted = fs.read_written(spark, out_dir, EMITTED)
    cols = [c for c in emitted.columns if c not in ("timestamp", "trading_pair", "batch_id")]
    return (emitted.groupBy("timestamp", "trading_pair")
            .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
            .select("timestamp", "trading_pair", *[F.col(f"v.{c}").alias(c) for c in cols]))
