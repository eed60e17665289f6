"""The detection stream: snapshot topic to history and recent set, one micro-batch at a time.

Event time is parsed from the message text before the one-minute watermark is
set (a watermark needs a timestamp column).  Best venues are a streaming
aggregation on the exact (event time, pair) in update mode, so a key whose
prices grow in a later message is emitted again.  Each micro-batch is fanned
out by ``foreachBatch``: history first, then the recent set, then the batch's
row counts.  All three writes replace a replayed batch's earlier files, so a
restart from the checkpoint that re-runs the last batch changes nothing, and a
failed write fails the query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import detect
from ..sources import fs
from ..sources.history_store import HistoryStore
from ..sources.recent_store import RecentStore
from .triggers import with_trigger

WATERMARK = "1 minute"


def best_venues_stream(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Streaming best venues per (event time, pair), over all messages seen so far."""
    decoded = detect.decode_messages(messages)
    timed = decoded.where(F.col("event_time").isNotNull() & F.col("trading_pair").isNotNull()) \
        .withWatermark("event_time", watermark)
    return detect.best_venues(detect.venue_prices_long(timed))


def opportunities_stream(messages: DataFrame, threshold: float = detect.DEFAULT_THRESHOLD,
                         watermark: str = WATERMARK) -> DataFrame:
    return detect.opportunities(best_venues_stream(messages, watermark), threshold)


@dataclass
class DetectionStores:
    """Where the detection stream keeps its history, recent set, batch counts and checkpoint."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def recent(self) -> str:
        return f"{self.root}/recent"

    @property
    def metrics(self) -> str:
        return f"{self.root}/batch_metrics"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def fan_out(spark: SparkSession, stores: DetectionStores, min_profit: float = detect.DEFAULT_THRESHOLD,
            ttl_seconds: int = 3600):
    """The ``foreachBatch`` callback writing one micro-batch to every store."""
    history = HistoryStore(spark, stores.history)
    recent = RecentStore(spark, stores.recent)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            observation = Observation(f"detection_batch_{batch_id}")
            observed = batch.observe(
                observation,
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("profit_pct") >= min_profit).alias("profitable_rows"),
            )
            history.write_batch(observed, batch_id, written_at=F.current_timestamp())
            recent.write_batch(batch.where(F.col("profit_pct") >= min_profit), batch_id,
                               F.current_timestamp(), ttl_seconds)
            counts = observation.get
            metrics = spark.createDataFrame(
                [(batch_id, int(counts["rows"]), int(counts["profitable_rows"]))],
                "batch_id bigint, rows bigint, profitable_rows bigint")
            (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(stores.metrics))
        finally:
            batch.unpersist()

    return process


def start_detection(spark: SparkSession, messages: DataFrame, stores: DetectionStores,
                    threshold: float = detect.DEFAULT_THRESHOLD, trigger: str = "available_now") -> StreamingQuery:
    """Start the detection stream from a topic stream into ``stores``.

    ``trigger`` is ``available_now`` (drain what is there, then stop), ``once``
    (one micro-batch) or a processing-time interval such as ``"10 seconds"``.
    """
    writer = (opportunities_stream(messages, threshold).writeStream
              .outputMode("update")
              .foreachBatch(fan_out(spark, stores, threshold))
              .option("checkpointLocation", stores.checkpoint))
    return with_trigger(writer, trigger).start()


def history_view(spark: SparkSession, stores: DetectionStores) -> DataFrame:
    """The final keyed history of a detection run, one row per (pair, millisecond)."""
    return HistoryStore(spark, stores.history).view().select(*schemas.OPPORTUNITY_COLUMNS)


def batch_metrics(spark: SparkSession, stores: DetectionStores) -> DataFrame:
    return fs.read_written(spark, stores.metrics, "batch_id bigint, rows bigint, profitable_rows bigint")
