"""The live system: venue responses to snapshots on a topic, and from there to both stores, until it is stopped.

Three queries run side by side, each with a checkpoint of its own.  One keeps
rejected responses and items with the reason.  One carries prices forward and
publishes every closed tick to the topic.  One reads the topic, detects
opportunities and writes them to the history and the recent set.

A micro-batch of snapshots becomes visible on the topic as a whole, and later
ones hold later ticks only.  Detection therefore never sees a snapshot behind
its watermark, even if a batch spans days, as after a long stop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import detect, feeds
from ..sources import fs, streams
from . import detection, snapshots
from .triggers import with_trigger

_REJECTED = "seq bigint, exchange string, pos int, symbol string, reason string"


def start_quarantine(responses: DataFrame, out_dir: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep every rejected response and item of a response stream under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = feeds.feed_entries(batch).where(F.col("reason").isNotNull())
        (rejected.select("seq", "exchange", "pos", "symbol", "reason", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    return with_trigger(responses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


@dataclass
class LiveDetection:
    """The three queries over one stream of responses, with all they write and their checkpoints under ``root``.

    ``start`` resumes what an earlier run with the same ``root`` has left, at whatever point it was stopped.
    """

    spark: SparkSession
    responses: DataFrame
    feed_symbols: DataFrame
    watch_pairs: DataFrame
    root: str
    interval_seconds: int = 60
    threshold: float = detect.DEFAULT_THRESHOLD
    trigger: str = "1 second"
    queries: list[StreamingQuery] = field(default_factory=list)

    @property
    def stores(self) -> detection.DetectionStores:
        return detection.DetectionStores(f"{self.root}/detection")

    def start(self) -> LiveDetection:
        out = f"{self.root}/snapshots"
        self.queries = [start_quarantine(self.responses, f"{self.root}/quarantine", f"{self.root}/quarantine-checkpoint", self.trigger)]
        self.queries.append(snapshots.start_snapshot_stream(
            self.spark, self.responses, self.feed_symbols, self.watch_pairs, out, f"{out}/checkpoint",
            self.interval_seconds, trigger=self.trigger))
        topic = streams.folder_topic_stream(self.spark, snapshots.topic_folder(out))
        self.queries.append(detection.start_detection(self.spark, topic, self.stores, self.threshold, self.trigger))
        return self

    def catch_up(self) -> None:
        """Wait until everything that has arrived so far is in the stores."""
        for query in self.queries:  # in the order in which data passes through them
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until a query stops or fails."""
        self.spark.streams.awaitAnyTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def history(self) -> DataFrame:
        return detection.history_view(self.spark, self.stores)

    def rejected(self) -> DataFrame:
        """Rejected responses and items, copies of a response once."""
        return feeds.rejected_quotes(fs.read_written(self.spark, f"{self.root}/quarantine", _REJECTED))
