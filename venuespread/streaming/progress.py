"""A log of what streams did in each micro-batch: their watermark, rows that came too late, and the size of their state."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..sources import fs

PROGRESS = ("query_id string, batch_id bigint, started_at timestamp, watermark timestamp, input_rows bigint, "
            "late_rows bigint, state_rows bigint, state_bytes bigint")


def _time(text: str | None) -> dt.datetime | None:
    """A progress time; a watermark at the epoch means that there is none yet."""
    time = dt.datetime.fromisoformat(text) if text else None
    return time if time and time.timestamp() > 0 else None


class ProgressLog(StreamingQueryListener):
    """Adds a row to a table after each micro-batch of every stream of a session.

    Register it with ``spark.streams.addListener``.  ``late_rows`` are the rows that
    a stateful step dropped as older than the watermark of the batch before, counted
    after rows of one key and input partition are combined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        steps = p.stateOperators
        row = (str(p.id), p.batchId, _time(p.timestamp), _time(p.eventTime.get("watermark")), p.numInputRows,
               sum(s.numRowsDroppedByWatermark for s in steps), sum(s.numRowsTotal for s in steps), sum(s.memoryUsedBytes for s in steps))
        self.spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("append").parquet(self.folder)

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def wait(self, query: StreamingQuery, seconds: float = 60) -> bool:
        """Wait until all batches of a stopped query are in the log, as news of them comes a little later."""
        with self.news:
            return self.news.wait_for(lambda: str(query.runId) in self.ended, seconds)


def logged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query and micro-batch: that of its last run, if a restart repeated it."""
    log = fs.read_written(spark, folder, PROGRESS)
    rest = [c for c in log.columns if c not in ("query_id", "batch_id")]
    return (log.groupBy("query_id", "batch_id").agg(F.max_by(F.struct(*rest), F.col("started_at")).alias("v"))
            .select("query_id", "batch_id", "v.*"))
