"""The opportunity history on plain Parquet: an append log read through its keyed view.

Each write is one batch of a ``PartedLog`` split by ``event_date``, and writing
a batch again (a replayed micro-batch) replaces it.  Readers resolve versions
with ``operators.history.latest_versions``.  ``maintain`` replaces the log by
one row per key, in place, laid out by ranges of pair and time.  ``compact``
writes a view as a table of its own instead, as a new version folder that
readers switch to once its commit marker exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import detect, history
from . import fs
from .parted_log import PartedLog

_COMMITTED = "_SUCCESS"


class HistoryStore:
    """History log under ``root``, optionally on top of an existing log DataFrame."""

    def __init__(self, spark: SparkSession, root: str, base_log: DataFrame | None = None):
        self.spark = spark
        self.base_log = base_log
        self.stored = PartedLog(spark, root, "event_date", schemas.HISTORY_LOG)

    def write_batch(self, opps: DataFrame, batch_id: int, written_at: Column | None = None) -> None:
        """Append one batch of opportunities, replacing an earlier write of the same batch.

        Times are truncated to the millisecond, the history's key precision,
        the later original time winning within a millisecond.
        """
        rows = detect.per_millisecond(opps).select(
            *schemas.OPPORTUNITY_COLUMNS,
            F.to_date("timestamp").alias("event_date"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            (written_at if written_at is not None else F.col("timestamp")).alias("written_at"),
        )
        self.stored.append(rows, batch_id)

    def take_over(self, log: DataFrame) -> None:
        """Append a log kept elsewhere, with the batch ids and write times that its rows have."""
        self.stored.append(log.withColumn("event_date", F.to_date("timestamp")), -1)

    def maintain(self) -> DataFrame:
        """Leave one row per key in the store: the version that ``view`` gives.

        Dates without new batches are not read.  Within a date, files hold
        consecutive ranges of (pair, time) in order, so that the statistics of
        most files rule out any one pair.  Returns ``event_date``,
        ``rows_before``, ``rows_after`` and ``rows_removed`` for each stored date.
        """
        order = ["event_date", "trading_pair", "timestamp"]
        counts = self.stored.fold(lambda log: history.latest_versions(log).repartitionByRange(*order).sortWithinPartitions(*order))
        self.stored.remove_superseded()
        rows = [(dt.date.fromisoformat(part.split("=")[1]), before, after, before - after) for part, (before, after) in counts.items()]
        return self.spark.createDataFrame(rows, "event_date date, rows_before bigint, rows_after bigint, rows_removed bigint")

    def log(self, since: Column | None = None) -> DataFrame:
        """Every stored version (base log first, then this store's batches).

        With ``since``, only versions of keys strictly after it are read.  This
        store writes ``event_date`` as the date of the key's timestamp, so every
        version of a key sits in one date partition and whole partitions before
        the date of ``since`` are pruned; the timestamp filter (a key column) is
        applied to both parts and pushed to their scans.
        """
        parts = []
        if self.base_log is not None:
            base = self.base_log.select(*schemas.HISTORY_COLUMNS)
            parts.append(base if since is None else base.where(F.col("timestamp") > since))
        own = self.stored.read()
        if since is not None:
            own = own.where((F.col("event_date") >= F.to_date(since)) & (F.col("timestamp") > since))
        parts.append(own)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def view(self, since: Column | None = None) -> DataFrame:
        """The keyed table: one current version per (trading_pair, timestamp), optionally after ``since``."""
        return history.latest_versions(self.log(since))

    def next_batch_id(self) -> int:
        """One more than the greatest batch id stored so far (0 for an empty log)."""
        top = self.log().agg(F.max("batch_id")).first()[0]
        return 0 if top is None else int(top) + 1


def compact(spark: SparkSession, view: DataFrame, root: str) -> str:
    """Write ``view`` as a new compacted version under ``root``, partitioned by date.

    The version becomes visible to ``read_compacted`` only when Spark's commit
    marker exists, which is written after every data file is in place.
    """
    root = root.rstrip("/")
    versions = [d for d in fs.child_dirs(spark, root) if d.startswith("v=")]
    nxt = 1 + max((int(d[2:]) for d in versions), default=0)
    path = f"{root}/v={nxt:06d}"
    view.select(*schemas.HISTORY_COLUMNS).write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed compacted version under ``root``."""
    root = root.rstrip("/")
    done = [d for d in fs.child_dirs(spark, root)
            if d.startswith("v=") and fs.exists(spark, f"{root}/{d}/{_COMMITTED}")]
    return f"{root}/{max(done)}" if done else None


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schemas.HISTORY_LOG)
    return spark.read.schema(schemas.HISTORY_LOG).parquet(path).select(*schemas.HISTORY_COLUMNS)
