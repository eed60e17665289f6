"""The recent set on plain Parquet: a write log split by the hour in which entries expire.

A rewrite of a key is a new log row with a later ``written_at``; the key's
value is its latest write (``operators.recent.live_entries``).  Writing the
same batch again replaces that batch's rows.  ``purge`` frees the storage of
entries that are expired or overwritten: hours in which all have expired go
without a rewrite, and hours in which all still hold stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import recent
from .parted_log import PartedLog

_STORED = T.StructType([*schemas.RECENT_LOG.fields, T.StructField("expiry_hour", T.StringType())])


class RecentStore:
    def __init__(self, spark: SparkSession, root: str, base_log: DataFrame | None = None):
        self.spark = spark
        self.base_log = base_log
        self.stored = PartedLog(spark, root, "expiry_hour", _STORED)

    def write_batch(self, opps: DataFrame, batch_id: int, written_at: Column,
                    ttl_seconds: int = recent.DEFAULT_TTL_SECONDS) -> None:
        self.write_entries(recent.recent_writes(opps, written_at, ttl_seconds), batch_id)

    def write_entries(self, entries: DataFrame, batch_id: int) -> None:
        """Append writes of any application: key, payload, write time and expiry."""
        hour = F.date_format("expires_at", "yyyy-MM-dd-HH")
        self.stored.append(entries.withColumn("expiry_hour", hour), batch_id)

    def log(self) -> DataFrame:
        own = self.stored.read().select(*schemas.RECENT_LOG.fieldNames())
        if self.base_log is None:
            return own
        return self.base_log.select(*schemas.RECENT_LOG.fieldNames()).unionByName(own)

    def purge(self, now: Column) -> DataFrame:
        """Remove entries that are expired at ``now`` or overwritten, and return those that remain.

        All earlier writes of a key go together with its last one, so that none
        of them shows up again, however long it was to live.
        """
        self.stored.fold(lambda log: recent.last_writes(log).where(F.col("expires_at") > now), across_parts=True)
        self.stored.remove_superseded()
        return self.log()
