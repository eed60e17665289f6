"""An archive of the snapshot topic that outlives its messages and grows run by run.

Each run adds one folder of price entries, named for the last offset that it took
in, so that the archive itself tells where the next run begins.  Reading merges the
entries: messages that come late, or carry the rest of a split snapshot, join what
earlier runs archived for the same time and pair.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import is_finite
from ..operators import audit, detect
from . import fs

ENTRIES = "day date, timestamp timestamp, trading_pair string, exchange string, price double, place struct<msg_offset bigint, pos int>, upto bigint"


def _last_prices(entries: DataFrame) -> DataFrame:
    """One price per time, pair and exchange: that of the greatest offset, then the later one in the message."""
    return (entries.groupBy("day", "timestamp", "trading_pair", "exchange")
            .agg(F.max_by("price", "place").alias("price"), F.max("place").alias("place")))


class SnapshotArchive:
    """Snapshots kept under ``root``; one run at a time may extend them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def last_offset(self) -> int | None:
        """The last offset that the archive has taken in."""
        return max((int(name.removeprefix("upto=")) for name in fs.child_dirs(self.spark, f"{self.root}/entries")), default=None)

    def extend(self, messages: DataFrame) -> bool:
        """Take in the messages behind the last offset; false if there are none.

        Unusable ones go to a quarantine table with a reason.  The entries are written
        aside and moved in with one rename: a run that fails before it changes nothing,
        and the next one starts from the same offset.
        """
        last = self.last_offset()
        new = messages if last is None else messages.where(F.col("msg_offset") > last)
        upto = new.agg(F.max("msg_offset")).first()[0]
        if upto is None:
            return False
        # The narrow decoded rows serve both tables, so that messages are decoded once.
        decoded = detect.decode_messages(new.where(F.col("msg_offset") <= upto)).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            audit.invalid_messages(decoded).write.mode("overwrite").parquet(f"{self.root}/quarantine/upto={upto}")
            entries = (
                decoded.where("event_time is not null and trading_pair is not null")
                .select("msg_offset", "event_time", "trading_pair", F.posexplode("prices").alias("pos", "exchange", "price"))
                .where(is_finite(F.col("price")))
                .select(F.to_date("event_time").alias("day"), F.col("event_time").alias("timestamp"), "trading_pair", "exchange", "price",
                        F.struct("msg_offset", "pos").alias("place"))
            )
            aside = f"{self.root}/incoming/{uuid.uuid4().hex}"
            _last_prices(entries).repartition("day", "trading_pair").write.partitionBy("day").parquet(aside)
        finally:
            decoded.unpersist()
        if not fs.rename(self.spark, aside, f"{self.root}/entries/upto={upto}"):
            raise OSError(f"can't add the messages up to {upto}")
        return True

    def snapshots(self) -> DataFrame:
        """One row per time and pair, with the merged prices and the spread between them.

        ``max_diff`` is null with fewer than two exchanges, and ``max_diff_pct`` also if
        the lowest price is 0.  A filter on ``day`` reads only the days it needs.
        """
        if self.last_offset() is None:
            entries = self.spark.createDataFrame([], ENTRIES)
        else:
            entries = self.spark.read.schema(ENTRIES).parquet(f"{self.root}/entries")
        merged = (_last_prices(entries).groupBy("day", "timestamp", "trading_pair")
                  .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("exchange", "price")))).alias("prices")))
        low, high = (f(F.map_values("prices")) for f in (F.array_min, F.array_max))
        gap = F.when(F.size("prices") > 1, high - low)
        return merged.select("day", "timestamp", "trading_pair", "prices", gap.alias("max_diff"), (F.try_divide(gap, low) * 100).alias("max_diff_pct"))

    def quarantine(self) -> DataFrame:
        """Messages that could not be archived, each with the first reason that applies."""
        return fs.read_written(self.spark, f"{self.root}/quarantine", "msg_offset bigint, reason string, upto bigint").drop("upto")
