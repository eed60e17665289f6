"""Topic jobs: decoding, detection and quality reports over the snapshot topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, detect, markets
from ..session import ensure_utc, fresh_folder, shared_root
from ..sources.history_store import HistoryStore
from ..sources.recent_store import RecentStore
from ..sources.snapshot_archive import SnapshotArchive
from ..sources.tables import read_table

THRESHOLD = detect.DEFAULT_THRESHOLD


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return detect.decode_messages(read_table(spark, tables_dir, "price_messages"))


def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded with the fixed snapshot schema and its event time parsed."""
    return _decoded(spark, tables_dir).select(
        "msg_offset", "timestamp", "event_time", "trading_pair", "prices", "max_diff", "max_diff_pct")


def venue_prices_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per venue price of every message with a parsed time and a pair."""
    return detect.venue_prices_long(_decoded(spark, tables_dir))


def best_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest venue and their profit per snapshot time and pair, no threshold."""
    return detect.best_venues(detect.venue_prices_long(_decoded(spark, tables_dir)))


def detect_opportunities(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """The flagship: spreads above ``threshold`` percent for every snapshot time and pair."""
    ensure_utc(spark)
    return detect.detect_opportunities(read_table(spark, tables_dir, "price_messages"), threshold)


def invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot contribute to detection, written to a quarantine table and read back."""
    bad = audit.invalid_messages(_decoded(spark, tables_dir))
    path = fresh_folder(spark, "topic-quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def split_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys built from more than one message: retried duplicates versus split price sets."""
    return audit.split_snapshots(_decoded(spark, tables_dir))


def snapshot_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's spread recomputed from its own usable prices."""
    return audit.snapshot_spread(_decoded(spark, tables_dir))


def spread_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose stated spread disagrees with the recomputed one."""
    return audit.spread_audit(_decoded(spark, tables_dir))


def write_recent_set(spark: SparkSession, tables_dir: str, min_profit: float = THRESHOLD,
                     store_dir: str | None = None) -> DataFrame:
    """Write detected opportunities into the recent set, each key expiring an hour after its write.

    A batch replay writes with ``written_at`` equal to the snapshot time.
    Returns the written log rows.
    """
    opps = detect_opportunities(spark, tables_dir).where(F.col("profit_pct") >= min_profit)
    store = RecentStore(spark, store_dir or fresh_folder(spark, "recent-set"))
    store.write_batch(opps, 0, F.col("timestamp"))
    return store.log()


def upsert_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the topic's opportunities into stored history as one new batch; return the keyed view.

    The batch gets the next batch id after the stored log, so each new row
    replaces every stored version of its key.  Writing it again replaces it.
    """
    ensure_utc(spark)
    store = HistoryStore(spark, store_dir or fresh_folder(spark, "history"),
                         base_log=read_table(spark, tables_dir, "arb_history"))
    batch_id = store.next_batch_id()
    store.write_batch(detect_opportunities(spark, tables_dir), batch_id)
    return store.view().drop("written_at")


def history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history against opportunities recomputed from the topic: missing, extra, different."""
    ensure_utc(spark)
    stored = HistoryStore(spark, fresh_folder(spark, "history"),
                          base_log=read_table(spark, tables_dir, "arb_history")).view()
    computed = detect.per_millisecond(detect_opportunities(spark, tables_dir))
    return audit.history_reconciliation(stored, computed)




def pair_spread_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and hour: priced snapshot messages and the min, mean and max recomputed spread."""
    return audit.spread_by_hour(_decoded(spark, tables_dir))


def venue_price_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and venue, how far its price usually sits from the other venues' prices."""
    return audit.venue_bias(_decoded(spark, tables_dir))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late messages arrive, and how many each allowed lateness of the detection stream would lose."""
    ensure_utc(spark)
    messages = read_table(spark, tables_dir, "price_messages")
    return audit.message_lateness(detect.decode_messages(messages, keep=["broker_ts"]))


def profit_after_delay(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = markets.DELAYS,
                       threshold: float = THRESHOLD) -> DataFrame:
    """How much of the opportunities' profit is left 10 seconds to an hour later."""
    shared_root(spark)
    # Detection and later prices both start from this table, so that messages are decoded once.
    ranges = markets.price_ranges(venue_prices_long(spark, tables_dir)).checkpoint()
    prices = ranges.select("event_time", "trading_pair", "exchange", F.explode(F.array("low", "high")).alias("price"))
    return markets.profit_after_delay(detect.opportunities(detect.best_venues(prices), threshold), ranges, delays, threshold)


def archive_snapshots(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Extend the archive by the topic's new messages; return its snapshots, one per time and pair.

    ``archive_dir`` names an archive to go on with; by default a new one is begun.
    """
    ensure_utc(spark)
    archive = SnapshotArchive(spark, archive_dir or fresh_folder(spark, "snapshot-archive"))
    archive.extend(read_table(spark, tables_dir, "price_messages"))
    return archive.snapshots().drop("day")
