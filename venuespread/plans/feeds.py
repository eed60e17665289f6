"""Feed jobs: captured venue responses to prices, quotes, snapshots and opportunities."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds, markets, snapshots
from ..session import ensure_utc, fresh_folder, shared_root
from ..sources.tables import read_table

TICK_SECONDS = snapshots.DEFAULT_INTERVAL_SECONDS


def _entries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    responses = read_table(spark, tables_dir, "feed_responses")
    return responses, feeds.feed_entries(responses)


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean quotes for tracked pairs, computed from the captured responses (not written)."""
    _, entries = _entries(spark, tables_dir)
    return feeds.normalise_quotes(entries, read_table(spark, tables_dir, "feed_symbols"),
                                  read_table(spark, tables_dir, "watch_pairs"))


def _tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of tracked pairs: for last prices, which need no quote per response in between."""
    return feeds.subscribed_entries(feeds.valid_entries(_entries(spark, tables_dir)[1]),
                                    read_table(spark, tables_dir, "feed_symbols"),
                                    read_table(spark, tables_dir, "watch_pairs"))


def parse_ticker_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Array-feed responses to (seq, ts, symbol, price); no symbol filter or pair mapping."""
    return feeds.parse_ticker_array(_entries(spark, tables_dir)[1])


def parse_spot_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot-feed responses to one price per request, under the requested symbol."""
    return feeds.parse_spot_object(_entries(spark, tables_dir)[1])


def parse_ticker_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-feed responses to the last-trade price of every ``result`` entry."""
    return feeds.parse_ticker_map(_entries(spark, tables_dir)[1])


def rejected_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response or item that yields no quote, written to a quarantine table and read back."""
    rejected = feeds.rejected_quotes(_entries(spark, tables_dir)[1])
    path = fresh_folder(spark, "feed-quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def missing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured array-feed symbols that a well-formed response priced nowhere validly."""
    responses, entries = _entries(spark, tables_dir)
    return feeds.missing_symbols(responses, entries, read_table(spark, tables_dir, "feed_symbols"))


def unsubscribed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid array-feed symbols that no configuration row subscribes to, with when they were seen."""
    entries = _entries(spark, tables_dir)[1]
    return feeds.unsubscribed_symbols(feeds.parse_ticker_array(entries),
                                      read_table(spark, tables_dir, "feed_symbols"))


def canonical_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every venue symbol seen with a valid price, mapped to its pair and marked tracked or not."""
    return feeds.canonical_pairs(_entries(spark, tables_dir)[1], read_table(spark, tables_dir, "watch_pairs"))


def feed_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and hour: responses, unusable responses, valid entries and rejected items."""
    responses, entries = _entries(spark, tables_dir)
    return feeds.feed_health_hourly(responses, entries)


def ingest_feed_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest: parse all three feeds, quarantine bad rows, write the quotes table.

    Writes ``quarantine`` and ``quotes`` under ``out_dir`` (a fresh shared
    folder by default) and returns the quotes table as written.
    """
    responses, entries = _entries(spark, tables_dir)
    out = (out_dir or fresh_folder(spark, "ingest")).rstrip("/")
    # Two sinks read the parsed entries: keep the narrow entry rows (not the raw
    # bodies) for the second write; lost blocks are recomputed from the scan.
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feeds.rejected_quotes(entries).write.mode("overwrite").parquet(f"{out}/quarantine")
        clean = feeds.normalise_quotes(entries, read_table(spark, tables_dir, "feed_symbols"),
                                       read_table(spark, tables_dir, "watch_pairs"))
        clean.write.mode("overwrite").parquet(f"{out}/quotes")
    finally:
        entries.unpersist()
    return spark.read.parquet(f"{out}/quotes")


def last_price_per_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known price of every tracked pair at every venue."""
    return snapshots.last_price_per_venue(_tracked(spark, tables_dir))


def last_price_per_tick(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """The last price per venue, pair and tick: the input of carry-forward."""
    return snapshots.last_price_per_tick(_tracked(spark, tables_dir), tick_seconds).select(
        "exchange", "trading_pair", "tick", "price")


def prices_as_of(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Each venue's last known price of each pair at every tick, however old."""
    per_tick = snapshots.last_price_per_tick(_tracked(spark, tables_dir), tick_seconds)
    return snapshots.prices_as_of(per_tick, tick_seconds)


def assemble_snapshots(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """One exchange-to-price map per tick and pair, before the two-venue quorum."""
    return snapshots.assemble_snapshots(prices_as_of(spark, tables_dir, tick_seconds))


def _snapshots(spark: SparkSession, tables_dir: str, tick_seconds: int) -> DataFrame:
    return snapshots.with_spread(assemble_snapshots(spark, tables_dir, tick_seconds))


def build_snapshots(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS,
                    topic_dir: str | None = None) -> DataFrame:
    """Per-tick snapshots of pairs quoted by two venues, with spreads, published as messages.

    The snapshots are written once as a table, published from it as one JSON
    message per snapshot into ``topic_dir`` (a fresh shared folder by default),
    and returned as written.
    """
    out = fresh_folder(spark, "snapshots")
    _snapshots(spark, tables_dir, tick_seconds).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    snapshots.snapshot_messages(table).write.mode("append").text(topic_dir or f"{out}/topic")
    return table


def publish_snapshots(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS,
                      topic_dir: str | None = None) -> DataFrame:
    """Snapshots encoded as unkeyed JSON messages, written to a folder and read back as ``value``."""
    path = topic_dir or fresh_folder(spark, "snapshot-topic")
    snapshots.snapshot_messages(_snapshots(spark, tables_dir, tick_seconds)).write.mode("append").text(path)
    return spark.read.text(path)


def stale_venue_prices(spark: SparkSession, tables_dir: str, max_age_seconds: int = 600,
                       tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Carried prices whose latest quote is older than ``max_age_seconds`` at the last tick."""
    return snapshots.stale_venue_prices(_tracked(spark, tables_dir), max_age_seconds, tick_seconds)


def responses_to_opportunities(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS,
                               threshold: float = 0.01) -> DataFrame:
    """End to end: captured responses, through tick snapshots, to opportunities above ``threshold``."""
    return snapshots.snapshot_opportunities(_snapshots(spark, tables_dir, tick_seconds), threshold)


def venue_quote_gaps(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per venue and pair: quoted ticks and the longest stretch carried forward without a fresh quote."""
    return snapshots.quote_gaps(snapshots.last_price_per_tick(_tracked(spark, tables_dir), tick_seconds), tick_seconds)


def opportunity_episodes(spark: SparkSession, tables_dir: str, tick_seconds: int = TICK_SECONDS,
                         threshold: float = 0.01) -> DataFrame:
    """How long each price gap between two venues stays open, how large it gets and whether fresh prices back it."""
    shared_root(spark)
    per_tick = snapshots.last_price_per_tick(_tracked(spark, tables_dir), tick_seconds).checkpoint()
    built = snapshots.with_spread(snapshots.assemble_snapshots(snapshots.prices_as_of(per_tick, tick_seconds)))
    return snapshots.opportunity_episodes(snapshots.snapshot_opportunities(built, threshold), per_tick, tick_seconds)


def venue_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, high, low and close price of every tracked pair at every venue."""
    return snapshots.price_bars(quotes(spark, tables_dir))


def venue_lead_lag(spark: SparkSession, tables_dir: str, max_lag_minutes: int = 10) -> DataFrame:
    """Which exchange moves first: how closely one's price changes follow another's some minutes later."""
    return markets.lead_lag(prices_as_of(spark, tables_dir), max_lag_minutes).withColumnRenamed("lag", "lag_minutes")


def price_spikes(spark: SparkSession, tables_dir: str, percent: float = 1.0, tick_seconds: int = TICK_SECONDS,
                 threshold: float = 0.01) -> DataFrame:
    """Prices that jump and jump straight back, and how many opportunities rest on each."""
    shared_root(spark)
    clean = quotes(spark, tables_dir).checkpoint()
    # Each price carries the response it came from through the fill.
    per_tick = snapshots.last_price_per_tick(clean.withColumn("price", F.struct("price", "seq")), tick_seconds)
    held = snapshots.prices_as_of(per_tick, tick_seconds).select("tick", "trading_pair", "exchange", "price.price", "price.seq")
    built = snapshots.with_spread(snapshots.assemble_snapshots(held))
    return markets.with_opportunities(markets.price_spikes(clean, percent), held, snapshots.snapshot_opportunities(built, threshold))
