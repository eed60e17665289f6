"""Report jobs over the stored history and the recent set.

These answer the questions the service endpoints and the monitor ask: current
opportunities, one pair's history, venue performance and the monitor board.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import as_time
from ..functions import display
from ..operators import history, recent
from ..session import ensure_utc, fresh_folder
from ..sources import history_store, recent_store
from ..sources.tables import read_table

Now = str | _dt.datetime | None


def history_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history log resolved to one current version per (trading_pair, timestamp)."""
    ensure_utc(spark)
    return history.latest_versions(read_table(spark, tables_dir, "arb_history"))


def history_latest_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history log read as its keyed table, all columns of each current version."""
    return history_view(spark, tables_dir)


def compact_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the history log as one row per key, partitioned by date, and read it back.

    The new version is written beside older ones and becomes current only once
    committed, so readers never see a partial table.
    """
    root = root or fresh_folder(spark, "history-compacted")
    history_store.compact(spark, history_view(spark, tables_dir), root)
    return history_store.read_compacted(spark, root)


def maintain_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Housekeeping of a history store that starts as the stored log: one row per key stays in it.

    Returns, for each date, the stored rows before and after, and how many were removed.
    """
    ensure_utc(spark)
    store = history_store.HistoryStore(spark, root or fresh_folder(spark, "history"))
    store.take_over(read_table(spark, tables_dir, "arb_history"))
    return store.maintain()


def purge_recent_set(spark: SparkSession, tables_dir: str, now: Now = None, root: str | None = None) -> DataFrame:
    """Free the storage of expired and overwritten entries in a recent set that starts as the captured write log.

    Returns the entries that remain, of every application that shares the set.
    """
    ensure_utc(spark)
    store = recent_store.RecentStore(spark, root or fresh_folder(spark, "recent-set"))
    store.write_entries(read_table(spark, tables_dir, "recent_cache"), 0)
    return store.purge(as_time(now))


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trading pair ever stored in history."""
    return read_table(spark, tables_dir, "arb_history").select("trading_pair").distinct()


def latest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored pair's newest opportunity, whatever its age."""
    ensure_utc(spark)
    return history.latest_per_pair_from_log(read_table(spark, tables_dir, "arb_history"))


def exchange_side_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy- and sell-side counts and profit totals per exchange over the whole history."""
    return history.side_totals(history_view(spark, tables_dir))


def exchange_performance(spark: SparkSession, tables_dir: str, now: Now = None, hours: int = 24) -> DataFrame:
    """Per exchange, buy- and sell-side statistics of the opportunities in the lookback window."""
    return history.side_totals(history.in_lookback(history_view(spark, tables_dir), as_time(now), hours))


def route_performance(spark: SparkSession, tables_dir: str, now: Now = None, hours: int = 24) -> DataFrame:
    """Per (buy, sell) route: count, total, mean and best profit in the lookback window."""
    return history.route_performance(history.in_lookback(history_view(spark, tables_dir), as_time(now), hours))


def opportunity_history(spark: SparkSession, tables_dir: str, trading_pair: str = "BTC/USDT",
                        now: Now = None, hours: int = 1, min_profit: float = 0.0) -> DataFrame:
    """One pair's stored opportunities after ``now - hours``, at or above ``min_profit``, newest first."""
    view = history.scan_history(history_view(spark, tables_dir), trading_pair=trading_pair)
    return (
        history.in_lookback(view, as_time(now), hours)
        .where(F.col("profit_pct") >= min_profit)
        .select(*history.schemas.OPPORTUNITY_COLUMNS)
        .orderBy(F.col("timestamp").desc())
    )


def history_board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored opportunity in the monitor's display format."""
    return history.board_lines(history_view(spark, tables_dir))


def _live(spark: SparkSession, tables_dir: str, now: Now) -> DataFrame:
    ensure_utc(spark)
    return recent.live_entries(read_table(spark, tables_dir, "recent_cache"), as_time(now))


def scan_recent(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The live recent set at ``now``: latest write of each unexpired opportunity key, decoded."""
    return _live(spark, tables_dir, now)


def current_opportunities(spark: SparkSession, tables_dir: str, now: Now = None, min_profit: float = 0.5,
                          trading_pair: str | None = None) -> DataFrame:
    """Every live opportunity for a pair pattern at or above ``min_profit``, in descending key order."""
    live = recent.matching_pair(_live(spark, tables_dir, now), trading_pair)
    return (
        live.where(F.col("profit_pct") >= min_profit)
        .select("cache_key", *history.schemas.OPPORTUNITY_COLUMNS)
        .orderBy(F.col("cache_key").desc())
    )


def latest_recent_per_pair(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Every pair's newest live recent-set entry by key order."""
    return recent.latest_per_key_pair(_live(spark, tables_dir, now))


def latest_with_fallback(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Every stored pair's newest live recent entry, else its newest history row."""
    recent_latest = recent.latest_per_key_pair(_live(spark, tables_dir, now), any_match=True)
    history_latest = history.latest_per_pair_from_log(read_table(spark, tables_dir, "arb_history"))
    return recent.latest_with_fallback(recent_latest, history_latest)


def monitor_board(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The monitor board: each stored pair's latest opportunity as display text."""
    latest = latest_with_fallback(spark, tables_dir, now)
    return latest.select(*history.board_columns(latest))


def board_summary(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """How many pairs the board shows and the mean of their displayed (rounded) profits."""
    board = monitor_board(spark, tables_dir, now)
    return (
        board.agg(F.count(F.lit(1)).alias("total_opportunities"),
                  F.avg(display.percent_value(F.col("profit"))).alias("average_profit_pct"))
        .where(F.col("total_opportunities") > 0)
        .withColumn("average_profit", display.percent_text(F.col("average_profit_pct")))
    )


def api_result_counts(spark: SparkSession, tables_dir: str, now: Now = None,
                      trading_pair: str = "BTC/USDT") -> DataFrame:
    """The count fields of the three query endpoints, with their echoed parameters."""
    def counted(df: DataFrame, endpoint: str, pair: str | None, hours: int | None) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(endpoint).alias("endpoint"), F.lit(pair).cast("string").alias("trading_pair"),
            F.lit(hours).cast("bigint").alias("period_hours"), "count")

    current = counted(current_opportunities(spark, tables_dir, now, 0.5, None), "current", None, None)
    pair_history = counted(opportunity_history(spark, tables_dir, trading_pair, now, 1, 0.0),
                           "history", trading_pair, 1)
    performance = counted(exchange_performance(spark, tables_dir, now, 24), "performance", None, 24)
    return current.unionByName(pair_history).unionByName(performance)


