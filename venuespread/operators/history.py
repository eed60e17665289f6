"""The keyed history table and the reports read from it.

The history log is append-only: every write of a key (trading_pair, timestamp)
adds a version, and the current version has the greatest ``batch_id``, then the
latest ``written_at``, then the greatest ``profit_pct``.  Version resolution is
one aggregation on the key; because it combines map-side, replayed and
repeated rows collapse before the shuffle.  Filters on the key columns
(pair, time) are pushed below it by Catalyst; filters on other columns are
applied after it, so a superseded version can never reappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import display, times

_VALUE_COLUMNS = ["buy_exchange", "sell_exchange", "buy_price", "sell_price", "volume_limit", "event_date"]


def latest_versions(log: DataFrame) -> DataFrame:
    """One current version per (trading_pair, timestamp), all log columns kept."""
    version = F.struct("batch_id", "written_at", "profit_pct", *_VALUE_COLUMNS)
    return (
        log.groupBy("trading_pair", "timestamp")
        .agg(F.max(version).alias("v"))
        .select(*[
            (F.col(c) if c in ("trading_pair", "timestamp") else F.col(f"v.{c}")).alias(c)
            for c in schemas.HISTORY_COLUMNS
        ])
    )


def in_lookback(view: DataFrame, now: Column, hours: int) -> DataFrame:
    """Rows strictly after ``now - hours``; no upper bound, so future rows stay."""
    return scan_history(view, since=now - F.make_dt_interval(hours=F.lit(hours)))


def scan_history(view: DataFrame, trading_pair: str | None = None, since: Column | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Keyed history read by pair, by time (strictly after ``since``), or whole.

    Both predicates are on key columns, so they are pushed below version
    resolution to the scan.
    """
    out = view
    if trading_pair is not None:
        out = out.where(F.col("trading_pair") == F.lit(trading_pair))
    if since is not None:
        out = out.where(F.col("timestamp") > since)
    return out.select(*(columns or out.columns))


def side_totals(view: DataFrame) -> DataFrame:
    """Per exchange: how often and how profitably it was the buy and the sell side.

    Each row is unpivoted into its buy and its sell exchange and summed in one
    aggregation; averages are 0, not null, for a side never taken.
    """
    p = F.col("profit_pct")
    sides = view.select(F.explode(F.array(
        F.struct(F.col("buy_exchange").alias("exchange"), F.lit(1).alias("b"), F.lit(0).alias("s"),
                 p.alias("pb"), F.lit(0.0).alias("ps")),
        F.struct(F.col("sell_exchange").alias("exchange"), F.lit(0).alias("b"), F.lit(1).alias("s"),
                 F.lit(0.0).alias("pb"), p.alias("ps")),
    )).alias("x")).select("x.*")
    totals = sides.groupBy("exchange").agg(
        F.sum("b").cast("bigint").alias("buy_count"),
        F.sum("s").cast("bigint").alias("sell_count"),
        F.sum("pb").alias("total_profit_buy"),
        F.sum("ps").alias("total_profit_sell"),
    )
    return totals.select(
        "exchange", "buy_count", "sell_count", "total_profit_buy", "total_profit_sell",
        F.coalesce(F.try_divide("total_profit_buy", "buy_count"), F.lit(0.0)).alias("avg_profit_buy"),
        F.coalesce(F.try_divide("total_profit_sell", "sell_count"), F.lit(0.0)).alias("avg_profit_sell"),
    )


def route_performance(view: DataFrame) -> DataFrame:
    """Per (buy, sell) exchange route: count, total, mean and best profit."""
    return (
        view.groupBy("buy_exchange", "sell_exchange")
        .agg(
            F.count(F.lit(1)).alias("opportunities"),
            F.sum("profit_pct").alias("total_profit"),
            F.max("profit_pct").alias("max_profit"),
        )
        .select("buy_exchange", "sell_exchange", "opportunities", "total_profit",
                (F.col("total_profit") / F.col("opportunities")).alias("avg_profit"), "max_profit")
    )


def latest_per_pair(view: DataFrame) -> DataFrame:
    """Every pair's newest row by timestamp, whatever its age."""
    cols = [c for c in schemas.OPPORTUNITY_COLUMNS if c not in ("trading_pair", "timestamp")]
    return (
        view.groupBy("trading_pair")
        .agg(F.max(F.struct("timestamp", *cols)).alias("v"))
        .select(F.col("v.timestamp").alias("timestamp"), "trading_pair", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def latest_per_pair_from_log(log: DataFrame) -> DataFrame:
    """``latest_per_pair(latest_versions(log))`` in one aggregation.

    Versions of a key share its timestamp, so the greatest row by time, then by
    version, is the current version of the pair's newest key.
    """
    row = F.struct("timestamp", "batch_id", "written_at", "profit_pct", *_VALUE_COLUMNS)
    newest = log.groupBy("trading_pair").agg(F.max(row).alias("v")).select("trading_pair", "v.*")
    return latest_per_pair(newest.select(*schemas.HISTORY_COLUMNS))


def board_columns(df: DataFrame) -> list[Column]:
    """The monitor's seven display columns of an opportunity row."""
    return [
        F.col("trading_pair").alias("pair"),
        F.col("buy_exchange").alias("buy_at"),
        F.col("sell_exchange").alias("sell_at"),
        display.money_text(F.col("buy_price")).alias("buy_price"),
        display.money_text(F.col("sell_price")).alias("sell_price"),
        display.percent_text(F.col("profit_pct")).alias("profit"),
        times.clock_text(F.col("timestamp")).alias("time"),
    ]


def board_lines(view: DataFrame) -> DataFrame:
    """Every row in the monitor's display format, keyed by pair and timestamp."""
    return view.select("timestamp", *board_columns(view))
