"""Quotes to per-tick price snapshots.

Each (exchange, pair) keeps its last price at every later tick, however old,
so a venue that goes quiet keeps contributing its last price.  Ticks form a
fixed event-time grid: a quote in ``[t - interval, t)`` first counts at ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codecs, times
from ..session import shared_root

DEFAULT_INTERVAL_SECONDS = 60
TICKS_PER_PART = 1440  # ticks of a series that one task fills: a day of one-minute ticks


def _recency(quotes: DataFrame) -> Column:
    """What orders quotes: time, response and, for entries not yet reduced to quotes, position in the body."""
    return F.struct(*[c for c in ("ts", "seq", "pos") if c in quotes.columns])


def last_price_per_tick(quotes: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """The last quote per (exchange, pair, tick), latest by ts then seq.

    Takes quotes or the tracked entries they are made of.  ``max_by`` combines
    map-side, so a hot pair is reduced before the shuffle.
    """
    return (
        quotes.withColumn("tick", times.tick_of(F.col("ts"), interval_seconds))
        .groupBy("exchange", "trading_pair", "tick")
        .agg(F.max_by(F.col("price"), _recency(quotes)).alias("price"))
    )


def last_price_per_venue(quotes: DataFrame) -> DataFrame:
    """The latest price of every (exchange, pair) and when it was quoted."""
    return (
        quotes.groupBy("exchange", "trading_pair")
        .agg(F.max_by(F.struct("price", "ts"), _recency(quotes)).alias("q"))
        .select("exchange", "trading_pair", F.col("q.price").alias("price"), F.col("q.ts").alias("quoted_at"))
    )


def prices_as_of(per_tick: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """As-of fill: every series' last known price at every tick up to the last tick.

    Series are cut into parts of ``TICKS_PER_PART`` ticks, so that a long one
    spreads over as many tasks as it has parts.  A small table, with a row for
    each series and part, carries the last price of a part to the start of those
    that follow.  Within a part each price stretches to the tick before the next
    one, and is expanded with ``sequence``.  ``price`` may be of any type.
    """
    shared_root(per_tick.sparkSession)
    # The per-tick table (series x ticks, far smaller than the quotes) is cut from
    # its lineage once, so the fill and the last-tick subquery do not each re-run
    # the feed parsing.  The checkpoint lives in the shared checkpoint folder.
    per_tick = per_tick.select("exchange", "trading_pair", "tick", "price").checkpoint()
    part_seconds = TICKS_PER_PART * interval_seconds
    step, part_step = (F.expr(f"make_dt_interval(0, 0, 0, {n})") for n in (interval_seconds, part_seconds))
    last_tick = per_tick.agg(F.max("tick")).scalar()
    quoted = per_tick.withColumn("part", times.floor_time(F.col("tick"), part_seconds))
    by_part = Window.partitionBy("exchange", "trading_pair").orderBy("part")
    carried = (
        quoted.groupBy("exchange", "trading_pair", "part").agg(F.max_by("price", "tick").alias("price"))
        .withColumn("until", F.coalesce(F.lead("part").over(by_part), times.floor_time(last_tick, part_seconds)))
        .where(F.col("until") > F.col("part"))
        .select("exchange", "trading_pair", "price", F.explode(F.sequence(F.col("part") + part_step, "until", part_step)).alias("part"))
    )
    prices = quoted.withColumn("fresh", F.lit(True)).unionByName(
        carried.withColumn("tick", F.col("part")).withColumn("fresh", F.lit(False)))
    w = Window.partitionBy("exchange", "trading_pair", "part").orderBy("tick", "fresh")
    end = F.least(F.col("part") + part_step, last_tick + step)
    # A carried price has no tick of its own if the part's first tick was quoted.
    spans = prices.withColumn("until", F.coalesce(F.lead("tick").over(w), end) - step).where(F.col("until") >= F.col("tick"))
    return spans.select(
        F.explode(F.sequence("tick", "until", step)).alias("tick"),
        "trading_pair", "exchange", "price",
    )


def assemble_snapshots(filled: DataFrame) -> DataFrame:
    """One exchange-to-price map per (tick, pair), each exchange once, in name order."""
    return (
        filled.groupBy("tick", "trading_pair")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("exchange", "price")))).alias("prices"))
        .select(F.col("tick").alias("timestamp"), "trading_pair", "prices")
    )


def with_spread(snapshots: DataFrame, min_venues: int = 2) -> DataFrame:
    """Keep snapshots quoted by at least ``min_venues`` venues and add their spread.

    ``max_diff = max - min`` and ``max_diff_pct = max_diff / min * 100``; a
    snapshot whose lowest price is zero has no spread and is dropped.
    """
    values = F.map_values("prices")
    lo, hi = F.array_min(values), F.array_max(values)
    return (
        snapshots.where(F.size("prices") >= min_venues)
        .where(lo != 0)
        .select(
            "timestamp", "trading_pair", "prices",
            (hi - lo).alias("max_diff"),
            (F.try_divide(hi - lo, lo) * 100).alias("max_diff_pct"),
        )
    )


def best_in_map(prices: Column) -> tuple[Column, Column]:
    """(buy, sell) entries of one price map: lowest and highest price, ties to the greatest name."""
    entries = F.map_entries(prices)
    buy = F.array_max(F.transform(entries, lambda e: F.struct(
        (-e.getField("value")).alias("k"), e.getField("key").alias("exchange"), e.getField("value").alias("price"))))
    sell = F.array_max(F.transform(entries, lambda e: F.struct(
        e.getField("value").alias("k"), e.getField("key").alias("exchange"), e.getField("value").alias("price"))))
    return buy, sell


def snapshot_opportunities(snapshots: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Opportunities of built snapshots, computed within each row (no shuffle)."""
    buy, sell = best_in_map(F.col("prices"))
    out = snapshots.select("timestamp", "trading_pair", buy.alias("b"), sell.alias("s")).select(
        "timestamp", "trading_pair",
        F.col("b.exchange").alias("buy_exchange"), F.col("s.exchange").alias("sell_exchange"),
        F.col("b.price").alias("buy_price"), F.col("s.price").alias("sell_price"),
    )
    profit = F.try_divide(F.col("sell_price") - F.col("buy_price"), F.col("buy_price")) * 100
    return (
        out.withColumn("profit_pct", profit)
        .where(F.col("profit_pct") > threshold)
        .withColumn("volume_limit", F.lit(0.0))
    )


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Snapshots as unkeyed JSON message values, one per snapshot."""
    return snapshots.select(
        codecs.snapshot_json(F.col("timestamp"), F.col("trading_pair"), F.col("prices"),
                             F.col("max_diff"), F.col("max_diff_pct")).alias("value")
    )


def stale_venue_prices(quotes: DataFrame, max_age_seconds: int = 600,
                       interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Series whose latest quote is older than ``max_age_seconds`` at the last tick."""
    shared_root(quotes.sparkSession)
    # One row per series: its latest quote time and its last tick, checkpointed so
    # the global last tick is read from this small table, not from the quotes again.
    latest = (
        quotes.groupBy("exchange", "trading_pair")
        .agg(F.max("ts").alias("quoted_at"),
             F.max(times.tick_of(F.col("ts"), interval_seconds)).alias("last_series_tick"))
        .checkpoint()
    )
    last_tick = latest.agg(F.max("last_series_tick")).scalar()
    age_us = F.unix_micros(last_tick) - F.unix_micros(F.col("quoted_at"))
    return (
        latest.where(age_us > max_age_seconds * times.MICROS_PER_SECOND)
        .select("exchange", "trading_pair", "quoted_at",
                times.seconds_between(last_tick, F.col("quoted_at")).alias("age_seconds"))
    )


def quote_gaps(per_tick: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per series: ticks with a fresh quote and the longest stretch of ticks carried without one.

    Works on the per-tick table, so the window per series holds one row per
    quoted tick (bounded by the time span), not one per quote.  A gap is the
    time from one quoted tick to the next minus one interval; ``longest_gap_start``
    is the first carried tick of the longest gap (the earliest on a tie), null
    when the series was quoted at every tick.  After a series' last quote its
    gap goes on to the last tick of any series.
    """
    shared_root(per_tick.sparkSession)
    per_tick = per_tick.checkpoint()
    last_tick = per_tick.agg(F.max("tick")).scalar()
    w = Window.partitionBy("exchange", "trading_pair").orderBy("tick")
    step = interval_seconds * times.MICROS_PER_SECOND
    gaps = per_tick.select(
        "exchange", "trading_pair", "tick",
        ((F.coalesce(F.unix_micros(F.lead("tick").over(w)), F.unix_micros(last_tick) + F.lit(step)) - F.unix_micros("tick") - F.lit(step)) / F.lit(times.MICROS_PER_SECOND))
        .cast("bigint").alias("gap_seconds"),
    )
    longest = F.max(F.struct(F.col("gap_seconds"), (-F.unix_micros("tick")).alias("neg_tick_us")))
    return (
        gaps.groupBy("exchange", "trading_pair")
        .agg(F.count(F.lit(1)).alias("quoted_ticks"), longest.alias("g"))
        .select(
            "exchange", "trading_pair", "quoted_ticks",
            F.coalesce(F.col("g.gap_seconds"), F.lit(0)).cast("bigint").alias("longest_gap_seconds"),
            F.when(F.col("g.gap_seconds") > 0,
                   F.timestamp_micros(-F.col("g.neg_tick_us") + F.lit(step))).alias("longest_gap_start"),
        )
    )


def opportunity_episodes(opportunities: DataFrame, per_tick: DataFrame,
                         interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Longest runs of successive ticks at which a pair has an opportunity between the same two venues.

    ``per_tick`` has a row for every venue, pair and tick with a fresh quote; a
    tick of an episode is fresh if both venues have one.  The window per route
    and pair holds one row per tick, however many quotes there are.
    """
    fresh = per_tick.groupBy("trading_pair", F.col("tick").alias("timestamp")).agg(F.collect_set("exchange").alias("quoted"))
    both = F.array_contains("quoted", F.col("buy_exchange")) & F.array_contains("quoted", F.col("sell_exchange"))
    route = Window.partitionBy("trading_pair", "buy_exchange", "sell_exchange").orderBy("timestamp")
    # Ticks of one run stay level with their row numbers.
    run = F.unix_micros("timestamp") - F.row_number().over(route).cast("bigint") * F.lit(interval_seconds * times.MICROS_PER_SECOND)
    return (
        opportunities.join(fresh, ["trading_pair", "timestamp"], "left").withColumn("run", run)
        .groupBy("trading_pair", "buy_exchange", "sell_exchange", "run")
        .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("ticks"),
             F.count_if(both).alias("fresh_ticks"), F.max("profit_pct").alias("max_profit_pct"))
        .select("trading_pair", "started_at", "ended_at", "buy_exchange", "sell_exchange", "ticks", "fresh_ticks", "max_profit_pct")
    )


def price_bars(quotes: DataFrame, seconds: int = 3600) -> DataFrame:
    """Open, high, low and close price and number of quotes per venue, pair and hour (or other period)."""
    order = F.struct("ts", "seq")
    return (
        quotes.groupBy("exchange", "trading_pair", times.floor_time(F.col("ts"), seconds).alias("hour"))
        .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
             F.max_by("price", order).alias("close"), F.count("*").alias("quotes"))
    )
