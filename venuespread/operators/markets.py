"""How prices move over time and between venues: who leads, what a delay costs, which quotes are wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import times
from .detect import DEFAULT_THRESHOLD, usable_entries
from .snapshots import DEFAULT_INTERVAL_SECONDS

DELAYS = (10, 60, 600, 3600)  # seconds from an opportunity to the trade


def price_changes(filled: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Each venue's price at a tick minus that of the tick before; its first tick has none.

    Every price counts for its own tick and, with a minus sign, for the next one,
    so that a sum per tick takes the place of a window over the whole series.
    """
    step = F.expr(f"make_dt_interval(0, 0, 0, {interval_seconds})")
    parts = F.array(F.struct(F.col("tick"), F.col("price").alias("part")),
                    F.struct((F.col("tick") + step).alias("tick"), (-F.col("price")).alias("part")))
    return (
        filled.select("trading_pair", "exchange", F.inline(parts))
        .groupBy("trading_pair", "exchange", "tick").agg(F.sum("part").alias("change"), F.count("*").alias("parts"))
        .where("parts = 2").drop("parts")
    )


def lead_lag(filled: DataFrame, max_lag: int = 10, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """How closely one venue's price changes follow another's some ticks later.

    ``filled`` holds every venue's price at every tick.  A row for each pair, two
    different venues and a lag of 0 to ``max_lag`` ticks: the number of ticks at which
    both changes exist and their correlation, null if either side never varies.
    """
    changes = price_changes(filled, interval_seconds)
    followed = (F.unix_micros("tick") + F.col("lag") * F.lit(interval_seconds * times.MICROS_PER_SECOND))
    leaders = (
        changes.select("trading_pair", F.col("exchange").alias("leader"), F.col("change").alias("x"), "tick",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max_lag).cast("bigint"))).alias("lag"))
        .withColumn("tick", F.timestamp_micros(followed))
    )
    followers = changes.select("trading_pair", "tick", F.col("exchange").alias("follower"), F.col("change").alias("y"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return (
        leaders.join(followers, ["trading_pair", "tick"]).where("leader <> follower")
        .groupBy("trading_pair", "leader", "follower", "lag")
        .agg(F.count("*").alias("observations"),
             F.when(varied, F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"))
    )


def price_ranges(long_prices: DataFrame) -> DataFrame:
    """The lowest and highest usable price of a pair at each venue and event time, and the lowest above 0, over all messages."""
    return (
        usable_entries(long_prices).groupBy("trading_pair", "exchange", "event_time")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"),
             F.min(F.when(F.col("price") > 0, F.col("price"))).alias("low_above_zero"))
    )


def profit_after_delay(opportunities: DataFrame, ranges: DataFrame, delays: tuple[int, ...] = DELAYS,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What is left of opportunities if both trades are carried out some seconds later.

    Each side of an opportunity at time t trades at its venue's last price after t
    and no later than t plus the delay: buying at the lowest of that moment, selling
    at the highest.  Opportunities without such a price on both sides don't count.

    A question for a price is sorted in among the prices of its venue and pair, and
    takes the last one before it.  Series are cut into parts as long as the longest
    delay, so that besides its own part a question needs the last price of the part
    before at most.
    """
    part_seconds = max(delays)
    part_step = F.expr(f"make_dt_interval(0, 0, 0, {part_seconds})")
    series = ["trading_pair", "exchange", "part"]
    known = ranges.where("low > 0 or high > 0").select(
        "trading_pair", "exchange", times.floor_time(F.col("event_time"), part_seconds).alias("part"), F.col("event_time").alias("at"),
        F.struct("event_time", F.col("low_above_zero").alias("low"), "high").alias("last"))
    carried = known.groupBy(*series).agg(F.max("at").alias("at"), F.max_by("last", "at").alias("last")).withColumn("part", F.col("part") + part_step)
    due = F.timestamp_micros(F.unix_micros("timestamp") + F.col("delay_seconds") * F.lit(times.MICROS_PER_SECOND))
    questions = (
        opportunities.select("trading_pair", "timestamp", "profit_pct",
                             F.inline(F.array(F.struct(F.col("buy_exchange").alias("exchange"), F.lit(True).alias("buys")),
                                              F.struct(F.col("sell_exchange").alias("exchange"), F.lit(False).alias("buys")))))
        .withColumn("delay_seconds", F.explode(F.array(*[F.lit(d).cast("bigint") for d in delays])))
        .withColumn("at", due).withColumn("part", times.floor_time(F.col("at"), part_seconds))
    )
    # Nulls come first, so that a price at the very end of the delay still counts.
    order = Window.partitionBy(*series).orderBy("at", "delay_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = (
        known.unionByName(carried).unionByName(questions, allowMissingColumns=True)
        .withColumn("last", F.last("last", ignorenulls=True).over(order))
        .where(F.col("delay_seconds").isNotNull() & (F.col("last.event_time") > F.col("timestamp")))
    )
    buy, sell = F.col("buy"), F.col("sell")
    return (
        answered.groupBy("trading_pair", "timestamp", "delay_seconds")
        .agg(F.max("profit_pct").alias("profit_pct"), F.max(F.when(F.col("buys"), F.col("last.low"))).alias("buy"),
             F.max(F.when(~F.col("buys"), F.col("last.high"))).alias("sell"))
        .where(buy.isNotNull() & sell.isNotNull())
        .withColumn("after", (sell - buy) / buy * 100)
        .groupBy("trading_pair", "delay_seconds")
        .agg(F.count("*").alias("opportunities"), F.avg("profit_pct").alias("profit_before"), F.avg("after").alias("profit_after"),
             F.count_if(F.col("after") > threshold).alias("still_open"))
    )


def price_spikes(quotes: DataFrame, percent: float = 1.0, part_seconds: int = 86400) -> DataFrame:
    """Quotes that lie more than ``percent`` above both their neighbours, or below both.

    Quotes of a venue and pair are ordered by time, then response; those of 0 or
    below are passed over, and the first and last are no spikes.  A series is cut
    into days; a small table, with a row for each day, lends each day the quotes just
    before and after it.
    """
    keys = ["exchange", "trading_pair", "part"]
    priced = quotes.where("price > 0").select(
        "exchange", "trading_pair", times.floor_time(F.col("ts"), part_seconds).alias("part"), "ts", "seq", "price", F.lit(True).alias("own"))
    quote = F.struct("ts", "seq", "price")
    days = Window.partitionBy("exchange", "trading_pair").orderBy("part")
    lent = (
        priced.groupBy(*keys).agg(F.min(quote).alias("first"), F.max(quote).alias("last"))
        .withColumn("lent", F.array(F.lag("last").over(days), F.lead("first").over(days)))
        .select(*keys, F.explode("lent").alias("q"))
        .where("q is not null").select(*keys, "q.*", F.lit(False).alias("own"))
    )
    order = Window.partitionBy(*keys).orderBy("ts", "seq")
    before, after, price = F.col("previous_price"), F.col("next_price"), F.col("price")
    above = ((price - before) / before * 100 > percent) & ((price - after) / after * 100 > percent)
    below = ((before - price) / before * 100 > percent) & ((after - price) / after * 100 > percent)
    return (
        priced.unionByName(lent)
        .withColumn("previous_price", F.lag("price").over(order)).withColumn("next_price", F.lead("price").over(order))
        .where(F.col("own") & (above | below))
        .select("exchange", "trading_pair", "seq", "ts", "price", "previous_price", "next_price")
    )


def with_opportunities(spikes: DataFrame, held: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add how many opportunities buy or sell at each spike.

    ``held`` tells which response (``seq``) each venue's price comes from at every tick.
    """
    at_ticks = held.join(spikes.select("seq", "trading_pair"), ["seq", "trading_pair"]).select(
        "seq", "trading_pair", "exchange", F.col("tick").alias("timestamp"))
    used = (
        at_ticks.join(opportunities.select("timestamp", "trading_pair", "buy_exchange", "sell_exchange"), ["timestamp", "trading_pair"])
        .where("exchange in (buy_exchange, sell_exchange)")
        .groupBy("seq", "trading_pair").agg(F.count("*").alias("opportunities"))
    )
    return spikes.join(used, ["seq", "trading_pair"], "left").select(
        "exchange", "trading_pair", "seq", "ts", "price", "previous_price", "next_price",
        F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"))
