"""Data-quality reports on the snapshot topic and the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prices import is_finite
from ..functions import times

NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
NO_PAIR = "no_pair"
NO_PRICES = "no_prices"


def _usable_prices(prices: Column) -> Column:
    return F.filter(F.map_values(prices), lambda v: is_finite(v))


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot contribute to detection, each with the first failing check.

    ``decoded`` carries ``value_is_null`` and ``is_object`` beside the decoded fields.
    """
    usable = _usable_prices(F.col("prices"))
    reason = (
        F.when(F.col("value_is_null"), F.lit(NULL_VALUE))
        .when(~F.col("is_object"), F.lit(BAD_JSON))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("trading_pair").isNull(), F.lit(NO_PAIR))
        .when(F.coalesce(F.size(usable), F.lit(0)) == 0, F.lit(NO_PRICES))
    )
    return decoded.select("msg_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_snapshots(decoded: DataFrame) -> DataFrame:
    """Snapshot keys built from two or more messages.

    ``distinct_values`` separates retried duplicates (one distinct text) from
    genuinely split price sets; ``venues`` counts every venue name named in the
    key's messages, null prices included.  Texts are told apart by their SHA-256,
    and only the messages of keys with several are taken apart and counted.
    """
    messages = decoded.where(F.col("event_time").isNotNull() & F.col("trading_pair").isNotNull()).select(
        "msg_offset", F.unhex(F.sha2("value", 256)).alias("text"), "event_time", "trading_pair", F.map_keys("prices").alias("exchanges"))
    key = Window.partitionBy("event_time", "trading_pair")
    several = messages.withColumns({"first": F.min("msg_offset").over(key), "last": F.max("msg_offset").over(key)}).where("first < last")
    entries = several.select("msg_offset", "text", "event_time", "trading_pair", F.explode_outer("exchanges").alias("exchange"))
    return (
        entries.groupBy(F.col("event_time").alias("timestamp"), "trading_pair")
        .agg(
            F.count_distinct("msg_offset").alias("messages"),
            F.count_distinct("text").alias("distinct_values"),
            F.count_distinct("exchange").alias("venues"),
        )
    )


def recomputed_spread(prices: Column) -> tuple[Column, Column]:
    """(max_diff, max_diff_pct) from a message's own usable prices, or nulls."""
    usable = _usable_prices(prices)
    lo, hi = F.array_min(usable), F.array_max(usable)
    ok = (F.size(usable) >= 2) & (lo != 0)
    return F.when(ok, hi - lo), F.when(ok, F.try_divide(hi - lo, lo) * 100)


def snapshot_spread(decoded: DataFrame) -> DataFrame:
    """Each message's spread recomputed from its prices; negative prices keep the formula."""
    d, pct = recomputed_spread(F.col("prices"))
    return decoded.select("msg_offset", d.alias("max_diff"), pct.alias("max_diff_pct")).where(
        F.col("max_diff").isNotNull()
    )


def _differs(stated: Column, computed: Column, rel: float) -> Column:
    tol = F.lit(rel) * F.greatest(F.abs(stated), F.abs(computed))
    return F.when(computed.isNull(), stated.isNotNull()).otherwise(
        stated.isNull() | (F.abs(stated - computed) > tol) | ((stated != computed) & (F.abs(stated) == float("inf")))
    )


def spread_audit(decoded: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Decodable messages whose stated spread disagrees with the recomputed one."""
    d, pct = recomputed_spread(F.col("prices"))
    audited = decoded.where(F.col("is_object")).select(
        "msg_offset",
        F.col("max_diff").alias("stated_max_diff"),
        F.col("max_diff_pct").alias("stated_max_diff_pct"),
        d.alias("max_diff"), pct.alias("max_diff_pct"),
    )
    bad = _differs(F.col("stated_max_diff"), F.col("max_diff"), rel) | _differs(
        F.col("stated_max_diff_pct"), F.col("max_diff_pct"), rel)
    return audited.where(bad)


def history_reconciliation(stored: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Keys missing from, extra in, or different in stored history against recomputed opportunities."""
    s = stored.select("trading_pair", "timestamp",
                      F.struct("buy_exchange", "sell_exchange", "buy_price", "sell_price", "profit_pct").alias("s"))
    c = computed.select("trading_pair", "timestamp",
                        F.struct("buy_exchange", "sell_exchange", "buy_price", "sell_price", "profit_pct").alias("c"))
    j = s.join(c, ["trading_pair", "timestamp"], "full_outer")
    sp, cp = F.col("s.profit_pct"), F.col("c.profit_pct")
    different = (
        (F.col("s.buy_exchange") != F.col("c.buy_exchange"))
        | (F.col("s.sell_exchange") != F.col("c.sell_exchange"))
        | (F.col("s.buy_price") != F.col("c.buy_price"))
        | (F.col("s.sell_price") != F.col("c.sell_price"))
        | (F.abs(sp - cp) > F.lit(rel) * F.greatest(F.abs(sp), F.abs(cp)))
    )
    status = (
        F.when(F.col("s").isNull(), F.lit("missing"))
        .when(F.col("c").isNull(), F.lit("extra"))
        .when(different, F.lit("different"))
    )
    return j.select("trading_pair", "timestamp", status.alias("status"),
                    sp.alias("stored_profit"), cp.alias("computed_profit")).where(F.col("status").isNotNull())


def spread_by_hour(decoded: DataFrame) -> DataFrame:
    """Per pair and UTC hour of event time: how many snapshots could be priced and their spread range.

    Each message's spread is recomputed from its own usable prices (as in
    ``snapshot_spread``); messages without a parsed time, a pair or a spread are
    left out.  The aggregation combines map-side, so a hot pair is reduced per
    task before the shuffle.
    """
    _, pct = recomputed_spread(F.col("prices"))
    rows = decoded.select(
        "trading_pair", times.floor_time(F.col("event_time"), 3600).alias("hour"), pct.alias("spread_pct"),
    ).where(F.col("hour").isNotNull() & F.col("trading_pair").isNotNull() & F.col("spread_pct").isNotNull())
    return rows.groupBy("trading_pair", "hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("spread_pct").alias("min_spread_pct"),
        F.avg("spread_pct").alias("avg_spread_pct"),
        F.max("spread_pct").alias("max_spread_pct"),
    )


def venue_bias(decoded: DataFrame) -> DataFrame:
    """Per pair and venue: how far its price sits from the mean of the message's other venues, in percent.

    Messages with the same text count once; their decoded prices, not the texts, are shuffled for that.
    """
    messages = (
        decoded.where(F.col("event_time").isNotNull() & F.col("trading_pair").isNotNull())
        .select(F.sha2("value", 256).alias("text"), "trading_pair", F.map_entries("prices").alias("prices"))
        .dropDuplicates(["text"])
    )
    usable = F.filter("prices", lambda e: is_finite(e.getField("value")) & (e.getField("value") > 0))
    prices = messages.select("trading_pair", usable.alias("prices")).where(F.size("prices") > 1)
    each = prices.select("trading_pair", "prices", F.posexplode("prices").alias("at", "own"))
    others = F.filter("prices", lambda _, i: i != F.col("at"))
    mean = F.aggregate(others, F.lit(0.0), lambda total, e: total + e.getField("value")) / (F.size("prices") - 1)
    deviations = each.select("trading_pair", F.col("own.key").alias("exchange"), ((F.col("own.value") - mean) / mean * 100).alias("pct"))
    return deviations.groupBy("trading_pair", "exchange").agg(
        F.count("*").alias("snapshots"), F.avg("pct").alias("mean_deviation_pct"), F.stddev_samp("pct").alias("stddev_deviation_pct"))


def message_lateness(decoded: DataFrame) -> DataFrame:
    """How many messages arrive within each whole number of minutes, and how many that allowance would lose.

    A message is as late as its event time lies behind the greatest one before it
    (by ``broker_ts``, then ``msg_offset``).  The greatest time is carried from
    second to second in a small table, so that no task orders more than one second's messages.
    """
    second = F.date_trunc("second", "broker_ts")
    timed = decoded.where(F.col("event_time").isNotNull()).select("msg_offset", "broker_ts", "event_time", second.alias("second"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    peaks = timed.groupBy("second").agg(F.max("event_time").alias("peak")).select(
        "second", F.max("peak").over(earlier.orderBy("second")).alias("before"))
    inside = F.max("event_time").over(earlier.partitionBy("second").orderBy("broker_ts", "msg_offset"))
    late = F.unix_micros(F.greatest("before", inside)) - F.unix_micros("event_time")
    minutes = F.ceil(F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)).cast("decimal(20,0)") / 60_000_000).cast("bigint")
    counts = timed.join(peaks, "second").select(minutes.alias("allowed_minutes")).groupBy("allowed_minutes").agg(F.count("*").alias("messages"))
    more = F.sum("messages").over(earlier.orderBy(F.desc("allowed_minutes")))
    return counts.select("allowed_minutes", "messages", F.coalesce(more, F.lit(0)).alias("lost_messages"))
