"""Opportunity detection on decoded snapshot messages.

Messages with the same (event time, pair) pool their price entries: a retried
message only repeats entries and a split price set is reunited.  The buy side
is the lowest price and the sell side the highest; on a price tie the greatest
exchange name wins on both sides, so buy and sell may be the same venue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codecs, times
from ..functions.prices import is_finite
from .. import schemas

DEFAULT_THRESHOLD = 0.01


def _mixed_prices(value: Column) -> Column:
    """Prices of a message in which some are not numbers: those that read as none are null."""
    texts = F.from_json(F.get_json_object(value, "$.prices"), "map<string,string>")
    return F.transform_values(texts, lambda _, text: text.try_cast("double"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic values with the fixed snapshot schema and parse the event time.

    A null value or text that is not one JSON object gives nulls in every field
    (``is_object`` is false).  A field or price of the wrong type is null and
    leaves the others alone.  Null, NaN and infinite prices are kept as they are.
    Other columns of the messages are passed on if ``keep`` names them.
    """
    keep = keep or []
    text = F.col("value").cast("string")
    parsed = messages.select("msg_offset", *keep, text.alias("value"),
                             codecs.lenient_from_json(text, schemas.SNAPSHOT_MESSAGE).alias("parsed"))
    d = codecs.strict_fields(F.col("parsed"))
    fields = parsed.select("msg_offset", *keep, "value", d.alias("d"))
    d = F.col("d")
    decoded = F.struct(
        F.col("value").isNull().alias("value_is_null"),
        d.isNotNull().alias("is_object"),
        d.getField("timestamp").alias("timestamp"),
        times.parse_event_time(d.getField("timestamp")).alias("event_time"),
        d.getField("trading_pair").alias("trading_pair"),
        F.coalesce(d.getField("prices"), F.when(d.isNotNull(), _mixed_prices(F.col("value")))).alias("prices"),
        d.getField("max_diff").alias("max_diff"),
        d.getField("max_diff_pct").alias("max_diff_pct"),
    )
    # A one-row generator ends the decoding: filters on decoded fields stay above
    # it instead of being pushed down and re-parsing the JSON for each use.
    return fields.select("msg_offset", *keep, "value", F.inline_outer(F.array(decoded)))


def venue_prices_long(decoded: DataFrame) -> DataFrame:
    """One row per price entry of every message with a parsed time and a pair."""
    # The validity test sits inside the generator input and the outer form is
    # used, so that no filter is inferred and pushed below the JSON parse
    # (which would re-parse the value for each use).
    usable = F.col("event_time").isNotNull() & F.col("trading_pair").isNotNull()
    return (
        decoded.select("msg_offset", "event_time", "trading_pair",
                       F.explode_outer(F.when(usable, F.col("prices"))).alias("exchange", "price"))
        .where(F.col("exchange").isNotNull())
    )


def usable_entries(long_prices: DataFrame) -> DataFrame:
    return long_prices.where(is_finite(F.col("price")))


def best_venues(long_prices: DataFrame) -> DataFrame:
    """Cheapest and dearest venue per (event time, pair) over pooled entries, no threshold.

    ``profit_pct = (sell - buy) / buy * 100``, null for a zero buy price.
    """
    price, exchange = F.col("price"), F.col("exchange")
    g = (
        usable_entries(long_prices)
        .groupBy(F.col("event_time").alias("timestamp"), "trading_pair")
        .agg(
            F.max(F.struct((-price).alias("k"), exchange.alias("exchange"), price.alias("price"))).alias("b"),
            F.max(F.struct(price.alias("k"), exchange.alias("exchange"))).alias("s"),
        )
    )
    buy, sell = F.col("b.price"), F.col("s.k")
    return g.select(
        "timestamp", "trading_pair",
        F.col("b.exchange").alias("buy_exchange"), F.col("s.exchange").alias("sell_exchange"),
        buy.alias("buy_price"), sell.alias("sell_price"),
        (F.try_divide(sell - buy, buy) * 100).alias("profit_pct"),
    )


def opportunities(best: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Spreads strictly above ``threshold`` percent, with the volume placeholder."""
    return (
        best.where(F.col("profit_pct") > threshold)
        .withColumn("volume_limit", F.lit(0.0))
        .select(*schemas.OPPORTUNITY_COLUMNS)
    )


def detect_opportunities(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Topic messages to opportunities: decode, explode, pool, pick venues, threshold."""
    return opportunities(best_venues(venue_prices_long(decode_messages(messages))), threshold)


def per_millisecond(opps: DataFrame) -> DataFrame:
    """Opportunities keyed as the history stores them: time truncated to the millisecond.

    Where two snapshot times share a millisecond the later original time wins.
    """
    cols = [c for c in schemas.OPPORTUNITY_COLUMNS if c not in ("timestamp", "trading_pair")]
    return (
        opps.withColumn("ms", times.truncate_to_millis(F.col("timestamp")))
        .groupBy("trading_pair", "ms")
        .agg(F.max_by(F.struct(*cols), F.col("timestamp")).alias("v"))
        .select(F.col("ms").alias("timestamp"), "trading_pair", *[F.col(f"v.{c}").alias(c) for c in cols])
    )
