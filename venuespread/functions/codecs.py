"""Strict JSON decoding and the JSON forms of snapshots and opportunities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import times


def lenient_from_json(text: Column, schema: T.StructType) -> Column:
    """The JSON values that ``text`` holds, as an array of structs; null if it is no JSON.

    Reading the text inside brackets makes Spark read all of it, so that text
    after a value counts.  A field of the wrong type is null and the others stay.
    Compute it once in a projection and pass the result to ``strict_fields``.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))


def strict_fields(parsed: Column) -> Column:
    """The decoded struct of a ``lenient_from_json`` column, or null unless the text is one JSON object."""
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def array_from_json(text: Column, element: str) -> Column:
    """The elements of text that is one JSON array and nothing else, or null."""
    kind = f"array<{element}>"
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>")
    start = F.struct(F.lit(0).alias("n"), F.lit(None).cast(kind).alias("v"))
    return F.reduce(found, start, lambda a, x: F.struct((a.n + 1).alias("n"), x.alias("v")), lambda a: F.when(a.n == 1, a.v))


OPPORTUNITY_PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("trading_pair", T.StringType()),
        T.StructField("buy_exchange", T.StringType()),
        T.StructField("sell_exchange", T.StringType()),
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("sell_price", T.DoubleType()),
        T.StructField("profit_pct", T.DoubleType()),
        T.StructField("volume_limit", T.DoubleType()),
    ]
)

OPPORTUNITY_COLUMNS = [f.name for f in OPPORTUNITY_PAYLOAD.fields]


def opportunity_json(ts: Column) -> Column:
    """The eight-field JSON record of an opportunity row, time in ISO form with ``T``."""
    return F.to_json(
        F.struct(
            times.time_text(ts, "T").alias("timestamp"),
            *[F.col(c) for c in OPPORTUNITY_COLUMNS[1:]],
        )
    )


def snapshot_json(ts: Column, pair: Column, prices: Column, max_diff: Column, max_diff_pct: Column) -> Column:
    """One snapshot message: naive ISO time, pair, venue-to-price object and spread."""
    return F.to_json(
        F.struct(
            times.time_text(ts, "T").alias("timestamp"),
            pair.alias("trading_pair"),
            prices.alias("prices"),
            max_diff.alias("max_diff"),
            max_diff_pct.alias("max_diff_pct"),
        )
    )
