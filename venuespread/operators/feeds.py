"""Feed normalisation: captured venue responses to prices and quotes.

Three venues answer in three shapes:

* the array feed returns ``[{"symbol": .., "price": "text"}, ..]`` for many symbols,
  including ones nobody subscribed to;
* the spot feed answers one request per symbol with ``{"data": {"amount": "text"}}``;
  the symbol comes from the request, not the body;
* the map feed returns ``{"result": {SYMBOL: {"c": [last, lot], ..}, ..}}``.

``feed_entries`` parses every response once into one row per item, plus one row
per response that is unusable as a whole; every other function here is a
projection, filter or aggregation of those rows.  A bad item only rejects
itself: the other items of its response and the other feeds keep going.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codecs, times
from ..functions.pairs import ARRAY_FEED, MAP_FEED, SPOT_FEED, canonical_pair
from ..functions.prices import price_from_text

BAD_SHAPE = "bad_shape"
MISSING_FIELD = "missing_field"
BAD_PRICE = "bad_price"

_ITEM = "struct<symbol:string,price_text:string,has_price:boolean,is_obj:boolean>"

_MAP_BODY = T.StructType([
    T.StructField("result", T.MapType(T.StringType(), T.StructType([
        T.StructField("c", T.ArrayType(T.StringType()))
    ])))
])
_SPOT_BODY = T.StructType([T.StructField("data", T.MapType(T.StringType(), T.StringType()))])


def _array_items(body: F.Column) -> F.Column:
    # The body is read as an array of objects in one parse.  Only when that
    # fails (some element is not an object) is each element kept as raw JSON
    # text and read on its own, so one bad element does not void the array.
    objects = F.coalesce(
        codecs.array_from_json(body, "map<string,string>"),
        F.transform(codecs.array_from_json(body, "string"), lambda x: F.from_json(x, "map<string,string>")))
    return F.transform(
        objects,
        lambda m: F.struct(
            F.try_element_at(m, F.lit("symbol")).alias("symbol"),
            F.try_element_at(m, F.lit("price")).alias("price_text"),
            F.coalesce(F.map_contains_key(m, F.lit("price")), F.lit(False)).alias("has_price"),
            m.isNotNull().alias("is_obj"),
        ),
    )


def _map_items(result: F.Column, body: F.Column) -> F.Column:
    # Where an entry is not an object, the entries are read one by one.
    texts = F.from_json(F.get_json_object(body, "$.result"), "map<string,string>")
    one_by_one = F.transform_values(texts, lambda _, text: F.from_json(text, "struct<c:array<string>>"))
    return F.transform(
        F.map_entries(F.coalesce(result, one_by_one)),
        lambda e: F.struct(
            e.getField("key").alias("symbol"),
            F.get(e.getField("value").getField("c"), 0).alias("price_text"),
            F.coalesce(F.size(e.getField("value").getField("c")) > 0, F.lit(False)).alias("has_price"),
            F.lit(True).alias("is_obj"),
        ),
    )


def _spot_items(data: F.Column, symbol: F.Column) -> F.Column:
    return F.when(
        F.map_contains_key(data, F.lit("amount")),
        F.array(F.struct(
            symbol.alias("symbol"),
            F.try_element_at(data, F.lit("amount")).alias("price_text"),
            F.lit(True).alias("has_price"),
            F.lit(True).alias("is_obj"),
        )),
    )


def feed_entries(responses: DataFrame) -> DataFrame:
    """One row per parsed item of every response, and one per unusable response.

    Columns: ``seq, ts, exchange, request_symbol, pos, symbol, price, reason``.
    ``pos`` is the item's position in its body (-1 for a response rejected as a
    whole); ``reason`` is null for a valid item, else ``bad_shape``,
    ``missing_field`` or ``bad_price``.  Responses of other venues give nothing.
    Copies of one response (same ``seq``) give identical rows.

    Each step is its own projection so that a body is parsed once, and the
    items and the price are computed once per row rather than once per use.
    """
    ex = F.col("exchange")
    body = F.col("body")
    parsed = responses.where(ex.isin(ARRAY_FEED, SPOT_FEED, MAP_FEED)).select(
        "seq", "ts", "exchange", F.col("symbol").alias("request_symbol"), F.when(ex == MAP_FEED, body).alias("body"),
        F.when(ex == ARRAY_FEED, _array_items(body)).alias("array_body"),
        F.when(ex == MAP_FEED, codecs.lenient_from_json(body, _MAP_BODY)).alias("map_body"),
        F.when(ex == SPOT_FEED, codecs.lenient_from_json(body, _SPOT_BODY)).alias("spot_body"),
    )
    items = (
        F.when(ex == ARRAY_FEED, F.col("array_body"))
        .when(ex == MAP_FEED, _map_items(codecs.strict_fields(F.col("map_body")).getField("result"), body))
        .when(ex == SPOT_FEED, _spot_items(codecs.strict_fields(F.col("spot_body")).getField("data"), F.col("request_symbol")))
    ).cast(f"array<{_ITEM}>")
    listed = parsed.select("seq", "ts", "exchange", "request_symbol", items.alias("items"))
    marker = F.array(F.struct(
        F.when(ex == SPOT_FEED, F.col("request_symbol")).alias("symbol"),
        F.lit(None).cast("string").alias("price_text"),
        F.lit(False).alias("has_price"),
        F.lit(False).alias("is_obj"),
    )).cast(f"array<{_ITEM}>")
    shaped = listed.select(
        "seq", "ts", "exchange", "request_symbol",
        F.col("items").isNotNull().alias("shape_ok"),
        F.coalesce(F.col("items"), marker).alias("items"),
    )
    # The outer form keeps Spark from inferring a size filter on ``items`` and
    # pushing it below this projection, which would build the items twice.
    exploded = shaped.select(
        "seq", "ts", "exchange", "request_symbol", "shape_ok",
        F.posexplode_outer("items").alias("pos", "item"),
    ).where(F.col("pos").isNotNull())
    priced = exploded.select("*", price_from_text(F.col("item").getField("price_text")).alias("price"))
    it = F.col("item")
    reason = (
        F.when(~F.col("shape_ok"), F.lit(BAD_SHAPE))
        .when((F.col("exchange") != SPOT_FEED)
              & (~it.getField("is_obj") | it.getField("symbol").isNull() | ~it.getField("has_price")),
              F.lit(MISSING_FIELD))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
    )
    return priced.select(
        "seq", "ts", "exchange", "request_symbol",
        F.when(F.col("shape_ok"), F.col("pos")).otherwise(F.lit(-1)).alias("pos"),
        it.getField("symbol").alias("symbol"),
        "price",
        reason.alias("reason"),
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("reason").isNull())


def parse_ticker_array(entries: DataFrame) -> DataFrame:
    """Array-feed prices: one row per (seq, symbol); a later valid repeat in a body wins."""
    return (
        valid_entries(entries).where(F.col("exchange") == ARRAY_FEED)
        .groupBy("seq", "symbol")
        .agg(F.max_by(F.struct("ts", "price"), F.col("pos")).alias("v"))
        .select("seq", F.col("v.ts").alias("ts"), "symbol", F.col("v.price").alias("price"))
    )


def parse_spot_object(entries: DataFrame) -> DataFrame:
    """Spot-feed prices: one row per response, under the requested symbol."""
    return (
        valid_entries(entries).where(F.col("exchange") == SPOT_FEED)
        .select("seq", "ts", "symbol", "price")
        .dropDuplicates(["seq"])
    )


def parse_ticker_map(entries: DataFrame) -> DataFrame:
    """Map-feed prices: the last-trade price of every ``result`` entry, one row per (seq, symbol)."""
    return (
        valid_entries(entries).where(F.col("exchange") == MAP_FEED)
        .groupBy("seq", "symbol")
        .agg(F.max_by(F.struct("ts", "price"), F.col("pos")).alias("v"))
        .select("seq", F.col("v.ts").alias("ts"), "symbol", F.col("v.price").alias("price"))
    )


def rejected_quotes(entries: DataFrame) -> DataFrame:
    """Every response or item that yields no quote, with its reason.

    Copies of a response count once, while repeated bad items inside one body
    each give a row.
    """
    return (
        entries.where(F.col("reason").isNotNull())
        .dropDuplicates(["seq", "pos"])
        .select("seq", "exchange", "symbol", "reason")
    )


def configured_symbols(feed_symbols: DataFrame, exchange: str) -> DataFrame:
    return feed_symbols.where(F.col("exchange") == exchange).select("symbol").distinct()


def well_formed_arrays(responses: DataFrame) -> DataFrame:
    """Array-feed responses whose body is a JSON array (possibly empty), once per seq."""
    body = F.col("body")
    return (
        responses.where(F.col("exchange") == ARRAY_FEED)
        .where(codecs.array_from_json(body, "string").isNotNull())
        .select("seq", "exchange")
        .dropDuplicates(["seq"])
    )


def missing_symbols(responses: DataFrame, entries: DataFrame, feed_symbols: DataFrame) -> DataFrame:
    """For every well-formed array-feed response, the configured symbols it priced nowhere validly.

    Each response is paired with the (small) set of configured
    array-feed symbols by an equi-join on the venue, then valid items are
    removed with an anti join on (seq, symbol).
    """
    wanted = (
        feed_symbols.where(F.col("exchange") == ARRAY_FEED).select("exchange", "symbol").distinct()
    )
    valid = valid_entries(entries).where(F.col("exchange") == ARRAY_FEED).select("seq", "symbol")
    return (
        well_formed_arrays(responses).join(wanted, "exchange")
        .join(valid, ["seq", "symbol"], "left_anti")
        .select("seq", "symbol")
    )


def unsubscribed_symbols(array_prices: DataFrame, feed_symbols: DataFrame) -> DataFrame:
    """Array-feed symbols with valid prices that no configuration row subscribes to."""
    wanted = configured_symbols(feed_symbols, ARRAY_FEED)
    return (
        array_prices.join(wanted, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def canonical_pairs(entries: DataFrame, watch_pairs: DataFrame) -> DataFrame:
    """Every venue symbol seen with a valid price, its canonical pair and whether that pair is tracked."""
    tracked = (
        watch_pairs.select("trading_pair").distinct().withColumn("tracked", F.lit(True))
    )
    seen = valid_entries(entries).where(F.col("symbol").isNotNull()).select("exchange", "symbol").distinct()
    return (
        seen.withColumn("trading_pair", canonical_pair(F.col("exchange"), F.col("symbol")))
        .join(tracked, "trading_pair", "left")
        .select("exchange", "symbol", "trading_pair",
                F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"))
    )


def feed_health_hourly(responses: DataFrame, entries: DataFrame) -> DataFrame:
    """Per venue and UTC hour: responses, unusable responses, valid entries and rejected items.

    Response rows and item rows are counted for each response first, so that
    tasks hold one narrow row per response and not one per item.  Copies of a
    response (same seq) all bring the same items, and count as one.
    """
    hour = times.floor_time(F.col("ts"), 3600).alias("hour")
    per_response = (
        responses.where(F.col("exchange").isin(ARRAY_FEED, SPOT_FEED, MAP_FEED))
        .select("seq", "exchange", hour, F.lit(None).cast("string").alias("reason"), F.lit(True).alias("is_response"))
    )
    per_item = entries.select("seq", "exchange", hour, "reason", F.lit(False).alias("is_response"))
    reason = F.col("reason")
    item = ~F.col("is_response")
    counted = (
        per_response.unionByName(per_item)
        .groupBy("seq", "exchange", "hour")
        .agg(
            F.count_if(F.col("is_response")).alias("copies"),
            F.count_if(item & (reason == BAD_SHAPE)).alias("bad_responses"),
            F.count_if(item & reason.isNull()).alias("quotes"),
            F.count_if(item & reason.isin(MISSING_FIELD, BAD_PRICE)).alias("bad_items"),
        )
    )
    return counted.groupBy("exchange", "hour").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.sum((F.col(c) / F.col("copies")).cast("bigint")).alias(c) for c in ("bad_responses", "quotes", "bad_items")],
    )


def normalise_quotes(entries: DataFrame, feed_symbols: DataFrame | None = None, watch_pairs: DataFrame | None = None,
                     lookups: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Clean quotes for tracked pairs: one row per (seq, trading_pair).

    Array-feed items must be subscribed in ``feed_symbols``; the other feeds are
    not filtered by symbol.  Pairs must be watched and venues configured.  When
    several valid entries of one response map to the same pair (map-feed
    crosses read as BTC/USDT), the later one in the body wins.
    """
    return (
        subscribed_entries(valid_entries(entries), feed_symbols, watch_pairs, lookups)
        .groupBy("seq", "trading_pair")
        .agg(F.max_by(F.struct("ts", "exchange", "price"), F.col("pos")).alias("q"))
        .select("seq", F.col("q.ts").alias("ts"), F.col("q.exchange").alias("exchange"),
                "trading_pair", F.col("q.price").alias("price"))
    )


def feed_lookups(feed_symbols: DataFrame, watch_pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three small lookup sides of quote normalisation; Spark broadcasts them by their size.

    (subscribed array-feed symbols, configured venues, watched pairs).  A
    stream prepares them once and reuses them for every micro-batch.
    """
    subscribed = (
        feed_symbols.where(F.col("exchange") == ARRAY_FEED).select("exchange", "symbol").distinct()
        .withColumn("subscribed", F.lit(True))
    )
    venues = feed_symbols.select("exchange").distinct()
    watched = watch_pairs.select("trading_pair").distinct()
    return subscribed, venues, watched


def subscribed_entries(valid: DataFrame, feed_symbols: DataFrame | None = None, watch_pairs: DataFrame | None = None,
                       lookups: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Valid entries of configured venues and watched pairs, array-feed symbols subscribed.

    One left join marks subscribed array-feed symbols, so the entries (and the
    response bodies under them) are read once rather than once per feed.
    """
    subscribed, venues, watched = lookups or feed_lookups(feed_symbols, watch_pairs)
    return (
        valid.join(subscribed, ["exchange", "symbol"], "left")
        .where((F.col("exchange") != ARRAY_FEED) | F.col("subscribed").isNotNull())
        .drop("subscribed")
        .join(venues, "exchange", "left_semi")
        .withColumn("trading_pair", canonical_pair(F.col("exchange"), F.col("symbol")))
        .join(watched, "trading_pair", "left_semi")
    )
