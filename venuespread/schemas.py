"""Fixed schemas of the captured tables and of the records the jobs produce.

Nothing is inferred: captured tables are read with these schemas and JSON text
is decoded with the record schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SYMBOLS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

WATCH_PAIRS = T.StructType([T.StructField("trading_pair", T.StringType())])

# One captured venue response; ``symbol`` is the requested symbol (spot feed only).
FEED_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The snapshot topic: one UTF-8 JSON snapshot per message.
PRICE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A snapshot message as published.
SNAPSHOT_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("trading_pair", T.StringType()),
    T.StructField("prices", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("max_diff", T.DoubleType()),
    T.StructField("max_diff_pct", T.DoubleType()),
])

OPPORTUNITY = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trading_pair", T.StringType()),
    T.StructField("buy_exchange", T.StringType()),
    T.StructField("sell_exchange", T.StringType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("sell_price", T.DoubleType()),
    T.StructField("profit_pct", T.DoubleType()),
    T.StructField("volume_limit", T.DoubleType()),
])
OPPORTUNITY_COLUMNS = OPPORTUNITY.fieldNames()

# The history log: opportunities keyed by (trading_pair, timestamp), appended per batch.
HISTORY_LOG = T.StructType(OPPORTUNITY.fields + [
    T.StructField("event_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])
HISTORY_COLUMNS = HISTORY_LOG.fieldNames()

# The recent set's write log: one row per key write, alive until ``expires_at``.
RECENT_LOG = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])

TABLES = {
    "feed_symbols": FEED_SYMBOLS,
    "watch_pairs": WATCH_PAIRS,
    "feed_responses": FEED_RESPONSES,
    "price_messages": PRICE_MESSAGES,
    "arb_history": HISTORY_LOG,
    "recent_cache": RECENT_LOG,
}
