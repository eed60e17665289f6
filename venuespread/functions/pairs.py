"""Venue symbols to canonical trading pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three venue feeds and how each spells a pair quoted in USDT.
ARRAY_FEED = "binance"   # BASEUSDT
SPOT_FEED = "coinbase"   # BASE-USD, one request per symbol
MAP_FEED = "kraken"      # BASEUSDT, with XBT standing for BTC
FEEDS = (ARRAY_FEED, SPOT_FEED, MAP_FEED)


def canonical_pair(exchange: Column, symbol: Column) -> Column:
    """``BASE/USDT`` for a venue symbol.

    The array feed turns every ``USDT`` into ``/USDT``; the spot feed treats USD
    as USDT; the map feed maps any symbol containing ``XBT`` to ``BTC/USDT``.
    """
    usdt = F.replace(symbol, F.lit("USDT"), F.lit("/USDT"))
    return (
        F.when(exchange == ARRAY_FEED, usdt)
        .when(exchange == SPOT_FEED, F.replace(symbol, F.lit("-USD"), F.lit("/USDT")))
        .when(
            exchange == MAP_FEED,
            F.when(symbol.contains("XBT"), F.lit("BTC/USDT")).otherwise(usdt),
        )
    )
