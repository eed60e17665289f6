"""Column expressions: price text, event time, ticks, display rounding, key globs, pairs."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from venuespread.functions import display, pairs, prices, times


def one(spark, expr, rows, ddl):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr.alias("x")).collect()]


def test_price_text(spark):
    # Made-up price texts, valid and broken.
    texts = ["100", "0.5", "1e3", "-2.5", ".5", "5.", "oops", "NaN", "inf", "", "1,234.5", "-", "null", None, "1e999", "1.5\n"]
    got = one(spark, prices.price_from_text(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [100.0, 0.5, 1000.0, -2.5, 0.5, 5.0, None, None, None, None, None, None, None, None, None, None]


def test_event_time(spark):
    texts = ["2026-03-01T00:01:16", "2026-03-01T00:01:16.5", "2026-03-01T00:01:16.123456",
             "2026-03-01T00:01:16.1234567", "2026-13-01T00:00:00", "2026-03-01 00:00:00", "1772323200", "",
             "not a time", None]
    got = one(spark, times.parse_event_time(F.col("t")), [(t,) for t in texts], "t string")
    assert got[:3] == [dt.datetime(2026, 3, 1, 0, 1, 16), dt.datetime(2026, 3, 1, 0, 1, 16, 500000),
                       dt.datetime(2026, 3, 1, 0, 1, 16, 123456)]
    assert got[3:] == [None] * 7


def test_ticks_and_text(spark):
    rows = [(dt.datetime(2026, 3, 1, 0, 0, 59, 999999),), (dt.datetime(2026, 3, 1, 0, 1, 0),)]
    ticks = one(spark, times.tick_of(F.col("ts"), 60), rows, "ts timestamp")
    assert ticks == [dt.datetime(2026, 3, 1, 0, 1), dt.datetime(2026, 3, 1, 0, 2)]
    text = one(spark, times.time_text(F.col("ts"), "T"), rows, "ts timestamp")
    assert text == ["2026-03-01T00:00:59.999999", "2026-03-01T00:01:00"]
    spaced = one(spark, times.time_text(F.col("ts"), " "), [(dt.datetime(2026, 3, 1, 1, 2, 3, 5000),)], "ts timestamp")
    assert spaced == ["2026-03-01 01:02:03.005000"]
    ms = one(spark, times.truncate_to_millis(F.col("ts")), [(dt.datetime(2026, 3, 1, 0, 0, 0, 123900),)], "ts timestamp")
    assert ms == [dt.datetime(2026, 3, 1, 0, 0, 0, 123000)]


def test_two_decimals_matches_python(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 1.005, 0.375, 2.5, 1e-9, 0.0, 12345.675, -2.675, -0.001, 4.0, 0.5]
    values += [round(rng.uniform(0, 1000), rng.randint(1, 6)) for _ in range(3000)]
    values += [rng.randint(0, 10**6) / 8 for _ in range(500)]
    got = one(spark, display.two_decimals(F.col("v")), [(v,) for v in values], "v double")
    assert got == [f"{v:.2f}" for v in values]
    assert one(spark, display.money_text(F.col("v")), [(2.675,), (-1.5,)], "v double") == ["$2.67", "$-1.50"]
    assert one(spark, display.percent_text(F.col("v")), [(0.125,)], "v double") == ["0.12%"]


def test_canonical_pairs(spark):
    rows = [("binance", "BTCUSDT"), ("coinbase", "ETH-USD"), ("kraken", "XBTUSDT"), ("kraken", "ETHXBT"),
            ("kraken", "ETHUSDT")]
    got = one(spark, pairs.canonical_pair(F.col("e"), F.col("s")), rows, "e string, s string")
    assert got == ["BTC/USDT", "ETH/USDT", "BTC/USDT", "BTC/USDT", "ETH/USDT"]
