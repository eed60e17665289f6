"""Malformed input costs only itself, and jobs with nothing to report give no rows."""

import datetime as dt

from conftest import write_tables

from venuespread.operators import detect, feeds
from venuespread.operators.audit import spread_audit
from venuespread.functions import display
from venuespread.plans import streams, topic
from pyspark.sql import functions as F

NOW = dt.datetime(2026, 3, 1)


def test_one_bad_field_or_price_leaves_the_message(spark):
    # Made-up messages, corrupted on purpose.
    values = [
        '{"timestamp":"2026-03-01T00:00:00","trading_pair":"P","prices":{"a":"100.5","b":101,"c":[1]}}',
        '{"timestamp":"2026-03-01T00:00:00","trading_pair":"P","prices":[1,2],"max_diff":"x"}',
        '{"trading_pair":"P"} trailing', '{"trading_pair":"P"},{"trading_pair":"Q"}', "[1]", None,
    ]
    rows = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    out = {r.msg_offset: r for r in detect.decode_messages(rows).collect()}
    assert out[0].prices == {"a": 100.5, "b": 101.0, "c": None} and out[0].trading_pair == "P"
    assert out[1].is_object and out[1].trading_pair == "P" and not out[1].prices and out[1].max_diff is None
    assert not any(out[i].is_object for i in (2, 3, 4, 5))


def test_one_bad_entry_leaves_the_response(spark):
    # Made-up bodies, corrupted on purpose.
    bodies = [
        ("kraken", '{"result":{"XBTUSDT":{"c":"oops"},"ETHUSDT":{"c":["50","1"]}}}'),
        ("kraken", '{"result":{"XBTUSDT":7,"ETHUSDT":{"c":["51","1"]}}}'),
        ("binance", '\n[{"symbol":"AUSDT","price":"1.5"}]'),
        ("binance", '[{"symbol":"AUSDT","price":"1.5"}] junk'),
    ]
    rows = [(i, NOW, ex, None, body) for i, (ex, body) in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "seq bigint, ts timestamp, exchange string, symbol string, body string")
    got = {(r.seq, r.symbol): (r.price, r.reason) for r in feeds.feed_entries(raw).collect()}
    assert got[0, "ETHUSDT"] == (50.0, None) and got[0, "XBTUSDT"][1]
    assert got[1, "ETHUSDT"] == (51.0, None) and got[1, "XBTUSDT"][1]
    assert got[2, "AUSDT"] == (1.5, None) and got[3, None][1] == "bad_shape"


def test_large_prices_and_infinite_spreads(spark):
    values = [1e17, 2.0**60, -1e16, 12.345, 1e15, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(display.two_decimals(F.col("x"))).collect()] == [v if v is None else f"{v:.2f}" for v in values]
    message = [(1, '{"timestamp":"2026-03-01T00:00:00","trading_pair":"P","prices":{"a":1,"b":2},"max_diff":Infinity,"max_diff_pct":100}')]
    decoded = detect.decode_messages(spark.createDataFrame(message, "msg_offset long, value string"))
    assert spread_audit(decoded).count() == 1


def test_nothing_to_report_is_no_rows(spark, tables_dir):
    write_tables(
        spark, tables_dir, price_messages=([(1, NOW, None)], "msg_offset long, broker_ts timestamp, value string"),
        feed_responses=([(1, NOW, "binance", None, None)], "seq long, ts timestamp, exchange string, symbol string, body string"),
        feed_symbols=([("binance", "AUSDT")], "exchange string, symbol string"), watch_pairs=([("A/USDT",)], "trading_pair string"),
    )
    for job in (topic.write_recent_set, streams.batch_metrics, streams.stream_best_venues, streams.stream_ingest_quotes, streams.stream_price_snapshots):
        assert job(spark, tables_dir).count() == 0, job.__name__
