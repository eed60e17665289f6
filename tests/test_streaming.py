"""Streaming jobs against their batch counterparts, on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import write_tables
from venuespread.operators import detect
from venuespread.plans import feeds, streams, topic

MSG_DDL = "msg_offset bigint, broker_ts timestamp, value string"
RESP_DDL = "seq bigint, ts timestamp, exchange string, symbol string, body string"


def messages():
    rows, base = [], dt.datetime(2026, 3, 1)
    for i in range(60):
        ts = base + dt.timedelta(seconds=7 * i, microseconds=137 * i)
        pair = ["BTC/USDT", "ETH/USDT", "BNB/USDT"][i % 3]
        prices = {"binance": 100 + i % 5, "coinbase": 100 + (i * 7) % 4, "kraken": 100.5 + i % 2}
        value = json.dumps({"timestamp": ts.isoformat(), "trading_pair": pair, "prices": prices})
        rows.append((i, base, value))
        if i % 10 == 0:
            rows.append((1000 + i, base, value))  # a retried message
    # A null value and a truncated value, made up for the test.
    rows.append((5000, base, None))
    rows.append((5001, base, '{"timestamp": "2026-03-01T00:00:00", "trading_pair": "X", "pri'))
    return rows


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_detection_stream_equals_batch(spark, tables_dir):
    write_tables(spark, tables_dir, price_messages=(messages(), MSG_DDL))
    cols = ["timestamp", "trading_pair", "buy_exchange", "sell_exchange", "buy_price", "sell_price"]
    stream = streams.stream_detect_opportunities(spark, tables_dir)
    batch = detect.per_millisecond(topic.detect_opportunities(spark, tables_dir))
    assert rows_of(stream, cols) == rows_of(batch, cols)
    metrics = streams.batch_metrics(spark, tables_dir).collect()
    n = topic.detect_opportunities(spark, tables_dir).count()
    assert [(m.batch_id, m.rows, m.profitable_rows) for m in metrics] == [(0, n, n)]
    venues = streams.stream_best_venues(spark, tables_dir)
    assert rows_of(venues, cols) == rows_of(topic.best_venues(spark, tables_dir), cols)


def test_restart_with_replayed_batch_changes_nothing(spark, tables_dir):
    write_tables(spark, tables_dir, price_messages=(messages(), MSG_DDL))
    cols = ["timestamp", "trading_pair", "buy_exchange", "sell_exchange", "buy_price", "sell_price", "profit_pct"]
    resumed = streams.resume_detection_stream(spark, tables_dir)
    uninterrupted = streams.stream_detect_opportunities(spark, tables_dir)
    assert rows_of(resumed, cols) == rows_of(uninterrupted, cols)


def responses():
    base, rows, seq = dt.datetime(2026, 3, 1, 0, 0, 30), [], 0
    for cycle in range(8):
        ts = base + dt.timedelta(seconds=45 * cycle)
        quiet = cycle >= 3  # the map feed goes silent after three cycles
        seq += 1
        rows.append((seq, ts, "binance", None, json.dumps([{"symbol": "BTCUSDT", "price": str(100 + cycle)}])))
        seq += 1
        rows.append((seq, ts, "coinbase", "BTC-USD", json.dumps({"data": {"amount": str(101 - cycle)}})))
        if not quiet:
            seq += 1
            rows.append((seq, ts, "kraken", None, json.dumps({"result": {"XBTUSDT": {"c": [str(99.5 + cycle), "1"]}}})))
        rows.append((seq, ts, rows[-1][2], rows[-1][3], rows[-1][4]))  # a copied response
    return rows


def test_quote_ingest_and_snapshot_streams(spark, tables_dir):
    write_tables(spark, tables_dir, feed_responses=(responses(), RESP_DDL),
                 feed_symbols=([("binance", "BTCUSDT"), ("coinbase", "BTC-USD"), ("kraken", "XBTUSDT")],
                               "exchange string, symbol string"),
                 watch_pairs=([("BTC/USDT",)], "trading_pair string"))
    qcols = ["seq", "ts", "exchange", "trading_pair", "price"]
    assert rows_of(streams.stream_ingest_quotes(spark, tables_dir), qcols) == rows_of(
        feeds.ingest_feed_responses(spark, tables_dir), qcols)
    scols = ["timestamp", "trading_pair", "max_diff", "max_diff_pct"]
    streamed = streams.stream_price_snapshots(spark, tables_dir)
    last_quote = max(r[1] for r in responses())
    batch = feeds.build_snapshots(spark, tables_dir).where(
        F.col("timestamp") <= F.lit(last_quote - dt.timedelta(minutes=1)))
    assert rows_of(streamed, scols) == rows_of(batch, scols)
    kraken_ticks = [r.timestamp for r in streamed.collect() if "kraken" in r.prices]
    assert len(kraken_ticks) == streamed.count()  # the silent venue keeps its last price


def test_revision_and_late_drop(spark, tmp_path):
    """Four micro-batches: the second revises 00:00:00, the fourth is late for it and keeps 00:05:30."""
    from venuespread import schemas
    from venuespread.sources import streams as sources
    from venuespread.streaming import detection

    def value(ts, prices):
        return json.dumps({"timestamp": ts, "trading_pair": "P", "prices": prices})

    batches = [
        [value("2026-03-01T00:00:00", {"a": 100.0, "b": 101.0})],
        [value("2026-03-01T00:00:00", {"c": 99.0}), value("2026-03-01T00:05:00", {"a": 100.0, "b": 102.0})],
        [value("2026-03-01T00:06:00", {"a": 100.0, "b": 103.0})],
        [value("2026-03-01T00:00:00", {"d": 50.0}), value("2026-03-01T00:05:30", {"a": 100.0, "b": 104.0})],
    ]
    landing = str(tmp_path / "landing")
    offset = 0
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append((offset, dt.datetime(2026, 3, 1), v))
            offset += 1
        spark.createDataFrame(rows, MSG_DDL).coalesce(1).write.parquet(f"{landing}/chunk_{i:04d}")
    stores = detection.DetectionStores(str(tmp_path / "stores"))
    messages = sources.file_stream(spark, schemas.PRICE_MESSAGES, sources.landing_glob(landing), max_files_per_trigger=1)
    detection.start_detection(spark, messages, stores).awaitTermination()
    got = {(r.timestamp.minute, r.timestamp.second): (r.buy_exchange, r.sell_exchange, r.buy_price)
           for r in detection.history_view(spark, stores).collect()}
    assert got == {(0, 0): ("c", "b", 99.0), (5, 0): ("a", "b", 100.0), (6, 0): ("a", "b", 100.0),
                   (5, 30): ("a", "b", 100.0)}
    counts = {r.batch_id: r.rows for r in detection.batch_metrics(spark, stores).collect()}
    assert counts == {0: 1, 1: 2, 2: 1, 3: 1}


def test_late_quote_for_an_open_tick_counts(spark, tmp_path):
    """The second batch puts the watermark at 00:05:32; the third brings quotes for the open 00:06 and a closed tick."""
    from venuespread import schemas
    from venuespread.sources import streams as sources
    from venuespread.streaming import snapshots

    def response(seq, minute, second, exchange, price):
        ts = dt.datetime(2026, 3, 1, 0, minute, second)
        if exchange == "binance":
            return seq, ts, exchange, None, json.dumps([{"symbol": "BTCUSDT", "price": str(price)}])
        return seq, ts, exchange, "BTC-USD", json.dumps({"data": {"amount": str(price)}})

    batches = [
        [response(1, 4, 0, "binance", 100), response(2, 4, 0, "coinbase", 101)],
        [response(3, 6, 32, "binance", 102)],
        [response(4, 5, 10, "coinbase", 105), response(5, 3, 10, "coinbase", 1), response(6, 9, 0, "binance", 103)],
    ]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RESP_DDL).coalesce(1).write.parquet(f"{landing}/chunk_{i:04d}")
    stream = sources.file_stream(spark, schemas.FEED_RESPONSES, sources.landing_glob(landing), max_files_per_trigger=1)
    symbols = spark.createDataFrame([("binance", "BTCUSDT"), ("coinbase", "BTC-USD")], "exchange string, symbol string")
    pairs = spark.createDataFrame([("BTC/USDT",)], "trading_pair string")
    out = str(tmp_path / "out")
    snapshots.start_snapshot_stream(spark, stream, symbols, pairs, out, str(tmp_path / "checkpoint")).awaitTermination()
    got = {r.timestamp.minute: r.prices for r in snapshots.snapshots_table(spark, out).collect()}
    assert got == {5: {"binance": 100.0, "coinbase": 101.0}, 6: {"binance": 100.0, "coinbase": 105.0},
                   7: {"binance": 102.0, "coinbase": 105.0}, 8: {"binance": 102.0, "coinbase": 105.0}}


def test_late_rows_are_logged(spark, tables_dir):
    """The first batch puts the watermark at 00:09, which the third is held against: one of its prices is older."""
    def message(offset, minute, prices):
        value = {"timestamp": f"2026-03-01T00:{minute:02}:00", "trading_pair": "P", "prices": prices}
        return offset, dt.datetime(2026, 3, 1), json.dumps(value)

    rows = [message(0, 0, {"a": 1.0}), message(1, 10, {"a": 1.0}), message(2, 10, {"b": 1.0}), message(3, 12, {"b": 1.0}),
            message(4, 1, {"a": 1.0}), message(5, 13, {"a": 1.0, "b": 2.0})]
    write_tables(spark, tables_dir, price_messages=(rows, MSG_DDL))
    got = [tuple(r) for r in streams.stream_watermarks(spark, tables_dir, chunks=3).orderBy("batch_id").collect()]
    assert [r[:4] for r in got] == [(0, None, 2, 0), (1, dt.datetime(2026, 3, 1, 0, 9), 2, 0), (2, dt.datetime(2026, 3, 1, 0, 11), 2, 1)]
    write_tables(spark, tables_dir, price_messages=([], MSG_DDL))
    assert streams.stream_watermarks(spark, tables_dir).count() == 0
