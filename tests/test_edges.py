"""Edge cases of decoding, detection, history versions and the recent set, on rows built here."""

import datetime as dt
import json

from conftest import write_tables
from venuespread.operators import audit, detect, history
from venuespread.plans import reports
from venuespread.sources.history_store import HistoryStore

MSG_DDL = "msg_offset bigint, broker_ts timestamp, value string"
B = dt.datetime(2026, 3, 1)


def msg(i, ts, pair, prices, **extra):
    body = {"timestamp": ts, "trading_pair": pair, "prices": prices, **extra}
    return (i, B, json.dumps(body))


def detect_rows(spark, rows):
    df = spark.createDataFrame(rows, MSG_DDL)
    return {(r.trading_pair, r.buy_exchange, r.sell_exchange, r.buy_price, r.sell_price)
            for r in detect.detect_opportunities(df).collect()}


def test_threshold_is_strict(spark):
    # 10000 -> 10001 is exactly 0.01 percent and must not pass.
    assert detect_rows(spark, [msg(1, "2026-03-01T00:00:00", "P", {"a": 10000.0, "b": 10001.0})]) == set()
    assert detect_rows(spark, [msg(1, "2026-03-01T00:00:00", "P", {"a": 10000.0, "b": 10001.5})]) == {
        ("P", "a", "b", 10000.0, 10001.5)}


def test_ties_go_to_greatest_name(spark):
    rows = [msg(1, "2026-03-01T00:00:00", "P", {"a": 1, "b": 1, "c": 2, "d": 2}),
            msg(2, "2026-03-01T00:00:01", "Q", {"a": None, "b": 1, "c": 2})]
    assert detect_rows(spark, rows) == {("P", "b", "d", 1.0, 2.0), ("Q", "b", "c", 1.0, 2.0)}


def test_zero_and_non_finite_prices(spark):
    # Prices are made up for the test, including the non-finite ones.
    rows = [msg(1, "2026-03-01T00:00:00", "Z", {"a": 0, "b": 1})]
    assert detect_rows(spark, rows) == set()
    nan_row = (2, B, '{"timestamp": "2026-03-01T00:00:02", "trading_pair": "N", '
                     '"prices": {"a": NaN, "b": 1.0, "c": Infinity, "d": 1.5}}')
    assert detect_rows(spark, [nan_row]) == {("N", "b", "d", 1.0, 1.5)}
    best = detect.best_venues(detect.venue_prices_long(detect.decode_messages(spark.createDataFrame(rows, MSG_DDL))))
    assert [r.profit_pct for r in best.collect()] == [None]


def test_messages_pool_by_key(spark):
    rows = [msg(1, "2026-03-01T00:00:00", "P", {"a": 100, "b": 101}),
            msg(2, "2026-03-01T00:00:00", "P", {"a": 103, "b": 102})]
    assert detect_rows(spark, rows) == {("P", "a", "a", 100.0, 103.0)}


def test_bad_messages_give_nothing_and_are_quarantined(spark):
    # Broken and truncated message texts below are made up for the test.
    rows = [(1, B, None), (2, B, '{"timestamp": "2026-03-01T00:00:00", "trading_pair": "P", "prices": {"a": np(1)}}'),
            (3, B, '[1, 2]'), msg(4, "2026-03-01 00:00:00", "P", {"a": 1, "b": 2}),
            msg(5, "2026-03-01T00:00:00", None, {"a": 1, "b": 2}), msg(6, "2026-03-01T00:00:00", "P", {}),
            msg(7, "2026-03-01T00:00:00", "P", {"a": None}), msg(8, "2026-03-01T00:00:00", "P", {"a": 1, "b": 2})]
    df = spark.createDataFrame(rows, MSG_DDL)
    reasons = {r.msg_offset: r.reason for r in audit.invalid_messages(detect.decode_messages(df)).collect()}
    assert reasons == {1: "null_value", 2: "bad_json", 3: "bad_json", 4: "bad_timestamp", 5: "no_pair",
                       6: "no_prices", 7: "no_prices"}
    decoded = {r.msg_offset: r for r in detect.decode_messages(df).collect()}
    assert decoded[2].trading_pair is None and decoded[2].timestamp is None
    assert detect_rows(spark, rows) == {("P", "a", "b", 1.0, 2.0)}


def test_split_snapshots_and_spread_audit(spark):
    rows = [msg(1, "2026-03-01T00:00:00", "P", {"a": 1.0, "b": 2.0}, max_diff=1.0, max_diff_pct=100.0),
            msg(2, "2026-03-01T00:00:00", "P", {"a": 1.0, "b": 2.0}, max_diff=1.0, max_diff_pct=100.0),
            msg(3, "2026-03-01T00:00:00", "P", {"c": None}),
            msg(4, "2026-03-01T00:00:05", "Q", {"a": 1.0}, max_diff=0.5, max_diff_pct=5.0),
            msg(5, "2026-03-01T00:00:06", "Q", {"a": 1.0, "b": 3.0}, max_diff=2.0, max_diff_pct=150.0)]
    decoded = detect.decode_messages(spark.createDataFrame(rows, MSG_DDL))
    split = [(r.messages, r.distinct_values, r.venues) for r in audit.split_snapshots(decoded).collect()]
    assert split == [(3, 2, 3)]
    flagged = {r.msg_offset for r in audit.spread_audit(decoded).collect()}
    assert flagged == {4, 5}


HIST_DDL = ("timestamp timestamp, trading_pair string, buy_exchange string, sell_exchange string, buy_price double, "
            "sell_price double, profit_pct double, volume_limit double, event_date date, batch_id bigint, "
            "written_at timestamp")


def hist(ts, pair, profit, batch, written, buy="a"):
    return (ts, pair, buy, "b", 1.0, 2.0, profit, 0.0, ts.date(), batch, written)


def test_history_versions(spark):
    t = dt.datetime(2026, 3, 2, 12)
    rows = [hist(t, "P", 1.0, 1, t), hist(t, "P", 2.0, 2, t), hist(t, "P", 3.0, 2, t + dt.timedelta(seconds=1)),
            hist(t, "P", 3.0, 2, t + dt.timedelta(seconds=1)), hist(t, "P", 9.0, 1, t + dt.timedelta(hours=1)),
            hist(t, "Q", 1.0, 5, t), hist(t, "Q", 1.5, 5, t)]
    view = {r.trading_pair: r.profit_pct for r in history.latest_versions(spark.createDataFrame(rows, HIST_DDL)).collect()}
    assert view == {"P": 3.0, "Q": 1.5}


def test_lookback_and_expiry_bounds(spark, tables_dir):
    now = dt.datetime(2026, 3, 3)
    hrows = [hist(now - dt.timedelta(hours=1), "BTC/USDT", 1.0, 1, now),
             hist(now + dt.timedelta(minutes=5), "BTC/USDT", 1.0, 1, now),
             hist(now - dt.timedelta(minutes=59), "BTC/USDT", -1.0, 1, now)]
    payload = json.dumps({"timestamp": "2026-03-02T23:30:00", "trading_pair": "BTC/USDT", "buy_exchange": "a",
                          "sell_exchange": "b", "buy_price": 1.0, "sell_price": 2.0, "profit_pct": 1.0,
                          "volume_limit": 0.0})
    crows = [("arbitrage:BTC/USDT:2026-03-02 23:30:00", payload, now - dt.timedelta(hours=1), now),
             ("arbitrage:ETH/USDT:2026-03-02 23:30:00", payload.replace("BTC", "ETH"), now - dt.timedelta(minutes=30),
              now + dt.timedelta(minutes=30)),
             ("session:abc", "{}", now, now + dt.timedelta(hours=1))]
    write_tables(spark, tables_dir, arb_history=(hrows, HIST_DDL),
                 recent_cache=(crows, "cache_key string, payload string, written_at timestamp, expires_at timestamp"))
    hist_rows = reports.opportunity_history(spark, tables_dir, "BTC/USDT", now=now).collect()
    assert [r.timestamp for r in hist_rows] == [now + dt.timedelta(minutes=5)]
    assert [r.cache_key for r in reports.scan_recent(spark, tables_dir, now=now).collect()] == [
        "arbitrage:ETH/USDT:2026-03-02 23:30:00"]
    for pattern, n in (("BTC*", 0), ("ETH*", 1), ("", 1), (None, 1), ("E?H/USDT", 1)):
        assert reports.current_opportunities(spark, tables_dir, now=now, min_profit=0.5,
                                             trading_pair=pattern).count() == n
    board = {r.source for r in reports.latest_with_fallback(spark, tables_dir, now=now).collect()}
    assert board == {"history"}


def test_empty_board_has_no_summary(spark, tables_dir):
    write_tables(spark, tables_dir, arb_history=([], HIST_DDL),
                 recent_cache=([], "cache_key string, payload string, written_at timestamp, expires_at timestamp"))
    assert reports.monitor_board(spark, tables_dir).count() == 0
    assert reports.board_summary(spark, tables_dir).count() == 0




def test_pair_spread_hourly(spark):
    rows = [msg(1, "2026-03-01T00:10:00", "P", {"a": 100.0, "b": 101.0}),
            msg(2, "2026-03-01T00:50:00", "P", {"a": 100.0, "b": 103.0}),
            msg(3, "2026-03-01T01:05:00", "P", {"a": 100.0, "b": None}),
            msg(4, "2026-03-01T01:06:00", "P", {"a": 50.0, "b": 51.0}),
            (5, B, None)]
    decoded = detect.decode_messages(spark.createDataFrame(rows, MSG_DDL))
    got = {(r.hour.hour, r.snapshots, r.min_spread_pct, r.avg_spread_pct, r.max_spread_pct)
           for r in audit.spread_by_hour(decoded).collect()}
    assert got == {(0, 2, 1.0, 2.0, 3.0), (1, 1, 2.0, 2.0, 2.0)}


def test_quote_gaps(spark):
    from venuespread.operators import snapshots

    t = dt.datetime(2026, 3, 1, 0, 1)
    m = dt.timedelta(minutes=1)
    rows = [("a", "P", t, 1.0), ("a", "P", t + m, 1.0), ("a", "P", t + 4 * m, 1.0), ("a", "P", t + 6 * m, 1.0),
            ("b", "P", t, 2.0), ("b", "P", t + m, 2.0)]
    per_tick = spark.createDataFrame(rows, "exchange string, trading_pair string, tick timestamp, price double")
    got = {(r.exchange, r.quoted_ticks, r.longest_gap_seconds, r.longest_gap_start)
           for r in snapshots.quote_gaps(per_tick).collect()}
    assert got == {("a", 4, 120, t + 2 * m), ("b", 2, 300, t + 2 * m)}


def test_array_feed_item_that_is_not_an_object(spark):
    from venuespread.operators import feeds

    # A made-up array body with a bare number, a null price and an item without a symbol.
    rows = [(1, B, "binance", None, '[{"symbol":"AUSDT","price":"1.5"},7,{"symbol":"BUSDT","price":null},'
                                    '{"price":"2"},{"symbol":"AUSDT","price":"1.75"}]'),
            (2, B, "binance", None, '[{"symbol":"CUSDT","price":"3"}]')]
    raw = spark.createDataFrame(rows, "seq bigint, ts timestamp, exchange string, symbol string, body string")
    entries = feeds.feed_entries(raw)
    got = sorted((r.seq, r.pos, r.symbol, r.reason) for r in entries.collect())
    assert got == [(1, 0, "AUSDT", None), (1, 1, None, "missing_field"), (1, 2, "BUSDT", "bad_price"),
                   (1, 3, None, "missing_field"), (1, 4, "AUSDT", None), (2, 0, "CUSDT", None)]
    prices = {(r.seq, r.symbol): r.price for r in feeds.parse_ticker_array(entries).collect()}
    assert prices == {(1, "AUSDT"): 1.75, (2, "CUSDT"): 3.0}
