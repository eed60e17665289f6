"""Leading venues, delayed trades and price spikes against plain-Python readings of the tables."""

import bisect
import datetime as dt
import json
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from conftest import write_tables

from venuespread.operators import snapshots
from venuespread.plans import feeds, topic

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    return folder


def test_long_series_are_filled_across_parts(spark, monkeypatch):
    """Quotes on a part's first tick, in neighbouring parts and after parts without any."""
    monkeypatch.setattr(snapshots, "TICKS_PER_PART", 5)
    start = dt.datetime(2026, 3, 1)
    quoted = {("a", "P"): [0, 1, 5, 9, 10, 31], ("b", "P"): [3, 24], ("c", "P"): [33], ("a", "Q"): [7]}
    rows = [(*series, start + n * MINUTE, float(n)) for series, ticks in quoted.items() for n in ticks]
    per_tick = spark.createDataFrame(rows, "exchange string, trading_pair string, tick timestamp, price double")
    expected = sorted((start + n * MINUTE, pair, venue, float(max(t for t in ticks if t <= n)))
                      for (venue, pair), ticks in quoted.items() for n in range(ticks[0], 34))
    assert sorted(tuple(r) for r in snapshots.prices_as_of(per_tick).collect()) == expected
    assert snapshots.prices_as_of(per_tick.limit(0)).count() == 0


def test_lead_and_lag(spark, tables):
    prices = {(r.trading_pair, r.exchange, r.tick): r.price for r in feeds.prices_as_of(spark, tables).collect()}
    changes = defaultdict(dict)
    for (pair, venue, tick), price in prices.items():
        if (pair, venue, tick - MINUTE) in prices:
            changes[pair, venue][tick] = price - prices[pair, venue, tick - MINUTE]
    expected = {}
    for (pair, leader), x in changes.items():
        for (other, follower), y in changes.items():
            for lag in range(11) if pair == other and leader != follower else ():
                both = [(v, y[t + lag * MINUTE]) for t, v in x.items() if t + lag * MINUTE in y]
                if both:
                    varied = all(len(set(side)) > 1 for side in zip(*both, strict=True))
                    expected[pair, leader, follower, lag] = len(both), statistics.correlation(*zip(*both, strict=True)) if varied else None
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in feeds.venue_lead_lag(spark, tables).collect()}
    assert rows.keys() == expected.keys()
    for key, (n, correlation) in expected.items():
        assert rows[key] == (n, correlation if correlation is None else pytest.approx(correlation, abs=1e-9)), key


def delayed(long_prices, opportunities):
    prices = defaultdict(lambda: defaultdict(list))
    for r in long_prices:
        if r.price is not None and math.isfinite(r.price) and r.price > 0:
            prices[r.trading_pair, r.exchange][r.event_time].append(r.price)
    order, found = {k: sorted(series) for k, series in prices.items()}, defaultdict(list)
    for o in opportunities:
        for delay in (10, 60, 600, 3600):
            sides = []
            for venue, choose in ((o.buy_exchange, min), (o.sell_exchange, max)):
                times = order[o.trading_pair, venue]
                last = times[bisect.bisect_right(times, o.timestamp + dt.timedelta(seconds=delay)) - 1]
                sides += [choose(prices[o.trading_pair, venue][last])] if last > o.timestamp else []
            if len(sides) == 2:
                found[o.trading_pair, delay].append((o.profit_pct, (sides[1] - sides[0]) / sides[0] * 100))
    return {k: (len(v), statistics.fmean(b for b, _ in v), statistics.fmean(a for _, a in v), sum(a > 0.01 for _, a in v)) for k, v in found.items()}


def test_profit_after_delay(spark, tables):
    expected = delayed(topic.venue_prices_long(spark, tables).collect(), topic.detect_opportunities(spark, tables).collect())
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in topic.profit_after_delay(spark, tables).collect()}
    assert expected and rows.keys() == expected.keys()
    for key, values in expected.items():
        assert rows[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_delays_end_exactly_and_cross_hours(spark, tables_dir):
    """Prices at the very end of a delay, in the next hour, below zero, and several at one moment."""
    start = dt.datetime(2026, 3, 1, 0, 59, 55)
    prices = [(0, {"a": 100, "b": 102}), (10, {"a": 101}), (10, {"a": 99, "b": 103}), (60, {"a": -5}), (3600, {"b": 90}), (3700, {"a": 100, "b": 103})]
    rows = [(i, start, json.dumps({"timestamp": (start + dt.timedelta(seconds=s)).isoformat(), "trading_pair": "P", "prices": p}))
            for i, (s, p) in enumerate(prices)]
    write_tables(spark, tables_dir, price_messages=(rows, "msg_offset long, broker_ts timestamp, value string"))
    expected = delayed(topic.venue_prices_long(spark, tables_dir).collect(), topic.detect_opportunities(spark, tables_dir).collect())
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in topic.profit_after_delay(spark, tables_dir).collect()}
    assert rows.keys() == expected.keys() == {("P", d) for d in (10, 60, 600, 3600)}
    assert all(rows[k] == pytest.approx(v) for k, v in expected.items())


def spikes(quotes, opportunities):
    series, held = defaultdict(list), {}
    for q in sorted(quotes, key=lambda q: (q.ts, q.seq)):
        held[q.exchange, q.trading_pair, q.ts.replace(second=0, microsecond=0) + MINUTE] = q.seq
        if q.price > 0:
            series[q.exchange, q.trading_pair].append(q)
    first = {}
    for venue, pair, tick in held:
        first[venue, pair] = min(tick, first.get((venue, pair), tick))
    used = Counter()
    for o in opportunities:
        for venue in {o.buy_exchange, o.sell_exchange}:
            tick = o.timestamp
            while (venue, o.trading_pair, tick) not in held and tick > first[venue, o.trading_pair]:
                tick -= MINUTE
            used[held[venue, o.trading_pair, tick], o.trading_pair] += 1
    out = set()
    for (venue, pair), line in series.items():
        for a, q, b in zip(line, line[1:], line[2:], strict=False):
            off = [(q.price - n.price) / n.price * 100 for n in (a, b)]
            if min(off) > 1 or max(off) < -1:
                out.add((venue, pair, q.seq, q.ts, q.price, a.price, b.price, used[q.seq, pair]))
    return out


def test_price_spikes(spark, tables):
    expected = spikes(feeds.quotes(spark, tables).collect(), feeds.responses_to_opportunities(spark, tables).collect())
    rows = feeds.price_spikes(spark, tables).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_spikes_at_the_edges_of_days(spark, tables_dir):
    """Made-up prices: a spike is the only quote of its day, another is replaced within its minute."""
    start = dt.datetime(2026, 3, 1, 12)
    prices = [(0, 100), (24, 110), (49, 100), (50, 100), (50.001, 90), (50.002, 101), (51, 0), (52, 100), (53, 120)]
    rows = [(i, start + dt.timedelta(hours=h), "binance", None, json.dumps([{"symbol": "BTCUSDT", "price": str(p)}])) for i, (h, p) in enumerate(prices)]
    rows += [(99, start, "coinbase", "BTC-USD", json.dumps({"data": {"amount": "100"}}))]
    write_tables(spark, tables_dir, feed_responses=(rows, "seq long, ts timestamp, exchange string, symbol string, body string"),
                 feed_symbols=([("binance", "BTCUSDT"), ("coinbase", "BTC-USD")], "exchange string, symbol string"),
                 watch_pairs=([("BTC/USDT",)], "trading_pair string"))
    expected = spikes(feeds.quotes(spark, tables_dir).collect(), feeds.responses_to_opportunities(spark, tables_dir).collect())
    rows = {tuple(r) for r in feeds.price_spikes(spark, tables_dir).collect()}
    assert rows == expected and {(r[2], r[7]) for r in rows} == {(1, 25 * 60), (4, 0)}
