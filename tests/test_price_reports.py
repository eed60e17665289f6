"""Episodes, price bars, price bias and lateness against plain-Python readings of the tables."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest

from venuespread.operators import detect
from venuespread.plans import feeds, topic
from venuespread.sources.tables import read_table

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    return folder


def test_price_bars_and_last_prices(spark, tables):
    quotes = sorted(feeds.quotes(spark, tables).collect(), key=lambda r: (r.ts, r.seq))
    hours, ticks = defaultdict(list), {}
    for q in quotes:
        hours[q.exchange, q.trading_pair, q.ts.replace(minute=0, second=0, microsecond=0)].append(q.price)
        ticks[q.exchange, q.trading_pair, q.ts.replace(second=0, microsecond=0) + MINUTE] = q.price
    expected = {k: (p[0], max(p), min(p), p[-1], len(p)) for k, p in hours.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in feeds.venue_price_bars(spark, tables).collect()} == expected
    assert {tuple(r)[:3]: r.price for r in feeds.last_price_per_tick(spark, tables).collect()} == ticks


def test_episodes(spark, tables):
    fresh = {(q.exchange, q.trading_pair, q.ts.replace(second=0, microsecond=0) + MINUTE) for q in feeds.quotes(spark, tables).collect()}
    runs, last = [], {}
    for o in sorted(feeds.responses_to_opportunities(spark, tables).collect(), key=lambda o: o.timestamp):
        run = last.get(o.trading_pair)
        if not run or run[-1].timestamp + MINUTE != o.timestamp or run[-1][2:4] != o[2:4]:
            runs.append(run := [])
            last[o.trading_pair] = run
        run.append(o)
    expected = {
        (r[0].trading_pair, r[0].timestamp, r[-1].timestamp, r[0].buy_exchange, r[0].sell_exchange, len(r),
         sum((o.buy_exchange, o.trading_pair, o.timestamp) in fresh and (o.sell_exchange, o.trading_pair, o.timestamp) in fresh for o in r),
         max(o.profit_pct for o in r))
        for r in runs
    }
    assert {tuple(r) for r in feeds.opportunity_episodes(spark, tables).collect()} == expected


def test_price_bias(spark, tables):
    messages = {r.value: r for r in detect.decode_messages(read_table(spark, tables, "price_messages")).collect() if r.event_time and r.trading_pair is not None}
    found = defaultdict(list)
    for m in messages.values():
        usable = {v: p for v, p in (m.prices or {}).items() if p is not None and math.isfinite(p) and p > 0}
        for venue, p in usable.items():
            if len(usable) > 1:
                mean = statistics.fmean(q for v, q in usable.items() if v != venue)
                found[m.trading_pair, venue].append((p - mean) / mean * 100)
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in topic.venue_price_bias(spark, tables).collect()}
    assert rows.keys() == found.keys()
    for key, pct in found.items():
        n, mean, deviation = rows[key]
        assert n == len(pct) and mean == pytest.approx(statistics.fmean(pct), rel=1e-7, abs=1e-9)
        assert deviation == (pytest.approx(statistics.stdev(pct), rel=1e-7, abs=1e-9) if n > 1 else None)


def test_lateness(spark, tables):
    messages = detect.decode_messages(read_table(spark, tables, "price_messages"), keep=["broker_ts"]).where("event_time is not null")
    counts, newest = defaultdict(int), None
    for m in sorted(messages.collect(), key=lambda m: (m.broker_ts, m.msg_offset)):
        late = max(dt.timedelta(0), newest - m.event_time) if newest else dt.timedelta(0)
        counts[-(-late // MINUTE) if late % MINUTE == dt.timedelta(0) else late // MINUTE + 1] += 1
        newest = max(newest or m.event_time, m.event_time)
    expected = {(k, n, sum(m for j, m in counts.items() if j > k)) for k, n in counts.items()}
    assert {tuple(r) for r in topic.message_lateness(spark, tables).collect()} == expected
