"""Topic and history reports against a plain-Python reading of the same tables."""

import collections
import datetime as dt
import json
import math
import re

import duckdb
import pytest

from venuespread.operators import detect
from venuespread.plans import reports, topic

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def event_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def finite(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def same(rows, want):
    a = collections.Counter(tuple(norm(x) for x in r) for r in rows)
    b = collections.Counter(tuple(norm(x) for x in r) for r in want)
    return a == b


def as_float(v):
    return float(v) if v is not None else None


def spread(obj):
    prices = obj.get("prices")
    if not isinstance(prices, dict):
        return None
    usable = [float(x) for x in prices.values() if finite(x)]
    if len(usable) < 2 or min(usable) == 0:
        return None
    return max(usable) - min(usable), (max(usable) - min(usable)) / min(usable) * 100


@pytest.fixture(scope="module", params=["sf0.01"])
def topic_rows(request, data_root):
    folder = f"{data_root}/{request.param}"
    out = {}
    for offset, value in duckdb.connect().execute(
            f"select msg_offset, value from '{folder}/price_messages.parquet'").fetchall():
        try:
            obj = json.loads(value) if value is not None else None
        except ValueError:
            obj = None
        out[offset] = (value, obj if isinstance(obj, dict) else None)
    return folder, out


def test_decode_and_long_form(spark, topic_rows):
    folder, msgs = topic_rows
    want = []
    for off, (_, o) in msgs.items():
        if o is None:
            want.append((off, None, None, None, None, None, None))
            continue
        prices = o.get("prices")
        prices = {k: as_float(x) for k, x in prices.items()} if isinstance(prices, dict) else None
        want.append((off, o.get("timestamp"), event_time(o.get("timestamp")), o.get("trading_pair"), prices,
                     as_float(o.get("max_diff")), as_float(o.get("max_diff_pct"))))
    assert same(topic.decode_snapshots(spark, folder).collect(), want)
    long = [(off, event_time(o["timestamp"]), o["trading_pair"], k, as_float(x))
            for off, (_, o) in msgs.items()
            if o and event_time(o.get("timestamp")) and o.get("trading_pair") is not None
            and isinstance(o.get("prices"), dict) for k, x in o["prices"].items()]
    assert same(topic.venue_prices_long(spark, folder).collect(), long)


def test_invalid_messages(spark, topic_rows):
    folder, msgs = topic_rows
    want = []
    for off, (v, o) in msgs.items():
        if v is None:
            want.append((off, "null_value"))
        elif o is None:
            want.append((off, "bad_json"))
        elif event_time(o.get("timestamp")) is None:
            want.append((off, "bad_timestamp"))
        elif o.get("trading_pair") is None:
            want.append((off, "no_pair"))
        elif not isinstance(o.get("prices"), dict) or not any(finite(x) for x in o["prices"].values()):
            want.append((off, "no_prices"))
    assert same(topic.invalid_messages(spark, folder).collect(), want)


def test_split_snapshots(spark, topic_rows):
    folder, msgs = topic_rows
    groups = collections.defaultdict(list)
    for off, (v, o) in msgs.items():
        if o and event_time(o.get("timestamp")) and o.get("trading_pair") is not None:
            groups[(event_time(o["timestamp"]), o["trading_pair"])].append((v, o))
    want = [(t, p, len(g), len({v for v, _ in g}),
             len({n for _, o in g if isinstance(o.get("prices"), dict) for n in o["prices"]}))
            for (t, p), g in groups.items() if len(g) >= 2]
    assert same(topic.split_snapshots(spark, folder).collect(), want)


def test_spreads_and_audit(spark, topic_rows):
    folder, msgs = topic_rows
    want = [(off, *spread(o)) for off, (_, o) in msgs.items() if o and spread(o)]
    assert same(topic.snapshot_spread(spark, folder).collect(), want)

    def differs(stated, computed):
        if computed is None:
            return stated is not None
        return stated is None or not abs(float(stated) - computed) <= 1e-9 * max(abs(float(stated)), abs(computed))

    audit = []
    for off, (_, o) in msgs.items():
        if not o:
            continue
        d, pct = spread(o) or (None, None)
        if differs(o.get("max_diff"), d) or differs(o.get("max_diff_pct"), pct):
            audit.append((off, as_float(o.get("max_diff")), as_float(o.get("max_diff_pct")), d, pct))
    assert same(topic.spread_audit(spark, folder).collect(), audit)


def stored_view(folder):
    rows = duckdb.connect().execute(
        f"select * from '{folder}/arb_history.parquet'").fetchall()
    best = {}
    for r in rows:
        key = (r[1], r[0])
        rank = (r[9], r[10], r[6])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_upsert_reconcile_and_compact(spark, topic_rows):
    folder, _ = topic_rows
    stored = stored_view(folder)
    computed = {(r.trading_pair, r.timestamp): r
                for r in detect.per_millisecond(topic.detect_opportunities(spark, folder)).collect()}
    next_batch = max(r[9] for r in stored.values()) + 1
    want = {k: (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for k, r in stored.items()}
    for k, r in computed.items():
        want[k] = (r.timestamp, r.trading_pair, r.buy_exchange, r.sell_exchange, r.buy_price, r.sell_price,
                   r.profit_pct, 0.0, r.timestamp.date(), next_batch)
    assert same(topic.upsert_history(spark, folder).collect(), list(want.values()))

    def stored_key(k):
        return (k[0], norm(k[1]))

    s = {stored_key(k): r for k, r in stored.items()}
    c = {stored_key(k): r for k, r in computed.items()}
    rec = []
    for k in set(s) | set(c):
        a, b = s.get(k), c.get(k)
        if a is None:
            rec.append((k[0], k[1], "missing", None, b.profit_pct))
        elif b is None:
            rec.append((k[0], k[1], "extra", a[6], None))
        elif (a[2], a[3], a[4], a[5]) != (b.buy_exchange, b.sell_exchange, b.buy_price, b.sell_price) or \
                abs(a[6] - b.profit_pct) > 1e-9 * max(abs(a[6]), abs(b.profit_pct)):
            rec.append((k[0], k[1], "different", a[6], b.profit_pct))
    assert same(topic.history_reconciliation(spark, folder).collect(), rec)
    assert same(reports.compact_history(spark, folder).collect(), list(stored.values()))


def test_published_messages_round_trip(spark, data_root):
    from pyspark.sql import functions as F

    from venuespread import schemas
    from venuespread.plans import feeds

    folder = f"{data_root}/sf0.01"
    published = feeds.publish_snapshots(spark, folder)
    decoded = published.select(F.from_json("value", schemas.SNAPSHOT_MESSAGE).alias("m")).select(
        F.to_timestamp("m.timestamp").alias("timestamp"), "m.trading_pair", "m.prices", "m.max_diff", "m.max_diff_pct")
    keys = {json.loads(r.value).keys().__len__() for r in published.limit(50).collect()}
    assert keys == {5}
    texts = [json.loads(r.value)["timestamp"] for r in published.limit(5).collect()]
    assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00", t) for t in texts)
    built = feeds.build_snapshots(spark, folder)

    def comparable(df):
        # Maps cannot be compared by set operations; sorted entry arrays can.
        return df.withColumn("prices", F.array_sort(F.map_entries("prices")))

    assert comparable(decoded).exceptAll(comparable(built)).count() == 0
    assert comparable(built).exceptAll(comparable(decoded)).count() == 0
    assert decoded.count() == built.count()
