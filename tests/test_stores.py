"""Housekeeping of the history and the recent set, on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import write_tables
from venuespread import schemas
from venuespread.operators import history
from venuespread.plans import reports
from venuespread.sources.history_store import HistoryStore
from venuespread.sources.recent_store import RecentStore

NOW = dt.datetime(2026, 3, 3)
DAY = dt.datetime(2026, 3, 1, 23, 50)


def row(minute, pair, profit, batch, day=DAY):
    ts = day + dt.timedelta(minutes=minute)
    return ts, pair, "a", "b", 1.0, 2.0, float(profit), 0.0, ts.date(), batch, ts + dt.timedelta(seconds=batch)


def stored_files(folder):
    return [p for p in folder.rglob("*.parquet") if "current" not in p.parts]


def content(df):
    return sorted(map(tuple, df.select(*schemas.HISTORY_COLUMNS).collect()))


def test_maintenance_replaces_the_log_in_use(spark, tmp_path, tables_dir):
    rows = [row(m, p, m + b, b) for m in range(0, 20, 2) for p in ("BTC/USDT", "btc/usdt", "A:B") for b in (1, 2)]
    rows += rows[:7] + [row(0, "FUTURE", 1, 1, dt.datetime(2027, 1, 1))]
    write_tables(spark, tables_dir, arb_history=(rows, schemas.HISTORY_LOG))
    counts = {r.event_date: (r.rows_before, r.rows_after, r.rows_removed) for r in reports.maintain_history(spark, tables_dir, str(tmp_path / "h")).collect()}
    per_day = {d: [r for r in rows if r[8] == d] for d in {r[8] for r in rows}}
    assert counts == {d: (len(v), len({r[:2] for r in v}), len(v) - len({r[:2] for r in v})) for d, v in per_day.items()}
    store = HistoryStore(spark, str(tmp_path / "h"))
    assert content(store.log()) == content(history.latest_versions(spark.createDataFrame(rows, schemas.HISTORY_LOG)))
    assert not list((tmp_path / "h/log").rglob("*.parquet"))


def test_batches_during_and_after_maintenance_count(spark, tmp_path, monkeypatch):
    store, other = (HistoryStore(spark, str(tmp_path / "h")) for _ in range(2))
    frame = lambda *rows: spark.createDataFrame([r[:8] for r in rows], schemas.OPPORTUNITY)
    store.write_batch(frame(row(0, "P", 1, 0), row(30, "P", 1, 0)), 5)
    resolve = history.latest_versions

    def while_folding(log):
        other.write_batch(frame(row(0, "Q", 7, 0), row(0, "P", 2, 0)), 6)  # arrives while the log is rewritten
        return resolve(log)

    monkeypatch.setattr(history, "latest_versions", while_folding)
    store.maintain()
    monkeypatch.setattr(history, "latest_versions", resolve)
    values = lambda: {(r.trading_pair, r.timestamp.minute): r.profit_pct for r in store.view().collect()}
    assert values() == {("P", 50): 2.0, ("P", 20): 1.0, ("Q", 50): 7.0}
    other.write_batch(frame(row(0, "P", 9, 0)), 4)  # older than what is stored
    other.write_batch(frame(row(30, "P", 3, 0)), 8)
    assert values() == {("P", 50): 2.0, ("P", 20): 3.0, ("Q", 50): 7.0}
    assert sum(r.rows_removed for r in store.maintain().collect()) == 3
    files = sorted(stored_files(tmp_path / "h/parts"))
    assert [r.rows_removed for r in store.maintain().collect()] == [0, 0]
    assert sorted(stored_files(tmp_path / "h/parts")) == files and store.view().count() == store.log().count() == 3


def test_a_writer_whose_generation_closed_writes_again(spark, tmp_path, monkeypatch):
    store = HistoryStore(spark, str(tmp_path / "h"))
    seen = iter([1, 2, 2, 2])
    (tmp_path / "h/log/g=2").mkdir(parents=True)
    monkeypatch.setattr(store.stored, "_open", lambda: next(seen))
    store.write_batch(spark.createDataFrame([row(0, "P", 1, 0)[:8]], schemas.OPPORTUNITY), 1)
    assert {p.parts[-5] for p in stored_files(tmp_path / "h")} == {"g=1", "g=2"}


def test_one_pair_lies_in_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = HistoryStore(spark, str(tmp_path / "h"))
        store.take_over(spark.createDataFrame([row(i / 10, f"P{i % 40:02d}", 1, 1, DAY.replace(hour=1)) for i in range(4000)], schemas.HISTORY_LOG))
        store.maintain()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.log().select(F.input_file_name().alias("f"), "trading_pair", "timestamp")
    assert files.select("f").distinct().count() >= 4
    last_hour = files.where((F.col("trading_pair") == "P07") & (F.col("timestamp") > DAY.replace(hour=7)))
    assert last_hour.count() > 0 and last_hour.select("f").distinct().count() <= 2


def test_purge_keeps_last_unexpired_writes_only(spark, tmp_path, tables_dir):
    at = lambda minutes: NOW + dt.timedelta(minutes=minutes)
    rows = [
        ("arbitrage:P:1", "old", at(-90), at(600)), ("arbitrage:P:1", "new", at(-80), at(-20)),  # the earlier write would outlive the last one
        ("session:a", "{", at(-5), at(300)), ("session:a", "{", at(-9), at(500)), ("session:A", None, at(5), at(300)),
        ("edge", "x", at(-60), NOW), ("edge2", "x", at(-60), at(1)), ("tie", "a", at(-1), at(9)), ("tie", "b", at(-1), at(9)),
    ]
    write_tables(spark, tables_dir, recent_cache=(rows, schemas.RECENT_LOG))
    left = reports.purge_recent_set(spark, tables_dir, NOW, str(tmp_path / "r"))
    want = sorted([rows[2], rows[4], rows[6], rows[8]], key=str)
    assert sorted(map(tuple, left.collect()), key=str) == want
    store = RecentStore(spark, str(tmp_path / "r"))
    files = sorted(stored_files(tmp_path / "r"))
    assert sum(spark.read.parquet(str(f)).count() for f in files) == 4
    assert sorted(map(tuple, store.purge(F.lit(NOW)).collect()), key=str) == want
    assert sorted(stored_files(tmp_path / "r")) == files  # nothing was rewritten
    store.write_entries(spark.createDataFrame([("edge2", "y", at(2), at(62))], schemas.RECENT_LOG), 1)
    assert sorted(r.payload or "" for r in store.purge(F.lit(at(10))).collect()) == ["", "y", "{"]
    assert store.purge(F.lit(at(9999))).count() == 0 == len(store.purge(F.lit(NOW)).collect())


def test_pairs_with_colons_find_their_recent_entries(spark, tables_dir):
    payload = json.dumps({"timestamp": "2026-03-02T23:30:00", "trading_pair": "A:B", "buy_exchange": "x", "sell_exchange": "y",
                          "buy_price": 1.0, "sell_price": 2.0, "profit_pct": 55.0, "volume_limit": 0.0})
    entry = ("arbitrage:A:B:2026-03-02 23:30:00", payload, NOW - dt.timedelta(minutes=5), NOW + dt.timedelta(minutes=5))
    write_tables(spark, tables_dir, arb_history=([row(0, p, 1, 1) for p in ("A:B", "B", "C")], schemas.HISTORY_LOG), recent_cache=([entry], schemas.RECENT_LOG))
    found = {r.trading_pair: (r.source, r.profit_pct) for r in reports.latest_with_fallback(spark, tables_dir, NOW).collect()}
    assert found == {"A:B": ("recent", 55.0), "B": ("history", 1.0), "C": ("history", 1.0)}


def test_counts_of_the_query_endpoints(spark, tables_dir):
    recent_row = (0, "P", 1, 1, NOW - dt.timedelta(minutes=30))
    write_tables(spark, tables_dir, arb_history=([row(*recent_row), row(0, "BTC/USDT", 1, 1, NOW - dt.timedelta(minutes=20)), row(0, "BTC/USDT", 1, 1)], schemas.HISTORY_LOG),
                 recent_cache=([], schemas.RECENT_LOG))
    counts = sorted(r["count"] for r in reports.api_result_counts(spark, tables_dir, NOW).collect())
    assert counts == [0, 1, 2]  # no live entry, one row of the pair in the last hour, two exchanges in the last day
