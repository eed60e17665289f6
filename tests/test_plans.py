"""Plan shape: no Python in batch plans, one JSON parse per row, filters reaching the scan."""

import pytest

from venuespread.plans import feeds, reports, topic


def physical(df):
    """The physical plan as planned (before adaptive re-planning adds a second copy)."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [topic.detect_opportunities, topic.best_venues, topic.spread_audit,
                                 topic.split_snapshots, reports.scan_recent, reports.current_opportunities])
def test_one_parse_and_no_python(spark, small, job):
    plan = physical(job(spark, small))
    assert plan.count("from_json(ArrayType") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feed_plans_have_no_python(spark, small):
    for job in (feeds.ingest_feed_responses, feeds.prices_as_of, feeds.feed_health_hourly):
        plan = physical(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feed_health_shuffles_responses_not_items(spark, small):
    shuffles = [line for line in physical(feeds.feed_health_hourly(spark, small)).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("pos#" in line for line in shuffles)


def test_only_messages_of_split_keys_are_taken_apart(spark, small):
    plan = physical(topic.split_snapshots(spark, small))
    assert "Window" in plan and plan.index("Generate explode") < plan.index("Window")


def test_history_filters_reach_the_scan(spark, small):
    plan = physical(reports.opportunity_history(spark, small, "BTC/USDT"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(trading_pair,BTC/USDT)" in scan and "GreaterThan(t" in scan
    plan = physical(reports.scan_recent(spark, small))
    assert "StringStartsWith(cache_key,arbitrage:)" in plan


def test_own_history_store_prunes_date_partitions(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from venuespread.sources.history_store import HistoryStore

    days = [dt.datetime(2026, 3, d, 12) for d in (1, 2, 3)]
    opps = spark.createDataFrame(
        [(t, "P", "a", "b", 1.0, 2.0, 100.0, 0.0) for t in days],
        "timestamp timestamp, trading_pair string, buy_exchange string, sell_exchange string, buy_price double, "
        "sell_price double, profit_pct double, volume_limit double")
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.write_batch(opps, 0)
    since = F.lit(dt.datetime(2026, 3, 2, 13))
    view = store.view(since)
    assert [r.timestamp for r in view.collect()] == [days[2]]
    scan = [line for line in physical(view).splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(event_date" in scan and "event_date" in scan.split("PartitionFilters")[1]
