"""Jobs against independent SQL for the same results, run by DuckDB over the same captured tables."""

import collections
import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from venuespread.plans import feeds, reports, topic

SQL = Path(__file__).resolve().parents[1] / "venuespread" / "plans" / "sql"
TABLES = ["feed_symbols", "watch_pairs", "feed_responses", "price_messages", "arb_history", "recent_cache"]

CASES = {
    "opportunities_above_threshold": topic.detect_opportunities,
    "best_venues_per_snapshot": topic.best_venues,
    "current_history_versions": reports.history_latest_view,
    "exchange_side_totals_all_time": reports.exchange_side_totals,
    "exchange_performance_last_day": reports.exchange_performance,
    "route_performance_last_day": reports.route_performance,
    "pair_history_last_hour": reports.opportunity_history,
    "newest_history_per_pair": reports.latest_per_pair,
    "stored_pairs": reports.distinct_pairs,
    "live_recent_entries": reports.scan_recent,
    "live_opportunities_min_half_percent": reports.current_opportunities,
    "newest_live_entry_per_pair": reports.latest_recent_per_pair,
    "newest_entry_with_fallback": reports.latest_with_fallback,
    "array_feed_prices": feeds.parse_ticker_array,
    "spot_feed_prices": feeds.parse_spot_object,
    "map_feed_prices": feeds.parse_ticker_map,
    "tracked_quotes": feeds.ingest_feed_responses,
    "last_price_per_minute": feeds.last_price_per_tick,
    "carried_prices_per_minute": feeds.prices_as_of,
    "quorum_snapshots_per_minute": feeds.build_snapshots,
    "board_lines_all_history": reports.history_board_lines,
    "board_of_newest_entries": reports.monitor_board,
    "message_price_entries": topic.venue_prices_long,
    "message_spreads": topic.snapshot_spread,
    "unusable_messages": topic.invalid_messages,
    "latest_price_per_venue": feeds.last_price_per_venue,
    "carried_price_maps": feeds.assemble_snapshots,
    "snapshot_opportunities_per_minute": feeds.responses_to_opportunities,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def captured(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not Path(folder).is_dir():
        pytest.skip(f"no {request.param} tables under the test data folder")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_key_order_of_ordered_reports(spark, captured):
    folder, _ = captured
    keys = [r.cache_key for r in reports.current_opportunities(spark, folder).collect()]
    assert keys == sorted(keys, reverse=True)
    times = [r.timestamp for r in reports.opportunity_history(spark, folder, hours=48).collect()]
    assert times == sorted(times, reverse=True) and times
