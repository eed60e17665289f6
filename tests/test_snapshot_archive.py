"""The snapshot archive against a plain-Python merge of the messages, in one run and in several."""

import datetime as dt
import json
import math

import pytest

from venuespread.operators import audit, detect
from venuespread.sources.snapshot_archive import SnapshotArchive

DDL = "msg_offset long, broker_ts timestamp, value string"


def rows():
    """Made-up messages: split, late, repeated and unusable ones."""
    def value(minute, prices, pair="P"):
        return json.dumps({"timestamp": f"2026-03-0{1 + minute // 60}T00:{minute % 60:02}:00", "trading_pair": pair, "prices": prices, "max_diff": 7.0})

    values = [
        value(0, {"a": 1.0, "b": 2.0}), value(0, {"c": 3.0}), value(1, {"a": 0.0, "b": 5.0}), None, "{", value(2, {"a": None}),
        value(0, {"a": None, "b": 4.0}), value(61, {"a": 1.5}), value(61, {"a": 1.5}), value(1, {"a": 2.0}, "Q"),
        '{"timestamp": "2026-03-01T00:05:00", "trading_pair": "P", "prices": {"a": 1.0, "b": 3.0, "a": 2.0}}', value(0, {"d": 0.5}),
    ]
    return [(i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]


def expected(messages):
    found = {}
    for _, _, value in messages:
        try:
            m = json.loads(value or "")
        except ValueError:
            continue
        for venue, price in m["prices"].items():
            if price is not None and math.isfinite(price):
                found.setdefault((dt.datetime.fromisoformat(m["timestamp"]), m["trading_pair"]), {})[venue] = price
    out = {}
    for key, prices in found.items():
        low, high = min(prices.values()), max(prices.values())
        gap = high - low if len(prices) > 1 else None
        out[key] = prices, gap, None if gap is None or low == 0 else pytest.approx(gap / low * 100)
    return out


@pytest.mark.parametrize("ends", [[12], [1, 5, 6, 6, 12]])
def test_runs_add_up(spark, tmp_path, ends):
    archive = SnapshotArchive(spark, str(tmp_path / "archive"))
    assert archive.snapshots().count() == 0 and archive.last_offset() is None
    messages, before = rows(), 0
    for end in ends:
        assert archive.extend(spark.createDataFrame(messages[:end], DDL)) == (end > before)
        before = end
    # Messages that the topic has dropped stay archived.
    assert not archive.extend(spark.createDataFrame(messages[11:], DDL))
    got = {(r.timestamp, r.trading_pair): (r.prices, r.max_diff, r.max_diff_pct) for r in archive.snapshots().collect()}
    assert got == expected(messages)
    bad = audit.invalid_messages(detect.decode_messages(spark.createDataFrame(messages, DDL)))
    assert sorted(archive.quarantine().collect()) == sorted(bad.collect())
