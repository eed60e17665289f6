"""The live system against the batch jobs, and stopped at awkward moments."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from conftest import write_tables
from test_streaming import RESP_DDL, responses, rows_of
from venuespread import schemas
from venuespread.plans import feeds, streams
from venuespread.sources import streams as sources
from venuespread.streaming.live import LiveDetection

SYMBOLS = [("binance", "BTCUSDT"), ("coinbase", "BTC-USD"), ("kraken", "XBTUSDT")]
COLUMNS = schemas.OPPORTUNITY_COLUMNS


def test_equals_batch_up_to_the_watermark(spark, tables_dir):
    # A truncated body, made up for the test.
    rows = [*responses(), (900, dt.datetime(2026, 3, 1, 0, 1), "binance", None, '[{"symbol": "BTC')]
    write_tables(spark, tables_dir, feed_responses=(rows, RESP_DDL), feed_symbols=(SYMBOLS, "exchange string, symbol string"),
                 watch_pairs=([("BTC/USDT",)], "trading_pair string"))
    closed = max(r[1] for r in rows) - dt.timedelta(minutes=1)
    batch = feeds.responses_to_opportunities(spark, tables_dir)
    live = rows_of(streams.run_live_detection(spark, tables_dir), COLUMNS)
    assert live == rows_of(batch.where(F.col("timestamp") <= F.lit(closed)), COLUMNS) and live


def forget_last_commit(checkpoint):
    """As if the query had died after it wrote a batch and before it noted that."""
    last = max((Path(checkpoint) / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def test_stops_at_any_point_change_nothing(spark, tmp_path):
    rows = responses()
    day = dt.timedelta(days=1)
    rows += [(500 + r[0], r[1] + day, *r[2:]) for r in rows[:6]]  # a batch of snapshots that spans a day
    rows.append((800, rows[-1][1], "coinbase", "BTC-USD", json.dumps({"data": {}})))  # no amount
    chunks = [rows[:9], rows[9:16], rows[16:]]
    symbols = spark.createDataFrame(SYMBOLS, "exchange string, symbol string")
    pairs = spark.createDataFrame([("BTC/USDT",)], "trading_pair string")

    def system(name):
        stream = sources.file_stream(spark, schemas.FEED_RESPONSES, sources.landing_glob(str(tmp_path / name / "landing")))
        return LiveDetection(spark, stream, symbols, pairs, str(tmp_path / name), trigger="0 seconds")

    def arrive(name, i):
        spark.createDataFrame(chunks[i], RESP_DDL).coalesce(1).write.parquet(str(tmp_path / name / f"landing/chunk_{i}"))

    arrive("steady", 0)
    steady = system("steady").start()
    for i in range(3):
        if i:
            arrive("steady", i)
        steady.catch_up()
    steady.stop()

    arrive("stopped", 0)
    stopped = system("stopped").start()
    stopped.catch_up()
    stopped.stop()
    forget_last_commit(tmp_path / "stopped/snapshots/checkpoint")  # published, but not noted
    arrive("stopped", 1)
    stopped = system("stopped").start()
    for query in stopped.queries[:2]:
        query.processAllAvailable()
    stopped.stop()  # detection may not have read what was published
    arrive("stopped", 2)
    stopped = system("stopped").start()
    stopped.catch_up()
    stopped.stop()
    forget_last_commit(tmp_path / "stopped/detection/checkpoint")  # stored, but not noted
    stopped = system("stopped").start()
    stopped.catch_up()
    stopped.stop()

    assert rows_of(stopped.history(), COLUMNS) == rows_of(steady.history(), COLUMNS)
    published = spark.read.text(str(tmp_path / "stopped/snapshots/topic/batch_*"))
    values = [json.loads(r.value) for r in published.collect()]
    keys = {(v["timestamp"], v["trading_pair"]) for v in values}
    assert len(keys) == len(values) > 1400
    profitable = {v["timestamp"] for v in values if v["max_diff_pct"] > 0.01}
    assert {r.timestamp.isoformat() for r in stopped.history().collect()} == profitable
    assert [(r.seq, r.reason) for r in stopped.rejected().collect()] == [(r.seq, r.reason) for r in steady.rejected().collect()] == [(800, "bad_shape")]
