"""Streaming jobs over captured tables replayed as file streams.

Each job starts its query with an available-now trigger, waits for it to
drain the input, and returns the sink's table.  Checkpoints and sinks live in a
fresh folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import ensure_utc, fresh_folder, prefer_rocksdb_state
from ..sources import fs, streams
from ..sources.tables import read_table
from ..streaming import detection, ingest, live, progress, snapshots, venues


def _detect(spark: SparkSession, tables_dir: str) -> detection.DetectionStores:
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    stores = detection.DetectionStores(fresh_folder(spark, "detection"))
    messages = streams.table_stream(spark, tables_dir, "price_messages", schemas.PRICE_MESSAGES)
    detection.start_detection(spark, messages, stores).awaitTermination()
    return stores


def stream_detect_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection on the topic stream into history and the recent set; returns the final history view."""
    return detection.history_view(spark, _detect(spark, tables_dir))


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunity rows and recent-set rows written by every micro-batch of the detection stream."""
    return detection.batch_metrics(spark, _detect(spark, tables_dir))


def resume_detection_stream(spark: SparkSession, tables_dir: str, chunks: int = 3) -> DataFrame:
    """Recovery drill: stop the detection stream after its first batch and resume it with that batch replayed.

    The topic is staged into ``chunks`` offset ranges, each of which becomes one
    micro-batch.  The first run sees only the first range; its commit record is
    then withdrawn, as if the query had died after writing but before
    committing, and the query restarts from its checkpoint and runs that batch
    again.  The other ranges land and are taken in one by one.  Returns the final
    history view, which must equal that of an uninterrupted run.
    """
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    root = fresh_folder(spark, "detection-drill")
    stores = detection.DetectionStores(f"{root}/stores")
    landing = f"{root}/landing"
    topic = read_table(spark, tables_dir, "price_messages")

    def run() -> None:
        messages = streams.file_stream(spark, schemas.PRICE_MESSAGES, streams.landing_glob(landing))
        detection.start_detection(spark, messages, stores, trigger="once").awaitTermination()

    for i, bounds in enumerate(streams.chunk_bounds(topic, "msg_offset", chunks)):
        streams.stage_chunk(topic, landing, "msg_offset", bounds, i)
        run()
        if i == 0:
            fs.delete_own_file(spark, f"{stores.checkpoint}/commits/0")
            run()
    return detection.history_view(spark, stores)


def stream_best_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-mode best venues per snapshot key; returns the last emitted row per key."""
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    root = fresh_folder(spark, "best-venues")
    messages = streams.table_stream(spark, tables_dir, "price_messages", schemas.PRICE_MESSAGES)
    venues.start_best_venues(spark, messages, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return venues.latest_emitted(spark, f"{root}/out")


def stream_watermarks(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """How the watermark of the topic stream moves, what it drops as late and how much state it keeps.

    The topic arrives in ``chunks`` offset ranges, one micro-batch each; each batch
    gives a row.
    """
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    root = fresh_folder(spark, "watermarks")
    topic = read_table(spark, tables_dir, "price_messages")
    log = progress.ProgressLog(spark, f"{root}/progress")
    spark.streams.addListener(log)
    try:
        for i, bounds in enumerate(streams.chunk_bounds(topic, "msg_offset", chunks)):
            streams.stage_chunk(topic, f"{root}/landing", "msg_offset", bounds, i)
            messages = streams.file_stream(spark, schemas.PRICE_MESSAGES, streams.landing_glob(f"{root}/landing"))
            query = venues.start_best_venues(spark, messages, f"{root}/out", f"{root}/checkpoint", trigger="once")
            query.awaitTermination()
            if not log.wait(query):
                raise TimeoutError("no news of the stream's batches")
    finally:
        spark.streams.removeListener(log)
    return progress.logged_batches(spark, log.folder).select("batch_id", "watermark", "input_rows", "late_rows", "state_rows")


def stream_ingest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous quote ingest from captured responses; returns the appended quotes table."""
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    root = fresh_folder(spark, "quote-ingest")
    responses = streams.table_stream(spark, tables_dir, "feed_responses", schemas.FEED_RESPONSES)
    ingest.start_quote_ingest(spark, responses, read_table(spark, tables_dir, "feed_symbols"),
                              read_table(spark, tables_dir, "watch_pairs"),
                              f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return ingest.quotes_table(spark, f"{root}/out")


def stream_price_snapshots(spark: SparkSession, tables_dir: str, interval_seconds: int = 60) -> DataFrame:
    """Stateful snapshot building from the response stream; returns the snapshots emitted for closed ticks."""
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    root = fresh_folder(spark, "snapshot-stream")
    responses = streams.table_stream(spark, tables_dir, "feed_responses", schemas.FEED_RESPONSES)
    snapshots.start_snapshot_stream(spark, responses, read_table(spark, tables_dir, "feed_symbols"),
                                    read_table(spark, tables_dir, "watch_pairs"),
                                    f"{root}/out", f"{root}/checkpoint", interval_seconds).awaitTermination()
    return snapshots.snapshots_table(spark, f"{root}/out")


def run_live_detection(spark: SparkSession, tables_dir: str, interval_seconds: int = 60) -> DataFrame:
    """The whole live system over the captured responses, stopped once it has caught up with them.

    Returns the final history view.  To keep it running on new responses, start a
    ``streaming.live.LiveDetection`` and wait instead.
    """
    ensure_utc(spark)
    prefer_rocksdb_state(spark)
    responses = streams.table_stream(spark, tables_dir, "feed_responses", schemas.FEED_RESPONSES)
    system = live.LiveDetection(spark, responses, read_table(spark, tables_dir, "feed_symbols"), read_table(spark, tables_dir, "watch_pairs"),
                                fresh_folder(spark, "live-detection"), interval_seconds)
    try:
        system.start().catch_up()
    finally:
        system.stop()
    return system.history()
