"""Streaming snapshot building with per-series state.

Window functions cannot run on a stream, so carry-forward is a stateful
operator: ``applyInPandasWithState`` keyed by (exchange, trading_pair) keeps
the series' carried price, the last quote of every still-open tick and the next
tick to emit.  A tick is closed once the latest quote time minus the allowed
lateness reaches it; quotes for closed ticks are dropped.  Spark drops rows behind
the watermark before the operator sees them, so the watermark stays one interval
further back: every quote for an open tick then gets through.  Every series emits its price at every closed tick, changed or not:
groups without new quotes are woken by an event-time timeout set just before
their next tick, so all series of a pair emit a closed tick in the same
micro-batch.  The ``foreachBatch`` sink then assembles the emitted prices into
snapshots (a plain batch aggregation), applies the two-venue quorum and the
spread, writes them and publishes them as messages.

Keying the state by series rather than by pair spreads a hot pair over its
venues, and the per-series state stays a handful of values plus open ticks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import feeds, snapshots
from ..sources import fs, streams
from .triggers import with_trigger

FILLED_SCHEMA = "exchange string, trading_pair string, tick timestamp, price double"
STATE_SCHEMA = "next_tick long, carry double, pending string"


def quote_entries(responses: DataFrame, feed_symbols: DataFrame, watch_pairs: DataFrame) -> DataFrame:
    """Valid, subscribed, tracked entries of a response stream, with their body position.

    The batch rule "later entry in a body wins" needs no aggregation here: the
    stateful step keeps the last quote by (ts, seq, pos) anyway.
    """
    return (
        feeds.subscribed_entries(feeds.valid_entries(feeds.feed_entries(responses)), feed_symbols, watch_pairs)
        .select("exchange", "trading_pair", "ts", "seq", "pos", "price")
    )


def carry_forward(interval_seconds: int):
    """The per-series state function for ``applyInPandasWithState``."""
    step = interval_seconds * 1_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        exchange, pair = key
        wm_us = int(state.getCurrentWatermarkMs()) * 1000
        last_closed = wm_us - wm_us % step + step if wm_us > 0 else None
        if state.exists:
            next_tick, carry, pending_text = state.get
            pending = {int(k): tuple(v) for k, v in json.loads(pending_text).items()}
        else:
            next_tick, carry, pending = None, None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            ts_us = pdf["ts"].astype("datetime64[us]").astype("int64")
            tick = ts_us - ts_us % step + step
            fresh = pdf.assign(ts_us=ts_us, tick=tick)
            if last_closed is not None:
                fresh = fresh[fresh["tick"] > last_closed]
            last = fresh.sort_values(["tick", "ts_us", "seq", "pos"]).drop_duplicates("tick", keep="last")
            for t, cand in zip(last["tick"].tolist(), zip(last["ts_us"].tolist(), last["seq"].tolist(),
                                                        last["pos"].tolist(), last["price"].tolist())):
                old = pending.get(t)
                if old is None or tuple(cand[:3]) > tuple(old[:3]):
                    pending[t] = cand
        out_ticks = np.empty(0, dtype="int64")
        out_prices = np.empty(0, dtype="float64")
        start = next_tick if next_tick is not None else (min(pending) if pending else None)
        if start is not None and last_closed is not None and start <= last_closed:
            # Forward-fill the closed ticks: each takes the latest quoted tick at or before it.
            grid = np.arange(start, last_closed + 1, step, dtype="int64")
            quoted = np.array(sorted(t for t in pending if t <= last_closed), dtype="int64")
            quoted_prices = np.array([pending.pop(int(t))[3] for t in quoted], dtype="float64")
            idx = np.searchsorted(quoted, grid, side="right") - 1
            filled = np.where(idx >= 0, quoted_prices[np.maximum(idx, 0)] if len(quoted) else np.nan,
                              np.nan if carry is None else carry)
            keep = ~np.isnan(filled)
            out_ticks, out_prices = grid[keep], filled[keep]
            if len(quoted):
                carry = float(quoted_prices[-1])
            next_tick = last_closed + step
        wake = next_tick if carry is not None else (min(pending) if pending else None)
        if wake is None:
            state.remove()
        else:
            state.update((next_tick, carry, json.dumps({str(k): list(v) for k, v in pending.items()})))
            state.setTimeoutTimestamp((wake - step) // 1000 - 1)
        if len(out_ticks):
            yield pd.DataFrame({
                "exchange": exchange, "trading_pair": pair,
                "tick": pd.to_datetime(pd.Series(out_ticks, dtype="int64"), unit="us"),
                "price": out_prices,
            })

    return update


def filled_prices_stream(quotes: DataFrame, interval_seconds: int = 60, lateness: str = "1 minute") -> DataFrame:
    return (
        quotes.withWatermark("ts", f"{lateness} {interval_seconds} seconds")
        .groupBy("exchange", "trading_pair")
        .applyInPandasWithState(carry_forward(interval_seconds), FILLED_SCHEMA, STATE_SCHEMA,
                                "append", GroupStateTimeout.EventTimeTimeout)
    )


def topic_folder(out_dir: str) -> str:
    """Where a snapshot stream with ``out_dir`` publishes its messages."""
    return f"{out_dir.rstrip('/')}/topic"


def start_snapshot_stream(spark: SparkSession, responses: DataFrame, feed_symbols: DataFrame,
                          watch_pairs: DataFrame, out_dir: str, checkpoint: str,
                          interval_seconds: int = 60, lateness: str = "1 minute",
                          trigger: str = "available_now") -> StreamingQuery:
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch: persist it so the stateful step runs once.
        snaps = snapshots.with_spread(snapshots.assemble_snapshots(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tagged = snaps.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/snapshots"))
            streams.publish_to_folder(snapshots.snapshot_messages(snaps), topic_folder(out), batch_id)
        finally:
            snaps.unpersist()

    filled = filled_prices_stream(quote_entries(responses, feed_symbols, watch_pairs), interval_seconds, lateness)
    writer = filled.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def snapshots_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return fs.read_written(spark, f"{out_dir.rstrip('/')}/snapshots",
                           "timestamp timestamp, trading_pair string, prices map<string,double>, "
                           "max_diff double, max_diff_pct double")
