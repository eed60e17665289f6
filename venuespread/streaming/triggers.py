"""How often a stream runs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``available_now`` drains what is there and stops, ``once`` runs one micro-batch, an interval runs on."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)
