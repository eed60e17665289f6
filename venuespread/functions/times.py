"""Event-time parsing, tick arithmetic and the text forms of times.

Times are naive UTC.  Tick and truncation arithmetic works on epoch
microseconds, so it does not depend on the session time zone; text rendering
uses ``date_format`` and needs the session in UTC (see ``session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naive ISO-8601: date, T, time, optionally a point and one to six fraction digits.
ISO_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: Column) -> Column:
    """Timestamp of naive UTC ISO text, or null when the text does not parse."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(ISO_PARSE_FORMAT))
    return F.when(text.rlike(ISO_TEXT_PATTERN), parsed)


def floor_time(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def tick_of(ts: Column, seconds: int) -> Column:
    """The tick at which a quote taken at ``ts`` first counts.

    Ticks close every ``seconds``; a quote in ``[t - seconds, t)`` belongs to ``t``.
    """
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def truncate_to_millis(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def time_text(ts: Column, separator: str = "T") -> Column:
    """``YYYY-MM-DD<sep>HH:MM:SS`` plus ``.ffffff`` unless the fraction is zero."""
    whole = F.date_format(ts, f"yyyy-MM-dd'{separator}'HH:mm:ss")
    fraction = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    return F.when(ts.isNotNull(), F.when(
        fraction == 0, whole
    ).otherwise(F.concat(whole, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))))


def clock_text(ts: Column) -> Column:
    """``HH:MM:SS`` of a UTC timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")
