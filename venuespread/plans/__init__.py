"""End-to-end jobs: each reads a folder of captured tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults.  Report jobs take ``now`` explicitly; its default is the as-of time
of the captured window the jobs replay (``CAPTURE_AS_OF``).  Jobs that write a
table, a quarantine or a stream's state do so in a fresh folder under the
session's shared ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of the captured two-day window: reports over the capture are taken as of this time.
CAPTURE_AS_OF = "2026-03-03 00:00:00"


def as_time(now: str | _dt.datetime | None) -> Column:
    """A UTC timestamp literal for ``now`` (text ``YYYY-MM-DD HH:MM:SS`` or a datetime)."""
    if now is None:
        now = CAPTURE_AS_OF
    if isinstance(now, _dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(now))
