"""Bounded samples of labelled rows, to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_label(df: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label (all, if there are fewer), chosen by a hash of ``key``.

    Labels are few: one count for each comes to the driver.
    """
    share = F.lit(0.0)
    for value, n in df.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = F.when(F.col(label) == value, F.lit(min(1.0, rows / n))).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def held_out(key: str, folds: int, fold: int):
    """Whether a row belongs to the part that models never learn from: by the CRC-32 of its key's text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
