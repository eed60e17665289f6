"""Price text validation and finiteness checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent; "\z" is the very end, behind any line break.
PRICE_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for non-null values that are neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(INF)) & (x != F.lit(-INF))


def price_from_text(text: Column) -> Column:
    """The price a venue sent as text, or null when the text is not a finite number.

    ``NaN``, ``inf``, empty text, thousands separators and any other text are
    rejected, as are decimal texts too large to be a finite double.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(PRICE_TEXT_PATTERN) & is_finite(value), value)
