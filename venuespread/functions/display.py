"""Display text for prices and percentages, rounded exactly.

Two-decimal rounding here is of the exact binary value of a double, with exact
halves going to the even neighbour, as C's ``printf`` and Python's ``format``
do: 2.675 is stored as 2.67499999... and becomes ``2.67``; 0.125 is an exact
half and becomes ``0.12``.  Spark's ``format_string`` and ``bround`` round the
shortest decimal form instead and disagree on such values, so the rounding is
built from double arithmetic: the product ``x * 100`` is split exactly
(Dekker's method) to learn on which side of a representable half the true
product lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def hundredths(x: Column) -> Column:
    """round-half-even(|x| * 100) of the exact value of ``x``, as a bigint."""
    a = F.abs(x)
    p = a * F.lit(100.0)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p).cast("double")
    is_half = (p - fl) == F.lit(0.5)
    even_fl = F.pmod(fl, F.lit(2.0)) == F.lit(0.0)
    on_half = (
        F.when(err > 0, fl + 1)
        .when(err < 0, fl)
        .when(even_fl, fl)
        .otherwise(fl + 1)
    )
    return F.when(is_half, on_half).otherwise(F.rint(p)).try_cast("bigint")


def _is_negative(x: Column) -> Column:
    # atan2 tells -0.0 from 0.0, which Python also prints with a minus sign.
    return (x < 0) | ((x == 0) & (F.atan2(x, F.lit(-1.0)) < 0))


def two_decimals(x: Column) -> Column:
    """``x`` as text with exactly two decimals, no thousands separators."""
    n = hundredths(x)
    body = F.concat(
        (n / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(n, F.lit(100)).cast("string"), 2, "0"),
    )
    # From 2**53 on every double is a whole number; from 2**63 on its shortest digits are shown.
    whole = F.coalesce(F.abs(x).try_cast("bigint").cast("string"), F.abs(x).try_cast("decimal(38,0)").cast("string"))
    body = F.when(F.isnan(x), "nan").when(F.abs(x) == float("inf"), "inf").when(
        F.abs(x) < 2.0**53, body).otherwise(F.coalesce(F.concat(whole, F.lit(".00")), F.abs(x).cast("string")))
    return F.when(x.isNotNull(), F.concat(F.when(_is_negative(x), "-").otherwise(""), body))


def money_text(x: Column) -> Column:
    """``$`` then the amount to two decimals; a negative amount keeps its minus after the ``$``."""
    return F.concat(F.lit("$"), two_decimals(x))


def percent_text(x: Column) -> Column:
    """The percentage to two decimals followed by ``%``."""
    return F.concat(two_decimals(x), F.lit("%"))


def percent_value(text: Column) -> Column:
    """Read a ``12.34%`` display text back as a number."""
    return F.rtrim(text, F.lit("%")).try_cast("double")
