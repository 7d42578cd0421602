"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in fractional days, exact to the microsecond.

    NULL when either end is NULL; negative when ``end`` precedes ``start``.
    """
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def shift_days(ts: str | Column, days: str | Column | float) -> Column:
    """Move a timestamp by a possibly fractional number of days, to the microsecond."""
    d = days if isinstance(days, Column) else F.lit(days)
    micros = F.round(d * F.lit(MICROS_PER_DAY)).cast("long")
    return F.timestamp_micros(F.unix_micros(col(ts)) + micros)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(col(c), places)


def safe_ratio(num: Column, den: Column, when_undefined: float | None = 0.0) -> Column:
    """``num / den`` with a fixed value where the ratio is undefined (zero or NULL denominator)."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if when_undefined is None:
        return ratio
    return F.coalesce(ratio, F.lit(when_undefined))


def percent_text(p: str | Column) -> Column:
    """Probability as a percentage with two decimals and a percent sign, e.g. ``37.25%``."""
    return F.format_string("%.2f%%", F.round(col(p) * 100, 2))


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)
