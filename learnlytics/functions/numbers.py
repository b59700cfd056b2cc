"""Exact rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(num: Column, den: Column, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``scale`` decimals, as ``out_type``.

    ``num`` and ``den`` are integral and ``den > 0``. The quotient is rounded with integer
    arithmetic, ``(2 |num| 10^s + den) div (2 den)``, so no intermediate rounding can move a
    value across a half. NULL when ``den`` is 0 or the value does not fit ``out_type``.
    """
    factor = 10**scale
    n = num.cast("long")
    d = den.cast("long")
    top = F.abs(n) * F.lit(2 * factor) + d
    step = d * F.lit(2)
    # (top - top mod step) / step is a whole number, so the decimal division is exact.
    q = F.when(d > 0, (top - F.pmod(top, step)).cast("decimal(38,0)") / step.cast("decimal(38,0)"))
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / F.lit(factor)).try_cast(out_type)


def tenths(score: Column) -> Column:
    """A one-decimal score as a whole number of tenths (exact)."""
    return (score * 10).cast("long")


def percent_text(ratio: Column) -> Column:
    """``ratio * 100`` rounded half-even to a whole number, comma thousands separators, then ``%``."""
    return F.concat(F.format_number(F.bround(ratio * F.lit(100), 0), 0), F.lit("%"))
