"""Exact rounding of ratios, half away from zero, to two decimal places.

Means and percentages are ratios of integer aggregates.  Rounding the double
quotient can go the wrong way at a tie (201/200 is 1.005 exactly, but the
nearest double is below it), so the rounding is done on the integers:
``hundredths = sign(num) * ((200*|num| + den) div (2*den))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x):
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def round_hundredths(num, den) -> Column:
    """num/den in whole hundredths, rounded half away from zero (NULL if den is 0 or NULL)."""
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    return F.when(d > 0, F.when(n < 0, -_int_div(F.lit(200) * F.abs(n) + d, F.lit(2) * d))
                  .otherwise(_int_div(F.lit(200) * F.abs(n) + d, F.lit(2) * d)))


def _int_div(a: Column, b: Column) -> Column:
    """Floor of a/b for a >= 0, b > 0, exact: a - (a mod b) is a multiple of b."""
    a = a.cast("long")
    b = b.cast("long")
    return F.round((a - F.pmod(a, b)) / b).cast("long")


def hundredths_to_double(h) -> Column:
    return (_c(h).cast("double") / F.lit(100.0))


def round_ratio(num, den) -> Column:
    """num/den rounded to two places, as a double."""
    return hundredths_to_double(round_hundredths(num, den))
