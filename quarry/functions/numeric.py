"""Numeric column transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_below(col: Column, threshold: float, value: float = 0) -> Column:
    """Replace values under ``threshold`` with ``value``; nulls stay null."""
    return F.when(col < threshold, F.lit(value)).otherwise(col)


def round_half_up(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero.  ``round``
    works on the decimal value of the number, so 0.125 becomes 0.13."""
    return F.round(col, digits)


def mean_half_even(total: Column, count: Column, digits: int) -> Column:
    """The exact mean ``total / count`` of integers rounded to ``digits``
    decimals with halves to even, as a double.

    Done in integer arithmetic so a mean lying exactly on a half (801 / 8 =
    100.125) rounds the same way on every engine: the quotient and remainder
    of ``total * 10**digits`` by ``count`` decide the last digit.
    """
    scale = 10 ** digits
    num = total.cast("long") * F.lit(scale)
    rem = F.pmod(num, count)
    quo = ((num - rem) / count).cast("long")
    twice = rem * 2
    bumped = (F.when(twice > count, quo + 1)
               .when((twice == count) & (quo % 2 != 0), quo + 1)
               .otherwise(quo))
    return F.when(count > 0, bumped / F.lit(float(scale)))
