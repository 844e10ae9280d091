"""Exact arithmetic on two-place prices.

Prices carry two decimals, so sums are taken in integer cents: the result no
longer depends on the order in which partitions are combined. Means are one
correctly rounded division of the exact cent sum, and rounded report values are
computed from the exact rational with half-away-from-zero rounding, in 38-digit
decimals so no product of sums and counts can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC = T.DecimalType(38, 0)


def cents(price: Column) -> Column:
    """A two-place price as a whole number of cents."""
    return F.round(price * F.lit(100.0), 0).cast("long")


def exact_mean(cent_sum: Column, n: Column) -> Column:
    """Mean price from a cent sum and a count; NULL for no values."""
    return F.when(n > 0, cent_sum.cast("double") / (n * F.lit(100)).cast("double"))


def _dec(c: Column) -> Column:
    return c.cast(_DEC)


def round_ratio_half_away(num: Column, den: Column) -> Column:
    """Nearest integer to num / den, halves away from zero; den must be positive.

    Works on the exact integers, so a value that sits exactly on a half is
    never pushed the wrong way by binary floating point.
    """
    a = _dec(F.abs(num))
    d = _dec(den)
    n2 = a * F.lit(2) + d
    d2 = d * F.lit(2)
    q = ((n2 - (n2 % d2)) / d2).cast("long")
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def rounded_mean(cent_sum: Column, n: Column) -> Column:
    """Mean price rounded to 2 places, halves away from zero."""
    return F.when(n > 0, round_ratio_half_away(cent_sum, n) / F.lit(100.0))


def rounded_gap(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> Column:
    """mean(a) - mean(b) rounded to 2 places, from the exact means."""
    num = _dec(sum_a) * _dec(n_b) - _dec(sum_b) * _dec(n_a)
    den = _dec(n_a) * _dec(n_b)
    return F.when((n_a > 0) & (n_b > 0), round_ratio_half_away(num, den) / F.lit(100.0))


def rounded_gap_pct(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> Column:
    """100 * (mean(a) - mean(b)) / mean(b) to 1 place; NULL when mean(b) is 0."""
    num = (_dec(sum_a) * _dec(n_b) - _dec(sum_b) * _dec(n_a)) * F.lit(1000)
    den = _dec(n_a) * _dec(sum_b)
    return F.when((n_a > 0) & (n_b > 0) & (sum_b != 0), round_ratio_half_away(num, den) / F.lit(10.0))
