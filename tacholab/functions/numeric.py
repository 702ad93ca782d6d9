"""Arithmetic column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return whether the number is finite, or null for null input. NaN is false, as Spark orders it above infinity."""
    return F.abs(number) < math.inf


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(number), number)


def null_if_out_of_range(number: Column, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return F.when(number.between(*bounds), number)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round the scaled double as NumPy does. `bround` rounds the decimal representation, and differs on 1.015."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale + 0.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant.

    The built-in `corr` raises an error on a constant column in ANSI mode. Constant columns are detected by comparing
    min and max, since merging partial variances can give a non-zero result due to floating-point error.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))


def tukey_fences(q1: Column, q3: Column, k: Column | float) -> tuple[Column, Column]:
    """Return the outlier bounds `q1 - k * IQR` and `q3 + k * IQR`, where IQR is the interquartile range."""
    margin = (q3 - q1) * k
    return q1 - margin, q3 + margin
