"""Exact rounding helpers.

Spark's ``round`` on a decimal rounds half up; on a double it rounds the
shortest decimal form of the double.  Ratios that must round half up on the
exact fraction are computed in integers here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact: (a - a % b) / b."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - a % b) / b).cast("long")


def round_ratio(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """round(num / den, scale) half up for non-negative integers; NULL when den is 0 or NULL.

    Uses (2 * num * 10^scale + den) div (2 * den), which is exact in integers.
    """
    factor = 10 ** scale
    n = num.cast("long")
    d = den.cast("long")
    scaled = F.when(d > 0, int_div(F.lit(2 * factor) * n + d, F.lit(2) * d))
    return (scaled.cast(DecimalType(precision, 0)) / F.lit(factor)).cast(DecimalType(precision, scale))


def round_half_up(col: Column, scale: int, precision: int = 38) -> Column:
    """Round a decimal half up to ``scale`` places and fix the result type."""
    return F.round(col, scale).cast(DecimalType(precision, scale))
