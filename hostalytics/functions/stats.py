"""Statistical column helpers that stay exact and null-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column) -> Column:
    """Money as a decimal so sums do not depend on partition order."""
    return col.cast("decimal(18,4)")


def money_sum(col: Column, scale: int = 2) -> Column:
    return F.sum(money(col)).cast(f"decimal(18,{scale})")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation, null at zero variance or fewer than two points."""
    ok = (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0) & (F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) > 1)
    return F.when(ok, F.corr(x, y))


def adjusted_skew(col: Column) -> Column:
    """Adjusted sample skewness: population skewness * sqrt(n (n - 1)) / (n - 2)."""
    n = F.count(col).cast("double")
    return F.when(n > 2, F.skewness(col) * F.sqrt(n * (n - 1)) / (n - 2))


def weekday0(col: Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(col)
