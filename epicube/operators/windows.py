"""Window measures over ordered series: rolling aggregates that need a full window,
running totals, trailing moving averages and differences from the previous row.

Windows are partitioned by the series key, so each series is ordered within its own
partition; a series holds one row per bucket, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLING_OPS = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


def rolling(df: DataFrame, col: str, order: str, by: list[str], size: int = 7,
            ops: tuple[str, ...] = ("sum", "avg", "min", "max"), prefix: str = "rolling_") -> DataFrame:
    """Aggregates of the last ``size`` rows per series; null unless the window holds
    ``size`` rows and all of them are non-null."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(size - 1), 0)
    full = (F.count(F.lit(1)).over(w) == size) & (F.count(col).over(w) == size)
    return df.select("*", *[F.when(full, ROLLING_OPS[op](col).over(w)).cast("double").alias(prefix + op) for op in ops])


def _zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def running_total(col: str, order: str, by: list[str]) -> Column:
    """Running sum, null as 0."""
    return F.sum(_zero(col)).over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def moving_average(col: str, order: str, by: list[str], size: int = 2) -> Column:
    """Mean of the row and up to ``size - 1`` previous rows, null as 0; short windows allowed."""
    return F.avg(_zero(col)).over(Window.partitionBy(*by).orderBy(order).rowsBetween(-(size - 1), 0))


def difference(col: str, order: str, by: list[str]) -> Column:
    """Value minus the previous row's value, null as 0, so the first row returns itself."""
    prev = F.lag(col).over(Window.partitionBy(*by).orderBy(order))
    return _zero(col) - F.coalesce(prev, F.lit(0.0))
