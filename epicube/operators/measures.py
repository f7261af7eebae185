"""Measures over the fact table.

Every measure carries its own row filter ``p`` and all measures of a query are computed
in one aggregate over one scan. A measure is null when no row of the group matches,
except counts of points, which are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_sum(p: Column, col: str = "val_sum") -> Column:
    return F.sum(F.when(p, F.col(col)))


def measure_count(p: Column) -> Column:
    """Number of points (not of stored rows); 0 when none match."""
    return F.coalesce(F.sum(F.when(p, F.col("n"))), F.lit(0)).cast("long")


def measure_avg(p: Column) -> Column:
    return F.try_divide(measure_sum(p), F.sum(F.when(p, F.col("n"))))


def measure_min_row(p: Column) -> Column:
    """Least stored-row sum."""
    return F.min(F.when(p, F.col("val_sum")))


def measure_max_row(p: Column) -> Column:
    """Greatest stored-row sum."""
    return F.max(F.when(p, F.col("val_sum")))


def measure_point_max(p: Column) -> Column:
    """Greatest single point."""
    return F.max(F.when(p, F.col("val_max")))


def measure_count_distinct(dim: str, p: Column) -> Column:
    """Exact distinct non-missing values; null when no row matches."""
    return F.when(F.bool_or(p), F.count_distinct(F.when(p, F.col(dim))))


def measure_avg_over_time(p: Column, date_col: str = "date") -> Column:
    """sum / (1 + days between the first and last matching date)."""
    days = F.datediff(F.max(F.when(p, F.col(date_col))), F.min(F.when(p, F.col(date_col)))) + 1
    return F.try_divide(measure_sum(p), days)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either is null."""
    return F.when(den != 0, F.try_divide(num, den))


def formula_part(p: Column) -> tuple[Column, Column]:
    """(value with absent as 0, presence flag) of a sum used inside a formula."""
    return F.coalesce(measure_sum(p), F.lit(0.0)), F.bool_or(p)


def rollup(points: DataFrame, keys: list[str], val: str = "val") -> DataFrame:
    """Identical points (equal on ``keys``, nulls grouping together) rolled into n, val_sum,
    val_min and val_max. Partial aggregation per task precedes the shuffle."""
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(val).alias("val_sum"), F.min(val).alias("val_min"), F.max(val).alias("val_max"),
    )


def last_value(facts: DataFrame, keys: list[str], p: Column, ops: tuple[str, ...] = ("sum",),
               date_col: str = "date") -> DataFrame:
    """(keys..., last_date, last_<op>...): measures over all matching rows of each group's
    latest matching date. Rows are first reduced per (group, date), then ``max_by`` picks
    the latest date's values, so no group is ever sorted as a whole."""
    per_day = facts.filter(p).groupBy(*keys, date_col).agg(
        F.sum("val_sum").alias("s"), F.sum("n").alias("c"), F.min("val_sum").alias("lo"), F.max("val_max").alias("hi"),
    )
    value = {"sum": F.col("s"), "count": F.col("c"), "avg": F.try_divide("s", "c"), "min": F.col("lo"), "max": F.col("hi")}
    return per_day.groupBy(*keys).agg(
        F.max(date_col).alias("last_date"), *[F.max_by(value[op], date_col).alias(f"last_{op}") for op in ops]
    )
