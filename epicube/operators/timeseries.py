"""Time-series preparation: carrying stock values forward, daily counts with running
totals, and gap filling.

Every expansion runs per group over that group's own date range (``sequence``), so the
rows produced grow with days covered, and no cross product with a calendar is built.
Groups are matched null-safely: a missing key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe(left: str, right: str, keys: list[str]) -> Column:
    """Null-safe equality of ``keys`` between two aliased sides."""
    cond = None
    for k in keys:
        t = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = t if cond is None else cond & t
    return cond


def carry_forward(obs: DataFrame, keys: list[str], last: Column, value: str = "val", date_col: str = "date") -> DataFrame:
    """One row per group and day from the group's first observation through ``last`` (a
    column, so it may differ per group): the value of the latest observation on or before
    that day. An observation on a day replaces the carried value."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    spans = obs.withColumn("_last", last).withColumn(
        "_until", F.least(F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), F.col("_last")), F.col("_last"))
    ).filter(F.col("_until") >= F.col(date_col))
    return spans.select(*keys, F.explode(F.sequence(date_col, "_until")).alias(date_col), value)


def daily_with_running_total(records: DataFrame, keys: list[str], count: str = "records",
                             date_col: str = "date", last: Column | None = None) -> DataFrame:
    """From (keys..., date, count) on days with records: every day from each group's first
    date through ``last`` (default: the latest date over all groups) with the running total."""
    bounds = records.groupBy(*keys).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_own_last"))
    if last is None:
        # One row per group: the overall last day is a window over that small table.
        last = F.max("_own_last").over(Window.partitionBy())
    bounds = bounds.withColumn("_last", last)
    spine = bounds.select(*keys, F.explode(F.sequence("_first", "_last")).alias(date_col))
    sp, rc = spine.alias("sp"), records.alias("rc")
    on = _null_safe("sp", "rc", keys) & (F.col(f"sp.{date_col}") == F.col(f"rc.{date_col}"))
    joined = sp.join(rc, on, "left").select(
        *[F.col(f"sp.{k}").alias(k) for k in keys], F.col(f"sp.{date_col}").alias(date_col), F.col(f"rc.{count}").alias(count)
    )
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("running", F.sum(F.coalesce(F.col(count), F.lit(0))).over(w))


def fill_gaps(df: DataFrame, keys: list[str], bucket: str, step_days: int = 7, value: str = "total") -> DataFrame:
    """Every observed group on every bucket (``step_days`` apart) from the earliest to the
    latest bucket of the whole result; ``value`` is null where the group has no row."""
    groups = df.groupBy(*keys).agg(F.min(bucket).alias("_lo"), F.max(bucket).alias("_hi"))
    whole = Window.partitionBy()
    groups = groups.select(*keys, F.min("_lo").over(whole).alias("_first"), F.max("_hi").over(whole).alias("_last"))
    spine = groups.select(
        *keys, F.explode(F.sequence("_first", "_last", F.expr(f"INTERVAL {step_days} DAYS"))).alias(bucket)
    )
    sp, d = spine.alias("sp"), df.alias("d")
    on = _null_safe("sp", "d", keys) & (F.col(f"sp.{bucket}") == F.col(f"d.{bucket}"))
    return sp.join(d, on, "left").select(
        *[F.col(f"sp.{k}").alias(k) for k in keys], F.col(f"sp.{bucket}").alias(bucket), F.col(f"d.{value}").alias(value)
    )
