"""Reporting quality scores of places from their daily report counts.

The axis is every date with a report anywhere; a place's counts are zero on axis dates
it missed. The zero-filled grid of places by dates is never built: the mean, deviation
and least-squares slope over it follow from sums over a place's reporting days and the
closed forms of sums over the axis index 0..n-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_reporting(counts: DataFrame, firsts: DataFrame, end: str, as_of: str, min_axis: int = 5) -> DataFrame:
    """Scores per place from ``counts`` (place_code, date, c) on the interval and ``firsts``
    (place_code, first report ever); the interval ends before ``end`` (exclusive).

    period = median gap between axis dates; last = latest axis date <= e with c > 0 (else
    the first axis date), e = min(end - 1 day, as_of); age = 1 - exp(-0.05 (last - first) /
    period); freshness = exp(-0.5 (e - last) / period); trend = clamp(slope / mean, -1, 0);
    characteristics = half-even round of their sum; completeness = half-even round of
    4 clamp(1 - deviation / mean, 0, 1). Under ``min_axis`` axis dates every score is 0."""
    axis = counts.select("date").distinct()
    order = Window.orderBy("date")
    axis = axis.select("date", (F.row_number().over(order) - 1).alias("i"),
                       F.datediff("date", F.lag("date").over(order)).alias("gap"))
    stats = axis.agg(F.count(F.lit(1)).alias("n"), F.percentile("gap", 0.5).alias("period"),
                     F.min("date").alias("axis_first")).withColumn("_k", F.lit(1))
    e = F.least(F.date_sub(F.to_date(F.lit(end)), 1), F.to_date(F.lit(as_of)))

    # The axis holds at most one row per day of the interval.
    per = counts.join(F.broadcast(axis.select("date", "i")), "date").groupBy("place_code").agg(
        F.sum("c").alias("sc"), F.sum(F.col("c").cast("double") * F.col("c")).alias("scc"),
        F.sum(F.col("c") * F.col("i")).alias("sic"),
        F.max(F.when((F.col("date") <= e) & (F.col("c") > 0), F.col("date"))).alias("last_hit"),
    ).alias("p")
    f = firsts.alias("f")
    per = per.join(f, F.col("p.place_code").eqNullSafe(F.col("f.place_code")), "left").select("p.*", "f.first")
    # The axis statistics are one row (a global aggregate); attach them on a constant key.
    per = per.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k").drop("_k")

    n = F.col("n").cast("double")
    mean = F.col("sc") / n
    sum_i = n * (n - 1) / 2
    sum_ii = (n - 1) * n * (2 * n - 1) / 6
    slope = F.try_divide(n * F.col("sic") - sum_i * F.col("sc"), n * sum_ii - sum_i * sum_i)
    sd = F.sqrt(F.greatest(F.col("scc") / n - mean * mean, F.lit(0.0)))
    last = F.coalesce(F.col("last_hit"), F.col("axis_first"))
    period = F.col("period")
    age = 1 - F.exp(-0.05 * F.datediff(last, F.col("first")) / period)
    fresh = F.exp(-0.5 * F.datediff(e, last) / period)
    trend = F.least(F.greatest(F.try_divide(slope, mean), F.lit(-1.0)), F.lit(0.0))
    completeness = F.bround(4 * F.least(F.greatest(1 - F.try_divide(sd, mean), F.lit(0.0)), F.lit(1.0)))
    ok = F.col("n") >= min_axis
    return per.select(
        "place_code", period.alias("period"),
        F.when(ok, age).otherwise(0.0).alias("age"),
        F.when(ok, fresh).otherwise(0.0).alias("freshness"),
        F.when(ok, trend).otherwise(0.0).alias("trend"),
        F.when(ok, F.bround(age + fresh + trend)).otherwise(0).cast("int").alias("characteristics"),
        F.when(ok, completeness).otherwise(0).cast("int").alias("completeness"),
        ok.alias("success"),
    )


def profile_counts(counts: DataFrame, key: str, min_axis: int = 5) -> DataFrame:
    """Total, average (decimals cut off), extremes, mode and deviation of each place's counts per
    axis date, from ``counts`` (key, date, c), with a row of null key for all places together.

    Places have zeros on the axis dates that they missed. How often each count occurs is enough
    for all figures, so these zeros are one number per place. The smallest mode counts; under
    ``min_axis`` axis dates all figures are 0."""
    everywhere = counts.groupBy("date").agg(F.sum("c").alias("c")).select(F.lit(None).cast(counts.schema[key].dataType).alias(key), "date", "c")
    often = counts.select(key, "date", "c").unionByName(everywhere).groupBy(key, "c").agg(F.count("*").alias("days"))
    axis = counts.agg(F.count_distinct("date").alias("n")).withColumn("_k", F.lit(1))
    per = often.groupBy(key).agg(
        F.sum("days").alias("days"), F.sum(F.col("c") * F.col("days")).alias("total"), F.sum(F.col("c") * F.col("c") * F.col("days")).alias("squares"),
        F.min("c").alias("least"), F.max("c").alias("greatest"), F.max(F.struct("days", -F.col("c"))).alias("_often"))
    # The axis is a single row (a global aggregate); attach it on a constant key.
    per = per.withColumn("_k", F.lit(1)).join(F.broadcast(axis), "_k")
    zeros, n = F.col("n") - F.col("days"), F.col("n")
    figures = {
        "total": F.col("total"), "average": F.expr("total div n"), "least": F.when(zeros > 0, 0).otherwise(F.col("least")), "greatest": F.col("greatest"),
        "mode": F.when(zeros >= F.col("_often.days"), 0).otherwise(-F.col("_often.col2")),
        "deviation": F.bround(F.sqrt(n * F.col("squares") - F.col("total") * F.col("total")) / n, 1)}
    return per.select(key, *[F.when(n >= min_axis, figure).otherwise(0).cast("double" if name == "deviation" else "long").alias(name) for name, figure in figures.items()])
