"""Result rules and ranks: value, average and quantile rules, classification, top or
bottom n with ties, whole-result ranks.

These run on query results, which are aggregates (one row per group). Whole-result
orders therefore sort a table bounded by the number of groups; thresholds (a mean, a
quantile, a cut) are computed once by an aggregate and applied as a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_test(c: Column, test: str, values: tuple = ()) -> Column:
    """Never-null test: above v (>), below v (<), in_range lo hi (inclusive), zero, null,
    true (> 0), false (= 0). A null value fails every test but 'null'."""
    if test == "above":
        p = c > values[0]
    elif test == "below":
        p = c < values[0]
    elif test == "in_range":
        p = (c >= values[0]) & (c <= values[1])
    elif test == "zero":
        p = c == 0
    elif test == "null":
        return c.isNull()
    elif test == "true":
        p = c > 0
    elif test == "false":
        p = c == 0
    else:
        raise ValueError(f"unknown test {test!r}")
    return F.coalesce(p, F.lit(False))


def apply_action(df: DataFrame, passing: Column, action: str = "keep") -> DataFrame:
    if action == "keep":
        return df.filter(passing)
    if action == "remove":
        return df.filter(~passing)
    raise ValueError(f"unknown action {action!r}")


def rule_value(df: DataFrame, col: str, rules: list[tuple[str, tuple, str]]) -> DataFrame:
    """Chained value rules (test, values, action); each sees the survivors of the last."""
    for test, values, action in rules:
        df = apply_action(df, value_test(F.col(col), test, values), action)
    return df


def rule_average(df: DataFrame, col: str, side: str = "above", action: str = "keep") -> DataFrame:
    """Strictly above or below the mean, which divides by all rows, null ones included."""
    whole = Window.partitionBy()
    mean = F.try_divide(F.sum(col).over(whole), F.count(F.lit(1)).over(whole))
    marked = df.withColumn("_mean", mean)
    p = F.col(col) > F.col("_mean") if side == "above" else F.col(col) < F.col("_mean")
    return apply_action(marked, F.coalesce(p, F.lit(False)), action).drop("_mean")


def rule_quantile(df: DataFrame, col: str, width: float = 0.25, n: int = 1, action: str = "keep") -> DataFrame:
    """In the n-th quantile band (Q((n-1)w), Q(nw)] with linear interpolation; the first
    band is open below and the last above."""
    lo_p, hi_p = (n - 1) * width, min(n * width, 1.0)
    whole = Window.partitionBy()
    marked = df.withColumn("_lo", F.percentile(col, lo_p).over(whole)).withColumn(
        "_hi", F.percentile(col, hi_p).over(whole)
    )
    c = F.col(col)
    lower = F.lit(True) if n == 1 else (c > F.col("_lo"))
    upper = F.lit(True) if n * width >= 1.0 - 1e-12 else (c <= F.col("_hi"))
    p = F.coalesce(c.isNotNull() & lower & upper, F.lit(False))
    return apply_action(marked, p, action).drop("_lo", "_hi")


def classify(col: str, rules: list[tuple[str, tuple, str]], default: str) -> Column:
    """Label of the last rule (test, values, label) the value passes, else ``default``."""
    out = F.lit(default)
    for test, values, label in rules:
        out = F.when(value_test(F.col(col), test, values), F.lit(label)).otherwise(out)
    return out


def rule_top_bottom(df: DataFrame, col: str, n: int = 10, side: str = "top", action: str = "keep") -> DataFrame:
    """Top or bottom n by ``col``, keeping every tie at the cut; nulls never match. With
    fewer than n non-null values, all of them match."""
    c = F.col(col)
    order = c.desc_nulls_last() if side == "top" else c.asc_nulls_last()
    ranked = df.withColumn("_pos", F.when(c.isNotNull(), F.row_number().over(Window.orderBy(order))))
    whole = Window.partitionBy()
    cut = F.coalesce(
        F.max(F.when(F.col("_pos") == n, c)).over(whole),
        (F.min(c) if side == "top" else F.max(c)).over(whole),
    )
    marked = ranked.withColumn("_cut", cut)
    p = c >= F.col("_cut") if side == "top" else c <= F.col("_cut")
    return apply_action(marked, F.coalesce(p, F.lit(False)), action).drop("_cut", "_pos")


def share_of_smaller(df: DataFrame, col: str) -> DataFrame:
    """score = non-null values strictly smaller / non-null values; null scores 0. Ranks are
    over the whole result, a table of one row per group."""
    w = Window.orderBy(F.col(col).asc_nulls_last())
    total = F.count(F.col(col)).over(Window.partitionBy())
    smaller = F.rank().over(w) - 1
    return df.withColumn("score", F.when(F.col(col).isNull(), F.lit(0.0)).otherwise(F.try_divide(smaller, total)))
