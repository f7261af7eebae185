"""Positions of rows in a global order, without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored


def with_ranks(df: DataFrame, by: list[str], order: list[str], rank: str = "rank") -> DataFrame:
    """``df`` with the position (from 0) of each row among those with equal ``by`` in the order
    of the columns ``order``, nulls first. Equal rows have different positions.

    Rows are dealt to tasks by ranges of (by, order) and numbered there. How many rows of a group
    earlier ranges hold follows from one count per range and group, so a group of any size is
    spread over many tasks. The numbered rows are written to the shared folder, since the ranges
    may fall differently when they are computed again."""
    place = F.monotonically_increasing_id()  # the partition's number in the high bits, the row's below
    keys = [*by, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place) if keys else df.withColumn("_place", place)
    numbered = stored(dealt, "ranks").withColumn("_range", F.shiftright("_place", 33))
    counts = numbered.groupBy("_range", *by).agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_range", *[F.col(b).alias(f"_by_{b}") for b in by], (F.col("_first") - before).alias("_start"))
    same = F.col("l._range") == F.col("r._range")
    for b in by:
        same = same & F.col(f"l.{b}").eqNullSafe(F.col(f"r._by_{b}"))
    return numbered.alias("l").join(starts.alias("r"), same).select(*[F.col(f"l.{c}") for c in df.columns], (F.col("l._place") - F.col("r._start")).alias(rank))
