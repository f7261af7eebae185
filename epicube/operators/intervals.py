"""Dated rows joined to the intervals that hold their date.

A range condition alone makes Spark compare every row with every interval. Cutting time into bins
gives the join a key: an interval appears in each bin it touches, a row in the one of its date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_intervals(rows: DataFrame, intervals: DataFrame, on: list[str], date: str = "date", start: str = "period_start",
                   end: str = "period_end", bin_days: int = 64) -> DataFrame:
    """``rows`` with each interval [start, end) that holds their date and equals them in the
    columns ``on``. Intervals may overlap; one that is empty, reversed or lacks a bound holds
    nothing. Rows of one day should be summed before, as each is repeated per interval."""
    def bin_of(day: Column) -> Column:
        return F.floor(F.unix_date(day) / bin_days)

    spread = intervals.where(F.col(start) < F.col(end)).withColumn("_bin", F.explode(F.sequence(bin_of(F.col(start)), bin_of(F.date_sub(end, 1)))))
    return rows.withColumn("_bin", bin_of(F.col(date))).join(spread, [*on, "_bin"]).where((F.col(date) >= F.col(start)) & (F.col(date) < F.col(end))).drop("_bin")
