"""Row filters as Spark Columns.

Missing values are null. A filter never evaluates to null (null counts as false), so
``negate(eq('state_name', 'X'))`` keeps rows whose state is missing, and a predicate and
its negation always partition the rows. Leaf filters are written as
``isNotNull(c) AND test(c)`` (false AND null is false), a form the parquet scan can use
for pushdown, unlike a ``coalesce`` around the test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def definite(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def eq(dim: str, value: str | None) -> Column:
    """Equality; '' or None selects missing values."""
    if value in ("", None):
        return F.col(dim).isNull()
    return F.col(dim).isNotNull() & (F.col(dim) == value)


def isin(dim: str, values: list[str | None]) -> Column:
    return any_of(*[eq(dim, v) for v in values]) if values else F.lit(False)


def missing(dim: str) -> Column:
    return F.col(dim).isNull()


def interval(start: str, end: str, col: str = "date") -> Column:
    """Half-open [start, end); start after end selects nothing."""
    c = F.col(col)
    return c.isNotNull() & (c >= F.to_date(F.lit(start))) & (c < F.to_date(F.lit(end)))


def regex(dim: str, pattern: str) -> Column:
    return F.col(dim).isNotNull() & F.col(dim).rlike(pattern)


def fields(ids: list[str]) -> Column:
    return F.col("field").isNotNull() & F.col("field").isin(list(ids))


def all_of(*ps: Column) -> Column:
    return reduce(lambda a, b: a & b, ps) if ps else F.lit(True)


def any_of(*ps: Column) -> Column:
    return reduce(lambda a, b: a | b, ps) if ps else F.lit(False)


def negate(p: Column) -> Column:
    return ~definite(p)


def raw(predicate: str) -> Column:
    """Any Spark SQL predicate (for example a column comparison); null counts as false."""
    return definite(F.expr(predicate))
