"""Indicator queries whose measures, groups, filters and formulas the caller chooses.

``aggregate`` answers a flat table with optional totals, ``tree`` an expandable hierarchy.
Both are one aggregate over one scan of the facts: filters reach the scan, and each task
combines its rows before the shuffle."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendars as cal
from ..operators import filters as flt
from ..operators.formulas import dependency_order
from ..operators.measures import (
    measure_avg, measure_avg_over_time, measure_count, measure_max_row, measure_min_row, measure_point_max, measure_sum,
)
from .facts import FACTS_SQL, fact_table

MEASURES = {
    "sum": measure_sum, "points": measure_count, "average": measure_avg, "least_row": measure_min_row,
    "greatest_row": measure_max_row, "greatest_point": measure_point_max, "average_over_time": measure_avg_over_time,
}


@dataclass(frozen=True)
class Measure:
    """A named measure (a key of ``MEASURES``) over the rows that pass its own filter."""

    name: str
    kind: str
    where: Column


@dataclass(frozen=True)
class Group:
    """A fact column to group by or, with ``unit``, the calendar unit of the date, shown as
    ``pattern``. Without ``include_null`` rows that lack the value are left out; ``total`` adds
    a row marked TOTAL for each combination of the groups before this one."""

    name: str
    unit: str | None = None
    pattern: str = "yyyy-MM-dd"
    include_null: bool = True
    total: bool = False

    def values(self, facts: DataFrame) -> Column:
        if self.unit:
            return F.date_format(cal.bucket_start(F.col("date"), self.unit), self.pattern)
        if self.name not in facts.columns:
            raise ValueError(f"unknown column {self.name!r}")
        return F.col(self.name).cast("string")


def _measured(measures: list[Measure]) -> list[Column]:
    for m in measures:
        if m.kind not in MEASURES:
            raise ValueError(f"unknown measure {m.kind!r}")
    return [MEASURES[m.kind](F.col(f"_where{i}")).alias(m.name) for i, m in enumerate(measures)]


def _grouped_rows(facts: DataFrame, measures: list[Measure], groups: list[Group]) -> DataFrame:
    """Facts with the groups' values as _group0, ... and the measures' filters as _where0, ...
    so that a group may carry the name of a fact column."""
    rows = facts.select(
        "*", *[g.values(facts).alias(f"_group{i}") for i, g in enumerate(groups)],
        *[flt.definite(m.where).alias(f"_where{i}") for i, m in enumerate(measures)])
    return rows.where(flt.all_of(*[F.col(f"_group{i}").isNotNull() for i, g in enumerate(groups) if not g.include_null]))


def aggregate(facts: DataFrame, measures: list[Measure], groups: list[Group], where: Column | None = None,
              include_all: bool = False) -> DataFrame:
    """One row per combination of the groups' values, with every measure, and the total rows
    that groups ask for, their measures taken over all their rows. With ``include_all`` a
    combination appears even if no measure has rows in it. An unknown column or measure is a
    ``ValueError`` that names it."""
    measured = _measured(measures)
    rows = facts if where is None else facts.where(where)
    if not include_all:
        rows = rows.where(flt.any_of(*[m.where for m in measures]))
    rows = _grouped_rows(rows, measures, groups)
    keys = [f"_group{i}" for i in range(len(groups))]
    sets = [keys, *[keys[:i] for i, g in enumerate(groups) if g.total]]
    out = rows.groupingSets(sets, *keys).agg(*measured, *[F.grouping(k).alias(f"_left{i}") for i, k in enumerate(keys)])
    before = [F.lit(0), *[F.col(f"_left{i}") for i in range(len(keys))]]
    shown = [F.when((F.col(f"_left{i}") == 1) & (before[i] == 0), F.lit("TOTAL")).otherwise(F.col(k)).alias(groups[i].name) for i, k in enumerate(keys)]
    return out.select(*shown, *[m.name for m in measures])


def tree(facts: DataFrame, measures: list[Measure], groups: list[Group], formulas: dict[str, str] | None = None) -> DataFrame:
    """A root named Overall and one node per distinct combination of the first one, two, ...
    groups' values: key, parent, level, name, the measures and the formulas' results.

    A formula is a Spark SQL expression over measures, other formulas, and ``level_<measure>``,
    the sum of a measure over all nodes of the same level. It is null when something it uses is
    null; ``try_divide`` gives null for a division by zero. A formula with an unknown name is
    refused by Spark's analysis, which names it; a cycle is an error."""
    formulas = formulas or {}
    keys = [f"_group{i}" for i in range(len(groups))]
    measured = _measured(measures)
    nodes = _grouped_rows(facts, measures, groups).rollup(*keys).agg(*measured, (F.lit(len(keys)) - F.bit_count(F.grouping_id())).cast("int").alias("level"))
    parts = [F.coalesce(F.col(k), F.lit("null")) for k in keys]
    path = F.array(*parts)
    upper = F.array_join(F.slice(path, F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))), "|")
    nodes = nodes.select(
        F.when(F.col("level") == 0, "Overall").otherwise(F.array_join(F.slice(path, F.lit(1), F.col("level")), "|")).alias("key"),
        F.when(F.col("level") == 1, "Overall").when(F.col("level") > 1, upper).alias("parent"), "level",
        F.when(F.col("level") == 0, "Overall").otherwise(F.get(F.array(*keys), F.col("level") - 1)).alias("name"), *[m.name for m in measures])

    totals = {f"level_{m.name}": m.name for m in measures}
    names = [m.name for m in measures] + list(totals) + list(formulas)
    used = {f: [n for n in names if re.search(rf"\b{re.escape(n)}\b", text)] for f, text in formulas.items()}
    summed = sorted({n for uses in used.values() for n in uses if n in totals})
    if summed:
        # One row per level, so this side is always small.
        levels = nodes.groupBy("level").agg(*[F.sum(totals[n]).alias(n) for n in summed])
        nodes = nodes.join(F.broadcast(levels), "level")
    for name in dependency_order(used):
        if name in formulas:
            given = flt.all_of(*[F.col(n).isNotNull() for n in used[name]])
            nodes = nodes.withColumn(name, F.when(given, F.expr(formulas[name])))
    return nodes.select("key", "parent", "level", "name", *[m.name for m in measures], *formulas)


def dated(first: str, end: str) -> Column:
    """Facts dated in [first, end); stating the months as well lets the scan skip partitions."""
    month = first[:8] + "01"
    return flt.interval(first, end) & flt.interval(month, end, "month")


def indicator_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests, their points and the greatest positive count per health region and quarter of two
    years, with a total per region; quarters in which a region reported anything else appear too."""
    tests, positive = flt.eq("field", "tests_performed"), flt.eq("field", "tests_positive")
    return aggregate(
        fact_table(spark, data_dir),
        [Measure("tests", "sum", tests), Measure("test_points", "points", tests), Measure("peak_positive", "greatest_point", positive)],
        [Group("health_region_name", include_null=False), Group("quarter", unit="quarter", total=True)],
        where=dated("2021-01-01", "2023-01-01"), include_all=True)


def indicator_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and deaths by sex, state and year as a tree, with the deaths per hundred cases, a
    severity class made from them and each node's share of its level's cases."""
    facts = fact_table(spark, data_dir).where(flt.fields(["cases", "deaths"]))
    return tree(
        facts, [Measure("cases", "sum", flt.eq("field", "cases")), Measure("deaths", "sum", flt.eq("field", "deaths"))],
        [Group("sex"), Group("state_name"), Group("year", unit="year", pattern="yyyy")],
        {"fatality": "try_divide(100 * deaths, cases)",
         "severity": "CASE WHEN fatality > 20 THEN 2 WHEN fatality > 10 THEN 1 ELSE 0 END",
         "level_share": "try_divide(cases, level_cases)"})


# --- Stocks -------------------------------------------------------------------------------

def _shift(start: Column, unit: str, by: int) -> Column:
    days = {"day": 1, "week": 7}
    months = {"month": 1, "quarter": 3, "half": 6, "year": 12}
    return F.date_add(start, by * days[unit]) if unit in days else F.add_months(start, by * months[unit])


def stock_totals(facts: DataFrame, keys: list[str], positions: dict[str, int], bucket: str = "year", unit: str = "month",
                 as_of: str | None = None) -> DataFrame:
    """Totals of single stock units within calendar buckets: keys, bucket (its first day) and a
    column per position. 0 is the first unit of a bucket, 1 the next, -1 the last.

    A stock counts the same things again in every report, so only some units of a bucket may be
    summed. Units that start after ``as_of`` are ignored, also in finding the last one. The
    calendar decides which unit is meant: a total is null if that unit has no rows. If the unit
    isn't shorter than the bucket, the whole bucket counts."""
    start = cal.bucket_start(F.col("date"), bucket)
    own = F.greatest(cal.bucket_start(F.col("date"), unit), start)
    last_day = F.date_sub(cal.bucket_end(start, bucket), 1)
    rows = facts
    if as_of:
        last_day = F.least(last_day, F.to_date(F.lit(as_of)))
        rows = rows.where((F.col("month") <= F.to_date(F.lit(as_of))) & (own <= F.to_date(F.lit(as_of))))
    whole = cal.CALENDAR_UNITS.index(unit) >= cal.CALENDAR_UNITS.index(bucket)

    def chosen(position: int) -> Column:
        if whole:
            return F.lit(True)
        edge = cal.bucket_start(start if position >= 0 else last_day, unit)
        return cal.bucket_start(F.col("date"), unit) == _shift(edge, unit, position if position >= 0 else position + 1)

    return rows.groupBy(*keys, start.alias("bucket")).agg(*[measure_sum(chosen(p)).alias(name) for name, p in positions.items()])


def stock_opening_closing(spark: SparkSession, data_dir: str, field: str = "stock_kits", as_of: str = "2023-09-15") -> DataFrame:
    """Stock of each state in the first and the last month of each year up to ``as_of``."""
    facts = fact_table(spark, data_dir).where(flt.eq("field", field))
    totals = stock_totals(facts, ["state_name"], {"opening": 0, "closing": -1}, as_of=as_of)
    return totals.select("state_name", F.year("bucket").alias("year"), "opening", "closing")


# --- Periods side by side -------------------------------------------------------------------

def years_before(day: dt.date, years: int) -> dt.date:
    """The same day of an earlier year; 29 February becomes the 28th where there is none."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def period_totals(facts: DataFrame, periods: dict[str, tuple[dt.date, dt.date] | None]) -> DataFrame:
    """Every field totalled over each period (first and last day, both included; None is all
    time): period, field, first_day, last_day, total. Periods may overlap. The facts are summed
    per field and day first, so only that small result is repeated per period."""
    daily = facts.groupBy("field", "date").agg(F.sum("val_sum").alias("total"))

    def tag(name: str, days: tuple[dt.date, dt.date] | None) -> Column:
        first, last = (F.lit(None).cast("date"), F.lit(None).cast("date")) if days is None else (F.lit(days[0]), F.lit(days[1]))
        inside = F.lit(True) if days is None else F.col("date").between(first, last)
        return F.when(inside, F.struct(F.lit(name).alias("period"), first.alias("first_day"), last.alias("last_day")))

    tagged = daily.select("field", "date", "total", F.explode(F.array_compact(F.array(*[tag(*p) for p in periods.items()]))).alias("p"))
    sums = tagged.groupBy("p.period", "field", "p.first_day", "p.last_day").agg(F.sum("total").alias("total"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    fields = Window.partitionBy("period")
    return sums.select(
        "period", "field", F.coalesce("first_day", F.min("lo").over(fields)).alias("first_day"),
        F.coalesce("last_day", F.max("hi").over(fields)).alias("last_day"), "total")


def look_back_totals(spark: SparkSession, data_dir: str, as_of: str = "2023-10-15", since: str = "2022-03-01",
                     between: tuple[str, str] = ("2021-12-15", "2022-01-15")) -> DataFrame:
    """Field totals of the year to date beside the same days of the two years before, the time
    since a date, between two dates, and all time."""
    day = dt.date.fromisoformat(as_of)
    to_date = {f"year_to_date_{k}" if k else "year_to_date": (dt.date(day.year - k, 1, 1), years_before(day, k)) for k in range(3)}
    return period_totals(fact_table(spark, data_dir), {
        **to_date, "since": (dt.date.fromisoformat(since), day),
        "between": (dt.date.fromisoformat(between[0]), dt.date.fromisoformat(between[1])), "all_time": None})


# DuckDB statements of these results over the raw tables (registered under their names).
INDICATOR_QUERY_SQL = "WITH " + FACTS_SQL + r""",
q AS (SELECT *, strftime(date_trunc('quarter', date), '%Y-%m-%d') AS quarter FROM facts
      WHERE year(date) IN (2021, 2022) AND health_region_name IS NOT NULL),
both_levels AS (SELECT health_region_name, quarter, field, n, val_sum, val_max FROM q
                UNION ALL SELECT health_region_name, 'TOTAL', field, n, val_sum, val_max FROM q)
SELECT health_region_name, quarter, sum(val_sum) FILTER (WHERE field = 'tests_performed') AS tests,
       coalesce(sum(n) FILTER (WHERE field = 'tests_performed'), 0) AS test_points,
       max(val_max) FILTER (WHERE field = 'tests_positive') AS peak_positive
FROM both_levels GROUP BY ALL
"""

INDICATOR_TREE_SQL = "WITH " + FACTS_SQL + r""",
f AS (SELECT *, coalesce(sex, 'null') AS a, coalesce(state_name, 'null') AS b, strftime(date, '%Y') AS c
      FROM facts WHERE field IN ('cases', 'deaths')),
levels AS (
    SELECT 'Overall' AS key, NULL AS parent, 0 AS level, 'Overall' AS name, field, val_sum FROM f
    UNION ALL SELECT a, 'Overall', 1, sex, field, val_sum FROM f
    UNION ALL SELECT a || '|' || b, a, 2, state_name, field, val_sum FROM f
    UNION ALL SELECT a || '|' || b || '|' || c, a || '|' || b, 3, c, field, val_sum FROM f),
nodes AS (SELECT key, parent, level, name, sum(val_sum) FILTER (WHERE field = 'cases') AS cases,
                 sum(val_sum) FILTER (WHERE field = 'deaths') AS deaths FROM levels GROUP BY ALL),
rated AS (SELECT *, CASE WHEN cases <> 0 THEN 100 * deaths / cases END AS fatality FROM nodes)
SELECT *, CASE WHEN fatality IS NULL THEN NULL WHEN fatality > 20 THEN 2 WHEN fatality > 10 THEN 1 ELSE 0 END AS severity,
       cases / nullif(sum(cases) OVER (PARTITION BY level), 0) AS level_share FROM rated
"""

STOCK_OPENING_CLOSING_SQL = "WITH " + FACTS_SQL + r"""
SELECT state_name, year(date) AS year, sum(val_sum) FILTER (WHERE month(date) = 1) AS opening,
       sum(val_sum) FILTER (WHERE month(date) = CASE WHEN year(date) = 2023 THEN 9 ELSE 12 END) AS closing
FROM facts WHERE field = 'stock_kits' AND month <= DATE '2023-09-15' GROUP BY ALL
"""

LOOK_BACK_TOTALS_SQL = "WITH " + FACTS_SQL + r""",
periods AS (
    SELECT * FROM (VALUES ('year_to_date', DATE '2023-01-01', DATE '2023-10-15'), ('year_to_date_1', DATE '2022-01-01', DATE '2022-10-15'),
        ('year_to_date_2', DATE '2021-01-01', DATE '2021-10-15'), ('since', DATE '2022-03-01', DATE '2023-10-15'),
        ('between', DATE '2021-12-15', DATE '2022-01-15')) v(period, first_day, last_day)
    UNION ALL SELECT 'all_time', min(date), max(date) FROM facts)
SELECT period, field, first_day, last_day, sum(val_sum) AS total
FROM facts JOIN periods ON date BETWEEN first_day AND last_day GROUP BY ALL
"""
