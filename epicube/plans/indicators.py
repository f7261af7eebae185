"""Indicator queries over the fact table: filtered measures, calendars, subtotals,
hierarchies, distinct counts, last values, stocks, formulas and cohorts.

Each query is one lazy plan on the facts: a filter the parquet scan can use (field and
month), then a hash aggregate that combines partial results per task before its
shuffle, so the shuffle carries one row per group and task whatever the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendars as cal
from ..functions.text import fold_accents
from ..operators import filters as flt
from ..operators.formulas import evaluate_catalog
from ..operators.intervals import join_intervals
from ..operators.measures import (
    last_value, measure_avg, measure_avg_over_time, measure_count, measure_count_distinct, measure_max_row,
    measure_min_row, measure_point_max, measure_sum, safe_ratio,
)
from ..operators.places import municipality_dims
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, code, locate_cases, case_records
from .facts import FACTS_SQL, fact_table
from .permissions import POLICY_SQL, aggregate_for_all, policies, seen_by, summed
from .queries import Group, Measure
from .reports import REPORT_ROWS_SQL, valid_report_rows


def _d(s: str):
    return F.to_date(F.lit(s))


# --- Filters ------------------------------------------------------------------------------

def filtered_indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two lab fields by state under a nested filter: membership, interval, regex, negation."""
    p = flt.all_of(
        flt.fields(["tests_performed", "tests_positive"]),
        flt.interval("2021-01-01", "2022-01-01"),
        flt.any_of(flt.eq("source", "lab_network"), flt.regex("municipality_name", "^(São|Santa) ")),
        flt.negate(flt.missing("state_name")),
    )
    facts = fact_table(spark, data_dir)
    # The month filter is implied by the interval; stating it lets the scan skip partitions.
    facts = facts.filter((F.col("month") >= _d("2021-01-01")) & (F.col("month") < _d("2022-01-01")))
    return facts.filter(p).groupBy("state_name", "field").agg(F.sum("val_sum").alias("total"))


def relative_range(as_of: str, unit: str, n: int, mode: str, start_month: int = 1) -> tuple[dt.date, dt.date]:
    """[start, end) of a period given relative to ``as_of``."""
    a = dt.date.fromisoformat(as_of)

    def add_months(d: dt.date, k: int) -> dt.date:
        m = d.month - 1 + k
        return dt.date(d.year + m // 12, m % 12 + 1, 1)

    def unit_start(d: dt.date) -> dt.date:
        if unit == "day":
            return d
        if unit == "week":
            return d - dt.timedelta(days=d.weekday())
        if unit == "month":
            return d.replace(day=1)
        if unit == "quarter":
            return dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1)
        if unit == "year":
            return dt.date(d.year, 1, 1)
        size = {"fiscal_quarter": 3, "fiscal_half": 6, "fiscal_year": 12}[unit]
        into = (d.month - start_month) % 12
        fy = add_months(d.replace(day=1), -into)
        return add_months(fy, into // size * size)

    def shift(d: dt.date, k: int) -> dt.date:
        if unit == "day":
            return d + dt.timedelta(days=k)
        if unit == "week":
            return d + dt.timedelta(days=7 * k)
        size = {"month": 1, "quarter": 3, "year": 12, "fiscal_quarter": 3, "fiscal_half": 6, "fiscal_year": 12}[unit]
        return add_months(d, size * k)

    cur = unit_start(a)
    cur_end = shift(cur, 1)
    if mode == "this":
        return cur, cur_end
    if mode == "last":
        return shift(cur, -n), cur
    if mode == "last_including":
        return shift(cur, -(n - 1)), cur_end
    if mode == "year_to_date":
        if unit.startswith("fiscal"):
            into = (a.month - start_month) % 12
            ys = add_months(a.replace(day=1), -into)
        else:
            ys = dt.date(a.year, 1, 1)
        return ys, a + dt.timedelta(days=1)
    raise ValueError(f"unknown mode {mode!r}")


def relative_period_totals(
    spark: SparkSession, data_dir: str, as_of: str = "2023-12-31", unit: str = "month", n: int = 3,
    mode: str = "last", start_month: int = 1,
) -> DataFrame:
    """Every field totalled over a period relative to ``as_of``."""
    start, end = relative_range(as_of, unit, n, mode, start_month)
    facts = fact_table(spark, data_dir).filter(
        (F.col("month") >= _d(start.replace(day=1).isoformat())) & (F.col("month") < _d(end.isoformat()))
    )
    return facts.filter(flt.interval(start.isoformat(), end.isoformat())).groupBy("field").agg(
        _d(start.isoformat()).alias("start"), _d(end.isoformat()).alias("end"), F.sum("val_sum").alias("total")
    ).select("field", "start", "end", "total")


def row_policy_totals(
    spark: SparkSession, data_dir: str, restricted: tuple[str, ...] = ("state_name",)
) -> DataFrame:
    """Field totals per user over the fact rows the user's grants allow."""
    found = policies(read_table(spark, data_dir, "access_grants"), restricted)
    facts = summed(fact_table(spark, data_dir), ["field"])
    return aggregate_for_all(facts, found, [Measure("total", "sum", F.lit(True))], [Group("field")])


def team_policy_totals(spark: SparkSession, data_dir: str, team: Column | None = None) -> DataFrame:
    """Field totals and points per team over the fact rows that at least one member's policy, taken
    as a whole, allows. ``team`` names a user's team, by default the last character of the name."""
    grants = read_table(spark, data_dir, "access_grants")
    team_of = dict(grants.select("user_name", F.substring("user_name", -1, 1) if team is None else team).distinct().collect())
    members: dict[str, list[Column]] = {}
    for policy in policies(grants):
        for name in {team_of[user] for user in policy.users}:
            members.setdefault(name, []).append(policy.rows)
    seen = seen_by(summed(fact_table(spark, data_dir), ["field"]), {name: flt.any_of(*rows) for name, rows in members.items()})
    return seen.groupBy(F.col("viewer").alias("team"), "field").agg(F.sum("val_sum").alias("total"), F.sum("n").alias("points"))


def search_result_rows(
    spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ("sao", "norte"), ignore_case: bool = True
) -> DataFrame:
    """Case totals per state and municipality whose names contain any term, accents ignored."""
    result = fact_table(spark, data_dir).filter(F.col("field") == "cases").groupBy(
        "state_name", "municipality_name"
    ).agg(F.sum("val_sum").alias("total"))

    def norm(c):
        c = fold_accents(c)
        return F.lower(c) if ignore_case else c

    hits = [
        flt.definite(norm(F.col(c)).contains(norm(F.lit(t))))
        for c in ("state_name", "municipality_name") for t in terms
    ]
    return result.filter(flt.any_of(*hits))


# --- Measures --------------------------------------------------------------------------

def indicator_table_by_place(spark: SparkSession, data_dir: str, field: str = "tests_positive") -> DataFrame:
    """Sum, point count, average, least and greatest row sums and greatest point per state."""
    p = F.col("field") == field
    facts = fact_table(spark, data_dir).filter(p)
    return facts.groupBy("state_name").agg(
        measure_sum(p).alias("total"),
        measure_count(p).alias("points"),
        measure_avg(p).alias("average"),
        measure_min_row(p).alias("min_row"),
        measure_max_row(p).alias("max_row"),
        measure_point_max(p).alias("max_point"),
    )


def calendar_bucket_totals(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    facts = fact_table(spark, data_dir)
    return facts.groupBy(cal.bucket_start(F.col("date"), unit).alias("bucket"), "field").agg(
        F.sum("val_sum").alias("total"), F.sum("n").alias("points")
    )


def epi_week_totals(spark: SparkSession, data_dir: str, system: str = "who") -> DataFrame:
    """Confirmed cases per state by epidemiological week."""
    facts = fact_table(spark, data_dir).filter(
        (F.col("source") == "case_notifications") & (F.col("field") == "covid_confirmed")
    )
    ws, year, week = cal.epi_week(F.col("date"), system)
    return facts.groupBy("state_name", year.alias("epi_year"), week.alias("epi_week"), ws.alias("week_start")).agg(
        F.sum("n").alias("cases")
    )


def fiscal_period_totals(spark: SparkSession, data_dir: str, unit: str = "quarter", start_month: int = 7) -> DataFrame:
    facts = fact_table(spark, data_dir)
    d = F.col("date")
    return facts.groupBy(
        cal.fiscal_period_start(d, unit, start_month).alias("period_start"), "field",
        cal.fiscal_year(d, start_month).alias("fiscal_year"),
    ).agg(F.sum("val_sum").alias("total")).select("period_start", "field", "fiscal_year", "total")


def ethiopian_calendar_totals(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    facts = fact_table(spark, data_dir)
    y, m, _ = cal.ethiopian_date(F.col("date"))
    if unit == "month":
        period, label = m, cal.ethiopian_month_name(m)
    elif unit == "quarter":
        q = cal.ethiopian_quarter(m)
        period, label = q, F.concat(F.lit("Q"), q.cast("string"))
    elif unit == "year":
        period, label = F.lit(0), y.cast("string")
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return facts.groupBy(y.alias("eth_year"), period.alias("eth_period"), "field", label.alias("label")).agg(
        F.sum("val_sum").alias("total")
    ).select("eth_year", "eth_period", "field", "label", "total")


def ethiopian_fiscal_totals(spark: SparkSession, data_dir: str, unit: str = "quarter") -> DataFrame:
    facts = fact_table(spark, data_dir)
    y, m, _ = cal.ethiopian_date(F.col("date"))
    fy, fq = cal.ethiopian_fiscal(y, m)
    quarter = fq if unit == "quarter" else F.lit(0)
    return facts.groupBy(fy.alias("fiscal_year"), quarter.alias("fiscal_quarter"), "field").agg(
        F.sum("val_sum").alias("total")
    )


def season_key(d, unit: str):
    if unit == "day":
        return F.date_format(d, "MM-dd")
    if unit == "week":
        return F.date_format(cal.week_start(d), "MM-dd")
    if unit == "month":
        return F.month(d).cast("string")
    if unit == "quarter":
        return F.quarter(d).cast("string")
    if unit == "epi_week":
        return cal.epi_week(d, "who")[2].cast("string")
    raise ValueError(f"unknown unit {unit!r}")


def seasonal_profile(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    facts = fact_table(spark, data_dir)
    return facts.groupBy(season_key(F.col("date"), unit).alias("season"), "field").agg(
        F.sum("val_sum").alias("total"), F.count_distinct(F.year("date")).cast("int").alias("years")
    )


DEFAULT_INTERVALS = (("2020-03-01", "2020-09-01"), ("2020-06-01", "2021-06-01"), ("2022-01-01", "2022-02-01"))


def interval_totals(facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Field totals within each [interval_start, interval_end) of a table of intervals, which may be
    long and may overlap."""
    days = facts.groupBy("field", "date").agg(F.sum("val_sum").alias("val_sum"))
    held = join_intervals(days, intervals.select("interval_start", "interval_end").distinct(), [], start="interval_start", end="interval_end")
    return held.groupBy("interval_start", "interval_end", "field").agg(F.sum("val_sum").alias("total"))


def custom_interval_totals(
    spark: SparkSession, data_dir: str, intervals: tuple[tuple[str, str], ...] = DEFAULT_INTERVALS
) -> DataFrame:
    """Field totals within caller-given (possibly overlapping) intervals. The intervals are
    a parameter of the query, a handful of literals: each row is tagged with the intervals
    holding it in one projection, so there is no range join."""
    facts = fact_table(spark, data_dir)
    tags = [
        F.when(flt.interval(s, e), F.struct(_d(s).alias("interval_start"), _d(e).alias("interval_end")))
        for s, e in intervals
    ]
    tagged = facts.select("field", "val_sum", F.explode(F.array_compact(F.array(*tags))).alias("iv"))
    return tagged.groupBy("iv.interval_start", "iv.interval_end", "field").agg(F.sum("val_sum").alias("total"))


# --- Subtotals and hierarchy -----------------------------------------------------------

def subtotal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests by state, source and month with recomputed subtotal rows marked TOTAL."""
    facts = fact_table(spark, data_dir).filter(F.col("field").isin("tests_performed", "tests_positive"))
    facts = facts.withColumn("month_text", F.date_format("month", "yyyy-MM-dd"))
    tests = F.sum(F.when(F.col("field") == "tests_performed", F.col("val_sum")))
    positives = F.sum(F.when(F.col("field") == "tests_positive", F.col("val_sum")))
    g = facts.groupingSets(
        [["state_name", "source", "month_text"], [], ["state_name"]], "state_name", "source", "month_text"
    ).agg(
        tests.alias("tests"), positives.alias("positives"),
        F.grouping("state_name").alias("g_state"), F.grouping("source").alias("g_source"),
    )
    state = F.when(F.col("g_state") == 1, F.lit("TOTAL")).otherwise(F.col("state_name"))
    source = F.when(F.col("g_state") == 1, F.lit(None)).when(F.col("g_source") == 1, F.lit("TOTAL")).otherwise(
        F.col("source")
    )
    return g.select(
        state.alias("state_name"), source.cast("string").alias("source"), F.col("month_text").alias("month"),
        "tests", "positives", safe_ratio(F.col("positives"), F.col("tests")).alias("positivity"),
    )


HIERARCHY = ["state_name", "health_region_name", "municipality_name"]


def hierarchy_totals(spark: SparkSession, data_dir: str, field: str = "cases") -> DataFrame:
    """Totals at every place level as an adjacency table rooted at 'Overall'."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == field)
    r = facts.rollup(*HIERARCHY).agg(F.sum("val_sum").alias("total"), F.grouping_id().alias("gid"))
    # grouping_id bits: state 4, health region 2, municipality 1; level = number of kept columns.
    gid = F.col("gid")
    level = (3 - (gid.bitwiseAND(4) / 4 + gid.bitwiseAND(2) / 2 + gid.bitwiseAND(1))).cast("int")
    parts = [F.coalesce(F.col(c), F.lit("null")) for c in HIERARCHY]
    key = (
        F.when(level == 0, F.lit("Overall"))
        .when(level == 1, parts[0])
        .when(level == 2, F.concat_ws("|", parts[0], parts[1]))
        .otherwise(F.concat_ws("|", *parts))
    )
    parent = (
        F.when(level == 0, F.lit(None).cast("string"))
        .when(level == 1, F.lit("Overall"))
        .when(level == 2, parts[0])
        .otherwise(F.concat_ws("|", parts[0], parts[1]))
    )
    name = (
        F.when(level == 0, F.lit("Overall"))
        .when(level == 1, F.col(HIERARCHY[0]))
        .when(level == 2, F.col(HIERARCHY[1]))
        .otherwise(F.col(HIERARCHY[2]))
    )
    return r.select(key.alias("key"), parent.alias("parent"), level.alias("level"), name.alias("name"), "total")


# --- Distinct counts -------------------------------------------------------------------

def distinct_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting municipalities (by code, so equal names stay apart) per state and field."""
    rows = valid_report_rows(spark, data_dir).select("place_code", "field", "val")
    dims = municipality_dims(read_table(spark, data_dir, "places")).select("place_code", "state_name")
    rows = rows.join(dims, "place_code", "left")
    return rows.groupBy("state_name", "field").agg(
        measure_count_distinct("place_code", F.col("val") > 0).alias("places")
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str, sketch_entries: int = 16384) -> DataFrame:
    """Distinct notified patients per state, estimated with a mergeable theta sketch of
    ``sketch_entries`` entries (partial sketches per task are unioned after the shuffle)."""
    import math

    lg = int(round(math.log2(sketch_entries)))
    located = locate_cases(spark, data_dir, case_records(spark, data_dir)).filter(F.col("place_code").isNotNull())
    dims = municipality_dims(read_table(spark, data_dir, "places")).select("place_code", "state_name")
    located = located.select("place_code", "nu_notific").join(dims, "place_code", "left")
    return located.groupBy("state_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("nu_notific", lg)).cast("long").alias("patients")
    )


# --- Averages, last values, stocks -----------------------------------------------------

def average_over_time(spark: SparkSession, data_dir: str, field: str = "beds_occupied") -> DataFrame:
    p = F.col("field") == field
    facts = fact_table(spark, data_dir).filter(p)
    return facts.groupBy("state_name").agg(
        measure_sum(p).alias("total"),
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("int").alias("days"),
        measure_avg_over_time(p).alias("avg_over_time"),
    )


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positivity as sum of positives over sum of tests (values arrive already weighted)."""
    facts = fact_table(spark, data_dir).filter(F.col("field").isin("tests_positive", "tests_performed"))
    g = facts.groupBy("state_name").agg(
        measure_sum(F.col("field") == "tests_positive").alias("positives"),
        measure_sum(F.col("field") == "tests_performed").alias("tests"),
    )
    return g.withColumn("positivity", safe_ratio(F.col("positives"), F.col("tests")))


def last_value_by_place(spark: SparkSession, data_dir: str, field: str = "beds_occupied") -> DataFrame:
    """Per state, totals over all rows of the state's latest date; the TOTAL row uses the
    latest date over all states. Rows are first summed per (state, date), then the
    latest date's sums are picked with max_by."""
    p = F.col("field") == field
    facts = fact_table(spark, data_dir).filter(p)
    ops = ("sum", "count", "max")
    states = last_value(facts, ["state_name"], p, ops)
    overall = last_value(facts.withColumn("_all", F.lit("TOTAL")), ["_all"], p, ops).withColumnRenamed("_all", "state_name")
    cols = ["state_name", "last_date", "last_sum", F.col("last_count").cast("long").alias("last_count"), "last_max"]
    return states.select(*cols).unionByName(overall.select(*cols))


def stock_period_totals(
    spark: SparkSession, data_dir: str, field: str = "beds_available", as_of: str = "2023-12-31"
) -> DataFrame:
    """Monthly stock totals from the last Monday week of each month (clipped to the month)
    that starts on or before the earlier of the month's end and ``as_of``."""
    facts = fact_table(spark, data_dir).filter((F.col("field") == field) & (F.col("month") <= _d(as_of)))
    month = F.col("month")
    anchor = F.least(F.last_day(month), _d(as_of))
    start = F.greatest(cal.week_start(anchor), month)
    end = F.least(F.date_add(cal.week_start(anchor), 7), F.add_months(month, 1))
    chosen = facts.withColumn("period_start", start).filter(
        (F.col("date") >= F.col("period_start")) & (F.col("date") < end)
    )
    return chosen.groupBy("month", "period_start").agg(F.sum("val_sum").alias("total"))


# --- Formulas ----------------------------------------------------------------------------

def formula_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 * positives / tests per state; absent parts count 0, null with no parts or T = 0."""
    facts = fact_table(spark, data_dir).filter(F.col("field").isin("tests_positive", "tests_performed"))
    pp, tp = F.col("field") == "tests_positive", F.col("field") == "tests_performed"
    g = facts.groupBy("state_name").agg(
        F.coalesce(measure_sum(pp), F.lit(0.0)).alias("P"), F.coalesce(measure_sum(tp), F.lit(0.0)).alias("T"),
        (F.bool_or(pp) | F.bool_or(tp)).alias("present"),
    )
    return g.select(
        "state_name", F.when(F.col("present"), safe_ratio(F.col("P") * 100, F.col("T"))).alias("positivity_pct")
    )


def named_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued indicator per state: plain sums, composites (sum of children) and
    calculated formulas, from one aggregate over the facts. The catalog is the query's
    definition, read on the driver to order it by what depends on what."""
    rows = read_table(spark, data_dir, "indicators").collect()
    return evaluate_catalog(fact_table(spark, data_dir), ["state_name"], [r.asDict() for r in rows])


# --- Cohorts -----------------------------------------------------------------------------

def cohort_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per state in A or B, A and B, and A not B (A: diabetes, B: died), over the
    case records whose municipality is matched."""
    located = locate_cases(spark, data_dir, case_records(spark, data_dir)).filter(F.col("place_code").isNotNull())
    dims = municipality_dims(read_table(spark, data_dir, "places")).select("place_code", "state_name")
    rows = located.select(
        "place_code", (code("diabetes") == "1").alias("a"), (code("evolucao") == "2").alias("b")
    ).join(dims, "place_code", "left")
    a, b = flt.definite(F.col("a")), flt.definite(F.col("b"))
    # A notification has one case record, so its patient is counted without another grouping.
    return rows.groupBy("state_name").agg(
        F.count_if(a | b).alias("either"), F.count_if(a & b).alias("both"), F.count_if(a & ~b).alias("a_not_b")
    )


def entity_threshold_counts(
    spark: SparkSession, data_dir: str, threshold: float = 100, inclusive: bool = False, year: int = 2021
) -> DataFrame:
    """Per state, municipalities whose own yearly case total passes a threshold."""
    facts = fact_table(spark, data_dir).filter(
        (F.col("source") == "case_notifications") & (F.col("field") == "cases")
        & (F.col("month") >= _d(f"{year}-01-01")) & (F.col("month") < _d(f"{year + 1}-01-01"))
    )
    per_place = facts.groupBy("state_name", "place_code").agg(F.sum("val_sum").alias("total"))
    test = F.col("total") >= threshold if inclusive else F.col("total") > threshold
    return per_place.groupBy("state_name").agg(F.count_if(test).alias("municipalities"))


# DuckDB statements of some of these results over the raw tables (registered under their names).
def _over_facts(body: str) -> str:
    return "WITH " + FACTS_SQL + "\n" + body


FILTERED_INDICATOR_TOTALS_SQL = _over_facts(r"""
SELECT state_name, field, sum(val_sum) AS total FROM facts
WHERE field IN ('tests_performed', 'tests_positive') AND date >= DATE '2021-01-01' AND date < DATE '2022-01-01'
  AND (coalesce(source = 'lab_network', false) OR coalesce(regexp_matches(municipality_name, '^(São|Santa) '), false))
  AND state_name IS NOT NULL
GROUP BY state_name, field
""")

INDICATOR_TABLE_BY_PLACE_SQL = _over_facts(r"""
SELECT state_name, sum(val_sum) AS total, sum(n) AS points, sum(val_sum) / sum(n) AS average,
       min(val_sum) AS min_row, max(val_sum) AS max_row, max(val_max) AS max_point
FROM facts WHERE field = 'tests_positive' GROUP BY state_name
""")

CALENDAR_BUCKET_TOTALS_SQL = _over_facts(r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS bucket, field, sum(val_sum) AS total, sum(n) AS points
FROM facts GROUP BY ALL
""")

EPI_WEEK_TOTALS_SQL = _over_facts(r"""
SELECT state_name, epi_year, CAST((ws - w1) / 7 + 1 AS INTEGER) AS epi_week, ws AS week_start, sum(n) AS cases
FROM (SELECT *, year(ws + 3) AS epi_year,
             make_date(year(ws + 3), 1, 4) - CAST((dayofweek(make_date(year(ws + 3), 1, 4)) + 6) % 7 AS INTEGER) AS w1
      FROM (SELECT *, date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS ws FROM facts
            WHERE source = 'case_notifications' AND field = 'covid_confirmed'))
GROUP BY ALL
""")

SUBTOTAL_TABLE_SQL = _over_facts(r"""
SELECT CASE WHEN GROUPING(state_name) = 1 THEN 'TOTAL' ELSE state_name END AS state_name,
       CASE WHEN GROUPING(state_name) = 1 THEN NULL WHEN GROUPING(source) = 1 THEN 'TOTAL' ELSE source END AS source,
       month_text AS month, tests, positives,
       CASE WHEN tests <> 0 THEN positives / tests END AS positivity
FROM (SELECT state_name, source, month_text,
             sum(CASE WHEN field = 'tests_performed' THEN val_sum END) AS tests,
             sum(CASE WHEN field = 'tests_positive' THEN val_sum END) AS positives,
             GROUPING(state_name) AS g_state, GROUPING(source) AS g_source
      FROM (SELECT *, strftime(month, '%Y-%m-%d') AS month_text FROM facts
            WHERE field IN ('tests_performed', 'tests_positive'))
      GROUP BY GROUPING SETS ((state_name, source, month_text), (), (state_name)))
""").replace("GROUPING(state_name) = 1 THEN 'TOTAL'", "g_state = 1 THEN 'TOTAL'").replace(
    "WHEN GROUPING(state_name) = 1 THEN NULL WHEN GROUPING(source) = 1", "WHEN g_state = 1 THEN NULL WHEN g_source = 1")

AVERAGE_OVER_TIME_SQL = _over_facts(r"""
SELECT state_name, sum(val_sum) AS total, CAST(max(date) - min(date) + 1 AS INTEGER) AS days,
       sum(val_sum) / (max(date) - min(date) + 1) AS avg_over_time
FROM facts WHERE field = 'beds_occupied' GROUP BY state_name
""")

WEIGHTED_AVERAGE_SQL = _over_facts(r"""
SELECT state_name, positives, tests, CASE WHEN tests <> 0 THEN positives / tests END AS positivity FROM (
    SELECT state_name, sum(CASE WHEN field = 'tests_positive' THEN val_sum END) AS positives,
           sum(CASE WHEN field = 'tests_performed' THEN val_sum END) AS tests
    FROM facts WHERE field IN ('tests_positive', 'tests_performed') GROUP BY state_name)
""")

FORMULA_RATIOS_SQL = _over_facts(r"""
SELECT state_name, CASE WHEN T <> 0 THEN 100 * P / T END AS positivity_pct FROM (
    SELECT state_name, coalesce(sum(CASE WHEN field = 'tests_positive' THEN val_sum END), 0) AS P,
           coalesce(sum(CASE WHEN field = 'tests_performed' THEN val_sum END), 0) AS T
    FROM facts WHERE field IN ('tests_positive', 'tests_performed') GROUP BY state_name)
""")

ENTITY_THRESHOLD_COUNTS_SQL = _over_facts(r"""
SELECT state_name, count(*) FILTER (WHERE total > 100) AS municipalities FROM (
    SELECT state_name, place_code, sum(val_sum) AS total FROM facts
    WHERE source = 'case_notifications' AND field = 'cases' AND year(date) = 2021 GROUP BY ALL)
GROUP BY state_name
""")

LAST_VALUE_BY_PLACE_SQL = _over_facts(r"""
WITH per_day AS (SELECT state_name, date, sum(val_sum) AS s, sum(n) AS c, max(val_max) AS m
                 FROM facts WHERE field = 'beds_occupied' GROUP BY ALL),
     overall AS (SELECT date, sum(s) AS s, sum(c) AS c, max(m) AS m FROM per_day GROUP BY date)
SELECT state_name, max(date) AS last_date, arg_max(s, date) AS last_sum, arg_max(c, date) AS last_count,
       arg_max(m, date) AS last_max FROM per_day GROUP BY state_name
UNION ALL
SELECT 'TOTAL', max(date), arg_max(s, date), arg_max(c, date), arg_max(m, date) FROM overall
""").replace("WITH " + FACTS_SQL + "\n\nWITH per_day", "WITH " + FACTS_SQL + ",\nper_day")

SEARCH_RESULT_ROWS_SQL = _over_facts(r"""
SELECT state_name, municipality_name, total FROM (
    SELECT state_name, municipality_name, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY ALL)
WHERE coalesce(contains(lower(strip_accents(state_name)), 'sao') OR contains(lower(strip_accents(state_name)), 'norte')
      OR contains(lower(strip_accents(municipality_name)), 'sao') OR contains(lower(strip_accents(municipality_name)), 'norte'), false)
   OR coalesce(contains(lower(strip_accents(municipality_name)), 'sao') OR contains(lower(strip_accents(municipality_name)), 'norte'), false)
""")

SEASONAL_PROFILE_SQL = _over_facts(r"""
SELECT CAST(month(date) AS VARCHAR) AS season, field, sum(val_sum) AS total, CAST(count(DISTINCT year(date)) AS INTEGER) AS years
FROM facts GROUP BY ALL
""")

FISCAL_PERIOD_TOTALS_SQL = _over_facts(r"""
SELECT period_start, field, fiscal_year, sum(val_sum) AS total FROM (
    SELECT *, CAST(date_trunc('month', date) - INTERVAL ((month(date) - 7 + 12) % 12) MONTH AS DATE) AS fy_start FROM facts) f,
    LATERAL (SELECT CAST(fy_start + INTERVAL (((month(date) - 7 + 12) % 12) // 3 * 3) MONTH AS DATE) AS period_start,
                    year(fy_start + INTERVAL 11 MONTH) AS fiscal_year)
GROUP BY ALL
""")

CUSTOM_INTERVAL_TOTALS_SQL = _over_facts(r"""
SELECT i.s AS interval_start, i.e AS interval_end, f.field, sum(f.val_sum) AS total
FROM facts f JOIN (VALUES (DATE '2020-03-01', DATE '2020-09-01'), (DATE '2020-06-01', DATE '2021-06-01'),
                          (DATE '2022-01-01', DATE '2022-02-01')) i(s, e)
  ON f.date >= i.s AND f.date < i.e
GROUP BY ALL
""")

DISTINCT_REPORTING_PLACES_SQL = "WITH " + REPORT_ROWS_SQL + r"""
SELECT p.state_name, v.field,
    CASE WHEN bool_or(v.val > 0) THEN count(DISTINCT v.place_code) FILTER (WHERE v.val > 0) END AS places
FROM (SELECT DISTINCT ON (report_id) * FROM valid_reports) v LEFT JOIN places p ON p.place_code = v.place_code
GROUP BY ALL
"""

COHORT_SET_COUNTS_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT p.state_name,
    count(*) FILTER (WHERE a OR b) AS either, count(*) FILTER (WHERE a AND b) AS both,
    count(*) FILTER (WHERE a AND NOT b) AS a_not_b
FROM (SELECT place_code, coalesce(trim(diabetes) = '1', false) AS a, coalesce(trim(evolucao) = '2', false) AS b
      FROM located_cases WHERE place_code IS NOT NULL) c JOIN places p ON p.place_code = c.place_code
GROUP BY ALL
"""

HIERARCHY_TOTALS_SQL = _over_facts(r"""
SELECT CASE lvl WHEN 0 THEN 'Overall' WHEN 1 THEN coalesce(state_name, 'null')
            WHEN 2 THEN coalesce(state_name, 'null') || '|' || coalesce(health_region_name, 'null')
            ELSE coalesce(state_name, 'null') || '|' || coalesce(health_region_name, 'null') || '|' || coalesce(municipality_name, 'null') END AS key,
       CASE lvl WHEN 0 THEN NULL WHEN 1 THEN 'Overall' WHEN 2 THEN coalesce(state_name, 'null')
            ELSE coalesce(state_name, 'null') || '|' || coalesce(health_region_name, 'null') END AS parent,
       CAST(lvl AS INTEGER) AS level,
       CASE lvl WHEN 0 THEN 'Overall' WHEN 1 THEN state_name WHEN 2 THEN health_region_name ELSE municipality_name END AS name,
       total
FROM (SELECT state_name, health_region_name, municipality_name, sum(val_sum) AS total,
             3 - GROUPING(state_name) - GROUPING(health_region_name) - GROUPING(municipality_name) AS lvl
      FROM facts WHERE field = 'cases' GROUP BY ROLLUP (state_name, health_region_name, municipality_name))
""")

RELATIVE_PERIOD_TOTALS_SQL = _over_facts(r"""
SELECT field, DATE '2023-09-01' AS start, DATE '2023-12-01' AS "end", sum(val_sum) AS total
FROM facts WHERE date >= DATE '2023-09-01' AND date < DATE '2023-12-01' GROUP BY field
""")

STOCK_PERIOD_TOTALS_SQL = _over_facts(r"""
SELECT month, period_start, sum(val_sum) AS total FROM (
    SELECT *, greatest(anchor - CAST((dayofweek(anchor) + 6) % 7 AS INTEGER), month) AS period_start,
              least(anchor - CAST((dayofweek(anchor) + 6) % 7 AS INTEGER) + 7, CAST(month + INTERVAL 1 MONTH AS DATE)) AS period_end
    FROM (SELECT *, least(last_day(month), DATE '2023-12-31') AS anchor FROM facts
          WHERE field = 'beds_available' AND month <= DATE '2023-12-31'))
WHERE date >= period_start AND date < period_end GROUP BY ALL
""")

ETHIOPIAN_CALENDAR_TOTALS_SQL = _over_facts(r"""
SELECT eth_year, eth_period, field,
    ['Meskerem', 'Tikimt', 'Hidar', 'Tahsas', 'Tir', 'Yekatit', 'Megabit', 'Miazia', 'Genbot', 'Sene', 'Hamle',
     'Nehase', 'Pagume'][eth_period] AS label, sum(val_sum) AS total
FROM (SELECT *, CAST(4 * (en // 1461) + k AS INTEGER) AS eth_year, CAST((er - 365 * k) // 30 + 1 AS INTEGER) AS eth_period
      FROM (SELECT *, least(er // 365, 3) AS k FROM (
            SELECT *, (date - DATE '1970-01-01') + 716732 AS en, ((date - DATE '1970-01-01') + 716732) % 1461 AS er FROM facts)))
GROUP BY ALL
""")

ETHIOPIAN_FISCAL_TOTALS_SQL = _over_facts(r"""
SELECT CAST(CASE WHEN mm >= 11 THEN y + 1 ELSE y END AS INTEGER) AS fiscal_year,
       CAST(((m - 11 + 12) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter, field, sum(val_sum) AS total
FROM (SELECT *, CASE WHEN mm = 13 THEN 1 ELSE mm END AS m FROM (
      SELECT *, 4 * (en // 1461) + least(er // 365, 3) AS y, (er - 365 * least(er // 365, 3)) // 30 + 1 AS mm FROM (
            SELECT *, (date - DATE '1970-01-01') + 716732 AS en, ((date - DATE '1970-01-01') + 716732) % 1461 AS er FROM facts)))
GROUP BY ALL
""")


ROW_POLICY_TOTALS_SQL = "WITH " + FACTS_SQL + POLICY_SQL + "SELECT user_name, field, sum(total) AS total FROM seen GROUP BY ALL"

TEAM_POLICY_TOTALS_SQL = "WITH " + FACTS_SQL + POLICY_SQL + """
SELECT team, field, sum(total) AS total, sum(points) AS points
FROM (SELECT DISTINCT right(user_name, 1) AS team, * EXCLUDE (user_name) FROM seen) GROUP BY ALL
"""
