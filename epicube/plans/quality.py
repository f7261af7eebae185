"""Data quality and profiling: report counts, reporting tables, quality scores, coverage
digests, run summaries, dimension support and cardinalities, snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters as flt
from ..operators.quality import profile_counts, score_reporting
from ..operators.ranks import with_ranks
from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .facts import FACTS_SQL, fact_table
from .reports import REPORT_ROWS_SQL, report_rows, valid_report_rows


def report_counts(spark: SparkSession, data_dir: str, field: str = "tests_performed") -> DataFrame:
    """Reports (points matching the indicator's filter) per state and date, with a
    whole-period row per state (date null), both from one grouping-sets aggregate."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == field)
    g = facts.groupingSets([["state_name", "date"], ["state_name"]], "state_name", "date").agg(
        F.sum("n").alias("reports")
    )
    return g.select("state_name", "date", "reports")


def reporting_table(spark: SparkSession, data_dir: str, field: str = "tests_performed",
                    as_of: str = "2023-12-31") -> DataFrame:
    """Per municipality: days reported, days anyone reported, the percentage, the last
    report and the days silent since."""
    rows = valid_report_rows(spark, data_dir).filter(
        (F.col("field") == field) & (F.col("date") <= F.to_date(F.lit(as_of)))
    ).select("place_code", "date")
    per_day = rows.distinct()
    all_dates = per_day.select("date").distinct().count()
    per = per_day.groupBy("place_code").agg(F.count(F.lit(1)).alias("report_dates"), F.max("date").alias("last_report"))
    return per.select(
        "place_code", "report_dates", F.lit(all_dates).cast("long").alias("all_dates"),
        F.round(F.lit(100.0) * F.col("report_dates") / F.lit(all_dates), 2).alias("pct"),
        "last_report", F.datediff(F.to_date(F.lit(as_of)), F.col("last_report")).alias("silent_days"),
    )


def quality_scorecard(spark: SparkSession, data_dir: str, field: str = "tests_performed",
                      start: str = "2023-01-01", end: str = "2024-01-01", as_of: str = "2023-12-31") -> DataFrame:
    """Age, freshness, trend and completeness of each municipality's reporting of ``field``
    over [start, end), plus an overall row (place_code null) scored on all places' summed counts."""
    rows = valid_report_rows(spark, data_dir).filter(F.col("field") == field).select("place_code", "date")
    first = rows.groupBy("place_code").agg(F.min("date").alias("first"))
    in_iv = rows.filter((F.col("date") >= F.to_date(F.lit(start))) & (F.col("date") < F.to_date(F.lit(end))))
    c = in_iv.groupBy("place_code", "date").agg(F.count(F.lit(1)).alias("c"))
    overall = c.groupBy("date").agg(F.sum("c").alias("c")).select(F.lit(None).cast("long").alias("place_code"), "date", "c")
    first_all = rows.agg(F.min("date").alias("first")).select(F.lit(None).cast("long").alias("place_code"), "first")
    return score_reporting(c.unionByName(overall), first.unionByName(first_all), end, as_of)


def report_count_profile(spark: SparkSession, data_dir: str, field: str = "tests_performed", start: str = "2022-01-01", end: str = "2023-01-01") -> DataFrame:
    """Each municipality's number of reports of a field per reporting date, and that of all places."""
    rows = valid_report_rows(spark, data_dir).filter(flt.eq("field", field) & flt.interval(start, end))
    return profile_counts(rows.groupBy("place_code", "date").agg(F.count("*").alias("c")), "place_code")


def outlying_reports(spark: SparkSession, data_dir: str, reach: float = 1.5) -> DataFrame:
    """Single reports whose value lies further outside their field's quartiles than ``reach`` times
    the distance between these, with the field's limits."""
    rows = valid_report_rows(spark, data_dir).select("report_id", "place_code", "date", "field", "val")
    ranked = with_ranks(rows.select("field", "val"), ["field"], ["val"])
    sizes = rows.groupBy("field").agg(F.count("*").alias("n")).where("n >= 4")
    at = lambda share: F.max(F.when(F.col("rank") == F.floor(F.col("n") * share + 0.5), F.col("val")))
    quartiles = ranked.join(sizes, "field").groupBy("field").agg(at(0.25).alias("q1"), at(0.75).alias("q3"))
    spread = reach * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("field", (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper"))
    return rows.join(limits, "field").where("val < lower or val > upper").select("report_id", "place_code", "date", "field", "val", "lower", "upper")


def field_reporting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir)
    return facts.groupBy("field").agg(
        F.sum("n").alias("points"), F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def dimension_values(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ()) -> DataFrame:
    """Distinct municipalities of the facts labelled leaf-upward, filtered by keywords."""
    facts = fact_table(spark, data_dir).filter(F.col("municipality_name").isNotNull())
    vals = facts.select("municipality_name", "health_region_name", "state_name").distinct()
    vals = vals.withColumn("label", F.concat_ws(", ", "municipality_name", "health_region_name", "state_name"))
    words = [w for t in terms for w in t.split()]
    for w in words:
        vals = vals.filter(F.lower(F.col("label")).contains(w.lower()))
    return vals


def coverage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir)
    g = facts.rollup("source", "field").agg(
        F.sum("n").alias("points"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "source").otherwise("field")
    return g.select(level.alias("level"), "source", "field", "points", "first_date", "last_date")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility-report source and for all sources: points, dates, fields, mapped and
    unmatched places. The checked rows are first reduced to their different combinations, which
    the distinct counts then go over."""
    valid, lost = F.col("reason").isNull(), F.col("reason") == "no location match"
    rows = report_rows(spark, data_dir).groupBy(
        "source", F.when(valid, F.col("field")).alias("field"), F.when(valid, F.col("place_code")).alias("place"),
        F.when(lost, F.struct("state_raw", "district_raw")).alias("pair"),
    ).agg(F.count_if(valid).alias("points"), F.min(F.when(valid, F.col("date"))).alias("first_date"), F.max(F.when(valid, F.col("date"))).alias("last_date"))
    g = rows.rollup("source").agg(
        F.sum("points").alias("points"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count_distinct("field").alias("fields"), F.count_distinct("place").alias("mapped_places"),
        F.count_distinct("pair").alias("unmatched_places"), F.grouping("source").alias("g"),
    )
    return g.select(
        F.when(F.col("g") == 1, F.lit("ALL_SOURCES")).otherwise(F.col("source")).alias("source"),
        "points", "first_date", "last_date", "fields", "mapped_places", "unmatched_places",
    )


SUPPORT_DIMENSIONS = ["state_name", "health_region_name", "municipality_name", "sex"]


def field_dimension_support(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir)
    g = facts.groupBy("field").agg(*[F.bool_or(F.col(d).isNotNull()).alias(d) for d in SUPPORT_DIMENSIONS])
    return g.select("field", F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(d), F.lit(d)) for d in SUPPORT_DIMENSIONS]
    ))).alias("dimensions"))


PROFILE_DIMENSIONS = ["state_name", "health_region_name", "municipality_name", "source", "field", "sex"]


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per dimension and the most of them within any one state. The facts are first
    reduced to their different combinations, which the distinct counts then go over."""
    facts = fact_table(spark, data_dir).select(*PROFILE_DIMENSIONS).distinct()
    per_state = facts.groupBy("state_name").agg(*[F.count_distinct(d).alias(f"n_{d}") for d in PROFILE_DIMENSIONS])
    within = per_state.agg(*[F.max(f"n_{d}").alias(d) for d in PROFILE_DIMENSIONS])
    overall = facts.agg(*[F.count_distinct(d).alias(d) for d in PROFILE_DIMENSIONS])
    a = overall.unpivot([], PROFILE_DIMENSIONS, "dimension", "distinct")
    b = within.unpivot([], PROFILE_DIMENSIONS, "dimension", "max_within_state")
    return a.join(b, "dimension").select(
        "dimension", F.col("distinct").cast("long"), F.col("max_within_state").cast("long")
    )


POINT_COLUMNS = ["place_code", "date", "source", "field", "val"]


def diff_snapshots(spark: SparkSession, data_dir: str, cut: str = "2023-06-01", sample: int = 100,
                   out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Report points of the current run with no equal (nulls equal) in the previous run,
    here the run built from rows submitted before ``cut``. Writes summary statistics and a
    sample of ``sample`` new rows, chosen by a hash of the row so every run picks the same."""
    # A point is new when every report of it was submitted from the cut on.
    points = valid_report_rows(spark, data_dir).groupBy(*POINT_COLUMNS).agg(F.min("submitted_at").alias("first"))
    new = points.filter(F.col("first").isNull() | (F.col("first") >= F.to_timestamp(F.lit(cut)))).select(*POINT_COLUMNS)
    root = output_root(spark, data_dir, out_dir)
    path = write_snapshot(new, snapshot_path(root, "diff_new_rows", run_date))
    new = spark.read.parquet(path)
    stats = new.agg(F.count(F.lit(1)).alias("count"), F.avg("val").alias("mean"), F.min("val").alias("min"),
                    F.max("val").alias("max"))
    write_snapshot(stats.coalesce(1), snapshot_path(root, "diff_summary", run_date))
    picked = new.withColumn("_h", F.xxhash64(*POINT_COLUMNS)).orderBy("_h", *POINT_COLUMNS).limit(sample).drop("_h")
    write_snapshot(picked.coalesce(1), snapshot_path(root, "diff_sample", run_date))
    return new


def unpublished_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in the facts but not in the indicator catalog, with their sources."""
    facts = fact_table(spark, data_dir)
    catalog = read_table(spark, data_dir, "indicators").select(F.col("field_id").alias("field"))
    per = facts.groupBy("field", "source").agg(F.sum("n").alias("rows"))
    return per.join(catalog, "field", "left_anti")


# DuckDB statements of some of these results over the raw tables (registered under their names).
def _over_facts(body: str) -> str:
    return "WITH " + FACTS_SQL + "\n" + body


REPORT_COUNTS_SQL = _over_facts(r"""
SELECT state_name, date, sum(n) AS reports FROM facts WHERE field = 'tests_performed'
GROUP BY GROUPING SETS ((state_name, date), (state_name))
""")

FIELD_REPORTING_STATS_SQL = _over_facts(r"""
SELECT field, sum(n) AS points, count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
FROM facts GROUP BY field
""")

DIMENSION_VALUES_SQL = _over_facts(r"""
SELECT DISTINCT municipality_name, health_region_name, state_name,
       concat_ws(', ', municipality_name, health_region_name, state_name) AS label
FROM facts WHERE municipality_name IS NOT NULL
""")

COVERAGE_DIGEST_SQL = _over_facts(r"""
SELECT CASE WHEN GROUPING(source) = 1 THEN 'all' WHEN GROUPING(field) = 1 THEN 'source' ELSE 'field' END AS level,
       source, field, sum(n) AS points, min(date) AS first_date, max(date) AS last_date
FROM facts GROUP BY ROLLUP (source, field)
""")

FIELD_DIMENSION_SUPPORT_SQL = _over_facts(r"""
SELECT field, list_sort(list_filter([
    CASE WHEN bool_or(state_name IS NOT NULL) THEN 'state_name' END,
    CASE WHEN bool_or(health_region_name IS NOT NULL) THEN 'health_region_name' END,
    CASE WHEN bool_or(municipality_name IS NOT NULL) THEN 'municipality_name' END,
    CASE WHEN bool_or(sex IS NOT NULL) THEN 'sex' END], lambda x: x IS NOT NULL)) AS dimensions
FROM facts GROUP BY field
""")

UNPUBLISHED_FIELDS_SQL = _over_facts(r"""
SELECT field, source, sum(n) AS rows FROM facts
WHERE field NOT IN (SELECT field_id FROM indicators WHERE field_id IS NOT NULL)
GROUP BY field, source
""")

RUN_SUMMARY_SQL = "WITH " + REPORT_ROWS_SQL + r"""
SELECT coalesce(source, 'ALL_SOURCES') AS source,
       count(*) FILTER (WHERE reason IS NULL) AS points,
       min(date) FILTER (WHERE reason IS NULL) AS first_date,
       max(date) FILTER (WHERE reason IS NULL) AS last_date,
       count(DISTINCT field_id) FILTER (WHERE reason IS NULL) AS fields,
       count(DISTINCT located_code) FILTER (WHERE reason IS NULL) AS mapped_places,
       count(DISTINCT (state_raw, district_raw)) FILTER (WHERE reason = 'no location match') AS unmatched_places
FROM reasoned_reports GROUP BY ROLLUP (source)
"""

CARDINALITY_PROFILE_SQL = _over_facts(r"""
SELECT 'state_name' AS dimension, count(DISTINCT state_name) AS distinct,
       (SELECT max(c) FROM (SELECT count(DISTINCT state_name) AS c FROM facts GROUP BY state_name)) AS max_within_state FROM facts
UNION ALL SELECT 'health_region_name', count(DISTINCT health_region_name),
       (SELECT max(c) FROM (SELECT count(DISTINCT health_region_name) AS c FROM facts GROUP BY state_name)) FROM facts
UNION ALL SELECT 'municipality_name', count(DISTINCT municipality_name),
       (SELECT max(c) FROM (SELECT count(DISTINCT municipality_name) AS c FROM facts GROUP BY state_name)) FROM facts
UNION ALL SELECT 'source', count(DISTINCT source),
       (SELECT max(c) FROM (SELECT count(DISTINCT source) AS c FROM facts GROUP BY state_name)) FROM facts
UNION ALL SELECT 'field', count(DISTINCT field),
       (SELECT max(c) FROM (SELECT count(DISTINCT field) AS c FROM facts GROUP BY state_name)) FROM facts
UNION ALL SELECT 'sex', count(DISTINCT sex),
       (SELECT max(c) FROM (SELECT count(DISTINCT sex) AS c FROM facts GROUP BY state_name)) FROM facts
""")

REPORTING_TABLE_SQL = "WITH " + REPORT_ROWS_SQL + r""",
v AS (SELECT DISTINCT place_code, date FROM valid_reports WHERE field = 'tests_performed' AND date <= DATE '2023-12-31'),
a AS (SELECT count(DISTINCT date) AS all_dates FROM v)
SELECT place_code, count(*) AS report_dates, any_value(a.all_dates) AS all_dates,
    round(100.0 * count(*) / any_value(a.all_dates), 2) AS pct, max(date) AS last_report,
    CAST(DATE '2023-12-31' - max(date) AS INTEGER) AS silent_days
FROM v, a GROUP BY place_code
"""

DIFF_SNAPSHOTS_SQL = "WITH " + REPORT_ROWS_SQL + r"""
SELECT DISTINCT place_code, date, source, field, val FROM valid_reports
EXCEPT
SELECT DISTINCT place_code, date, source, field, val FROM valid_reports WHERE submitted_at < TIMESTAMP '2023-06-01'
"""

# Brute force: the zero-filled grid of places by axis dates is built explicitly here.
QUALITY_SCORECARD_SQL = "WITH " + REPORT_ROWS_SQL + r""",
rows AS (SELECT place_code, date FROM valid_reports WHERE field = 'tests_performed'),
firsts AS (SELECT place_code, min(date) AS first FROM rows GROUP BY place_code
           UNION ALL SELECT NULL, min(date) FROM rows),
c0 AS (SELECT place_code, date, count(*) AS c FROM rows
       WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01' GROUP BY ALL),
c AS (SELECT * FROM c0 UNION ALL SELECT NULL, date, sum(c) FROM c0 GROUP BY date),
axis AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, date - lag(date) OVER (ORDER BY date) AS gap
         FROM (SELECT DISTINCT date FROM c0)),
stats AS (SELECT count(*) AS n, quantile_cont(gap, 0.5) AS period, min(date) AS axis_first FROM axis),
places_ AS (SELECT DISTINCT place_code FROM c),
grid AS (SELECT p.place_code, a.date, a.i, coalesce(c.c, 0) AS c FROM places_ p CROSS JOIN axis a
         LEFT JOIN c ON c.place_code IS NOT DISTINCT FROM p.place_code AND c.date = a.date),
e AS (SELECT least(DATE '2024-01-01' - 1, DATE '2023-12-31') AS e),
per AS (SELECT g.place_code, avg(c) AS mean, stddev_pop(c) AS sd, regr_slope(c, i) AS slope,
               max(date) FILTER (WHERE c > 0 AND date <= (SELECT e FROM e)) AS last_hit FROM grid g GROUP BY g.place_code),
sc AS (SELECT per.place_code, s.period, s.n,
              1 - exp(-0.05 * (coalesce(last_hit, s.axis_first) - f.first) / s.period) AS age,
              exp(-0.5 * ((SELECT e FROM e) - coalesce(last_hit, s.axis_first)) / s.period) AS freshness,
              least(greatest(slope / mean, -1), 0) AS trend,
              4 * least(greatest(1 - sd / mean, 0), 1) AS comp
       FROM per JOIN firsts f ON f.place_code IS NOT DISTINCT FROM per.place_code, stats s)
SELECT place_code, period,
    CASE WHEN n >= 5 THEN age ELSE 0 END AS age, CASE WHEN n >= 5 THEN freshness ELSE 0 END AS freshness,
    CASE WHEN n >= 5 THEN trend ELSE 0 END AS trend,
    CAST(CASE WHEN n >= 5 THEN round_even(age + freshness + trend, 0) ELSE 0 END AS INTEGER) AS characteristics,
    CAST(CASE WHEN n >= 5 THEN round_even(comp, 0) ELSE 0 END AS INTEGER) AS completeness,
    n >= 5 AS success
FROM sc
"""

REPORT_COUNT_PROFILE_SQL = "WITH " + REPORT_ROWS_SQL + r""",
r AS (SELECT * FROM valid_reports WHERE field = 'tests_performed' AND date >= DATE '2022-01-01' AND date < DATE '2023-01-01'),
axis AS (SELECT DISTINCT date FROM r),
c AS (SELECT p.place_code, a.date, count(r.report_id) AS c FROM (SELECT DISTINCT place_code FROM r) p CROSS JOIN axis a
      LEFT JOIN r ON r.place_code = p.place_code AND r.date = a.date GROUP BY ALL
      UNION ALL SELECT NULL, date, count(*) FROM r GROUP BY date),
modes AS (SELECT place_code, c AS mode FROM (SELECT place_code, c, count(*) AS k FROM c GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY place_code ORDER BY k DESC, c) = 1)
SELECT c.place_code, CASE WHEN k THEN sum(c) ELSE 0 END AS total, CASE WHEN k THEN sum(c) // count(*) ELSE 0 END AS average,
       CASE WHEN k THEN min(c) ELSE 0 END AS least, CASE WHEN k THEN max(c) ELSE 0 END AS greatest, CASE WHEN k THEN any_value(mode) ELSE 0 END AS mode,
       CASE WHEN k THEN round_even(stddev_pop(c), 1) ELSE 0 END AS deviation
FROM c JOIN modes m ON m.place_code IS NOT DISTINCT FROM c.place_code, (SELECT count(*) >= 5 AS k FROM axis) GROUP BY c.place_code, k
"""

OUTLYING_REPORTS_SQL = "WITH " + REPORT_ROWS_SQL + r""",
i AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY val) - 1 AS i, count(*) OVER (PARTITION BY field) AS n FROM valid_reports),
q AS (SELECT field, max(val) FILTER (WHERE i = floor(n * 0.25 + 0.5)) AS q1, max(val) FILTER (WHERE i = floor(n * 0.75 + 0.5)) AS q3
      FROM i WHERE n >= 4 GROUP BY field)
SELECT report_id, place_code, date, field, val, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM valid_reports JOIN q USING (field) WHERE val < q1 - 1.5 * (q3 - q1) OR val > q3 + 1.5 * (q3 - q1)
"""
