"""The fact table: every point of every source rolled up on all its dimensions.

Points are valid report rows (sex missing) and one point of value 1 per case record and
count field. Identical (place_code, date, source, field, sex) points are rolled into
n, val_sum, val_min and val_max; the aggregation is partial per task before its shuffle,
so a hot place or day costs one pre-aggregated row per task rather than all its rows.
Case records are counted for all count fields at once and get a row per field afterwards.
Facts are written partitioned by month under a run-dated snapshot; queries then prune
months from their date filters and read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.measures import rollup
from ..operators.places import municipality_dims
from ..sources.storage import (
    materialized, output_root, read_snapshot, snapshot_path, write_snapshot,
)
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, case_flag_exprs, case_records, locate_cases
from .reports import REPORT_ROWS_SQL, valid_report_rows

FACT_TABLES = ["facility_reports", "case_notifications", "places", "place_aliases"]

FACT_SCHEMA = T.StructType([
    T.StructField("place_code", T.LongType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("health_region_name", T.StringType()),
    T.StructField("municipality_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("val_sum", T.DoubleType()),
    T.StructField("val_min", T.DoubleType()),
    T.StructField("val_max", T.DoubleType()),
    T.StructField("month", T.DateType()),
])

FACT_COLUMNS = [
    "place_code", "state_name", "health_region_name", "municipality_name", "date", "month",
    "source", "field", "sex", "n", "val_sum", "val_min", "val_max",
]


ROLLED = ["place_code", "date", "source", "field", "sex", "n", "val_sum", "val_min", "val_max"]


def rolled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All points of all sources, rolled up."""
    return roll_sources(valid_report_rows(spark, data_dir), locate_cases(spark, data_dir, case_records(spark, data_dir)))


def roll_sources(valid_reports: DataFrame, located_cases: DataFrame) -> DataFrame:
    """Rolled points of valid report rows and of the case records that have a date and a place.

    Reports have no sex, so records with one never share a point with them. These records are
    summed in one narrow row per place, date and sex, which needs a fraction of the memory and of
    the shuffle that a row per record and field would."""
    with_sex = F.col("sex").isNotNull()
    rest = rollup(points_of(valid_reports, located_cases.filter(~with_sex)), ["place_code", "date", "source", "field"])
    located = located_cases.filter(with_sex & F.col("reason").isNull())
    flags = case_flag_exprs()
    counts = located.groupBy("place_code", "date", "sex").agg(*[F.count_if(flag == 1).alias(name) for name, flag in flags.items()])
    long = counts.select("place_code", "date", "sex", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("n")) for name in flags])))
    cases = long.filter("n > 0").withColumns({
        "source": F.lit("case_notifications"), "val_sum": F.col("n").cast("double"), "val_min": F.lit(1.0), "val_max": F.lit(1.0)})
    return rest.withColumn("sex", F.lit(None).cast("string")).select(*ROLLED).unionByName(cases.select(*ROLLED))


def points_of(valid_reports: DataFrame, located_cases: DataFrame) -> DataFrame:
    """Points of valid report rows and of the case records that have a date and a place."""
    reports = valid_reports.select(
        "place_code", "date", "source", "field", F.lit(None).cast("string").alias("sex"), "val"
    )
    located = located_cases.filter(F.col("reason").isNull())
    per_field = [F.when(flag == 1, F.lit(name)) for name, flag in case_flag_exprs().items()]
    cases = located.select(
        "place_code", "date", F.lit("case_notifications").alias("source"),
        F.explode(F.array_compact(F.array(*per_field))).alias("field"), "sex", F.lit(1.0).alias("val"),
    )
    return reports.unionByName(cases)


def rollup_facts(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Points rolled up, as facts."""
    return facts_of(spark, data_dir, rollup(points, ["place_code", "date", "source", "field", "sex"]))


def facts_of(spark: SparkSession, data_dir: str, rolled: DataFrame, min_date: str | None = None, max_date: str | None = None) -> DataFrame:
    """Rolled points within the optional inclusive date bounds, with the place path columns of
    each municipality and the month of each date.

    Rows come rebalanced by month: adaptive execution splits a heavy month over several
    writers and merges light ones, so files stay near the advisory size whatever the skew.
    The place names join after that, so that they are not shuffled."""
    if min_date:
        rolled = rolled.filter(F.col("date") >= F.to_date(F.lit(min_date)))
    if max_date:
        rolled = rolled.filter(F.col("date") <= F.to_date(F.lit(max_date)))
    by_month = rolled.withColumn("month", F.trunc("date", "MM")).hint("rebalance", "month")
    dims = municipality_dims(read_table(spark, data_dir, "places")).drop("region_name")
    return by_month.join(dims, "place_code", "left").select(*FACT_COLUMNS)


def build_fact_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: str | None = None,
    min_date: str | None = None,
    max_date: str | None = None,
) -> DataFrame:
    """Build and write the fact table under ``<out>/facts/run_date=<run_date>/month=...``.
    A rerun for the same run date replaces that snapshot; earlier ones stay readable."""
    root = output_root(spark, data_dir, out_dir)
    facts = facts_of(spark, data_dir, rolled_sources(spark, data_dir), min_date, max_date)
    path = snapshot_path(root, "facts", run_date)
    write_snapshot(facts.sortWithinPartitions("month", "field"), path, ["month"])
    return read_facts(spark, path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fact table of ``data_dir`` (no date bounds), as queries read it.

    It is the materialised output of :func:`build_fact_snapshot`, kept in the shared
    folder under a digest of the input tables; it is rebuilt when an input changes or
    no committed snapshot exists for today."""
    def build() -> DataFrame:
        return facts_of(spark, data_dir, rolled_sources(spark, data_dir)).sortWithinPartitions("month", "field")

    path = materialized(spark, data_dir, "facts", FACT_TABLES, build, ["month"])
    return read_snapshot(spark, path, lambda p: read_facts(spark, p))


# DuckDB statement of the fact table over the raw tables (registered under their names).
FACTS_SQL = CASE_RECORDS_SQL + ",\n" + REPORT_ROWS_SQL + r""",
fact_points AS (
    SELECT place_code, date, source, field, CAST(NULL AS VARCHAR) AS sex, val FROM valid_reports
    UNION ALL
    SELECT place_code, date, 'case_notifications', field, sex, 1.0 FROM case_point_rows
),
facts AS (
    SELECT f.place_code, pl.state_name, pl.health_region_name, pl.municipality_name, f.date,
        CAST(date_trunc('month', f.date) AS DATE) AS month, f.source, f.field, f.sex,
        f.n, f.val_sum, f.val_min, f.val_max
    FROM (SELECT place_code, date, source, field, sex, count(*) AS n, sum(val) AS val_sum,
                 min(val) AS val_min, max(val) AS val_max
          FROM fact_points GROUP BY place_code, date, source, field, sex) f
    LEFT JOIN places pl ON pl.place_code = f.place_code
)"""

BUILD_FACT_SNAPSHOT_SQL = "WITH " + FACTS_SQL + "\nSELECT * FROM facts"
