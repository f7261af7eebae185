"""Facility reports: long-format aggregate reports from several sources, one value per row.

Each raw row is checked in order (date, field, value, place) and either becomes a valid
report row or is quarantined with the first reason it fails. The checks are per-row
expressions plus broadcast lookups against the place hierarchy, so no shuffle is needed
to check a row; repeated rows (copies sharing a ``report_id``) are removed before the
check, while rows are narrow. The checked rows are materialised once per input version, since most jobs start
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DMY_SLASH, ISO, parse_first
from ..functions.text import WHITE, fold_name, slug, strip_white
from ..operators.places import municipalities, municipality_name_keys
from ..operators.reshape import apply_hooks
from ..sources.extracts import stop_on_fatal
from ..sources.storage import (
    materialized, output_root, read_snapshot, snapshot_path, write_snapshot,
)
from ..sources.tables import read_table

# A decimal number as typed after thousands separators are removed: sign, digits, fraction.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

def value_text(c):
    """The typed value without white space and thousands commas."""
    return F.regexp_replace(c, rf"{WHITE}|,", "")


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state_key, district_key, place_code): the folded spellings naming exactly one
    municipality. Built from the two place lookups once per input version, since the
    folding regexes are the costly part and every matching job needs the table."""
    def build() -> DataFrame:
        return municipality_name_keys(read_table(spark, data_dir, "places"), read_table(spark, data_dir, "place_aliases"))

    path = materialized(spark, data_dir, "place_name_keys", ["places", "place_aliases"], build)
    return read_snapshot(spark, path, spark.read.parquet)


def annotate_reports(spark: SparkSession, data_dir: str, raw: DataFrame) -> DataFrame:
    """Adds date, field (slug), val, the located place_code and the reject reason."""
    places = read_table(spark, data_dir, "places")
    by_code = municipalities(places).select(F.col("place_code").alias("_code_match"))
    by_name = name_keys(spark, data_dir).withColumnRenamed("place_code", "_name_match")

    text = value_text(F.col("value"))
    df = raw.select(
        "report_id", "source", "state_raw", "district_raw", F.col("place_code").alias("place_code_raw"),
        "report_date", F.col("field").alias("field_raw"), "value", "submitted_at",
        parse_first(F.col("report_date"), [ISO, DMY_SLASH]).alias("date"),
        slug(F.col("field")).alias("field"),
        text.alias("_text"),
        strip_white(F.col("place_code")).try_cast("long").alias("_code"),
        # Folded in one place: written out twice, the generated code gets too long to be compiled by the JVM.
        F.transform(F.array("state_raw", "district_raw"), fold_name).alias("_keys"),
    ).select("*", F.get("_keys", F.lit(0)).alias("_state_key"), F.get("_keys", F.lit(1)).alias("_district_key"))
    df = df.join(by_code, df["_code"] == by_code["_code_match"], "left")
    df = df.join(
        by_name,
        (df["_state_key"] == by_name["state_key"]) & (df["_district_key"] == by_name["district_key"]),
        "left",
    )
    no_data = F.col("_text").isNull() | F.col("_text").isin("", "-")
    val = F.when(F.col("_text").rlike(NUMBER), F.col("_text").try_cast("double"))
    place = F.coalesce(F.col("_code_match"), F.col("_name_match"))
    reason = (
        F.when(F.col("date").isNull(), "bad date")
        .when(F.col("field").isNull() | (F.col("field") == ""), "bad field")
        .when(no_data, "no data")
        .when(val.isNull(), "bad value")
        .when(place.isNull(), "no location match")
    )
    return df.select(
        "report_id", "source", "state_raw", "district_raw", "place_code_raw", "report_date", "field_raw",
        "value", "submitted_at", "date", "field",
        val.alias("val"), place.alias("place_code"), reason.alias("reason"),
        F.col("_state_key").alias("state_fold"), F.col("_district_key").alias("district_fold"),
    )


def checked_reports(spark: SparkSession, data_dir: str, raw: DataFrame) -> DataFrame:
    """One checked row per ``report_id``. Copies go first, so that only raw columns are shuffled."""
    return annotate_reports(spark, data_dir, raw.dropDuplicates(["report_id"]))


REPORT_TABLES = ["facility_reports", "places", "place_aliases"]


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report row with its checks (valid rows have a null reason). The
    checked rows are materialised once per input version and read by every later job."""
    def build() -> DataFrame:
        return checked_reports(spark, data_dir, read_table(spark, data_dir, "facility_reports"))

    path = materialized(spark, data_dir, "report_rows", REPORT_TABLES, build)
    return read_snapshot(spark, path, spark.read.parquet)


def valid_report_rows(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Distinct report rows that pass every check: place_code, date, source, field, val
    (plus the raw columns they came from). With ``raw`` given (for example an earlier cut
    of the reports), those rows are checked instead."""
    if raw is None:
        return report_rows(spark, data_dir).filter(F.col("reason").isNull())
    return annotate_reports(spark, data_dir, raw).filter(F.col("reason").isNull()).dropDuplicates(["report_id"])


def report_points(valid: DataFrame) -> DataFrame:
    """Valid rows summed per (place_code, date, source, field): val = sum, n = rows."""
    return valid.groupBy("place_code", "date", "source", "field").agg(
        F.sum("val").alias("val"), F.count(F.lit(1)).alias("n")
    )


def ingest_facility_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None,
    row_hooks: list | None = None, column_hooks: dict | None = None, fatal: tuple[str, ...] = (),
) -> DataFrame:
    """Located report points per place, date, source and field, written as a dated snapshot;
    rejected rows are quarantined with their reason and counted per reason. User hooks, when
    given, transform the raw rows and then single columns before any check. A reject reason in
    ``fatal`` is an error, raised before any point is stored."""
    root = output_root(spark, data_dir, out_dir)
    if row_hooks or column_hooks:
        raw = apply_hooks(read_table(spark, data_dir, "facility_reports"), row_hooks, column_hooks)
        checked = checked_reports(spark, data_dir, raw)
    else:
        checked = report_rows(spark, data_dir)
    rejected = checked.filter(F.col("reason").isNotNull())
    q_path = write_snapshot(rejected, snapshot_path(root, "report_quarantine", run_date))
    counts = spark.read.parquet(q_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_snapshot(counts.coalesce(1), snapshot_path(root, "report_rejects", run_date))
    stop_on_fatal(counts, fatal)
    points = report_points(checked.filter(F.col("reason").isNull())).select(
        "place_code", "date", "source", "field", "val", "n"
    )
    path = write_snapshot(points, snapshot_path(root, "report_points", run_date))
    return spark.read.parquet(path)


# DuckDB statement of the report checks over the raw tables (registered under their names).
REPORT_ROWS_SQL = r"""
fold_keys AS (
    SELECT state_key, district_key, min(place_code) AS place_code FROM (
        SELECT lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(m.state_name, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS state_key,
               lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(m.municipality_name, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS district_key,
               m.place_code
        FROM places m WHERE m.level = 'municipality'
        UNION ALL
        SELECT lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(s.abbrev, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))),
               lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(m.municipality_name, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))),
               m.place_code
        FROM places m JOIN places s ON s.level = 'state' AND s.state_name = m.state_name AND s.region_name = m.region_name
        WHERE m.level = 'municipality' AND s.abbrev IS NOT NULL
        UNION ALL
        SELECT lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(clean_state, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))),
               lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(clean_municipality, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))),
               canonical_code
        FROM place_aliases WHERE canonical_code IS NOT NULL)
    GROUP BY state_key, district_key HAVING count(DISTINCT place_code) = 1
),
distinct_reports AS (SELECT DISTINCT * FROM facility_reports),
checked_reports AS (
    SELECT r.*,
        coalesce(
            CASE WHEN regexp_full_match(trim(report_date), '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(trim(report_date), '\d{2}/\d{2}/\d{4}')
                 THEN CAST(try_strptime(trim(report_date), '%d/%m/%Y') AS DATE) END) AS date,
        regexp_replace(regexp_replace(regexp_replace(lower(strip_accents(field)), '^\*field_', ''),
            '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS field_id,
        regexp_replace(value, '[\s\p{Z},]', '', 'g') AS value_text,
        lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(state_raw, '[\p{Cc}\p{Cf}]', '', 'g'),
            '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS s_key,
        lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(district_raw, '[\p{Cc}\p{Cf}]', '', 'g'),
            '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS d_key
    FROM distinct_reports r
),
annotated_reports AS (
    SELECT c.*,
        CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(value_text AS DOUBLE) END AS val,
        coalesce(m.place_code, k.place_code) AS located_code
    FROM checked_reports c
    LEFT JOIN (SELECT place_code FROM places WHERE level = 'municipality') m
        ON m.place_code = TRY_CAST(trim(c.place_code) AS BIGINT)
    LEFT JOIN fold_keys k ON k.state_key = c.s_key AND k.district_key = c.d_key
),
reasoned_reports AS (
    SELECT *,
        CASE WHEN date IS NULL THEN 'bad date'
             WHEN field_id IS NULL OR field_id = '' THEN 'bad field'
             WHEN value_text IS NULL OR value_text IN ('', '-') THEN 'no data'
             WHEN val IS NULL THEN 'bad value'
             WHEN located_code IS NULL THEN 'no location match' END AS reason
    FROM annotated_reports
),
valid_reports AS (
    SELECT report_id, source, located_code AS place_code, date, field_id AS field, val, submitted_at
    FROM reasoned_reports WHERE reason IS NULL
)"""

INGEST_FACILITY_REPORTS_SQL = "WITH " + REPORT_ROWS_SQL + r"""
SELECT place_code, date, source, field, sum(val) AS val, count(*) AS n
FROM valid_reports GROUP BY place_code, date, source, field
"""
