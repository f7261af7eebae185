"""Case notifications: from the raw extract to located daily count points.

A notification can arrive several times: exact re-sent rows and corrected
re-submissions. The case record of a notification is its latest load (ties: the
greatest extract file). One window over ``nu_notific`` picks it; notification numbers
are spread evenly, so that shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DMY_SLASH, parse_exact
from ..functions.text import pack_cells, strip_white, unpack_cells
from ..operators.places import municipality_code_lookup, municipality_dims
from ..sources.storage import (
    materialized, output_root, read_snapshot, snapshot_path, write_snapshot,
)
from ..sources.tables import CASE_TEXT_COLUMNS, read_table

# Count fields of a case record: (field, column, code). 'cases' counts every record.
CASE_FIELDS = [
    ("cases", None, None),
    ("hospitalized", "hospital", "1"),
    ("icu_admissions", "uti", "1"),
    ("deaths", "evolucao", "2"),
    ("covid_confirmed", "classi_fin", "5"),
]

SYMPTOM_COLUMNS = ["febre", "tosse", "garganta", "dispneia", "desc_resp"]
RISK_COLUMNS = ["asma", "diabetes", "cardiopati", "obesidade", "renal", "puerpera"]


def code(col: str):
    """A coded cell compared after trimming spaces."""
    return strip_white(F.col(col))


# Among loads of one notification tied on load time and extract file, the most complete
# one wins, then the greatest cell values in column order, so every rerun (and the
# streaming job) keeps the same row. The stream compares the cells through one text key: per
# column '1' + value, or '0' when null, each closed by U+0001.
TIE_COLUMNS = CASE_TEXT_COLUMNS


def filled_cells():
    """Number of cells that aren't blank. One test over an array: a test written out for each
    column makes generated code so long that the JVM never compiles it. Most cells begin with a
    visible ASCII character, which is quicker to see than to trim them."""
    visible = lambda cell: (cell >= "!") & (cell < "\x7f")
    return F.size(F.filter(F.array(*TIE_COLUMNS), lambda cell: (cell != "") & (visible(cell) | (strip_white(cell) != ""))))


def tie_key():
    return F.concat(*[
        x for c in TIE_COLUMNS for x in (F.coalesce(F.concat(F.lit("1"), F.col(c)), F.lit("0")), F.lit("\u0001"))
    ])


def latest_per_notification(raw: DataFrame) -> DataFrame:
    """The greatest-ranked load per notification. ``max`` is an aggregate, so each task
    reduces its rows of a notification to one before the shuffle: a notification sent
    many times costs one row per task, never a whole group in one task. The cells travel as
    one text that sorts like them: a load is then sorted and shuffled at a third of its size."""
    rank = ["loaded_at", "extract_file", filled_cells().alias("filled"), pack_cells(TIE_COLUMNS).alias("cells")]
    rest = [c for c in raw.columns if c not in ("nu_notific", "loaded_at", "extract_file", *TIE_COLUMNS)]
    loads = raw.select("nu_notific", F.struct(*rank, *rest).alias("_load"))
    best = loads.groupBy("nu_notific").agg(F.max("_load").alias("_best"))
    cells = best.select("nu_notific", "_best", unpack_cells(F.col("_best.cells")).alias("_cells"))
    place = {c: k for k, c in enumerate(TIE_COLUMNS)}
    return cells.select("nu_notific", *[
        F.get("_cells", F.lit(place[c])).alias(c) if c in place else F.col(f"_best.{c}") for c in raw.columns if c != "nu_notific"])


CASE_TABLES = ["case_notifications", "places"]


def case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notification (its latest load) with its date, place, sex and reject
    reason; materialised once per input version and read by every later job."""
    def build() -> DataFrame:
        return locate_cases(spark, data_dir, latest_per_notification(read_table(spark, data_dir, "case_notifications")))

    path = materialized(spark, data_dir, "case_records", CASE_TABLES, build)
    return read_snapshot(spark, path, spark.read.parquet)


def case_date(df: DataFrame):
    """Symptom onset when it is a real dd/MM/yyyy date, else the notification date."""
    return F.coalesce(parse_exact(F.col("dt_sin_pri"), DMY_SLASH), parse_exact(F.col("dt_notific"), DMY_SLASH))


def case_sex():
    s = code("cs_sexo")
    return F.when(s.isin("M", "F"), s)


def locate_cases(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Adds date, place_code, sex and reject reason ('bad date', then 'no location match')."""
    if "reason" in records.columns:
        return records
    places = read_table(spark, data_dir, "places")
    lookup = municipality_code_lookup(places)
    dated = records.withColumn("date", case_date(records)).withColumn("_code", code("co_mun_res"))
    located = dated.join(lookup, dated["_code"] == lookup["code_text"], "left").drop("code_text", "_code")
    return located.withColumn("sex", case_sex()).withColumn(
        "reason",
        F.when(F.col("date").isNull(), "bad date").when(F.col("place_code").isNull(), "no location match"),
    )


def located_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case records that have a date and a municipality (rejects dropped)."""
    return locate_cases(spark, data_dir, case_records(spark, data_dir)).filter(F.col("reason").isNull())


def case_flag_exprs() -> dict:
    """0/1 expression per count field."""
    return {
        field: (F.lit(1) if col is None else F.when(code(col) == value, 1).otherwise(0))
        for field, col, value in CASE_FIELDS
    }


def case_flags() -> list:
    """0/1 columns, one per count field."""
    return [e.alias(f) for f, e in case_flag_exprs().items()]


def case_outcome_summary(located: DataFrame) -> DataFrame:
    """Records aggregated per (reason, place_code, date, sex), with a count per field.
    Everything downstream (points, reject counts) reads this compact table."""
    return located.select("reason", "place_code", "date", "sex", *case_flags()).groupBy(
        "reason", "place_code", "date", "sex"
    ).agg(*[F.sum(f).alias(f) for f, _, _ in CASE_FIELDS])


def summary_to_points(summary: DataFrame) -> DataFrame:
    """(place_code, date, sex, field, val) for the stored records, zero counts omitted."""
    fields = [f for f, _, _ in CASE_FIELDS]
    kept = summary.filter(F.col("reason").isNull())
    long = kept.unpivot(["place_code", "date", "sex"], fields, "field", "val")
    return long.filter(F.col("val") > 0).withColumn("val", F.col("val").cast("double"))


def case_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located daily count points of case records, computed lazily from the extract."""
    located = locate_cases(spark, data_dir, case_records(spark, data_dir))
    return summary_to_points(case_outcome_summary(located))


def with_place_names(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    dims = (municipality_dims(read_table(spark, data_dir, "places")).select(
        "place_code", "state_name", "municipality_name"
    ))
    return points.join(dims, "place_code", "left")


def ingest_case_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Deduplicated, located daily count points per municipality, sex and field, written as
    a dated snapshot beside a reject report. Records are summarised once per outcome,
    place, date and sex, and both outputs are cut from that compact summary."""
    root = output_root(spark, data_dir, out_dir)
    raw = read_table(spark, data_dir, "case_notifications")
    summary = case_outcome_summary(case_records(spark, data_dir))
    summary_path = write_snapshot(summary, snapshot_path(root, "case_outcomes", run_date))
    summary = spark.read.parquet(summary_path)

    outcomes = summary.groupBy(F.coalesce("reason", F.lit("stored")).alias("outcome")).agg(F.sum("cases").alias("rows"))
    read = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("read").alias("outcome"), "rows")
    both = outcomes.unionByName(read)
    # Repeats are the rows read beyond the records kept (stored or rejected).
    repeats = both.agg(
        F.lit("duplicate").alias("outcome"),
        (F.sum(F.when(F.col("outcome") == "read", F.col("rows"))) - F.sum(F.when(F.col("outcome") != "read", F.col("rows"))))
        .alias("rows"),
    )
    write_snapshot(both.unionByName(repeats).coalesce(1), snapshot_path(root, "case_rejects", run_date))

    points = with_place_names(spark, data_dir, summary_to_points(summary)).select(
        "place_code", "state_name", "municipality_name", "date", "sex", "field", "val"
    )
    path = write_snapshot(points, snapshot_path(root, "case_points", run_date))
    return spark.read.parquet(path)


# DuckDB statement of the case pipeline over the raw tables (registered under their
# names): the case records, dated and located, and their count points.
CASE_RECORDS_SQL = r"""
case_records AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY nu_notific ORDER BY loaded_at DESC, extract_file DESC,
            ({filled}) DESC, ({tie}) DESC) AS rk
        FROM case_notifications) WHERE rk = 1
),
muni_codes AS (
    SELECT code_text, min(place_code) AS place_code FROM (
        SELECT trim(short_code) AS code_text, place_code FROM places WHERE level = 'municipality'
        UNION ALL
        SELECT CAST(place_code AS VARCHAR), place_code FROM places
        WHERE level = 'municipality' AND length(CAST(place_code AS VARCHAR)) = 7)
    WHERE code_text IS NOT NULL AND code_text <> ''
    GROUP BY code_text
),
located_cases AS (
    SELECT r.*, m.place_code,
        coalesce(
            CASE WHEN regexp_full_match(trim(dt_sin_pri), '\d{2}/\d{2}/\d{4}')
                 THEN CAST(try_strptime(trim(dt_sin_pri), '%d/%m/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(trim(dt_notific), '\d{2}/\d{2}/\d{4}')
                 THEN CAST(try_strptime(trim(dt_notific), '%d/%m/%Y') AS DATE) END) AS date,
        CASE WHEN trim(cs_sexo) IN ('M', 'F') THEN trim(cs_sexo) END AS sex
    FROM case_records r LEFT JOIN muni_codes m ON trim(r.co_mun_res) = m.code_text
),
stored_cases AS (
    SELECT * FROM located_cases WHERE date IS NOT NULL AND place_code IS NOT NULL
),
case_point_rows AS (
    SELECT place_code, date, sex, field FROM (
        SELECT place_code, date, sex, unnest(list_filter([
            'cases',
            CASE WHEN trim(hospital) = '1' THEN 'hospitalized' END,
            CASE WHEN trim(uti) = '1' THEN 'icu_admissions' END,
            CASE WHEN trim(evolucao) = '2' THEN 'deaths' END,
            CASE WHEN trim(classi_fin) = '5' THEN 'covid_confirmed' END], lambda x: x IS NOT NULL)) AS field
        FROM stored_cases)
)"""

CASE_RECORDS_SQL = CASE_RECORDS_SQL.replace("{filled}", " + ".join(
    f"CASE WHEN coalesce(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END"
    for c in TIE_COLUMNS)).replace("{tie}", " || ".join(f"coalesce('1' || {c}, '0') || chr(1)" for c in TIE_COLUMNS))

INGEST_CASE_NOTIFICATIONS_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT p.place_code, pl.state_name, pl.municipality_name, p.date, p.sex, p.field, CAST(count(*) AS DOUBLE) AS val
FROM case_point_rows p LEFT JOIN places pl ON pl.place_code = p.place_code
GROUP BY ALL
"""
