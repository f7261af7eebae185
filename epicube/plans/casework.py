"""Jobs over case and death records: indicators, delays, ages, comorbidities, recoding,
outcome-date points, daily line-list counts, base rows and reject reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ages import decade_band, number_with_unit_age, unit_prefixed_age
from ..functions.dates import DMY_SLASH, parse_death_date, parse_exact
from ..functions.text import blank_to_null, strip_white
from ..operators import reshape, timeseries
from ..operators.places import municipalities, municipality_dims
from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .cases import (
    CASE_FIELDS, RISK_COLUMNS, SYMPTOM_COLUMNS, case_flag_exprs, case_points, case_records, code,
    CASE_RECORDS_SQL, locate_cases, located_case_records,
)
from .facts import fact_table
from .reports import REPORT_ROWS_SQL, report_rows


def _state_of(spark: SparkSession, data_dir: str):
    return municipality_dims(read_table(spark, data_dir, "places")).select("place_code", "state_name")


# --- Case record indicators ---------------------------------------------------------------

def flatten_category_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category cells of stored case records as count fields '<column> - <text>'; numeric
    cells keep their value under the column name."""
    rec = located_case_records(spark, data_dir)
    points = reshape.flatten_categories(rec, ["place_code", "date"], ["cs_sexo", "nu_idade_n"])
    return points.groupBy("place_code", "date", "field").agg(F.sum("val").alias("val"))


def disaggregate_fields_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case points plus a copy of each under '<field>_<sex>' for rows with a known sex."""
    points = case_points(spark, data_dir).select("place_code", "date", "sex", "field", "val")
    return reshape.disaggregate_fields(points, [("*", ["sex"])])


RACE_CODES = ["1", "2", "3", "4", "5", "9"]


def disaggregate_columns_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored case records with one 0/1 column per count field, plus a copy of each field per
    race code ('<field>_cs_raca_<code>', 'other' for undocumented codes, 'none' for missing)
    filled only on records with that code."""
    race = blank_to_null(F.col("cs_raca"))
    known = F.when(race.isNull() | race.isin(RACE_CODES), race).otherwise("other")
    rec = located_case_records(spark, data_dir).withColumn("cs_raca", known)
    values = [*RACE_CODES, "other", None]
    flags = [e.alias(f) for f, e in case_flag_exprs().items()]
    base = rec.select("nu_notific", "place_code", "date", "cs_raca", *flags)
    return reshape.disaggregate_columns(base, [f for f, _, _ in CASE_FIELDS], "cs_raca", values)


def collect_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = case_records(spark, data_dir)
    return rec.select("nu_notific", reshape.collect_multi_value(RISK_COLUMNS).alias("comorbidities"))


def comorbidity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and deaths under each comorbidity; a record counts under each of its values,
    and under null when it has none."""
    rec = case_records(spark, data_dir).select(
        reshape.collect_multi_value(RISK_COLUMNS).alias("comorbidities"), (code("evolucao") == "2").alias("died")
    )
    return rec.select(F.explode_outer("comorbidities").alias("comorbidity"), "died").groupBy("comorbidity").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.coalesce("died", F.lit(False))).alias("deaths")
    )


def flag_case_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = case_records(spark, data_dir)
    flags = reshape.flag_indicators(rec, ["nu_notific"], SYMPTOM_COLUMNS + RISK_COLUMNS + ["uti"])
    classes = reshape.one_hot(rec, ["nu_notific"], "classi_fin", "class_")
    return flags.unionByName(classes)


DELAY_PAIRS = [
    ("onset_to_notification", "dt_sin_pri", "dt_notific"),
    ("notification_to_sample", "dt_notific", "dt_coleta"),
    ("icu_stay", "dt_entuti", "dt_saiduti"),
    ("hospital_stay", "dt_interna", "dt_evoluca"),
]


def notification_delays(
    spark: SparkSession, data_dir: str, valid_from: str = "2020-01-01", as_of: str = "2023-12-31"
) -> DataFrame:
    rec = case_records(spark, data_dir)
    lo, hi = F.to_date(F.lit(valid_from)), F.to_date(F.lit(as_of))

    def day(c: str):
        d = parse_exact(F.col(c), DMY_SLASH)
        return F.when((d >= lo) & (d <= hi), d)

    return rec.select(
        "nu_notific", *[reshape.duration_days(day(a), day(b)).alias(name) for name, a, b in DELAY_PAIRS]
    )


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per ten-year age band, for case records and distinct death certificates."""
    cases = case_records(spark, data_dir).select(
        F.lit("case_notifications").alias("source_table"),
        decade_band(number_with_unit_age(F.col("nu_idade_n"), F.col("tp_idade"))).alias("age_band"),
    )
    deaths = read_table(spark, data_dir, "death_records").dropDuplicates(["death_id"]).select(
        F.lit("death_records").alias("source_table"), decade_band(unit_prefixed_age(F.col("idade"))).alias("age_band")
    )
    return cases.unionByName(deaths).groupBy("source_table", "age_band").agg(F.count(F.lit(1)).alias("records"))


def redate_by_outcome_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases and deaths counted again under the outcome date, with suffixed ids."""
    rec = locate_cases(spark, data_dir, case_records(spark, data_dir)).filter(F.col("place_code").isNotNull())
    out_date = parse_exact(F.col("dt_evoluca"), DMY_SLASH)
    fields = F.array_compact(F.array(
        F.when(code("classi_fin") == "5", F.lit("covid_confirmed_by_outcome_date")),
        F.when(code("evolucao") == "2", F.lit("deaths_by_outcome_date")),
    ))
    rows = rec.select("place_code", out_date.alias("date"), F.explode(fields).alias("field")).filter(
        F.col("date").isNotNull()
    )
    return rows.groupBy("place_code", "date", "field").agg(F.count(F.lit(1)).cast("double").alias("val"))


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location codes of all extract shards merged into one distinct list."""
    raw = read_table(spark, data_dir, "case_notifications")
    c = blank_to_null(F.col("co_mun_res"))
    return raw.select(c.alias("co_mun_res"), "extract_file").filter(F.col("co_mun_res").isNotNull()).groupBy(
        "co_mun_res"
    ).agg(F.count_distinct("extract_file").alias("extracts"), F.min("extract_file").alias("first_extract"))


# --- Line lists ---------------------------------------------------------------------------

def _daily_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir).filter(
        (F.col("source") == "case_notifications") & (F.col("field") == "cases")
    )
    return facts.groupBy("state_name", "date").agg(F.sum("n").alias("records"))


def linelist_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily record counts per state on days with records, and a running total on every
    day from the state's first date through the last date over all states."""
    daily = _daily_case_counts(spark, data_dir)
    running = timeseries.daily_with_running_total(daily, ["state_name"])
    cumulative = running.select(
        "state_name", "date", F.lit("cumulative").alias("field"), F.col("running").cast("long").alias("val")
    )
    counts = daily.select("state_name", "date", F.lit("count").alias("field"), F.col("records").cast("long").alias("val"))
    return counts.unionByName(cumulative)


def expand_cumulative_cases(
    spark: SparkSession, data_dir: str, start: str = "2023-01-01", as_of: str = "2023-12-31"
) -> DataFrame:
    """For every day of [start, as_of], the records dated on or before it, per state.

    Equal to repeating each record on every day from max(date, start) to as_of, but
    computed as a running total over daily counts, so rows grow with days rather than
    with records times days."""
    s, a = F.to_date(F.lit(start)), F.to_date(F.lit(as_of))
    daily = _daily_case_counts(spark, data_dir).filter(F.col("date") <= a)
    clamped = daily.groupBy("state_name", F.greatest(F.col("date"), s).alias("date")).agg(
        F.sum("records").alias("records")
    )
    running = timeseries.daily_with_running_total(clamped, ["state_name"], last=a)
    return running.select("state_name", "date", F.col("running").cast("long").alias("records")).filter(
        F.col("records") > 0
    )


def pivot_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly epidemic curve with a column of cases per sex (missing sex as 'unknown')."""
    facts = fact_table(spark, data_dir).filter(
        (F.col("source") == "case_notifications") & (F.col("field") == "cases")
    )
    # The pivot values are fixed (M, F, missing), so no distinct pass is needed to find them.
    return facts.groupBy("month").agg(
        F.sum(F.when(F.col("sex") == "M", F.col("val_sum"))).alias("m"),
        F.sum(F.when(F.col("sex") == "F", F.col("val_sum"))).alias("f"),
        F.sum(F.when(F.col("sex").isNull(), F.col("val_sum"))).alias("unknown"),
    )


# --- Deaths -------------------------------------------------------------------------------

COVID_CAUSES = ["U071", "U072", "B342"]


def death_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    deaths = read_table(spark, data_dir, "death_records").dropDuplicates(["death_id"])
    places = read_table(spark, data_dir, "places")
    lookup = (municipalities(places).select(
        strip_white(F.col("short_code")).alias("_short"), F.col("place_code")
    ).dropDuplicates(["_short"]))
    d = deaths.withColumn("_short", strip_white(F.col("codmunres")))
    d = d.join(lookup, "_short", "left")
    cause = F.upper(blank_to_null(F.col("causabas")))
    sex = strip_white(F.col("sexo"))
    return d.select(
        "death_id", "place_code",
        parse_death_date(F.col("dtobito")).alias("date"),
        decade_band(unit_prefixed_age(F.col("idade"))).alias("age_group"),
        F.when(sex == "1", "M").when(sex == "2", "F").alias("sex"),
        F.when(cause.isin(COVID_CAUSES), F.lit("covid")).otherwise(F.substring(cause, 1, 1)).alias("cause_group"),
    ).withColumn(
        "reason",
        F.when(F.col("date").isNull(), "bad date").when(F.col("place_code").isNull(), "no location match"),
    )


def ingest_death_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Located daily death counts by age group, sex and cause group, with rejects counted."""
    root = output_root(spark, data_dir, out_dir)
    summary = death_outcomes(spark, data_dir).groupBy(
        "reason", "place_code", "date", "age_group", "sex", "cause_group"
    ).agg(F.count(F.lit(1)).alias("deaths"))
    s_path = write_snapshot(summary, snapshot_path(root, "death_outcomes", run_date))
    summary = spark.read.parquet(s_path)
    rejects = summary.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.sum("deaths").alias("rows"))
    write_snapshot(rejects.coalesce(1), snapshot_path(root, "death_rejects", run_date))
    points = summary.filter(F.col("reason").isNull()).select(
        "place_code", "date", "age_group", "sex", "cause_group", "deaths"
    )
    path = write_snapshot(points, snapshot_path(root, "death_points", run_date))
    return spark.read.parquet(path)


def death_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per state, month of death and cause group, from the located and dated
    distinct certificates (rejects dropped)."""
    deaths = death_outcomes(spark, data_dir).filter(F.col("reason").isNull())
    return deaths.join(_state_of(spark, data_dir), "place_code", "left").groupBy(
        "state_name", F.trunc("date", "MM").alias("month"), "cause_group"
    ).agg(F.count(F.lit(1)).alias("deaths"))


def death_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death certificates read, repeated, rejected per reason and stored; every count is an
    aggregate, and 'read' and 'stored' always appear."""
    raw = read_table(spark, data_dir, "death_records")
    outcomes = death_outcomes(spark, data_dir).groupBy(F.coalesce("reason", F.lit("stored")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    read = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("read").alias("outcome"), "rows")
    both = outcomes.unionByName(read)
    repeats = both.agg(
        F.lit("duplicate").alias("outcome"),
        (F.sum(F.when(F.col("outcome") == "read", F.col("rows"))) - F.sum(F.when(F.col("outcome") != "read", F.col("rows"))))
        .alias("rows"),
    )
    zero = spark.createDataFrame([("stored", 0)], "outcome string, rows long")
    return both.unionByName(repeats).unionByName(zero).groupBy("outcome").agg(F.sum("rows").alias("rows")).filter(
        (F.col("rows") > 0) | F.col("outcome").isin("read", "stored")
    )


# Labels of coded death-certificate fields.
SEX_LABELS = {"1": "male", "2": "female", "0": "unknown"}
SCHOOLING_LABELS = {"1": "none", "2": "1-3 years", "3": "4-7 years", "4": "8-11 years", "5": "12+ years", "9": "unknown"}
PLACE_OF_DEATH_LABELS = {
    "1": "hospital", "2": "other health unit", "3": "home", "4": "public road", "5": "other", "9": "unknown",
}


def recode_death_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    deaths = read_table(spark, data_dir, "death_records").dropDuplicates(["death_id"])
    return deaths.select(
        "death_id",
        reshape.recode(F.col("sexo"), SEX_LABELS, "not informed").alias("sex"),
        reshape.recode(F.col("esc"), SCHOOLING_LABELS, "not informed").alias("schooling"),
        reshape.recode(F.col("lococor"), PLACE_OF_DEATH_LABELS, "not informed").alias("place_of_death"),
        reshape.recode(F.col("idade"), {}, None, ("999",)).alias("age_code"),
        reshape.recode(F.col("ocup"), {}, None, ("999993",)).alias("occupation"),
    )


# --- Reject report --------------------------------------------------------------------------

def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, stored and rejected per reason, for the case extract and the facility
    reports. Repeats are read minus distinct records; every count is an aggregate."""
    raw_cases = read_table(spark, data_dir, "case_notifications")
    records = case_records(spark, data_dir)
    case_counts = records.groupBy(F.coalesce("reason", F.lit("stored")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source_table", F.lit("case_notifications"))
    reports = report_rows(spark, data_dir)
    report_counts = reports.groupBy(F.coalesce("reason", F.lit("stored")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source_table", F.lit("facility_reports"))
    read_cases = raw_cases.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("case_notifications").alias("source_table"), F.lit("read").alias("outcome"), "rows"
    )
    dup_cases = raw_cases.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("case_notifications").alias("source_table"), F.lit("duplicate").alias("outcome"), "rows"
    ).unionByName(records.agg((-F.count(F.lit(1))).alias("rows")).select(
        F.lit("case_notifications").alias("source_table"), F.lit("duplicate").alias("outcome"), "rows"
    ))
    read_reports = read_table(spark, data_dir, "facility_reports").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("facility_reports").alias("source_table"), F.lit("read").alias("outcome"), "rows"
    )
    zero_stored = spark.createDataFrame(
        [("case_notifications", "stored", 0), ("facility_reports", "stored", 0)],
        "source_table string, outcome string, rows long",
    )
    cols = ["source_table", "outcome", "rows"]
    parts = [case_counts.select(*cols), report_counts.select(*cols), read_cases, dup_cases, read_reports, zero_stored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source_table", "outcome").agg(F.sum("rows").alias("rows")).filter(
        (F.col("rows") > 0) | F.col("outcome").isin("read", "stored")
    )


# --- Base rows ----------------------------------------------------------------------------

BASE_ROW_SCHEMA = T.StructType([
    T.StructField("place_code", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("real_date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.DoubleType())),
])


def pack_base_rows(points: DataFrame, source: str) -> DataFrame:
    """One base row per (place_code, sex, date): a map of field to value."""
    return points.groupBy("place_code", "sex", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "val"))).alias("data")
    ).select("place_code", "sex", F.date_format("date", "yyyy-MM-dd").alias("real_date"),
             F.lit(source).alias("source"), "data")


def base_rows_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_date: str | None = None) -> DataFrame:
    """Case points packed as base rows, written as JSON lines and read back with a schema."""
    root = output_root(spark, data_dir, out_dir)
    rows = pack_base_rows(case_points(spark, data_dir), "case_notifications")
    path = write_snapshot(rows, snapshot_path(root, "base_rows", run_date), fmt="json")
    return spark.read.schema(BASE_ROW_SCHEMA).json(path)


def unroll_base_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     run_date: str | None = None) -> DataFrame:
    """Base rows back to one long point per map entry."""
    base = base_rows_roundtrip(spark, data_dir, out_dir, run_date)
    return base.select(
        "place_code", F.to_date("real_date", "yyyy-MM-dd").alias("date"), "sex",
        F.explode("data").alias("field", "val"),
    )


# DuckDB statements of some of these results over the raw tables (registered under their names).
UNION_EXTRACTS_SQL = r"""
SELECT trim(co_mun_res) AS co_mun_res, count(DISTINCT extract_file) AS extracts, min(extract_file) AS first_extract
FROM case_notifications WHERE trim(co_mun_res) <> '' GROUP BY 1
"""

AGE_BAND_COUNTS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
ages AS (
    SELECT 'case_notifications' AS source_table,
        CASE WHEN regexp_full_match(trim(nu_idade_n), '-?\d{1,9}') AND CAST(trim(nu_idade_n) AS BIGINT) >= 0 THEN
            CASE WHEN trim(tp_idade) = '3' THEN CAST(trim(nu_idade_n) AS BIGINT)
                 WHEN trim(tp_idade) IN ('1', '2') THEN 0 END END AS age
    FROM case_records
    UNION ALL
    SELECT 'death_records',
        CASE WHEN regexp_full_match(trim(idade), '[0-5]\d\d') THEN
            CASE WHEN left(trim(idade), 1) = '4' THEN CAST(substr(trim(idade), 2, 2) AS INTEGER)
                 WHEN left(trim(idade), 1) = '5' THEN 100 + CAST(substr(trim(idade), 2, 2) AS INTEGER)
                 ELSE 0 END END
    FROM (SELECT DISTINCT * FROM death_records)
)
SELECT source_table,
    CASE WHEN age IS NULL THEN NULL WHEN age >= 80 THEN '80+'
         ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
    count(*) AS records
FROM ages GROUP BY ALL
"""

COMORBIDITY_BREAKDOWN_SQL = "WITH " + CASE_RECORDS_SQL + r""",
lists AS (
    SELECT list_sort(list_distinct(list_filter([
        CASE WHEN trim(asma) = '1' THEN 'asma' END, CASE WHEN trim(diabetes) = '1' THEN 'diabetes' END,
        CASE WHEN trim(cardiopati) = '1' THEN 'cardiopati' END, CASE WHEN trim(obesidade) = '1' THEN 'obesidade' END,
        CASE WHEN trim(renal) = '1' THEN 'renal' END, CASE WHEN trim(puerpera) = '1' THEN 'puerpera' END],
        lambda x: x IS NOT NULL))) AS l, coalesce(trim(evolucao) = '2', false) AS died
    FROM case_records
)
SELECT comorbidity, count(*) AS cases, count(*) FILTER (WHERE died) AS deaths FROM (
    SELECT unnest(CASE WHEN len(l) = 0 THEN [NULL] ELSE l END) AS comorbidity, died FROM lists)
GROUP BY comorbidity
"""

RECODE_DEATH_FIELDS_SQL = r"""
SELECT death_id,
    CASE WHEN coalesce(trim(sexo), '') = '' THEN 'not informed' WHEN trim(sexo) = '1' THEN 'male'
         WHEN trim(sexo) = '2' THEN 'female' WHEN trim(sexo) = '0' THEN 'unknown' ELSE trim(sexo) END AS sex,
    CASE WHEN coalesce(trim(esc), '') = '' THEN 'not informed' WHEN trim(esc) = '1' THEN 'none'
         WHEN trim(esc) = '2' THEN '1-3 years' WHEN trim(esc) = '3' THEN '4-7 years' WHEN trim(esc) = '4' THEN '8-11 years'
         WHEN trim(esc) = '5' THEN '12+ years' WHEN trim(esc) = '9' THEN 'unknown' ELSE trim(esc) END AS schooling,
    CASE WHEN coalesce(trim(lococor), '') = '' THEN 'not informed' WHEN trim(lococor) = '1' THEN 'hospital'
         WHEN trim(lococor) = '2' THEN 'other health unit' WHEN trim(lococor) = '3' THEN 'home'
         WHEN trim(lococor) = '4' THEN 'public road' WHEN trim(lococor) = '5' THEN 'other'
         WHEN trim(lococor) = '9' THEN 'unknown' ELSE trim(lococor) END AS place_of_death,
    CASE WHEN coalesce(trim(idade), '') IN ('', '999') THEN NULL ELSE trim(idade) END AS age_code,
    CASE WHEN coalesce(trim(ocup), '') IN ('', '999993') THEN NULL ELSE trim(ocup) END AS occupation
FROM (SELECT DISTINCT * FROM death_records)
"""

COLLECT_COMORBIDITIES_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT nu_notific, list_sort(list_distinct(list_filter([
    CASE WHEN trim(asma) = '1' THEN 'asma' END, CASE WHEN trim(diabetes) = '1' THEN 'diabetes' END,
    CASE WHEN trim(cardiopati) = '1' THEN 'cardiopati' END, CASE WHEN trim(obesidade) = '1' THEN 'obesidade' END,
    CASE WHEN trim(renal) = '1' THEN 'renal' END, CASE WHEN trim(puerpera) = '1' THEN 'puerpera' END],
    lambda x: x IS NOT NULL))) AS comorbidities
FROM case_records
"""

NOTIFICATION_DELAYS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
d AS (
    SELECT nu_notific,
        {dates}
    FROM case_records
)
SELECT nu_notific,
    CAST(coalesce(greatest(notif - onset, 0), 0) AS INTEGER) AS onset_to_notification,
    CAST(coalesce(greatest(sample - notif, 0), 0) AS INTEGER) AS notification_to_sample,
    CAST(coalesce(greatest(icu_out - icu_in, 0), 0) AS INTEGER) AS icu_stay,
    CAST(coalesce(greatest(outcome - admit, 0), 0) AS INTEGER) AS hospital_stay
FROM d
""".replace("{dates}", ",\n        ".join(
    f"""CASE WHEN regexp_full_match(trim({c}), '\\d{{2}}/\\d{{2}}/\\d{{4}}')
             AND CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
             THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END AS {a}"""
    for c, a in [("dt_sin_pri", "onset"), ("dt_notific", "notif"), ("dt_coleta", "sample"), ("dt_entuti", "icu_in"),
                 ("dt_saiduti", "icu_out"), ("dt_interna", "admit"), ("dt_evoluca", "outcome")]))

PIVOT_BY_DIMENSION_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    CAST(count(*) FILTER (WHERE sex = 'M') AS DOUBLE) AS m, CAST(count(*) FILTER (WHERE sex = 'F') AS DOUBLE) AS f,
    CAST(count(*) FILTER (WHERE sex IS NULL) AS DOUBLE) AS unknown
FROM case_point_rows WHERE field = 'cases' GROUP BY 1
""".replace("CAST(count(*) FILTER (WHERE sex = 'M') AS DOUBLE)", "CAST(nullif(count(*) FILTER (WHERE sex = 'M'), 0) AS DOUBLE)").replace(
    "CAST(count(*) FILTER (WHERE sex = 'F') AS DOUBLE)", "CAST(nullif(count(*) FILTER (WHERE sex = 'F'), 0) AS DOUBLE)").replace(
    "CAST(count(*) FILTER (WHERE sex IS NULL) AS DOUBLE)", "CAST(nullif(count(*) FILTER (WHERE sex IS NULL), 0) AS DOUBLE)")

FLATTEN_CATEGORY_CELLS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
cells AS (
    SELECT place_code, date, 'cs_sexo' AS col, regexp_replace(cs_sexo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS cell
    FROM stored_cases
    UNION ALL SELECT place_code, date, 'nu_idade_n', regexp_replace(nu_idade_n, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
    FROM stored_cases
)
SELECT place_code, date,
    CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') THEN col ELSE col || ' - ' || cell END AS field,
    sum(CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(cell AS DOUBLE) ELSE 1.0 END) AS val
FROM cells WHERE cell IS NOT NULL AND cell <> '' GROUP BY ALL
"""

DISAGGREGATE_FIELDS_BY_SEX_SQL = "WITH " + CASE_RECORDS_SQL + r""",
pts AS (SELECT place_code, date, sex, field, CAST(count(*) AS DOUBLE) AS val FROM case_point_rows GROUP BY ALL)
SELECT * FROM pts
UNION ALL
SELECT place_code, date, sex, field || '_' || lower(sex), val FROM pts WHERE sex IS NOT NULL
"""

REDATE_BY_OUTCOME_DATE_SQL = "WITH " + CASE_RECORDS_SQL + r""",
o AS (
    SELECT place_code, CAST(try_strptime(trim(dt_evoluca), '%d/%m/%Y') AS DATE) AS date, classi_fin, evolucao
    FROM located_cases WHERE place_code IS NOT NULL AND regexp_full_match(trim(dt_evoluca), '\d{2}/\d{2}/\d{4}')
)
SELECT place_code, date, field, CAST(count(*) AS DOUBLE) AS val FROM (
    SELECT place_code, date, 'covid_confirmed_by_outcome_date' AS field FROM o WHERE trim(classi_fin) = '5'
    UNION ALL SELECT place_code, date, 'deaths_by_outcome_date' FROM o WHERE trim(evolucao) = '2')
WHERE date IS NOT NULL GROUP BY ALL
"""

LINELIST_DAILY_COUNTS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
daily AS (SELECT p.state_name, c.date, count(*) AS records FROM stored_cases c JOIN places p ON p.place_code = c.place_code
          GROUP BY ALL),
spine AS (SELECT state_name, unnest(range(min(date), (SELECT max(date) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
          FROM daily GROUP BY state_name)
SELECT state_name, date, 'count' AS field, records AS val FROM daily
UNION ALL
SELECT s.state_name, CAST(s.d AS DATE), 'cumulative',
       sum(coalesce(dl.records, 0)) OVER (PARTITION BY s.state_name ORDER BY s.d) AS val
FROM spine s LEFT JOIN daily dl ON dl.state_name IS NOT DISTINCT FROM s.state_name AND dl.date = CAST(s.d AS DATE)
"""

INGEST_DEATH_RECORDS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM death_records),
m AS (SELECT trim(short_code) AS code, min(place_code) AS place_code FROM places WHERE level = 'municipality' GROUP BY 1),
x AS (
    SELECT m.place_code,
        CASE WHEN NOT regexp_full_match(trim(dtobito), '\d{8}') OR CAST(substr(trim(dtobito), 5, 4) AS INTEGER) < 1 THEN NULL
             WHEN substr(trim(dtobito), 1, 4) = '0000' THEN make_date(CAST(substr(trim(dtobito), 5, 4) AS INTEGER), 1, 1)
             WHEN substr(trim(dtobito), 1, 2) = '00' AND CAST(substr(trim(dtobito), 3, 2) AS INTEGER) BETWEEN 1 AND 12
                  THEN make_date(CAST(substr(trim(dtobito), 5, 4) AS INTEGER), CAST(substr(trim(dtobito), 3, 2) AS INTEGER), 1)
             ELSE CAST(try_strptime(trim(dtobito), '%d%m%Y') AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(idade), '[0-5]\d\d') THEN
            CASE WHEN left(trim(idade), 1) = '4' THEN CAST(substr(trim(idade), 2, 2) AS INTEGER)
                 WHEN left(trim(idade), 1) = '5' THEN 100 + CAST(substr(trim(idade), 2, 2) AS INTEGER) ELSE 0 END END AS age,
        CASE trim(sexo) WHEN '1' THEN 'M' WHEN '2' THEN 'F' END AS sex,
        CASE WHEN coalesce(trim(causabas), '') = '' THEN NULL
             WHEN upper(trim(causabas)) IN ('U071', 'U072', 'B342') THEN 'covid' ELSE left(upper(trim(causabas)), 1) END AS cause_group
    FROM d LEFT JOIN m ON m.code = trim(d.codmunres)
)
SELECT place_code, date,
    CASE WHEN age IS NULL THEN NULL WHEN age >= 80 THEN '80+'
         ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_group,
    sex, cause_group, count(*) AS deaths
FROM x WHERE date IS NOT NULL AND place_code IS NOT NULL GROUP BY ALL
"""

FLAG_CASE_INDICATORS_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT nu_notific, field, CASE WHEN trim(v) = '1' THEN 1 ELSE 0 END AS val FROM (
    SELECT nu_notific,
           unnest(['febre', 'tosse', 'garganta', 'dispneia', 'desc_resp', 'asma', 'diabetes', 'cardiopati',
                   'obesidade', 'renal', 'puerpera', 'uti']) AS field,
           unnest([febre, tosse, garganta, dispneia, desc_resp, asma, diabetes, cardiopati,
                   obesidade, renal, puerpera, uti]) AS v
    FROM case_records)
UNION ALL
SELECT DISTINCT nu_notific, 'class_' || trim(classi_fin), 1 FROM case_records WHERE trim(classi_fin) <> ''
"""

EXPAND_CUMULATIVE_CASES_SQL = "WITH " + CASE_RECORDS_SQL + r""",
r AS (SELECT p.state_name, greatest(c.date, DATE '2023-01-01') AS d FROM stored_cases c JOIN places p ON p.place_code = c.place_code
      WHERE c.date <= DATE '2023-12-31'),
days AS (SELECT CAST(unnest(range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT r.state_name, days.date, count(*) AS records FROM r JOIN days ON r.d <= days.date GROUP BY ALL
"""

UNROLL_BASE_ROWS_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT place_code, date, sex, field, CAST(count(*) AS DOUBLE) AS val FROM case_point_rows GROUP BY ALL
"""

BASE_ROWS_ROUNDTRIP_SQL = "WITH " + CASE_RECORDS_SQL + r""",
pts AS (SELECT place_code, date, sex, field, CAST(count(*) AS DOUBLE) AS val FROM case_point_rows GROUP BY ALL)
SELECT place_code, sex, strftime(date, '%Y-%m-%d') AS real_date, 'case_notifications' AS source,
       map_from_entries(list(struct_pack(k := field, v := val))) AS data
FROM pts GROUP BY place_code, sex, date
"""

INGEST_REJECT_REPORT_SQL = "WITH " + CASE_RECORDS_SQL + ",\n" + REPORT_ROWS_SQL.replace(
    "FROM distinct_reports r\n", "FROM distinct_reports r\n", 1) + r""",
c AS (
    SELECT 'case_notifications' AS source_table, 'read' AS outcome, count(*) AS rows FROM case_notifications
    UNION ALL SELECT 'case_notifications', 'duplicate', (SELECT count(*) FROM case_notifications) - (SELECT count(*) FROM case_records)
    UNION ALL SELECT 'case_notifications', coalesce(CASE WHEN date IS NULL THEN 'bad date'
                                                         WHEN place_code IS NULL THEN 'no location match' END, 'stored'), count(*)
              FROM located_cases GROUP BY 2
    UNION ALL SELECT 'facility_reports', 'read', count(*) FROM facility_reports
    UNION ALL SELECT 'facility_reports', coalesce(reason, 'stored'), count(*) FROM reasoned_reports GROUP BY 2
    UNION ALL SELECT 'case_notifications', 'stored', 0 UNION ALL SELECT 'facility_reports', 'stored', 0
)
SELECT source_table, outcome, sum(rows) AS rows FROM c GROUP BY ALL HAVING sum(rows) > 0 OR outcome IN ('read', 'stored')
"""

DEATH_CAUSE_TOTALS_SQL = "WITH points AS (" + INGEST_DEATH_RECORDS_SQL + r""")
SELECT p.state_name, CAST(date_trunc('month', d.date) AS DATE) AS month, d.cause_group, sum(d.deaths) AS deaths
FROM points d LEFT JOIN places p ON p.place_code = d.place_code GROUP BY ALL
"""

DEATH_REJECT_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM death_records),
m AS (SELECT trim(short_code) AS code, min(place_code) AS place_code FROM places WHERE level = 'municipality' GROUP BY 1),
x AS (
    SELECT m.place_code,
        CASE WHEN NOT regexp_full_match(trim(dtobito), '\d{8}') OR CAST(substr(trim(dtobito), 5, 4) AS INTEGER) < 1 THEN NULL
             WHEN substr(trim(dtobito), 1, 4) = '0000' THEN make_date(CAST(substr(trim(dtobito), 5, 4) AS INTEGER), 1, 1)
             WHEN substr(trim(dtobito), 1, 2) = '00' AND CAST(substr(trim(dtobito), 3, 2) AS INTEGER) BETWEEN 1 AND 12
                  THEN make_date(CAST(substr(trim(dtobito), 5, 4) AS INTEGER), CAST(substr(trim(dtobito), 3, 2) AS INTEGER), 1)
             ELSE CAST(try_strptime(trim(dtobito), '%d%m%Y') AS DATE) END AS date
    FROM d LEFT JOIN m ON m.code = trim(d.codmunres)
),
o AS (
    SELECT CASE WHEN date IS NULL THEN 'bad date' WHEN place_code IS NULL THEN 'no location match' ELSE 'stored' END AS outcome,
           count(*) AS rows FROM x GROUP BY 1
    UNION ALL SELECT 'read', count(*) FROM death_records
    UNION ALL SELECT 'duplicate', (SELECT count(*) FROM death_records) - (SELECT count(*) FROM d)
    UNION ALL SELECT 'stored', 0
)
SELECT outcome, sum(rows) AS rows FROM o GROUP BY outcome HAVING sum(rows) > 0 OR outcome IN ('read', 'stored')
"""
