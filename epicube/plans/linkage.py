"""Case deaths and death certificates, which share no number, linked by what they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ages import number_with_unit_age, unit_prefixed_age
from ..functions.dates import DMY_COMPACT, DMY_SLASH, parse_exact
from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, code, located_case_records
from .casework import death_outcomes

TRAITS = ["place_code", "sex", "day", "age"]


def case_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and traits of the stored case records of patients who died."""
    died = located_case_records(spark, data_dir).where(code("evolucao").isin("2", "3"))
    return died.select(
        F.col("nu_notific").alias("id"), "place_code", "sex", parse_exact(F.col("dt_evoluca"), DMY_SLASH).alias("day"),
        number_with_unit_age(F.col("nu_idade_n"), F.col("tp_idade")).alias("age"))


def certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and traits of the distinct certificates of known municipalities."""
    located = death_outcomes(spark, data_dir).where("place_code is not null").select("death_id", "place_code", "sex")
    raw = read_table(spark, data_dir, "death_records").select("death_id", "dtobito", "idade").dropDuplicates(["death_id"])
    return located.join(raw, "death_id").select(F.col("death_id").alias("id"), "place_code", "sex", parse_exact(F.col("dtobito"), DMY_COMPACT).alias("day"), unit_prefixed_age(F.col("idade")).alias("age"))


def only_fits(left: DataFrame, right: DataFrame, days: int, years: int) -> DataFrame:
    """Rows of ``left`` that fit exactly one row of ``right``: id and fit.

    Equal rows are counted together, and each different combination of traits looks up those
    within reach. So a day on which a large city reports many deaths costs no more than others."""
    counted = right.dropna(subset=TRAITS).groupBy(*TRAITS).agg(F.count("*").alias("many"), F.min("id").alias("fit"))
    wanted = left.dropna(subset=TRAITS).select(*TRAITS).distinct()
    near = wanted.select(
        "*", F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))).alias("near_day")).select(
        "*", F.explode(F.sequence(F.col("age") - years, F.col("age") + years)).alias("near_age"))
    there = counted.withColumnsRenamed({"day": "near_day", "age": "near_age"})
    alone = near.join(there, ["place_code", "sex", "near_day", "near_age"]).groupBy(*TRAITS).agg(F.sum("many").alias("fits"), F.min("fit").alias("fit")).where("fits = 1")
    return left.join(alone, TRAITS).select("id", "day", "fit")


def link_deaths(cases: DataFrame, deaths: DataFrame, days: int = 3, years: int = 1) -> DataFrame:
    """nu_notific, death_id and days from the case death to the certificate, for pairs that are
    each other's only fit: equal place and sex, dates and ages no further apart than given. A
    missing trait fits nothing."""
    forth, back = only_fits(cases, deaths, days, years), only_fits(deaths, cases, days, years)
    both = forth.alias("c").join(back.alias("d"), (F.col("c.id") == F.col("d.fit")) & (F.col("c.fit") == F.col("d.id")))
    return both.select(F.col("c.id").alias("nu_notific"), F.col("d.id").alias("death_id"), F.datediff("d.day", "c.day").alias("days"))


def link_case_deaths(spark: SparkSession, data_dir: str, days: int = 3, years: int = 1, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """The links, written as a snapshot beside the number of deaths of each source that found a
    partner and that found none."""
    root = output_root(spark, data_dir, out_dir)
    cases, deaths = case_deaths(spark, data_dir), certificates(spark, data_dir)
    links = spark.read.parquet(write_snapshot(link_deaths(cases, deaths, days, years), snapshot_path(root, "death_links", run_date)))
    linked = links.agg(F.count("*").alias("linked"))
    counts = [df.agg(F.count("*").alias("deaths")).select(F.lit(name).alias("source"), "deaths") for name, df in (("case_notifications", cases), ("death_records", deaths))]
    # Both sides are single rows or two.
    report = counts[0].unionByName(counts[1]).withColumn("_k", F.lit(1)).join(linked.withColumn("_k", F.lit(1)), "_k")
    write_snapshot(report.select("source", "linked", (F.col("deaths") - F.col("linked")).alias("without_partner")), snapshot_path(root, "death_link_report", run_date))
    return links


# DuckDB statement of the links over the raw tables, comparing all pairs of a place and sex.
LINK_CASE_DEATHS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
m AS (SELECT trim(short_code) AS code, min(place_code) AS place_code FROM places WHERE level = 'municipality' GROUP BY 1),
c AS (SELECT nu_notific, place_code, sex,
             CASE WHEN regexp_full_match(trim(dt_evoluca), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(dt_evoluca), '%d/%m/%Y') AS DATE) END AS day,
             CASE WHEN regexp_full_match(trim(nu_idade_n), '\d{1,9}') THEN CASE WHEN trim(tp_idade) = '3' THEN CAST(trim(nu_idade_n) AS BIGINT)
                  WHEN trim(tp_idade) IN ('1', '2') THEN 0 END END AS age
      FROM stored_cases WHERE trim(evolucao) IN ('2', '3')),
d AS (SELECT death_id, m.place_code, CASE trim(sexo) WHEN '1' THEN 'M' WHEN '2' THEN 'F' END AS sex,
             CASE WHEN regexp_full_match(trim(dtobito), '\d{8}') THEN CAST(try_strptime(trim(dtobito), '%d%m%Y') AS DATE) END AS day,
             CASE WHEN regexp_full_match(trim(idade), '[0-5]\d\d') THEN CASE left(trim(idade), 1) WHEN '4' THEN CAST(substr(trim(idade), 2, 2) AS INTEGER)
                  WHEN '5' THEN 100 + CAST(substr(trim(idade), 2, 2) AS INTEGER) ELSE 0 END END AS age
      FROM (SELECT DISTINCT * FROM death_records) r JOIN m ON m.code = trim(r.codmunres)),
fits AS (SELECT nu_notific, death_id, d.day - c.day AS days, count(*) OVER (PARTITION BY nu_notific) AS a, count(*) OVER (PARTITION BY death_id) AS b
         FROM c JOIN d ON c.place_code = d.place_code AND c.sex = d.sex AND abs(d.day - c.day) <= 3 AND abs(d.age - c.age) <= 1)
SELECT nu_notific, death_id, CAST(days AS INTEGER) AS days FROM fits WHERE a = 1 AND b = 1
"""
