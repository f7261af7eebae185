"""Jobs over the line lists of cases and deaths: age ranges, flows between places, weekly
incidence and one list of both extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendars import week_start
from ..functions.text import strip_white
from ..operators.places import municipalities
from ..sources.delimited import export_csv
from ..sources.storage import output_root, snapshot_path
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, case_points

# Lengths in tenths of a minute, so that a month (a twelfth of 365.2425 days) is a whole number.
AGE_UNITS = {"minute": 10, "hour": 600, "day": 14_400, "month": 438_291, "year": 5_259_492}

DEATH_AGE_RANGES = (
    ("first_week", 0, 7, "day"), ("newborn", 0, 28, "day"), ("infant", 0, 1, "year"), ("under_five", 0, 5, "year"),
    ("school_age", 5, 18, "year"), ("adult", 18, 60, "year"), ("older", 60, 150, "year"),
)


def certificate_age(c: Column) -> Column:
    """Age on a death certificate in tenths of a minute. Of three digits the first is the unit of
    the others: minutes, hours, days, months, years, years beyond 100. Anything else, and 150
    years or more, is null."""
    text = strip_white(c)
    number = F.substring(text, 2, 2).try_cast("long")
    sizes = [AGE_UNITS[u] for u in ("minute", "hour", "day", "month", "year")]
    age = F.when(F.substring(text, 1, 1) == "5", (number + 100) * AGE_UNITS["year"])
    for digit, size in enumerate(sizes):
        age = age.when(F.substring(text, 1, 1) == str(digit), number * size)
    return F.when(text.rlike(r"^[0-5][0-9]{2}$") & (age < 150 * AGE_UNITS["year"]), age)


def age_range_deaths(spark: SparkSession, data_dir: str, ranges: tuple[tuple[str, int, int, str], ...] = DEATH_AGE_RANGES) -> DataFrame:
    """Deaths per age range (name, lower bound, excluded upper bound, unit) and their share of all
    deaths, with a row for unknown ages. Ranges may overlap; each has a row, also when empty."""
    for name, low, high, _ in ranges:
        if low >= high:
            raise ValueError(f"range {name!r}: the lower bound {low} isn't below the upper bound {high}")
    ages = read_table(spark, data_dir, "death_records").select("death_id", "idade").dropDuplicates(["death_id"]).select(certificate_age(F.col("idade")).alias("age"))
    tests = {name: (F.col("age") >= low * AGE_UNITS[unit]) & (F.col("age") < high * AGE_UNITS[unit]) for name, low, high, unit in ranges}
    tests["unknown"] = F.col("age").isNull()
    counts = [F.struct(F.lit(name).alias("age_range"), F.count_if(test).alias("deaths")) for name, test in tests.items()]
    return ages.agg(F.count("*").alias("everyone"), F.array(*counts).alias("ranges")).select("everyone", F.inline("ranges")).select(
        "age_range", "deaths", F.try_divide("deaths", "everyone").alias("share"))


def death_place_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths by municipality of residence and of occurrence, with the share of the residents'
    deaths that each place of death has. Unknown places are null and count as a place."""
    known = municipalities(read_table(spark, data_dir, "places")).where("short_code is not null").groupBy("short_code").agg(F.min("place_code").alias("place_code"))
    deaths = read_table(spark, data_dir, "death_records").select("death_id", "codmunres", "codmunocor").dropDuplicates(["death_id"])
    # Codes are looked up after counting, once per pair of them.
    pairs = deaths.groupBy(strip_white(F.col("codmunres")).alias("home"), strip_white(F.col("codmunocor")).alias("death")).agg(F.count("*").alias("deaths"))
    home = known.select(F.col("short_code").alias("home"), F.col("place_code").alias("home_code"))
    death = known.select(F.col("short_code").alias("death"), F.col("place_code").alias("death_code"))
    flows = pairs.join(home, "home", "left").join(death, "death", "left").groupBy("home_code", "death_code").agg(F.sum("deaths").alias("deaths"))
    return flows.withColumn("home_share", F.col("deaths") / F.sum("deaths").over(Window.partitionBy("home_code")))


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per 100,000 residents of each health region and Monday week, with the change from the
    week before. A region's weeks run from its first cases to the last week with cases anywhere."""
    towns = municipalities(read_table(spark, data_dir, "places")).select("place_code", F.col("parent_code").alias("region_code"), "population")
    points = case_points(spark, data_dir).where("field = 'cases'").groupBy("place_code", week_start(F.col("date")).alias("week")).agg(F.sum("val").alias("cases"))
    weekly = points.join(towns, "place_code", "left").groupBy("region_code", "week").agg(F.sum("cases").alias("cases"))
    by_week = Window.partitionBy("region_code").orderBy("week")
    # Each week with cases also stands for the empty ones up to the next.
    last = weekly.agg(F.max("week").alias("last"))
    spans = weekly.crossJoin(F.broadcast(last)).withColumn("until", F.coalesce(F.date_sub(F.lead("week").over(by_week), 7), F.col("last")))
    shown = spans.select("region_code", F.col("week").alias("own"), "cases", F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    residents = towns.groupBy(F.col("region_code").alias("region")).agg(F.sum("population").alias("population"))
    rated = shown.join(residents, F.col("region_code").eqNullSafe(F.col("region")), "left").select(
        "region_code", "week", F.when(F.col("week") == F.col("own"), F.col("cases")).otherwise(0.0).alias("cases"), "population")
    rated = rated.withColumn("incidence", F.try_divide(F.col("cases") * 100_000, F.col("population")))
    return rated.withColumn("change", F.col("incidence") - F.lag("incidence").over(by_week))


# Common column name: (column of the case extract, column of the death extract).
LINE_LIST_COLUMNS = {
    "record_id": ("nu_notific", "death_id"), "municipality": ("co_mun_res", "codmunres"), "event_date": ("dt_notific", "dtobito"),
    "sex": ("cs_sexo", "sexo"), "race": ("cs_raca", "racacor"), "age": ("nu_idade_n", "idade"),
    "tp_idade": ("tp_idade", None), "classi_fin": ("classi_fin", None), "evolucao": ("evolucao", None),
    "causabas": (None, "causabas"), "esc": (None, "esc"), "ocup": (None, "ocup"), "lococor": (None, "lococor"),
}


def stack_line_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Every row of the case and the death extract in one list with common column names, also
    written as delimited text with a header. Missing cells and columns read ''."""
    def listed(table: str, side: int) -> DataFrame:
        cells = [
            F.col(names[side]).alias(name) if name == "record_id" else F.lit("").alias(name) if names[side] is None
            else F.coalesce(F.col(names[side]), F.lit("")).alias(name) for name, names in LINE_LIST_COLUMNS.items()]
        return read_table(spark, data_dir, table).select(F.lit(table).alias("source_table"), *cells)

    stacked = listed("case_notifications", 0).unionByName(listed("death_records", 1))
    export_csv(stacked, snapshot_path(output_root(spark, data_dir, out_dir), "line_list", run_date))
    return stacked


# DuckDB statements of these results over the raw tables (registered under their names).
AGE_RANGE_DEATHS_SQL = r"""
WITH d AS (SELECT death_id, any_value(trim(idade)) AS t FROM death_records GROUP BY death_id),
parts AS (SELECT CASE WHEN regexp_full_match(t, '[0-5][0-9]{2}') THEN t[1] END AS u, TRY_CAST(t[2:3] AS INTEGER) AS k FROM d),
aged AS (SELECT CASE u WHEN '0' THEN k / 1440.0 WHEN '1' THEN k / 24.0 WHEN '2' THEN k END AS days,
                CASE u WHEN '3' THEN k WHEN '4' THEN 12 * k WHEN '5' THEN 12 * (k + 100) END AS months FROM parts),
a AS (SELECT days, months, (days IS NULL AND months IS NULL) OR coalesce(months >= 1800, false) AS unknown FROM aged),
r(age_range, low_days, high_days, low_months, high_months) AS (VALUES
    ('first_week', 0, 7, 0, 0.2), ('newborn', 0, 28, 0, 0.9), ('infant', 0, 365, 0, 12), ('under_five', 0, 1826, 0, 60),
    ('school_age', 1826, 6574, 60, 216), ('adult', 6574, 21914, 216, 720), ('older', 21914, 54786, 720, 1800)),
counted AS (
    SELECT age_range, (SELECT count(*) FROM a WHERE NOT unknown AND (days >= low_days AND days < high_days
                                                             OR months >= low_months AND months < high_months)) AS deaths FROM r
    UNION ALL SELECT 'unknown', count(*) FROM a WHERE unknown)
SELECT age_range, deaths, deaths / nullif((SELECT count(*) FROM a), 0) AS share FROM counted
"""

DEATH_PLACE_FLOWS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM death_records),
m AS (SELECT short_code, place_code FROM places WHERE level = 'municipality'),
f AS (SELECT h.place_code AS home_code, o.place_code AS death_code, count(*) AS deaths FROM d
      LEFT JOIN m h ON h.short_code = trim(codmunres) LEFT JOIN m o ON o.short_code = trim(codmunocor) GROUP BY ALL)
SELECT *, deaths / sum(deaths) OVER (PARTITION BY home_code) AS home_share FROM f
"""

WEEKLY_INCIDENCE_SQL = "WITH " + CASE_RECORDS_SQL + r""",
c AS (SELECT p.parent_code AS region_code, date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS week, CAST(count(*) AS DOUBLE) AS cases
      FROM case_point_rows r LEFT JOIN places p USING (place_code) WHERE field = 'cases' GROUP BY ALL),
grid AS (SELECT region_code, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM c), INTERVAL 7 DAY)) AS DATE) AS week
         FROM c GROUP BY region_code),
pop AS (SELECT parent_code, CAST(sum(population) AS BIGINT) AS population FROM places WHERE level = 'municipality' GROUP BY parent_code),
filled AS (SELECT g.region_code, g.week, coalesce(c.cases, 0) AS cases, population,
                  100000 * coalesce(c.cases, 0) / nullif(population, 0) AS incidence
           FROM grid g LEFT JOIN c ON c.region_code IS NOT DISTINCT FROM g.region_code AND c.week = g.week
           LEFT JOIN pop ON pop.parent_code IS NOT DISTINCT FROM g.region_code)
SELECT *, incidence - lag(incidence) OVER (PARTITION BY region_code ORDER BY week) AS change FROM filled
"""

STACK_LINE_LISTS_SQL = r"""
SELECT 'case_notifications' AS source_table, nu_notific AS record_id, coalesce(co_mun_res, '') AS municipality,
    coalesce(dt_notific, '') AS event_date, coalesce(cs_sexo, '') AS sex, coalesce(cs_raca, '') AS race, coalesce(nu_idade_n, '') AS age,
    coalesce(tp_idade, '') AS tp_idade, coalesce(classi_fin, '') AS classi_fin, coalesce(evolucao, '') AS evolucao,
    '' AS causabas, '' AS esc, '' AS ocup, '' AS lococor FROM case_notifications
UNION ALL
SELECT 'death_records', death_id, coalesce(codmunres, ''), coalesce(dtobito, ''), coalesce(sexo, ''), coalesce(racacor, ''),
    coalesce(idade, ''), '', '', '', coalesce(causabas, ''), coalesce(esc, ''), coalesce(ocup, ''), coalesce(lococor, '') FROM death_records
"""
