"""Calendars, date parsing, ages and text cleaning on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from epicube.functions import calendars as cal
from epicube.functions.ages import decade_band, number_with_unit_age, unit_prefixed_age
from epicube.functions.dates import DMY_SLASH, ISO, parse_death_date, parse_first, parse_with_fallback
from epicube.functions.text import clean_text, fold_name, slug


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_epi_weeks_who_and_cdc(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    who = df.select(*cal.epi_week(F.col("d"), "who")).first()
    cdc = df.select(*cal.epi_week(F.col("d"), "cdc")).first()
    assert (who[1], who[2]) == (2020, 53)
    assert (cdc[1], cdc[2]) == (2021, 1)
    assert who[0] == dt.date(2020, 12, 28) and cdc[0] == dt.date(2021, 1, 3)


def test_fiscal_periods_from_july(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),)], "d date")
    r = df.select(
        cal.fiscal_period_start(F.col("d"), "year", 7).alias("y"),
        cal.fiscal_period_start(F.col("d"), "half", 7).alias("h"),
        cal.fiscal_period_start(F.col("d"), "quarter", 7).alias("q"),
        cal.fiscal_year(F.col("d"), 7).alias("fy"),
    ).first()
    assert r["y"] == dt.date(2023, 7, 1)
    assert r["h"] == dt.date(2024, 1, 1) and r["q"] == dt.date(2024, 1, 1)
    assert r["fy"] == 2024


def test_ethiopian_new_year(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 11),), (dt.date(2023, 9, 12),), (dt.date(2024, 9, 10),)], "d date")
    got = [tuple(r) for r in df.select(*cal.ethiopian_date(F.col("d"))).collect()]
    assert got == [(2015, 13, 6), (2016, 1, 1), (2016, 13, 5)]


def test_ethiopian_fiscal_year_starts_in_month_11(spark):
    df = spark.createDataFrame([(2015, 11), (2015, 1), (2015, 13), (2015, 8)], "y int, m int")
    got = [tuple(r) for r in df.select(*cal.ethiopian_fiscal(F.col("y"), F.col("m"))).collect()]
    assert got == [(2016, 1), (2015, 1), (2016, 1), (2015, 4)]


def test_calendar_buckets_tile_the_dates(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("d"))
    for unit in cal.CALENDAR_UNITS:
        r = days.select(
            F.col("d"), cal.bucket_start(F.col("d"), unit).alias("s"),
        ).select((F.col("s") <= F.col("d")) & (F.col("d") < cal.bucket_end(F.col("s"), unit))).alias("ok")
        assert all(x[0] for x in r.collect()), unit


def test_unit_prefixed_ages_and_bands(spark):
    df = spark.createDataFrame([("425",), ("503",), ("306",), ("999",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(decade_band(unit_prefixed_age(F.col("v")))).collect()]
    assert got == ["20-29", "80+", "0-9", None, None, None]


def test_number_with_unit_ages(spark):
    df = spark.createDataFrame([("45", "3"), ("-2", "3"), ("7", "2"), ("x", "3"), ("5", "4")], "n string, u string")
    got = [r[0] for r in df.select(number_with_unit_age(F.col("n"), F.col("u"))).collect()]
    assert got == [45, None, 0, None, None]


def test_strict_dates_and_fallbacks(spark):
    rows = [("2021-02-05",), ("05/02/2021",), ("2021-02-30",), ("2021-2-5",), ("31/02/2021",), ("2021-13-01",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    exact = [r[0] for r in df.select(parse_first(F.col("v"), [ISO, DMY_SLASH])).collect()]
    assert exact == [dt.date(2021, 2, 5), dt.date(2021, 2, 5), None, None, None, None, None, None]
    fb = [tuple(r) for r in df.select(*parse_with_fallback(F.col("v"), [ISO, DMY_SLASH])).collect()]
    assert fb[2] == (dt.date(2021, 2, 1), "month")
    assert fb[4] == (dt.date(2021, 2, 1), "month")
    assert fb[5] == (dt.date(2021, 1, 1), "year")
    assert fb[6] == (None, None) and fb[3] == (None, None)


def test_death_dates_with_unknown_day_or_month(spark):
    df = spark.createDataFrame([("25032022",), ("00032022",), ("00002022",), ("99999999",), ("",)], "v string")
    got = [r[0] for r in df.select(parse_death_date(F.col("v"))).collect()]
    assert got == [dt.date(2022, 3, 25), dt.date(2022, 3, 1), dt.date(2022, 1, 1), None, None]


def test_slugs_and_names(spark):
    # Made-up labels with accents, a zero-width space and a dash.
    assert one(spark, slug(F.col("v")), "*field_Tests performed") == "tests_performed"
    assert one(spark, slug(F.col("v")), "Doses – 1st") == "doses_1st"
    assert one(spark, slug(F.col("v")), "Observações") == "observacoes"
    assert one(spark, slug(F.col("v")), "!!!") == ""
    assert one(spark, clean_text(F.col("v")), "  São​ Paulo ") == "São Paulo"
    assert one(spark, fold_name(F.col("v")), "  SÃO   Paulo​ ") == "sao paulo"
