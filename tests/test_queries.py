"""Caller-chosen queries, stored months and line list jobs on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from epicube.operators import filters as flt
from epicube.plans import linelists, outreach, updates
from epicube.plans.facts import FACT_SCHEMA
from epicube.plans.queries import Group, Measure, aggregate, period_totals, stock_totals, tree


def fact(state, day, field, val, n=1, source="lab", sex=None, place=1):
    return (place, state, None, None, day, source, field, sex, n, float(val), float(val), float(val), day.replace(day=1))


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        fact("A", dt.date(2021, 1, 5), "tests", 10), fact("A", dt.date(2021, 2, 5), "tests", 5, n=2),
        fact("A", dt.date(2021, 1, 9), "beds", 7), fact("B", dt.date(2021, 1, 5), "beds", 3),
        fact(None, dt.date(2021, 1, 5), "tests", 1),
    ], FACT_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sum_of_tests():
    return Measure("tests", "sum", flt.eq("field", "tests"))


def test_aggregate_counts_missing_values_as_a_group_and_adds_totals(facts):
    got = rows(aggregate(facts, [sum_of_tests()], [Group("state_name"), Group("month", unit="month", pattern="yyyy-MM", total=True)]))
    assert got == sorted([("A", "2021-01", 10.0), ("A", "2021-02", 5.0), ("A", "TOTAL", 15.0), (None, "2021-01", 1.0), (None, "TOTAL", 1.0)], key=repr)


def test_aggregate_include_all_keeps_groups_without_the_measure(facts):
    points = Measure("points", "points", flt.eq("field", "tests"))
    got = rows(aggregate(facts, [sum_of_tests(), points], [Group("state_name", include_null=False)], include_all=True))
    assert got == [("A", 15.0, 3), ("B", None, 0)]


def test_total_of_the_first_group_is_one_row(facts):
    got = rows(aggregate(facts, [sum_of_tests()], [Group("state_name", total=True), Group("source")]))
    assert ("TOTAL", None, 16.0) in got and len(got) == 3


def test_aggregate_names_what_it_does_not_know(facts):
    with pytest.raises(ValueError, match="'region'"):
        aggregate(facts, [sum_of_tests()], [Group("region")])
    with pytest.raises(ValueError, match="'mode'"):
        aggregate(facts, [Measure("m", "mode", F.lit(True))], [Group("source")])


def test_tree_formulas_use_each_other_and_levels(facts):
    beds = Measure("beds", "sum", flt.eq("field", "beds"))
    got = {r["key"]: r for r in tree(facts, [sum_of_tests(), beds], [Group("state_name")], {
        "double_rate": "2 * rate", "rate": "try_divide(tests, beds)", "part": "tests / level_tests"}).collect()}
    assert set(got) == {"Overall", "A", "B", "null"}
    assert got["Overall"]["rate"] == 1.6 and got["Overall"]["double_rate"] == 3.2 and got["Overall"]["parent"] is None
    assert got["A"]["part"] == 15 / 16 and got["A"]["parent"] == "Overall" and got["B"]["rate"] is None
    with pytest.raises(AnalysisException, match="deaths"):
        tree(facts, [sum_of_tests()], [Group("state_name")], {"rate": "deaths / tests"})


def test_stock_units_follow_the_calendar(spark):
    days = {dt.date(2021, 1, 31): 1, dt.date(2021, 2, 1): 2, dt.date(2021, 3, 29): 4, dt.date(2021, 3, 31): 8, dt.date(2021, 4, 1): 16}
    stock = spark.createDataFrame([fact("A", d, "kits", v) for d, v in days.items()], FACT_SCHEMA)
    quarter = stock_totals(stock, ["state_name"], {"first": 0, "second": 1, "last": -1}, "quarter", "month")
    assert rows(quarter) == [("A", dt.date(2021, 1, 1), 1.0, 2.0, 12.0), ("A", dt.date(2021, 4, 1), 16.0, None, None)]
    assert rows(stock_totals(stock, [], {"last": -1}, "quarter", "week", "2021-03-30")) == [(dt.date(2021, 1, 1), 12.0)]
    assert rows(stock_totals(stock, [], {"last": -1}, "quarter", "year")) == [(dt.date(2021, 1, 1), 15.0), (dt.date(2021, 4, 1), 16.0)]


def test_periods_overlap_and_backward_ones_are_empty(facts):
    january = (dt.date(2021, 1, 1), dt.date(2021, 1, 31))
    got = rows(period_totals(facts.where("field = 'tests'"), {"january": january, "backward": january[::-1], "all": None}))
    assert got == [("all", "tests", dt.date(2021, 1, 5), dt.date(2021, 2, 5), 16.0), ("january", "tests", *january, 11.0)]


def test_update_rewrites_only_changed_months(spark, facts, tmp_path):
    root = str(tmp_path)
    assert updates.update_facts(spark, root, facts).count() == 2
    before = updates.stored_index(spark, root)
    late = spark.createDataFrame([fact("A", dt.date(2021, 2, 6), "tests", 3)], FACT_SCHEMA)
    got = rows(updates.update_facts(spark, root, facts.unionByName(late)))
    assert got == [(dt.date(2021, 2, 1), 1, 2, 3)]
    after = updates.stored_index(spark, root)
    assert after[dt.date(2021, 1, 1)] == before[dt.date(2021, 1, 1)] != after[dt.date(2021, 2, 1)]
    assert updates.update_facts(spark, root, facts.unionByName(late)).count() == 0
    assert updates.stored_index(spark, root) == after
    assert updates.stored_facts(spark, root).count() == 6
    assert rows(updates.update_facts(spark, root, facts.where("month = '2021-01-01'"))) == [(dt.date(2021, 2, 1), 2, 3, 0)]
    assert updates.stored_facts(spark, root).count() == 4


def test_certificate_ages_at_the_edges(spark):
    ages = spark.createDataFrame([(a,) for a in ["228", " 312 ", "311", "549", "550", "999", "", None, "45"]], "idade string")
    year = linelists.AGE_UNITS["year"]
    got = [r[0] for r in ages.select(linelists.certificate_age(F.col("idade"))).collect()]
    assert got == [28 * 14_400, year, 11 * year // 12, 149 * year, None, None, None, None, None]


def test_backward_age_range_is_refused(spark):
    with pytest.raises(ValueError, match="odd"):
        linelists.age_range_deaths(spark, "", (("odd", 5, 5, "day"),))


def test_sheets_take_further_fields_and_give_the_first_reason(spark):
    places = spark.createDataFrame([(1234567, "municipality", "123456")], "place_code long, level string, short_code string")
    sheets = spark.createDataFrame([
        (1, "polio", "2021-05-01", " 123456 ", "1,200", "School "), (1, "polio", "2021-05-01", " 123456 ", "1,200", "School "),
        (2, "polio", "01/05/2021", "999", "0", None), (3, "polio", "2021-02-30", "1234567", "N/A", ""), (4, "polio", "2021-05-02", "1234567", "N/A", " "),
    ], "sheet_id long, campaign string, round_date string, mun_code string, field_doses string, field_brand_new string")
    got = {r["sheet_id"]: (r["reason"], [tuple(c) for c in r["cells"]]) for r in outreach.check_sheets(sheets, places).collect()}
    assert got == {1: (None, [("doses", 1200.0), ("brand_new_school", 1.0)]), 2: ("no location match", [("doses", 0.0)]), 3: ("bad date", []), 4: ("no data", [])}
