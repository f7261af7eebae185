"""Window measures, result rules, box plots, quality scores and alert periods on small
made-up series whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epicube.operators import rules as R
from epicube.operators import windows as W
from epicube.operators.formulas import dependency_order, formula_column
from epicube.operators.quality import score_reporting
from epicube.plans.alerts import period_bounds
from epicube.plans.results import box_summary

SERIES = [1.0, 2.0, None, 4.0, 5.0]


@pytest.fixture
def series(spark):
    return spark.createDataFrame([("a", i, v) for i, v in enumerate(SERIES)], "k string, t int, v double")


def test_rolling_sum_needs_a_full_window(series):
    out = W.rolling(series, "v", "t", ["k"], size=2, ops=("sum",)).orderBy("t")
    assert [r["rolling_sum"] for r in out.collect()] == [None, 3.0, None, None, 9.0]


def test_moving_average_and_difference(series):
    out = series.select(
        "t", W.moving_average("v", "t", ["k"], 2).alias("m"), W.difference("v", "t", ["k"]).alias("d"),
        W.running_total("v", "t", ["k"]).alias("c"),
    ).orderBy("t").collect()
    assert [r["m"] for r in out] == [1.0, 1.5, 1.0, 2.0, 4.5]
    assert [r["d"] for r in out] == [1.0, 1.0, -2.0, 4.0, 1.0]
    assert [r["c"] for r in out] == [1.0, 3.0, 3.0, 7.0, 12.0]


def test_average_rule_divides_by_all_rows(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 5.0), ("c", None), ("d", None)], "k string, v double")
    kept = sorted(r["v"] for r in R.rule_average(df, "v", "above").collect())
    assert kept == [3.0, 5.0]
    removed = R.rule_average(df, "v", "above", "remove").count()
    assert removed == 2


def test_top_two_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9.0, 7.0, 7.0, 1.0, None])], "k int, v double")
    assert sorted(r["v"] for r in R.rule_top_bottom(df, "v", 2, "top").collect()) == [7.0, 7.0, 9.0]
    assert sorted(r["v"] for r in R.rule_top_bottom(df, "v", 1, "bottom").collect()) == [1.0]
    assert R.rule_top_bottom(df, "v", 10, "top").count() == 4


def test_value_rules_and_classes(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 50.0), ("c", None), ("d", 2000.0)], "k string, v double")
    assert {r["k"] for r in R.rule_value(df, "v", [("null", (), "keep")]).collect()} == {"c"}
    assert {r["k"] for r in R.rule_value(df, "v", [("zero", (), "remove"), ("in_range", (0, 100), "keep")]).collect()} == {"b"}
    labels = {r["k"]: r["l"] for r in df.select("k", R.classify("v", [("above", (1000,), "high"), ("null", (), "missing")], "normal").alias("l")).collect()}
    assert labels == {"a": "normal", "b": "normal", "c": "missing", "d": "high"}


def test_box_plot_by_rounded_index(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "v double").withColumn("g", F.lit(1))
    r = box_summary(df, "v", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"]) == (1.0, 7.0)
    assert r["outliers"] == [100.0]


def test_box_plot_under_four_values(spark):
    df = spark.createDataFrame([(2.0,), (9.0,), (4.0,)], "v double").withColumn("g", F.lit(1))
    r = box_summary(df, "v", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"], r["outliers"]) == (2.0, 4.0, 9.0, [])


def test_quality_score_of_five_weekly_reports(spark):
    # Made-up counts: ten reports on each of five Mondays from 2024-01-01.
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    counts = spark.createDataFrame([(1, d, 10) for d in mondays], "place_code long, date date, c long")
    firsts = spark.createDataFrame([(1, mondays[0])], "place_code long, first date")
    r = score_reporting(counts, firsts, "2024-01-31", "2024-12-31").first()
    assert r["period"] == 7.0
    assert round(r["age"], 4) == 0.1813 and round(r["freshness"], 4) == 0.9311 and r["trend"] == 0.0
    assert (r["characteristics"], r["completeness"], r["success"]) == (1, 4, True)


def test_weekly_alert_period(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 1, 12), "week")], "e date, l date, p string")
    s, e = period_bounds(F.col("e"), F.col("l"), F.col("p"))
    r = df.select(s.alias("s"), e.alias("e")).first()
    assert (r["s"], r["e"]) == (dt.date(2024, 1, 8), dt.date(2024, 1, 13))


def test_formulas_treat_absent_parts_as_zero(spark):
    df = spark.createDataFrame([(3.0, 4.0), (None, 2.0), (1.0, 0.0)], "a double, b double")
    col = formula_column("100 * a / (b - 0)", lambda name: F.coalesce(F.col(name), F.lit(0.0)))
    assert [r[0] for r in df.select(col).collect()] == [75.0, 0.0, None]
    with pytest.raises(ValueError):
        dependency_order({"x": ["y"], "y": ["x"]})


def test_catalog_of_plain_composite_and_calculated_indicators(spark):
    from epicube.operators.formulas import evaluate_catalog

    # Made-up facts and catalog: 'b' is absent in group y; 'z' has b = 0.
    facts = spark.createDataFrame(
        [("x", "a", 6.0), ("x", "b", 2.0), ("y", "a", 5.0), ("z", "a", 1.0), ("z", "b", 0.0)],
        "g string, field string, val_sum double",
    )
    catalog = [
        {"field_id": "a", "kind": "plain"}, {"field_id": "b", "kind": "plain"},
        {"field_id": "c", "kind": "composite", "children": ["a", "b"]},
        {"field_id": "d", "kind": "calculated", "formula": "a / b"},
        {"field_id": "e", "kind": "calculated", "formula": "100 * d"},
    ]
    got = {(r["g"], r["field_id"]): r["value"] for r in evaluate_catalog(facts, ["g"], catalog).collect()}
    assert got[("x", "c")] == 8.0 and got[("x", "d")] == 3.0 and got[("x", "e")] == 300.0
    assert got[("y", "c")] == 5.0 and ("y", "b") not in got
    assert ("y", "d") not in got and ("z", "d") not in got and ("z", "e") not in got
    with pytest.raises(ValueError):
        evaluate_catalog(facts, ["g"], [{"field_id": "p", "kind": "calculated", "formula": "q + 1"},
                                         {"field_id": "q", "kind": "calculated", "formula": "p"}])


def test_measures_on_the_hand_worked_points(spark):
    """Made-up points from one source, rolled up, then one query by region with every
    measure on 'cases' (the ratio also reads 'tests'); the expected table was worked out by hand."""
    from epicube.operators import measures as M

    pts = spark.createDataFrame([
        ("N", "a", dt.date(2024, 1, 1), "cases", 10.0), ("N", "a", dt.date(2024, 1, 1), "cases", 5.0),
        ("N", "a", dt.date(2024, 1, 3), "cases", 3.0), ("N", "b", dt.date(2024, 1, 3), "cases", 2.0),
        ("N", "a", dt.date(2024, 1, 3), "tests", 40.0), ("S", "c", dt.date(2024, 1, 2), "tests", 8.0),
        (None, None, dt.date(2024, 1, 2), "cases", 0.0),
    ], "region string, district string, date date, field string, val double")
    facts = M.rollup(pts, ["region", "district", "date", "field"])
    cases, tests = F.col("field") == "cases", F.col("field") == "tests"
    any_match = cases | tests
    ratio_num, _ = M.formula_part(cases)
    ratio_den, _ = M.formula_part(tests)
    res = facts.filter(any_match).groupBy("region").agg(
        M.measure_sum(cases).alias("sum"), M.measure_count(cases).alias("count"), M.measure_avg(cases).alias("avg"),
        M.measure_min_row(cases).alias("min"), M.measure_max_row(cases).alias("max"),
        M.measure_point_max(cases).alias("point_max"), M.measure_count_distinct("district", cases).alias("districts"),
        M.measure_avg_over_time(cases).alias("over_time"), M.safe_ratio(ratio_num, ratio_den).alias("ratio"),
    )
    last = M.last_value(facts, ["region"], cases, ("sum",))
    got = {r["region"]: r.asDict() for r in res.collect()}
    lasts = {r["region"]: r["last_sum"] for r in last.collect()}
    n = got["N"]
    assert (n["sum"], n["count"], n["avg"], n["min"], n["max"], n["point_max"], n["districts"]) == (20, 4, 5, 2, 15, 10, 2)
    assert abs(n["over_time"] - 20 / 3) < 1e-12 and n["ratio"] == 0.5 and lasts["N"] == 5
    s = got["S"]
    assert (s["sum"], s["count"], s["avg"], s["min"], s["point_max"], s["districts"], s["over_time"], s["ratio"]) == \
        (None, 0, None, None, None, None, None, 0.0)
    z = got[None]
    assert (z["sum"], z["count"], z["avg"], z["min"], z["max"], z["point_max"], z["districts"], z["over_time"]) == \
        (0, 1, 0, 0, 0, 0, 0, 0)
    assert z["ratio"] is None and lasts[None] == 0


def test_carry_forward_daily_stock(spark):
    from epicube.operators.timeseries import carry_forward

    obs = spark.createDataFrame([("p", dt.date(2024, 1, 1), 10.0), ("p", dt.date(2024, 1, 4), 20.0)],
                                "k string, date date, val double")
    out = carry_forward(obs, ["k"], F.to_date(F.lit("2024-01-05"))).orderBy("date").collect()
    assert [r["val"] for r in out] == [10.0, 10.0, 10.0, 20.0, 20.0]
    assert out[0]["date"] == dt.date(2024, 1, 1) and out[-1]["date"] == dt.date(2024, 1, 5)


def test_daily_counts_with_running_total(spark):
    from epicube.operators.timeseries import daily_with_running_total

    daily = spark.createDataFrame([(None, dt.date(2024, 1, 1), 2), (None, dt.date(2024, 1, 3), 1)],
                                  "g string, date date, records long")
    out = daily_with_running_total(daily, ["g"]).orderBy("date").collect()
    assert [r["running"] for r in out] == [2, 2, 3]
    assert [r["records"] for r in out] == [2, None, 1]


def test_fill_gaps_keeps_missing_groups(spark):
    from epicube.operators.timeseries import fill_gaps

    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), (None, dt.date(2024, 1, 15), 2.0)],
                               "g string, week date, total double")
    out = sorted((r["g"] or "", r["week"], r["total"]) for r in fill_gaps(df, ["g"], "week").collect())
    assert out == [
        ("", dt.date(2024, 1, 1), None), ("", dt.date(2024, 1, 8), None), ("", dt.date(2024, 1, 15), 2.0),
        ("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 8), None), ("a", dt.date(2024, 1, 15), None),
    ]


def test_not_equal_keeps_missing_values(spark):
    from epicube.operators import filters as flt

    df = spark.createDataFrame([("N",), ("S",), (None,)], "region string")
    assert sorted((r[0] or "") for r in df.filter(flt.negate(flt.eq("region", "N"))).collect()) == ["", "S"]
