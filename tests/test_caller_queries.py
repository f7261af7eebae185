"""Queries, formulas, hierarchies and extracts that callers define, against small worked examples."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from epicube.operators import filters as flt
from epicube.operators.formulas import evaluate_catalog
from epicube.operators.hierarchy import ParentCycleError, place_levels
from epicube.operators.intervals import join_intervals
from epicube.operators.quality import profile_counts
from epicube.operators.ranks import with_ranks
from epicube.operators.series_formulas import add_formulas
from epicube.plans import arrivals, corrections, patient_sets, results
from epicube.plans.indicators import interval_totals
from epicube.plans.permissions import aggregate_as, policies, policy_of, tree_as
from epicube.plans.queries import Group, Measure


def plan_of(df):
    return df._jdf.queryExecution().toString()


# --- Ranks and intervals ---------------------------------------------------------------------

def test_ranks_of_a_group_that_holds_most_rows(spark):
    own = random.Random(1)
    rows = [(own.choice(["big"] * 8 + ["small", None]), own.choice([None, *range(40)])) for _ in range(3000)]
    got = with_ranks(spark.createDataFrame(rows, "g string, v int").repartition(7), ["g"], ["v"]).collect()
    for g in ("big", "small", None):
        mine = sorted((r["rank"], r.v) for r in got if r.g == g)
        assert [k for k, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted((v for h, v in rows if h == g), key=lambda v: (v is not None, v))


def test_box_plot_of_long_groups_needs_no_one_task_sort(spark):
    own = random.Random(2)
    df = spark.createDataFrame([(own.choice("aaaab"), own.gauss(0, 9) ** 3) for _ in range(2000)] + [("c", 1.0)], "g string, v double")
    spread = results.box_summary(df, "v", ["g"], with_ranks)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, results.box_summary(df, "v", ["g"]).collect()))


def test_many_overlapping_intervals(spark):
    start = dt.date(2020, 1, 1)
    facts = spark.createDataFrame([(f, start + dt.timedelta(k), 1.0 + k) for f in "ab" for k in range(0, 400, 7)], "field string, date date, val_sum double")
    spans = [(start + dt.timedelta(k % 390), start + dt.timedelta(k % 390 + k // 390 - 2)) for k in range(100_000)]
    totals = interval_totals(facts, spark.createDataFrame(spans, "interval_start date, interval_end date"))
    assert "NestedLoop" not in plan_of(totals) and "CartesianProduct" not in plan_of(totals)
    got = {(r.interval_start, r.interval_end): r.total for r in totals.where("field = 'a'").collect()}
    for first, end in spans[::997]:
        held = [1.0 + k for k in range(0, 400, 7) if first <= start + dt.timedelta(k) < end]
        assert got.get((first, end)) == (sum(held) if held else None)


def test_interval_without_a_bound_holds_nothing(spark):
    days = spark.createDataFrame([(dt.date(2020, 1, 1),)], "date date")
    spans = spark.createDataFrame([(None, dt.date(2021, 1, 1)), (dt.date(2020, 1, 1), None), (dt.date(2020, 1, 2), dt.date(2020, 1, 1))], "period_start date, period_end date")
    assert join_intervals(days, spans, []).count() == 0


# --- Permissions -----------------------------------------------------------------------------

FACTS = [("North", "N1", "lab", "F", "cases", 1), ("North", "N1", "lab", None, "cases", 2), ("North", "N2", "ward", "M", "cases", 4), ("South", "S1", "lab", "F", "cases", 8),
         (None, None, "lab", "M", "cases", 16)]


@pytest.fixture()
def facts(spark):
    rows = [(*r, 1, float(r[5]), float(r[5]), float(r[5]), dt.date(2022, 1, 1)) for r in FACTS]
    return spark.createDataFrame(rows, "state_name string, municipality_name string, source string, sex string, field string, k int, n long, val_sum double, val_min double, val_max double, date date")


GRANTS = [("ann", "state_name", ["North"], [], False), ("bob", "state_name", [], ["South"], True), ("bob", "sex", [], [], True), ("cid", "source", ["lab"], [], False),
          ("dee", "state_name", [], [], True), ("dee", "sex", ["F"], [], False), ("eve", "state_name", ["North"], [], False)]


@pytest.mark.parametrize("user,total,by_sex", [
    ("ann", 7, None), ("bob", 23, {"F": 1, None: 2, "M": 20}), ("cid", None, None), ("dee", 9, {"F": 9}), ("nobody", None, None)])
def test_users_get_only_what_they_may_see(spark, facts, user, total, by_sex):
    found = policies(spark.createDataFrame(GRANTS, "user_name string, dimension string, include_values array<string>, exclude_values array<string>, all_values boolean"))
    assert len(found) == 4  # equal grants make one policy
    policy, measure = policy_of(found, user), [Measure("total", "sum", flt.eq("field", "cases"))]
    assert [r.total for r in aggregate_as(facts, policy, measure, [Group("field")]).collect()] == ([total] if total else [])
    assert {r.sex: r.total for r in aggregate_as(facts, policy, measure, [Group("sex", total=True)]).collect() if r.sex != "TOTAL"} == (by_sex or {})
    nodes = {r.key: r.total for r in tree_as(facts, policy, measure, [Group("sex")]).collect()}
    assert nodes == ({"Overall": total, **{k or "null": v for k, v in by_sex.items()}} if by_sex else {})


def test_policies_join_nothing(spark, facts):
    found = policies(spark.createDataFrame(GRANTS, "user_name string, dimension string, include_values array<string>, exclude_values array<string>, all_values boolean"))
    assert "Join" not in plan_of(aggregate_as(facts, policy_of(found, "bob"), [Measure("total", "sum", F.lit(True))], [Group("source")]))


# --- Formulas and indicators -------------------------------------------------------------------

def test_formulas_inside_each_other(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("a", 3, 4.0), ("b", 1, 0.0)], "g string, t int, x double")
    got = add_formulas(df, {"late": "early * 2", "early": "running_total((x + 1) * 2 - difference(x))", "share": "x / sum(x)", "across": "sum(x, t)"}, ["g"], "t")
    rows = {(r.g, r.t): (r.early, r.late, r.share, r.across) for r in got.collect()}
    assert rows == {("a", 1): (4, 8, 2 / 6, 2), ("a", 2): (4, 8, None, None), ("a", 3): (10, 20, 4 / 6, 4), ("b", 1): (2, 4, None, 2)}


@pytest.mark.parametrize("formulas,message", [({"a": "x + nope"}, "nope"), ({"a": "b", "b": "difference(a)"}, "a -> b"), ({"a": "sum(x"}, "parentheses")])
def test_bad_formulas_are_refused(spark, formulas, message):
    with pytest.raises(ValueError, match=message):
        add_formulas(spark.createDataFrame([("a", 1, 2.0)], "g string, t int, x double"), formulas, ["g"], "t")


def test_ten_thousand_nested_indicators(spark, tmp_path):
    catalog, want = [], {}
    for k in range(2000):
        catalog.append({"field_id": f"f{k}_0", "kind": "plain"})
        want[f"f{k}_0"] = value = float(k)
        for level in range(1, 5):
            below = f"f{k}_{level - 1}"
            if level % 2:
                catalog.append({"field_id": f"f{k}_{level}", "kind": "composite", "children": [below, below, "absent"]})
                value = 2 * value
            else:
                catalog.append({"field_id": f"f{k}_{level}", "kind": "calculated", "formula": f"({below} + 3) / 2 - absent"})
                value = (value + 3) / 2
            want[f"f{k}_{level}"] = value
    spark.createDataFrame([("s", f"f{k}_0", float(k)) for k in range(2000)] + [("s", "other", 1.0)], "g string, field string, val_sum double").write.parquet(f"{tmp_path}/facts")
    own = random.Random(3)
    own.shuffle(catalog)
    got = {r.field_id: r.value for r in evaluate_catalog(spark.read.parquet(f"{tmp_path}/facts"), ["g"], catalog).collect()}
    assert len(want) == 10_000 and got == want


def test_indicator_filter_reaches_the_scan(spark, tmp_path):
    spark.createDataFrame([("s", "x", 1.0), ("s", "y", 1.0)], "g string, field string, val_sum double").write.parquet(f"{tmp_path}/facts")
    assert "EqualTo(field,x)" in plan_of(evaluate_catalog(spark.read.parquet(f"{tmp_path}/facts"), ["g"], [{"field_id": "x", "kind": "plain"}]))


def test_raw_fields_of_indicators():
    catalog = [{"field_id": "rate", "kind": "calculated", "formula": "100 * both / 2x + tests_1", "children": None}, {"field_id": "both", "kind": "composite", "formula": None, "children": ["b", "a", None]},
               {"field_id": "a", "kind": "plain", "formula": None, "children": None}, {"field_id": "none", "kind": "calculated", "formula": None, "children": None}]
    assert arrivals.raw_fields(catalog) == {"rate": (2, ["a", "b", "tests_1"]), "both": (1, ["a", "b"]), "a": (0, ["a"]), "none": (0, [])}
    with pytest.raises(ValueError, match="both -> rate -> both|rate -> both -> rate"):
        arrivals.raw_fields([*catalog[:1], {"field_id": "both", "kind": "composite", "formula": None, "children": ["rate"]}])


def test_profile_of_report_counts(spark):
    days = [dt.date(2022, 1, k) for k in range(1, 6)]
    counts = spark.createDataFrame([(1, days[2], 1), (1, days[3], 1), (1, days[4], 5), (2, days[0], 2), (2, days[1], 2)], "place_code long, date date, c long")
    got = {r.place_code: tuple(r)[1:] for r in profile_counts(counts, "place_code").collect()}
    assert got == {1: (7, 1, 0, 5, 0, 1.9), 2: (4, 0, 0, 2, 0, 1.0), None: (11, 2, 1, 5, 1, 1.5)}
    assert {tuple(r)[1:] for r in profile_counts(counts.where("place_code = 1"), "place_code").collect()} == {(0, 0, 0, 0, 0, 0.0)}


# --- Hierarchies -------------------------------------------------------------------------------

def test_places_of_seven_levels(spark):
    chain = [(100 - k, 101 - k if k else None, 1.5 if k == 2 else None, 7.0 if k in (0, 5) else None) for k in range(7)]
    got = {r.place_code: tuple(r)[1:] for r in place_levels(spark.createDataFrame([*chain, (5, 999, None, None), (98000, 5, None, None)], "place_code long, parent_code long, lat double, lon double")).collect()}
    assert got[94] == (7, 1, 100, 1.5, 7.0) and got[99] == (2, 2, 100, None, 7.0)
    assert got[5] == (1, 1, 5, None, None) and got[100][1] == 2 and got[98000] == (2, 1, 5, None, None)


def test_circle_of_parents_is_named(spark):
    places = spark.createDataFrame([(1, None), (2, 4), (3, 2), (4, 3), (9, 2)], "place_code long, parent_code long").selectExpr("*", "1d as lat", "1d as lon")
    with pytest.raises(ParentCycleError, match="place [234] "):
        place_levels(places)


# --- Patients, extracts, mappings, reports --------------------------------------------------------

def test_patients_of_any_months_come_from_stored_sketches(spark):
    rows = [(dt.date(2021, m, 1), 7, g, k) for m in (1, 2) for k in range(m * 100, m * 100 + 60) for g in ("everyone", "even", "third") if g == "everyone" or k % (2 if g == "even" else 3) == 0]
    sketches = spark.createDataFrame(rows, "month date, place_code long, patient_group string, k long").groupBy("month", "place_code", "patient_group").agg(F.theta_sketch_agg("k", patient_sets.SKETCH_SIZE).alias("sketch"))
    even, third = patient_sets.group("even"), patient_sets.group("third")
    sets = {"either": even | third, "both": even & third, "rest": patient_sets.group("everyone") - (even | third), "nobody": patient_sets.group("unheard") & even}
    for months, times in ((("2021-01-01", "2021-02-01"), 2), (("2021-02-01", "2021-02-01"), 1)):
        assert tuple(patient_sets.estimate_sets(sketches, sets, ["place_code"], *months).first()) == (7, 40 * times, 10 * times, 20 * times, 0)


def test_mapping_with_a_mistake_is_refused(spark):
    places = spark.createDataFrame([(1,), (2,)], "place_code long")
    schema = "state_raw string, district_raw string, place_code long"
    with pytest.raises(corrections.MappingError, match="unknown place 3 for 'x'"):
        corrections.checked_mapping(spark.createDataFrame([("s", "x", 3)], schema), places)
    with pytest.raises(corrections.MappingError, match=r"several places \[1, 2\] for 'x' in None"):
        corrections.checked_mapping(spark.createDataFrame([(None, "x", 1), (None, "x", 2)], schema), places)
    assert corrections.checked_mapping(spark.createDataFrame([("s", "x", 1), ("s", "x", 1), ("s", "y", None)], schema), places).count() == 1


def test_measure_report_has_a_stratifier_per_row(spark):
    result = spark.createDataFrame([("South", 3.0, None), (None, 1.0, 0.5)], "state string, cases double, deaths double")
    report = json.loads(results.measure_report(result, "state").first()["value"])
    assert report["resourceType"] == "MeasureReport" and len(report["group"]) == 1
    assert report["group"][0]["stratifier"] == [
        {"code": [{"text": "South"}], "stratum": [{"value": {"text": "cases"}, "measureScore": {"value": 3.0}}, {"value": {"text": "deaths"}}]},
        {"code": [{"text": "null"}], "stratum": [{"value": {"text": "cases"}, "measureScore": {"value": 1.0}}, {"value": {"text": "deaths"}, "measureScore": {"value": 0.5}}]}]
