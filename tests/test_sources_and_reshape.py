"""Readers, writers and reshaping operators on small made-up inputs."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from epicube.operators import filters as flt
from epicube.operators import reshape


def test_prepare_columns_hooks_and_unions(spark):
    df = spark.createDataFrame([(" a ", "", "x")], "p string, q string, r string")
    out = reshape.prepare_columns(df, rename={"r": "R"}, join={"pq": ["p", "q", "r"]}, constants={"src": "s1"})
    row = out.first()
    assert (row["pq"], row["src"], row["R"]) == ("a - x", "s1", "x")
    hooked = reshape.apply_hooks(df, [lambda d: d.filter(F.col("r") == "x")], {"p": F.upper})
    assert hooked.first()["p"] == " A "
    old = spark.createDataFrame([(1, "a")], "k int, v string")
    new = spark.createDataFrame([("b", 2, "z")], "v string, k int, extra string")
    u = reshape.union_sources([new, old])
    assert u.columns == ["v", "k", "extra"]
    assert sorted(tuple(r) for r in u.collect()) == [("a", 1, None), ("b", 2, "z")]


def test_raw_filters_never_return_null(spark):
    df = spark.createDataFrame([(1, 2), (3, 1), (None, 1)], "a int, b int")
    keep = df.filter(flt.raw("a < b")).count()
    drop = df.filter(flt.negate(flt.raw("a < b"))).count()
    assert (keep, drop) == (1, 2)


def test_wide_columns_to_points(spark):
    df = spark.createDataFrame([("N", "1", "2", "x")], "place string, `*field_Tests Done` string, `*field_x` string, other string")
    pts = reshape.unpivot_fields(df, ["place"])
    assert sorted((r["field"], r["raw_val"]) for r in pts.collect()) == [("tests_done", "1"), ("x", "2")]


def test_category_cells_and_column_disaggregation(spark):
    df = spark.createDataFrame([(1, "M", "45"), (2, "F", "x"), (3, " ", None)], "id int, sexo string, age string")
    pts = sorted((r["id"], r["field"], r["val"]) for r in reshape.flatten_categories(df, ["id"], ["sexo", "age"]).collect())
    assert pts == [(1, "age", 45.0), (1, "sexo - M", 1.0), (2, "age - x", 1.0), (2, "sexo - F", 1.0)]
    wide = reshape.disaggregate_columns(spark.createDataFrame([(1.0, "A"), (2.0, None)], "cases double, race string"),
                                        ["cases"], "race", ["A", None])
    assert [tuple(r) for r in wide.orderBy("cases").collect()] == [(1.0, "A", 1.0, None), (2.0, None, None, 2.0)]


def test_values_recodes_tracers_and_one_hot(spark):
    vals = spark.createDataFrame([(" 1,234 ",), ("-",), ("n/a",), ("0",), (None,)], "v string")
    got = [(r["status"], r["val"]) for r in reshape.clean_values(vals, "v", ",", exclude_zeros=True).collect()]
    assert got == [("ok", 1234.0), ("blank", None), ("bad", None), ("zero", None), ("blank", None)]
    codes = spark.createDataFrame([("1",), (" 2 ",), ("7",), ("",), ("999",)], "c string")
    rec = [r[0] for r in codes.select(reshape.recode(F.col("c"), {"1": "male", "2": "female"}, "not informed", ("999",))).collect()]
    assert rec == ["male", "female", "7", "not informed", None]
    pts = spark.createDataFrame([("p", "2024-01-01", "a", 1.0), ("p", "2024-01-01", "a", 2.0), ("p", "2024-01-01", "b", 4.0)],
                                "place string, date string, field string, val double")
    rolled = {(r["field"], r["val"]) for r in reshape.rollup_points(pts, ["place", "date", "field"], "tracer").collect()}
    assert rolled == {("a", 3.0), ("b", 4.0), ("tracer", 1.0)}
    oh = spark.createDataFrame([(1, "5"), (1, "5"), (2, "")], "id int, c string")
    assert [tuple(r) for r in reshape.one_hot(oh, ["id"], "c", "class_").collect()] == [(1, "class_5", 1)]


def test_ingest_hooks_run_before_the_checks(spark, sf001):
    from epicube.plans.reports import ingest_facility_reports

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain = ingest_facility_reports(spark, sf001, out_dir=out, run_date="2000-01-01")
    # A made-up column hook that blanks every value: every row becomes 'no data'.
    blanked = ingest_facility_reports(spark, sf001, out_dir=out, run_date="2000-01-02",
                                      column_hooks={"value": lambda c: F.lit("")})
    assert plain.count() > 0 and blanked.count() == 0
