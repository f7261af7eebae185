"""Properties: a filter and its negation partition the rows; subtotal rows equal the
separate queries; rollups do not depend on how the input is partitioned. Generated rows
are made up for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epicube.operators import filters as flt
from epicube.plans import indicators
from epicube.plans.facts import fact_table, rollup_facts

NAMES = st.one_of(st.none(), st.sampled_from(["N", "S", "São Luís", "Santa Rita", "x"]))
DAYS = st.one_of(st.none(), st.dates(dt.date(2020, 12, 25), dt.date(2022, 1, 5)))
ROWS = st.lists(st.tuples(NAMES, NAMES, DAYS), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS)
def test_a_filter_and_its_negation_partition_the_rows(spark, rows):
    df = spark.createDataFrame(rows, "state_name string, municipality_name string, date date")
    p = flt.all_of(
        flt.any_of(flt.eq("state_name", "N"), flt.regex("municipality_name", "^(São|Santa) ")),
        flt.negate(flt.missing("state_name")),
        flt.interval("2021-01-01", "2022-01-01"),
    )
    kept, dropped = df.filter(p).count(), df.filter(flt.negate(p)).count()
    assert kept + dropped == len(rows)


@settings(max_examples=10, deadline=None)
@given(parts=st.integers(1, 7), rows=st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["a", "b"]), st.one_of(st.none(), st.sampled_from(["M", "F"])),
              st.floats(-5, 50, allow_nan=False)), min_size=1, max_size=40))
def test_rollup_does_not_depend_on_partitioning(spark, sf001, parts, rows):
    pts = spark.createDataFrame(
        [(p, dt.date(2021, 1, 1), "s", f, sex, v) for p, f, sex, v in rows],
        "place_code long, date date, source string, field string, sex string, val double",
    )
    a = rollup_facts(spark, sf001, pts).drop("state_name", "health_region_name", "municipality_name")
    b = rollup_facts(spark, sf001, pts.repartition(parts)).drop("state_name", "health_region_name", "municipality_name")
    key = ["place_code", "field", "sex"]

    def rows_of(df):
        return sorted(((tuple(r[k] for k in key), r["n"], round(r["val_sum"], 9), r["val_min"], r["val_max"])
                       for r in df.collect()), key=repr)

    assert rows_of(a) == rows_of(b)


def test_subtotal_rows_equal_separate_queries(spark, sf001):
    table = indicators.subtotal_table(spark, sf001)
    facts = fact_table(spark, sf001).filter(F.col("field").isin("tests_performed", "tests_positive"))
    grand = facts.agg(F.sum(F.when(F.col("field") == "tests_performed", F.col("val_sum"))).alias("t")).first()["t"]
    assert table.filter(F.col("state_name") == "TOTAL").first()["tests"] == grand
    per_state = {r["state_name"]: r["t"] for r in facts.groupBy("state_name").agg(
        F.sum(F.when(F.col("field") == "tests_performed", F.col("val_sum"))).alias("t")).collect()}
    totals = {r["state_name"]: r["tests"] for r in table.filter(F.col("source") == "TOTAL").collect()}
    assert totals == per_state
