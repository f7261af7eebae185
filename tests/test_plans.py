"""Plan checks: date and field filters reach the parquet scan, months are pruned, and no
built-in job runs Python in its tasks."""

import contextlib
import datetime
import io

import pytest
from pyspark.sql import functions as F

from epicube.functions import text as cell_text
from epicube.operators.measures import rollup
from epicube.plans import alerts, cases, facts, indicators, quality, reports, results, series
from epicube.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(indicators.filtered_indicator_totals(spark, sf001))
    assert "In(field, [tests_performed,tests_positive])" in text
    assert "GreaterThanOrEqual(date,2021-01-01)" in text
    assert "PartitionFilters: [isnotnull(month" in text


@pytest.mark.parametrize("job", [
    indicators.subtotal_table, indicators.named_indicators, indicators.epi_week_totals,
    results.box_plot, results.sort_page, series.rolling_window_measures, quality.coverage_digest,
])
def test_no_python_in_tasks(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_each_cell_of_a_load_is_shuffled_once(spark, sf001):
    text = plan_text(cases.latest_per_notification(read_table(spark, sf001, "case_notifications")))
    assert "max_by" not in text and "concat(" not in text


def test_loads_are_shuffled_as_one_text(spark, sf001):
    best = cases.latest_per_notification(read_table(spark, sf001, "case_notifications")).select("sg_uf", "obs")
    text = best._jdf.queryExecution().optimizedPlan().toString()
    assert "array_join(" in text and "_load.sg_uf" not in text and "_best#" in text and "_best.sg_uf" not in text


def test_packed_cells_sort_like_the_cells(spark):
    # Cells made up for this test, control characters included.
    values = [None, "", "a", "ab", "\x00", "\x01", "\x02", "\x03", "\x03a", "b\x01", "é"]
    rows = [(a, b) for a in values for b in values]
    packed = spark.createDataFrame(rows, "a string, b string").select("a", "b", cell_text.pack_cells(["a", "b"]).alias("packed"))
    got = packed.select("a", "b", "packed", cell_text.unpack_cells(F.col("packed")).alias("cells")).collect()
    assert all(r["cells"] == [r["a"], r["b"], ""] for r in got)
    order = lambda c: (c is not None, (c or "").encode())
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["packed"].encode())] == sorted(rows, key=lambda r: (order(r[0]), order(r[1])))


def test_place_names_of_facts_are_not_shuffled(spark, sf001):
    points = spark.createDataFrame([], "place_code long, date date, source string, field string, sex string, val double")
    plan = facts.rollup_facts(spark, sf001, points)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("RebalancePartitions")


def test_report_copies_go_before_the_checks(spark, sf001):
    text = plan_text(reports.checked_reports(spark, sf001, read_table(spark, sf001, "facility_reports")))
    assert "first(value" in text and "first(reason" not in text and "first(val#" not in text


def test_rules_that_ask_the_same_share_one_sum(spark, sf001):
    text = plan_text(alerts._rule_totals(spark, sf001))
    assert "Keys [5]: [dimension" in text  # facts are summed before they meet the single rules


def test_fields_of_a_case_record_are_counted_before_they_get_rows(spark):
    day = datetime.date(2021, 5, 3)
    # Records and reports made up for this test; one report shares its source and field with records without a sex.
    cells = "nu_notific long, place_code long, date date, sex string, reason string, hospital string, uti string, evolucao string, classi_fin string"
    records = spark.createDataFrame([
        (1, 7, day, "F", None, "1", "2", "2", "5"), (2, 7, day, "F", None, "1", None, "1", "5"), (3, 7, day, None, None, "2", "1", "1", "1"),
        (4, 7, day, "M", "no location match", "1", "1", "2", "5")], cells)
    valid = spark.createDataFrame([(7, day, "case_notifications", "cases", 4.0), (7, day, "lab", "tests", 2.5)], "place_code long, date date, source string, field string, val double")
    rolled = facts.roll_sources(valid, records)
    plain = rollup(facts.points_of(valid, records), ["place_code", "date", "source", "field", "sex"]).select(*rolled.columns)
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(rolled.collect()) == order(plain.collect()) and rolled.where("field = 'cases' AND sex IS NULL").first()["val_sum"] == 5.0
    counted = rolled.where("sex IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert counted.index("Generate inline") < counted.index("Aggregate [place_code")


def test_extract_rows_are_shuffled_without_place_names(spark, sf001):
    plan = results.disaggregated_extract(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [named" in plan and "Aggregate [date" not in plan


def test_facts_are_not_shuffled_to_meet_the_rules(spark, sf001):
    plan = alerts._rule_totals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_rules_look_at_given_facts(spark, sf001):
    none = alerts.fact_table(spark, sf001).limit(0)
    assert alerts.alert_periods(spark, sf001).count() and not alerts.alert_periods(spark, sf001, none).count()
    assert not alerts._rule_totals(spark, sf001, none).count()
