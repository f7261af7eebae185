"""Nothing is cut or lost: long numbers, large folders, repeated runs."""

import shutil

import pytest
from pyspark.sql import functions as F

from epicube.functions.ages import decade_band, number_with_unit_age
from epicube.functions.text import fold_accents
from epicube.plans import alerts, locations
from epicube.plans.results import natural_key, plain_number
from epicube.streaming.case_counts import stream_daily_case_counts


def test_long_digit_runs_sort_as_numbers(spark):
    names = ["Vila 1000000000000000000000000", "Vila 2000000000000000000000000", "Vila 10", "Vila 9", "Vila 007"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.n for r in df.orderBy(natural_key(F.col("n"))).collect()] == ["Vila 007", "Vila 9", "Vila 10", *names[:2]]


def test_ten_digit_age_is_in_the_top_band(spark):
    df = spark.createDataFrame([("9999999999", "3")], "n string, u string")
    assert df.select(decade_band(number_with_unit_age(F.col("n"), F.col("u")))).first()[0] == "80+"


def test_combining_marks_are_folded(spark):
    df = spark.createDataFrame([("São",), ("São",)], "n string")
    assert {r[0] for r in df.select(fold_accents(F.col("n"))).collect()} == {"Sao"}


def test_decimals_are_written_whole(spark):
    df = spark.createDataFrame([(0.00001234567890123,), (0.1,), (2.0,), (12345678.25,)], "c double")
    assert [r[0] for r in df.select(plain_number(F.col("c"))).collect()] == ["0.00001234567890123", "0.1", "2", "12345678.25"]


def test_merge_names_every_shared_field(spark):
    rows = [("p", "d", f"f{k:02}", source, 1.0) for k in range(25) for source in ("a", "b")]
    points = spark.createDataFrame(rows, "place_code string, date string, field string, source string, val double")
    with pytest.raises(locations.SharedFieldError, match="f00.*f24"):
        locations.merge_points(points)


def test_stream_reads_a_table_that_is_a_folder(spark, sf001, tmp_path):
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    for folder in (whole, parts):
        folder.mkdir()
        shutil.copy(f"{sf001}/places.parquet", folder / "places.parquet")
    shutil.copy(f"{sf001}/case_notifications.parquet", whole)
    spark.read.parquet(f"{sf001}/case_notifications.parquet").repartition(3).write.parquet(f"{parts}/case_notifications.parquet")
    one, other = (sorted(map(tuple, stream_daily_case_counts(spark, str(d)).collect()), key=str) for d in (whole, parts))
    assert one and one == other


def test_alerts_remember_earlier_runs(spark, sf001, tmp_path):
    first = alerts.run_alerts(spark, sf001, "2024-01-05", str(tmp_path)).groupBy("status").count().collect()
    second = {r.status: r["count"] for r in alerts.run_alerts(spark, sf001, "2024-01-06", str(tmp_path)).groupBy("status").count().collect()}
    assert sum(r["count"] for r in first if r.status in ("new", "revised")) > 0
    assert not second.keys() & {"new", "revised"}


def test_rerun_of_a_day_withdraws_what_no_longer_fires(spark, sf001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    for name in ("notification_log", "facility_reports", "case_notifications", "places", "place_aliases"):
        shutil.copy(f"{sf001}/{name}.parquet", data)
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet")

    def run(kept):
        kept.write.mode("overwrite").parquet(f"{data}/alert_rules.parquet")
        rows = alerts.run_alerts(spark, str(data), "2024-01-05", out).collect()
        logs = sorted((tmp_path / "out" / "notification_log").iterdir())
        log = spark.read.parquet(str(logs[-1])).where("generation_date = '2024-01-05'").collect()
        return {tuple(r[:3]): r.status for r in rows}, {r.notif_id: (r.rule_id, r.dimension_value, r.period_start, r.withdrawn_on) for r in log}

    first, log = run(rules)
    again, same_log = run(rules)
    raised = {k for k, status in first.items() if status in ("new", "revised")}
    assert raised and again == first and same_log == log and len(log) == len(raised)
    gone, marked = run(rules.where("false"))
    assert gone == dict.fromkeys(raised, "withdrawn")
    assert {i: r[:3] for i, r in marked.items()} == {i: r[:3] for i, r in log.items()} and all(r[3] for r in marked.values())
    last, unchanged = run(rules.where("false"))
    assert not last and unchanged == marked
