"""The streaming case counts across batches: corrections move counts, re-sent rows count
once, a restart resumes without counting twice. All case rows are made up for the test."""

import datetime as dt
import os
import shutil
import tempfile

from epicube.sources.tables import CASE_TEXT_COLUMNS, SCHEMAS
from epicube.streaming.case_counts import stream_daily_case_counts


def case_row(nu, loaded, extract, onset, mun, died):
    cells = {c: "" for c in CASE_TEXT_COLUMNS}
    cells.update(dt_sin_pri=onset, dt_notific=onset, co_mun_res=mun, evolucao="2" if died else "1", cs_sexo="F")
    return (nu, extract, loaded, *[cells[c] for c in CASE_TEXT_COLUMNS])


def counts(df):
    return {(r["state_name"], r["date"]): (r["cases"], r["deaths"]) for r in df.collect()}


def test_stream_updates_days_and_survives_restart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "places.parquet")).write.parquet(
        os.path.join(folder, "places.parquet"))
    places = spark.read.parquet(os.path.join(folder, "places.parquet"))
    muni = places.filter("level = 'municipality' AND short_code IS NOT NULL").orderBy("place_code").first()
    state, code = muni["state_name"], muni["short_code"]
    t0 = dt.datetime(2022, 1, 10, 8, 0)
    assert counts(stream_daily_case_counts(spark, folder, out_dir=out)) == {}  # nothing has arrived yet

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMAS["case_notifications"]).coalesce(1).write.parquet(
            os.path.join(folder, "_staging", name))
        part = [f for f in os.listdir(os.path.join(folder, "_staging", name)) if f.endswith(".parquet")][0]
        shutil.move(os.path.join(folder, "_staging", name, part), os.path.join(folder, f"case_notifications-{name}.parquet"))

    land("1", [
        case_row(1, t0, "e1", "03/01/2022", code, False),
        case_row(2, t0, "e1", "03/01/2022", code, True),
        case_row(3, t0, "e1", "04/01/2022", code, False),
    ])
    first = counts(stream_daily_case_counts(spark, folder, out_dir=out))
    assert first == {(state, dt.date(2022, 1, 3)): (2, 1), (state, dt.date(2022, 1, 4)): (1, 0)}

    later = t0 + dt.timedelta(days=40)
    land("2", [
        case_row(1, later, "e2", "05/01/2022", code, True),   # corrected: new onset date, died
        case_row(3, t0, "e1", "04/01/2022", code, False),     # exact re-send
        case_row(4, later, "e2", "03/01/2022", code, False),  # arrives late for an emitted day
    ])
    second = counts(stream_daily_case_counts(spark, folder, out_dir=out))
    assert second == {
        (state, dt.date(2022, 1, 3)): (2, 1),
        (state, dt.date(2022, 1, 4)): (1, 0),
        (state, dt.date(2022, 1, 5)): (1, 1),
    }
    assert counts(stream_daily_case_counts(spark, folder, out_dir=out)) == second


def test_small_files_share_a_batch(spark, data_root):
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "places.parquet")).write.parquet(os.path.join(folder, "places.parquet"))
    rows = [case_row(n, dt.datetime(2022, 1, 10), "e1", "03/01/2022", "", False) for n in range(6)]
    spark.createDataFrame(rows, SCHEMAS["case_notifications"]).repartition(6, "nu_notific").write.parquet(os.path.join(folder, "case_notifications.parquet"))
    stream_daily_case_counts(spark, folder, checkpoint=os.path.join(out, "progress"))
    assert [f for f in os.listdir(os.path.join(out, "progress", "commits")) if f.isdigit()] == ["0"]
