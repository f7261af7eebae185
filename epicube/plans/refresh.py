"""The daily full rebuild: ingest every source, merge, build the facts, digest the run,
diff against the previous snapshot and evaluate alerts.

Every step writes a run-dated snapshot under the output folder and later steps read
those files, so each step starts from a short lineage and a failed run can be rerun
for the same date, replacing its snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import output_root, snapshot_path, today, write_snapshot
from . import alerts, casework, cases, facts, locations, reports


def _previous_run(spark: SparkSession, root: str, name: str, run_date: str) -> str | None:
    """Path of the latest committed snapshot of ``name`` dated before ``run_date``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    dates = []
    for st in fs.listStatus(base):
        n = st.getPath().getName()
        if n.startswith("run_date=") and n[len("run_date="):] < run_date:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                dates.append(n[len("run_date="):])
    return f"{root}/{name}/run_date={max(dates)}" if dates else None


def coverage_of(fact_rows: DataFrame) -> DataFrame:
    g = fact_rows.rollup("source", "field").agg(
        F.sum("n").alias("points"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "source").otherwise("field")
    return g.select(level.alias("level"), "source", "field", "points", "first_date", "last_date")


FACT_KEY = ["place_code", "date", "source", "field", "sex"]


def refresh_all_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_date: str | None = None, alert_date: str | None = None) -> DataFrame:
    """Run the whole rebuild; returns one row per step with its output and row count."""
    run_date = run_date or today()
    root = output_root(spark, data_dir, out_dir)
    steps: list[tuple[str, str, int]] = []

    def record(step: str, name: str, df: DataFrame) -> None:
        steps.append((step, snapshot_path(root, name, run_date), df.count()))

    record("ingest cases", "case_points", cases.ingest_case_notifications(spark, data_dir, root, run_date))
    record("ingest deaths", "death_points", casework.ingest_death_records(spark, data_dir, root, run_date))
    record("ingest facility reports", "report_points", reports.ingest_facility_reports(spark, data_dir, root, run_date))
    merged = locations.merge_sources(spark, data_dir, allow_overlap=True)
    record("merge sources", "merged_points", spark.read.parquet(
        write_snapshot(merged, snapshot_path(root, "merged_points", run_date))))
    previous = _previous_run(spark, root, "facts", run_date)
    fact_rows = facts.build_fact_snapshot(spark, data_dir, root, run_date)
    record("build facts", "facts", fact_rows)
    digest = spark.read.parquet(write_snapshot(coverage_of(fact_rows).coalesce(1), snapshot_path(root, "digest", run_date)))
    record("digest", "digest", digest)
    if previous:
        before = facts.read_facts(spark, previous)
        cond = None
        for c in FACT_KEY + ["n", "val_sum"]:
            t = fact_rows[c].eqNullSafe(before[c])
            cond = t if cond is None else cond & t
        changed = fact_rows.join(before, cond, "left_anti")
    else:
        changed = fact_rows
    record("diff", "fact_changes", spark.read.parquet(
        write_snapshot(changed, snapshot_path(root, "fact_changes", run_date))))
    record("alerts", "alert_run", alerts.run_alerts(spark, data_dir, alert_date, root, fact_rows))
    return spark.createDataFrame(steps, "step string, output string, rows long")
