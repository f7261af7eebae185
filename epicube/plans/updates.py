"""Stored facts kept up to date by rewriting only the months that late or corrected rows change.

Each update writes the changed months to a folder of its own and then an index that says which
update holds each month. Readers follow the newest complete index, so they never see a month
that is half written, and months that didn't change stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import latest_snapshot, output_root, snapshot_path, stored, write_snapshot
from ..sources.tables import read_table
from .cases import case_records, latest_per_notification, locate_cases
from .facts import FACT_COLUMNS, FACT_SCHEMA, FACTS_SQL, fact_table, facts_of, roll_sources
from .reports import valid_report_rows

FACT_KEY = ["place_code", "date", "source", "field", "sex"]
INDEX, MONTHS = "fact_month_index", "fact_months"
LAST = "~"  # sorts after every update's number


def cases_received_before(spark: SparkSession, data_dir: str, cut: str) -> DataFrame:
    """Located case records as they were before ``cut``. A record loaded before it was the latest
    then, too; only notifications that were corrected since are picked from the loads again."""
    early = F.col("loaded_at") < F.lit(cut).cast("timestamp")
    records = locate_cases(spark, data_dir, case_records(spark, data_dir))
    loads = read_table(spark, data_dir, "case_notifications").where(early)
    later = records.where(~early).select(F.col("nu_notific").alias("_id"))
    same_id = F.col("nu_notific").eqNullSafe(F.col("_id"))
    # Stored, so that Spark knows how few they are before it joins the loads.
    corrected = stored(loads.select("nu_notific").join(later, same_id, "left_semi").distinct(), "corrected-notifications")
    replaced = latest_per_notification(loads.join(corrected.withColumnRenamed("nu_notific", "_id"), same_id, "left_semi"))
    return records.where(early).unionByName(locate_cases(spark, data_dir, replaced))


def facts_received_before(spark: SparkSession, data_dir: str, cut: str) -> DataFrame:
    """The facts as built from what had arrived before ``cut``, built once and stored, since an
    update reads its facts both to find the changed months and to write them."""
    reports = valid_report_rows(spark, data_dir).where(F.col("submitted_at") < F.lit(cut).cast("timestamp"))
    return stored(facts_of(spark, data_dir, roll_sources(reports, cases_received_before(spark, data_dir, cut))), "early-facts")


def stored_index(spark: SparkSession, root: str) -> dict:
    """The update that holds each stored month (one entry per calendar month)."""
    path = latest_snapshot(spark, root, INDEX, LAST)
    return {r["month"]: r["held_by"] for r in spark.read.parquet(path).collect()} if path else {}


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts, every month from the update that last wrote it."""
    out = spark.createDataFrame([], FACT_SCHEMA)
    held = stored_index(spark, root)
    for update in sorted(set(held.values())):
        months = [m for m, u in held.items() if u == update]
        out = out.unionByName(spark.read.schema(FACT_SCHEMA).parquet(snapshot_path(root, MONTHS, update)).where(F.col("month").isin(months)))
    return out.select(*FACT_COLUMNS)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months with facts that are new, gone or different: month, changed_rows, points_before and
    points_after. Sums that differ by rounding only (1e-9 of their size) count as equal."""
    values = ["n", "val_sum", "val_min", "val_max"]
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    sides = both.groupBy("month", *FACT_KEY).agg(*[
        F.max(F.when(F.col("_new") == new, F.col(v))).alias(f"{v}_{name}") for v in values for name, new in (("before", False), ("after", True))])
    different = F.col("n_before").isNull() | F.col("n_after").isNull() | (F.col("n_before") != F.col("n_after"))
    for v in values[1:]:
        a, b = F.col(f"{v}_before"), F.col(f"{v}_after")
        different = different | (F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)))
    return sides.groupBy("month").agg(
        F.count_if(different).alias("changed_rows"), F.coalesce(F.sum("n_before"), F.lit(0)).alias("points_before"),
        F.coalesce(F.sum("n_after"), F.lit(0)).alias("points_after")).where("changed_rows > 0")


def new_months(facts: DataFrame) -> DataFrame:
    """What ``changed_months`` finds when nothing was stored before."""
    return facts.groupBy("month").agg(F.count("*").alias("changed_rows"), F.lit(0).cast("long").alias("points_before"), F.sum("n").alias("points_after"))


def update_facts(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """Bring the facts stored under ``root`` to ``facts`` and return the changed months. Without
    changes nothing is written to the stored facts."""
    held = stored_index(spark, root)
    newest = latest_snapshot(spark, root, INDEX, LAST)
    update = f"{int(newest.rsplit('=', 1)[1]) + 1 if newest else 1:08d}"
    changed = changed_months(stored_facts(spark, root), facts) if held else new_months(facts)
    report = spark.read.parquet(write_snapshot(changed, snapshot_path(root, "fact_month_changes", update)))
    changes = report.select("month", "points_after").collect()
    if changes:
        rewritten = [r["month"] for r in changes if r["points_after"]]
        rows = facts.where(F.col("month").isin(rewritten)) if rewritten else facts.limit(0)
        write_snapshot(rows.hint("rebalance", "month"), snapshot_path(root, MONTHS, update), ["month"])
        gone = {r["month"] for r in changes} - set(rewritten)
        index = {m: u for m, u in held.items() if m not in gone} | dict.fromkeys(rewritten, update)
        write_snapshot(spark.createDataFrame(list(index.items()), "month date, held_by string").coalesce(1), snapshot_path(root, INDEX, update))
    return report


def update_changed_months(spark: SparkSession, data_dir: str, cut: str = "2023-06-01", out_dir: str | None = None) -> DataFrame:
    """Store the facts of everything received before ``cut``, let all later rows arrive, and report
    the months that the update rewrote."""
    root = output_root(spark, data_dir, out_dir)
    update_facts(spark, root, facts_received_before(spark, data_dir, cut))
    return update_facts(spark, root, fact_table(spark, data_dir))


def _received_before(cut: str) -> str:
    """The statements behind the facts, over the rows received before ``cut``."""
    text = FACTS_SQL.replace("FROM facility_reports", f"FROM (SELECT * FROM facility_reports WHERE submitted_at < TIMESTAMP '{cut}')")
    return text.replace("FROM case_notifications", f"FROM (SELECT * FROM case_notifications WHERE loaded_at < TIMESTAMP '{cut}')")


# DuckDB statement of the changed months over the raw tables (registered under their names).
UPDATE_CHANGED_MONTHS_SQL = f"""
WITH b AS (WITH {_received_before('2023-06-01')} SELECT * FROM facts),
a AS (WITH {FACTS_SQL} SELECT * FROM facts),
j AS (SELECT coalesce(a.month, b.month) AS month, a.n AS na, b.n AS nb,
             a.n IS NULL OR b.n IS NULL OR a.n <> b.n OR abs(a.val_sum - b.val_sum) > 1e-9 * greatest(abs(a.val_sum), abs(b.val_sum))
             OR a.val_min <> b.val_min OR a.val_max <> b.val_max AS changed
      FROM a FULL JOIN b ON a.place_code = b.place_code AND a.date = b.date AND a.source = b.source AND a.field = b.field
                        AND coalesce(a.sex, '') = coalesce(b.sex, ''))
SELECT month, count(*) FILTER (WHERE changed) AS changed_rows, coalesce(sum(nb), 0) AS points_before, coalesce(sum(na), 0) AS points_after
FROM j GROUP BY month HAVING changed_rows > 0
"""
