"""How complete the data is: when cases arrived, and which indicators can be computed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.formulas import dependency_order
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, located_case_records
from .facts import FACTS_SQL, fact_table


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of case dates and number of months until arrival: the cases that arrived then, and
    the share of the month's cases that had arrived by then. A case arrives with the first row of
    its notification, so corrections don't delay it."""
    first = read_table(spark, data_dir, "case_notifications").groupBy("nu_notific").agg(F.min("loaded_at").alias("arrived_at"))
    cases = located_case_records(spark, data_dir).select("nu_notific", "date").join(first, "nu_notific")
    months = lambda day: F.year(day) * 12 + F.month(day)
    lags = cases.groupBy(F.trunc("date", "MM").alias("month"), F.greatest(months("arrived_at") - months("date"), F.lit(0)).alias("lag")).agg(F.count("*").alias("arrived"))
    month = Window.partitionBy("month")
    so_far = F.sum("arrived").over(month.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0))
    return lags.select("month", "lag", "arrived", (so_far / F.sum("arrived").over(month)).alias("share"))


def raw_fields(catalog: list[dict]) -> dict[str, tuple[int, list[str]]]:
    """For each indicator of the catalog, how deep its definition goes and the raw fields that it
    finally rests on. Indicators that are defined by each other are an error that names them."""
    parts = {}
    for row in catalog:
        if row["kind"] == "composite":
            parts[row["field_id"]] = [c for c in row["children"] or [] if c is not None]
        elif row["kind"] == "calculated":
            parts[row["field_id"]] = re.findall(r"(?<!\w)[^\W\d_]\w*", row["formula"] or "")
    found: dict[str, tuple[int, list[str]]] = {}
    for name in dependency_order(parts):
        own = [found[p] for p in parts.get(name, [])]
        found[name] = (1 + max(d for d, _ in own) if own else 0, sorted({f for _, fields in own for f in fields} if name in parts else {name}))
    return {row["field_id"]: found.get(row["field_id"], (0, [row["field_id"]])) for row in catalog}


def indicator_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued indicator with its raw fields, those of them without data, and the day
    through which all of them have data."""
    definitions = raw_fields([r.asDict() for r in read_table(spark, data_dir, "indicators").collect()])
    catalog = spark.createDataFrame([(i, depth, fields) for i, (depth, fields) in definitions.items()], "field_id string, depth int, base_fields array<string>")
    latest = fact_table(spark, data_dir).groupBy(F.col("field").alias("base_field")).agg(F.max("date").alias("latest"))
    rows = catalog.select("*", F.explode_outer("base_fields").alias("base_field")).join(latest, "base_field", "left")
    missing = F.col("base_field").isNotNull() & F.col("latest").isNull()
    grouped = rows.groupBy("field_id", "depth", "base_fields").agg(
        F.array_sort(F.collect_set(F.when(missing, F.col("base_field")))).alias("missing_fields"), F.min("latest").alias("first_end"))
    return grouped.select("field_id", "depth", "base_fields", "missing_fields", F.when(F.size("missing_fields") == 0, F.col("first_end")).alias("ready_through"))


# DuckDB statements of these results over the raw tables (registered under their names).
ARRIVAL_COMPLETENESS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
a AS (SELECT nu_notific, min(loaded_at) AS arrived_at FROM case_notifications GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(greatest(datediff('month', date, arrived_at), 0) AS INTEGER) AS lag, count(*) AS arrived
      FROM stored_cases JOIN a USING (nu_notific) GROUP BY ALL)
SELECT month, lag, arrived, sum(arrived) OVER (PARTITION BY month ORDER BY lag) / sum(arrived) OVER (PARTITION BY month) AS share FROM l
"""

INDICATOR_READINESS_SQL = "WITH RECURSIVE " + FACTS_SQL + r""",
latest AS (SELECT field, max(date) AS latest FROM facts GROUP BY 1),
parts AS (SELECT field_id, unnest(children) AS part FROM indicators WHERE kind = 'composite'
          UNION SELECT field_id, unnest(regexp_extract_all(formula, '\b[A-Za-z][A-Za-z0-9_]*')) FROM indicators WHERE kind = 'calculated'),
reach AS (SELECT field_id, field_id AS part, 0 AS depth FROM indicators
          UNION SELECT r.field_id, p.part, r.depth + 1 FROM reach r JOIN parts p ON p.field_id = r.part WHERE p.part IS NOT NULL),
made AS (SELECT field_id FROM indicators WHERE kind IN ('composite', 'calculated')),
bases AS (SELECT DISTINCT field_id, part FROM reach WHERE part NOT IN (SELECT field_id FROM made))
SELECT i.field_id, CAST((SELECT max(depth) FROM reach r WHERE r.field_id = i.field_id) AS INTEGER) AS depth,
       coalesce(list_sort(list(part) FILTER (WHERE part IS NOT NULL)), []) AS base_fields,
       coalesce(list_sort(list(part) FILTER (WHERE part IS NOT NULL AND latest IS NULL)), []) AS missing_fields,
       CASE WHEN count(part) = count(latest) THEN min(latest) END AS ready_through
FROM indicators i LEFT JOIN bases b ON b.field_id = i.field_id LEFT JOIN latest l ON l.field = b.part GROUP BY i.field_id
"""
