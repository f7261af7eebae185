"""Alerts: evaluation periods from the latest data, threshold and comparative rules,
reconciliation with earlier notifications, and the live notification list.

Rules are a small definition table. They are expanded to (rule, field, period) rows and
joined to the facts on the field and month with the period as a post filter, so all rules
are evaluated in one pass over the months that they concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendars import week_start
from ..operators.intervals import join_intervals
from ..operators.ranks import with_ranks
from ..sources.storage import latest_snapshot, output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .facts import FACTS_SQL, fact_table

ALERT_DIMENSIONS = ["state_name", "health_region_name", "municipality_name"]


def _unit_start(d, period):
    return F.when(period == "day", d).when(period == "week", week_start(d)).otherwise(F.trunc(d, "MM"))


def _unit_end(start, period):
    return F.when(period == "day", F.date_add(start, 1)).when(period == "week", F.date_add(start, 7)).otherwise(
        F.add_months(start, 1)
    )


def period_bounds(earliest, latest, period):
    """[start, end) of the day, Monday week or month holding ``earliest``; the end moves to
    the day after ``latest`` when that falls inside the unit."""
    start = _unit_start(earliest, period)
    end = _unit_end(start, period)
    return start, F.when(latest < end, F.date_add(latest, 1)).otherwise(end)


def alert_periods(spark: SparkSession, data_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Per rule, the period holding the earliest of its fields' latest dates, ending after
    the latest if that falls inside; daily rules also recheck the day before."""
    facts = fact_table(spark, data_dir) if facts is None else facts
    latest = facts.groupBy("field").agg(F.max("date").alias("latest"))
    rules = read_table(spark, data_dir, "alert_rules")
    fields = rules.select("rule_id", "period", F.explode(F.array_compact(F.array("field_id", "other_field_id"))).alias("field"))
    # One row per field; adaptive execution broadcasts it when its runtime size is small.
    j = fields.join(latest, "field", "left")
    per = j.groupBy("rule_id", "period").agg(
        F.min("latest").alias("E"), F.max("latest").alias("L"), F.count_if(F.col("latest").isNull()).alias("missing")
    ).filter(F.col("missing") == 0)
    start, end = period_bounds(F.col("E"), F.col("L"), F.col("period"))
    main = per.select("rule_id", "period", start.alias("period_start"), end.alias("period_end"))
    recheck = main.filter(F.col("period") == "day").select(
        "rule_id", "period", F.date_sub("period_start", 1).alias("period_start"), F.col("period_start").alias("period_end")
    )
    return main.unionByName(recheck).select("rule_id", "period_start", "period_end")


def _dimension_value(dim_col: str):
    out = F.lit(None).cast("string")
    for d in ALERT_DIMENSIONS:
        out = F.when(F.col(dim_col) == d, F.col(d)).otherwise(out)
    return out


def compare(left, op: str | F.Column, right):
    """``left <op> right`` for an operator given as text (a literal or a column)."""
    o = op if isinstance(op, F.Column) else F.lit(op)
    return (
        F.when(o == "<", left < right).when(o == ">", left > right).when(o == "=", left == right)
        .when(o == "<=", left <= right).when(o == ">=", left >= right).when(o == "!=", left != right)
    )


def _rule_totals(spark: SparkSession, data_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """(rule_id, dimension_value, period_start, period_end, reported_val, compared_val) for
    every rule, period and non-null dimension value with data."""
    rules = read_table(spark, data_dir, "alert_rules")
    facts = fact_table(spark, data_dir) if facts is None else facts
    periods = alert_periods(spark, data_dir, facts)
    rp = rules.join(periods, "rule_id")
    roles = F.array_compact(F.array(
        F.struct(F.col("field_id").alias("field"), F.lit("reported").alias("role")),
        F.when(F.col("other_field_id").isNotNull(),
               F.struct(F.col("other_field_id").alias("field"), F.lit("compared").alias("role"))),
    ))
    targets = rp.select("rule_id", "dimension", "period_start", "period_end", F.explode(roles).alias("t")).select(
        "rule_id", "dimension", "period_start", "period_end", "t.field", "t.role"
    )
    # Many rules ask for the same field, dimension and period, so each of these is summed once. One
    # row per month of its period lets the scan read only these months' partitions.
    same = ["dimension", "period_start", "period_end", "field"]
    last_day = F.date_sub("period_end", 1)
    asked = targets.select(*same).distinct().filter(F.col("period_start") <= last_day).withColumn(
        "month", F.explode(F.sequence(F.trunc("period_start", "MM"), F.trunc(last_day, "MM"), F.expr("INTERVAL 1 MONTH"))))
    # These are few, as the rules are, but Spark sees that too late: by itself it would shuffle all facts to meet them.
    hit = facts.select("field", "month", "date", "val_sum", *ALERT_DIMENSIONS).join(F.broadcast(asked), ["field", "month"]).filter(
        (F.col("date") >= F.col("period_start")) & (F.col("date") < F.col("period_end"))
    ).withColumn("dimension_value", _dimension_value("dimension")).filter(F.col("dimension_value").isNotNull())
    totals = hit.groupBy(*same, "dimension_value").agg(F.sum("val_sum").alias("total"))
    return totals.join(targets, same).groupBy("rule_id", "dimension_value", "period_start", "period_end").agg(
        F.sum(F.when(F.col("role") == "reported", F.col("total"))).alias("reported_val"),
        F.sum(F.when(F.col("role") == "compared", F.col("total"))).alias("compared_val"),
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "alert_rules").filter(F.col("other_field_id").isNull())
    t = _rule_totals(spark, data_dir).join(rules.select("rule_id", "operator", "threshold"), "rule_id")
    fires = F.coalesce(compare(F.col("reported_val"), F.col("operator"), F.col("threshold")), F.lit(False))
    return t.filter(fires).select("rule_id", "dimension_value", "period_start", "period_end", "reported_val")


def comparative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "alert_rules").filter(F.col("other_field_id").isNotNull())
    t = _rule_totals(spark, data_dir).join(rules.select("rule_id", "operator"), "rule_id")
    fires = F.coalesce(compare(F.col("reported_val"), F.col("operator"), F.col("compared_val")), F.lit(False))
    return t.filter(fires).select(
        "rule_id", "dimension_value", "period_start", "period_end", "reported_val", "compared_val"
    )


KEY = ["rule_id", "dimension_value", "period_start"]


def _latest_history(log: DataFrame) -> DataFrame:
    """Latest notification per key (generation date, then notif_id), as an aggregate."""
    cols = [c for c in log.columns if c not in KEY]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("generation_date", "notif_id"))
    return log.groupBy(*KEY).agg(best.alias("_h")).select(*KEY, *[F.col(f"_h.{c}") for c in cols])


def _default_as_of(log: DataFrame):
    return log.agg(F.max("generation_date")).first()[0]


def reconcile(candidates: DataFrame, log: DataFrame, as_of: str) -> DataFrame:
    """new / revised / unchanged for candidates; withdrawn for history rows generated on
    ``as_of`` whose key no longer fires."""
    hist = _latest_history(log)
    c, h = candidates.alias("c"), hist.alias("h")
    j = c.join(h, KEY, "full_outer")
    same = F.col("c.reported_val").eqNullSafe(F.col("h.reported_val")) & F.col("c.compared_val").eqNullSafe(
        F.col("h.compared_val")
    )
    is_cand = F.col("c.period_end").isNotNull()
    status = (
        F.when(is_cand & F.col("h.notif_id").isNull(), "new")
        .when(is_cand & ~same, "revised")
        .when(is_cand, "unchanged")
        .when(F.col("h.generation_date") == F.to_date(F.lit(as_of)), "withdrawn")
    )
    out = j.select(
        *KEY,
        F.coalesce(F.col("c.period_end"), F.col("h.period_end")).alias("period_end"),
        F.col("c.reported_val").alias("reported_val"), F.col("c.compared_val").alias("compared_val"),
        status.alias("status"),
    )
    return out.filter(F.col("status").isNotNull())


def _candidates(spark: SparkSession, data_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Firing rows of all rules from one evaluation: threshold rules compare with their
    threshold, comparative rules with the other field's total."""
    rules = read_table(spark, data_dir, "alert_rules").select("rule_id", "other_field_id", "operator", "threshold")
    t = _rule_totals(spark, data_dir, facts).join(rules, "rule_id")
    is_threshold = F.col("other_field_id").isNull()
    right = F.when(is_threshold, F.col("threshold")).otherwise(F.col("compared_val"))
    fires = F.coalesce(compare(F.col("reported_val"), F.col("operator"), right), F.lit(False))
    return t.filter(fires).select(
        "rule_id", "dimension_value", "period_start", "period_end", "reported_val",
        F.when(is_threshold, F.lit(None).cast("double")).otherwise(F.col("compared_val")).alias("compared_val"),
    )


def reconcile_notifications(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    log = read_table(spark, data_dir, "notification_log")
    as_of = as_of or str(_default_as_of(log))
    return reconcile(_candidates(spark, data_dir), log, as_of)


def latest_notifications(spark: SparkSession, data_dir: str, date: str | None = None,
                         rule_ids: list[int] | None = None) -> DataFrame:
    """Notifications of ``date`` (default: the newest generation date), optionally for some rules."""
    log = read_table(spark, data_dir, "notification_log")
    if date is None:
        newest = log.agg(F.max("generation_date").alias("generation_date"))
        # A global aggregate is a single row.
        out = log.join(F.broadcast(newest), "generation_date", "left_semi")
    else:
        out = log.filter(F.col("generation_date") == F.to_date(F.lit(date)))
    if rule_ids is not None:
        out = out.filter(F.col("rule_id").isin(list(rule_ids)))
    return out.select(
        "notif_id", "rule_id", "dimension_value", "generation_date", "period_start", "period_end",
        "reported_val", "compared_val",
    )


def recheck_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged notification with its values as today's facts give them for its own period:
    whether its rule would still fire, and whether its reported value has changed.

    The facts are summed per field, place name and day first. Logged periods overlap, so each sum
    may count for many notifications."""
    log = read_table(spark, data_dir, "notification_log")
    rules = read_table(spark, data_dir, "alert_rules").select("rule_id", "field_id", "other_field_id", "dimension", "operator", "threshold")
    logged = log.join(rules, "rule_id", "left")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(column).alias("field")) for side, column in (("current_val", "field_id"), ("current_compared", "other_field_id"))])
    asked = logged.select("notif_id", "dimension", "dimension_value", "period_start", "period_end", F.inline(sides)).where("field is not null")
    daily = fact_table(spark, data_dir).groupBy("field", "date", *ALERT_DIMENSIONS).agg(F.sum("val_sum").alias("val_sum"))
    named = daily.unpivot(["field", "date", "val_sum"], ALERT_DIMENSIONS, "dimension", "dimension_value").where("dimension_value is not null")
    days = named.groupBy("field", "dimension", "dimension_value", "date").agg(F.sum("val_sum").alias("val_sum"))
    sums = join_intervals(days, asked, ["field", "dimension", "dimension_value"]).groupBy("notif_id").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("val_sum"))).alias(side) for side in ("current_val", "current_compared")])
    current, reported = F.col("current_val"), F.col("reported_val")
    right = F.when(F.col("other_field_id").isNotNull(), F.col("current_compared")).otherwise(F.col("threshold"))
    moved = F.coalesce(F.abs(current - reported) > 1e-9 * F.greatest(F.abs(current), F.abs(reported)), F.lit(True))
    known = F.col("field_id").isNotNull()
    return logged.join(sums, "notif_id", "left").select(
        "notif_id", "rule_id", "current_val", "current_compared",
        F.when(known, F.coalesce(compare(current, F.col("operator"), right), F.lit(False))).alias("still_fires"), F.when(known, moved).alias("changed"))


def run_alerts(spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None,
               facts: DataFrame | None = None) -> DataFrame:
    """Evaluate all rules for the generation date ``as_of`` and reconcile with the log of the days
    before it: the newest log that a run of an earlier day left, or else the input log. The rules
    look at ``facts``, if given, or else at the current fact table.

    The updated log has the earlier rows, the new and revised notifications generated on
    ``as_of``, and the withdrawn ones marked. A rerun of a day gives the same statuses and keeps
    the numbers of the notifications that still hold. What an earlier run of the day raised and
    no longer fires is returned as withdrawn and stays in the log with its mark."""
    given = read_table(spark, data_dir, "notification_log")
    as_of = as_of or str(_default_as_of(given))
    day, root = F.to_date(F.lit(as_of)), output_root(spark, data_dir, out_dir)
    before, newest = (latest_snapshot(spark, root, "notification_log", limit) for limit in (as_of, f"{as_of}~"))
    log = spark.read.parquet(before) if before else given.withColumn("withdrawn_on", F.lit(None).cast("date"))
    raised = log.limit(0) if newest == before else spark.read.parquet(newest).join(log, "notif_id", "left_anti")
    run = f"{as_of}_{1 if newest == before else int(newest.rsplit('_', 1)[1]) + 1:04d}"

    candidates = _candidates(spark, data_dir, facts)
    result = reconcile(candidates, log.filter(F.col("withdrawn_on").isNull()).drop("withdrawn_on"), as_of)
    gone = raised.filter(F.col("withdrawn_on").isNull()).join(candidates, KEY, "left_anti").join(result, KEY, "left_anti").select(
        *KEY, "period_end", F.lit(None).cast("double").alias("reported_val"), F.lit(None).cast("double").alias("compared_val"), F.lit("withdrawn").alias("status"))
    result = spark.read.parquet(write_snapshot(result.unionByName(gone), snapshot_path(root, "alert_run", run)))

    withdrawn = result.filter(F.col("status") == "withdrawn").select(*KEY, F.lit(True).alias("_w"))
    fresh = result.filter(F.col("status").isin("new", "revised")).join(raised.select(*KEY, "notif_id"), KEY, "left")
    last_id = log.unionByName(raised).agg(F.coalesce(F.max("notif_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = with_ranks(fresh, [], ["notif_id", *KEY])
    appended = numbered.select(
        F.coalesce("notif_id", F.lit(last_id) + F.col("rank") + 1).cast("long").alias("notif_id"), "rule_id", "dimension_value",
        day.alias("generation_date"), "period_start", "period_end", "reported_val", "compared_val", F.lit(None).cast("date").alias("withdrawn_on"),
    )
    kept = log.unionByName(raised.join(appended, "notif_id", "left_anti"))
    mark = F.col("_w") & (F.col("generation_date") == day) & F.col("withdrawn_on").isNull()
    marked = kept.join(withdrawn, KEY, "left").withColumn("withdrawn_on", F.when(mark, day).otherwise(F.col("withdrawn_on"))).drop("_w")
    write_snapshot(marked.unionByName(appended), snapshot_path(root, "notification_log", run))
    return result


# DuckDB statement of the live notifications of the newest generation date.
LATEST_NOTIFICATIONS_SQL = r"""
SELECT notif_id, rule_id, dimension_value, generation_date, period_start, period_end, reported_val, compared_val
FROM notification_log WHERE generation_date = (SELECT max(generation_date) FROM notification_log)
"""

_PERIODS_SQL = r"""
latest AS (SELECT field, max(date) AS latest FROM facts GROUP BY field),
rf AS (SELECT rule_id, period, field_id AS field FROM alert_rules
       UNION ALL SELECT rule_id, period, other_field_id FROM alert_rules WHERE other_field_id IS NOT NULL),
per AS (SELECT rule_id, period, min(latest) AS E, max(latest) AS L FROM rf LEFT JOIN latest USING (field)
        GROUP BY rule_id, period HAVING count(*) FILTER (WHERE latest IS NULL) = 0),
st AS (SELECT rule_id, period, L, CASE period WHEN 'day' THEN E WHEN 'week' THEN E - CAST((dayofweek(E) + 6) % 7 AS INTEGER)
                                  ELSE CAST(date_trunc('month', E) AS DATE) END AS s FROM per),
en AS (SELECT *, CASE period WHEN 'day' THEN s + 1 WHEN 'week' THEN s + 7 ELSE CAST(s + INTERVAL 1 MONTH AS DATE) END AS unit_end
       FROM st),
periods AS (SELECT rule_id, s AS period_start, CASE WHEN L < unit_end THEN L + 1 ELSE unit_end END AS period_end FROM en
            UNION ALL SELECT rule_id, s - 1, s FROM en WHERE period = 'day'),
totals AS (
    SELECT r.rule_id, CASE r.dimension WHEN 'state_name' THEN f.state_name WHEN 'health_region_name' THEN f.health_region_name
                                       WHEN 'municipality_name' THEN f.municipality_name END AS dimension_value,
           p.period_start, p.period_end,
           sum(CASE WHEN f.field = r.field_id THEN f.val_sum END) AS reported_val,
           sum(CASE WHEN f.field = r.other_field_id THEN f.val_sum END) AS compared_val
    FROM alert_rules r JOIN periods p USING (rule_id)
    JOIN facts f ON (f.field = r.field_id OR f.field = r.other_field_id) AND f.date >= p.period_start AND f.date < p.period_end
    GROUP BY ALL
)"""


def _cmp_sql(left: str, right: str) -> str:
    return (f"CASE operator WHEN '<' THEN {left} < {right} WHEN '>' THEN {left} > {right} WHEN '=' THEN {left} = {right} "
            f"WHEN '<=' THEN {left} <= {right} WHEN '>=' THEN {left} >= {right} WHEN '!=' THEN {left} <> {right} END")


ALERT_PERIODS_SQL = "WITH " + FACTS_SQL + ",\n" + _PERIODS_SQL + "\nSELECT rule_id, period_start, period_end FROM periods"

THRESHOLD_ALERTS_SQL = "WITH " + FACTS_SQL + ",\n" + _PERIODS_SQL + f"""
SELECT t.rule_id, dimension_value, period_start, period_end, reported_val
FROM totals t JOIN alert_rules r USING (rule_id)
WHERE r.other_field_id IS NULL AND dimension_value IS NOT NULL
  AND coalesce({_cmp_sql('reported_val', 'r.threshold')}, false)
"""

COMPARATIVE_ALERTS_SQL = "WITH " + FACTS_SQL + ",\n" + _PERIODS_SQL + f"""
SELECT t.rule_id, dimension_value, period_start, period_end, reported_val, compared_val
FROM totals t JOIN alert_rules r USING (rule_id)
WHERE r.other_field_id IS NOT NULL AND dimension_value IS NOT NULL
  AND coalesce({_cmp_sql('reported_val', 'compared_val')}, false)
"""

RECONCILE_NOTIFICATIONS_SQL = "WITH " + FACTS_SQL + ",\n" + _PERIODS_SQL + f""",
cand AS (
    SELECT t.rule_id, t.dimension_value, t.period_start, t.period_end, t.reported_val,
           CASE WHEN r.other_field_id IS NULL THEN NULL ELSE t.compared_val END AS compared_val
    FROM totals t JOIN alert_rules r USING (rule_id)
    WHERE t.dimension_value IS NOT NULL AND coalesce(CASE WHEN r.other_field_id IS NULL
        THEN {_cmp_sql('t.reported_val', 'r.threshold')} ELSE {_cmp_sql('t.reported_val', 't.compared_val')} END, false)
),
hist AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, dimension_value, period_start
                                                     ORDER BY generation_date DESC, notif_id DESC) AS rk
                        FROM notification_log) WHERE rk = 1),
j AS (
    SELECT coalesce(c.rule_id, h.rule_id) AS rule_id, coalesce(c.dimension_value, h.dimension_value) AS dimension_value,
        coalesce(c.period_start, h.period_start) AS period_start, coalesce(c.period_end, h.period_end) AS period_end,
        c.reported_val, c.compared_val,
        CASE WHEN c.rule_id IS NOT NULL AND h.notif_id IS NULL THEN 'new'
             WHEN c.rule_id IS NOT NULL AND (c.reported_val IS DISTINCT FROM h.reported_val
                                             OR c.compared_val IS DISTINCT FROM h.compared_val) THEN 'revised'
             WHEN c.rule_id IS NOT NULL THEN 'unchanged'
             WHEN h.generation_date = (SELECT max(generation_date) FROM notification_log) THEN 'withdrawn' END AS status
    FROM cand c FULL OUTER JOIN hist h
      ON c.rule_id = h.rule_id AND c.dimension_value = h.dimension_value AND c.period_start = h.period_start
)
SELECT * FROM j WHERE status IS NOT NULL
"""

RUN_ALERTS_SQL = RECONCILE_NOTIFICATIONS_SQL

RECHECK_NOTIFICATIONS_SQL = "WITH " + FACTS_SQL + r""",
named AS (SELECT field, date, val_sum, 'state_name' AS dimension, state_name AS v FROM facts
          UNION ALL SELECT field, date, val_sum, 'health_region_name', health_region_name FROM facts
          UNION ALL SELECT field, date, val_sum, 'municipality_name', municipality_name FROM facts),
l AS (SELECT n.*, r.field_id, r.other_field_id, r.dimension, r.operator, r.threshold FROM notification_log n LEFT JOIN alert_rules r USING (rule_id)),
s AS (SELECT l.notif_id, sum(val_sum) FILTER (WHERE field = l.field_id) AS current_val, sum(val_sum) FILTER (WHERE field = l.other_field_id) AS current_compared
      FROM l JOIN named f ON f.dimension = l.dimension AND f.v = l.dimension_value AND f.date >= l.period_start AND f.date < l.period_end
       AND (f.field = l.field_id OR f.field = l.other_field_id) GROUP BY ALL),
c AS (SELECT l.*, current_val, current_compared, CASE WHEN other_field_id IS NULL THEN threshold ELSE current_compared END AS other_side FROM l LEFT JOIN s USING (notif_id))
SELECT notif_id, rule_id, current_val, current_compared,
       CASE WHEN field_id IS NOT NULL THEN coalesce(""" + _cmp_sql("current_val", "other_side") + r""", false) END AS still_fires,
       CASE WHEN field_id IS NOT NULL THEN coalesce(abs(current_val - reported_val) > 1e-9 * greatest(abs(current_val), abs(reported_val)), true) END AS changed
FROM c
"""
