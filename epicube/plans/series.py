"""Time series from the facts: gap-filled weekly series, rolling and running measures,
series statistics, totals beside buckets, top series, rank history and daily stock.

Dense series are built per group from its own date bounds with ``sequence``, never by a
cross product; their size grows with the number of groups times buckets, which is
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendars as cal
from ..operators import timeseries, windows
from ..operators.series_formulas import add_formulas
from ..sources.tables import read_table
from .facts import FACTS_SQL, fact_table
from .reports import REPORT_ROWS_SQL, valid_report_rows


def weekly_series(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    """(state_name, week, total): every observed state (null included) on every Monday from
    the earliest to the latest week of the result, total null where nothing was reported."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == field)
    weekly = facts.groupBy("state_name", cal.week_start(F.col("date")).alias("week")).agg(
        F.sum("val_sum").alias("total")
    )
    return timeseries.fill_gaps(weekly, ["state_name"], "week", 7, "total")


def fill_date_gaps(spark: SparkSession, data_dir: str, field: str = "tests_positive") -> DataFrame:
    return weekly_series(spark, data_dir, field)


def rolling_window_measures(spark: SparkSession, data_dir: str, size: int = 7, field: str = "cases") -> DataFrame:
    """Rolling sum, average, min and max of the last ``size`` weekly buckets per state;
    null unless the window holds ``size`` rows, all non-null."""
    return windows.rolling(weekly_series(spark, data_dir, field), "total", "week", ["state_name"], size)


def running_moving_difference(spark: SparkSession, data_dir: str, size: int = 2, field: str = "cases") -> DataFrame:
    """Running total, trailing moving average (short windows allowed) and change from the
    previous week; null totals count as 0."""
    s = weekly_series(spark, data_dir, field)
    by = ["state_name"]
    return s.select(
        "state_name", "week", "total",
        windows.running_total("total", "week", by).alias("cumulative"),
        windows.moving_average("total", "week", by, size).alias("moving_avg"),
        windows.difference("total", "week", by).alias("difference"),
    )


SERIES_FORMULAS = {
    "smooth": "moving_average(cases, 4)", "pace": "difference(smooth)", "reached": "100 * running_total(cases) / sum(cases)",
    "fatality": "100 * running_total(deaths) / running_total(cases)", "week_share": "100 * cases / sum(cases, week)",
}


def formula_columns(spark: SparkSession, data_dir: str, formulas: dict[str, str] | None = None) -> DataFrame:
    """Weekly cases and deaths per state with columns by the caller's formulas."""
    cases, deaths = (weekly_series(spark, data_dir, f).withColumnRenamed("total", f) for f in ("cases", "deaths"))
    same = cases["state_name"].eqNullSafe(deaths["state_name"]) & (cases["week"] == deaths["week"])
    both = cases.join(deaths, same, "left").select(cases["state_name"], cases["week"], "cases", "deaths")
    return add_formulas(both, SERIES_FORMULAS if formulas is None else formulas, ["state_name"], "week")


def series_statistics(spark: SparkSession, data_dir: str, field: str = "cases") -> DataFrame:
    s = weekly_series(spark, data_dir, field).filter(F.col("total").isNotNull())
    t = F.col("total")
    return s.groupBy("state_name").agg(
        F.avg(t).alias("mean"), F.percentile(t, 0.5).alias("median"),
        F.percentile(t, 0.25).alias("q1"), F.percentile(t, 0.75).alias("q3"),
        F.var_pop(t).alias("variance"), F.stddev_pop(t).alias("std"),
        F.min(t).alias("min"), F.max(t).alias("max"), F.sum(t).alias("total"),
        F.count_if(t != 0).alias("nonzero"),
    )


def series_with_totals(spark: SparkSession, data_dir: str, field: str = "tests_positive") -> DataFrame:
    """Weekly averages per state plus each state's whole-period average, recomputed from the
    rows (not from the buckets) in the same aggregate via grouping sets."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == field).withColumn(
        "week", cal.week_start(F.col("date"))
    )
    g = facts.groupingSets([["state_name", "week"], ["state_name"]], "state_name", "week").agg(
        F.try_divide(F.sum("val_sum"), F.sum("n")).alias("value"), F.grouping("week").alias("is_total")
    )
    buckets = g.filter(F.col("is_total") == 0)
    last = buckets.groupBy("state_name").agg(F.max_by("value", "week").alias("last_value")).alias("lb")
    tot = g.filter(F.col("is_total") == 1).alias("tot")
    totals = tot.join(last, F.col("tot.state_name").eqNullSafe(F.col("lb.state_name")), "left").select(
        F.col("tot.state_name").alias("state_name"), F.lit(None).cast("date").alias("week"),
        F.coalesce(F.col("tot.value"), F.col("lb.last_value")).alias("value"),
    )
    return buckets.select("state_name", "week", "value").unionByName(totals)


def top_series(spark: SparkSession, data_dir: str, n: int = 5, descending: bool = True, field: str = "cases") -> DataFrame:
    """Every weekly point of the ``n`` states ranked first by their whole-period total."""
    s = weekly_series(spark, data_dir, field)
    if n == -1:
        return s
    value = s.groupBy("state_name").agg(F.sum("total").alias("_v"))
    order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_last()
    ranked = value.withColumn("_r", F.row_number().over(Window.orderBy(order, F.col("state_name").asc_nulls_last())))
    keep = ranked.filter(F.col("_r") <= n).select(F.col("state_name").alias("_keep"))
    return s.join(keep, s["state_name"].eqNullSafe(keep["_keep"]), "left_semi")


def rank_over_time(spark: SparkSession, data_dir: str, n: int = 5, year: int = 2021, descending: bool = True,
                   field: str = "cases") -> DataFrame:
    """Bump-chart ranks of the top states of the first month, in every month of ``year``.

    Ties go to the series ranked higher the month before, then the month before that,
    then the name: that is the order of the values from the current month backwards,
    which one sort per month gives without iterating over months."""
    facts = fact_table(spark, data_dir).filter(
        (F.col("field") == field) & F.col("state_name").isNotNull()
        & (F.col("month") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        & (F.col("month") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    )
    monthly = facts.groupBy("state_name", F.month("month").alias("m")).agg(F.sum("val_sum").alias("v"))
    per_state = monthly.groupBy("state_name").agg(F.map_from_entries(F.collect_list(F.struct("m", "v"))).alias("by_m"))
    vals = per_state.select(
        "state_name", F.array(*[F.coalesce(F.try_element_at("by_m", F.lit(i)), F.lit(0.0)) for i in range(1, 13)]).alias("vals")
    )
    first = Window.orderBy((F.col("vals")[0]).desc() if descending else (F.col("vals")[0]).asc(), "state_name")
    top = vals.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= n).drop("_r")
    months = top.select("state_name", "vals", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    months = months.withColumn("key", F.reverse(F.slice("vals", 1, F.col("m"))))
    w = Window.partitionBy("m").orderBy(F.col("key").desc() if descending else F.col("key").asc(), "state_name")
    return months.select(
        "state_name", F.make_date(F.lit(year), F.col("m"), F.lit(1)).alias("month"),
        F.col("vals")[F.col("m") - 1].alias("total"), (F.row_number().over(w) - 1).cast("int").alias("rank"),
    )


def resample_daily_stock(spark: SparkSession, data_dir: str, source: str = "bed_census",
                         last_date: str = "2023-12-31") -> DataFrame:
    """Stock values carried forward daily from each observation to the next, through
    ``last_date`` or the day before the place closed. Each observation expands only over
    its own days until the next one, so rows grow with the days covered."""
    rows = valid_report_rows(spark, data_dir).filter(F.col("source") == source)
    obs = rows.groupBy("place_code", "field", "date").agg(F.sum("val").alias("val"))
    closed = read_table(spark, data_dir, "places").filter(F.col("level") == "municipality").select(
        "place_code", "closed_on"
    )
    obs = obs.join(closed, "place_code", "left")
    # Through last_date, or the day before the place closed when that is earlier.
    stop = F.least(F.to_date(F.lit(last_date)), F.date_sub("closed_on", 1))
    return timeseries.carry_forward(obs, ["place_code", "field"], stop).select("place_code", "field", "date", "val")


# DuckDB statements of some of these results over the raw tables (registered under their names).
def _weekly_series_sql(field: str) -> str:
    return "WITH " + FACTS_SQL + f""",
weekly AS (SELECT state_name, date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS week, sum(val_sum) AS total
           FROM facts WHERE field = '{field}' GROUP BY ALL),
bounds AS (SELECT min(week) AS lo, max(week) AS hi FROM weekly),
states AS (SELECT DISTINCT state_name FROM weekly),
spine AS (SELECT s.state_name, CAST(unnest(range(b.lo, b.hi + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS week
          FROM states s, bounds b),
series AS (SELECT sp.state_name, sp.week, w.total FROM spine sp
           LEFT JOIN weekly w ON w.state_name IS NOT DISTINCT FROM sp.state_name AND w.week = sp.week)
"""


FILL_DATE_GAPS_SQL = _weekly_series_sql("tests_positive") + "SELECT state_name, week, total FROM series"

ROLLING_WINDOW_MEASURES_SQL = _weekly_series_sql("cases") + r"""
SELECT state_name, week, total,
    CASE WHEN count(*) OVER w = 7 AND count(total) OVER w = 7 THEN sum(total) OVER w END AS rolling_sum,
    CASE WHEN count(*) OVER w = 7 AND count(total) OVER w = 7 THEN avg(total) OVER w END AS rolling_avg,
    CASE WHEN count(*) OVER w = 7 AND count(total) OVER w = 7 THEN min(total) OVER w END AS rolling_min,
    CASE WHEN count(*) OVER w = 7 AND count(total) OVER w = 7 THEN max(total) OVER w END AS rolling_max
FROM series WINDOW w AS (PARTITION BY state_name ORDER BY week ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

RUNNING_MOVING_DIFFERENCE_SQL = _weekly_series_sql("cases") + r"""
SELECT state_name, week, total,
    sum(coalesce(total, 0)) OVER (PARTITION BY state_name ORDER BY week ROWS UNBOUNDED PRECEDING) AS cumulative,
    avg(coalesce(total, 0)) OVER (PARTITION BY state_name ORDER BY week ROWS 1 PRECEDING) AS moving_avg,
    coalesce(total, 0) - coalesce(lag(total) OVER (PARTITION BY state_name ORDER BY week), 0) AS difference
FROM series
"""

SERIES_STATISTICS_SQL = _weekly_series_sql("cases") + r"""
SELECT state_name, avg(total) AS mean, quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.25) AS q1,
    quantile_cont(total, 0.75) AS q3, var_pop(total) AS variance, stddev_pop(total) AS std, min(total) AS min,
    max(total) AS max, sum(total) AS total, count(*) FILTER (WHERE total <> 0) AS nonzero
FROM series WHERE total IS NOT NULL GROUP BY state_name
"""

TOP_SERIES_SQL = _weekly_series_sql("cases").rstrip() + r""",
ranked AS (SELECT state_name, row_number() OVER (ORDER BY sum(total) DESC NULLS LAST, state_name ASC NULLS LAST) AS rk
           FROM series GROUP BY state_name)
SELECT s.state_name, s.week, s.total FROM series s
JOIN ranked r ON r.state_name IS NOT DISTINCT FROM s.state_name WHERE r.rk <= 5
""".replace("FROM series s\n", "FROM series s\n", 1)

RANK_OVER_TIME_SQL = "WITH " + FACTS_SQL + r""",
monthly AS (SELECT state_name, month(date) AS m, sum(val_sum) AS v FROM facts
            WHERE field = 'cases' AND state_name IS NOT NULL AND year(date) = 2021 GROUP BY ALL),
vals AS (SELECT state_name, [{months}] AS vals FROM monthly GROUP BY state_name),
top AS (SELECT * FROM vals ORDER BY vals[1] DESC, state_name LIMIT 5),
months AS (SELECT state_name, vals, unnest(range(1, 13)) AS m FROM top)
SELECT state_name, make_date(2021, CAST(m AS INTEGER), 1) AS month, vals[m] AS total,
    CAST(row_number() OVER (PARTITION BY m ORDER BY list_reverse(vals[1:m]) DESC, state_name) - 1 AS INTEGER) AS rank
FROM months
""".replace("{months}", ", ".join(f"coalesce(max(v) FILTER (WHERE m = {i}), 0.0)" for i in range(1, 13)))

RESAMPLE_DAILY_STOCK_SQL = "WITH " + REPORT_ROWS_SQL + r""",
obs AS (SELECT place_code, field, date, sum(val) AS val FROM valid_reports WHERE source = 'bed_census' GROUP BY ALL),
spans AS (SELECT o.*, least(coalesce(lead(o.date) OVER (PARTITION BY o.place_code, o.field ORDER BY o.date) - 1, DATE '2023-12-31'),
                            DATE '2023-12-31', coalesce(p.closed_on - 1, DATE '2023-12-31')) AS until
          FROM obs o LEFT JOIN places p ON p.place_code = o.place_code AND p.level = 'municipality')
SELECT place_code, field, CAST(unnest(range(date, until + 1, INTERVAL 1 DAY)) AS DATE) AS date, val
FROM spans WHERE until >= date
"""

SERIES_WITH_TOTALS_SQL = "WITH " + FACTS_SQL + r""",
f AS (SELECT *, date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS week FROM facts WHERE field = 'tests_positive'),
b AS (SELECT state_name, week, sum(val_sum) / sum(n) AS value FROM f GROUP BY ALL),
t AS (SELECT state_name, sum(val_sum) / sum(n) AS value FROM f GROUP BY state_name),
lb AS (SELECT state_name, arg_max(value, week) AS lv FROM b GROUP BY state_name)
SELECT state_name, week, value FROM b
UNION ALL
SELECT t.state_name, CAST(NULL AS DATE), coalesce(t.value, lb.lv) FROM t
LEFT JOIN lb ON lb.state_name IS NOT DISTINCT FROM t.state_name
"""

FORMULA_COLUMNS_SQL = _weekly_series_sql("cases").rstrip() + r""",
d AS (SELECT state_name, date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS week, sum(val_sum) AS deaths FROM facts WHERE field = 'deaths' GROUP BY ALL),
b AS (SELECT s.state_name, s.week, s.total AS cases, d.deaths FROM series s LEFT JOIN d ON d.state_name IS NOT DISTINCT FROM s.state_name AND d.week = s.week),
r AS (SELECT *, avg(coalesce(cases, 0)) OVER (w ROWS 3 PRECEDING) AS smooth, sum(coalesce(cases, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS c,
             sum(coalesce(deaths, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS x FROM b WINDOW w AS (PARTITION BY state_name ORDER BY week))
SELECT state_name, week, cases, deaths, smooth, smooth - coalesce(lag(smooth) OVER (PARTITION BY state_name ORDER BY week), 0) AS pace,
       100 * c / nullif(sum(cases) OVER (PARTITION BY state_name), 0) AS reached, 100 * x / nullif(c, 0) AS fatality,
       100 * cases / nullif(sum(cases) OVER (PARTITION BY week), 0) AS week_share
FROM r
"""
