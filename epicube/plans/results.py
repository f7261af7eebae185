"""Result tables: custom fields, totals, shares, scores, rules, sorting and paging, top-n,
labels, map points, box plots, histograms, fits, extracts and exports.

Each starts from a small aggregate of the facts (one row per state or municipality);
whole-result windows therefore sort a table bounded by the number of places.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rules as R
from ..operators.measures import safe_ratio
from ..operators.places import municipality_dims
from ..sources.delimited import export_csv, read_delimited
from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .facts import FACTS_SQL, fact_table


def _field_total(spark: SparkSession, data_dir: str, keys: list[str], field: str = "cases") -> DataFrame:
    return fact_table(spark, data_dir).filter(F.col("field") == field).groupBy(*keys).agg(
        F.sum("val_sum").alias("total")
    )


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_total(spark, data_dir, ["state_name"])


def municipal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_total(spark, data_dir, ["place_code"])


# --- Custom fields and totals -------------------------------------------------------------

def _cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir).filter(F.col("field").isin("cases", "deaths"))
    return facts.groupBy("state_name").agg(
        F.sum(F.when(F.col("field") == "cases", F.col("val_sum"))).alias("cases"),
        F.sum(F.when(F.col("field") == "deaths", F.col("val_sum"))).alias("deaths"),
    )


def cfr_column(null_as_zero: bool) -> F.Column:
    """Custom field 100 * deaths / cases with custom-field null rules."""
    c, d = F.col("cases"), F.col("deaths")
    if null_as_zero:
        value = safe_ratio(100 * F.coalesce(d, F.lit(0.0)), F.coalesce(c, F.lit(0.0)))
        return F.when(c.isNotNull() | d.isNotNull(), value)
    return safe_ratio(100 * d, c)


def custom_field_columns(spark: SparkSession, data_dir: str, null_as_zero: bool = False) -> DataFrame:
    return _cases_deaths(spark, data_dir).withColumn("cfr", cfr_column(null_as_zero))


def append_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shown rows plus a TOTAL row summing them (null as 0), with the custom field
    evaluated on those sums; no TOTAL for one row or none."""
    shown = custom_field_columns(spark, data_dir, null_as_zero=False)
    total = shown.agg(
        F.lit("TOTAL").alias("state_name"),
        F.sum(F.coalesce("cases", F.lit(0.0))).alias("cases"),
        F.sum(F.coalesce("deaths", F.lit(0.0))).alias("deaths"),
        F.count(F.lit(1)).alias("_rows"),
    ).filter(F.col("_rows") > 1).drop("_rows").withColumn("cfr", cfr_column(False))
    return shown.unionByName(total)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's total beside the grand and regional totals and its share of each."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == "cases")
    regions = (read_table(spark, data_dir, "places").filter(F.col("level") == "municipality").select(
        "place_code", "region_name"
    ))
    per = facts.join(regions, "place_code", "left").groupBy("region_name", "state_name").agg(
        F.sum("val_sum").alias("total")
    )
    grand = F.sum("total").over(Window.partitionBy())
    region = F.sum("total").over(Window.partitionBy("region_name"))
    return per.select(
        "region_name", "state_name", "total", grand.alias("grand_total"),
        safe_ratio(F.col("total"), grand).alias("share"), region.alias("region_total"),
        safe_ratio(F.col("total"), region).alias("region_share"),
    )


def scorecard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.share_of_smaller(municipal_totals(spark, data_dir), "total")


# --- Rules -----------------------------------------------------------------------------------

def value_rule_filter(spark: SparkSession, data_dir: str, test: str = "above", values: tuple = (1000,),
                      action: str = "keep", rules: list | None = None) -> DataFrame:
    chain = rules if rules is not None else [(test, tuple(values), action)]
    return R.rule_value(state_totals(spark, data_dir), "total", chain)


def average_rule_filter(spark: SparkSession, data_dir: str, side: str = "above", action: str = "keep") -> DataFrame:
    return R.rule_average(state_totals(spark, data_dir), "total", side, action)


def quantile_rule_filter(spark: SparkSession, data_dir: str, width: float = 0.25, n: int = 1,
                         action: str = "keep") -> DataFrame:
    return R.rule_quantile(municipal_totals(spark, data_dir), "total", width, n, action)


DEFAULT_CLASSES = [
    ("above", (1000,), "high"), ("above", (10000,), "very high"), ("below", (100,), "low"), ("null", (), "missing"),
]


def classify_rows(spark: SparkSession, data_dir: str, rules: list | None = None, default: str = "normal") -> DataFrame:
    return state_totals(spark, data_dir).withColumn(
        "label", R.classify("total", rules if rules is not None else DEFAULT_CLASSES, default)
    )


def natural_key(c: F.Column) -> F.Column:
    """Sort key in which runs of digits compare as numbers ('Vila 9' before 'Vila 10')."""
    runs = F.regexp_extract_all(c, F.lit(r"(\d+|\D+)"), 1)


    def comparable(run: F.Column) -> F.Column:
        # A longer number is greater, so its length goes first.
        number = F.regexp_replace(run, r"^0+(?=\d)", "")
        return F.when(run.rlike(r"^\d+$"), F.concat(F.lpad(F.length(number).cast("string"), 10, "0"), number)).otherwise(run)

    return F.array_join(F.transform(runs, comparable), "")


def sort_page(spark: SparkSession, data_dir: str, offset: int = 20, limit: int = 50) -> DataFrame:
    """Municipal case totals sorted (total desc, name asc naturally, code asc; nulls and
    non-finite values last) with 1-based positions, and one page of them."""
    facts = fact_table(spark, data_dir).filter(F.col("field") == "cases")
    res = facts.groupBy("place_code").agg(
        F.first("state_name").alias("state_name"), F.first("municipality_name").alias("municipality_name"),
        F.sum("val_sum").alias("total"),
    )
    t = F.col("total")
    finite = F.when(~F.isnan(t) & (F.abs(t) != float("inf")), t)
    w = Window.orderBy(finite.desc_nulls_last(), natural_key(F.col("municipality_name")).asc_nulls_last(),
                       F.col("place_code").asc_nulls_last())
    ranked = res.withColumn("position", F.row_number().over(w).cast("long"))
    return ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + limit)).select(
        "position", "place_code", "state_name", "municipality_name", "total"
    )


def top_bottom_with_ties(spark: SparkSession, data_dir: str, n: int = 10, side: str = "top",
                         action: str = "keep") -> DataFrame:
    return R.rule_top_bottom(municipal_totals(spark, data_dir), "total", n, side, action)


def top_with_other(spark: SparkSession, data_dir: str, n: int = 5, label: str = "Other") -> DataFrame:
    """The n largest states by cases; the rest folded into one '<label> (<k>)' row."""
    totals = state_totals(spark, data_dir)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("state_name").asc_nulls_last())
    ranked = totals.withColumn("_r", F.row_number().over(w))
    kept = ranked.filter(F.col("_r") <= n).select("state_name", "total")
    rest = ranked.filter(F.col("_r") > n).agg(
        F.count(F.lit(1)).alias("_k"), F.sum(F.coalesce("total", F.lit(0.0))).alias("total")
    ).filter(F.col("_k") > 0).select(
        F.concat(F.lit(f"{label} ("), F.col("_k").cast("string"), F.lit(")")).alias("state_name"), "total"
    )
    return kept.unionByName(rest)


def unique_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows labelled by municipality name, with the state added only where names collide."""
    res = _field_total(spark, data_dir, ["state_name", "municipality_name"])
    base = F.coalesce(F.col("municipality_name"), F.lit("null"))
    clash = F.count(F.lit(1)).over(Window.partitionBy(base)) >= 2
    label = F.when(clash, F.concat(base, F.lit(" ("), F.coalesce(F.col("state_name"), F.lit("null")), F.lit(")"))).otherwise(base)
    return res.select("state_name", "municipality_name", label.alias("label"), "total")


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case totals per municipality with its parents and coordinates (0 when unknown)."""
    facts = fact_table(spark, data_dir).filter((F.col("field") == "cases") & F.col("municipality_name").isNotNull())
    per = facts.groupBy("place_code").agg(F.sum("val_sum").alias("total"))
    meta = (read_table(spark, data_dir, "places").select(
        "place_code", "state_name", "municipality_name", "lat", "lon"
    ))
    return per.join(meta, "place_code", "left").select(
        "place_code", "state_name", "municipality_name",
        F.coalesce("lat", F.lit(0.0)).alias("lat"), F.coalesce("lon", F.lit(0.0)).alias("lon"), "total",
    )


# --- Distributions ---------------------------------------------------------------------------

def window_ranks(df: DataFrame, by: list[str], order: list[str], rank: str = "rank") -> DataFrame:
    """``operators.ranks.with_ranks`` for groups that fit in a task, such as results per place."""
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1)


def box_summary(values: DataFrame, col: str, keys: list[str], ranks: Callable[..., DataFrame] = window_ranks) -> DataFrame:
    """Quartiles by rounded index floor(n*q + 0.5) of the sorted values, whiskers within 1.5
    IQR, sorted outliers; under four values min, median at floor(n/2), max. ``ranks`` sorts the
    values: ``with_ranks`` spreads a group of any size over many tasks."""
    v = values.filter(F.col(col).isNotNull()).select(*keys, F.col(col).alias("v"))
    sizes = v.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    idx = ranks(v, keys, ["v"], "i").join(sizes, same).select(*keys, "v", "i", "n")

    def at(q: float):
        return F.max(F.when(F.col("i") == F.floor(F.col("n") * q + 0.5), F.col("v")))

    stats = idx.groupBy(*keys).agg(
        F.first("n").alias("n"), F.min("v").alias("_min"), F.max("v").alias("_max"),
        at(0.25).alias("_q1"), at(0.5).alias("_q2"), at(0.75).alias("_q3"),
        F.max(F.when(F.col("i") == F.floor(F.col("n") / 2), F.col("v"))).alias("_mid"),
    )
    small = F.col("n") < 4
    stats = stats.select(
        *keys, "n",
        F.when(small, F.col("_min")).otherwise(F.col("_q1")).alias("q1"),
        F.when(small, F.col("_mid")).otherwise(F.col("_q2")).alias("median"),
        F.when(small, F.col("_max")).otherwise(F.col("_q3")).alias("q3"),
        small.alias("_small"),
    )
    iqr = F.col("q3") - F.col("q1")
    # Keys may be null (a group of its own): join null-safely.
    vv, ss = v.alias("v"), stats.alias("s")
    cond = None
    for k in keys:
        t = F.col(f"v.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = t if cond is None else cond & t
    joined = vv.join(ss, cond).select("v.*", *[F.col(f"s.{c}") for c in stats.columns if c not in keys])
    inside = F.col("_small") | ((F.col("v") >= F.col("q1") - 1.5 * iqr) & (F.col("v") <= F.col("q3") + 1.5 * iqr))
    return joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.array_sort(F.collect_list(F.when(~inside, F.col("v")))).alias("outliers"),
        F.count_if(inside).alias("inliers"),
    )


def _municipal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_table(spark, data_dir).filter(F.col("field") == "cases")
    return facts.groupBy("place_code").agg(F.first("state_name").alias("state_name"), F.sum("val_sum").alias("total"))


def box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _municipal_values(spark, data_dir)
    cols = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    overall = box_summary(vals.withColumn("_all", F.lit(1)), "total", ["_all"]).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("state_name"), *cols
    )
    per_state = box_summary(vals, "total", ["state_name"]).select(F.lit("state").alias("scope"), "state_name", *cols)
    return overall.unionByName(per_state)


def distribution_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the non-outlier municipal totals; width 2*IQR / m^(1/3) rounded to a
    whole number of bins over [lower, upper whisker], with a pad bin at each end."""
    vals = _municipal_values(spark, data_dir).withColumn("_all", F.lit(1))
    box = box_summary(vals, "total", ["_all"]).filter(F.col("q3") != F.col("q1"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("lower_whisker"), F.col("upper_whisker")
    width0 = 2 * iqr / F.pow(F.col("inliers"), 1.0 / 3.0)
    bins = F.floor(F.try_divide(hi - lo, width0) + 0.5).cast("int")
    spec = box.select("_all", lo.alias("lo"), hi.alias("hi"), bins.alias("bins")).withColumn(
        "width", F.try_divide(F.col("hi") - F.col("lo"), F.col("bins"))
    )
    all_bins = spec.select("_all", "lo", "hi", "bins", "width", F.explode(F.sequence(F.lit(0), F.col("bins") + 1)).alias("bin"))
    inl = vals.join(spec, "_all").filter((F.col("total") >= F.col("lo")) & (F.col("total") <= F.col("hi")))
    counted = inl.groupBy(
        F.floor(F.try_divide(F.col("total") - F.col("lo"), F.col("width"))).cast("int") + 1
    ).agg(F.count(F.lit(1)).alias("count")).toDF("bin", "count")
    out = all_bins.join(counted, "bin", "left")
    value = (
        F.when(F.col("bin") == 0, F.col("lo"))
        .when(F.col("bin") == F.col("bins") + 1, F.col("hi"))
        .otherwise(F.col("lo") + F.col("width") * (F.col("bin") - 0.5))
    )
    return out.select(F.col("bin").cast("int"), value.alias("value"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of municipal case totals against population."""
    vals = _municipal_values(spark, data_dir)
    pop = (read_table(spark, data_dir, "places").filter(F.col("population").isNotNull()).select(
        "place_code", F.col("population").cast("double").alias("x")
    ))
    pts = vals.join(pop, "place_code").filter(F.col("total").isNotNull()).select("x", F.col("total").alias("y"))
    g = pts.agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return g.select(
        F.col("n").cast("long"), slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def disaggregated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly cases-by-state-and-sex query at day grain and every place level. Places are
    grouped by a number that stands for their names, and the names join the totals."""
    names = ["state_name", "health_region_name", "municipality_name"]
    facts = fact_table(spark, data_dir).filter(F.col("field") == "cases")
    path = municipality_dims(read_table(spark, data_dir, "places"))
    numbered = path.withColumn("named", F.min("place_code").over(Window.partitionBy(*names)))
    totals = facts.select("place_code", "date", "sex", "val_sum").join(
        numbered.select("place_code", "named").distinct(), "place_code", "left").groupBy("named", "date", "sex").agg(F.sum("val_sum").alias("total"))
    return totals.join(numbered.select("named", *names).distinct(), "named", "left").select("date", *names, "sex", "total")


def headline_trend(spark: SparkSession, data_dir: str, field: str = "cases") -> DataFrame:
    """Overall total, the last month's total and the ordered monthly trend."""
    monthly = fact_table(spark, data_dir).filter(F.col("field") == field).groupBy("month").agg(
        F.sum("val_sum").alias("v")
    )
    items = monthly.agg(F.array_sort(F.collect_list(F.struct("month", "v"))).alias("items"), F.sum("v").alias("overall"))
    last = F.try_element_at("items", F.lit(-1))
    return items.select(
        "overall", last["month"].alias("last_month"), last["v"].alias("last_value"),
        F.transform(F.filter("items", lambda x: x["v"].isNotNull()), lambda x: x["v"]).alias("trend"),
    )


# --- Scores ------------------------------------------------------------------------------

SCORE_MAP = T.MapType(T.StringType(), T.DoubleType())


def explode_score_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's JSON risk score as one row per factor: absolute term, sign, the
    entity's value and the rounded population mean. Invalid JSON gives no rows."""
    scores = read_table(spark, data_dir, "risk_scores")
    parsed = scores.select("entity_id", F.from_json("score_json", SCORE_MAP).alias("m")).filter(F.col("m").isNotNull())
    factors = parsed.select("entity_id", "m", F.explode(F.map_keys("m")).alias("variable")).filter(
        ~F.col("variable").endswith("__VALUE") & ~F.col("variable").endswith("__MEAN")
    )
    v = F.col("m")[F.col("variable")]
    return factors.select(
        "entity_id", "variable", F.abs(v).alias("term"),
        F.when(v > 0, "Positive").when(v < 0, "Negative").otherwise("None").alias("type"),
        F.try_element_at("m", F.concat("variable", F.lit("__VALUE"))).alias("value"),
        F.round(F.try_element_at("m", F.concat("variable", F.lit("__MEAN"))), 3).alias("avg"),
    )


# --- Exports -----------------------------------------------------------------------------

def plain_number(c: F.Column) -> F.Column:
    """A whole number without a decimal point; other numbers in plain decimal form."""
    whole = F.when(c == F.floor(c), c.cast("decimal(38,0)").cast("string"))
    # Text of a double has an exponent below a thousandth and from ten million on.
    small = F.when(F.abs(c) < 0.001, c.cast("decimal(38,30)").cast("string")).when(F.abs(c) >= 1e7, c.cast("decimal(38,12)").cast("string"))
    dec = F.coalesce(F.regexp_replace(F.regexp_replace(small, "0+$", ""), r"\.$", ""), c.cast("string"))
    return F.coalesce(whole, dec)


def export_result_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      run_date: str | None = None) -> DataFrame:
    """Monthly cases by state written as a delimited file set with display headers, and
    read back as text."""
    res = fact_table(spark, data_dir).filter(F.col("field") == "cases").groupBy("state_name", "month").agg(
        F.sum("val_sum").alias("total")
    )
    shown = res.select(
        F.coalesce("state_name", F.lit("")).alias("State"), F.date_format("month", "yyyy-MM").alias("Month"),
        plain_number(F.col("total")).alias("Cases"),
    )
    root = output_root(spark, data_dir, out_dir)
    path = export_csv(shown, snapshot_path(root, "export_csv", run_date))
    back = read_delimited(spark, path, columns=["State", "Month", "Cases"])
    return back.select(F.coalesce("State", F.lit("")).alias("State"), "Month", "Cases")


def measure_report(result: DataFrame, label: str) -> DataFrame:
    """A result as one health-interchange measure report (column ``value``, JSON): a group with one
    stratifier for each row, named by the column ``label``, and in it a stratum for each other
    column with its name and score. A null score has no measureScore. The report is one
    document, so the result should be one to be looked at, not a table of raw rows."""
    scores = F.array(*[
        F.struct(F.struct(F.lit(c).alias("text")).alias("value"), F.when(F.col(c).isNotNull(), F.struct(F.col(c).cast("double").alias("value"))).alias("measureScore"))
        for c in result.columns if c != label])
    name = F.coalesce(F.col(label).cast("string"), F.lit("null"))
    rows = result.select(F.struct(name.alias("_order"), F.array(F.struct(name.alias("text"))).alias("code"), scores.alias("stratum")).alias("row"))
    stratifiers = F.transform(F.array_sort(F.collect_list("row")), lambda r: r.dropFields("_order"))
    report = F.struct(
        F.lit("MeasureReport").alias("resourceType"), F.lit("complete").alias("status"), F.lit("summary").alias("type"),
        F.array(F.struct(stratifiers.alias("stratifier"))).alias("group"))
    return rows.agg(F.to_json(report).alias("value"))


def export_measure_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Cases and deaths per state written as a measure report, and read back."""
    path = snapshot_path(output_root(spark, data_dir, out_dir), "measure_report", run_date)
    return spark.read.text(write_snapshot(measure_report(_cases_deaths(spark, data_dir), "state_name"), path, fmt="text"))


# DuckDB statements of some of these results over the raw tables (registered under their names).
def _over_facts(body: str) -> str:
    return "WITH " + FACTS_SQL + ",\n" + body


CUSTOM_FIELD_COLUMNS_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(CASE WHEN field = 'cases' THEN val_sum END) AS cases,
             sum(CASE WHEN field = 'deaths' THEN val_sum END) AS deaths
      FROM facts WHERE field IN ('cases', 'deaths') GROUP BY state_name)
SELECT state_name, cases, deaths, CASE WHEN cases <> 0 THEN 100 * deaths / cases END AS cfr FROM r
""")

SHARE_OF_TOTAL_SQL = _over_facts(r"""
r AS (SELECT p.region_name, f.state_name, sum(f.val_sum) AS total
      FROM facts f LEFT JOIN places p ON p.place_code = f.place_code WHERE f.field = 'cases' GROUP BY ALL)
SELECT region_name, state_name, total, sum(total) OVER () AS grand_total,
       CASE WHEN sum(total) OVER () <> 0 THEN total / sum(total) OVER () END AS share,
       sum(total) OVER (PARTITION BY region_name) AS region_total,
       CASE WHEN sum(total) OVER (PARTITION BY region_name) <> 0
            THEN total / sum(total) OVER (PARTITION BY region_name) END AS region_share
FROM r
""")

SCORECARD_RANK_SQL = _over_facts(r"""
r AS (SELECT place_code, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY place_code)
SELECT place_code, total,
       CASE WHEN total IS NULL THEN 0.0
            ELSE (rank() OVER (ORDER BY total) - 1) / count(total) OVER () END AS score
FROM r
""")

VALUE_RULE_FILTER_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY state_name)
SELECT state_name, total FROM r WHERE total > 1000
""")

CLASSIFY_ROWS_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY state_name)
SELECT state_name, total,
       CASE WHEN total IS NULL THEN 'missing' WHEN total < 100 THEN 'low' WHEN total > 10000 THEN 'very high'
            WHEN total > 1000 THEN 'high' ELSE 'normal' END AS label
FROM r
""")

TOP_WITH_OTHER_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(val_sum) AS total,
             row_number() OVER (ORDER BY sum(val_sum) DESC NULLS LAST, state_name ASC NULLS LAST) AS rk
      FROM facts WHERE field = 'cases' GROUP BY state_name)
SELECT state_name, total FROM r WHERE rk <= 5
UNION ALL
SELECT 'Other (' || count(*) || ')', sum(coalesce(total, 0)) FROM r WHERE rk > 5 HAVING count(*) > 0
""")

GEO_POINTS_SQL = _over_facts(r"""
r AS (SELECT place_code, sum(val_sum) AS total FROM facts
      WHERE field = 'cases' AND municipality_name IS NOT NULL GROUP BY place_code)
SELECT r.place_code, p.state_name, p.municipality_name, coalesce(p.lat, 0) AS lat, coalesce(p.lon, 0) AS lon, r.total
FROM r LEFT JOIN places p ON p.place_code = r.place_code
""")

DISAGGREGATED_EXTRACT_SQL = _over_facts(r"""
x AS (SELECT date, state_name, health_region_name, municipality_name, sex, sum(val_sum) AS total
      FROM facts WHERE field = 'cases' GROUP BY ALL)
SELECT * FROM x
""")

UNIQUE_LABELS_SQL = _over_facts(r"""
r AS (SELECT state_name, municipality_name, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY ALL)
SELECT state_name, municipality_name,
       CASE WHEN count(*) OVER (PARTITION BY coalesce(municipality_name, 'null')) >= 2
            THEN coalesce(municipality_name, 'null') || ' (' || coalesce(state_name, 'null') || ')'
            ELSE coalesce(municipality_name, 'null') END AS label,
       total
FROM r
""")

EXPLODE_SCORE_FACTORS_SQL = r"""
WITH parsed AS (
    SELECT entity_id, CASE WHEN json_valid(score_json)
                           THEN TRY_CAST(CAST(score_json AS JSON) AS MAP(VARCHAR, DOUBLE)) END AS m
    FROM risk_scores
),
keys AS (SELECT entity_id, m, unnest(map_keys(m)) AS variable FROM parsed WHERE m IS NOT NULL)
SELECT entity_id, variable, abs(m[variable]) AS term,
       CASE WHEN m[variable] > 0 THEN 'Positive' WHEN m[variable] < 0 THEN 'Negative' ELSE 'None' END AS type,
       m[variable || '__VALUE'] AS value, round(m[variable || '__MEAN'], 3) AS avg
FROM keys WHERE NOT ends_with(variable, '__VALUE') AND NOT ends_with(variable, '__MEAN')
"""

APPEND_TOTAL_ROW_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(CASE WHEN field = 'cases' THEN val_sum END) AS cases,
             sum(CASE WHEN field = 'deaths' THEN val_sum END) AS deaths
      FROM facts WHERE field IN ('cases', 'deaths') GROUP BY state_name)
SELECT state_name, cases, deaths, CASE WHEN cases <> 0 THEN 100 * deaths / cases END AS cfr FROM r
UNION ALL
SELECT 'TOTAL', sum(coalesce(cases, 0)), sum(coalesce(deaths, 0)),
       CASE WHEN sum(coalesce(cases, 0)) <> 0 THEN 100 * sum(coalesce(deaths, 0)) / sum(coalesce(cases, 0)) END
FROM r HAVING count(*) > 1
""")

AVERAGE_RULE_FILTER_SQL = _over_facts(r"""
r AS (SELECT state_name, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY state_name)
SELECT state_name, total FROM r WHERE total > (SELECT sum(total) / count(*) FROM r)
""")

TOP_BOTTOM_WITH_TIES_SQL = _over_facts(r"""
r AS (SELECT place_code, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY place_code),
c AS (SELECT coalesce((SELECT total FROM r WHERE total IS NOT NULL ORDER BY total DESC LIMIT 1 OFFSET 9),
                      (SELECT min(total) FROM r)) AS cut)
SELECT place_code, total FROM r, c WHERE total >= cut
""")

QUANTILE_RULE_FILTER_SQL = _over_facts(r"""
r AS (SELECT place_code, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY place_code)
SELECT place_code, total FROM r WHERE total <= (SELECT quantile_cont(total, 0.25) FROM r)
""")

HEADLINE_TREND_SQL = _over_facts(r"""
m AS (SELECT month, sum(val_sum) AS v FROM facts WHERE field = 'cases' GROUP BY month)
SELECT sum(v) AS overall, max(month) AS last_month, arg_max(v, month) AS last_value,
       list(v ORDER BY month) FILTER (WHERE v IS NOT NULL) AS trend
FROM m
""")

LINEAR_FIT_SQL = _over_facts(r"""
pts AS (SELECT CAST(p.population AS DOUBLE) AS x, r.total AS y
        FROM (SELECT place_code, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY place_code) r
        JOIN places p ON p.place_code = r.place_code WHERE p.population IS NOT NULL AND r.total IS NOT NULL)
SELECT count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
         THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM pts
""")

_BOX_SQL = r"""
vals AS (SELECT place_code, any_value(state_name) AS state_name, sum(val_sum) AS total FROM facts
         WHERE field = 'cases' GROUP BY place_code),
v AS (SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS state_name, total FROM vals WHERE total IS NOT NULL
      UNION ALL SELECT 'state', state_name, total FROM vals WHERE total IS NOT NULL),
idx AS (SELECT *, row_number() OVER (PARTITION BY scope, state_name ORDER BY total) - 1 AS i,
               count(*) OVER (PARTITION BY scope, state_name) AS n FROM v),
st AS (SELECT scope, state_name, any_value(n) AS n, min(total) AS mn, max(total) AS mx,
              max(total) FILTER (WHERE i = floor(n * 0.25 + 0.5)) AS a1, max(total) FILTER (WHERE i = floor(n * 0.5 + 0.5)) AS a2,
              max(total) FILTER (WHERE i = floor(n * 0.75 + 0.5)) AS a3, max(total) FILTER (WHERE i = n // 2) AS mid
       FROM idx GROUP BY scope, state_name),
b AS (SELECT scope, state_name, n, CASE WHEN n < 4 THEN mn ELSE a1 END AS q1, CASE WHEN n < 4 THEN mid ELSE a2 END AS median,
             CASE WHEN n < 4 THEN mx ELSE a3 END AS q3 FROM st),
marked AS (SELECT b.*, v.total, (b.n < 4 OR (v.total >= b.q1 - 1.5 * (b.q3 - b.q1) AND v.total <= b.q3 + 1.5 * (b.q3 - b.q1))) AS inside
           FROM b JOIN v ON v.scope = b.scope AND v.state_name IS NOT DISTINCT FROM b.state_name),
box AS (SELECT scope, state_name, q1, median, q3, min(total) FILTER (WHERE inside) AS lower_whisker,
               max(total) FILTER (WHERE inside) AS upper_whisker,
               coalesce(list(total ORDER BY total) FILTER (WHERE NOT inside), []) AS outliers,
               count(*) FILTER (WHERE inside) AS inliers
        FROM marked GROUP BY scope, state_name, q1, median, q3)"""

BOX_PLOT_SQL = _over_facts(_BOX_SQL.lstrip() + r"""
SELECT scope, state_name, q1, median, q3, lower_whisker, upper_whisker, outliers FROM box
""")

DISTRIBUTION_BINS_SQL = _over_facts(_BOX_SQL.lstrip() + r""",
spec AS (SELECT lower_whisker AS lo, upper_whisker AS hi,
                CAST(floor((upper_whisker - lower_whisker) / (2 * (q3 - q1) / pow(inliers, 1.0 / 3)) + 0.5) AS INTEGER) AS bins
         FROM box WHERE scope = 'overall' AND q3 <> q1),
w AS (SELECT *, (hi - lo) / bins AS width FROM spec),
counted AS (SELECT CAST(floor((v.total - w.lo) / w.width) AS INTEGER) + 1 AS bin, count(*) AS c
            FROM vals v, w WHERE v.total >= w.lo AND v.total <= w.hi GROUP BY 1),
all_bins AS (SELECT w.*, CAST(unnest(range(0, w.bins + 2)) AS INTEGER) AS bin FROM w)
SELECT a.bin, CASE WHEN a.bin = 0 THEN a.lo WHEN a.bin = a.bins + 1 THEN a.hi ELSE a.lo + a.width * (a.bin - 0.5) END AS value,
       coalesce(c.c, 0) AS count
FROM all_bins a LEFT JOIN counted c ON c.bin = a.bin
""")

SORT_PAGE_SQL = _over_facts(r"""
r AS (SELECT place_code, any_value(state_name) AS state_name, any_value(municipality_name) AS municipality_name,
             sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY place_code),
o AS (SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST,
          array_to_string(list_transform(regexp_extract_all(municipality_name, '(\d+|\D+)'),
              lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN lpad(x, 20, '0') ELSE x END), '') ASC NULLS LAST,
          place_code) AS position FROM r)
SELECT position, place_code, state_name, municipality_name, total FROM o WHERE position > 20 AND position <= 70
""")

EXPORT_RESULT_CSV_SQL = _over_facts(r"""
r AS (SELECT state_name, month, sum(val_sum) AS total FROM facts WHERE field = 'cases' GROUP BY ALL)
SELECT coalesce(state_name, '') AS "State", strftime(month, '%Y-%m') AS "Month",
       CAST(CAST(total AS BIGINT) AS VARCHAR) AS "Cases" FROM r
""")
