"""Outreach campaigns: wide tally sheets, one column per field, to located, dated points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DMY_SLASH, ISO, parse_first
from ..functions.text import slug, strip_white
from ..operators.places import municipality_code_lookup
from ..operators.reshape import DECIMAL
from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table, table_path

FIELD_PREFIX = "field_"


def tally_cell(column: str) -> Column:
    """(field, val) of one cell: a number counts under the column's field, other text as 1 under
    '<field>_<text>'. Null, blank and 'n/a' cells give null."""
    name = column.removeprefix(FIELD_PREFIX)
    text = strip_white(F.col(f"`{column}`").cast("string"))
    plain = F.replace(text, F.lit(","), F.lit(""))
    number = F.when(plain.rlike(DECIMAL), plain.try_cast("double"))
    said = F.when(number.isNotNull(), F.struct(F.lit(name).alias("field"), number.alias("val"))).otherwise(
        F.struct(slug(F.concat(F.lit(f"{name} "), text)).alias("field"), F.lit(1.0).alias("val")))
    return F.when(text.isNotNull() & (text != "") & (F.lower(text) != "n/a"), said)


def check_sheets(sheets: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct sheets with their date, place_code, cells and the first reason to reject them:
    'bad date', 'no data', 'no location match'. Every column named field_<name> is a field."""
    fields = [c for c in sheets.columns if c.startswith(FIELD_PREFIX)]
    cells = F.array_compact(F.array(*[tally_cell(c) for c in fields]))
    read = sheets.dropDuplicates(["sheet_id"]).select(
        "sheet_id", "campaign", "round_date", "mun_code", parse_first(F.col("round_date"), [ISO, DMY_SLASH]).alias("date"), cells.alias("cells"))
    codes = municipality_code_lookup(places)
    located = read.join(codes, strip_white(F.col("mun_code")) == codes["code_text"], "left").drop("code_text")
    return located.withColumn("reason", F.when(F.col("date").isNull(), "bad date").when(F.size("cells") == 0, "no data").when(
        F.col("place_code").isNull(), "no location match"))


def ingest_outreach_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Points per place, date, campaign and field with the number of sheets behind them, written
    as a dated snapshot. Rejected sheets are kept with their reason and counted per reason."""
    root = output_root(spark, data_dir, out_dir)
    # Read as it is: a new field_ column is a new field.
    sheets = spark.read.parquet(table_path(data_dir, "outreach_sheets"))
    checked = spark.read.parquet(write_snapshot(
        check_sheets(sheets, read_table(spark, data_dir, "places")), snapshot_path(root, "outreach_checked", run_date)))
    rejected = checked.where("reason is not null")
    write_snapshot(rejected, snapshot_path(root, "outreach_quarantine", run_date))
    write_snapshot(rejected.groupBy("reason").agg(F.count("*").alias("rows")), snapshot_path(root, "outreach_rejects", run_date))
    points = checked.where("reason is null").select("sheet_id", "place_code", "date", "campaign", F.inline("cells"))
    totals = points.groupBy("place_code", "date", "campaign", "field").agg(F.sum("val").alias("val"), F.count_distinct("sheet_id").alias("sheets"))
    return spark.read.parquet(write_snapshot(totals, snapshot_path(root, "outreach_points", run_date)))


# DuckDB statement of the points over the raw tables (registered under their names).
INGEST_OUTREACH_SHEETS_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM outreach_sheets),
cells AS (UNPIVOT (SELECT sheet_id, campaign, mun_code, round_date, COLUMNS('field_.*') FROM s) ON COLUMNS('field_.*') INTO NAME col VALUE cell),
read AS (SELECT *, col[7:] AS name, trim(cell) AS t, replace(trim(cell), ',', '') AS plain,
                coalesce(CASE WHEN regexp_full_match(trim(round_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(round_date), '%Y-%m-%d') AS DATE) END,
                         CASE WHEN regexp_full_match(trim(round_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(round_date), '%d/%m/%Y') AS DATE) END) AS date
         FROM cells WHERE trim(cell) <> '' AND lower(trim(cell)) <> 'n/a'),
pts AS (SELECT *, regexp_full_match(plain, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number FROM read)
SELECT p.place_code, date, campaign,
       CASE WHEN is_number THEN name ELSE regexp_replace(regexp_replace(lower(strip_accents(name || ' ' || t)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END AS field,
       sum(CASE WHEN is_number THEN CAST(plain AS DOUBLE) ELSE 1 END) AS val, count(DISTINCT sheet_id) AS sheets
FROM pts JOIN places p ON p.level = 'municipality' AND trim(mun_code) IN (p.short_code, CAST(p.place_code AS VARCHAR))
WHERE date IS NOT NULL GROUP BY ALL
"""
