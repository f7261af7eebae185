"""Corrected location mappings: checked, and used to bring in reports that had found no place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import output_root, snapshot_path, write_snapshot
from ..sources.tables import read_table
from .reports import report_points, report_rows, valid_report_rows

PAIR = ["state_raw", "district_raw"]


class MappingError(ValueError):
    """A mapping names an unknown place, or two places for one pair of names."""


def checked_mapping(mapping: DataFrame, places: DataFrame) -> DataFrame:
    """The distinct rows of ``mapping`` (state_raw, district_raw, place_code) without those that
    leave a pair unmatched. What a MappingError refuses is named in it."""
    rows = mapping.select(*PAIR, "place_code").where("place_code is not null").distinct()
    unknown = rows.join(places.select("place_code"), "place_code", "left_anti").first()
    if unknown:
        raise MappingError(f"unknown place {unknown['place_code']} for {unknown['district_raw']!r} in {unknown['state_raw']!r}")
    double = rows.groupBy(*PAIR).agg(F.sort_array(F.collect_set("place_code")).alias("codes")).where("size(codes) > 1").first()
    if double:
        raise MappingError(f"several places {double['codes']} for {double['district_raw']!r} in {double['state_raw']!r}")
    return rows


def apply_mapping(spark: SparkSession, data_dir: str, mapping: DataFrame, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """Points of the reports that a corrected mapping locates: place_code, date, source, field,
    val and reports. Reports that have a place, or are rejected for another reason, don't change.

    Writes three snapshots: ``matched_points`` (these points), ``report_points`` (all points with
    them; built from the reports each time, so a rerun adds nothing twice) and ``unmatched_pairs``
    (names still without a place, with their reports)."""
    root = output_root(spark, data_dir, out_dir)
    pairs = checked_mapping(mapping, read_table(spark, data_dir, "places")).withColumnsRenamed({c: f"_{c}" for c in [*PAIR, "place_code"]})
    lost = report_rows(spark, data_dir).where("reason = 'no location match'").drop("place_code")
    same = F.col("state_raw").eqNullSafe(F.col("_state_raw")) & F.col("district_raw").eqNullSafe(F.col("_district_raw"))
    found = lost.join(pairs, same, "left").withColumnRenamed("_place_code", "place_code")
    regained = report_points(found.where("place_code is not null"))
    regained = spark.read.parquet(write_snapshot(regained, snapshot_path(root, "matched_points", run_date)))
    both = report_points(valid_report_rows(spark, data_dir)).unionByName(regained)
    points = both.groupBy("place_code", "date", "source", "field").agg(F.sum("val").alias("val"), F.sum("n").alias("n"))
    write_snapshot(points, snapshot_path(root, "report_points", run_date))
    write_snapshot(found.where("place_code is null").groupBy(*PAIR).agg(F.count("*").alias("reports")), snapshot_path(root, "unmatched_pairs", run_date))
    return regained.withColumnRenamed("n", "reports")
