"""Patients in combinations of groups, estimated from small stored summaries.

Each group of patients (in intensive care, with a risk factor, ...) is stored as one theta sketch
per month and municipality. Sketches of a fixed size keep a sample of hashed patient numbers that
can be united, intersected and subtracted, so any period, place and combination of groups is
answered without reading a case record again."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.places import municipality_dims
from ..sources.storage import materialized, read_snapshot
from ..sources.tables import read_table
from .cases import CASE_RECORDS_SQL, CASE_TABLES, code, located_case_records

#: Binary logarithm of the entries of a sketch. Relative error is about 1 / sqrt(entries).
SKETCH_SIZE = 15
#: The group of all patients.
EVERYONE = "everyone"


@dataclass(frozen=True)
class PatientSet:
    """A combination of groups: ``|`` unites, ``&`` intersects and ``-`` subtracts."""

    groups: frozenset[str]
    sketch: Callable[[dict[str, Column]], Column]

    def _with(self, other: PatientSet, combine: Callable[[Column, Column], Column]) -> PatientSet:
        return PatientSet(self.groups | other.groups, lambda merged: combine(self.sketch(merged), other.sketch(merged)))

    def __or__(self, other: PatientSet) -> PatientSet:
        return self._with(other, lambda a, b: F.theta_union(a, b, F.lit(SKETCH_SIZE)))

    def __and__(self, other: PatientSet) -> PatientSet:
        return self._with(other, F.theta_intersection)

    def __sub__(self, other: PatientSet) -> PatientSet:
        return self._with(other, F.theta_difference)


def group(name: str) -> PatientSet:
    return PatientSet(frozenset([name]), lambda merged: merged[name])


def patient_sketches(spark: SparkSession, data_dir: str, groups: dict[str, Column]) -> DataFrame:
    """month, place_code, patient_group and sketch of the case records that meet each group's
    condition, and of everyone. Written once for the same input and groups."""
    def build() -> DataFrame:
        names = [F.lit(EVERYONE), *[F.when(condition, name) for name, condition in groups.items()]]
        tagged = located_case_records(spark, data_dir).select(
            F.trunc("date", "MM").alias("month"), "place_code", "nu_notific", F.explode(F.array_compact(F.array(*names))).alias("patient_group"))
        return tagged.groupBy("month", "place_code", "patient_group").agg(F.theta_sketch_agg("nu_notific", SKETCH_SIZE).alias("sketch"))

    key = hashlib.sha1(repr([SKETCH_SIZE, *((n, str(c)) for n, c in groups.items())]).encode()).hexdigest()[:12]
    return read_snapshot(spark, materialized(spark, data_dir, f"patient_sketches_{key}", CASE_TABLES, build), spark.read.parquet)


def estimate_sets(sketches: DataFrame, sets: dict[str, PatientSet], by: list[str], first_month: str, last_month: str) -> DataFrame:
    """Estimated patients of each set, per value of the columns ``by``, in the given months (both
    included). An unknown group is an error that names it when it has no sketch anywhere."""
    used = sorted({EVERYONE}.union(*(s.groups for s in sets.values())))
    merged = sketches.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))).groupBy(*by).agg(
        *[F.theta_union_agg(F.when(F.col("patient_group") == g, F.col("sketch")), SKETCH_SIZE).alias(f"_{g}") for g in used])
    columns = {g: F.col(f"_{g}") for g in used}
    return merged.select(*by, *[F.theta_sketch_estimate(s.sketch(columns)).cast("long").alias(name) for name, s in sets.items()])


def patient_set_estimates(spark: SparkSession, data_dir: str, first_month: str = "2021-01-01", last_month: str = "2022-06-01") -> DataFrame:
    """Patients per state, those in intensive care or dead, these with a risk factor, and those who
    left intensive care alive."""
    one = lambda column, value: F.coalesce(code(column) == value, F.lit(False))
    sketches = patient_sketches(spark, data_dir, {
        "icu": one("uti", "1"), "died": one("evolucao", "2"), "risk": one("diabetes", "1") | one("cardiopati", "1") | one("obesidade", "1")})
    states = municipality_dims(read_table(spark, data_dir, "places")).select("place_code", "state_name")
    severe = group("icu") | group("died")
    return estimate_sets(
        sketches.join(states, "place_code", "left"),
        {"patients": group(EVERYONE), "severe": severe, "severe_risk": severe & group("risk"), "survived_icu": group("icu") - group("died")},
        ["state_name"], first_month, last_month)


# DuckDB statement of the exact numbers, and of the patients in at least one of the groups that each combines.
EXACT_PATIENT_SETS_SQL = "WITH " + CASE_RECORDS_SQL + r""",
g AS (SELECT p.state_name, coalesce(trim(uti) = '1', false) AS icu, coalesce(trim(evolucao) = '2', false) AS died,
             coalesce(trim(diabetes) = '1', false) OR coalesce(trim(cardiopati) = '1', false) OR coalesce(trim(obesidade) = '1', false) AS risk
      FROM stored_cases LEFT JOIN places p USING (place_code) WHERE date >= DATE '2021-01-01' AND date < DATE '2022-07-01')
SELECT state_name, count(*) AS patients, count(*) FILTER (WHERE icu OR died) AS severe,
       count(*) FILTER (WHERE (icu OR died) AND risk) AS severe_risk, count(*) FILTER (WHERE icu AND NOT died) AS survived_icu,
       count(*) FILTER (WHERE icu OR died OR risk) AS in_a_group
FROM g GROUP BY ALL
"""
