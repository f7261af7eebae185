"""Lookups built from the canonical place hierarchy.

The hierarchy is a fixed lookup (one row per region, state, health region and
municipality), so every table here is small and bounded by the number of places; the
large side of a join against them is never shuffled when they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_name, strip_white


def municipalities(places: DataFrame) -> DataFrame:
    return places.filter(F.col("level") == "municipality")


def states(places: DataFrame) -> DataFrame:
    return places.filter(F.col("level") == "state")


def municipality_code_lookup(places: DataFrame) -> DataFrame:
    """(code_text, place_code): a municipality's 6-digit short code and its 7-digit code
    written in digits. A text that names two places keeps the smallest code."""
    m = municipalities(places)
    short = m.select(strip_white(F.col("short_code")).alias("code_text"), "place_code")
    long_ = m.select(F.col("place_code").cast("string").alias("code_text"), "place_code").filter(
        F.length("code_text") == 7
    )
    return (
        short.unionByName(long_)
        .filter(F.col("code_text").isNotNull() & (F.col("code_text") != ""))
        .groupBy("code_text")
        .agg(F.min("place_code").alias("place_code"))
    )


def municipality_dims(places: DataFrame) -> DataFrame:
    """Dimension columns copied onto facts of a municipality."""
    return municipalities(places).select(
        "place_code", "region_name", "state_name", "health_region_name", "municipality_name"
    )


def state_keys(places: DataFrame) -> DataFrame:
    """(state_key, state_code, state_name): each state under its folded name and its folded abbreviation."""
    s = states(places)
    by_name = s.select(fold_name(F.col("place_name")).alias("state_key"), F.col("place_code").alias("state_code"), "state_name")
    by_abbrev = s.filter(F.col("abbrev").isNotNull()).select(
        fold_name(F.col("abbrev")).alias("state_key"), F.col("place_code").alias("state_code"), "state_name"
    )
    return by_name.unionByName(by_abbrev).distinct()


def municipality_name_keys(places: DataFrame, aliases: DataFrame) -> DataFrame:
    """(state_key, district_key, place_code): folded (state, municipality) spellings that name a
    municipality, from the hierarchy (state by name or abbreviation) and from the alias map
    (rows with a canonical code). A spelling pair naming two codes maps to none, so a
    lookup never multiplies rows."""
    m = municipalities(places).select(
        F.col("place_code"), F.col("region_name"), F.col("state_name"), fold_name(F.col("municipality_name")).alias("district_key")
    )
    s = states(places).select("region_name", "state_name", "abbrev", F.col("place_name").alias("state_place_name"))
    ms = m.join(s, ["region_name", "state_name"], "left")
    by_name = ms.select(fold_name(F.col("state_name")).alias("state_key"), "district_key", "place_code")
    by_abbrev = ms.filter(F.col("abbrev").isNotNull()).select(
        fold_name(F.col("abbrev")).alias("state_key"), "district_key", "place_code"
    )
    by_alias = aliases.filter(F.col("canonical_code").isNotNull()).select(
        fold_name(F.col("clean_state")).alias("state_key"),
        fold_name(F.col("clean_municipality")).alias("district_key"),
        F.col("canonical_code").alias("place_code"),
    )
    return (
        by_name.unionByName(by_abbrev)
        .unionByName(by_alias)
        .groupBy("state_key", "district_key")
        .agg(F.min("place_code").alias("place_code"), F.count_distinct("place_code").alias("_codes"))
        .filter(F.col("_codes") == 1)
        .drop("_codes")
    )
