"""Hierarchies of any depth, from the links of places to their parents alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .ranks import with_ranks


class ParentCycleError(ValueError):
    """Places whose parents lead back to themselves."""


def place_levels(places: DataFrame) -> DataFrame:
    """place_code, level, level_id, top_code, lat and lon of ``places`` (place_code, parent_code,
    lat, lon).

    A place without a known parent is on level 1. Ids count from 1 within each level, in the order
    of the codes from the top down to the place. Latitude and longitude, each by itself, come from
    the place or else from its nearest ancestor that has one.

    Each round joins every place's path to that of the place above it, so paths double in length
    and a few rounds reach any depth. A path that meets a place twice is a ParentCycleError that
    names it."""
    given = places.select("place_code", "parent_code", "lat", "lon")
    known = given.select(F.col("place_code").alias("above"))
    paths = given.join(known, F.col("parent_code") == F.col("above"), "left").select("place_code", "above", F.array("place_code").alias("path"), "lat", "lon")
    while True:
        paths = stored(paths, "place-paths")
        twice = F.filter("path", lambda x: F.size(F.filter("path", lambda y: y == x)) > 1)
        circle = paths.where(F.size(F.array_distinct("path")) < F.size("path")).select(twice[0].alias("code")).first()
        if circle:
            raise ParentCycleError(f"the parents of place {circle['code']} lead back to it")
        if paths.where("above is not null").isEmpty():
            break
        up = paths.select(*[F.col(c).alias(f"up_{c}") for c in paths.columns])
        paths = paths.join(up, F.col("above") == F.col("up_place_code"), "left").select(
            "place_code", F.col("up_above").alias("above"), F.concat(F.coalesce("up_path", F.array().cast("array<long>")), "path").alias("path"),
            F.coalesce("lat", "up_lat").alias("lat"), F.coalesce("lon", "up_lon").alias("lon"))
    ranked = with_ranks(paths.withColumn("level", F.size("path")), ["level"], ["path"])
    return ranked.select("place_code", "level", (F.col("rank") + 1).alias("level_id"), F.col("path")[0].alias("top_code"), "lat", "lon")
