"""Location and code matching: raw names and codes to the canonical hierarchy, alias
tables, match reports, code outlines and the published place metadata.

Lookups (places, aliases, outlines, occupation codes) are fixed tables bounded by the
size of a country's hierarchy or a coding system, so they are broadcast (after a size
check) and the large side is never shuffled to meet them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, clean_text, fold_name, strip_white
from ..operators.places import (
    municipalities, state_keys, states,
)
from ..sources.storage import (
    materialized, output_root, read_snapshot, snapshot_path, write_snapshot,
)
from ..sources.tables import LEVEL_NAME_COLUMNS, LEVELS, read_table
from .cases import CASE_RECORDS_SQL, case_points
from .reports import REPORT_ROWS_SQL, name_keys, report_rows, valid_report_rows



# --- Names ------------------------------------------------------------------------------

def clean_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw (state, district) pairs with their cleaned text."""
    raw = read_table(spark, data_dir, "facility_reports").select("state_raw", "district_raw").distinct()
    return raw.select(
        "state_raw", "district_raw",
        clean_text(F.col("state_raw")).alias("clean_state"), clean_text(F.col("district_raw")).alias("clean_district"),
    )


def _unique_state_keys(places: DataFrame) -> DataFrame:
    return state_keys(places).groupBy("state_key").agg(
        F.min("state_code").alias("state_code"), F.count_distinct("state_code").alias("_n")
    ).filter(F.col("_n") == 1).drop("_n")


def _raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw (state, district) pairs of the reports with their folded keys, from the
    materialised checked rows (every distinct raw row is there, rejected or not)."""
    return report_rows(spark, data_dir).select("state_raw", "district_raw", "state_fold", "district_fold").distinct()


def match_place_pairs(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    """Adds place_code and level_reached ('municipality', 'state' or 'none') to distinct
    (state_raw, district_raw) pairs, by folded names and the alias map."""
    places = read_table(spark, data_dir, "places")
    by_name = name_keys(spark, data_dir).withColumnRenamed("place_code", "_muni")
    by_state = _unique_state_keys(places)
    if "state_fold" in pairs.columns:
        p = pairs.withColumnsRenamed({"state_fold": "_s", "district_fold": "_d"})
    else:
        p = pairs.withColumn("_s", fold_name(F.col("state_raw"))).withColumn("_d", fold_name(F.col("district_raw")))
    p = p.join(by_name, (p["_s"] == by_name["state_key"]) & (p["_d"] == by_name["district_key"]), "left").drop(
        "state_key", "district_key"
    )
    p = p.join(by_state, p["_s"] == by_state["state_key"], "left").drop("state_key")
    return p.select(
        "*",
        F.coalesce("_muni", "state_code").alias("place_code"),
        F.when(F.col("_muni").isNotNull(), "municipality").when(F.col("state_code").isNotNull(), "state")
        .otherwise("none").alias("level_reached"),
    ).drop("_s", "_d")


def canonicalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw place pairs replaced by the canonical municipality (or, as a partial
    match, the state) with its metadata; pairs matching nothing are skipped."""
    pairs = _raw_pairs(spark, data_dir)
    matched = match_place_pairs(spark, data_dir, pairs).filter(F.col("place_code").isNotNull())
    meta = (read_table(spark, data_dir, "places").select(
        "place_code", "state_name", "municipality_name", "lat", "lon"
    ))
    return matched.select("state_raw", "district_raw", "place_code").join(meta, "place_code", "left").select(
        "state_raw", "district_raw", "place_code", "state_name", "municipality_name", "lat", "lon"
    )


def location_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far raw place paths matched: rows per deepest input level and level reached."""
    rows = report_rows(spark, data_dir)
    per_pair = rows.groupBy("state_raw", "district_raw", "state_fold", "district_fold").agg(F.count(F.lit(1)).alias("rows"))
    matched = match_place_pairs(spark, data_dir, per_pair)
    d = blank_to_null(clean_text(F.col("district_raw")))
    s = blank_to_null(clean_text(F.col("state_raw")))
    deepest = F.when(d.isNotNull(), "municipality").when(s.isNotNull(), "state").otherwise("none")
    return matched.groupBy(deepest.alias("deepest_input_level"), F.col("level_reached")).agg(
        F.sum("rows").alias("rows")
    ).withColumn("success", F.col("deepest_input_level") == F.col("level_reached")).select(
        "deepest_input_level", "level_reached", "success", "rows"
    )


def suggestion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(block, place_code, municipality_name, folded name): every municipality under its
    state's code, and again under block -1 for names whose state is unmatched. Built from
    the place lookup once per input version."""
    def build() -> DataFrame:
        places = read_table(spark, data_dir, "places")
        m = municipalities(places).select(
            "place_code", "municipality_name", fold_name(F.col("municipality_name")).alias("_m"),
            "region_name", "state_name",
        )
        st = states(places).select("region_name", "state_name", F.col("place_code").alias("state_code"))
        m = m.join(st, ["region_name", "state_name"], "left")
        return m.select("place_code", "municipality_name", "_m", F.col("state_code").alias("block")).unionByName(
            m.select("place_code", "municipality_name", "_m", F.lit(-1).cast("long").alias("block"))
        )

    path = materialized(spark, data_dir, "suggestion_candidates", ["places"], build)
    return read_snapshot(spark, path, spark.read.parquet)


def suggest_location_matches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each unmatched raw district, the ``k`` most similar municipality names among its
    state's municipalities (all municipalities when the state is unmatched too).

    Candidates are blocked by state: a name only meets its own state's municipalities.
    Only names whose state is unmatched meet every municipality, which is bounded by the
    size of the hierarchy, not by the data."""
    matched = match_place_pairs(spark, data_dir, _raw_pairs(spark, data_dir))
    unmatched = matched.filter(
        F.col("district_raw").isNotNull() & (F.col("level_reached") != "municipality")
    ).select(
        "state_raw", "district_raw", fold_name(F.col("district_raw")).alias("_d"),
        F.coalesce(F.col("state_code"), F.lit(-1)).alias("block"),
    )
    # Spellings that fold to the same name share its scores.
    scored = unmatched.select("block", "_d").distinct().join(suggestion_candidates(spark, data_dir), "block").select(
        "block", "_d", "place_code", "municipality_name", "_m",
        (1 - F.levenshtein("_d", "_m") / F.greatest(F.length("_d"), F.length("_m"))).alias("score"),
    )
    w = Window.partitionBy("block", "_d").orderBy(F.col("score").desc(), "_m", "place_code")
    best = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return unmatched.join(best, ["block", "_d"]).select(
        "state_raw", "district_raw", F.col("rank").cast("int"), "place_code", "municipality_name", "score"
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias spellings that point to two or more canonical places."""
    aliases = read_table(spark, data_dir, "place_aliases").distinct()
    g = aliases.groupBy("clean_state", "clean_municipality").agg(
        F.array_sort(F.collect_set("canonical_code")).alias("codes")
    )
    return g.filter(F.size("codes") >= 2)


def location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names and alias spellings, unique on (name, parent, level)."""
    places = read_table(spark, data_dir, "places")
    own = places.select(
        F.col("place_name").alias("name"), "parent_code", "level", "place_code", F.lit(True).alias("own")
    )
    st = states(places)
    skeys = st.select(F.lower(strip_white(F.col("place_name"))).alias("k"), F.col("place_code").alias("state_code")).unionByName(
        st.filter(F.col("abbrev").isNotNull()).select(
            F.lower(strip_white(F.col("abbrev"))).alias("k"), F.col("place_code").alias("state_code")
        )
    ).groupBy("k").agg(F.min("state_code").alias("state_code"))
    al = read_table(spark, data_dir, "place_aliases").filter(F.col("canonical_code").isNotNull())
    al = al.withColumn("k", F.lower(strip_white(F.col("clean_state"))))
    al = al.join(skeys, "k", "left")
    alias_rows = al.select(
        strip_white(F.col("clean_municipality")).alias("name"), F.col("state_code").alias("parent_code"),
        F.lit("municipality").alias("level"), F.col("canonical_code").alias("place_code"), F.lit(False).alias("own"),
    )
    cand = own.unionByName(alias_rows)
    # Null names and parents group together: group on null-safe stand-ins.
    return cand.groupBy("name", "parent_code", "level").agg(
        F.min("place_code").alias("place_code"), (~F.bool_or("own")).alias("is_alias")
    )


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field labels mapped to catalog ids through the indicator labels."""
    ind = read_table(spark, data_dir, "indicators")
    mapping = ind.groupBy(F.col("label").alias("_label")).agg(
        F.min("field_id").alias("canonical_field"), F.count_distinct("field_id").alias("_n")
    ).filter(F.col("_n") == 1).drop("_n")
    raw = read_table(spark, data_dir, "facility_reports").select("field").distinct()
    raw = raw.withColumn("_label", strip_white(F.col("field")))
    return raw.join(mapping, "_label", "left").select("field", "canonical_field")


def municipality_code_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw municipality codes matched by short code, long code, then state prefix."""
    cases = read_table(spark, data_dir, "case_notifications").select(strip_white(F.col("co_mun_res")).alias("raw_code"))
    deaths = read_table(spark, data_dir, "death_records").select(strip_white(F.col("codmunres")).alias("raw_code"))
    codes = cases.unionByName(deaths).distinct()
    places = read_table(spark, data_dir, "places")
    m = municipalities(places)
    short = (m.select(strip_white(F.col("short_code")).alias("raw_code"), F.col("place_code").alias("_short"))
                              .groupBy("raw_code").agg(F.min("_short").alias("_short")))
    long_ = m.select(F.col("place_code").cast("string").alias("raw_code"), F.col("place_code").alias("_long"))
    st = states(places).select(F.col("place_code").cast("string").alias("_prefix"), F.col("place_code").alias("_state"))
    out = codes.join(short, "raw_code", "left").join(long_, "raw_code", "left")
    out = out.join(st, F.substring(out["raw_code"], 1, 2) == st["_prefix"], "left")
    return out.select(
        "raw_code",
        F.coalesce("_short", "_long", "_state").alias("place_code"),
        F.when(F.col("_short").isNotNull(), "short").when(F.col("_long").isNotNull(), "long")
        .when(F.col("_state").isNotNull(), "state").otherwise("unknown").alias("method"),
    )


# --- Code outlines ----------------------------------------------------------------------

def _outline_codes(outline: DataFrame) -> DataFrame:
    """Outline codes without ranges, keyed by the code with dots removed."""
    return outline.filter(~F.col("code").contains("-")).select(
        F.regexp_replace("code", r"\.", "").alias("key"), "line_no", "code", "title"
    ).groupBy("key").agg(F.min_by(F.struct("code", "title"), "line_no").alias("hit"))


def cause_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificate line 'a' split into cause codes, each looked up in the outline (falling
    back to its three-character category), kept in line order."""
    deaths = read_table(spark, data_dir, "death_records").dropDuplicates(["death_id"]).filter(F.col("linhaa").isNotNull())
    pieces = deaths.select("death_id", F.posexplode_outer(F.split("linhaa", r"\*")).alias("pos", "piece"))
    pieces = pieces.withColumn("piece", F.upper(F.regexp_replace(strip_white(F.col("piece")), r"\.", "")))
    lookup = _outline_codes(read_table(spark, data_dir, "cause_outline"))
    exact = lookup.select(F.col("key").alias("_k1"), F.col("hit").alias("hit1"))
    cat = lookup.select(F.col("key").alias("_k2"), F.col("hit").alias("hit2"))
    p = pieces.join(exact, pieces["piece"] == exact["_k1"], "left")
    p = p.join(cat, F.substring(p["piece"], 1, 3) == cat["_k2"], "left")
    hit = F.coalesce("hit1", "hit2")
    item = F.when((F.col("piece") != "") & hit.isNotNull(), F.struct(F.col("pos"), hit.alias("h")))
    g = p.groupBy("death_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return g.select(
        "death_id",
        F.transform("items", lambda x: x["h"]["code"]).alias("codes"),
        F.transform("items", lambda x: x["h"]["title"]).alias("titles"),
    )


RANGE_SHAPE = r"^[A-Z][0-9]{2}-[A-Z][0-9]{2}$"


def cause_range_categories(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Each outline code with the (up to ``depth``) ranges holding its category, in outline order."""
    outline = read_table(spark, data_dir, "cause_outline")
    ranges = outline.filter(F.col("code").rlike(RANGE_SHAPE)).select(
        F.col("line_no").alias("r_line"), F.col("code").alias("r_code"),
        F.substring("code", 1, 3).alias("r_start"), F.substring("code", 5, 3).alias("r_end"),
    )
    codes = outline.filter(~F.col("code").contains("-")).select("line_no", "code", F.substring("code", 1, 3).alias("cat"))
    # Both sides are the fixed outline; the range condition runs as a broadcast join.
    hits = codes.join(
        ranges, (F.col("cat") >= F.col("r_start")) & (F.col("cat") <= F.col("r_end")), "left"
    )
    g = hits.groupBy("line_no", "code").agg(
        F.array_sort(F.collect_list(F.when(F.col("r_code").isNotNull(), F.struct("r_line", "r_code")))).alias("rs")
    )
    return g.select(
        "line_no", "code",
        *[F.try_element_at("rs", F.lit(i + 1))["r_code"].alias(f"range_{i + 1}") for i in range(depth)],
    )


def outline_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last range heading carried down the ordered outline; titles repeated under
    different headings are prefixed with the heading's title. The outline is a fixed
    lookup, so its whole-table order is one small sorted partition."""
    outline = read_table(spark, data_dir, "cause_outline")
    is_range = F.col("code").contains("-")
    w = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = outline.select(
        "line_no", "code", "title", is_range.alias("is_range"),
        F.last(F.when(is_range, F.struct(F.col("code").alias("pc"), F.col("title").alias("pt"))), ignorenulls=True)
        .over(w).alias("parent"),
    ).filter(~F.col("is_range"))
    carried = carried.select("line_no", "code", "title", F.col("parent.pc").alias("parent_code"),
                             F.col("parent.pt").alias("parent_title"))
    wt = Window.partitionBy("title")
    spread = F.size(F.collect_set(F.coalesce("parent_code", F.lit("\u0000"))).over(wt))
    return carried.select(
        "line_no", "code", "parent_code",
        F.when((spread >= 2) & F.col("parent_title").isNotNull(), F.concat_ws(" - ", "parent_title", "title"))
        .otherwise(F.col("title")).alias("display_title"),
    )


def occupation_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes of certificates (old codes through the crosswalk) with their prefix ancestors."""
    deaths = read_table(spark, data_dir, "death_records")
    ocup = deaths.select(blank_to_null(F.col("ocup")).alias("ocup")).filter(F.col("ocup").isNotNull()).distinct()
    occ = read_table(spark, data_dir, "occupation_codes")
    current = occ.select(F.col("code").alias("ocup"), F.col("code").alias("_cur"))
    old = (occ.filter(F.col("old_code").isNotNull()).groupBy(F.col("old_code").alias("ocup")).agg(
        F.min("code").alias("_old")
    ))
    out = ocup.join(current, "ocup", "left").join(old, "ocup", "left")
    code = F.coalesce("_cur", "_old")
    return out.select(
        "ocup", code.alias("code"),
        *[F.when(code.isNotNull(), F.substring(code, 1, n)).alias(name)
          for name, n in [("family", 4), ("subgroup", 3), ("main_subgroup", 2), ("big_group", 1)]],
    )


# --- Sources ------------------------------------------------------------------------------

class SharedFieldError(ValueError):
    """A field comes from more than one source."""


def merge_points(points: DataFrame, allow_overlap: bool = False) -> DataFrame:
    """Points (place_code, date, field, source, val) merged on place, date and field. A field
    carried by two sources raises ``SharedFieldError`` unless ``allow_overlap``."""
    if not allow_overlap:
        shared = points.groupBy("field").agg(F.count_distinct("source").alias("n")).filter(F.col("n") > 1)
        found = sorted(r["field"] for r in shared.select("field").collect())
        if found:
            raise SharedFieldError(f"fields carried by more than one source: {', '.join(found)}")
    return points.groupBy("place_code", "date", "field").agg(
        F.sum("val").alias("val"), F.count_distinct("source").cast("int").alias("sources")
    )


def merge_sources(spark: SparkSession, data_dir: str, allow_overlap: bool = False) -> DataFrame:
    """Located points of every source merged by ``merge_points``."""
    reports = valid_report_rows(spark, data_dir).select("place_code", "date", "field", "source", "val")
    cases = case_points(spark, data_dir).select(
        "place_code", "date", "field", F.lit("case_notifications").alias("source"), "val"
    )
    points = reports.unionByName(cases)
    return merge_points(points, allow_overlap)


def merge_overlapping_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``merge_sources`` for tables whose sources share fields: their values are added."""
    return merge_sources(spark, data_dir, allow_overlap=True)


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's population on every date the place already has data."""
    present = merge_sources(spark, data_dir, allow_overlap=True).select("place_code", "date").distinct()
    pop = (municipalities(read_table(spark, data_dir, "places")).filter(
        F.col("population").isNotNull()
    ).select("place_code", "population"))
    return present.join(pop, "place_code").select(
        "place_code", "date", F.lit("population").alias("field"), F.col("population").cast("double").alias("val")
    )


# --- Hierarchy tables ------------------------------------------------------------------------

def _deepest_level():
    out = F.lit(None).cast("string")
    for lvl, col in zip(LEVELS, LEVEL_NAME_COLUMNS):
        out = F.when(F.col(col).isNotNull(), F.lit(lvl)).otherwise(out)
    return out


def location_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    places = read_table(spark, data_dir, "places")
    return places.select(
        F.col("place_code").alias("id"), F.col("place_name").alias("name"), _deepest_level().alias("level"),
        F.coalesce("parent_code", "place_code").alias("parent_id"),
        F.coalesce("lat", F.lit(0.0)).alias("lat"), F.coalesce("lon", F.lit(0.0)).alias("lng"),
    )


def location_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-by-level ids (from 1, in path order) of each place and its ancestors, and
    coordinates inherited from the nearest ancestor that has them."""
    places = read_table(spark, data_dir, "places")
    w = Window.partitionBy("level").orderBy(*[F.col(c).asc_nulls_first() for c in LEVEL_NAME_COLUMNS], "place_code")
    ided = places.withColumn("lid", F.row_number().over(w).cast("int"))
    base = ided.select("place_code", "level", "parent_code", "lid", "lat", "lon")
    cur = base.select(
        "place_code", "level", F.col("parent_code").alias("p1"),
        F.struct("level", "lid").alias("a0"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"),
    )
    parent = base
    for i in (1, 2, 3):
        pj = parent.select(
            F.col("place_code").alias(f"_pc{i}"), F.col("parent_code").alias(f"p{i + 1}"),
            F.struct("level", "lid").alias(f"a{i}"), F.col("lat").alias(f"lat{i}"), F.col("lon").alias(f"lon{i}"),
        )
        cur = cur.join(pj, cur[f"p{i}"] == pj[f"_pc{i}"], "left").drop(f"_pc{i}")
    anc = [F.col(f"a{i}") for i in range(4)]

    def id_at(level: str):
        return F.coalesce(*[F.when(a["level"] == level, a["lid"]) for a in anc])

    return cur.select(
        "place_code", "level",
        *[id_at(lvl).alias(f"{lvl}_id") for lvl in LEVELS],
        F.coalesce(*[F.col(f"lat{i}") for i in range(4)]).alias("lat"),
        F.coalesce(*[F.col(f"lon{i}") for i in range(4)]).alias("lon"),
    )


def publish_location_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              run_date: str | None = None) -> DataFrame:
    """Location metadata written beside the facts, and read back."""
    root = output_root(spark, data_dir, out_dir)
    path = write_snapshot(location_metadata(spark, data_dir), snapshot_path(root, "location_metadata", run_date))
    return spark.read.parquet(path)


# DuckDB statements of some of these results over the raw tables (registered under their names).
MAPPING_CONFLICTS_SQL = r"""
SELECT clean_state, clean_municipality, list_sort(list(DISTINCT canonical_code)) AS codes
FROM (SELECT DISTINCT * FROM place_aliases) WHERE canonical_code IS NOT NULL
GROUP BY clean_state, clean_municipality HAVING count(DISTINCT canonical_code) >= 2
"""

LOCATION_TREE_SQL = r"""
SELECT place_code AS id, place_name AS name,
    CASE WHEN municipality_name IS NOT NULL THEN 'municipality' WHEN health_region_name IS NOT NULL THEN 'health_region'
         WHEN state_name IS NOT NULL THEN 'state' WHEN region_name IS NOT NULL THEN 'region' END AS level,
    coalesce(parent_code, place_code) AS parent_id, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lng
FROM places
"""

OCCUPATION_HIERARCHY_SQL = r"""
WITH o AS (SELECT DISTINCT trim(ocup) AS ocup FROM death_records WHERE trim(ocup) <> ''),
c AS (SELECT o.ocup, coalesce(cur.code, (SELECT min(code) FROM occupation_codes x WHERE x.old_code = o.ocup)) AS code
      FROM o LEFT JOIN occupation_codes cur ON cur.code = o.ocup)
SELECT ocup, code, left(code, 4) AS family, left(code, 3) AS subgroup, left(code, 2) AS main_subgroup,
       left(code, 1) AS big_group
FROM c
"""

MUNICIPALITY_CODE_FALLBACK_SQL = r"""
WITH codes AS (SELECT DISTINCT trim(co_mun_res) AS raw_code FROM case_notifications
               UNION SELECT DISTINCT trim(codmunres) FROM death_records),
m AS (SELECT * FROM places WHERE level = 'municipality'),
s AS (SELECT * FROM places WHERE level = 'state')
SELECT raw_code,
    coalesce((SELECT min(place_code) FROM m WHERE trim(m.short_code) = codes.raw_code),
             (SELECT min(place_code) FROM m WHERE CAST(m.place_code AS VARCHAR) = codes.raw_code),
             (SELECT min(place_code) FROM s WHERE CAST(s.place_code AS VARCHAR) = left(codes.raw_code, 2))) AS place_code,
    CASE WHEN EXISTS (SELECT 1 FROM m WHERE trim(m.short_code) = codes.raw_code) THEN 'short'
         WHEN EXISTS (SELECT 1 FROM m WHERE CAST(m.place_code AS VARCHAR) = codes.raw_code) THEN 'long'
         WHEN EXISTS (SELECT 1 FROM s WHERE CAST(s.place_code AS VARCHAR) = left(codes.raw_code, 2)) THEN 'state'
         ELSE 'unknown' END AS method
FROM codes
"""

CLEAN_PLACE_NAMES_SQL = r"""
SELECT state_raw, district_raw,
    regexp_replace(regexp_replace(state_raw, '[\p{Cc}\p{Cf}]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_state,
    regexp_replace(regexp_replace(district_raw, '[\p{Cc}\p{Cf}]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_district
FROM (SELECT DISTINCT state_raw, district_raw FROM facility_reports)
"""

CANONICALIZE_VALUES_SQL = r"""
WITH m AS (SELECT label, min(field_id) AS canonical_field FROM indicators GROUP BY label
           HAVING count(DISTINCT field_id) = 1)
SELECT f.field, m.canonical_field FROM (SELECT DISTINCT field FROM facility_reports) f
LEFT JOIN m ON m.label = trim(f.field)
"""

CAUSE_RANGE_CATEGORIES_SQL = r"""
WITH ranges AS (SELECT line_no AS r_line, code AS r_code, left(code, 3) AS s, substr(code, 5, 3) AS e
                FROM cause_outline WHERE regexp_full_match(code, '[A-Z][0-9]{2}-[A-Z][0-9]{2}')),
codes AS (SELECT line_no, code, left(code, 3) AS cat FROM cause_outline WHERE NOT contains(code, '-')),
hits AS (SELECT c.line_no, c.code, r.r_code, row_number() OVER (PARTITION BY c.line_no ORDER BY r.r_line) AS k
         FROM codes c JOIN ranges r ON c.cat >= r.s AND c.cat <= r.e)
SELECT c.line_no, c.code,
    max(CASE WHEN h.k = 1 THEN h.r_code END) AS range_1, max(CASE WHEN h.k = 2 THEN h.r_code END) AS range_2,
    max(CASE WHEN h.k = 3 THEN h.r_code END) AS range_3, max(CASE WHEN h.k = 4 THEN h.r_code END) AS range_4
FROM codes c LEFT JOIN hits h ON h.line_no = c.line_no GROUP BY c.line_no, c.code
"""

OUTLINE_PARENTS_SQL = r"""
WITH o AS (SELECT *, contains(code, '-') AS is_range FROM cause_outline),
c AS (SELECT line_no, code, title,
             last_value(CASE WHEN is_range THEN code END IGNORE NULLS) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS parent_code,
             last_value(CASE WHEN is_range THEN title END IGNORE NULLS) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS parent_title,
             is_range
      FROM o),
k AS (SELECT * FROM c WHERE NOT is_range),
spread AS (SELECT title, count(DISTINCT coalesce(parent_code, chr(0))) AS n FROM k GROUP BY title)
SELECT line_no, code, parent_code,
    CASE WHEN spread.n >= 2 AND parent_title IS NOT NULL THEN parent_title || ' - ' || k.title ELSE k.title END AS display_title
FROM k JOIN spread USING (title)
"""

ATTACH_POPULATION_SQL = "WITH " + CASE_RECORDS_SQL + ",\n" + REPORT_ROWS_SQL + r""",
present AS (SELECT DISTINCT place_code, date FROM valid_reports UNION SELECT DISTINCT place_code, date FROM case_point_rows)
SELECT pr.place_code, pr.date, 'population' AS field, CAST(p.population AS DOUBLE) AS val
FROM present pr JOIN places p ON p.place_code = pr.place_code AND p.level = 'municipality'
WHERE p.population IS NOT NULL
"""

CANONICALIZE_LOCATIONS_SQL = REPORT_ROWS_SQL.replace("fold_keys AS (", "WITH fold_keys AS (", 1) + r""",
state_keys AS (
    SELECT k, min(place_code) AS state_code FROM (
        SELECT lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(place_name, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS k, place_code FROM places WHERE level = 'state'
        UNION
        SELECT lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(abbrev, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))), place_code FROM places
        WHERE level = 'state' AND abbrev IS NOT NULL)
    GROUP BY k HAVING count(DISTINCT place_code) = 1
),
pairs AS (SELECT DISTINCT state_raw, district_raw, s_key, d_key FROM checked_reports),
matched AS (
    SELECT p.state_raw, p.district_raw, coalesce(f.place_code, s.state_code) AS place_code
    FROM pairs p LEFT JOIN fold_keys f ON f.state_key = p.s_key AND f.district_key = p.d_key
    LEFT JOIN state_keys s ON s.k = p.s_key
)
SELECT m.state_raw, m.district_raw, m.place_code, pl.state_name, pl.municipality_name, pl.lat, pl.lon
FROM matched m JOIN places pl ON pl.place_code = m.place_code
"""

LOCATION_MATCH_REPORT_SQL = CANONICALIZE_LOCATIONS_SQL.split("\nSELECT m.state_raw")[0].replace(
    "pairs AS (SELECT DISTINCT state_raw, district_raw, s_key, d_key FROM checked_reports)",
    "pairs AS (SELECT state_raw, district_raw, s_key, d_key FROM checked_reports)").replace(
    "SELECT p.state_raw, p.district_raw, coalesce(f.place_code, s.state_code) AS place_code",
    "SELECT p.state_raw, p.district_raw, CASE WHEN f.place_code IS NOT NULL THEN 'municipality' "
    "WHEN s.state_code IS NOT NULL THEN 'state' ELSE 'none' END AS level_reached") + r"""
SELECT deepest_input_level, level_reached, deepest_input_level = level_reached AS success, count(*) AS rows FROM (
    SELECT level_reached,
        CASE WHEN coalesce(regexp_replace(regexp_replace(district_raw, '[\p{Cc}\p{Cf}]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') <> ''
             THEN 'municipality'
             WHEN coalesce(regexp_replace(regexp_replace(state_raw, '[\p{Cc}\p{Cf}]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') <> ''
             THEN 'state' ELSE 'none' END AS deepest_input_level
    FROM matched)
GROUP BY ALL
"""

MERGE_OVERLAPPING_SOURCES_SQL = "WITH " + CASE_RECORDS_SQL + ",\n" + REPORT_ROWS_SQL + r""",
pts AS (SELECT place_code, date, field, source, val FROM valid_reports
        UNION ALL SELECT place_code, date, field, 'case_notifications', 1.0 FROM case_point_rows)
SELECT place_code, date, field, sum(val) AS val, CAST(count(DISTINCT source) AS INTEGER) AS sources FROM pts
GROUP BY ALL
"""

LOCATION_ALIASES_SQL = r"""
WITH st AS (SELECT k, min(place_code) AS state_code FROM (
        SELECT lower(trim(place_name)) AS k, place_code FROM places WHERE level = 'state'
        UNION ALL SELECT lower(trim(abbrev)), place_code FROM places WHERE level = 'state' AND abbrev IS NOT NULL)
    GROUP BY k),
cand AS (
    SELECT place_name AS name, parent_code, level, place_code, true AS own FROM places
    UNION ALL
    SELECT trim(a.clean_municipality), st.state_code, 'municipality', a.canonical_code, false
    FROM place_aliases a LEFT JOIN st ON st.k = lower(trim(a.clean_state)) WHERE a.canonical_code IS NOT NULL
)
SELECT name, parent_code, level, min(place_code) AS place_code, NOT bool_or(own) AS is_alias
FROM cand GROUP BY name, parent_code, level
"""

CAUSE_CODE_LOOKUP_SQL = r"""
WITH d AS (SELECT DISTINCT ON (death_id) death_id, linhaa FROM death_records WHERE linhaa IS NOT NULL ORDER BY death_id),
pieces AS (SELECT death_id, p.piece_no, upper(replace(trim(p.piece), '.', '')) AS piece
           FROM d, LATERAL (SELECT generate_subscripts(string_split(linhaa, '*'), 1) AS piece_no,
                                   unnest(string_split(linhaa, '*')) AS piece) p),
lookup AS (SELECT replace(code, '.', '') AS k, arg_min(code, line_no) AS code, arg_min(title, line_no) AS title
           FROM cause_outline WHERE NOT contains(code, '-') GROUP BY 1),
hits AS (SELECT pieces.death_id, pieces.piece_no, coalesce(l1.code, l2.code) AS code, coalesce(l1.title, l2.title) AS title
         FROM pieces LEFT JOIN lookup l1 ON l1.k = pieces.piece LEFT JOIN lookup l2 ON l2.k = left(pieces.piece, 3)
         WHERE pieces.piece <> '')
SELECT d.death_id,
    coalesce(list(h.code ORDER BY h.piece_no) FILTER (WHERE h.code IS NOT NULL), []) AS codes,
    coalesce(list(h.title ORDER BY h.piece_no) FILTER (WHERE h.code IS NOT NULL), []) AS titles
FROM d LEFT JOIN hits h ON h.death_id = d.death_id GROUP BY d.death_id
"""

PUBLISH_LOCATION_METADATA_SQL = r"""
WITH ids AS (SELECT place_code, level, parent_code, lat, lon,
                    CAST(row_number() OVER (PARTITION BY level ORDER BY region_name NULLS FIRST, state_name NULLS FIRST,
                         health_region_name NULLS FIRST, municipality_name NULLS FIRST, place_code) AS INTEGER) AS lid
             FROM places),
chain AS (SELECT a.place_code, a.level, [a, b, c, d] AS anc
          FROM ids a LEFT JOIN ids b ON b.place_code = a.parent_code LEFT JOIN ids c ON c.place_code = b.parent_code
          LEFT JOIN ids d ON d.place_code = c.parent_code)
SELECT place_code, level,
    list_filter(anc, lambda x: x.level = 'region')[1].lid AS region_id,
    list_filter(anc, lambda x: x.level = 'state')[1].lid AS state_id,
    list_filter(anc, lambda x: x.level = 'health_region')[1].lid AS health_region_id,
    list_filter(anc, lambda x: x.level = 'municipality')[1].lid AS municipality_id,
    coalesce(anc[1].lat, anc[2].lat, anc[3].lat, anc[4].lat) AS lat,
    coalesce(anc[1].lon, anc[2].lon, anc[3].lon, anc[4].lon) AS lon
FROM chain
"""

SUGGEST_LOCATION_MATCHES_SQL = CANONICALIZE_LOCATIONS_SQL.split("\nSELECT m.state_raw")[0].replace(
    "SELECT p.state_raw, p.district_raw, coalesce(f.place_code, s.state_code) AS place_code",
    "SELECT p.state_raw, p.district_raw, p.d_key, f.place_code AS muni, s.state_code") + r""",
un AS (SELECT state_raw, district_raw, d_key, coalesce(state_code, -1) AS block FROM matched
       WHERE district_raw IS NOT NULL AND muni IS NULL),
mm AS (SELECT m.place_code, m.municipality_name,
              lower(strip_accents(regexp_replace(regexp_replace(regexp_replace(m.municipality_name, '[\p{Cc}\p{Cf}]', '', 'g'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))) AS m_key, s.place_code AS state_code
       FROM places m LEFT JOIN places s ON s.level = 'state' AND s.state_name = m.state_name AND s.region_name = m.region_name
       WHERE m.level = 'municipality'),
cand AS (SELECT place_code, municipality_name, m_key, state_code AS block FROM mm
         UNION ALL SELECT place_code, municipality_name, m_key, -1 FROM mm),
scored AS (SELECT un.state_raw, un.district_raw, cand.place_code, cand.municipality_name, cand.m_key,
                  1 - levenshtein(un.d_key, cand.m_key) / greatest(length(un.d_key), length(cand.m_key)) AS score
           FROM un JOIN cand ON cand.block = un.block)
SELECT state_raw, district_raw, CAST(rk AS INTEGER) AS rank, place_code, municipality_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY state_raw, district_raw ORDER BY score DESC, m_key, place_code) AS rk FROM scored)
WHERE rk <= 5
"""
