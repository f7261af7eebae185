"""Raw input tables with their declared schemas.

Raw extract cells are strings and are never type-inferred; reading with a declared
schema also lets the parquet scan prune to the columns a job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CASE_TEXT_COLUMNS = [
    "sg_uf", "co_mun_res", "co_mun_not",
    "dt_notific", "dt_sin_pri", "dt_coleta", "dt_interna", "dt_entuti", "dt_saiduti", "dt_evoluca",
    "cs_sexo", "cs_raca", "nu_idade_n", "tp_idade", "classi_fin", "evolucao", "hospital", "uti", "pcr_sars2",
    "febre", "tosse", "garganta", "dispneia", "desc_resp",
    "asma", "diabetes", "cardiopati", "obesidade", "renal", "puerpera", "obs",
]

SCHEMAS: dict[str, T.StructType] = {
    "case_notifications": _schema(
        ("nu_notific", L), ("extract_file", S), ("loaded_at", TS), *[(c, S) for c in CASE_TEXT_COLUMNS]
    ),
    "death_records": _schema(
        ("death_id", L), ("received_at", TS), ("dtobito", S), ("codmunres", S), ("codmunocor", S),
        ("idade", S), ("sexo", S), ("racacor", S), ("esc", S), ("causabas", S),
        ("linhaa", S), ("linhab", S), ("linhac", S), ("linhad", S), ("ocup", S), ("lococor", S),
    ),
    "facility_reports": _schema(
        ("report_id", L), ("source", S), ("state_raw", S), ("district_raw", S), ("place_code", S),
        ("report_date", S), ("field", S), ("value", S), ("submitted_at", TS),
    ),
    "places": _schema(
        ("place_code", L), ("level", S), ("place_name", S), ("parent_code", L), ("abbrev", S),
        ("region_name", S), ("state_name", S), ("health_region_name", S), ("municipality_name", S),
        ("short_code", S), ("lat", D), ("lon", D), ("population", L), ("closed_on", DT),
    ),
    "place_aliases": _schema(("clean_state", S), ("clean_municipality", S), ("canonical_code", L)),
    "cause_outline": _schema(("line_no", I), ("code", S), ("title", S)),
    "occupation_codes": _schema(("code", S), ("title", S), ("old_code", S)),
    "indicators": _schema(
        ("field_id", S), ("label", S), ("kind", S), ("formula", S), ("children", T.ArrayType(S)), ("status", S)
    ),
    "alert_rules": _schema(
        ("rule_id", L), ("field_id", S), ("other_field_id", S), ("dimension", S), ("period", S),
        ("operator", S), ("threshold", D), ("created_at", TS),
    ),
    "access_grants": _schema(
        ("grant_id", L), ("user_name", S), ("dimension", S), ("include_values", T.ArrayType(S)),
        ("exclude_values", T.ArrayType(S)), ("all_values", B),
    ),
    "notification_log": _schema(
        ("notif_id", L), ("rule_id", L), ("dimension_value", S), ("generation_date", DT),
        ("period_start", DT), ("period_end", DT), ("reported_val", D), ("compared_val", D),
    ),
    "risk_scores": _schema(("entity_id", L), ("place_code", L), ("scored_on", DT), ("score_json", S)),
}

# Place hierarchy levels, coarsest first, and the path column naming each.
LEVELS = ["region", "state", "health_region", "municipality"]
LEVEL_NAME_COLUMNS = ["region_name", "state_name", "health_region_name", "municipality_name"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
