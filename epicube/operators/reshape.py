"""Cleaning and reshaping operators: raw cells to points and indicators.

All are projections (no shuffle) except ``rollup_points``, whose aggregate combines
partial sums per task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, slug, strip_white

# A decimal number: optional sign, digits, optional fraction.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def clean_values(df: DataFrame, col: str, remove: str = ",", exclude_zeros: bool = False) -> DataFrame:
    """Adds ``val`` and ``status`` for typed numbers: matches of the case-insensitive
    pattern ``remove`` are deleted and the text trimmed; 'blank' for empty or '-', 'ok' for
    a decimal number, else 'bad'. With ``exclude_zeros`` a zero gets status 'zero'."""
    text = strip_white(F.regexp_replace(F.col(col), f"(?i){remove}", ""))
    number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    status = (
        F.when(text.isNull() | text.isin("", "-"), F.lit("blank"))
        .when(number.isNull(), F.lit("bad"))
    )
    if exclude_zeros:
        status = status.when(number == 0, F.lit("zero"))
    status = status.otherwise(F.lit("ok"))
    return df.withColumn("status", status).withColumn("val", F.when(F.col("status") == "ok", number))


def unpivot_fields(df: DataFrame, ids: list[str], fields: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Wide rows to (ids..., field, val): one point per listed column (or per ``*field_``
    column when ``fields`` is None); field ids are slugs of prefix and column name, and
    names that slug to nothing are dropped."""
    cols = fields if fields is not None else [c for c in df.columns if c.startswith("*field_")]
    long = df.select(*ids, *[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot(
        ids, cols, "raw_field", "raw_val"
    )
    field = slug(F.concat(F.lit(prefix + " " if prefix else ""), F.col("raw_field")))
    return long.withColumn("field", field).filter(F.col("field") != "").drop("raw_field")


def flatten_categories(df: DataFrame, ids: list[str], cols: list[str]) -> DataFrame:
    """Each trimmed non-blank cell becomes a point: numbers keep ``field = column`` and their
    value; other text becomes field '<column> - <text>' with value 1."""
    long = df.select(*ids, *[blank_to_null(F.col(c)).alias(c) for c in cols]).unpivot(ids, cols, "column", "cell")
    long = long.filter(F.col("cell").isNotNull())
    number = F.when(F.col("cell").rlike(DECIMAL), F.col("cell").try_cast("double"))
    return long.select(
        *ids,
        F.when(number.isNotNull(), F.col("column")).otherwise(F.concat_ws(" - ", "column", "cell")).alias("field"),
        F.coalesce(number, F.lit(1.0)).alias("val"),
    )


def disaggregate_fields(df: DataFrame, rules: list[tuple[str, list[str]]]) -> DataFrame:
    """Adds copies of points named '<field>_<dimension values>' beside the originals. A rule
    is (field, dims); field '*' matches every field. Rows with a missing rule dimension get
    no copy."""
    copies = []
    for field, dims in rules:
        match = F.lit(True) if field == "*" else (F.col("field") == field)
        have = F.lit(True)
        for d in dims:
            have = have & F.col(d).isNotNull()
        name = F.concat_ws("_", F.col("field"), *[F.lower(F.col(d)) for d in dims])
        copies.append(df.filter(match & have).withColumn("field", name))
    out = df
    for c in copies:
        out = out.unionByName(c)
    return out


def disaggregate_columns(
    df: DataFrame, fields: list[str], by: str, values: list[str | None]
) -> DataFrame:
    """One column '<field>_<by>_<value slug>' per field and value of ``by`` (``none`` for
    null), holding the field's value only on rows with that value. ``values`` is the
    domain of ``by``; callers take it from the data under a cap."""
    import re
    import unicodedata

    def value_slug(v: str | None) -> str:
        if v is None:
            return "none"
        t = "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch)).lower()
        return re.sub(r"[^a-z0-9]+", "_", t).strip("_") or "none"

    new = []
    for f in fields:
        for v in values:
            hit = F.col(by).isNull() if v is None else (F.col(by) == v)
            new.append(F.when(hit, F.col(f)).alias(f"{f}_{by}_{value_slug(v)}"))
    return df.select("*", *new)


def collect_multi_value(cols: list[str], yes: str = "1") -> Column:
    """Names of the columns whose trimmed value is ``yes``, distinct and sorted."""
    picks = [F.when(strip_white(F.col(c)) == yes, F.lit(c)) for c in cols]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*picks))))


def rollup_points(df: DataFrame, keys: list[str], tracer: str | None = None) -> DataFrame:
    """Sums values sharing ``keys`` (which include ``field``); with ``tracer``, adds a point of
    value 1 named ``tracer`` per distinct key without the field. A real field of that name
    merges with it."""
    summed = df.groupBy(*keys).agg(F.sum("val").alias("val"))
    if not tracer:
        return summed
    others = [k for k in keys if k != "field"]
    marks = df.select(*others).distinct().withColumn("field", F.lit(tracer)).withColumn("val", F.lit(1.0))
    return summed.unionByName(marks.select(*keys, "val")).groupBy(*keys).agg(F.sum("val").alias("val"))


def flag_indicators(df: DataFrame, ids: list[str], columns: list[str], yes: str = "1") -> DataFrame:
    """(ids..., field, val): one 0/1 row per record and column."""
    flags = [F.when(strip_white(F.col(c)) == yes, 1).otherwise(0).alias(c) for c in columns]
    return df.select(*ids, *flags).unpivot(ids, columns, "field", "val")


def one_hot(df: DataFrame, ids: list[str], column: str, prefix: str) -> DataFrame:
    """(ids..., field, val=1) with field '<prefix><code>' for each non-blank code, once per record."""
    code = blank_to_null(F.col(column))
    return df.select(*ids, code.alias("_code")).filter(F.col("_code").isNotNull()).select(
        *ids, F.concat(F.lit(prefix), F.col("_code")).alias("field"), F.lit(1).alias("val")
    ).distinct()


def duration_days(first: Column, second: Column) -> Column:
    """Days from ``first`` to ``second``; missing dates or a negative difference give 0."""
    return F.coalesce(F.greatest(F.datediff(second, first), F.lit(0)), F.lit(0)).cast("int")


def recode(c: Column, mapping: dict[str, str], blank_default: str | None = None,
           placeholders: tuple[str, ...] = ()) -> Column:
    """Trimmed code to label; unlisted codes stay as they are, a blank takes
    ``blank_default`` and placeholder codes become null."""
    t = strip_white(c)
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    out = F.when(t.isNull() | (t == ""), F.lit(blank_default))
    for p in placeholders:
        out = out.when(t == p, F.lit(None))
    return out.otherwise(F.coalesce(F.try_element_at(m, t), t))


def prepare_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    join: dict[str, list[str]] | None = None, join_str: str = " - ",
                    constants: dict[str, str] | None = None) -> DataFrame:
    """Joins the trimmed non-empty parts of several columns into one (``join``: new column
    to its parts, joined by ``join_str``), sets constant columns, then renames."""
    for name, parts in (join or {}).items():
        df = df.withColumn(name, F.concat_ws(join_str, *[blank_to_null(F.col(p)) for p in parts]))
    for name, value in (constants or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df.withColumnsRenamed(rename or {})


def apply_hooks(df: DataFrame, row_hooks: list | None = None, column_hooks: dict | None = None) -> DataFrame:
    """User transforms before cleaning: ``row_hooks`` are DataFrame -> DataFrame functions
    applied in order, then ``column_hooks`` map a column name to a Column -> Column function
    (built-in expressions, or a pandas UDF where Python is needed)."""
    for hook in row_hooks or []:
        df = df.transform(hook)
    for name, hook in (column_hooks or {}).items():
        df = df.withColumn(name, hook(F.col(name)))
    return df


def union_sources(frames: list[DataFrame], renames: list[dict[str, str]] | None = None,
                  distinct: bool = False) -> DataFrame:
    """Stacks extracts whose columns differ (missing columns become null), the newest
    extract's column order first; frames are given newest first."""
    renames = renames or [{} for _ in frames]
    out = None
    for frame, ren in zip(frames, renames):
        f = frame.withColumnsRenamed(ren)
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out.distinct() if distinct else out
