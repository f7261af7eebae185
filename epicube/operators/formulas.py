"""Indicator formulas as Spark Columns.

A formula is arithmetic (``+ - * /``, parentheses, numbers) over indicator ids. It is
turned into a Column over already-aggregated values: an absent part counts as 0, the
result is null when every part is absent, and division by 0 gives null.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored

_TOKEN = re.compile(r"\s*(?:(\d+(?:\.\d+)?)|([A-Za-z_][A-Za-z0-9_]*)|(.))")


def formula_ids(formula: str) -> list[str]:
    """Indicator ids referenced by a formula, in order of first use."""
    out: list[str] = []
    for num, name, _ in _TOKEN.findall(formula):
        if name and name not in out:
            out.append(name)
    return out


def formula_column(formula: str, value_of: Callable[[str], Column]) -> Column:
    """Column for ``formula``; ``value_of(id)`` gives the (absent as 0) value of an id."""
    tokens = [t for t in _TOKEN.findall(formula) if any(t)]
    pos = 0

    def peek():
        return tokens[pos] if pos < len(tokens) else ("", "", "")

    def take():
        nonlocal pos
        tok = peek()
        pos += 1
        return tok

    def atom() -> Column:
        num, name, sym = take()
        if num:
            return F.lit(float(num))
        if name:
            return value_of(name)
        if sym == "(":
            inner = expr()
            if take()[2] != ")":
                raise ValueError(f"unbalanced parentheses in {formula!r}")
            return inner
        if sym == "-":
            return -atom()
        raise ValueError(f"unexpected token {sym!r} in {formula!r}")

    def term() -> Column:
        left = atom()
        while peek()[2] in ("*", "/"):
            op = take()[2]
            right = atom()
            left = left * right if op == "*" else F.try_divide(left, right)
        return left

    def expr() -> Column:
        left = term()
        while peek()[2] in ("+", "-"):
            op = take()[2]
            right = term()
            left = left + right if op == "+" else left - right
        return left

    out = expr()
    if pos != len(tokens):
        raise ValueError(f"unexpected trailing input in {formula!r}")
    return out


def dependency_order(deps: dict[str, list[str]]) -> list[str]:
    """Ids ordered so that each comes after what it depends on; a cycle is an error."""
    order: list[str] = []
    state: dict[str, int] = {}

    def visit(node: str, path: list[str]) -> None:
        s = state.get(node, 0)
        if s == 2:
            return
        if s == 1:
            raise ValueError("cycle among indicator definitions: " + " -> ".join(path + [node]))
        state[node] = 1
        for d in deps.get(node, []):
            visit(d, path + [node])
        state[node] = 2
        order.append(node)

    for n in deps:
        visit(n, [])
    return order


def formula_shape(formula: str) -> tuple[str, list[str]]:
    """The formula with its ids replaced by p0, p1, ..., and the ids in that order. Formulas that
    differ in their ids only have the same shape."""
    ids = formula_ids(formula)
    parts = [num or (f"p{ids.index(name)}" if name else symbol) for num, name, symbol in _TOKEN.findall(formula) if num or name or symbol]
    return " ".join(parts), ids


def evaluate_catalog(facts: DataFrame, keys: list[str], catalog: list[dict]) -> DataFrame:
    """(keys..., field_id, value) for every catalogued indicator with a non-null value.

    ``catalog`` rows hold field_id, kind ('plain', 'composite', 'calculated'), children
    and formula. Plain indicators sum ``val_sum`` of their field; a composite is the sum
    of its children; a calculated one evaluates its formula. An absent part counts as 0,
    a part that is present keeps its value, null included, and an indicator is absent when
    all its parts are. A cycle is an error that names it.

    Only the fields that the catalog rests on are read. The others are evaluated level by level:
    rows of parts are joined to the indicators that use them, so the plan grows with the depth of
    the catalog and the number of formula shapes, not with the number of indicators."""
    spark = facts.sparkSession
    parts: dict[str, list[str]] = {}
    shapes: dict[str, str] = {}
    for row in catalog:
        if row["kind"] == "composite":
            parts[row["field_id"]] = list(row.get("children") or [])
        elif row["kind"] == "calculated":
            shapes[row["field_id"]], parts[row["field_id"]] = formula_shape(row.get("formula") or "")
    level: dict[str, int] = {}
    for name in dependency_order(parts):
        level[name] = 1 + max((level[p] for p in parts[name]), default=0) if name in parts else 0
    raw = sorted({r["field_id"] for r in catalog if r["field_id"] not in parts} | {n for n, depth in level.items() if depth == 0})

    known = facts.where(F.col("field").isin(raw)).groupBy(*keys, F.col("field").alias("field_id")).agg(F.sum("val_sum").cast("double").alias("value"))
    numbers = {shape: k for k, shape in enumerate(sorted(set(shapes.values())))}
    for depth in range(1, max(level.values(), default=0) + 1):
        known = stored(known, "indicator-values")
        used = [(p, n, numbers.get(shapes.get(n), -1), k) for n in parts if level[n] == depth for k, p in enumerate(parts[n])]
        uses = spark.createDataFrame(used, "part string, made string, shape int, slot int")
        rows = known.join(uses, known["field_id"] == uses["part"])
        slots = F.map_from_entries(F.collect_list(F.when(F.col("shape") >= 0, F.struct("slot", "value"))))
        grouped = rows.groupBy(*keys, F.col("made").alias("field_id"), "shape").agg(
            F.when(F.count("value") == F.count("*"), F.sum("value")).alias("total"), slots.alias("slots"))

        def part(slot: str) -> Column:
            number = F.lit(int(slot[1:]))
            return F.when(F.map_contains_key("slots", number), F.col("slots")[number]).otherwise(F.lit(0.0))

        value = F.when(F.col("shape") == -1, F.col("total"))
        for shape in sorted({shapes[n] for n in shapes if level[n] == depth and parts[n]}):
            value = value.when(F.col("shape") == numbers[shape], formula_column(shape, part))
        known = known.unionByName(grouped.select(*keys, "field_id", value.cast("double").alias("value")))
    shown = spark.createDataFrame([(r["field_id"],) for r in catalog], "field_id string")
    return known.where(F.col("value").isNotNull()).join(shown, "field_id", "left_semi").select(*keys, "field_id", "value")
