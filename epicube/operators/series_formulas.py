"""Columns by formulas with running totals, moving averages, differences and sums inside them.

Spark can't nest one window in another, nor use a column in the step that makes it. So a formula is
taken apart from the inside: each call becomes a column of its own, which the rest then uses."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import windows
from .formulas import dependency_order, formula_column, formula_ids


def _sum(col: str, order: str, by: list[str], *across: str) -> Column:
    return F.sum(col).over(Window.partitionBy(*(across or by)))


#: Functions of a formula: of a value, the order and the series' columns, and what the call adds.
CALLS = {
    "running_total": windows.running_total,
    "moving_average": lambda col, order, by, size: windows.moving_average(col, order, by, int(size)),
    "difference": windows.difference,
    "sum": _sum,
}
_CALL = re.compile(rf"\b({'|'.join(CALLS)})\s*\(")


def _closing(text: str, at: int) -> int:
    """Position of the parenthesis that closes the one before ``at``."""
    depth = 1
    for k in range(at, len(text)):
        depth += {"(": 1, ")": -1}.get(text[k], 0)
        if not depth:
            return k
    raise ValueError(f"unbalanced parentheses in {text!r}")


def add_formulas(df: DataFrame, formulas: dict[str, str], by: list[str], order: str) -> DataFrame:
    """``df`` with a column for each formula (name to text).

    A formula has numbers, columns, other formulas' names, ``+ - * /``, parentheses and

    * ``running_total(x)``, ``difference(x)`` and ``moving_average(x, rows)`` within the series
      that ``by`` names, in the order of ``order``, where a null counts as 0;
    * ``sum(x)`` over the series, or ``sum(x, column)`` over all rows with the same value of a
      column, without nulls.

    Otherwise a null gives null, as does a division by 0. An unknown name is a ValueError that
    names it, as are formulas that use each other in a circle."""
    columns, uses = df.columns, {}
    for name, text in formulas.items():
        ids = formula_ids(_CALL.sub("(", text).replace(",", " "))
        unknown = [i for i in ids if i not in formulas and i not in columns]
        if unknown:
            raise ValueError(f"unknown name {unknown[0]!r} in the formula of {name!r}")
        uses[name] = [i for i in ids if i in formulas]
    steps = 0
    for name in dependency_order(uses):
        text = formulas[name]
        while calls := list(_CALL.finditer(text)):
            call = calls[-1]  # the last one to begin has no other inside
            end = _closing(text, call.end())
            value, *options = [part.strip() for part in text[call.end() : end].split(",")]
            inner, outer, steps = f"_step{steps}", f"_step{steps + 1}", steps + 2
            df = df.withColumn(inner, formula_column(value, F.col)).withColumn(outer, CALLS[call[1]](inner, order, by, *options))
            text = text[: call.start()] + outer + text[end + 1 :]
        df = df.withColumn(name, formula_column(text, F.col))
    return df.select(*[c for c in columns if c not in formulas], *formulas)
