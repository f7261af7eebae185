"""The catalogued indicators against a brute-force evaluation: plain sums from DuckDB,
then every composite and formula evaluated in Python with the same absent and null rules."""

import ast
import operator

from epicube.plans import indicators
from epicube.plans.facts import FACTS_SQL
from oracle import duck

OPS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul}


def evaluate(formula, part):
    def ev(node):
        if isinstance(node, ast.Expression):
            return ev(node.body)
        if isinstance(node, ast.Constant):
            return float(node.value)
        if isinstance(node, ast.Name):
            return part(node.id)
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            v = ev(node.operand)
            return None if v is None else -v
        if isinstance(node, ast.BinOp):
            a, b = ev(node.left), ev(node.right)
            if a is None or b is None:
                return None
            if isinstance(node.op, ast.Div):
                return None if b == 0 else a / b
            return OPS[type(node.op)](a, b)
        raise ValueError(formula)
    return ev(ast.parse(formula, mode="eval"))


import os

import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_values_per_state(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    if not os.path.isdir(sf001):
        pytest.skip("no such tables")
    con = duck(sf001)
    sums = con.sql("WITH " + FACTS_SQL + "\nSELECT state_name, field, sum(val_sum) FROM facts GROUP BY ALL").fetchall()
    catalog = {r[0]: r for r in con.sql("SELECT field_id, kind, formula, children FROM indicators").fetchall()}
    by_state = {}
    for state, field, total in sums:
        by_state.setdefault(state, {})[field] = total

    want = {}
    for state, plain in by_state.items():
        memo = {}

        def value(fid):
            if fid in memo:
                return memo[fid]
            kind = catalog[fid][1] if fid in catalog else "plain"
            if kind == "plain":
                out = (fid in plain, plain.get(fid))
            else:
                formula = (catalog[fid][2] or "").strip()
                parts = list(catalog[fid][3] or []) if kind == "composite" else [
                    n.id for n in ast.walk(ast.parse(formula, mode="eval")) if isinstance(n, ast.Name)] if formula else []
                present = any(value(p)[0] for p in parts)

                def part(p):
                    pres, v = value(p)
                    return v if pres else 0.0
                if kind == "composite":
                    vals = [part(p) for p in parts]
                    v = None if any(x is None for x in vals) else sum(vals)
                elif formula:
                    v = evaluate(formula, part)
                else:
                    v = None
                out = (present, v if present else None)
            memo[fid] = out
            return out

        for fid in catalog:
            present, v = value(fid)
            if v is not None:
                want[(state, fid)] = round(v, 6)

    got = {(r["state_name"], r["field_id"]): round(r["value"], 6)
           for r in indicators.named_indicators(spark, sf001).collect()}
    assert got == want
