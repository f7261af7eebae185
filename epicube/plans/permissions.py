"""Indicator queries answered as a given user, only from rows that the user may see.

Grants are definitions: few, and fixed for a query. They become conditions on the fact columns, so
a user's query filters the scan itself and joins nothing. Users with equal grants share one
condition, which is evaluated once when many users ask at the same time."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters as flt
from ..sources.tables import read_table
from .facts import FACTS_SQL, fact_table
from .queries import Group, Measure, aggregate, tree

#: Fact columns that grants may name, and those that tell about persons.
GRANTED, PERSONAL = ("state_name", "municipality_name", "source", "sex"), ("sex",)


@dataclass(frozen=True)
class Policy:
    """What equal sets of grants allow: the users who have them, the rows that they see, and the
    dimensions that the grants name."""

    users: tuple[str, ...]
    rows: Column
    dimensions: frozenset[str]

    def may_group(self, groups: list[Group]) -> bool:
        return all(g.name in self.dimensions for g in groups if g.name in PERSONAL)


def _allowed(dimension: str, grants: list[tuple]) -> Column:
    """A null value is allowed by a grant on all values alone."""
    value, tests = F.col(dimension), []
    for _, included, excluded, everything in grants:
        if everything:
            tests.append(value.isNull() | ~value.isin(list(excluded)) if excluded else F.lit(True))
        if included:
            tests.append(flt.definite(value.isin(list(included))))
    return flt.any_of(*tests) if tests else F.lit(False)


def policies(grants: DataFrame, restricted: tuple[str, ...] = ("state_name",)) -> list[Policy]:
    """The policies in ``grants`` (user_name, dimension, include_values, exclude_values, all_values).

    A row is visible if every dimension that the user has grants on allows it. Users without a
    grant on each ``restricted`` dimension see nothing, as do those with grants on an unknown one."""
    of_user = defaultdict(set)
    for g in grants.select("user_name", "dimension", "include_values", "exclude_values", "all_values").collect():
        listed = [tuple(sorted({v for v in values or [] if v is not None})) for values in (g.include_values, g.exclude_values)]
        of_user[g.user_name].add((g.dimension, *listed, bool(g.all_values)))
    users = defaultdict(list)
    for name, own in of_user.items():
        users[frozenset(own)].append(name)
    out = []
    for own, names in users.items():
        by_dimension = defaultdict(list)
        for g in sorted(own):
            by_dimension[g[0]].append(g)
        sees = set(restricted) <= set(by_dimension) <= set(GRANTED)
        rows = flt.all_of(*[_allowed(d, g) for d, g in by_dimension.items()]) if sees else F.lit(False)
        out.append(Policy(tuple(names), rows, frozenset(by_dimension)))
    return out


def policy_of(found: list[Policy], user: str) -> Policy:
    """The user's policy; a user without grants sees nothing."""
    return next((p for p in found if user in p.users), Policy((user,), F.lit(False), frozenset()))


def aggregate_as(facts: DataFrame, policy: Policy, measures: list[Measure], groups: list[Group], **options) -> DataFrame:
    """``queries.aggregate`` over the rows that the policy allows; no row at all if it groups by a
    personal column without permission."""
    return aggregate(facts.where(policy.rows & F.lit(policy.may_group(groups))), measures, groups, **options)


def tree_as(facts: DataFrame, policy: Policy, measures: list[Measure], groups: list[Group], formulas: dict[str, str] | None = None) -> DataFrame:
    """``queries.tree`` over the rows that the policy allows; no node, not even the root, if it
    groups by a personal column without permission."""
    out = tree(facts.where(policy.rows), measures, groups, formulas)
    return out if policy.may_group(groups) else out.limit(0)


def seen_by(facts: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """A copy of each row for every viewer whose condition it meets, with the column ``viewer``."""
    names = F.array(*[F.when(c, F.lit(n)) for n, c in conditions.items()]) if conditions else F.array().cast("array<string>")
    return facts.select("*", F.explode(F.array_compact(names)).alias("viewer"))


def aggregate_for_all(facts: DataFrame, found: list[Policy], measures: list[Measure], groups: list[Group], **options) -> DataFrame:
    """``aggregate_as`` for the users of all policies in one pass, with user_name before the
    groups. Facts should be summed to what the query needs first, since each row is copied for
    every policy that allows it."""
    spark = facts.sparkSession
    shown = {str(k): p for k, p in enumerate(found) if p.may_group(groups)}
    answers = aggregate(seen_by(facts, {k: p.rows for k, p in shown.items()}), measures, [Group("viewer", include_null=False), *groups], **options)
    users = spark.createDataFrame([(k, u) for k, p in shown.items() for u in p.users], "viewer string, user_name string")
    return answers.join(users, "viewer").select("user_name", *[g.name for g in groups], *[m.name for m in measures])


def summed(facts: DataFrame, columns: list[str]) -> DataFrame:
    """Facts summed over everything but ``columns`` and those that grants may name."""
    return facts.groupBy(*dict.fromkeys([*GRANTED, *columns])).agg(F.sum("val_sum").alias("val_sum"), F.sum("n").alias("n"))


def query_as_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases by health region and by sex as every user with grants sees them."""
    found = policies(read_table(spark, data_dir, "access_grants"))
    cases = summed(fact_table(spark, data_dir).where(flt.eq("field", "cases")), ["health_region_name"])
    total = [Measure("total", "sum", F.lit(True))]
    answers = [
        aggregate_for_all(cases, found, total, [Group(column)]).select("user_name", F.lit(query).alias("query"), F.col(column).alias("value"), "total")
        for query, column in (("by_region", "health_region_name"), ("by_sex", "sex"))]
    return answers[0].unionByName(answers[1])


# DuckDB statement of what each user sees: user_name with the facts' columns.
def _grant_test(dim: str) -> str:
    return f"""(NOT list_contains(u.dims, '{dim}') OR EXISTS (
        SELECT 1 FROM g WHERE g.user_name = u.user_name AND g.dimension = '{dim}' AND (
            (g.all_values AND (c.{dim} IS NULL OR NOT coalesce(list_contains(g.exclude_values, c.{dim}), false)))
            OR coalesce(list_contains(g.include_values, c.{dim}), false))))"""


POLICY_SQL = r"""
, combos AS (SELECT state_name, health_region_name, municipality_name, source, sex, field, sum(val_sum) AS total, sum(n) AS points FROM facts GROUP BY ALL),
g AS (SELECT * FROM access_grants WHERE dimension IN ('state_name', 'municipality_name', 'source', 'sex')),
users AS (SELECT user_name, list(DISTINCT dimension) AS dims FROM g GROUP BY user_name
          HAVING bool_or(dimension = 'state_name')),
seen AS (SELECT u.user_name, c.* FROM users u, combos c WHERE {tests})
""".replace("{tests}", "\n  AND ".join(_grant_test(d) for d in GRANTED))

QUERY_AS_USER_SQL = "WITH " + FACTS_SQL + POLICY_SQL + r"""
SELECT user_name, 'by_region' AS query, health_region_name AS value, sum(total) AS total FROM seen WHERE field = 'cases' GROUP BY ALL
UNION ALL SELECT user_name, 'by_sex', sex, sum(total) FROM seen
WHERE field = 'cases' AND user_name IN (SELECT user_name FROM access_grants WHERE dimension = 'sex') GROUP BY ALL
"""
