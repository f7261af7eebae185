"""Jobs against DuckDB statements of the same results over the same tables."""

import os

import pytest

from epicube.plans import (
     cases, indicators, patient_sets, queries,
    results,
)
from oracle import diff, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_distinct_patient_estimate_within_bound(spark, sf001, con):
    got = {r["state_name"]: r["patients"] for r in indicators.approx_distinct_patients(spark, sf001).collect()}
    exact = dict(con.sql("WITH " + cases.CASE_RECORDS_SQL + """
        SELECT p.state_name, count(DISTINCT c.nu_notific) FROM located_cases c JOIN places p ON p.place_code = c.place_code
        WHERE c.place_code IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (3 if n < 100 else 0.03 * n), (k, got[k], n)


def test_patient_set_estimates_within_bound(spark, sf001, con):
    got = {r.state_name: r for r in patient_sets.patient_set_estimates(spark, sf001).collect()}
    exact = {r[0]: r[1:] for r in con.sql(patient_sets.EXACT_PATIENT_SETS_SQL).fetchall()}
    assert set(got) == set(exact)
    for state, (patients, severe, severe_risk, survived_icu, in_a_group) in exact.items():
        for estimate, number, of in zip(got[state][1:], (patients, severe, severe_risk, survived_icu), (patients, severe, in_a_group, severe)):
            assert abs(estimate - number) <= (3 if of < 100 else 0.03 * of)
