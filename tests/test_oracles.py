"""Each query against its DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import pytest

from carestar import queries
from carestar.plans import oracles
from compare import compare

# Queries whose input is staged outside the library are checked with the entry points.
NAMES = sorted(n for n in oracles.all_oracles() if hasattr(queries, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, medium, name):
    ok, message = compare(getattr(queries, name)(spark, medium), medium, oracles.sql_text(name))
    assert ok, message


@pytest.mark.parametrize("name", ["readmission_yoy", "fact_first_load", "executive_summary",
                                  "unmatched_measure_rows", "sentinel_profile", "measure_name_drift"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    ok, message = compare(getattr(queries, name)(spark, odd), odd, oracles.sql_text(name))
    assert ok, message
