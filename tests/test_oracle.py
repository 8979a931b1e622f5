"""Every query with reference SQL returns what that SQL returns.

Each query runs on Spark and its SQL on DuckDB over the same tables, once on
a regular data folder and once on the folder of odd rows (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from devpulse import jobs
from devpulse.oracle import oracle_queries
from tests.compare import assert_matches_sql

ORACLE = oracle_queries()
NAMES = sorted(n for n in ORACLE if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, ORACLE[name])


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, ORACLE[name])
