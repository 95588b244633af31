"""Every job with reference SQL returns the same rows as that SQL run by DuckDB.

The SQL is written the long way (separate aggregates and joins), so this checks the
fused Spark plans against an independent statement, on the small sample tables and on
the odd tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cohort_rates.plans import jobs
from cohort_rates.plans.reference_sql import available, reference_sql
from tests.frames import assert_same_rows, duckdb_views

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duckdb_views(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    got = getattr(jobs, name)(spark, path).toPandas()
    want = con.sql(reference_sql(name)).df()
    assert_same_rows(got, want)
