"""Compare job results with their reference SQL on typical, edge-case and empty tables."""

import sys

import pytest

from stancelens.plans.catalog import JOBS
from stancelens.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql, connect

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def check(spark, job_name, data_dir):
    assert_matches_sql(
        JOBS[job_name](spark, data_dir).toArrow(),
        connect(data_dir),
        SQL_BY_JOB[job_name],
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_typical_tables(spark, small_dir, name):
    check(spark, name, small_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_large, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, name):
    expected_rows = {
        "approx_audience_overlap": 6,
        "ingest_files": len(TABLE_SCHEMAS),
    }.get(name, 0)
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_rows
