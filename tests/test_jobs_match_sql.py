"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from rackrank.cli import discover_jobs
from tests.support import assert_tables_equal, run_sql

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    job_module = JOBS[job_name].__module__
    sql_module = (
        "rackrank.streaming.final_state_sql"
        if "streaming" in job_module
        else f"{job_module}_sql"
    )
    if importlib.util.find_spec(sql_module) is None:
        return None
    return getattr(importlib.import_module(sql_module), job_name.upper(), None)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
class TestJobMatchesItsStatement:
    def test_on_sample_tables(self, spark, sample, job):
        assert_tables_equal(
            JOBS[job](spark, sample), run_sql(sample, get_reference_sql(job))
        )

    def test_on_edge_case_tables_with_large_scale_code_paths(
        self, crowded, awkward, job
    ):
        assert_tables_equal(
            JOBS[job](crowded, awkward), run_sql(awkward, get_reference_sql(job))
        )

    def test_on_empty_tables(self, spark, empty, job):
        assert_tables_equal(
            JOBS[job](spark, empty), run_sql(empty, get_reference_sql(job))
        )
