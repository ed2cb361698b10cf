"""Run every job on edge-case data and compare jobs with exact results to their reference SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from casemill.jobs.catalog import all_jobs
from casemill.jobs.cross_checks import cross_check_sql
from tests.helpers import assert_matches_sql

JOBS, SQL = all_jobs(), cross_check_sql()

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def running(request, spark, awkward_data):
    """Submit the selected jobs to a thread pool, since one small job leaves most cores idle.

    Also asserts that no unwanted operator appears in the physical plan of a job's result or of
    any intermediate DataFrame it writes or checkpoints.
    """
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def validate_plan(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            operator for operator in UNWANTED_OPERATORS if operator in plan
        ], plan
        return df

    def run_job(name: str):
        return validate_plan(JOBS[name](spark, awkward_data)).toArrow()

    tests = [test for test in request.session.items if "running" in test.fixturenames]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(lambda df: write(validate_plan(df))))
        patch.setattr(df_class, "checkpoint", lambda df: checkpoint(validate_plan(df)))
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            name: pool.submit(run_job, name)
            for name in (t.callspec.params["name"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(running, name):
    return running[name].result()


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(awkward_data, name, table):
    assert_matches_sql(table, awkward_data, SQL[name])


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(SQL)))
def test_job_without_reference_sql_handles_edge_cases(table):
    assert table.num_rows > 0
    values = (value for column in table.columns for value in column.to_pylist())
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert not [name for name in JOBS if f"| `{name}` |" not in documentation]
