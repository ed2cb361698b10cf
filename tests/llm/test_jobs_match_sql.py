"""Test that jobs with a SQL equivalent return the same rows as their reference query."""

import duckdb
import pytest

from casemill.llm import cross_checks, jobs
from tests.helpers import rows


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (jobs.hamming_neighbours, "embeddings", cross_checks.HAMMING_NEIGHBOURS_SQL),
        (jobs.jaccard_components, "documents", cross_checks.JACCARD_COMPONENTS_SQL),
    ],
    ids=["hamming_neighbours", "jaccard_components"],
)
def test_job_matches_reference_sql(spark, medium_data, job, table, query):
    result = job(spark, medium_data)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert (result.columns, rows(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
