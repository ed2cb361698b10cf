"""Test that job output is unchanged when tasks fail just before completion and are retried."""

import random

import pytest

from casemill.llm import jobs
from tests.helpers import frame, losing_first_attempts, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_records_with_ids,
    generate_prose,
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.archived_pages,
        jobs.jaccard_components,
        jobs.packed_pieces,
        jobs.quality_verdicts,
    ],
)
def test_task_retries_do_not_change_output(spark, folder_of, job):
    texts = [generate_prose(random.Random(seed), 80 + seed) for seed in range(20)]
    records = make_records_with_ids(
        [*EDGE_CASE_TEXTS, *texts, *texts[:3], f"{texts[5]} more"]
    )
    pages = frame(spark, "page_id long, html string, url string", records).repartition(
        2
    )
    data_dir = folder_of(documents=documents(spark, records), pages=pages)
    baseline = rows(job(spark, data_dir))
    with losing_first_attempts(spark):
        assert rows(job(spark, data_dir)) == baseline
    assert len(baseline) == len(records)
