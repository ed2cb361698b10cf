"""Tests that retrying failed file I/O tasks does not drop or duplicate reports."""

from casemill.plans.load import load_unseen
from casemill.sources import warehouse as tables
from tests.helpers import frame, losing_first_attempts, page, report, rows


def test_pages_are_landed_and_loaded_exactly_once_with_task_retries(
    spark, landing, landing_dir, warehouse
):
    files = {
        f"2024-01-0{i}_0.json": page(report(i, reactions=[("Itch",)]))
        for i in (1, 2, 3)
    }
    with losing_first_attempts(spark):
        landing.write_files(
            frame(spark, "file_name string, body string", list(files.items()))
        )
        load_unseen(warehouse, landing)
    assert {
        file.name: file.read_text("utf-8") for file in landing_dir.iterdir()
    } == files
    assert rows(warehouse.read(tables.STAGED_REPORTS), "source_file") == [
        (f,) for f in files
    ]
    assert rows(warehouse.star().reactions) == [
        (i, "itch", "unknown") for i in (1, 2, 3)
    ]
