"""Tests for writing, listing and reading the landing folder. The malformed files are synthetic."""

import json
from datetime import date

import pytest

from casemill import schemas
from casemill.operators.manifest import (
    UnknownCursorError,
    assign_batches,
    build_manifest,
    get_pending_files,
)
from casemill.plans.ingest import PagePosition, ingest, save_position, read_position
from casemill.quality.landing import page_gaps
from casemill.sources.folder import Folder
from casemill.sources.pages import explode_reports, read_pages
from tests.helpers import frame, write_landing_files, page, report, rows

LAST_DAY = date(2024, 1, 31)
DAYS = ["20240105"] * 5 + ["20240131", "20240201", "20231231", "2024-01-05", None]


@pytest.fixture
def feed(spark):
    records = [
        report(i, [("Zol", "zolamide")], transmissiondate=day, feed_seq=100 - 7 * i)
        for i, day in enumerate(DAYS)
    ]
    return frame(spark, schemas.FEED, records)


def read_landed_ids(folder) -> dict[str, list[str]]:
    return {
        path.name: [
            entry["safetyreportid"] for entry in json.loads(path.read_text())["results"]
        ]
        for path in folder.glob("*.json")
    }


def test_ingestion_paginates_in_feed_order_and_is_idempotent(
    feed, landing, landing_dir
):
    for _ in range(2):
        ingest(feed, landing, LAST_DAY, page_size=2)
        assert read_landed_ids(landing_dir) == {
            "2024-01-05_0.json": ["4", "3"],
            "2024-01-05_1.json": ["2", "1"],
            "2024-01-05_2.json": ["0"],
            "2024-01-31_0.json": ["5"],
        }
        assert read_position(landing) == (LAST_DAY, 0)


def test_ingestion_resumes_partial_day_from_saved_position(feed, landing, landing_dir):
    write_landing_files(
        landing_dir,
        {"2024-01-05_0.json": page(report("kept")), "2024-01-05_1.json": '{"resu'},
    )
    save_position(landing, PagePosition(date(2024, 1, 5), 1))
    written_df = ingest(feed, landing, LAST_DAY, page_size=2)
    assert rows(written_df) == [
        ("2024-01-05_1.json",),
        ("2024-01-05_2.json",),
        ("2024-01-31_0.json",),
    ]
    assert read_landed_ids(landing_dir)["2024-01-05_0.json"] == ["kept"]
    assert read_landed_ids(landing_dir)["2024-01-05_1.json"] == ["2", "1"]


def test_batches_are_ordered_by_date_and_numeric_page(landing, landing_dir):
    file_names = [
        "2024-01-05_1.json",
        "2024-01-05_2.json",
        "2024-01-05_10.bak",
        "2024-01-06_0.json",
    ]
    write_landing_files(
        landing_dir,
        dict.fromkeys([*file_names, "notes.json", "2024-01-05_3.json.tmp"], ""),
    )
    batches_df = assign_batches(
        get_pending_files(build_manifest(landing.listing()), file_names[0]),
        batch_size=2,
    )
    assert rows(batches_df, "batch_no", "batch_pos", "file_name") == [
        (1, 1, file_names[1]),
        (1, 2, file_names[2]),
        (2, 1, file_names[3]),
    ]


def test_unknown_cursor_raises_error(landing, landing_dir):
    write_landing_files(landing_dir, {"2024-01-05_0.json": page()})
    with pytest.raises(UnknownCursorError, match="2024-01-04_0.json"):
        get_pending_files(build_manifest(landing.listing()), "2024-01-04_0.json")


def test_json_parsing_preserves_numeric_literals_and_strings(landing, landing_dir):
    body = r'{"results": [{"safetyreportid": "x\": 5", "serious" : 1.50, "receivedate": 2e3}]}'
    write_landing_files(landing_dir, {"2024-01-05_0.json": body})
    reports_df = explode_reports(read_pages(landing))
    assert rows(reports_df, "safetyreportid", "serious", "receivedate") == [
        ('x": 5', "1.50", "2e3")
    ]


def test_large_pages_are_read_in_full(landing, landing_dir):
    files = {
        f"2024-01-05_{i}.json": page(report(i, remark="x" * 9_000_000))
        for i in range(3)
    }
    write_landing_files(landing_dir, files)
    assert rows(explode_reports(read_pages(landing)), "safetyreportid") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_page_gaps_handles_gap_across_multiple_spans(landing, landing_dir):
    write_landing_files(
        landing_dir, {"2024-01-05_1.json": "{", "2024-01-05_25000.json": page()}
    )
    reason_counts_df = page_gaps(landing).groupBy("reason").count()
    assert rows(reason_counts_df) == [("malformed", 1), ("missing", 24999)]


def test_write_files_rejects_path_traversal(spark, landing, landing_dir):
    with pytest.raises(Exception, match="not the base name"):
        landing.write_files(
            frame(spark, "file_name string, body string", [("../out.json", "{}")])
        )
    assert not (landing_dir.parent / "out.json").exists()


def test_missing_folder_has_empty_listing(spark, tmp_path):
    assert rows(Folder(spark, f"file://{tmp_path}/absent").listing()) == []
