"""Tests for streaming jobs across restarts, with revised and out-of-order reports."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from casemill import schemas
from casemill.jobs import streams
from casemill.sources import warehouse as tables
from casemill.sources.folder import Folder
from casemill.sources.partitioned import PartitionedTable
from casemill.streaming import counts, loader
from casemill.streaming.alerts import SignalAlerts
from casemill.streaming.loader import start_loading
from casemill.streaming.tables import RunningCounts
from tests.helpers import (
    assert_matches_sql,
    frame,
    write_landing_files,
    page,
    report,
    rows,
)


@pytest.fixture
def stream_with(spark, tmp_path):
    """Return a function that appends records to a Parquet source and reads it as a stream."""

    def append_and_read(schema, records):
        source_path = str(tmp_path / "source")
        if records:
            frame(spark, schema, records).coalesce(1).write.parquet(
                source_path, "append"
            )
        return spark.readStream.schema(schema).parquet(source_path)

    return append_and_read


@pytest.fixture
def deliver(spark, tmp_path, stream_with):
    """Return a function that appends records, resumes from saved state and returns the counts."""

    def run(aggregation, schema, records) -> list[tuple]:
        stream = stream_with(schema, records)
        return rows(
            RunningCounts(
                stream, aggregation, Folder(spark, tmp_path / "out")
            ).catch_up()
        )

    return run


def inject_failure_after_write(patch, table_name: str) -> None:
    overwrite = PartitionedTable.overwrite

    def patched_overwrite(table, *args):
        (
            fail_after_call(overwrite)
            if table.folder.uri.endswith(table_name)
            else overwrite
        )(table, *args)

    patch.setattr(PartitionedTable, "overwrite", patched_overwrite)


def fail_after_call(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise OSError("power cut")

    return wrapper


@pytest.mark.parametrize("last_written", ["reports", "totals"])
def test_revision_moves_report_to_new_month_and_batch_replay_is_idempotent(
    deliver, monkeypatch, last_written
):
    def make_version(report_id, transmission_date, serious, page_no):
        lineage = {
            "source_file": f"2024-06-01_{page_no}.json",
            "report_pos": int(report_id),
        }
        return {
            "safetyreportid": report_id,
            "transmissiondate": transmission_date,
            "serious": serious,
            **lineage,
        }

    def run_monthly_volume(*versions):
        return deliver(counts.MONTHLY_VOLUME, schemas.STAGED_REPORTS, versions)

    assert run_monthly_volume(
        make_version("1", "20240110", "1", 2), make_version("2", None, "1", 9)
    ) == [
        (None, 1, 1),
        (date(2024, 1, 1), 1, 1),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_after_write(patch, last_written)
        run_monthly_volume(
            make_version("01", "20240310", "2", 10),
            make_version("1", "20240210", "1", 3),
            make_version("2", "20240410", "2", 8),
            make_version("2", "bad date", "2", 11),
        )
    assert run_monthly_volume() == [(None, 1, 1), (date(2024, 3, 1), 1, 0)]


def test_revision_retracts_stale_substance_pairs(deliver):
    def make_version(report_id, substances, serious, feed_seq):
        return report(
            report_id,
            [("x", s) for s in substances],
            serious=serious,
            feed_seq=feed_seq,
        )

    def run_pair_counts(*versions):
        return deliver(counts.CO_REPORTED_SUBSTANCES, schemas.FEED, versions)

    assert run_pair_counts(
        make_version(1, "abcC", "1", 1), make_version(2, "ab", "1", 2)
    ) == [
        ("a", "b", 2),
        ("a", "c", 1),
        ("b", "c", 1),
    ]
    assert run_pair_counts(
        make_version(1, "ac", "1", 3), make_version(2, "ab", "2", 4)
    ) == [("a", "c", 1)]


def test_background_reports_raise_alert_and_revision_withdraws_it(
    spark, tmp_path, stream_with, monkeypatch
):
    def build_alerts(*cases) -> SignalAlerts:
        feed = [
            report(report_id, [("x", drug)], [(term,)], feed_seq=seq)
            for report_id, drug, term, seq in cases
        ]
        return SignalAlerts(
            stream_with(schemas.FEED, feed), Folder(spark, tmp_path / "out")
        )

    initial_cases = [(report_id, "zol", "itch", 1) for report_id in range(3)]
    initial_cases += [(3, "zol", "rash", 1), (4, "kor", "itch", 1)]
    assert rows(build_alerts(*initial_cases).catch_up()) == []
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_failure_after_write(patch, "alerts")
        build_alerts(
            *[(report_id, "kor", f"x{report_id}", 1) for report_id in range(10, 40)]
        ).catch_up()
    assert rows(build_alerts().catch_up().drop("ror_lower")) == [
        ("zol", "itch", 3, 1, 1, 30, 90.0, 2)
    ]

    revised_alerts = build_alerts((0, "zol", "rash", 2))
    assert rows(revised_alerts.catch_up()) == []
    assert rows(revised_alerts.log.read()) == [
        (2, "zol", "itch", "raised"),
        (3, "zol", "itch", "withdrawn"),
    ]


def test_active_alerts_match_signals_from_full_feed(spark, medium_data):
    active_alerts = streams.stream_signal_alerts(spark, medium_data).toArrow()
    assert set(active_alerts["raised_in"].to_pylist()) == {1, 2, 3}
    signals_sql = "-- with: feed_signals\nSELECT * FROM feed_signals"
    assert_matches_sql(
        active_alerts.drop_columns("raised_in"), medium_data, signals_sql
    )


def test_loader_recovers_from_failure_after_publish_and_ingests_files_with_old_mtime(
    warehouse, landing, landing_dir, monkeypatch
):
    write_landing_files(
        landing_dir, {"2024-02-01_0.json": page(report(1, [], [("Newer",)]))}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(loader, "load_pages", fail_after_call(loader.load_pages))
        start_loading(warehouse, landing).awaitTermination()

    late_page = page(
        report(1, [], [("Older",)]), report(2, [], [("Other",)]), report("x")
    )
    write_landing_files(landing_dir, {"2024-01-01_0.json": late_page})
    os.utime(landing_dir / "2024-01-01_0.json", (1_000_000, 1_000_000))
    read, tables_read = PartitionedTable.read, []
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedTable, "read", lambda t, *a: tables_read.append(t) or read(t, *a)
        )
        start_loading(warehouse, landing).awaitTermination()
    assert not [table for table in tables_read if "/silver/staged_" in table.folder.uri]

    reactions = warehouse.star().reactions
    assert rows(reactions, "event_id", "reaction_name") == [(1, "newer"), (2, "other")]
    assert warehouse.read(tables.STAGED_REPORTS).count() == 4
    assert rows(warehouse.read(tables.REJECTED_REPORTS), "safetyreportid") == [("x",)]
