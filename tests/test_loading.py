"""Tests for warehouse loads, failure recovery and maintenance."""

from datetime import date
from unittest.mock import Mock

import duckdb
import pytest

from casemill import schemas
from casemill.analytics import co_reporting, volume
from casemill.functions.names import NameRules
from casemill.jobs.catalog import all_jobs
from casemill.jobs.cross_checks import cross_check_sql
from casemill.operators.validate import InvalidReportsError
from casemill.plans import compaction, load, maintenance, single_table
from casemill.plans.backlog import drain_backlog, drain_backlog_strict, ingest_and_load
from casemill.plans.load import adopt, load_late, load_unseen
from casemill.quality.checks import build_quality_report
from casemill.sources import warehouse as tables
from casemill.sources.folder import Folder
from casemill.sources.partitioned import PartitionedTable
from casemill.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    make_event,
    frame,
    write_landing_files,
    page,
    report,
    rows,
    make_star_schema,
)

JANUARY = {"transmissiondate": "20240105"}
FEBRUARY = {"transmissiondate": "20240201"}
FILES = {
    "2024-01-05_0.json": page(
        report(
            1,
            [
                ("ALVIX 200MG", "IBRAZOL", "1", "202312", "200"),
                ("alvix", "Ibrazol", "1", "20231201", "200.0"),
                ("Comdex", "WARVANE", "2"),
            ],
            [("Nausea", "1"), ("NAUSEA", "5")],
            serious="1",
            **JANUARY,
        ),
        report(2, [("Alvix", "IBRAZOL", "1")], [("Rash",)], serious="2", **JANUARY),
        report(
            3,
            [("Comdex", "WARVANE", "1"), ("Motrel", "IBRAZOL", "3")],
            [("KORVA-23", "2")],
            serious="1",
            **JANUARY,
        ),
        report(4, patient=None, **JANUARY),
    ),
    "2024-02-01_2.json": page(
        report(3, [("Aspel", None, "1")], [("Headache", "1")], serious="1", **FEBRUARY)
    ),
    "2024-02-01_10.json": page(report(2, **JANUARY), report(1, receivedate="20230229")),
}
FIRST, SECOND, THIRD = FILES
INITIAL_DIMENSION_ROWS = [
    (1, "alvix", "ibrazol"),
    (2, "comdex", "warvane"),
    (3, "motrel", "ibrazol"),
]


def snapshot_tables(warehouse: Warehouse) -> dict[str, list]:
    """Return the rows of every table, excluding file modification times and batch numbers."""
    return {
        table.full_name: rows(warehouse.read(table).drop("modified_at", "batch_no"))
        for table in tables.ALL_TABLES
    }


def read_with_duckdb(
    warehouse: Warehouse, table: tables.Table, columns: str
) -> list[tuple]:
    parquet_glob = f"{warehouse[table].folder.path}/**/*.parquet"
    return duckdb.sql(
        f"SELECT {columns} FROM '{parquet_glob}' ORDER BY ALL NULLS FIRST"
    ).fetchall()


def get_report_reactions(warehouse: Warehouse, report_id: int) -> list[str]:
    return [
        name
        for event_id, name, _ in rows(warehouse.star().reactions)
        if event_id == report_id
    ]


def count_staged_reports_by_file(warehouse: Warehouse) -> dict[str, int]:
    return dict(rows(warehouse.staging().reports.groupBy("source_file").count()))


def data_files(warehouse: Warehouse, table: tables.Table) -> dict[str, int]:
    partitioned_table = warehouse[table]
    return {
        name: size
        for partition in partitioned_table.partitions()
        for name, size in partitioned_table.files(partition).items()
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded sequentially with one file per batch."""
    base_dir = tmp_path_factory.mktemp("loaded")
    write_landing_files(base_dir, FILES)
    warehouse = Warehouse(Folder(spark, base_dir / "warehouse"))
    assert (
        drain_backlog(
            warehouse, Folder(spark, base_dir), batch_size=1, batches_at_once=1
        )
        == 3
    )
    return warehouse


def test_initial_load_populates_star_schema(warehouse, landing, landing_dir):
    write_landing_files(landing_dir, {FIRST: FILES[FIRST]})
    load_unseen(warehouse, landing)
    star = warehouse.star()
    assert rows(star.ingredients) == INITIAL_DIMENSION_ROWS
    assert rows(star.drugs, "event_id", "drug_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 2),
        (3, 3),
    ]
    assert rows(star.reactions) == [
        (1, "nausea", "fatal"),
        (2, "rash", "unknown"),
        (3, "korva-", "recovering"),
    ]
    assert rows(volume.top_substances(star)) == [
        ("ibrazol", 3, 2, 66.7),
        ("warvane", 2, 2, 100.0),
    ]
    assert rows(co_reporting.co_reported_substances(star)) == [
        ("ibrazol", "warvane", 2)
    ]
    assert rows(co_reporting.co_reported_drugs(star)) == [
        ("ibrazol", "warvane", 1),
        ("warvane", "ibrazol", 1),
    ]


def test_valid_revisions_replace_child_rows_and_invalid_revisions_are_rejected(loaded):
    star = loaded.star()
    assert rows(star.ingredients) == [*INITIAL_DIMENSION_ROWS, (4, "aspel", "unknown")]
    assert rows(star.drugs, "event_id", "drug_id") == [(1, 1), (1, 2), (3, 4)]
    assert rows(star.reactions) == [
        (1, "nausea", "fatal"),
        (3, "headache", "recovered"),
    ]
    monthly_volume_df = volume.monthly_report_volume(star)
    assert rows(monthly_volume_df) == [(date(2024, 1, 1), 3), (date(2024, 2, 1), 1)]
    rejected_df = loaded.read(tables.REJECTED_REPORTS)
    assert rows(rejected_df, "source_file", "failed_fields") == [
        (THIRD, ["receivedate"])
    ]
    assert rows(build_quality_report(star), "status") == [("pass",)] * 16
    assert loaded.progress().cursor == THIRD


def test_external_parquet_reader_sees_only_current_rows(loaded):
    assert read_with_duckdb(loaded, tables.EVENT_FACT, "id") == [(1,), (2,), (3,), (4,)]
    drug_rows = read_with_duckdb(loaded, tables.DRUG_FACT, "event_id, drug_id")
    assert drug_rows == [(1, 1), (1, 2), (3, 4)]


def test_load_rewrites_only_affected_partitions_and_clears_empty_ones(
    warehouse, landing, landing_dir
):
    write_landing_files(
        landing_dir,
        {
            FIRST: page(
                *(
                    report(report_id, [], [("Itch",)])
                    for report_id in (1, 7_000_000_000)
                )
            )
        },
    )
    load_unseen(warehouse, landing)
    files_before = warehouse[tables.REACTION_FACT].files(0)
    write_landing_files(landing_dir, {SECOND: page(report(7_000_000_000))})
    load_unseen(warehouse, landing)
    assert warehouse[tables.REACTION_FACT].files(0) == files_before
    assert read_with_duckdb(warehouse, tables.REACTION_FACT, "event_id") == [(1,)]
    assert read_with_duckdb(warehouse, tables.DRUG_FACT, "drug_id") == []


@pytest.mark.parametrize(
    "failing", [tables.DRUG_FACT, tables.LOADED_FILES], ids=lambda t: t.name
)
def test_restart_after_failed_write_matches_uninterrupted_load(
    loaded, warehouse, landing, landing_dir, monkeypatch, failing
):
    write_landing_files(landing_dir, FILES)
    original_write = PartitionedTable._write

    def fail_in_second_batch(table, *args):
        if (
            table.folder.uri == warehouse[failing].folder.uri
            and warehouse.progress().cursor
        ):
            raise OSError("disk full")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(PartitionedTable, "_write", fail_in_second_batch)
        drain_backlog(warehouse, landing, batch_size=1, batches_at_once=1)
    assert warehouse.progress().cursor == FIRST

    # Overwrite the completed batch's file with a different report to detect a reread on restart.
    write_landing_files(landing_dir, {FIRST: page(report(99))})
    assert drain_backlog(warehouse, landing, batch_size=1) == 2
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)
    assert drain_backlog(warehouse, landing) == 0


def test_uncommitted_files_from_killed_write_are_not_published(spark, warehouse):
    dimension = warehouse[tables.DRUG_DIMENSION]
    # Simulate output from a task that finished before its job was killed.
    uncommitted_path = (
        f"{dimension.folder.uri}/_temporary/0/task_20240105_0001_m_000000/part=0"
    )
    frame(spark, schemas.INGREDIENTS, [(1, "stale", "stale")]).write.parquet(
        uncommitted_path
    )
    dimension.append(frame(spark, schemas.INGREDIENTS, [(1, "zol", "zolamide")]))
    assert read_with_duckdb(warehouse, tables.DRUG_DIMENSION, "medicinal_product") == [
        ("zol",)
    ]


def test_read_failure_leaves_earlier_batches_published(
    warehouse, landing, landing_dir, monkeypatch
):
    write_landing_files(landing_dir, FILES)
    original_read_files = Folder.read_files

    def fail_on_third_file(folder, files_df):
        if THIRD in [row.file_name for row in files_df.collect()]:
            raise OSError("bad sector")
        return original_read_files(folder, files_df)

    monkeypatch.setattr(Folder, "read_files", fail_on_third_file)
    with pytest.raises(OSError, match="bad sector"):
        drain_backlog(warehouse, landing, batch_size=1)
    assert warehouse.progress().cursor == SECOND
    assert get_report_reactions(warehouse, 3) == ["headache"]


def test_file_count_does_not_grow_with_batch_count(warehouse, landing, landing_dir):
    write_landing_files(
        landing_dir,
        {f"2024-01-05_{i}.json": page(report(i, [("Zol",)])) for i in range(20)},
    )
    assert drain_backlog(warehouse, landing, batch_size=1) == 20
    assert max(len(data_files(warehouse, table)) for table in tables.ALL_TABLES) == 1
    assert rows(warehouse.read(tables.LOADED_FILES), "batch_no") == [
        (i + 1,) for i in range(20)
    ]


def test_drain_backlog_does_not_restage_or_revert_loaded_files(
    warehouse, landing, landing_dir
):
    write_landing_files(
        landing_dir, {FIRST: FILES[FIRST], THIRD: page(report(3, [], [("Newest",)]))}
    )
    load_unseen(warehouse, landing)
    write_landing_files(landing_dir, {SECOND: FILES[SECOND]})
    drain_backlog(warehouse, landing, batch_size=2, batches_at_once=1)
    assert warehouse.progress().cursor == THIRD
    assert count_staged_reports_by_file(warehouse) == {FIRST: 4, SECOND: 1, THIRD: 1}
    assert get_report_reactions(warehouse, 3) == ["newest"]


def test_reports_appended_to_last_page_are_published(spark, warehouse, landing):
    def run_pipeline(num_reports: int) -> dict:
        feed = [
            report(i, [("Zol",)], feed_seq=i, **JANUARY) for i in range(num_reports)
        ]
        ingest_and_load(
            frame(spark, schemas.FEED, feed), landing, warehouse, date(2024, 1, 31)
        )
        return {table: data_files(warehouse, table) for table in tables.ALL_TABLES}

    run_pipeline(3)
    assert run_pipeline(5) == run_pipeline(5)
    for table in (
        tables.EVENT_FACT,
        tables.DRUG_FACT,
        tables.STAGED_REPORTS,
        tables.STAGED_DRUGS,
    ):
        assert warehouse.read(table).count() == 5


def test_late_files_supersede_only_older_versions(warehouse, landing, landing_dir):
    write_landing_files(landing_dir, {FIRST: page(report(1)), THIRD: page(report(2))})
    drain_backlog(warehouse, landing)
    late_page = page(*(report(report_id, [], [("Late",)]) for report_id in (1, 2, 3)))
    write_landing_files(
        landing_dir, {SECOND: late_page, "2024-03-01_0.json": page(report(4))}
    )
    assert rows(load_late(warehouse, landing)) == [
        (1, "updated"),
        (2, "ignored"),
        (3, "inserted"),
    ]
    assert rows(warehouse.star().reactions, "event_id") == [(1,), (3,)]
    assert warehouse.progress().cursor == THIRD


def test_late_load_resolves_versions_once_and_rewrites_only_changed_partitions(
    spark, warehouse, landing, landing_dir, monkeypatch
):
    history_df = frame(
        spark, schemas.EVENTS, [make_event(1), make_event(1), make_event(None)]
    )
    adopt(warehouse, {tables.EVENT_FACT: history_df})
    write_landing_files(landing_dir, {THIRD: page(report(5_000_000))})
    drain_backlog(warehouse, landing)
    files_before = warehouse[tables.EVENT_FACT].files(5)
    late_reports = [
        report(report_id, [], [(None,)])
        for report_id in (1, "01", 2, 2, 5_000_000, "x")
    ]
    late_reports += [report(3, receivedate="soon"), report(4, safetyreportid=None)]
    write_landing_files(landing_dir, {SECOND: page(*late_reports), FIRST: page()})
    monkeypatch.setattr(
        load, "newer_versions", newer_versions_spy := Mock(wraps=load.newer_versions)
    )

    actions_df = load_late(warehouse, landing)
    assert rows(actions_df) == [(1, "updated"), (2, "inserted"), (5_000_000, "ignored")]
    assert rows(warehouse.star().events, "id") == [(None,), (1,), (2,), (5_000_000,)]
    assert rows(warehouse.star().reactions, "event_id", "reaction_name") == [
        (1, None),
        (2, None),
    ]
    assert warehouse.read(tables.REJECTED_REPORTS).count() == 3
    assert (newer_versions_spy.call_count, warehouse[tables.EVENT_FACT].files(5)) == (
        1,
        files_before,
    )


def test_late_file_with_only_stale_versions_is_staged_once(
    warehouse, landing, landing_dir
):
    write_landing_files(landing_dir, {THIRD: page(report(1, [("Zol",)], [("Itch",)]))})
    drain_backlog(warehouse, landing)
    rows_before = [rows(df) for df in warehouse.star()]
    write_landing_files(landing_dir, {FIRST: page(report(1, [("Kor",)], [("Late",)]))})
    assert rows(load_late(warehouse, landing)) == [(1, "ignored")]
    assert rows(load_late(warehouse, landing)) == []
    assert count_staged_reports_by_file(warehouse) == {FIRST: 1, THIRD: 1}
    assert [rows(df) for df in warehouse.star()] == rows_before


def test_stale_versions_and_reruns_do_not_change_rows(warehouse, landing, landing_dir):
    for file_name in (SECOND, FIRST):
        write_landing_files(landing_dir, {file_name: FILES[file_name]})
        load_unseen(warehouse, landing)
    assert rows(warehouse.star().reactions.filter("event_id = 3")) == [
        (3, "headache", "recovered")
    ]
    assert rows(warehouse.star().events, "id") == [(1,), (2,), (3,), (4,)]
    progress_before = warehouse.progress()
    # Simulate a malformed file. It is never staged, so every run treats it as new.
    write_landing_files(landing_dir, {THIRD: "{"})
    load_unseen(warehouse, landing)
    assert warehouse.progress() == progress_before


def test_strict_load_stops_before_first_invalid_batch(warehouse, landing, landing_dir):
    write_landing_files(landing_dir, FILES | {"2024-03-01_0.json": page(report(5))})
    batch_status_df = drain_backlog_strict(warehouse, landing, batch_size=1)
    assert rows(batch_status_df.drop("first_file", "last_file")) == [
        (1, "loaded", 4, 0, 3),
        (2, "loaded", 1, 0, 1),
        (3, "failed", 2, 1, 0),
        (4, "not_run", None, None, 0),
    ]
    assert warehouse.progress().cursor == SECOND
    assert count_staged_reports_by_file(warehouse) == {FIRST: 4, SECOND: 1}


def test_refresh_preserves_ids_and_history_and_rebuild_uses_only_staging(
    spark, warehouse, landing, landing_dir
):
    history_df = frame(
        spark,
        schemas.EVENTS,
        [make_event(1), make_event(77), make_event(77), make_event(None)],
    )
    dimension_df = frame(spark, schemas.INGREDIENTS, [(40, "zol patch", "zolamide")])
    adopt(
        warehouse, {tables.EVENT_FACT: history_df, tables.DRUG_DIMENSION: dimension_df}
    )
    dosage_forms = [("Zol patch", "Zolamide"), ("ZOL gel", "Zolamide")]
    write_landing_files(landing_dir, {FIRST: page(report(1, dosage_forms))})
    load_unseen(warehouse, landing)

    maintenance.refresh(warehouse, NameRules(product=" (patch|gel)"))
    write_landing_files(
        landing_dir, {SECOND: page(report(2, [("Kor gel gel", "Korvane")]))}
    )
    load_unseen(warehouse, landing)
    products = rows(warehouse.star().ingredients, "id", "medicinal_product")
    assert products == [
        (40, "zol patch"),
        (41, "zol gel"),
        (42, "zol"),
        (43, "kor gel"),
    ]
    assert read_with_duckdb(warehouse, tables.DRUG_FACT, "drug_id") == [(42,), (43,)]
    assert rows(warehouse.star().events, "id") == [(None,), (1,), (2,), (77,), (77,)]

    maintenance.rebuild(warehouse)
    assert read_with_duckdb(warehouse, tables.EVENT_FACT, "id") == [(1,), (2,)]
    assert read_with_duckdb(warehouse, tables.DRUG_FACT, "event_id, drug_id") == [
        (1, 2),
        (2, 1),
    ]
    assert read_with_duckdb(warehouse, tables.DRUG_DIMENSION, "id") == [(1,), (2,)]


def test_invalid_regex_is_not_saved_as_name_rule(warehouse):
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE.PATTERN"):
        maintenance.refresh(warehouse, NameRules(product="[unclosed"))
    assert warehouse.progress() == tables.Progress()


def test_compaction_reaches_target_file_size_and_preserves_rows(spark, warehouse):
    reactions_df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS event_id",
        "uuid() AS reaction_name",
        "'' AS reaction_outcome",
    )
    for _ in range(6):
        warehouse[tables.REACTION_FACT].append(reactions_df)
    rows_before = rows(warehouse.read(tables.REACTION_FACT))
    for target_bytes in (1 << 20, 50_000):
        compaction.compact(warehouse, target_bytes)
        file_sizes = data_files(warehouse, tables.REACTION_FACT)
        _smallest, *other_sizes = sorted(file_sizes.values())
        assert (
            max(file_sizes.values()) <= 2 * target_bytes
            and min(other_sizes, default=target_bytes) >= target_bytes / 4
        )
        assert rows(warehouse.read(tables.REACTION_FACT)) == rows_before
    compaction.compact(warehouse, target_bytes)
    assert data_files(warehouse, tables.REACTION_FACT) == file_sizes


def test_repair_passes_quality_checks_and_quarantines_rows_once(
    spark, warehouse, monkeypatch
):
    cases = [
        (make_event(1), ["a"], ["itch", None]),
        (make_event(1), [], []),
        (make_event(1), [], []),
    ]
    cases += [
        (make_event(2, transmission_date=None), ["a"], []),
        (make_event(None), [], ["rash"]),
    ]
    adopt(warehouse, dict(zip(tables.STAR_TABLES, make_star_schema(spark, cases))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "overwrite", lambda *_: 1 / 0)
        maintenance.repair(warehouse)
    for _ in range(2):
        assert rows(maintenance.repair(warehouse), "status") == [("pass",)] * 16
        quarantine_tables = tables.QUARANTINE_TABLES.values()
        assert [
            rows(warehouse.read(table), table.report_key, "reason")
            for table in quarantine_tables
        ] == [
            [(None, "not_null"), (1, "unique"), (1, "unique"), (2, "not_null")],
            [(2, "relationships")],
            [(None, "not_null"), (1, "not_null")],
        ]
    assert read_with_duckdb(warehouse, tables.EVENT_FACT, "id") == [(1,)]


def test_prior_single_fact_merge_does_not_affect_load_output(
    spark, data_root, tmp_path
):
    jobs = all_jobs()
    data_dir = str(data_root / "sf0.001")
    jobs["fact_event"](spark, data_dir, str(tmp_path))
    result_df = jobs["load_warehouse_incremental"](spark, data_dir, str(tmp_path))
    assert_matches_sql(
        result_df.toArrow(), data_dir, cross_check_sql()["load_warehouse_incremental"]
    )


def test_single_fact_merge_leaves_other_facts_unchanged(loaded, warehouse):
    staged = loaded.staging()
    single_table.merge_event_fact(warehouse, staged.reports)
    for _ in range(2):
        single_table.merge_reaction_fact(warehouse, staged)
    assert rows(warehouse.star().events) == rows(loaded.star().events)
    assert rows(warehouse.star().reactions) == rows(loaded.star().reactions)


def test_cleaning_rejects_invalid_rows_or_fails_before_writing(
    spark, loaded, warehouse
):
    reports_df = loaded.staging().reports
    with pytest.raises(
        InvalidReportsError, match=f"1 of 7 reports .* report 1 of {THIRD}"
    ):
        single_table.refresh_cleaned_events(warehouse, reports_df, strict=True)
    assert not warehouse.folder.exists()

    for drug_rows in ([("1",)], [("2",), ("x",)]):
        single_table.refresh_cleaned_drugs(
            warehouse, frame(spark, schemas.STAGED_DRUGS, drug_rows)
        )
    assert rows(warehouse.read(tables.CLEANED_DRUGS), "event_id") == [(2,)]
    assert rows(warehouse.read(tables.REJECTED_DRUGS), "safetyreportid") == [("x",)]


@pytest.mark.parametrize(
    "name",
    [
        "load_warehouse_incremental",
        "ingest_and_load",
        "rebuild_warehouse",
        "fact_event_drug",
    ],
)
def test_job_is_idempotent(spark, data_root, tmp_path, name):
    job = all_jobs()[name]
    data_dir = str(data_root / "sf0.001")
    first_run, second_run = (
        rows(job(spark, data_dir, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run


def test_adopt_rejects_non_empty_target_table(loaded):
    with pytest.raises(ValueError, match="not empty"):
        adopt(loaded, {tables.EVENT_FACT: loaded.star().events})
