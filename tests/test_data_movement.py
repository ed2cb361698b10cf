"""Tests for broadcasts, shuffles and recomputation during loads. All test data is synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from casemill import schemas
from casemill.analytics.published import published_reports
from casemill.functions.names import NameRules
from casemill.jobs import loads
from casemill.models import imputation
from casemill.operators import id_blocks, id_sets
from casemill.operators.clean import clean_drugs, clean_reactions
from casemill.operators.dimension import build_new_ingredients
from casemill.operators.manifest import get_new_files
from casemill.operators.merge import upsert
from casemill.operators.versions import get_current_versions, newer_versions
from casemill.plans import (
    backlog,
    compaction,
    ingest,
    maintenance,
    publish,
    single_table,
)
from casemill.plans.load import adopt, load_unseen, publish_pending
from casemill.plans.publish import Release
from casemill.runtime import get_shuffle_partitions, stored
from casemill.schemas import Staging
from casemill.sources import warehouse as tables
from casemill.streaming import loader
from tests.helpers import make_event, frame, write_landing_files, page, report, rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_single_report_files(count: int) -> dict[str, str]:
    return {f"2024-01-05_{i}.json": page(report(i)) for i in range(count)}


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    df_class = type(spark.range(0))
    captured_plans = []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def capture_plan(df: DataFrame) -> DataFrame:
        captured_plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    return captured_plans


def test_published_reports_avoids_broadcast(spark, warehouse):
    warehouse[tables.EVENT_FACT].append(frame(spark, schemas.EVENTS, [make_event(1)]))
    warehouse[tables.REACTION_FACT].append(
        frame(spark, schemas.REACTIONS, [(1, "itch")])
    )
    warehouse[tables.REPORT_VERSIONS].append(
        frame(spark, schemas.REPORT_VERSIONS, [(1, "a")])
    )
    assert "Broadcast" not in get_executed_plan(
        published_reports(warehouse, loaded_only=True)
    )


@pytest.mark.parametrize("at_once, merges", [({}, 1), ({"batches_at_once": 32}, 2)])
def test_batches_per_merge_scale_with_warehouse_size(
    spark, warehouse, landing, landing_dir, monkeypatch, at_once, merges
):
    history_df = spark.range(10_000).selectExpr(
        "id AS event_id", "uuid() AS reaction_name"
    )
    warehouse[tables.REACTION_FACT].append(history_df.to(schemas.REACTIONS))
    write_landing_files(landing_dir, make_single_report_files(40))
    monkeypatch.setattr(backlog, "load_pages", load_mock := Mock())
    assert backlog.drain_backlog(warehouse, landing, batch_size=1, **at_once) == 40
    assert load_mock.call_count == merges


def test_exclude_ids_removes_exactly_the_bitmap_ids(spark):
    excluded_ids = [-(2**63), -4097, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]
    other_ids = [None, -4096, -64, -2, 1, 1, 31, 62, 65, 127, 8192, 2**63 - 2]
    bitmap = id_sets.build_id_bitmap(
        frame(spark, "id long", [(i,) for i in [*excluded_ids, None, 0]])
    )
    existing_df = frame(
        spark, "event_id long", [(i,) for i in excluded_ids + other_ids]
    )
    assert rows(id_sets.exclude_ids(existing_df, "event_id", bitmap)) == [
        (i,) for i in other_ids
    ]


@pytest.mark.parametrize(
    "files, bitmap_rows, shuffles", [(1, 9, False), (17, 9, True), (1, 0, True)]
)
def test_merge_shuffles_history_only_for_many_files_or_sparse_ids(
    spark, warehouse, plans, monkeypatch, files, bitmap_rows, shuffles
):
    history_df = spark.range(0, 34, numPartitions=files).to(schemas.EVENTS)
    warehouse[tables.EVENT_FACT].overwrite(history_df, laid_out=True)
    monkeypatch.setattr(id_sets, "_MAX_BITMAP_ROWS", bitmap_rows)
    single_table.merge_event_fact(
        warehouse, frame(spark, schemas.STAGED_REPORTS, [("7",)])
    )
    assert ("Exchange hashpartitioning" in plans[-1]) == shuffles
    expected = [(i, False if i == 7 else None) for i in range(34)]
    assert rows(warehouse.star().events, "id", "serious") == expected


def test_large_backlog_streams_in_larger_micro_batches_with_bounded_partitions(
    warehouse, landing, landing_dir, monkeypatch
):
    write_landing_files(landing_dir, make_single_report_files(2100))
    batch_stats = []

    def record_batch_stats(_warehouse, pages_df: DataFrame) -> None:
        batch_stats.append((pages_df.count(), pages_df.rdd.getNumPartitions()))

    monkeypatch.setattr(loader, "load_pages", record_batch_stats)
    loader.start_loading(warehouse, landing).awaitTermination()
    assert [num_files for num_files, _ in batch_stats] == [1050, 1050]
    assert max(
        num_partitions for _, num_partitions in batch_stats
    ) <= get_shuffle_partitions(warehouse.spark)


def make_two_version_staging(spark) -> Staging:
    """Build staging data with a superseded and a current version of report 1, plus orphan rows."""
    old, new, orphan = (
        {
            "safetyreportid": report_id,
            "source_file": "2024-01-05_0.json",
            "report_pos": position,
        }
        for report_id, position in [("1", 0), ("1", 1), ("01", 1)]
    )
    keyed_names = [
        (old, "Old"),
        (new, "Zol"),
        (new, "ZOL"),
        (orphan, "Lost"),
        ({}, "Lost"),
    ]
    entries = [
        key | {"medicinalproduct": name, "reactionmeddrapt": name}
        for key, name in keyed_names
    ]
    return Staging(
        stored(frame(spark, schemas.STAGED_REPORTS, [old, new, new])),
        stored(frame(spark, schemas.STAGED_DRUGS, entries)),
        stored(frame(spark, schemas.STAGED_REACTIONS, entries)),
    )


@pytest.mark.parametrize("block_rows, shuffles", [(100, 2), (1, 4)])
def test_entries_and_versions_are_each_shuffled_once_unless_skewed(
    spark, warehouse, monkeypatch, block_rows, shuffles
):
    monkeypatch.setattr(id_blocks, "_MAX_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(id_blocks, "_MAX_TASK_ROWS", 2)
    staging = make_two_version_staging(spark)
    reports_df = staging.reports.union(
        frame(spark, schemas.STAGED_REPORTS, [("3000000",)])
    )
    release = Release(warehouse, get_current_versions(reports_df))
    for clean, entries_df in [
        (clean_drugs, staging.drugs),
        (clean_reactions, staging.reactions),
    ]:
        cleaned_df = release.cleaned(clean, entries_df)
        assert get_executed_plan(cleaned_df).count("Exchange") == shuffles
        assert [row[:2] for row in rows(cleaned_df)] == [(1, "zol")]


def test_compacts_small_files_without_shuffle(spark, warehouse, plans):
    table = warehouse[tables.EVENT_FACT]
    events_df = spark.range(0, 12, numPartitions=3).selectExpr("id % 2 * 1000000 AS id")
    table.overwrite(events_df.to(schemas.EVENTS), laid_out=True)
    compaction.compact(warehouse)
    assert len(table.file_sizes()) == 2 and rows(table.read(), "id") == rows(events_df)
    assert not [plan for plan in plans if "Exchange" in plan]


@pytest.mark.parametrize(
    "after, changed",
    [
        ([("b", "c", ["d"]), ("a", None), ("a", None)], 0),
        ([("b", "c", ["d"])], 2),
        ([("b", "c", ["d"]), ("a", None), (None, "a")], 2),
        ([("b", "c", [None, "d"]), ("a", None)], 3),
    ],
)
def test_count_changed_rows_accounts_for_duplicates_and_null_positions(
    spark, after, changed
):
    schema = "a string, b string, c array<string>"
    before_df = frame(spark, schema, [("a", None), ("a", None), ("b", "c", ["d"])])
    assert rows(
        compaction.count_changed_rows(before_df, frame(spark, schema, after))
    ) == [(changed,)]


def test_strict_load_finds_first_invalid_batch_in_few_attempts(
    warehouse, landing, landing_dir, monkeypatch
):
    invalid_files = {f"2024-01-05_{i}.json": page(report("x")) for i in (7, 10)}
    write_landing_files(landing_dir, make_single_report_files(16) | invalid_files)
    monkeypatch.setattr(
        backlog, "load_pages", load_spy := Mock(wraps=backlog.load_pages)
    )
    batch_statuses = rows(
        backlog.drain_backlog_strict(warehouse, landing, batch_size=1),
        "batch_no",
        "status",
    )
    assert [status for _, status in batch_statuses] == ["loaded"] * 7 + ["failed"] + [
        "not_run"
    ] * 8
    assert load_spy.call_count == 3


@pytest.mark.parametrize("id_range, shuffles", [("id DIV 8", False), ("id % 8", True)])
def test_adopt_shuffles_only_if_rows_are_not_clustered_by_id_range(
    spark, warehouse, plans, id_range, shuffles
):
    events_df = spark.range(0, 64, numPartitions=8).selectExpr(
        f"({id_range}) * 1000000 AS id"
    )
    adopt(warehouse, {tables.EVENT_FACT: events_df})
    assert ("Exchange" in plans[-1]) == shuffles
    assert len(warehouse[tables.EVENT_FACT].file_sizes()) == 8
    assert rows(warehouse.star().events, "id") == rows(events_df)


def test_imputation_shuffles_ids_instead_of_long_names(spark, monkeypatch):
    original_one_edit_groups = imputation.one_edit_groups
    member_types = []

    def capture_dtypes(*args, **kwargs) -> DataFrame:
        groups_df = original_one_edit_groups(*args, **kwargs)
        member_types.append(groups_df.dtypes)
        return groups_df

    monkeypatch.setattr(imputation, "one_edit_groups", capture_dtypes)
    name = "zolvex" * 300
    drugs_df = frame(
        spark, schemas.STAGED_DRUGS, [("1", name, "zolamide"), ("2", name + "x")]
    )
    assert rows(imputation.impute_missing_substance(drugs_df)) == [
        (name + "x", 1, 0, "zolamide", 0.5)
    ]
    assert member_types == [[("members", "array<bigint>")]]


def count_id_range_shuffles(plans: list[str]) -> int:
    return sum(plan.count("Exchange hashpartitioning(id_range") for plan in plans)


@pytest.mark.parametrize("dimension_bytes, expected", [(1 << 20, 1), (0, 2)])
def test_rebuild_reshuffles_drug_facts_only_if_dimension_exceeds_broadcast_limit(
    spark, warehouse, plans, monkeypatch, dimension_bytes, expected
):
    monkeypatch.setattr(publish, "_MAX_BROADCAST_DIMENSION_BYTES", dimension_bytes)
    maintenance.rebuild(warehouse, make_two_version_staging(spark))
    assert count_id_range_shuffles(plans) == expected
    assert rows(warehouse.star().drugs, "event_id", "drug_id") == [(1, 1)]


def test_ingestion_avoids_broadcast(spark):
    feed_df = stored(frame(spark, schemas.FEED, [report(1, feed_seq=1)]))
    assignment_df = stored(
        feed_df.selectExpr("feed_seq", "DATE '2024-01-05' AS day", "0L AS page")
    )
    assert "Broadcast" not in get_executed_plan(
        ingest.render_pages(feed_df, assignment_df)
    )


def test_incremental_batch_does_not_broadcast_existing_files_versions_or_names(
    spark, plans
):
    versions_df = stored(
        frame(spark, schemas.REPORT_VERSIONS, [(1, "2024-01-05_0.json")])
    )
    ingredients_df = stored(frame(spark, schemas.INGREDIENTS, [(1, "zol", "zolamide")]))
    files_df = versions_df.selectExpr("source_file AS file_name")
    assert "Broadcast" not in get_executed_plan(get_new_files(files_df, versions_df))
    assert "Broadcast" not in get_executed_plan(
        newer_versions(make_two_version_staging(spark).reports, versions_df)
    )
    assert rows(build_new_ingredients(ingredients_df, ingredients_df)) == []
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_upsert_does_not_broadcast_incoming_keys(spark):
    drugs_df = make_two_version_staging(spark).drugs
    merged_df = upsert(
        drugs_df, drugs_df, ["safetyreportid", "medicinalproduct"], nulls_match=True
    )
    assert rows(merged_df) == rows(drugs_df)
    assert "Broadcast" not in get_executed_plan(merged_df)


@pytest.mark.parametrize(
    "merge", [single_table.merge_drug_fact, single_table.merge_reaction_fact]
)
def test_child_fact_merge_repartitions_only_reports_by_id_range(
    spark, warehouse, plans, merge
):
    merge(warehouse, make_two_version_staging(spark))
    assert count_id_range_shuffles(plans) == 1
    star = warehouse.star()
    assert rows(star.drugs, "event_id") + rows(star.reactions, "event_id") == [(1,)]


def make_edge_case_staging(spark) -> dict[tables.Table, DataFrame]:
    """Extend the two-version staging data with edge cases.

    Adds a report with a null ID and, in another ID range, one report with no entries and one
    whose entries have null names.
    """
    no_entries, null_name, null_id = (
        {
            "safetyreportid": report_id,
            "source_file": "2024-01-05_1.json",
            "report_pos": position,
        }
        for position, report_id in enumerate(["3000000", "3000001", None])
    )
    extra_records = (
        [no_entries, null_name, null_id],
        [null_name, null_name, null_id],
        [null_name, null_name, null_id],
    )
    return {
        table: staged_df.union(frame(spark, table.schema, records))
        for table, staged_df, records in zip(
            tables.STAGING_TABLES, make_two_version_staging(spark), extra_records
        )
    }


@pytest.mark.parametrize(
    "standing_id, scratch_tables", [(5_000_000, 1), (None, 1), (2, 3)]
)
def test_cleaned_entries_are_materialized_only_if_id_ranges_overlap_existing_rows(
    spark, warehouse, monkeypatch, standing_id, scratch_tables
):
    existing_tables = {
        table: frame(spark, table.schema, [(standing_id, "kept")])
        for table in (tables.CLEANED_DRUGS, tables.CLEANED_REACTIONS)
    }
    adopt(warehouse, make_edge_case_staging(spark) | existing_tables)
    monkeypatch.setattr(publish, "stored", stored_spy := Mock(wraps=stored))
    monkeypatch.setattr(
        publish, "plan_tasks", plan_tasks_spy := Mock(wraps=id_blocks.plan_tasks)
    )
    publish_pending(warehouse)

    star = warehouse.star()
    assert rows(star.events, "id") == [(1,), (3_000_000,), (3_000_001,)]
    assert rows(star.ingredients) == [(1, "unknown", "unknown"), (2, "zol", "unknown")]
    assert rows(star.drugs, "event_id", "drug_id") == [(1, 2), (3_000_001, 1)]
    assert rows(star.reactions, "event_id", "reaction_name") == [
        (1, "zol"),
        (3_000_001, None),
    ]
    for table, default_name in zip(existing_tables, ["unknown", None]):
        cleaned_rows = [row[:2] for row in rows(warehouse.read(table))]
        cleaned_rows.remove((standing_id, "kept"))
        assert cleaned_rows == [(1, "zol"), (3_000_001, default_name)]
    assert (stored_spy.call_count, plan_tasks_spy.call_count) == (scratch_tables, 1)


def test_plan_tasks_returns_separate_plan_per_table(spark, monkeypatch):
    monkeypatch.setattr(id_blocks, "_MAX_BLOCK_ROWS", 4)
    monkeypatch.setattr(id_blocks, "_MAX_TASK_ROWS", 2)
    reports_df, skewed_df, balanced_df, empty_df = (
        frame(spark, "id long", [(i,) for i in ids])
        for ids in ([1, 250_000, 500_000], [1] * 4, [1, 250_000] + [None] * 5, [])
    )
    assert id_blocks.plan_tasks(reports_df, skewed_df, balanced_df, empty_df) == [
        None,
        [0, 1, 2],
        [0, 0, 1],
    ]


def test_publish_and_refresh_resolve_versions_and_plan_tasks_once(
    spark, data_root, plans, monkeypatch
):
    monkeypatch.setattr(
        publish, "plan_tasks", plan_tasks_spy := Mock(wraps=id_blocks.plan_tasks)
    )
    loads.refresh_warehouse(spark, str(data_root / "sf0.001"))
    assert (sum("max_by" in plan for plan in plans), plan_tasks_spy.call_count) == (
        1,
        1,
    )


def test_refresh_with_reused_versions_matches_full_recompute(spark, warehouse):
    history = {
        tables.EVENT_FACT: frame(
            spark, schemas.EVENTS, [make_event(i) for i in (1, 1, 7, 7, None)]
        ),
        tables.CLEANED_DRUGS: frame(spark, schemas.CLEANED_DRUGS, [(7, "stale")]),
    }
    existing_tables = make_edge_case_staging(spark) | history
    rules = NameRules(product="l$", reaction="^z")
    baseline = tables.Warehouse(warehouse.folder.child("afresh"))
    for target in (warehouse, baseline):
        adopt(target, existing_tables)
        release = publish_pending(target)
        maintenance.refresh(target, rules, None if target is baseline else release)
    assert rows(warehouse.star().drugs, "event_id", "drug_id") == [
        (1, 3),
        (3_000_001, 1),
    ]
    assert rows(warehouse.star().reactions, "reaction_name") == [(None,), ("ol",)]
    for table in tables.ALL_TABLES:
        assert rows(warehouse.read(table)) == rows(
            baseline.read(table)
        ), table.full_name


def test_refresh_recomputes_versions_after_staging_changes(
    spark, warehouse, landing, landing_dir
):
    adopt(warehouse, dict(zip(tables.STAGING_TABLES, make_two_version_staging(spark))))
    release = publish_pending(warehouse)
    write_landing_files(
        landing_dir, {"2024-01-06_0.json": page(report(1, [], [("Mild itch",)]))}
    )
    load_unseen(warehouse, landing)
    maintenance.refresh(warehouse, NameRules(reaction="mild "), release)
    assert rows(warehouse.star().reactions, "event_id", "reaction_name") == [
        (1, "itch")
    ]


def test_publish_pending_returns_none_if_release_may_omit_staged_versions(
    spark, warehouse
):
    newer_version_df = frame(
        spark, schemas.REPORT_VERSIONS, [(1, "2024-02-01_0.json", 0)]
    )
    staged_df = make_two_version_staging(spark).reports
    adopt(
        warehouse,
        {tables.STAGED_REPORTS: staged_df, tables.REPORT_VERSIONS: newer_version_df},
    )
    assert publish_pending(warehouse) is None
