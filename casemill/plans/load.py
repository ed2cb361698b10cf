"""Load JSON pages through staging and cleaning into the star schema.

All load modes call :func:`load_pages`, so they can be mixed freely on one warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from casemill.operators.flatten import flatten, flatten_reports
from casemill.operators.manifest import (
    get_changed_files,
    is_after_cursor,
    build_manifest,
    get_new_files,
)
from casemill.operators.merge import IGNORED, INSERTED, UPDATED
from casemill.operators.validate import get_rejected_reports, report_id, require_valid
from casemill.operators.versions import get_current_versions, newer_versions
from casemill.plans.publish import Release
from casemill.runtime import (
    checkpoint_reliably,
    releasing_scratch,
    run_concurrently,
    prevent_broadcast,
    stored,
)
from casemill.schemas import Staging
from casemill.sources import warehouse as tables
from casemill.sources.folder import Folder
from casemill.sources.pages import explode_reports, read_pages
from casemill.sources.warehouse import BY_FILE_MONTH, Table, Warehouse

# Tables that a load appends to, per source file.
_APPEND_TABLES = (*tables.STAGING_TABLES, tables.REJECTED_REPORTS)
_FILE_METADATA_COLUMNS = ["size", "modified_at", "batch_no"]


class WarehouseNotEmptyError(ValueError):
    """Raised when importing into a warehouse table that already contains data."""


def adopt(
    warehouse: Warehouse,
    source_tables: dict[Table, DataFrame],
    cursor: str | None = None,
) -> None:
    """Initialize warehouse tables by importing externally built ones as is, without validation.

    The source files of imported staging rows are marked as loaded, and the next load publishes
    their reports.
    """
    if non_empty_tables := [
        table.full_name for table in source_tables if warehouse.holds(table)
    ]:
        raise WarehouseNotEmptyError(
            f"{non_empty_tables[0]} in {warehouse.folder.uri} is not empty."
        )
    if tables.STAGED_REPORTS in source_tables:
        source_tables = source_tables | {
            tables.LOADED_FILES: _build_file_records(
                source_tables[tables.STAGED_REPORTS]
            )
        }
        warehouse.save_progress(staging_pending=True)
    if cursor is not None:
        warehouse.save_progress(cursor=cursor)
    copy_tasks = [
        partial(warehouse[t].copy_from, df.to(t.schema))
        for t, df in source_tables.items()
    ]
    run_concurrently(warehouse.spark, *copy_tasks)


@releasing_scratch()
def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    strict: bool = False,
    release: Release | None = None,
) -> None:
    """Load parsed pages as one batch, together with any staged rows that are still unpublished.

    Pages may arrive in any order: a report's version is published unless an earlier load published
    one from a later file. Reloading a page replaces its staged rows. Invalid reports are written
    to ``silver.rejected_reports``; in ``strict`` mode they raise before anything is written. Empty
    pages are not recorded, so they are still loaded if downloaded again.

    Files are marked as loaded last, which makes retries idempotent: after a failure they still
    count as new, and reloading them produces the same tables as an uninterrupted run.

    A caller that has just selected the versions to publish can pass them as ``release``.
    """
    metadata_cols = [name for name in _FILE_METADATA_COLUMNS if name in pages.columns]
    # All tables share one pass over the JSON, and each reads only its own columns of the result.
    reports = stored(explode_reports(pages, metadata_cols))
    incoming = flatten(reports)
    staging_pending = warehouse.progress().staging_pending
    if strict:
        require_valid(incoming.reports)
        if staging_pending:
            require_valid(warehouse.read(tables.STAGED_REPORTS))
    months, ranges, reloaded_months = _get_affected_partitions(
        warehouse, incoming.reports
    )
    if not months:
        publish_pending(warehouse)
        return

    stale_months = {*warehouse.progress().unfinished_months, *reloaded_months}
    warehouse.save_progress(unfinished_months=sorted({*stale_months, *months}))
    if stale_months:
        _delete_stale_staging_rows(warehouse, stale_months, incoming.reports)
    appends = zip(
        _APPEND_TABLES, (*incoming, get_rejected_reports(incoming.reports)), strict=True
    )
    append_tasks = [partial(warehouse[table].append, df) for table, df in appends]
    if staging_pending:
        run_concurrently(warehouse.spark, *append_tasks)
        publish_pending(warehouse)
    elif release is not None:
        run_concurrently(
            warehouse.spark, partial(release.publish, incoming), *append_tasks
        )
    else:
        run_concurrently(
            warehouse.spark,
            partial(_publish_newer_versions, warehouse, incoming, ranges),
            *append_tasks,
        )
    warehouse[tables.LOADED_FILES].append(_build_file_records(reports))
    warehouse.save_progress(unfinished_months=[])


def publish_pending(warehouse: Warehouse) -> Release | None:
    """Publish imported staging data, unless a load has already done so.

    If no version was published before, the release contains all current staged versions. In that
    case it is returned, so a subsequent refresh can skip version selection.
    """
    if not warehouse.progress().staging_pending:
        return None
    staged = warehouse.staging()
    is_first_publish = not warehouse.holds(tables.REPORT_VERSIONS)
    release, _ = run_concurrently(
        warehouse.spark,
        lambda: _publish_newer_versions(warehouse, staged),
        lambda: warehouse[tables.REJECTED_REPORTS].overwrite(
            get_rejected_reports(staged.reports)
        ),
    )
    warehouse.save_progress(staging_pending=False)
    return release if is_first_publish else None


def load_unseen(
    warehouse: Warehouse, landing: Folder, strict: bool = False, changed: bool = False
) -> None:
    """Load all new page files as one batch, including late-arriving ones.

    Handles both initial and incremental loads, and is idempotent. With ``changed``, it also
    reloads pages that were modified since they were loaded.
    """
    listing = landing.listing()
    loaded_files = warehouse.read(tables.LOADED_FILES)
    files = get_new_files(listing, loaded_files)
    if changed:
        files = files.unionByName(get_changed_files(listing, loaded_files))
    load_pages(warehouse, read_pages(landing, checkpoint_reliably(files)), strict)


def load_late(warehouse: Warehouse, landing: Folder) -> DataFrame:
    """Load new pages that arrived behind the cursor, without moving the cursor.

    Returns each ``id`` with a valid version in those pages. ``late_action`` says whether it was
    inserted, updated existing rows, or was ignored because a later version is published.
    """
    new_files = get_new_files(
        build_manifest(landing.listing()), warehouse.read(tables.LOADED_FILES)
    )
    late_files = checkpoint_reliably(
        new_files.filter(~is_after_cursor(warehouse.progress().cursor))
    )
    pages = checkpoint_reliably(read_pages(landing, late_files).drop("body"))
    reports = flatten_reports(explode_reports(pages))
    # Select versions once for both the actions and the load, which skips unaffected id ranges.
    release = Release(
        warehouse, newer_versions(reports, warehouse.read(tables.REPORT_VERSIONS))
    )
    newer_events = release.events
    existing_events = release.held_by(tables.EVENT_FACT)
    action = (
        when(isnull("newer"), IGNORED).when(col("known"), UPDATED).otherwise(INSERTED)
    )
    actions = stored(
        get_current_versions(reports)
        .join(
            prevent_broadcast(newer_events.selectExpr("id", "true AS newer")),
            "id",
            "left",
        )
        .join(
            prevent_broadcast(existing_events.selectExpr("id", "true AS known")),
            "id",
            "left",
        )
        .select("id", action.alias("late_action"))
    )
    load_pages(warehouse, pages, release=release)
    return actions


def _publish_newer_versions(
    warehouse: Warehouse, staged: Staging, ranges: list[int] | None = None
) -> Release:
    published = warehouse[tables.REPORT_VERSIONS].read(ranges)
    release = Release(warehouse, newer_versions(staged.reports, published), ranges)
    release.publish(staged)
    return release


def _get_affected_partitions(
    warehouse: Warehouse, reports: DataFrame
) -> tuple[list[int], list[int], list[int]]:
    """Return the months and id ranges of incoming reports, and the months of reloaded files."""
    loaded_files = warehouse.read(tables.LOADED_FILES).selectExpr(
        "source_file", "true AS is_loaded"
    )
    month_sql = BY_FILE_MONTH.value
    id_range_sql = tables.EVENT_FACT.partitioning.value
    return (
        reports.select("source_file", report_id().alias("id"))
        .join(prevent_broadcast(loaded_files), "source_file", "left")
        .selectExpr(
            f"collect_set({month_sql})",
            f"collect_set({id_range_sql}) FILTER (WHERE id IS NOT NULL)",
            f"collect_set({month_sql}) FILTER (WHERE is_loaded)",
        )
        .first()
    )


def _delete_stale_staging_rows(
    warehouse: Warehouse, months: set[int], incoming_reports: DataFrame
) -> None:
    """Delete rows in the given months whose files were partially loaded or are being reloaded."""
    loaded_files = warehouse[tables.LOADED_FILES]
    incoming_files = incoming_reports.select("source_file").distinct()
    loaded_files.overwrite(
        loaded_files.read(months).join(incoming_files, "source_file", "left_anti"),
        months,
    )

    def delete_stale_rows(table: Table) -> None:
        committed_rows = (
            warehouse[table]
            .read(months)
            .join(loaded_files.read(months), "source_file", "semi")
        )
        warehouse[table].overwrite(committed_rows, months)

    run_concurrently(
        warehouse.spark,
        *[partial(delete_stale_rows, table) for table in _APPEND_TABLES],
    )


def _build_file_records(reports: DataFrame) -> DataFrame:
    """Build one ``LOADED_FILES`` row per source file. Missing metadata columns are null."""
    metadata_cols = [name for name in _FILE_METADATA_COLUMNS if name in reports.columns]
    file_counts = reports.groupBy("source_file", *metadata_cols).agg(
        count("*").alias("reports")
    )
    return file_counts.to(tables.LOADED_FILES.schema)
