"""Process a landing folder's backlog in bounded batches, resuming from the warehouse cursor."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from casemill.operators.manifest import (
    DEFAULT_BATCH_SIZE,
    assign_batches,
    is_after_cursor,
    build_manifest,
    get_pending_files,
    summarize_batches,
    get_new_files,
)
from casemill.operators.validate import InvalidReportsError
from casemill.plans.ingest import DEFAULT_FIRST_DAY, ingest
from casemill.plans.load import load_pages, load_unseen
from casemill.runtime import checkpoint_reliably, prevent_broadcast, stored
from casemill.sources import warehouse as tables
from casemill.sources.folder import Folder
from casemill.sources.pages import filter_page_files, read_pages
from casemill.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# A small batch underutilizes the cluster, so this many batches share Spark jobs and writes.
DEFAULT_BATCHES_PER_MERGE = 32
# Revisions make a merge rewrite most of the fact tables. Each merge takes one batch per this many
# bytes of fact data, which keeps the total rewrite cost proportional to the backlog.
_FACT_BYTES_PER_BATCH = 4 << 10


def drain_backlog(
    warehouse: Warehouse,
    landing: Folder,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
    strict: bool = False,
) -> int:
    """Load the files after the saved cursor in batches and return the number of batches.

    The cursor is saved only after its batch is published. A failed group of batches is retried at
    half the size, so an error in batch n is raised with all earlier batches published and the
    cursor at batch n - 1. Calling this again resumes from there without rereading completed
    batches. In ``strict`` mode an invalid report also fails its batch; that error identifies the
    batch, so no bisection is needed.

    Unless ``batches_at_once`` is set, the number of batches per merge grows with the size of the
    fact tables.

    Files that are already loaded are skipped. Late-arriving files behind the cursor are handled
    by :func:`casemill.plans.load.load_late`.
    """
    backlog = _materialize_backlog(_pending(warehouse, landing), batch_size)
    return _drain_batches(warehouse, landing, backlog, batches_at_once, strict)


def _pending(warehouse: Warehouse, landing: Folder) -> DataFrame:
    return get_pending_files(
        build_manifest(landing.listing()), warehouse.progress().cursor
    )


def _materialize_backlog(files: DataFrame, batch_size: int) -> DataFrame:
    """Assign batch numbers once and materialize in order, so batch filters can skip other data."""
    return stored(assign_batches(files, batch_size))


def _estimate_batches_per_merge(warehouse: Warehouse) -> int:
    fact_bytes = sum(sum(warehouse[fact].file_sizes()) for fact in tables.FACT_TABLES)
    return max(DEFAULT_BATCHES_PER_MERGE, fact_bytes // _FACT_BYTES_PER_BATCH)


def _find_first_invalid_batch(files: DataFrame, error: Exception) -> int | None:
    """Return the number of the first batch with an invalid report, if the error identifies one."""
    if not isinstance(error, InvalidReportsError):
        return None
    return (
        files.filter(col("file_name") == error.first_file)
        .agg(F.min("batch_no"))
        .first()[0]
    )


def _drain_batches(
    warehouse: Warehouse,
    landing: Folder,
    backlog: DataFrame,
    batches_at_once: int | None,
    strict: bool,
) -> int:
    if batches_at_once is not None and batches_at_once < 1:
        raise ValueError(
            f"At least 1 batch must be taken at once, not {batches_at_once}."
        )
    num_completed = 0
    batches_per_merge = batches_at_once
    invalid_batch = None
    while True:
        end_batch = num_completed + (
            batches_per_merge or _estimate_batches_per_merge(warehouse)
        )
        if invalid_batch is not None and num_completed < invalid_batch:
            end_batch = min(end_batch, max(num_completed + 1, invalid_batch - 1))
        files = backlog.filter(col("batch_no").between(num_completed + 1, end_batch))
        last_batch, cursor = files.selectExpr(
            "max(batch_no)", "max(order).name"
        ).first()
        if last_batch is None:
            return num_completed
        try:
            new_files = checkpoint_reliably(
                get_new_files(files, warehouse.read(tables.LOADED_FILES))
            )
            load_pages(warehouse, read_pages(landing, new_files), strict)
        except Exception as error:
            if last_batch == num_completed + 1:
                raise
            invalid_batch = _find_first_invalid_batch(files, error)
            if invalid_batch is None:
                batches_per_merge = (last_batch - num_completed) // 2
                _log.warning(
                    "Trying %d batches at once after %s",
                    batches_per_merge,
                    type(error).__name__,
                )
        else:
            warehouse.save_progress(cursor=cursor)
            num_completed = last_batch
            _log.info(
                "Published up to batch %d; the cursor is now %s", num_completed, cursor
            )


def drain_backlog_strict(
    warehouse: Warehouse,
    landing: Folder,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
) -> DataFrame:
    """Load pending pages until a batch has an invalid report, and return the status of each batch.

    The validation failure is reported rather than raised: each batch is ``loaded``, ``failed`` or
    ``not_run``. ``published_reports`` counts the reports whose current version came from the batch.
    """
    files = _materialize_backlog(
        filter_page_files(_pending(warehouse, landing)), batch_size
    )
    failed_report_count = failed_invalid_count = None
    try:
        _drain_batches(warehouse, landing, files, batches_at_once, strict=True)
    except InvalidReportsError as error:
        _log.warning("The load stopped: %s", error)
        failed_report_count, failed_invalid_count = error.reports, error.invalid_reports

    def sum_by_batch(file_counts: DataFrame, count_col: str) -> DataFrame:
        joined = files.join(
            prevent_broadcast(file_counts.toDF("file_name", count_col)), "file_name"
        )
        return joined.groupBy("batch_no").agg(F.sum(count_col).alias(count_col))

    staged_counts = warehouse.read(tables.LOADED_FILES).select("source_file", "reports")
    published_counts = (
        warehouse.read(tables.REPORT_VERSIONS).groupBy("source_file").count()
    )
    failed_batch = (
        files.filter(is_after_cursor(warehouse.progress().cursor))
        .agg(F.min("batch_no"))
        .first()[0]
    )
    is_failed = col("batch_no") == failed_batch
    is_not_run = col("batch_no") > lit(failed_batch)

    def choose_by_status(
        if_failed: object, if_not_run: object, if_loaded: object
    ) -> Column:
        return (
            when(is_failed, if_failed).when(is_not_run, if_not_run).otherwise(if_loaded)
        )

    return (
        summarize_batches(files)
        .join(sum_by_batch(staged_counts, "staged"), "batch_no", "left")
        .join(sum_by_batch(published_counts, "published"), "batch_no", "left")
        .select(
            "batch_no",
            "first_file",
            col("cursor_after").alias("last_file"),
            choose_by_status("failed", "not_run", "loaded").alias("status"),
            choose_by_status(failed_report_count, None, zeroifnull("staged")).alias(
                "reports"
            ),
            choose_by_status(failed_invalid_count, None, 0)
            .cast("bigint")
            .alias("invalid_reports"),
            zeroifnull("published").alias("published_reports"),
        )
    )


def ingest_and_load(
    feed: DataFrame,
    landing: Folder,
    warehouse: Warehouse,
    last_day: date,
    first_day: date = DEFAULT_FIRST_DAY,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_at_once: int | None = None,
) -> int:
    """Run the full pipeline: ingest the feed as pages and, once that succeeds, load them all.

    Both steps resume from their saved progress. Returns the number of batches after the cursor.
    """
    is_resumed = (
        warehouse.holds(tables.LOADED_FILES) or warehouse.progress().cursor is not None
    )
    ingest(feed, landing, last_day, first_day)
    num_batches = drain_backlog(warehouse, landing, batch_size, batches_at_once)
    if is_resumed:
        # Ingestion resumes at its last page, which may have grown since the cursor passed it.
        load_unseen(warehouse, landing, changed=True)
    return num_batches
