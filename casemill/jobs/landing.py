"""Jobs that ingest, list and audit files in the landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs.workspace import Workspace
from casemill.operators import manifest as files
from casemill.operators.manifest import DEFAULT_BATCH_SIZE
from casemill.plans.ingest import DEFAULT_FIRST_DAY, ingest
from casemill.quality import landing

# As-of date of the dataset snapshot; later reports are not yet available from the feed.
SNAPSHOT_DAY = date(2026, 6, 30)


def ingest_daily_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Ingest the feed as daily JSON pages of 100 reports and read back the landed reports."""
    workspace = Workspace(spark, data_dir, work_dir)
    ingest(workspace.data.table("feed_reports"), workspace.bronze, last_day, first_day)
    return landing.read_landed_reports(workspace.bronze)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder's data files with the date and page parsed from each file name."""
    listing = Workspace(spark, data_dir).restored_bronze().listing()
    return files.build_manifest(listing).select(
        "file_name", "file_date", "page", "extension"
    )


def _pending(workspace: Workspace) -> DataFrame:
    manifest = files.build_manifest(workspace.restored_bronze().listing())
    return files.get_pending_files(manifest, workspace.data.cursor("load").last_file)


def next_file_batch(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the next batch of files after the saved cursor, ordered by date and page."""
    batch = files.get_first_batch(_pending(Workspace(spark, data_dir)), batch_size)
    batched_files = files.assign_batches(batch, batch_size)
    return batched_files.select("file_name", "file_date", "page", "batch_pos")


def plan_backlog_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split the backlog into batches and return each with the cursor it saves on completion."""
    pending = _pending(Workspace(spark, data_dir))
    return files.summarize_batches(files.assign_batches(pending, batch_size))


def skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List page files not yet in staging, flagging late-arriving files behind the cursor."""
    workspace = Workspace(spark, data_dir)
    manifest = files.build_manifest(workspace.restored_bronze().listing())
    behind_cursor = ~files.is_after_cursor(workspace.data.cursor("load").last_file)
    loaded_files = (
        workspace.data.table("staged_reports").select("source_file").distinct()
    )
    new_files = files.get_new_files(manifest, loaded_files)
    return new_files.select(
        "file_name", "file_date", "page", behind_cursor.alias("behind_cursor")
    )


def scan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each JSON file's status and contents; a malformed file does not affect others."""
    return landing.scan_summary(Workspace(spark, data_dir).restored_bronze())


def page_field_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all source fields, declared or not, and when each was first and last seen."""
    return landing.field_usage(Workspace(spark, data_dir).restored_bronze())


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's missing or unreadable pages, which need to be downloaded again."""
    return landing.page_gaps(Workspace(spark, data_dir).restored_bronze())
