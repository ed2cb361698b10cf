"""Jobs that replay a dataset through the streaming queries and return their final results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, unix_seconds

from casemill.analytics.published import published_reports
from casemill.jobs.workspace import Workspace
from casemill.sources.warehouse import REACTION_FACT
from casemill.streaming import counts
from casemill.streaming.alerts import SignalAlerts
from casemill.streaming.loader import start_loading
from casemill.streaming.tables import RunningCounts, replay_as_stream


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream incoming page files into the star schema; return one row per reaction fact.

    Archived files are replayed in two groups, split by arrival time, so late files arrive out of
    order. The stream processes the first group, stops, and resumes from its checkpoint for the
    second.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    warehouse = workspace.warehouse()
    archive = workspace.data.table("bronze_files")
    arrival_time = unix_seconds("landed_at")
    is_early = arrival_time <= lit(archive.select(avg(arrival_time)).first()[0])
    for arrival_filter in (is_early, ~is_early):
        workspace.bronze.write_files(archive.filter(arrival_filter))
        start_loading(
            warehouse, workspace.bronze, files_per_increment
        ).awaitTermination()
    reports = published_reports(warehouse).withColumnRenamed("id", "event_id")
    return reports.join(warehouse.read(REACTION_FACT), "event_id", "left").select(
        "event_id",
        "reaction_name",
        "reaction_outcome",
        "source_file",
        "serious",
        "drug_rows",
    )


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly report counts from a stream of reports and their revisions."""
    workspace = Workspace(spark, data_dir)
    reports = replay_as_stream(workspace.data.table("staged_reports"))
    return RunningCounts(reports, counts.MONTHLY_VOLUME, workspace.folder).catch_up()


def stream_substance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain report counts per substance from the stream of nested reports."""
    workspace = Workspace(spark, data_dir)
    feed = replay_as_stream(workspace.data.table("feed_reports"))
    return RunningCounts(feed, counts.SUBSTANCE_COUNTS, workspace.folder).catch_up()


def stream_co_reported_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain substance pair counts in serious reports, retracting pairs removed by revisions."""
    workspace = Workspace(spark, data_dir)
    feed = replay_as_stream(workspace.data.table("feed_reports"))
    return RunningCounts(
        feed, counts.CO_REPORTED_SUBSTANCES, workspace.folder
    ).catch_up()


def stream_signal_alerts(
    spark: SparkSession, data_dir: str, min_reports: int = 3, min_ror_lower: float = 1.0
) -> DataFrame:
    """Raise and retract signal alerts as reports stream in, and return the active alerts."""
    workspace = Workspace(spark, data_dir)
    feed = replay_as_stream(workspace.data.table("feed_reports"))
    return SignalAlerts(feed, workspace.folder, min_reports, min_ror_lower).catch_up()


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Monitor report counts and unexpected, malformed and late files by arrival date."""
    workspace = Workspace(spark, data_dir)
    files = replay_as_stream(workspace.data.table("bronze_files"))
    return RunningCounts(
        files, counts.build_landing_activity_spec(late_after_days), workspace.folder
    ).catch_up()
