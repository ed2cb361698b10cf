"""Report version deduplication. An invalid revision never supersedes a valid version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct

from casemill.functions.codes import decode_flag
from casemill.functions.file_names import file_order
from casemill.functions.parsing import parse_compact_date
from casemill.operators.validate import is_valid, report_id
from casemill.runtime import built_once, prevent_broadcast
from casemill.schemas import VERSION_KEY


@built_once
def version_order() -> Column:
    """Return the sort key for staged versions: file order, then position in the file."""
    return struct(file_order(col("source_file")).alias("file"), "report_pos")


def get_valid_versions(reports: DataFrame) -> DataFrame:
    """Return the valid staged reports with a numeric ``id`` and a ``version`` sort key."""
    return reports.filter(is_valid()).withColumns(
        {"id": report_id(), "version": version_order()}
    )


def get_feed_versions(feed: DataFrame) -> DataFrame:
    """Return valid feed records as ``id``, ``version``, ``serious`` and arrays of raw names.

    ``version`` sorts by transmission date (nulls first), then by feed sequence.
    """
    version = struct(coalesce("transmissiondate", lit("")).alias("day"), "feed_seq")
    return (
        feed.selectExpr("*", "patient.*")
        .filter(is_valid())
        .select(
            report_id().alias("id"),
            version.alias("version"),
            decode_flag(col("serious")).alias("serious"),
            col("drug.activesubstance.activesubstancename").alias("substances"),
            col("reaction.reactionmeddrapt").alias("reactions"),
        )
    )


def keep_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest ``version`` for each ``id``.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavily revised
    report to one row per task before the shuffle.
    """
    value_cols_sql = ", ".join(name for name in versions.columns if name != "id")
    latest_row = expr(f"max_by(struct({value_cols_sql}), version) AS chosen")
    return versions.groupBy("id").agg(latest_row).selectExpr("id", "chosen.*")


def get_current_versions(reports: DataFrame) -> DataFrame:
    """Return the latest valid staged row for each report, with its numeric ``id``."""
    return keep_latest_versions(get_valid_versions(reports)).drop("version")


def filter_entries_by_version(
    entries: DataFrame, versions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the staged drug or reaction rows that belong to the given report versions.

    If both inputs are already partitioned by the ``within`` columns, the join needs no shuffle.
    When ``within`` is set, ``versions`` must have only one row per version.
    """
    join_keys = [*within, *VERSION_KEY]
    # Spark would push a semi join below the repartition and shuffle for both.
    return entries.join(
        prevent_broadcast(versions.select(join_keys)),
        join_keys,
        "inner" if within else "left_semi",
    )


def newer_versions(reports: DataFrame, published: DataFrame) -> DataFrame:
    """Return current staged versions, excluding reports already published from a later file.

    Files are always loaded in full, so a published version from the same file is treated as stale.
    Only versions from the batch's first day or later can supersede a staged one. That predicate is
    pushed down to the Parquet scan, so loading on-time files skips nearly all of the history.
    """
    versions = get_current_versions(reports)
    first_day = reports.selectExpr("left(min(source_file), 10)").scalar()
    recent_published = published.filter(col("source_file") >= first_day).select(
        col("id").alias("published_id"),
        file_order(col("source_file")).alias("published_file"),
    )
    is_superseded = file_order(col("source_file")) < col("published_file")
    return versions.join(
        prevent_broadcast(recent_published),
        expr("id = published_id") & is_superseded,
        "left_anti",
    )


def summarize_versions(reports: DataFrame) -> DataFrame:
    """Return each report's version count and the location and attributes of its current version."""
    version_details = struct(
        "source_file",
        "report_pos",
        parse_compact_date(col("transmissiondate")).alias("transmission_date"),
        decode_flag(col("serious")).alias("serious"),
    )
    return (
        get_valid_versions(reports)
        .select("id", "source_file", "report_pos", "transmissiondate", "serious")
        .distinct()
        .select(
            "id", version_details.alias("described"), version_order().alias("version")
        )
        .groupBy("id")
        .agg(
            max_by("described", "version").alias("chosen"), count("*").alias("versions")
        )
        .select("id", "chosen.*", "versions")
    )
