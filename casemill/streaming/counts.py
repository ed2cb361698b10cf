"""Streaming count aggregations over reports and landing files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from casemill.functions.codes import decode_flag
from casemill.functions.file_names import file_date, is_page_file
from casemill.functions.measures import month_of, utc_date
from casemill.functions.names import UNKNOWN, normalize_reaction, normalize_substance
from casemill.functions.parsing import parse_compact_date
from casemill.operators.pairs import generate_cross_pairs, generate_pairs_from_array
from casemill.operators.versions import get_feed_versions, get_valid_versions
from casemill.sources.pages import MALFORMED, parse_pages
from casemill.streaming.tables import CountSpec

# Sentinel for "all substances" or "all reactions" in the marginal totals of the pairing counts.
WILDCARD = ""

_SERIOUS_REPORTS_SQL = "sum(IF(serious, change, 0)) AS serious_reports"


def _get_month_versions(staged_reports: DataFrame) -> DataFrame:
    return get_valid_versions(staged_reports).select(
        "id",
        "version",
        month_of(parse_compact_date(col("transmissiondate"))).alias("month"),
        decode_flag(col("serious")).alias("serious"),
    )


def _sorted_distinct(names: Column) -> Column:
    return sort_array(array_distinct(array_compact(names)))


def _get_substance_versions(feed: DataFrame) -> DataFrame:
    substances = _sorted_distinct(transform("substances", normalize_substance))
    return get_feed_versions(feed).select(
        "id", "version", "serious", substances.alias("substances")
    )


def _get_pairing_versions(feed: DataFrame) -> DataFrame:
    substances = _sorted_distinct(
        array_remove(transform("substances", normalize_substance), UNKNOWN)
    )
    terms = _sorted_distinct(
        array_remove(transform("reactions", normalize_reaction), "")
    )
    return get_feed_versions(feed).select(
        "id", "version", substances.alias("substances"), terms.alias("terms")
    )


def _count_months(changes: DataFrame) -> DataFrame:
    report_count = F.sum("change").alias("report_count")
    return changes.groupBy("month").agg(report_count, expr(_SERIOUS_REPORTS_SQL))


def _count_substances(changes: DataFrame) -> DataFrame:
    return (
        changes.select(
            explode("substances").alias("active_substance"), "serious", "change"
        )
        .groupBy("active_substance")
        .agg(F.sum("change").alias("total_reports"), expr(_SERIOUS_REPORTS_SQL))
    )


def _count_serious_pairs(changes: DataFrame) -> DataFrame:
    return (
        generate_pairs_from_array(changes.filter("serious"), "substances")
        .groupBy(col("lesser").alias("drug_a"), col("greater").alias("drug_b"))
        .agg(F.sum("change").alias("co_reported_events"))
    )


def _count_pairings(changes: DataFrame) -> DataFrame:
    cohort = changes.filter("size(substances) > 0 AND size(terms) > 0")

    def explode_with_wildcard(array_col: str, output_col: str) -> DataFrame:
        exploded = explode(array_append(array_col, WILDCARD)).alias(output_col)
        return cohort.select(struct("id", "change").alias("report"), exploded)

    return (
        generate_cross_pairs(
            explode_with_wildcard("substances", "active_substance"),
            explode_with_wildcard("terms", "reaction_name"),
            "report",
        )
        .groupBy("active_substance", "reaction_name")
        .agg(F.sum("report.change").alias("reports"))
    )


# Counts staged reports per transmission month. A revised report moves to the revision's month.
MONTHLY_VOLUME = CountSpec(["month"], _count_months, _get_month_versions)

# Counts nested reports per substance, both total and serious.
SUBSTANCE_COUNTS = CountSpec(
    ["active_substance"], _count_substances, _get_substance_versions
)

# Counts serious nested reports per substance pair.
CO_REPORTED_SUBSTANCES = CountSpec(
    ["drug_a", "drug_b"], _count_serious_pairs, _get_substance_versions
)

# Counts nested reports with a known substance and a reaction, per pair and as marginal totals.
PAIRING_COUNTS = CountSpec(
    ["active_substance", "reaction_name"], _count_pairings, _get_pairing_versions
)


def build_landing_activity_spec(late_after_days: int = 7) -> CountSpec:
    """Build a spec counting files, non-page files, malformed/late pages and reports per UTC landing day."""

    def count_files(files: DataFrame) -> DataFrame:
        file_name = col("file_name")
        landing_day = utc_date("landed_at")
        is_page = is_page_file(file_name)
        is_late = datediff(landing_day, file_date(file_name)) > late_after_days
        return (
            parse_pages(files)
            .groupBy(landing_day.alias("landing_day"))
            .agg(
                count("*").alias("files"),
                count_if(~is_page).alias("stray_files"),
                count_if(is_page & (col("status") == MALFORMED)).alias(
                    "malformed_files"
                ),
                count_if(is_page & is_late).alias("late_files"),
                F.sum(when(is_page, size("results")).otherwise(0)).alias("reports"),
            )
        )

    return CountSpec(["landing_day"], count_files)
