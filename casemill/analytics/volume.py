"""Report volume by substance and month, and volume spike detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    split,
    transform,
    trim,
    zeroifnull,
)

from casemill.analytics.relations import (
    count_by,
    report_rows,
    report_substances,
    reports,
    reports_with_substance,
    substance_mentions,
)
from casemill.functions.measures import month_number, month_of, percentage
from casemill.functions.names import normalize_substance
from casemill.operators.ranking import DEFAULT_TOP_K, top_k
from casemill.operators.versions import get_feed_versions, keep_latest_versions
from casemill.schemas import StarSchema


def _rank_substances(mentions: DataFrame, k: int) -> DataFrame:
    counts = mentions.groupBy("active_substance").agg(
        F.count("*").alias("total_reports"),
        count_if("serious").alias("serious_reports"),
    )
    serious_pct = percentage(col("serious_reports"), col("total_reports"))
    counts_with_pct = counts.withColumn("serious_pct", serious_pct)
    return top_k(counts_with_pct, "total_reports", ["active_substance"], k)


def top_substances(star: StarSchema, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` substances by report count, with the percentage of serious reports."""
    return _rank_substances(report_substances(star), k)


def feed_top_substances(feed: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` substances in the raw feed, using each report's latest valid version."""
    mentions = (
        keep_latest_versions(get_feed_versions(feed))
        .select("id", "serious", explode("substances").alias("raw_name"))
        .select(
            "id",
            "serious",
            normalize_substance(col("raw_name")).alias("active_substance"),
        )
        .distinct()
    )
    return _rank_substances(mentions, k)


def ingredient_report_counts(star: StarSchema) -> DataFrame:
    """Count reports per ingredient, splitting combinations on backslashes.

    All other counts treat a combination as one substance, so they miss reports that list an
    ingredient only within a combination. ``combination_only_reports`` counts those reports.
    """
    parts = array_remove(
        transform(split("active_substance", r"\\"), lambda p: trim(p)), ""
    )
    ingredients = star.ingredients.select(
        "id", array_distinct(parts).alias("parts")
    ).selectExpr(
        "id AS drug_id", "size(parts) > 1 AS combined", "explode(parts) AS ingredient"
    )
    return (
        star.drugs.join(ingredients, "drug_id")
        .groupBy("event_id", "ingredient")
        .agg(bool_and("combined").alias("only_combined"))
        .join(reports(star), "event_id")
        .groupBy("ingredient")
        .agg(
            F.count("*").alias("total_reports"),
            count_if("serious").alias("serious_reports"),
            count_if("only_combined").alias("combination_only_reports"),
        )
    )


def monthly_report_volume(star: StarSchema, substance: str | None = None) -> DataFrame:
    """Count event rows per transmission month (nulls last), optionally for one substance."""
    events = star.events
    if substance is not None:
        events = report_rows(star).join(
            reports_with_substance(star, substance), "event_id", "left_semi"
        )
    months = events.select(month_of("transmission_date").alias("month"))
    return count_by(months, ["month"], "report_count").orderBy(asc_nulls_last("month"))


def substance_monthly_volume(
    star: StarSchema, substance: str | None = None
) -> DataFrame:
    """Count total and serious reports per substance and month, optionally for one substance.

    A report whose rows span several months counts in each. Months with no reports are omitted.
    """
    report_months = (
        report_rows(star)
        .groupBy("event_id", month_of("transmission_date").alias("month"))
        .agg(bool_or("serious").alias("serious"))
        .withColumn("serious", F.max("serious").over(Window.partitionBy("event_id")))
        .filter("month IS NOT NULL")
    )
    mentions = substance_mentions(star)
    if substance is not None:
        mentions = mentions.filter(col("active_substance") == substance)
    return (
        mentions.join(report_months, "event_id")
        .groupBy("active_substance", "month")
        .agg(
            F.count("*").alias("report_count"),
            count_if("serious").alias("serious_reports"),
        )
    )


def substance_volume_spikes(
    star: StarSchema, baseline_months: int = 6, min_reports: int = 5, factor: float = 3
) -> DataFrame:
    """Find months where a substance's report count is at least ``factor`` times its trailing mean.

    Months with no reports count as 0 in the mean. A month is evaluated only if the warehouse
    history covers its full baseline window.
    """
    window = Window.partitionBy("active_substance").orderBy("month_no")
    trailing_sum = F.sum("report_count").over(window.rangeBetween(-baseline_months, -1))
    first_month = star.events.select(month_number(F.min("transmission_date"))).scalar()
    ratio = Fraction(str(factor))
    count = col("report_count")
    prior_count = col("earlier_reports")
    return (
        substance_monthly_volume(star)
        .withColumn("month_no", month_number("month"))
        .withColumn("earlier_reports", zeroifnull(trailing_sum))
        .filter(col("month_no") >= first_month + baseline_months)
        .filter(count >= min_reports)
        .filter(
            count * (baseline_months * ratio.denominator)
            >= prior_count * ratio.numerator
        )
        .select(
            "active_substance",
            "month",
            count,
            (prior_count / baseline_months).alias("baseline"),
        )
    )
