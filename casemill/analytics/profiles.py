"""Descriptive profiles of substances, reactions, patients and reporting delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, expr, floor

from casemill.analytics.relations import (
    drugs_with_names,
    reactions_with_names,
    report_rows,
    reports,
    substance_mentions,
)
from casemill.functions.measures import age_in_years, month_of
from casemill.operators.ranking import summarize_durations
from casemill.schemas import SERIOUSNESS_FLAGS, StarSchema

_OUTCOME_COLUMNS = {
    "recovered": "recovered",
    "recovering": "recovering",
    "not recovered": "not_recovered",
    "recovered with sequelae": "with_sequelae",
    "fatal": "fatal",
}


def substance_seriousness_profile(star: StarSchema) -> DataFrame:
    """Count reports per substance: in total, as a suspect drug, and for each seriousness flag."""
    flags = tuple(SERIOUSNESS_FLAGS.values())
    return (
        drugs_with_names(star)
        .groupBy("event_id", "active_substance")
        .agg(expr("bool_or(drug_role = 'suspect') AS suspect"))
        .join(reports(star, flags), "event_id")
        .groupBy("active_substance")
        .agg(
            count("*").alias("total_reports"),
            *[
                count_if(flag).alias(f"{flag.removeprefix('seriousness_')}_reports")
                for flag in ("suspect", *flags)
            ],
        )
    )


def reaction_outcome_profile(star: StarSchema) -> DataFrame:
    """Count each reaction's reports by outcome and compute the fatal share of known outcomes."""
    outcome = col("outcome")
    known_count_sql = " + ".join(_OUTCOME_COLUMNS.values())
    return (
        reactions_with_names(star)
        .groupBy("event_id", "reaction_name")
        .agg(F.min("reaction_outcome").alias("outcome"))
        .join(reports(star), "event_id")
        .groupBy("reaction_name")
        .agg(
            count("*").alias("reports"),
            *[
                count_if(outcome == label).alias(name)
                for label, name in _OUTCOME_COLUMNS.items()
            ],
        )
        .selectExpr(
            "*",
            f"reports - ({known_count_sql}) AS unknown_outcome",
            f"try_divide(fatal, {known_count_sql}) AS fatal_share",
        )
    )


def patient_demographics(star: StarSchema) -> DataFrame:
    """Count reports by substance, sex and ten-year age band (null if age is missing or invalid).

    A report with conflicting rows is counted in every group that any of its rows falls into.
    """
    age_years = age_in_years(col("patient_onset_age"), col("patient_onset_age_unit"))
    patients = (
        report_rows(star)
        .withColumn("age_band", (floor(age_years / 10) * 10).cast("int"))
        .groupBy("event_id", "patient_sex", "age_band")
        .agg(bool_or("serious").alias("serious"))
        .withColumn("serious", F.max("serious").over(Window.partitionBy("event_id")))
    )
    return (
        substance_mentions(star)
        .join(patients, "event_id")
        .groupBy("active_substance", "patient_sex", "age_band")
        .agg(count("*").alias("reports"), count_if("serious").alias("serious_reports"))
    )


def treatment_duration(star: StarSchema) -> DataFrame:
    """Summarize days of treatment per substance, over distinct courses with start and end dates.

    Partial dates were padded to the first day of the month or year, so durations of long courses
    are approximate.
    """
    courses = (
        drugs_with_names(star)
        .select("event_id", "active_substance", "drug_start_date", "drug_end_date")
        .dropna()
        .distinct()
        .withColumn("days", datediff("drug_end_date", "drug_start_date"))
    )
    summary = summarize_durations(courses, ["active_substance"]).drop("max_days")
    return summary.withColumnsRenamed(
        {"counted": "courses", "negative": "reversed_courses"}
    )


def reporting_lag(star: StarSchema) -> DataFrame:
    """Summarize days from first receipt to transmission, by transmission month and seriousness."""
    lags = star.events.select(
        month_of("transmission_date").alias("month"),
        "serious",
        datediff("transmission_date", "receive_date").alias("days"),
    )
    summary = summarize_durations(lags.filter("days IS NOT NULL"), ["month", "serious"])
    return summary.withColumnsRenamed(
        {"counted": "report_rows", "negative": "negative_rows"}
    )
