"""Denormalized views of the star schema for downstream consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_set,
    expr,
    sort_array,
)

from casemill.analytics.relations import (
    drugs_with_names,
    reactions_with_names,
    report_rows,
)
from casemill.schemas import StarSchema


def serious_drug_extract(star: StarSchema) -> DataFrame:
    """Return drug rows of serious reports with names and patient fields, keeping duplicates."""
    return (
        drugs_with_names(star)
        .join(report_rows(star).filter("serious"), "event_id")
        .select(
            "event_id",
            "drug_id",
            "medicinal_product",
            "active_substance",
            "drug_role",
            "dosage",
            "dosage_unit",
            "transmission_date",
            "seriousness_death",
            "patient_sex",
        )
    )


def _sorted_set(column: Column | str) -> Column:
    return sort_array(collect_set(column))


def report_cases(star: StarSchema) -> DataFrame:
    """Return one nested record per report, with substances and reactions as separate sorted arrays.

    Names are deduplicated map-side before the shuffle, so array sizes are bounded by the number of
    distinct names rather than by a report's fact row count.
    """
    grouped_reports = report_rows(star).groupBy("event_id")
    report_headers = grouped_reports.agg(
        F.max("transmission_date").alias("transmission_date"),
        bool_or("serious").alias("serious"),
    )
    suspect_substance = expr("IF(drug_role = 'suspect', active_substance, NULL)")
    drugs = (
        drugs_with_names(star)
        .groupBy("event_id")
        .agg(
            _sorted_set("active_substance").alias("substances"),
            _sorted_set(suspect_substance).alias("suspect_substances"),
        )
    )
    reactions = (
        reactions_with_names(star)
        .groupBy("event_id")
        .agg(_sorted_set("reaction_name").alias("reactions"))
    )
    array_cols = ("substances", "suspect_substances", "reactions")
    return (
        report_headers.join(drugs, "event_id", "left")
        .join(reactions, "event_id", "left")
        .withColumns({name: coalesce(name, array()) for name in array_cols})
        .withColumnRenamed("event_id", "id")
    )
