"""Profiles of raw staging values and their cleaned equivalents, for manual review.

Rows are aggregated by raw value first, so each cleaning rule runs once per distinct value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    md5,
    to_json,
    when,
)

from casemill.functions import codes, names
from casemill.functions.parsing import parse_number, parse_partial_date
from casemill.operators.clean import (
    DRUG_DETAILS,
    DRUG_KEY,
    count_drug_names,
    parse_drugs,
)
from casemill.operators.components import connected_components
from casemill.operators.merge import union_all
from casemill.operators.spelling import one_edit_groups
from casemill.runtime import prepare_for_skew_join, stored
from casemill.schemas import SERIOUSNESS_FLAGS, Staging


def _count_spellings(
    df: DataFrame,
    input_col: str,
    normalize: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    counts = df.groupBy(col(input_col).alias("raw_name")).agg(
        count("*").alias("entries")
    )
    return counts.select(
        "raw_name", normalize(col("raw_name")).alias(output_col), "entries"
    )


def profile_product_spellings(drugs: DataFrame) -> DataFrame:
    """Return each raw product name with its normalized name and entry count."""
    return _count_spellings(
        drugs, "medicinalproduct", names.normalize_product, "medicinal_product"
    )


def profile_substance_spellings(drugs: DataFrame) -> DataFrame:
    """Return each raw substance name with its normalized name and entry count."""
    return _count_spellings(
        drugs, "activesubstancename", names.normalize_substance, "active_substance"
    )


def profile_reaction_spellings(reactions: DataFrame) -> DataFrame:
    """Return each raw reaction term, its normalized name and that name's count of ``spellings``."""
    terms = stored(
        _count_spellings(
            reactions, "reactionmeddrapt", names.normalize_reaction, "reaction_name"
        )
    )
    spelling_counts = terms.groupBy(col("reaction_name").alias("merged_name")).count()
    return terms.join(
        prepare_for_skew_join(spelling_counts), expr("reaction_name <=> merged_name")
    ).selectExpr("raw_name", "reaction_name", "entries", "count AS spellings")


def profile_treatment_dates(drugs: DataFrame) -> DataFrame:
    """Return each raw start and end date with its parsed date."""
    return (
        drugs.unpivot([], ["drugstartdate", "drugenddate"], "field_name", "raw_value")
        .groupBy("field_name", "raw_value")
        .agg(
            parse_partial_date(col("raw_value")).alias("parsed_date"),
            count("*").alias("entries"),
        )
    )


def profile_doses(drugs: DataFrame) -> DataFrame:
    """Return each raw single and cumulative dose with its parsed amount and unit."""
    doses = drugs.selectExpr(
        "stack(2,"
        " 'structure', drugstructuredosagenumb, drugstructuredosageunit,"
        " 'cumulative', drugcumulativedosagenumb, drugcumulativedosageunit"
        ") AS (dose_kind, raw_amount, raw_unit)"
    )
    return doses.groupBy("dose_kind", "raw_amount", "raw_unit").agg(
        parse_number(col("raw_amount")).alias("amount"),
        codes.decode_dose_unit(col("raw_unit")).alias("unit"),
        count("*").alias("entries"),
    )


def find_unmapped_codes(staging: Staging) -> DataFrame:
    """Return the raw codes that cleaning silently converts to false, null or ``'unknown'``."""

    def select_unmapped(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
        unmapped_cols = [
            when(~is_mapped, col(field)).alias(field)
            for field, is_mapped in conditions.items()
        ]
        unmapped_df = df.select("source_file", *unmapped_cols)
        return unmapped_df.unpivot(
            "source_file", list(conditions), "field_name", "raw_value"
        ).dropna()

    def build_isin_conditions(
        codes_by_field: dict[str, list | dict],
    ) -> dict[str, Column]:
        return {
            field: col(field).isin(*known_codes)
            for field, known_codes in codes_by_field.items()
        }

    report_codes = dict.fromkeys(SERIOUSNESS_FLAGS, [codes.YES, codes.NO]) | {
        "patientonsetageunit": codes.AGE_UNITS,
        "patientsex": codes.SEXES,
    }
    drug_codes = {
        "drugcharacterization": codes.DRUG_ROLES,
        "drugstructuredosageunit": codes.DOSE_UNITS,
        "drugcumulativedosageunit": codes.DOSE_UNITS,
    }
    is_known_outcome = codes.outcome_code(col("reactionoutcome")).isin(*codes.OUTCOMES)
    unmapped_dfs = [
        select_unmapped(staging.reports, build_isin_conditions(report_codes)),
        select_unmapped(staging.drugs, build_isin_conditions(drug_codes)),
        select_unmapped(staging.reactions, {"reactionoutcome": is_known_outcome}),
    ]
    return (
        union_all(unmapped_dfs)
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("entries"), count_distinct("source_file").alias("files"))
    )


def find_drug_dedup_conflicts(drugs: DataFrame) -> DataFrame:
    """Return groups of drug entries that share a deduplication key but have conflicting details."""
    return (
        parse_drugs(drugs)
        .groupBy(*DRUG_KEY, *DRUG_DETAILS)
        .count()
        .groupBy(DRUG_KEY)
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("variants"),
            expr("min(dosage_unit) IS DISTINCT FROM max(dosage_unit) AS unit_conflict"),
        )
        .filter("variants > 1")
    )


def cluster_product_variants(drugs: DataFrame) -> DataFrame:
    """Cluster each substance's product names into connected components linked by single edits.

    The product with the most entries becomes its cluster's ``canonical_product``.
    """
    # Names can be long, so use their hashes as graph node ids.
    node_id = md5(to_json(array("active_substance", "medicinal_product")))
    nodes = stored(count_drug_names(drugs).withColumn("node", node_id)).filter(
        f"medicinal_product <> '{names.UNKNOWN}' AND active_substance <> '{names.UNKNOWN}'"
    )
    variants = one_edit_groups(
        nodes, "medicinal_product", "node", within=["active_substance"]
    )
    edges = variants.selectExpr("array_min(members) AS src", "explode(members) AS dst")
    members = nodes.join(connected_components(edges), "node", "left").withColumn(
        "cluster", coalesce("component", "node")
    )
    most_frequent_product = expr(
        "min_by(medicinal_product, struct(-entries, medicinal_product))"
    )
    clusters = members.groupBy("cluster").agg(
        most_frequent_product.alias("canonical_product"),
        count("*").alias("cluster_size"),
    )
    return members.join(prepare_for_skew_join(clusters), "cluster").select(
        "active_substance",
        "medicinal_product",
        "entries",
        "canonical_product",
        "cluster_size",
    )
