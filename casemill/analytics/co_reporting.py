"""Co-occurrence analysis of drugs within reports.

All pairs in every report are counted. Each report's drugs are deduplicated first, and
``generate_pairs_within_groups`` splits very large reports across tasks.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from casemill.analytics.relations import (
    count_by,
    drugs_with_names,
    report_substances,
    reports_with_substance,
    serious_reports,
    substance_mentions,
)
from casemill.operators.itemsets import find_frequent_itemsets
from casemill.operators.pairs import generate_pairs_within_groups
from casemill.operators.ranking import DEFAULT_TOP_K, top_k, top_k_per_group
from casemill.runtime import stored
from casemill.schemas import StarSchema


def drug_pairs(star: StarSchema) -> DataFrame:
    """Return the co-reporting edge list: all pairs of distinct drug ids within each report."""
    drugs = star.drugs.select("event_id", "drug_id").dropna().distinct()
    return generate_pairs_within_groups(drugs, ["event_id"], "drug_id").toDF(
        "event_id", "drug_id_a", "drug_id_b"
    )


def _serious_substance_mentions(
    star: StarSchema, known_only: bool = False
) -> DataFrame:
    return substance_mentions(star, known_only).join(serious_reports(star), "event_id")


def serious_substance_pairs(star: StarSchema, known_only: bool = False) -> DataFrame:
    """Return one row per serious report and substance pair, with ``drug_a < drug_b``."""
    pairs = generate_pairs_within_groups(
        _serious_substance_mentions(star, known_only), ["event_id"], "active_substance"
    )
    return pairs.toDF("event_id", "drug_a", "drug_b")


def co_reported_substances(star: StarSchema, known_only: bool = False) -> DataFrame:
    """Count serious reports per substance pair, independent of dimension ids and load history."""
    pairs = serious_substance_pairs(star, known_only)
    return count_by(pairs, ["drug_a", "drug_b"], "co_reported_events")


def co_reported_drugs(star: StarSchema, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` substance pairs by serious report count, oriented by dimension id.

    ``drug_a`` is the substance with the lower id, so (x, y) and (y, x) are separate rows, and two
    products of the same substance yield (x, x). A report yields (x, y) if and only if its minimum
    id for x is below its maximum id for y, so pairs are generated per substance, not per product.
    """
    id_ranges = (
        drugs_with_names(star)
        .groupBy("event_id", col("active_substance").alias("name"))
        .agg(F.min("drug_id").alias("low"), F.max("drug_id").alias("high"))
        .join(serious_reports(star), "event_id")
        .select("event_id", struct("name", "low", "high").alias("span"))
    )
    cross_substance_pairs = generate_pairs_within_groups(
        id_ranges, ["event_id"], "span"
    ).selectExpr("stack(2, lesser, greater, greater, lesser) AS (a, b)")
    pairs = (
        cross_substance_pairs.unionByName(
            id_ranges.selectExpr("span AS a", "span AS b")
        )
        .filter("a.low < b.high")
        .selectExpr("a.name AS drug_a", "b.name AS drug_b")
    )
    counts = count_by(pairs, ["drug_a", "drug_b"], "co_reported_events")
    return top_k(counts, "co_reported_events", ["drug_a", "drug_b"], k)


def substance_partners(
    star: StarSchema, substance: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` partners in serious reports, for every substance or the given one."""
    mentions = _serious_substance_mentions(star)
    if substance is None:
        partner_counts = co_reported_substances(star).selectExpr(
            "stack(2, drug_a, drug_b, drug_b, drug_a) AS (active_substance, partner)",
            "co_reported_events",
        )
    else:
        partner_mentions = (
            mentions.join(
                reports_with_substance(star, substance), "event_id", "left_semi"
            )
            .select(lit(substance), "active_substance")
            .toDF("active_substance", "partner")
            .filter("partner <> active_substance")
        )
        partner_counts = count_by(
            partner_mentions, ["active_substance", "partner"], "co_reported_events"
        )
    ranked = top_k_per_group(
        partner_counts,
        "active_substance",
        "co_reported_events",
        "partner",
        "partner_rank",
        k,
    )
    totals = count_by(mentions, ["active_substance"], "serious_reports")
    return ranked.join(totals, "active_substance").select(
        "active_substance",
        "partner",
        "partner_rank",
        "co_reported_events",
        "serious_reports",
    )


def frequent_substance_sets(
    star: StarSchema, min_reports: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or more known substances.

    An itemset must appear in at least ``min_reports`` reports and in at least ``min_share`` of the
    reports that mention a known substance.
    """
    mentions = stored(
        report_substances(star, known_only=True).selectExpr(
            "event_id AS basket", "active_substance AS item", "serious AS flag"
        )
    )
    report_count = mentions.select("basket").distinct().count()
    min_support = max(min_reports, math.ceil(report_count * Fraction(str(min_share))))
    return find_frequent_itemsets(mentions, min_support).selectExpr(
        "items AS substances",
        "size(items) AS set_size",
        "support AS reports",
        "flagged AS serious_reports",
    )
