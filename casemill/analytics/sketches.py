"""Approximate aggregates from mergeable sketches, for when exact results would shuffle too much."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
)

from casemill.analytics.co_reporting import serious_substance_pairs
from casemill.analytics.relations import drugs_with_names
from casemill.functions.parsing import is_finite
from casemill.schemas import StarSchema

# A theta sketch of 2**13 hashes is exact up to that many reports and has a standard error of 1.1%
# beyond that. Unlike HyperLogLog, its estimate does not depend on row order.
_LOG2_SKETCH_SIZE = 13
_QUANTILE_ACCURACY = 1000
_SKETCH_MERGE_GROUPS = 64


def product_report_sketches(star: StarSchema) -> DataFrame:
    """Build a bounded-size, storable theta ``sketch`` of report ids per substance and product."""
    return (
        drugs_with_names(star)
        .filter("event_id IS NOT NULL")
        .groupBy("active_substance", "medicinal_product")
        .agg(theta_sketch_agg("event_id", _LOG2_SKETCH_SIZE).alias("sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge product sketches to estimate distinct reports by product, by substance and overall."""
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _LOG2_SKETCH_SIZE))
    grain = "CASE grouping_id() WHEN 0 THEN 'product' WHEN 1 THEN 'substance' ELSE 'all' END"
    return (
        sketches.rollup("active_substance", "medicinal_product")
        .agg(expr(grain).alias("grain"), estimate.alias("approx_reports"))
        .select("grain", "active_substance", "medicinal_product", "approx_reports")
    )


def approx_substance_reports(star: StarSchema) -> DataFrame:
    """Estimate distinct report counts at three grains in a single pass over the drug fact."""
    return roll_up_sketches(product_report_sketches(star))


def approx_dose_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 dose per substance and unit, with at most 0.1% rank error."""
    return (
        drugs_with_names(star)
        .filter(is_finite(col("dosage")) & isnotnull("dosage_unit"))
        .groupBy("active_substance", "dosage_unit")
        .agg(
            count("*").alias("entries"),
            percentile_approx("dosage", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "doses"
            ),
        )
        .selectExpr(
            "* EXCEPT (doses)", "doses[0] AS p50", "doses[1] AS p90", "doses[2] AS p99"
        )
    )


def approx_frequent_pairs(
    star: StarSchema, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find substance pairs with at least ``min_share`` of all pair occurrences in serious reports.

    Pairs are aggregated into fixed-size frequent-item sketches rather than shuffled. Each count is
    accurate to within ``max_error`` of the total. There are no false negatives at or above
    ``min_share``, and no false positives more than twice ``max_error`` below it.
    """
    # A sketch with m counters has a maximum error of 3.5 / m of its input and tracks 3 m / 4 items.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    share_threshold = min_share - max_error
    pair_json = to_json(struct("drug_a", "drug_b"))
    partial_sketches = (
        serious_substance_pairs(star)
        .select(
            (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
            pair_json.alias("pair"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(n) AS pairings"),
    )
    top_k_sql = (
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (share_threshold - max_error))})"
    )
    return (
        merged_sketch.selectExpr("pairings", f"inline({top_k_sql})")
        .filter(col("count") >= col("pairings") * share_threshold)
        .selectExpr("from_json(item, 'drug_a string, drug_b string') AS pair", "count")
        .selectExpr("pair.*", "count AS approx_events")
    )
