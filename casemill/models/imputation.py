"""Impute the active substance for products reported without one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from casemill.functions.names import UNKNOWN
from casemill.operators.clean import count_drug_names
from casemill.operators.spelling import one_edit_groups
from casemill.runtime import prevent_broadcast, stored


def impute_missing_substance(drugs: DataFrame) -> DataFrame:
    """Predict a substance, with a ``confidence``, for each product that has unlabelled entries.

    The prediction is the most frequent substance among the product's labelled entries. A product
    with no labels falls back to the labels of products whose names are one edit away. If those
    have none either, the prediction is null.
    """
    counts = stored(count_drug_names(drugs)).filter(col("medicinal_product") != UNKNOWN)
    is_labelled = f"active_substance <> '{UNKNOWN}'"
    labels = counts.filter(is_labelled)
    products = counts.groupBy("medicinal_product").agg(
        expr(f"sum(IF({is_labelled}, 0, entries)) AS missing_entries"),
        expr(f"sum(IF({is_labelled}, entries, 0)) AS labelled_entries"),
    )
    # Add one to the denominator so that a single entry does not yield 100% confidence.
    direct_predictions = _select_top_substance(labels).selectExpr(
        "medicinal_product",
        "predicted_substance",
        "votes / (all_votes + 1) AS confidence",
    )
    predictions = direct_predictions.unionByName(
        _impute_from_neighbours(products, labels)
    )
    return products.filter("missing_entries > 0").join(
        predictions, "medicinal_product", "left"
    )


def _select_top_substance(label_counts: DataFrame) -> DataFrame:
    """Select the most frequent substance per product, breaking ties by ascending name."""
    return (
        label_counts.groupBy("medicinal_product", "active_substance")
        .agg(expr("sum(entries) AS n"))
        .groupBy("medicinal_product")
        .agg(
            expr(
                "min_by(active_substance, struct(-n, active_substance)) AS predicted_substance"
            ),
            expr("max(n) AS votes"),
            expr("sum(n) AS all_votes"),
        )
    )


def _find_typo_neighbours(products: DataFrame) -> DataFrame:
    """Pair each product with every ``neighbour`` whose name is one edit away.

    Each name generates two blocking keys per character. Each key carries a surrogate id, since
    carrying the name itself would make the shuffle size quadratic in name length.
    """
    surrogate_id = monotonically_increasing_id().alias("n")
    product_ids = stored(products.select("medicinal_product", surrogate_id))
    return (
        one_edit_groups(product_ids, "medicinal_product", member="n")
        .selectExpr("members", "explode(members) AS n")
        .selectExpr("n", "explode(members) AS other")
        .filter("n <> other")
        .distinct()
        .join(prevent_broadcast(product_ids), "n")
        .join(prevent_broadcast(product_ids.toDF("neighbour", "other")), "other")
        .select("medicinal_product", "neighbour")
    )


def _impute_from_neighbours(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict substances for unlabelled products from their neighbours' labels.

    A name one edit from a common name is usually a misspelling, while one close to a rare name is
    often a different product. Confidence is therefore calibrated per vote-count bucket, as the
    smoothed accuracy on products with one labelled entry, the closest proxy for unlabelled ones.
    """
    neighbours = _find_typo_neighbours(products)
    votes = neighbours.join(
        labels.toDF("neighbour", "active_substance", "entries"), "neighbour"
    )
    predictions = stored(
        _select_top_substance(votes)
        .withColumn("strength", expr("floor(log2(votes))"))
        .join(products, "medicinal_product")
    )
    num_correct = "count_if(predicted_substance = active_substance)"
    calibration = (
        predictions.filter("labelled_entries = 1")
        .join(labels, "medicinal_product")
        .groupBy("strength")
        .agg(expr(f"({num_correct} + 1) / (count(*) + 2) AS confidence"))
    )
    return (
        predictions.filter("labelled_entries = 0")
        .join(calibration, "strength", "left")
        .fillna({"confidence": 0.5})
        .select("medicinal_product", "predicted_substance", "confidence")
    )
