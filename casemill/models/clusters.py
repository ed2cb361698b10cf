"""K-means clustering of substances by their reported reaction profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, from_json, lit
from pyspark.sql.types import StructType

from casemill.analytics.relations import (
    count_by,
    substance_reaction_pairs,
    reaction_mentions,
    report_substances,
)
from casemill.operators.numbering import add_row_numbers
from casemill.runtime import run_concurrently, stored, materialize_with_metrics
from casemill.schemas import StarSchema

# k-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def substance_reaction_clusters(
    star: StarSchema, clusters: int = 20, min_reports: int = 10, max_steps: int = 1000
) -> DataFrame:
    """Cluster the reaction profiles of known substances with at least ``min_reports`` reports.

    A profile is the L2-normalized vector of a substance's report counts per reaction. ``distance``
    is its Euclidean distance to the cluster centroid. Raises ``RuntimeError`` if the best model
    reaches the ``max_steps`` iteration limit.
    """
    profiles = stored(_build_reaction_profiles(star, min_reports))
    vectors, metrics = materialize_with_metrics(
        _build_feature_vectors(profiles), profiles=count_distinct("fingerprint")
    )
    # k-means fails unless initialization finds k distinct points, so cap k and raise initSteps.
    k = min(clusters, metrics["profiles"])
    if k < 2:
        assignments = vectors.withColumn("cluster_id", lit(0))
    else:
        k_means = partial(
            KMeans, k=k, predictionCol="cluster_id", initSteps=4, maxIter=max_steps
        )
        fit_jobs = [partial(k_means(seed=seed).fit, vectors) for seed in _SEEDS]
        models = run_concurrently(vectors.sparkSession, *fit_jobs)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= max_steps:
            raise RuntimeError(f"k-means did not converge in {max_steps} steps.")
        assignments = best_model.transform(vectors)
    return _compute_centroid_distances(
        profiles, stored(assignments.select("active_substance", "cluster_id"))
    )


def _build_reaction_profiles(star: StarSchema, min_reports: int) -> DataFrame:
    """Return each non-zero substance-reaction ``weight`` with the substance's ``reports`` count."""
    reactions = reaction_mentions(star)
    substances = report_substances(star, known_only=True)
    with_reactions = substances.join(reactions, "event_id", "left_semi")
    eligible = count_by(with_reactions, ["active_substance"], "reports").filter(
        col("reports") >= min_reports
    )
    counts = count_by(
        substance_reaction_pairs(substances, reactions),
        ["active_substance", "reaction_name"],
        "n",
    )
    norms = counts.groupBy("active_substance").agg(
        expr("sqrt(sum(pow(n, 2))) AS length")
    )
    return counts.join(
        norms.join(eligible, "active_substance"), "active_substance"
    ).selectExpr("active_substance", "reports", "reaction_name", "n / length AS weight")


def _build_feature_vectors(profiles: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector per substance, sorted by name for reproducible seeding."""
    indices = add_row_numbers(
        profiles.select("reaction_name").distinct(), ["reaction_name"], "at"
    )
    entries = (
        profiles.join(indices, "reaction_name")
        .groupBy("active_substance")
        .agg(expr("sort_array(collect_list(struct(at, weight))) AS cells"))
        .orderBy("active_substance")
    )
    # Spark has no built-in function to construct a sparse vector, so parse one from JSON.
    vector_sql = (
        f"named_struct('type', 0, 'size', {indices.count()},"
        " 'indices', cells.at, 'values', cells.weight)"
    )
    parsed = from_json(
        expr(f"to_json(struct({vector_sql} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    fingerprint = expr(
        "xxhash64(cells.at, CAST(cells.weight AS array<float>)) AS fingerprint"
    )
    return entries.select(
        "active_substance", parsed["features"].alias("features"), fingerprint
    )


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute the distance from each unit-length profile x to its cluster centroid m.

    The squared distance expands to 1 - 2 x.m + m.m, which needs only the non-zero weights.
    """
    weights = profiles.join(assignments, "active_substance")
    centroids = (
        weights.groupBy("cluster_id", "reaction_name")
        .agg(F.sum("weight").alias("total"))
        .join(count_by(assignments, ["cluster_id"], "members"), "cluster_id")
        .selectExpr("cluster_id", "reaction_name", "total / members AS mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        expr("sum(mean * mean) AS square")
    )
    return (
        weights.join(centroids, ["cluster_id", "reaction_name"])
        .groupBy("active_substance", "reports", "cluster_id")
        .agg(expr("sum(weight * mean) AS overlap"))
        .join(squared_norms, "cluster_id")
        .selectExpr(
            "active_substance",
            "reports",
            "cluster_id",
            "sqrt(greatest(1 - 2 * overlap + square, 0D)) AS distance",
        )
    )
