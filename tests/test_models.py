"""Tests that evaluate models against holdout data, naive baselines and simulated effects."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from casemill import schemas
from casemill.jobs import models
from casemill.jobs.cross_checks import cross_check_sql
from casemill.models import clusters, forecast, imputation, seriousness, shrinkage
from casemill.sources.dataset import Dataset
from tests.helpers import (
    query_duckdb,
    query_duckdb_rows,
    make_event,
    frame,
    rows,
    make_star_schema,
)

SPLIT_DATE = date(2025, 7, 1)


def test_seriousness_model_ranks_holdout_reports_without_label_leakage(
    spark, medium_data
):
    ids, labels, scores = map(
        np.array, zip(*rows(models.serious_report_model(spark, medium_data)))
    )
    holdout_sql = f"""SELECT id FROM history_events WHERE id IS NOT NULL
        GROUP BY id HAVING max(transmission_date) >= '{SPLIT_DATE}' ORDER BY id"""
    assert [(report_id,) for report_id in ids] == query_duckdb_rows(
        medium_data, holdout_sql
    )
    assert np.greater.outer(scores[labels], scores[~labels]).mean() >= 0.65
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)

    star = Dataset(spark, medium_data).star()
    is_holdout = expr(
        f"max(transmission_date) OVER (PARTITION BY id) >= '{SPLIT_DATE}'"
    )
    perturbed_star = star._replace(
        events=star.events.withColumn("serious", col("serious") != is_holdout),
        reactions=star.reactions.withColumn("reaction_outcome", lit("fatal")),
    )
    rescored_df = seriousness.score_reports(perturbed_star, SPLIT_DATE)
    assert [row[2] for row in rows(rescored_df)] == pytest.approx(scores)


def test_model_fitting_raises_on_non_convergence(spark, medium_data):
    star = Dataset(spark, medium_data).star()
    with pytest.raises(RuntimeError, match="regression did not converge"):
        seriousness.score_reports(star, SPLIT_DATE, max_steps=2)
    with pytest.raises(RuntimeError, match="k-means did not converge"):
        clusters.substance_reaction_clusters(star, max_steps=1)


def test_seriousness_model_returns_neutral_score_without_training_data(spark):
    star = make_star_schema(
        spark, [(make_event(1, transmission_date=SPLIT_DATE), [], [])]
    )
    assert rows(seriousness.score_reports(star, SPLIT_DATE)) == [(1, False, 0.5)]


def test_imputation_falls_back_from_exact_match_to_fuzzy_match_to_null(spark):
    name_pairs = [("Zolvex", "zolamide")] * 3 + [
        ("Zolvex", "other"),
        ("Zolvax", "vaxine"),
    ]
    name_pairs += [
        (product, None) for product in ("ZOLVEX", "Zolvax", "Zolvexx", "Zlovex", None)
    ]
    drugs_df = frame(spark, schemas.STAGED_DRUGS, [("1", *pair) for pair in name_pairs])
    assert rows(imputation.impute_missing_substance(drugs_df)) == [
        ("zlovex", 1, 0, None, None),
        ("zolvax", 1, 1, "vaxine", 0.5),
        ("zolvex", 1, 4, "zolamide", 0.6),
        # The same neighbour votes mispredict zolvax, the only product available to validate them.
        ("zolvexx", 1, 0, "zolamide", 1 / 3),
    ]


def test_imputation_confidence_is_calibrated_on_masked_labels(spark, medium_data):
    name_counts = query_duckdb_rows(
        medium_data, "-- with: staged_name_counts\nFROM staged_name_counts"
    )
    labels = defaultdict(list)
    for substance, product, entries in name_counts:
        labels[product] += [substance] * entries
    rare_products = sorted(
        p
        for p, substances in labels.items()
        if len(substances) == 1 and substances != ["unknown"]
    )
    masked_labels = {product: labels[product][0] for product in rare_products[::3]}
    entries = [
        ("1", p, None if p in masked_labels else s)
        for p, substances in labels.items()
        for s in substances
    ]
    imputed_df = imputation.impute_missing_substance(
        frame(spark, schemas.STAGED_DRUGS, entries)
    )
    predictions = rows(
        imputed_df.dropna(), "medicinal_product", "predicted_substance", "confidence"
    )
    is_correct, confidences = np.array(
        [(masked_labels[p] == s, c) for p, s, c in predictions if p in masked_labels]
    ).T
    assert (confidences > 0.5).sum() >= 50
    assert is_correct[confidences > 0.5].mean() >= 0.7
    assert confidences.mean() == pytest.approx(is_correct.mean(), abs=0.1)


def test_reaction_clusters_are_compact_with_exact_centroid_distances(
    spark, medium_data
):
    mentions_pdf = query_duckdb(
        medium_data,
        """-- with: known_mentions, report_reactions
        SELECT * FROM known_mentions JOIN report_reactions USING (event_id)
        QUALIFY count(DISTINCT event_id) OVER (PARTITION BY active_substance) >= 10""",
    ).to_pandas()
    crosstab = pd.crosstab(mentions_pdf.active_substance, mentions_pdf.reaction_name)
    profiles = crosstab.to_numpy() / np.linalg.norm(
        crosstab.to_numpy(), axis=1, keepdims=True
    )
    result = rows(models.substance_reaction_clusters(spark, medium_data))
    substances, report_counts, labels, distances = map(np.array, zip(*result))
    assert substances.tolist() == crosstab.index.tolist()
    assert (
        report_counts.tolist()
        == mentions_pdf.groupby("active_substance").event_id.nunique().tolist()
    )

    unique_labels, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array([profiles[labels == label].mean(0) for label in unique_labels])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(unique_labels) <= set(range(20))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(assignments)), assignments], abs=1e-6
    )
    assert (centroid_distances.argmin(1) == assignments).mean() >= 0.95
    assert (distances**2).sum() <= 0.85 * ((profiles - profiles.mean(0)) ** 2).sum()


@pytest.mark.parametrize("reports", [9, 10])
def test_clustering_handles_zero_or_one_eligible_substance(spark, reports):
    star = make_star_schema(
        spark, [(make_event(event_id), ["a"], ["itch"]) for event_id in range(reports)]
    )
    assert rows(clusters.substance_reaction_clusters(star)) == [("a", 10, 0, 0.0)] * (
        reports == 10
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    cases = [
        (make_event(event_id), ["a", "b"], ["itch", "rash"]) for event_id in range(10)
    ]
    cases += [
        (make_event(event_id), ["b"], ["itch", "rash"]) for event_id in range(10, 13)
    ]
    cases += [(make_event(event_id), ["c"], ["cough"]) for event_id in range(20, 30)]
    a, b, c = rows(clusters.substance_reaction_clusters(make_star_schema(spark, cases)))
    assert a[2] == b[2] != c[2]


def test_forecast_beats_naive_baselines_without_lookahead(spark, medium_data):
    history = defaultdict(dict)
    volumes = query_duckdb_rows(
        medium_data, cross_check_sql()["substance_monthly_volume"]
    )
    for substance, month, count, _ in volumes:
        history[substance][month] = count
    last_train_month = date(2025, 9, 1)
    train_totals = {
        substance: sum(
            n
            for month, n in counts.items()
            if date(2024, 1, 1) <= month <= last_train_month
        )
        for substance, counts in history.items()
    }
    result = rows(models.forecast_substance_volume(spark, medium_data))
    assert [row[:3] for row in result] == [
        (substance, month, history[substance].get(month, 0))
        for substance in sorted(
            substance for substance, total in train_totals.items() if total >= 20
        )
        for month in (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))
    ]
    errors = [
        abs(
            actual
            - np.array(
                [
                    predicted,
                    history[substance].get(last_train_month, 0),
                    train_totals[substance] / 21,
                ]
            )
        )
        for substance, _, actual, predicted in result
    ]
    model_error, *baseline_errors = np.sum(errors, axis=0)
    assert model_error < min(baseline_errors)

    star = Dataset(spark, medium_data).star()
    train_star = star._replace(
        events=star.events.where("transmission_date < '2025-10-01'")
    )
    train_only_forecast_df = forecast.forecast_substance_volume(
        train_star, date(2024, 1, 1), 21
    )
    assert [row[3] for row in rows(train_only_forecast_df)] == [
        row[3] for row in result
    ]


def test_shrinkage_recovers_simulated_ratios_better_than_raw_counts(spark):
    rng = np.random.default_rng(4)
    num_pairs = 30_000
    expected_counts = np.exp(rng.uniform(-4, 4, num_pairs))
    is_signal = rng.random(num_pairs) < 0.1
    true_ratios = np.where(
        is_signal, rng.gamma(3, 2, num_pairs), rng.gamma(20, 0.05, num_pairs)
    )
    observed_counts = rng.poisson(expected_counts * true_ratios)
    nonzero_rows = [
        row
        for row in zip(
            observed_counts.tolist(), expected_counts.tolist(), true_ratios.tolist()
        )
        if row[0]
    ]
    pairs_df = frame(spark, "reports long, expected double, truth double", nonzero_rows)

    prior = shrinkage.fit_prior(pairs_df)
    signal, background = sorted(prior)
    assert signal.weight == pytest.approx(0.1, abs=0.03)
    assert signal.shape / signal.rate == pytest.approx(6, rel=0.2)
    assert background.shape / background.rate == pytest.approx(1, rel=0.05)

    scores_df = shrinkage.score_pairings(pairs_df, prior)
    raw_error, shrunk_error, coverage = scores_df.selectExpr(
        "avg(abs(ln(raw_ratio / truth)))",
        "avg(abs(ln(ebgm / truth)))",
        "avg(int(eb05 < truth))",
    ).first()
    assert shrunk_error < 0.6 * raw_error
    assert coverage == pytest.approx(0.95, abs=0.02)


def test_prior_moves_smoothly_from_initial_values_as_sample_size_grows(spark):
    def fit_prior_mean(num_pairs: int) -> float:
        pairs_df = frame(
            spark, "reports long, expected double", [(80, 10.0)] * num_pairs
        )
        return sum(
            component.weight * component.shape / component.rate
            for component in shrinkage.fit_prior(pairs_df)
        )

    mean_0, mean_1, mean_99, mean_100, mean_10k = map(
        fit_prior_mean, (0, 1, 99, 100, 10_000)
    )
    assert mean_0 == pytest.approx(1) and mean_0 < mean_1
    assert mean_99 == pytest.approx(mean_100, rel=0.02) and mean_10k == pytest.approx(
        8, rel=0.1
    )


def test_shrinkage_downranks_single_report_signals(spark, medium_data):
    scores_pdf = models.shrunk_signal_scores(spark, medium_data).toPandas()
    assert scores_pdf.notna().all(axis=None)
    assert scores_pdf.nlargest(20, "raw_ratio").reports.median() == 1
    assert scores_pdf.nlargest(100, "eb05").reports.min() >= 3
