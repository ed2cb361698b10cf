"""Tests comparing sketch estimates and graph metrics with exact results."""

from collections import Counter

import numpy as np
import pytest

from casemill.analytics import sketches
from casemill.jobs import analyses
from casemill.jobs.cross_checks import cross_check_sql
from casemill.schemas import INGREDIENTS, StarSchema
from tests.helpers import query_duckdb_rows, frame, rows

SERIOUS_PAIRS_SQL = cross_check_sql()["co_reported_substances"]


@pytest.fixture(scope="module")
def large_data(data_root) -> str:
    """Return the path to a dataset that exceeds sketch capacity, below which results are exact."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def graph(medium_data) -> tuple[list[str], np.ndarray]:
    edges = [
        edge
        for edge in query_duckdb_rows(medium_data, SERIOUS_PAIRS_SQL)
        if "unknown" not in edge
    ]
    names = sorted({name for a, b, _ in edges for name in (a, b)})
    node_index = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    return names, weights


def test_report_estimates_are_within_five_percent(spark, large_data):
    exact = query_duckdb_rows(
        large_data,
        """-- with: named_drugs
        SELECT active_substance, medicinal_product, count(DISTINCT event_id)
        FROM named_drugs WHERE event_id IS NOT NULL GROUP BY ROLLUP (1, 2)""",
    )
    result = rows(analyses.approx_substance_reports(spark, large_data))
    estimates = {(s, p): n for _, s, p, n in result}
    assert estimates == pytest.approx({(s, p): n for s, p, n in exact}, 0.05)
    assert all(
        g == ("product" if p else "substance" if s else "all") for g, s, p, _ in result
    )


def test_report_estimates_ignore_duplicates_and_row_order(spark):
    drugs_df = spark.range(60_000).selectExpr("id AS event_id", "id % 2 AS drug_id")
    dimension_df = frame(
        spark, INGREDIENTS, [(0, "zol", "zolamide"), (1, "zolex", "zolamide")]
    )
    baseline, with_duplicates = (
        rows(
            sketches.approx_substance_reports(
                StarSchema(None, facts_df, None, dimension_df)
            )
        )
        for facts_df in (
            drugs_df.coalesce(1),
            drugs_df.union(drugs_df.filter("id % 3 = 0")).repartition(7),
        )
    )
    assert baseline == with_duplicates


def test_dose_quantiles_are_observed_values_within_rank_tolerance(spark, medium_data):
    dose_groups = query_duckdb_rows(
        medium_data,
        """-- with: named_drugs
        SELECT active_substance, dosage_unit, list_sort(list(dosage)) FROM named_drugs
        WHERE isfinite(dosage) AND dosage_unit IS NOT NULL GROUP BY ALL""",
    )
    result = rows(analyses.approx_dose_quantiles(spark, medium_data))
    assert [row[:3] for row in result] == sorted(
        (s, unit, len(doses)) for s, unit, doses in dose_groups
    )
    for (_, _, sorted_doses), (_, _, n, *estimates) in zip(sorted(dose_groups), result):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            acceptable_doses = [
                d
                for rank, d in enumerate(sorted_doses, 1)
                if abs(rank - quantile * n) <= n / 100 + 1
            ]
            assert estimate in acceptable_doses


@pytest.mark.parametrize("dataset", ["large_data", "awkward_data"])
def test_frequent_pairs_are_within_error_bounds(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = {(a, b): n for a, b, n in query_duckdb_rows(data_dir, SERIOUS_PAIRS_SQL)}
    total = sum(exact.values())
    estimates = {
        (a, b): n for a, b, n in rows(analyses.approx_frequent_pairs(spark, data_dir))
    }
    assert {pair for pair, n in exact.items() if n >= 0.0005 * total} <= set(estimates)
    assert all(exact[pair] >= 0.0003 * total for pair in estimates)
    assert all(abs(n - exact[pair]) <= 0.0001 * total for pair, n in estimates.items())


def test_centrality_matches_exact_pagerank(spark, medium_data, graph):
    names, weights = graph
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(0)
    exact = np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))
    actual_names, strengths, scores = zip(
        *rows(analyses.substance_centrality(spark, medium_data))
    )
    assert (list(actual_names), list(strengths)) == (names, weights.sum(0).tolist())
    assert scores == pytest.approx(exact, rel=1e-3)


def test_communities_have_high_modularity(spark, medium_data, graph):
    names, weights = graph
    actual_names, labels, sizes = zip(
        *rows(analyses.co_report_communities(spark, medium_data))
    )
    assert list(actual_names) == names
    assert list(sizes) == [Counter(labels)[label] for label in labels]
    assert all(names[labels.index(label)] == label for label in set(labels))
    same_community = np.equal.outer(*[np.unique(labels, return_inverse=True)[1]] * 2)
    expected_weights = np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    assert (weights - expected_weights)[same_community].sum() / weights.sum() >= 0.4
