"""Tests that compare the generic operators with brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from casemill.operators import graph
from casemill.operators.components import connected_components
from casemill.operators.itemsets import extend, find_frequent_itemsets
from casemill.operators.merge import upsert
from casemill.operators.numbering import add_row_numbers
from casemill.operators.pairs import (
    generate_cross_pairs,
    generate_pairs_from_array,
    generate_pairs_within_groups,
)
from casemill.operators.ranking import summarize_durations
from casemill.operators.spelling import one_edit_groups
from tests.helpers import frame, rows

EDGE_SCHEMA = "src long, dst long, weight long"
GROUPS = {1: [7], 2: [1, 2], 3: list(range(5)), 4: list(range(0, 120, 3))}
ALL_PAIRS = sorted(
    (group_id, *pair)
    for group_id, items in GROUPS.items()
    for pair in combinations(items, 2)
)


@pytest.fixture
def many_partitions(spark):
    """Configure Spark to split small inputs into multiple tasks, each with multiple Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    keys = [("hot" if n % 3 == 0 else f"key {n % 50}", n) for n in range(900)]
    random.Random(1).shuffle(keys)
    numbered_df = add_row_numbers(
        frame(spark, "a string, b long", keys), ["a", "b"], "no", start=10
    )
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert rows(numbered_df) == [
        (*key, row_number) for row_number, key in enumerate(sorted(keys), start=10)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert rows(add_row_numbers(frame(spark, "a string", []), ["a"], "no")) == []


@pytest.mark.parametrize("chunk_size", [1, 4, 256])
def test_pairs_are_independent_of_chunk_size(spark, chunk_size):
    members_df = frame(
        spark,
        "no long, item long",
        [(group_id, i) for group_id in GROUPS for i in GROUPS[group_id]],
    )
    arrays_df = frame(spark, "no long, items array<long>", list(GROUPS.items()))
    assert (
        rows(generate_pairs_within_groups(members_df, ["no"], "item", chunk_size))
        == ALL_PAIRS
    )
    assert rows(generate_pairs_from_array(arrays_df, "items", chunk_size)) == ALL_PAIRS


@pytest.mark.parametrize("chunk_size", [1, 4, 256])
def test_cross_pairs_match_inner_join(spark, chunk_size):
    left_df = frame(
        spark,
        "no long, a long",
        [(group_id, i) for group_id in GROUPS for i in GROUPS[group_id]],
    )
    right_df = left_df.selectExpr("7 - no AS no", "a AS b")
    assert rows(generate_cross_pairs(left_df, right_df, "no", chunk_size)) == rows(
        left_df.join(right_df, "no")
    )


def test_pair_generation_distributes_large_group_across_tasks(spark):
    members_df = spark.range(1000).selectExpr("1 AS no", "id")
    pairs_df = generate_pairs_within_groups(members_df, ["no"], "id", chunk_size=50)
    partition_ids_df = pairs_df.selectExpr("spark_partition_id() AS task")
    rows_per_task = rows(partition_ids_df.groupBy("task").count(), "count")
    assert sum(count for (count,) in rows_per_task) == 1000 * 999 // 2
    assert max(rows_per_task)[0] < 1000 * 999 // 2 / 4


def test_upsert_matches_null_keys_only_when_enabled(spark):
    existing_df = frame(
        spark, "key string, value long", [("a", 1), ("b", 1), (None, 1)]
    )
    incoming_df = frame(
        spark, "key string, value long", [("a", 2), ("a", 3), (None, 2)]
    )
    expected_non_null = [("a", 2), ("a", 3), ("b", 1)]
    assert rows(upsert(existing_df, incoming_df, ["key"])) == [
        (None, 1),
        (None, 2),
        *expected_non_null,
    ]
    assert rows(upsert(existing_df, incoming_df, ["key"], nulls_match=True)) == [
        (None, 2),
        *expected_non_null,
    ]


def test_duration_summary_uses_discrete_percentiles(spark):
    durations = [("a", days) for days in (-1, 0, 1, 1, 2, 3, 4, 5, 6, 7, 100)] + [
        ("b", -5)
    ]
    summary_df = summarize_durations(
        frame(spark, "name string, days int", durations), ["name"]
    )
    assert rows(summary_df) == [
        ("a", 10, 1, 12.9, 3, 7, 100),
        ("b", 0, 1, None, None, None, None),
    ]


def test_one_edit_groups_match_brute_force_edit_distance(spark):
    def get_deletion_variants(name: str) -> set[str]:
        return {name[:i] + name[i + 1 :] for i in range(len(name))}

    def is_one_edit_apart(a: str, b: str) -> bool:
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("abé", k=rng.randint(0, 5))) for _ in range(150)}
    )
    groups_df = one_edit_groups(
        frame(spark, "name string", [(n,) for n in names]), "name", "name"
    )
    actual_pairs = {
        pair
        for (members,) in groups_df.collect()
        for pair in combinations(sorted(members), 2)
    }
    assert actual_pairs == {
        pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)
    }


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(80)]
    support, flagged_counts = Counter(), Counter()
    for basket_id, items in enumerate(baskets):
        for subset in (s for size in range(2, 6) for s in combinations(items, size)):
            support[subset] += 1
            flagged_counts[subset] += basket_id % 3 == 0
    basket_items = [
        (basket_id, item, basket_id % 3 == 0)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    itemsets_df = find_frequent_itemsets(
        frame(spark, "basket long, item string, flag boolean", basket_items), 4
    )
    assert rows(itemsets_df) == sorted(
        (list(s), n, flagged_counts[s]) for s, n in support.items() if n >= 4
    )


def test_itemset_extension_distributes_large_basket_across_tasks(spark):
    basket_df = spark.range(600).selectExpr(
        "1 AS basket",
        "1 AS support",
        "0 AS flagged",
        "array(-1L) AS stem",
        "id AS item",
    )
    rows_per_task = rows(
        extend(basket_df, chunk_size=40).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in rows_per_task) == 600 * 599 // 2
    assert max(rows_per_task)[0] < 600 * 599 // 2 / 4


def test_connected_components_on_chain_hub_and_pair(spark, many_partitions):
    chain_edges = [(n, n + 1) for n in range(200)]
    hub_edges = [(1050, n) for n in range(1000, 1050)]
    components_df = connected_components(
        frame(
            spark, EDGE_SCHEMA, [*chain_edges, *hub_edges, (2001, 2000), (2000, 2001)]
        )
    )
    expected = [range(201), range(1000, 1051), range(2000, 2002)]
    assert rows(components_df) == [
        (node, nodes[0], len(nodes)) for nodes in expected for node in nodes
    ]


def test_page_rank_converges_on_slowly_mixing_graphs(spark):
    chain_edges = [(n, n + 1, 1 + n * n) for n in range(29)]
    edges = chain_edges + [(30, n, 1000) for n in range(31, 50)] + [(50, 51, 1)]
    weights = np.zeros((52, 52))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    exact_scores = np.linalg.solve(
        np.eye(52) - 0.85 * weights / weights.sum(0), np.full(52, 0.15 / 52)
    )
    _, weighted_degrees, scores = zip(
        *rows(graph.page_rank(frame(spark, EDGE_SCHEMA, edges)))
    )
    assert list(weighted_degrees) == weights.sum(0).tolist()
    assert scores == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_community_detection_separates_cliques_joined_by_weak_edge(spark):
    cliques = [range(5), range(10, 15), range(20, 22)]
    edges = [(*pair, 5) for nodes in cliques for pair in combinations(nodes, 2)] + [
        (4, 10, 1)
    ]
    communities_df = graph.communities(frame(spark, EDGE_SCHEMA, edges))
    assert rows(communities_df) == [
        (node, nodes[0], len(nodes)) for nodes in cliques for node in nodes
    ]


def test_community_detection_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.communities(frame(spark, EDGE_SCHEMA, [(1, 2, 1)]), max_sweeps=1)


@pytest.mark.parametrize(
    "algorithm", [connected_components, graph.page_rank, graph.communities]
)
def test_graph_algorithms_handle_empty_input(spark, algorithm):
    assert rows(algorithm(frame(spark, EDGE_SCHEMA, []))) == []
