"""Centrality and community detection on undirected edges with ``src``, ``dst`` and ``weight``.

Both algorithms iterate joins and aggregations. Intermediate state is materialized to scratch tables
to truncate lineage, so losing an executor only repeats the work since the last materialization.
Only a few aggregates per iteration are collected to the driver.
"""

import logging
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from casemill.runtime import prepare_for_skew_join, stored, materialize_with_metrics

_log = logging.getLogger(__name__)

_RANK_STEPS_PER_CHECK = 4
_SKIP_MOVE_ONE_IN = 5
_MAX_STALLED_SWEEPS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)", *other_columns
    )


def _build_weighted_arcs(edges: DataFrame) -> tuple[DataFrame, DataFrame, Row]:
    """Return the nodes and the arcs, both with the ``strength`` of ``node``, and graph totals.

    Each node also gets a zero-weight self-loop, so a single join retrieves both its own state and
    its neighbours' state.
    """
    arcs = symmetrize_edges(stored(edges.select("src", "dst", "weight")))
    strengths = arcs.groupBy("node").agg(F.sum("weight").alias("strength"))
    self_loops = strengths.selectExpr(
        "node", "node AS neighbour", "0L AS weight", "strength"
    )
    arcs, totals = materialize_with_metrics(
        arcs.join(prepare_for_skew_join(strengths), "node").unionByName(self_loops),
        nodes=expr("count_if(node = neighbour)"),
        strength=F.sum("weight"),
    )
    return arcs.filter("node = neighbour").select("node", "strength"), arcs, totals


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 300,
) -> DataFrame:
    """Return ``node``, ``strength`` and weighted PageRank ``score`` within relative ``tolerance``.

    The transition matrix of an undirected graph has real eigenvalues, which allows momentum
    acceleration (Golub and Varga, 1961). This takes about a third of the steps of power iteration.
    """
    nodes, arcs, totals = _build_weighted_arcs(edges)
    if not totals["nodes"]:
        return nodes.withColumn("score", lit(0.0))
    teleport = (1 - damping) / totals["nodes"]
    initial_score = f"{teleport}D + {damping}D * strength / {totals['strength']}"
    state = nodes.selectExpr(
        "node", f"{initial_score} AS score", f"{initial_score} AS previous"
    )

    for _ in range(0, max_steps, _RANK_STEPS_PER_CHECK):
        for _ in range(_RANK_STEPS_PER_CHECK):
            state = _run_pagerank_step(arcs, state, teleport, damping)
        state = stored(state)
        # Each score's relative error is at most twice the maximum scaled residual. The bound also
        # holds for ``walked``, which is the result of one more power iteration step.
        min_ratio = state.selectExpr("greatest(min(previous / strength), 0D)").scalar()
        scale = teleport + (1 - damping) * min_ratio * col("strength")
        max_residual = state.select(
            F.max(expr("abs(walked - previous)") / scale)
        ).first()[0]
        if 2 * max_residual <= tolerance * (1 - tolerance):
            return state.selectExpr("node", "strength", "walked AS score")
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps.")


def _run_pagerank_step(
    arcs: DataFrame, state: DataFrame, teleport: float, damping: float
) -> DataFrame:
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    return (
        arcs.join(state.selectExpr("node", "score", "previous"), "node")
        .groupBy("neighbour")
        .agg(
            expr(
                f"{teleport}D + {damping}D * sum(score * weight / strength) AS walked"
            ),
            expr("sum(weight) AS strength"),
            expr("max(IF(node = neighbour, score, NULL)) AS last"),
            expr("max(IF(node = neighbour, previous, NULL)) AS before_last"),
        )
        .selectExpr(
            "neighbour AS node",
            "strength",
            "walked",
            f"before_last + {momentum}D * (walked - before_last) AS score",
            "last AS previous",
        )
    )


def communities(
    edges: DataFrame, min_gain: float = 0.005, max_sweeps: int = 200
) -> DataFrame:
    """Detect communities by modularity optimization.

    Runs the local-moving phase of the Louvain method (Blondel et al., 2008) on all nodes in
    parallel. Each sweep skips a hash-selected subset of nodes to prevent neighbours from
    oscillating. Stops when the total potential modularity gain is below ``min_gain`` or modularity
    stalls for several sweeps, and raises ``RuntimeError`` if ``max_sweeps`` is exhausted. Nodes
    only move along edges, so no community spans two components. The result is deterministic.

    Returns ``node``, ``community`` (the community's minimum node) and ``community_size``.
    """
    nodes, arcs, totals = _build_weighted_arcs(edges)
    labels = nodes.withColumn("label", col("node"))
    if totals["nodes"]:
        labels = _optimize_modularity(
            arcs, labels, totals["strength"], min_gain, max_sweeps
        )
    community_stats = labels.groupBy("label").agg(
        F.min("node").alias("community"), count("*").alias("community_size")
    )
    return labels.join(prepare_for_skew_join(community_stats), "label").select(
        "node", "community", "community_size"
    )


def _optimize_modularity(
    arcs: DataFrame,
    state: DataFrame,
    total_strength: int,
    min_gain: float,
    max_sweeps: int,
) -> DataFrame:
    """Run local-moving sweeps and return the state with the highest modularity."""
    best_state = state
    best_modularity = -math.inf
    best_sweep = 0
    for sweep in range(max_sweeps):
        next_state, metrics = materialize_with_metrics(
            _move_nodes(arcs, state, total_strength, sweep),
            modularity=F.sum("modularity"),
            gain=F.sum("gain"),
        )
        _log.info("Modularity before sweep %d: %.4f", sweep, metrics["modularity"])
        if round(metrics["modularity"], 9) > best_modularity:
            best_state = state
            best_modularity = round(metrics["modularity"], 9)
            best_sweep = sweep
        if metrics["gain"] < min_gain or sweep - best_sweep >= _MAX_STALLED_SWEEPS:
            return best_state
        state = next_state
    raise RuntimeError(f"The communities did not converge in {max_sweeps} sweeps.")


def _move_nodes(
    arcs: DataFrame, state: DataFrame, total_strength: int, sweep: int
) -> DataFrame:
    """Return the next state with each node's pre-move ``modularity`` term and possible ``gain``."""
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    volume_without_node = "volume - IF(is_own, strength, 0)"
    candidates = (
        arcs.join(state.selectExpr("node AS neighbour", "label"), "neighbour")
        .groupBy("node", "strength", "label")
        .agg(expr("sum(weight) AS ties"), expr("bool_or(node = neighbour) AS is_own"))
        .join(volumes, "label")
        .withColumn(
            "fit",
            expr(
                f"(ties - strength / {total_strength} * ({volume_without_node})) / {total_strength}"
            ),
        )
    )
    skip_move = f"pmod(xxhash64('sweep {sweep}', node), {_SKIP_MOVE_ONE_IN}) = 0"
    return (
        candidates.groupBy("node", "strength")
        .agg(
            expr("max(struct(fit, is_own, label)) AS best"),
            expr("max(struct(is_own, fit, label)) AS own"),
        )
        .selectExpr(
            "node",
            "strength",
            f"IF({skip_move}, own.label, best.label) AS label",
            f"own.fit - pow(strength / {total_strength}, 2) AS modularity",
            "2 * (best.fit - own.fit) AS gain",
        )
    )
