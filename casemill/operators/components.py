"""Connected components by randomized contraction.

Each iteration rehashes the nodes with a new salt and merges each node into the lowest-hash node
connected to it within any Arrow batch. This removes a constant fraction of the nodes regardless of
topology, so even a long chain needs few iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each iteration's state is materialized to a scratch table.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from casemill.runtime import prepare_for_skew_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with columns ``src`` and ``dst``.

    Returns ``node``, ``component`` (the component's minimum node) and ``component_size``.
    """
    contractions = []
    edges = stored(edges.select("src", "dst").filter("src <> dst"))
    while not edges.isEmpty():
        representatives = stored(
            _find_local_roots(edges, salt=f"step {len(contractions)}")
            .groupBy("node")
            .agg(expr("min(struct(draw, leader)).leader AS leader"))
        )
        edges = stored(
            edges.join(representatives.toDF("src", "one"), "src")
            .join(representatives.toDF("dst", "other"), "dst")
            .filter("one <> other")
            .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
            .distinct()
        )
        contractions.append(representatives)

    # No edges remain, so this starts empty. Unwind the contractions to map original nodes to roots.
    roots = edges.toDF("node", "root")
    for representatives in reversed(contractions):
        joined = representatives.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.selectExpr("node", "coalesce(root, leader) AS root")
    roots = stored(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return roots.join(prepare_for_skew_join(components), "root").drop("root")


def _find_local_roots(edges: DataFrame, salt: str) -> DataFrame:
    """Run union-find on each Arrow batch of edges.

    Returns each ``node`` with its lowest-hash connected node (``leader``) and that hash (``draw``).
    """
    hashed_edges = edges.select(
        xxhash64(lit(salt), "src").alias("src_draw"),
        "src",
        xxhash64(lit(salt), "dst").alias("dst_draw"),
        "dst",
    )

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[tuple, tuple] = {}

        def find_root(node: tuple) -> tuple:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            parent.clear()
            for edge in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                endpoint_roots = find_root(edge[:2]), find_root(edge[2:])
                parent[max(endpoint_roots)] = min(endpoint_roots)
            roots, node_type = [find_root(node) for node in parent], batch["src"].type
            yield pa.record_batch(
                {
                    "node": pa.array([node_id for _, node_id in parent], node_type),
                    "draw": pa.array([node_hash for node_hash, _ in roots], pa.int64()),
                    "leader": pa.array([node_id for _, node_id in roots], node_type),
                }
            )

    schema = hashed_edges.selectExpr(
        "src AS node", "src_draw AS draw", "src AS leader"
    ).schema
    return hashed_edges.mapInArrow(union_find, schema)
