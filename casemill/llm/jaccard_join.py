"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Deduplicate identical shingle sets and compute a prefix of each set's rarest shingles.
2. Assign all sets that share a prefix key to the group identified by their minimum set hash. Any
   two similar sets then share a group, and most sets belong to at most one group.
3. Pool small groups into tiles and split larger groups across several tiles. Each task builds an
   inverted index for its tile and searches it with DivideSkip.
4. Cluster near duplicates by computing connected components over the links (similar pairs). Large
   groups are first connected using random tiles, and only members outside the largest component
   are searched against the whole group.

Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``width`` words
is a single shingle. Null or blank text has an empty set and no links. Shingles are compared by
their 64-bit hashes, and the similarity threshold is inclusive.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.llm.batches import from_blobs
from casemill.llm.divide_skip import InvertedIndex
from casemill.llm.rows import broadcast_if_small, row_key, resample_rows
from casemill.llm.shingles import rare_prefixes, shingle_blob
from casemill.operators.components import connected_components
from casemill.runtime import (
    get_shuffle_partitions,
    prepare_for_skew_join,
    stored,
    materialize_with_metrics,
)

TILE_SHINGLES = 500_000

# Tiles may shrink from their configured limit down to this size to increase parallelism.
_MIN_TILE_SHINGLES = 20_000

# Per-set overhead added to the shingle count, which limits the number of tiny sets in a tile.
_SET_WEIGHT = 50


class SimilarPairs(NamedTuple):
    """The full similarity join result, without expanding identical sets into pairs."""

    members: DataFrame  # per row: doc_id and its representative (minimum doc_id with the same set)
    pairs: DataFrame  # per link between representatives: doc_id_a <= doc_id_b and their jaccard


def duplicate_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``row_key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``first_key`` per row.
    ``component_id`` is the minimum id in the component, including the row's own, and ``first_key``
    is the key of the row with that id. Sets that are already connected are not compared again,
    which avoids quadratic cost on large groups of near duplicates.

    Duplicate rows are preserved. Rows with a null or duplicate id are matched on text as usual,
    and ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    join = _TiledJoin(docs, width, threshold, tile_shingles)
    labels = join.connect(
        join.unconnected, join.small_tiles().unionByName(join.sampled_tiles())
    )
    if join.has_large_groups:
        labels = join.connect(
            labels,
            join.covering_tiles(
                _members_outside_largest_component(join.large_groups, labels)
            ),
        )

    labelled_sets = join.sets.join(labels, "set_id", "left").select(
        "set_id", "first", coalesce("label", "set_id").alias("label")
    )
    representatives = labelled_sets.groupBy("label").agg(
        F.min("first").row_key.alias("first_key")
    )
    components = labelled_sets.join(
        prepare_for_skew_join(representatives), "label"
    ).select("set_id", "first_key")
    first_key = coalesce("first_key", "row_key")
    return join.rows.join(components, "set_id", "left").select(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        first_key.doc_id.alias("component_id"),
        first_key.alias("first_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Rows with null or blank text are never near duplicates, but exact duplicate rows are removed.
    """
    components = duplicate_components(docs, width, threshold)
    copy_counts = components.groupBy("row_key").agg(
        count("*").alias("given"),
        F.max(expr("int(row_key = first_key)")).alias("copies"),
    )
    return resample_rows(docs, row_key(), copy_counts)


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and each row's representative.

    Edge cases are handled as in :func:`duplicate_components`. A row with null or blank text is its
    own representative.
    """
    join = _TiledJoin(docs, width, threshold, tile_shingles)
    representatives = join.sets.select(
        "set_id", col("first.row_key.doc_id").alias("representative")
    )
    return SimilarPairs(
        members=join.rows.join(representatives, "set_id", "left").selectExpr(
            "row_key.doc_id",
            "coalesce(representative, row_key.doc_id) AS representative",
        ),
        pairs=join.all_links()
        .join(representatives.toDF("src", "one"), "src")
        .join(representatives.toDF("dst", "other"), "dst")
        .selectExpr("sort_array(array(one, other)) AS ids", "jaccard")
        .selectExpr("ids[0] AS doc_id_a", "ids[1] AS doc_id_b", "jaccard"),
    )


def link_counts(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id`` and number of other similar rows (``n_links``).

    Rows with identical sets are counted without generating pairs. All links between distinct sets
    are still needed, so this is as expensive as :func:`similar_pairs`. Edge cases are handled as in
    :func:`duplicate_components`. Duplicate rows are linked unless their text is null or blank.
    """
    join = _TiledJoin(docs, width, threshold, tile_shingles)
    rows_per_set = stored(join.rows.filter("n_shingles > 0").groupBy("set_id").count())
    directed_links = join.all_links().selectExpr(
        "stack(2, src, dst, dst, src) AS (set_id, partner)"
    )
    totals = (
        directed_links.join(rows_per_set.toDF("partner", "count"), "partner")
        .select("set_id", "count")
        .union(rows_per_set.selectExpr("set_id", "count - 1"))
        .groupBy("set_id")
        .agg(F.sum("count").alias("n_links"))
    )
    return join.rows.join(prepare_for_skew_join(totals), "set_id", "left").selectExpr(
        "row_key", "row_key.doc_id", "zeroifnull(n_links) AS n_links"
    )


class _TiledJoin:
    """Materialized tables for a similarity join, with methods to partition its groups into tiles.

    Tile assignments have the columns ``tile``, ``set_id`` and ``asks``, which is true if the set
    is a query in that tile.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, tile_shingles: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and up to 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.tasks = get_shuffle_partitions(docs.sparkSession)
        self.rows = stored(rare_prefixes(docs, width, self.threshold))

        sort_key = struct(isnull("row_key.doc_id").alias("nameless"), "row_key")
        self.sets = stored(
            self.rows.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(F.min(sort_key).alias("first"), first("prefix").alias("prefix"))
        )
        members, metrics = materialize_with_metrics(
            self._group_members(), weight=zeroifnull(F.sum("weight"))
        )
        self.tile_shingles = min(
            tile_shingles, max(_MIN_TILE_SHINGLES, metrics.weight // self.tasks)
        )
        self.pools = max(1, math.ceil(2 * metrics.weight / self.tile_shingles))
        groups = self._with_blocks(members)
        is_large = col("blocks") * self.tile_shingles > 2 * tile_shingles
        self.small_groups = groups.filter(~is_large)
        self.large_groups = groups.filter(is_large)
        self.has_large_groups = not self.large_groups.isEmpty()
        if self.has_large_groups:
            self.large_groups = self._with_blocks(
                _merge_overlapping_groups(self.large_groups)
            )

        candidate_sets = self.sets.join(groups, "set_id", "left_semi").select(
            "first.row_key", "set_id"
        )
        self.shingles = stored(
            docs.select(row_key(), "text")
            .join(broadcast_if_small(stored(candidate_sets)), "row_key")
            .select("set_id", "text")
            .distinct()
            .select("set_id", shingle_blob("text", width).alias("shingles"))
        )
        self.unconnected = self.shingles.selectExpr("set_id", "set_id AS label")

    def small_tiles(self) -> DataFrame:
        """Pool single-block groups into shared tiles; give other groups one tile per block pair."""
        block = _hash_block("blocks")
        is_single_block = col("blocks") == 1
        pair_hash = xxhash64("group", least(block, "facing"), greatest(block, "facing"))
        tile = when(
            is_single_block, pmod(xxhash64("group"), lit(self.pools))
        ).otherwise(pair_hash)
        replicated = self.small_groups.withColumn("facing", _explode_range("blocks"))
        assignments = replicated.filter(is_single_block | (col("facing") != block))
        return assignments.select(tile.alias("tile"), "set_id", lit(True).alias("asks"))

    def sampled_tiles(self) -> DataFrame:
        """Assign each large-group member to two random tiles to connect most near duplicates."""
        blocks = array(*[_hash_block("blocks", salt) for salt in range(2)])
        return _assign_tiles(
            self.large_groups.withColumn("block", explode(blocks)), True, "block"
        )

    def covering_tiles(self, query_members: DataFrame) -> DataFrame:
        """Build tiles that compare each query member with every member of its large group."""
        bands = prepare_for_skew_join(
            query_members.groupBy("group").agg(self._blocks().alias("bands"))
        )
        queries = query_members.join(bands, "group").withColumns(
            {"band": _hash_block("bands"), "block": _explode_range("blocks")}
        )
        indexed = self.large_groups.join(bands, "group").withColumns(
            {"band": _explode_range("bands"), "block": _hash_block("blocks")}
        )
        return _assign_tiles(queries, True, "band", "block").union(
            _assign_tiles(indexed, False, "band", "block")
        )

    def search(self, labels: DataFrame, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the links within each tile as ``src`` and ``dst`` labels and their ``jaccard``."""
        threshold = self.threshold
        assignments = tiles.groupBy("set_id", "tile").agg(F.max("asks").alias("asks"))
        return (
            self.shingles.join(labels.join(assignments, "set_id"), "set_id")
            .repartition(self.tasks, "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _search_tile(tile, threshold, spanning),
                "src binary, dst binary, jaccard double",
            )
        )

    def all_links(self) -> DataFrame:
        """Return each link between distinct sets once, as ``src`` < ``dst`` and ``jaccard``."""
        tiles = self.small_tiles().unionByName(self.covering_tiles(self.large_groups))
        links = self.search(self.unconnected, tiles, spanning=False)
        ordered_endpoints = ["least(src, dst) AS src", "greatest(src, dst) AS dst"]
        return links.selectExpr(*ordered_endpoints, "jaccard").distinct()

    def connect(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the components linked within ``tiles`` and return each set's updated ``label``."""
        components = connected_components(self.search(labels, tiles, spanning=True))
        label_mapping = labels.join(
            components.withColumnRenamed("node", "label"), "label", "left"
        )
        return stored(
            label_mapping.selectExpr("set_id", "coalesce(component, label) AS label")
        )

    def _group_members(self) -> DataFrame:
        """Return one row of ``set_id``, ``weight`` and ``group`` per group membership."""
        weight = (col("n_shingles") + _SET_WEIGHT).alias("weight")
        prefix_keys = self.sets.select("set_id", weight, explode("prefix").alias("key"))
        shared_keys = (
            prefix_keys.groupBy("key")
            .agg(F.min(xxhash64("set_id")).alias("group"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        return (
            prefix_keys.join(prepare_for_skew_join(shared_keys), "key")
            .drop("key", "holders")
            .distinct()
        )

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("group").agg(self._blocks().alias("blocks"))
        return stored(members.join(prepare_for_skew_join(block_counts), "group"))

    def _blocks(self) -> Column:
        """Compute a group's number of tile-sized blocks. Two sets of any size always fit in one."""
        return ceil(least(F.sum("weight") / self.tile_shingles, count("*") / 2))


def _hash_block(block_count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("set_id", lit(salt)), col(block_count_col))


def _explode_range(stop_col: str) -> Column:
    return explode(sequence(lit(0), col(stop_col) - 1))


def _assign_tiles(members: DataFrame, is_query: bool, *key_cols: str) -> DataFrame:
    tile = xxhash64("group", *key_cols).alias("tile")
    return members.select(tile, "set_id", lit(is_query).alias("asks"))


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge a group into another if that is the largest group for a majority of its members.

    Near duplicates share many prefix keys and would otherwise be compared once per key.
    """
    largest_groups = members.groupBy("set_id").agg(
        F.max(struct("blocks", "group")).group.alias("home")
    )
    vote_counts = (
        members.join(largest_groups, "set_id").groupBy("group", "home").count()
    )
    merge_targets = vote_counts.groupBy("group").agg(
        expr("IF(2 * max(count) > sum(count), max_by(home, count), group) AS home")
    )
    reassigned = members.join(prepare_for_skew_join(merge_targets), "group")
    return reassigned.selectExpr("set_id", "weight", "home AS group").distinct()


def _members_outside_largest_component(
    members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members outside their group's largest component.

    Any remaining link between components has at least one endpoint among these members.
    """
    labelled = members.join(labels, "set_id")
    component_sizes = labelled.groupBy("group", "label").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "label")).label.alias("core")
    )
    return stored(
        labelled.join(prepare_for_skew_join(largest_components), "group").filter(
            "label <> core"
        )
    )


def _search_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    index = InvertedIndex(*from_blobs(tile["shingles"], np.uint64))
    labels = tile["label"].combine_chunks()
    component_ids = labels.dictionary_encode().indices.to_numpy().copy()
    queries = np.flatnonzero(tile["asks"].to_numpy())
    links = list(_find_links(index, queries, component_ids, threshold, spanning))
    src, dst, overlap = np.array(links, np.int64).reshape(-1, 3).T
    jaccard = overlap / (index.sizes[src] + index.sizes[dst] - overlap)
    return pa.table(
        {"src": labels.take(src), "dst": labels.take(dst), "jaccard": jaccard}
    )


def _find_links(
    index: InvertedIndex,
    queries: np.ndarray,
    component_ids: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(src, dst, overlap)`` per link. If ``spanning``, only those that merge components."""
    sizes = index.sizes

    def meets_threshold(overlap, size_sum):
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    not_queried = np.ones(len(sizes), bool)
    for query in queries:
        not_queried[query] = False
        min_overlap = math.ceil(threshold * int(sizes[query]))
        eligible = not_queried & meets_threshold(
            index.overlap_bounds(query), sizes + sizes[query]
        )
        while (eligible := eligible & (component_ids != component_ids[query])).any():
            candidates = index.search(query, min_overlap, eligible)
            links = (
                (query, dst, n)
                for dst, n in candidates
                if meets_threshold(n, sizes[query] + sizes[dst])
            )
            if not spanning:
                yield from links
            link = next(links, None)
            if link is None:
                break
            yield link
            # Resume the search after this match, skipping the rest of its component.
            eligible[: link[1]] = False
            component_ids[component_ids == component_ids[query]] = component_ids[
                link[1]
            ]
