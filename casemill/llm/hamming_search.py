"""Exact nearest neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into ``m`` segments, each with its own hash table. Search step ``s`` probes table
``s mod m`` at radius ``s div m``. Any code not found in steps 0 to ``s`` differs in more than ``s``
bits, so a query terminates once its k-th verified distance is at most ``s`` (Norouzi, Punjani and
Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).

Rows are hash-partitioned into index shards and queries into blocks, both of bounded size. Each
block-shard pair is searched independently, and the per-shard results are merged for each query.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from casemill.llm.batches import (
    bounds_of,
    from_blobs,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from casemill.runtime import get_shuffle_partitions, stored

_SEGMENT_VALUES = 1 << 16
_WORK_ITEMS = 1 << 20  # limit on probes or candidates in memory at once
_NOT_FOUND = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Quantize a vector to a binary code with one bit per dimension, set for positive values.

    Nulls, NaNs and the padding in the last byte are encoded as zero bits. Returns null for a null
    or empty vector.
    """

    def encode_byte(offset: Column) -> Column:
        values = [nanvl(get(vector, offset + bit), lit(0.0)) for bit in range(8)]
        bits = [
            when(value > 0, 128 >> bit).otherwise(0) for bit, value in enumerate(values)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, encode_byte), ""))
    )


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_queries: int = 1 << 14,
) -> DataFrame:
    """Return the ``k`` nearest rows for each query by Hamming distance.

    Both inputs need a long ``id`` and a binary ``code``; other columns are ignored. The result has
    columns ``query_id``, ``rank``, ``neighbour_id`` and ``distance``. Ranks start at 1 and ties are
    broken by the smaller id. A query that also appears in ``rows`` matches itself.

    Rows with a null id or a null or empty code are dropped, duplicates are removed, and only codes
    of the same length are compared. Queries that share an id are ranked separately. If there are
    fewer than ``k`` rows, all are returned. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _prepare_codes(queries)
    rows = _prepare_codes(rows)
    n_shards = max(1, math.ceil(rows.count() / shard_rows))
    cores_per_shard = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = max(cores_per_shard, math.ceil(queries.count() / block_queries))
    keys = ["shard", "block", "code_bytes"]
    n_partitions = get_shuffle_partitions(rows.sparkSession)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated = df.select(
            "*",
            pmod(xxhash64("id", "code"), lit(n_buckets)).cast("int").alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
            length("code").alias("code_bytes"),
        )
        return replicated.repartition(n_partitions, *keys).groupBy(*keys)

    candidates = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(rows, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, code binary, neighbour_id long, distance int",
        )
    )
    window = Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id")
    ranked = candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")


def _prepare_codes(df: DataFrame) -> DataFrame:
    valid_rows = df.filter("id IS NOT NULL AND length(code) > 0")
    return stored(valid_rows.selectExpr("CAST(id AS long) AS id", "code").distinct())


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_idx = top_k = np.empty(0, np.int64)
    if len(block) and len(shard):
        shard = _limit_rows_per_code(shard, k).sort_by("id")
        k = min(k, len(shard))
        top_k = _MultiIndex(_segments(shard)).nearest(_segments(block), k).ravel()
        query_idx = np.repeat(np.arange(len(block)), k)
    return pa.table(
        {
            "query_id": block["id"].take(query_idx),
            "code": block["code"].take(query_idx),
            "neighbour_id": shard["id"].take(top_k & 0xFFFFFFFF),
            "distance": (top_k >> 32).astype(np.int32),
        }
    )


def _limit_rows_per_code(shard: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` smallest ids per code to avoid hot buckets; no others can be in the top k."""
    shard = shard.sort_by([("code", "ascending"), ("id", "ascending")])
    starts = np.flatnonzero(run_start_mask(shard["code"].to_numpy()))
    return shard.take(
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(shard)), k))
    )


def _segments(table: pa.Table) -> np.ndarray:
    """Split the codes into 16-bit segments, with one row per code."""
    codes = from_blobs(table["code"], np.uint8)[0].reshape(len(table), -1)
    return np.pad(codes, [(0, 0), (0, codes.shape[1] % 2)]).view(np.uint16)


class _MultiIndex:
    """An index with one direct-address table per segment, mapping segment values to rows."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.members = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.sizes = list(map(partial(np.bincount, minlength=_SEGMENT_VALUES), codes.T))
        self.starts = list(map(bounds_of, self.sizes))

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` nearest rows in order, packed as ``distance << 32 | row``."""
        n_segments = self.codes.shape[1]
        all_masks = np.arange(_SEGMENT_VALUES, dtype=np.uint16)
        top_k = np.full((len(queries), k), _NOT_FOUND)
        pending = np.arange(len(queries))
        for step in count():
            radius, table = divmod(step, n_segments)
            masks = all_masks[np.bitwise_count(all_masks) == radius]
            for query_idx, row_idx in self._probe(
                table, queries[:, table], pending, masks
            ):
                bit_diffs = np.bitwise_count(queries[query_idx] ^ self.codes[row_idx])
                entries = bit_diffs.sum(axis=1, dtype=np.int64) << 32 | row_idx
                closer = np.flatnonzero(entries < top_k[query_idx, -1])
                # A row appears in every table; deduplicate by keeping the first step that finds it.
                hit_steps = bit_diffs[closer].astype(np.int64) * n_segments + np.arange(
                    n_segments
                )
                first_hits = closer[hit_steps.min(axis=1) == step]
                _merge_top_k(top_k, query_idx[first_hits], entries[first_hits])
            pending = pending[top_k[pending, -1] >> 32 > step]
            if not len(pending):
                return top_k

    def _probe(
        self, table: int, values: np.ndarray, pending: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired query and row indices whose segments differ by one of the XOR ``masks``."""
        for batch in slice_by_size(np.full(len(pending), len(masks)), _WORK_ITEMS):
            buckets = values[pending[batch], None] ^ masks
            sizes = self.sizes[table][buckets]
            n_hits = sizes.sum(axis=1)
            for chunk in slice_by_size(n_hits, _WORK_ITEMS):
                positions = concat_ranges(
                    self.starts[table][buckets[chunk]].ravel(), sizes[chunk].ravel()
                )
                yield np.repeat(pending[batch][chunk], n_hits[chunk]), self.members[
                    table
                ][positions]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, entries: np.ndarray) -> None:
    """Merge new entries into the sorted rows of ``top_k`` in place."""
    affected_queries = np.unique(query_idx)
    k = top_k.shape[1]
    query_idx = np.concatenate([query_idx, np.repeat(affected_queries, k)])
    entries = np.concatenate([entries, top_k[affected_queries].ravel()])
    order = np.lexsort((entries, query_idx))
    starts = np.flatnonzero(run_start_mask(query_idx[order]))
    top_k[affected_queries] = entries[order[starts[:, None] + np.arange(k)]]
