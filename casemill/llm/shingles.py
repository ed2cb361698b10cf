"""Word-shingle sets and prefix filtering for Jaccard similarity joins.

Under any global shingle ordering, two sets that meet a Jaccard threshold have overlapping prefixes.
Ordering by ascending document frequency keeps boilerplate out of the prefixes and lets documents
with enough unique shingles be pruned outright.

Counting with one row per shingle would shuffle several times the corpus size. Instead, each block
of texts emits one packed row (a "pack") of distinct shingles per hash bucket, at six bytes per
shingle, and receives counts for those that occur more than once. Even a shingle found in every
document costs only one entry per block.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from casemill.llm.batches import (
    split_batches,
    bounds_of,
    from_blobs,
    hash_strings,
    concat_ranges,
    request_small_batches,
    run_start_mask,
    mix64,
    split_words,
    text_slices,
    to_blobs,
)
from casemill.llm.rows import MAX_TASKS, row_key, text_bytes
from casemill.runtime import get_shuffle_partitions

_BUCKET_TEXT_BYTES = 12 << 20

_SET_SCHEMA = (
    "row_key struct<doc_id: long, content: long>, set_id binary, n_shingles long"
)
# A pack lists a block's 32-bit ``keys`` for one bucket. For each key, ``holders`` stores the index
# of the only text in the block that contains it, or the negated text count if there are several.
# Each block has one metadata row in a negative bucket: ``roster`` lists the block's texts, and
# ``sharers`` lists the text indices for keys that occur in several texts.
_PACK_SCHEMA = (
    "block long, bucket int, keys binary, holders binary, "
    f"roster array<struct<{_SET_SCHEMA}>>, sharers binary"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.ids]
    remaining = words.remaining()
    shingles = hashes
    for shift in range(1, width):
        shingles = mix64(shingles) + np.where(
            remaining > shift, np.roll(hashes, -shift), 0
        )
    is_valid = (remaining >= width) | run_start_mask(words.owners)
    shingles = shingles[is_valid]
    doc_idx = words.owners[is_valid]
    for start, stop in pairwise(np.searchsorted(doc_idx, np.arange(len(texts) + 1))):
        shingles[start:stop].sort()
    distinct = run_start_mask(shingles) | run_start_mask(doc_idx)
    return shingles[distinct], bounds_of(
        np.bincount(doc_idx[distinct], minlength=len(texts))
    )


def shingle_blob(text: Column | str, width: int) -> Column:
    """Encode a text's shingle set as a single binary value."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_blobs(*shingle_sets(texts[chunk], width))
                for chunk in text_slices(texts)
            ]
        )

    return arrow_udf(encode, "binary")(text)


def rare_prefixes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``row_key``, a 128-bit ``set_id``, ``n_shingles`` and ``prefix`` for each row.

    Two sets whose Jaccard similarity meets ``threshold`` share a prefix key. Keys are truncated
    hashes, so a collision can add a false positive candidate but never causes a false negative.
    """
    request_small_batches(docs.sparkSession)
    min_buckets = math.ceil(text_bytes(docs) / _BUCKET_TEXT_BYTES)
    num_buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(split_batches(batches), start=first_block):
            yield _build_packs(batch, block, width, num_buckets)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    return (
        docs.select(row_key(), "text")
        .sortWithinPartitions("row_key.content", "row_key.doc_id")
        .mapInArrow(pack_partition, _PACK_SCHEMA)
        .repartitionById(min(num_buckets, MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket, f"{_PACK_SCHEMA}, counts binary")
        .groupBy("block")
        .applyInArrow(
            lambda packs: _prefixes(packs, threshold),
            f"{_SET_SCHEMA}, prefix array<long>",
        )
    )


def _build_packs(
    batch: pa.RecordBatch, block: int, width: int, num_buckets: int
) -> pa.RecordBatch:
    shingles, bounds = shingle_sets(batch["text"], width)
    sizes = np.diff(bounds)
    set_ids = [
        xxhash.xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(bounds)
    ]
    metadata = pa.StructArray.from_arrays(
        [batch["row_key"], pa.array(set_ids), pa.array(sizes)],
        ["row_key", "set_id", "n_shingles"],
    )

    keys = ((shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF).astype(
        np.int64
    )
    order = np.argsort(keys)
    keys = keys[order]
    doc_idx = np.repeat(np.arange(len(batch), dtype=np.int16), sizes)[order]
    starts = np.flatnonzero(run_start_mask(keys))
    doc_freq = np.diff(starts, append=len(keys))
    keys = keys[starts]
    doc_refs = np.where(doc_freq > 1, -doc_freq, doc_idx[starts]).astype(np.int16)
    shared_postings = doc_idx[np.repeat(doc_freq > 1, doc_freq)]

    pack_starts = np.flatnonzero(run_start_mask(keys >> 32))
    pack_bounds = np.concatenate([[0], pack_starts, [len(keys)]])
    metadata_bucket = -1 - (block + (block >> 32)) % num_buckets
    return pa.record_batch(
        {
            "block": np.full(len(pack_starts) + 1, block),
            "bucket": np.append(metadata_bucket, keys[pack_starts] >> 32).astype(
                np.int32
            ),
            "keys": to_blobs(keys.astype(np.uint32), pack_bounds),
            "holders": to_blobs(doc_refs, pack_bounds),
            "roster": pa.ListArray.from_arrays(
                [0] + [len(metadata)] * (len(pack_starts) + 1), metadata
            ),
            "sharers": [shared_postings.tobytes()] + [b""] * len(pack_starts),
        }
    )


def _count_bucket(packs: pa.Table) -> pa.Table:
    """Filter a bucket's packs to keys found in multiple texts and add their ``counts``."""
    keys, bounds = from_blobs(packs["keys"], np.uint32)
    doc_refs, _ = from_blobs(packs["holders"], np.int16)
    _, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, np.maximum(-doc_refs, 1)).astype(np.float32)[inverse]
    shared = np.flatnonzero(counts > 1)
    bounds = np.searchsorted(shared, bounds)
    arrays = {"keys": keys, "holders": doc_refs, "counts": counts}
    columns = dict(zip(packs.column_names, packs.columns, strict=True))
    return pa.table(
        columns | {name: to_blobs(arr[shared], bounds) for name, arr in arrays.items()}
    )


def _prefixes(packs: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute the prefix of each text in a block, excluding keys unique to that text."""
    packs = packs.sort_by("bucket")
    docs = pa.Table.from_struct_array(packs["roster"][0].values)
    keys, bounds = from_blobs(packs["keys"], np.uint32)
    doc_refs, _ = from_blobs(packs["holders"], np.int16)
    block_doc_freq = np.maximum(-doc_refs, 1)
    buckets = np.repeat(packs["bucket"].to_numpy().astype(np.int64), np.diff(bounds))
    keys = np.repeat(buckets << 32 | keys, block_doc_freq)
    counts = np.repeat(from_blobs(packs["counts"], np.float32)[0], block_doc_freq)
    doc_idx = np.repeat(doc_refs, block_doc_freq)
    doc_idx[doc_idx < 0] = from_blobs(packs["sharers"], np.int16)[0]

    min_overlap = -(
        -docs["n_shingles"].to_numpy() * threshold.numerator // threshold.denominator
    )
    num_shared = np.bincount(doc_idx, minlength=len(docs))
    lengths = np.clip(num_shared - min_overlap + 1, 0, num_shared)
    has_prefix = lengths[doc_idx] > 0
    keys = keys[has_prefix]
    counts = counts[has_prefix]
    doc_idx = doc_idx[has_prefix]
    sorted_keys = keys[np.lexsort((keys, counts, doc_idx))]
    prefixes = sorted_keys[
        concat_ranges(bounds_of(num_shared * (lengths > 0))[:-1], lengths)
    ]
    return docs.append_column(
        "prefix", pa.ListArray.from_arrays(bounds_of(lengths), prefixes)
    )
