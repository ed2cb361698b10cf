"""Vectorised helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
SLICE_ROWS = 8192

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # source text index of each word
    counts: np.ndarray  # word count of each text

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.ids))

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, word_values, len(self.counts))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, treating null texts as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)


def request_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch of texts is tens of megabytes, and the JVM and the Python worker each keep
    several off-heap buffers of that size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES * 15 // 16))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        max_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``max_bytes`` to limit a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller batches with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = bounds_of(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` as binary, which Spark transfers much faster than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs into values and offsets; the inverse of :func:`to_blobs`."""
    values = np.frombuffer(b"".join(blobs.to_pylist()), dtype)
    return values, bounds_of(pc.binary_length(blobs).to_numpy()) // values.itemsize
