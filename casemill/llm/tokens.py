"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from casemill.llm.batches import (
    split_batches,
    bounds_of,
    concat_ranges,
    request_small_batches,
    split_words,
    text_slices,
    to_blobs,
)

_REMEMBERED_BYTES = 40 << 20
_CALL_BYTES = 16 << 10
_IDS = pa.list_(pa.uint32())

# Latin-1 letters and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    ``capacity`` tokens, into full pieces and a remainder. ``start`` is the piece's token offset in
    the document, and ``ids`` holds little-endian uint32 values.

    Set ``by_word`` if the tokenizer lowercases, drops whitespace, and never merges a run of letters
    with what follows it. Each distinct word is then encoded only once, regardless of case and
    trailing punctuation, which produces the same ids several times faster.

    A null or empty text yields only ``end_id``. Every row is a separate document, even with a null
    or duplicate id. Other columns are ignored, and empty input produces no rows.
    """
    request_small_batches(docs.sparkSession)
    definition = Path(tokenizer_file).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        encode = state["encoder"].by_word if by_word else state["encoder"].whole
        for batch in split_batches(batches):
            encoded = encode(batch["text"].fill_null(""))
            bounds = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy().astype("<u4"), bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": to_blobs(ids, bounds_of(piece_lengths)),
                }
            )

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(self, definition: str):
        # Each task has a single core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)}
        )

    def whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _IDS)]
        for chunk in text_slices(texts, _CALL_BYTES):
            encoded = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encoded], _IDS))
        return pa.concat_arrays(parts)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        parts = _split_stems_and_punctuation(
            words.vocabulary.cast(pa.string())
        ).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_tokens = self._look_up(parts.dictionary).take(interleaved)
        word_tokens = _concat_lists(
            part_tokens, np.arange(0, len(interleaved) + 1, 2)
        ).take(words.ids)
        return _concat_lists(word_tokens, bounds_of(words.counts))

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding and caching any cache misses."""
        # Evict the newest entries, since the most frequent words tend to be cached first.
        while self.memory.get_total_buffer_size() > _REMEMBERED_BYTES:
            chunks = self.memory.to_batches()
            self.memory = pa.Table.from_batches(
                chunks[: len(chunks) // 2], self.memory.schema
            )
        vocab_idx = pc.index_in(self.memory["word"], vocabulary)
        hits = vocab_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocabulary)), hits)
        new_ids = self.whole(vocabulary.take(misses))
        ids = pa.concat_arrays(
            [*self.memory["ids"].filter(vocab_idx.is_valid()).chunks, new_ids]
        )
        new_entries = pa.table({"word": vocabulary.take(misses), "ids": new_ids})
        self.memory = pa.concat_tables(
            [self.memory, new_entries] if len(misses) else [self.memory]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def _split_stems_and_punctuation(words: pa.Array) -> pa.Array:
    """Return the lowercased stems of all words, followed by their trailing punctuation.

    Words that are not just letters plus optional trailing punctuation are left intact.
    """
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    can_split = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
    stems = pc.if_else(
        can_split, pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), words
    )
    return pa.concat_arrays([stems, pc.if_else(can_split, suffixes, "")])


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
