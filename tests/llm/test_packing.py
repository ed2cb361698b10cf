"""Test token pieces against the reference tokenizer and packing against a linear search."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemill.llm import jobs, tokens
from casemill.llm.packing import BestFitPacker, pack_pieces, estimate_shard_count
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    make_records_with_ids,
    generate_prose,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
TOKENIZER_EDGE_CASES = [
    "It's 'S we'll\tWE'LL 1234 ...!! á ́a ΟΔΟΣ  x　y\x85z\x1f \x0b",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "x" * 70_000,
    " ".join(["a"] * 2047),
    " ".join(["a"] * 2048),
    generate_prose(random.Random(1), 30_000),
]


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(
    records, vocab_file: str, capacity: int, eos_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary(vocab_file))
    pieces = []
    for doc_id, text in records:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            eos_id
        ]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sort_records(pieces)


def expected_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining = []
    for length in lengths:
        if max(remaining, default=0) < length:
            remaining.append(capacity)
        remaining[
            remaining.index(min(free for free in remaining if free >= length))
        ] -= length
    return sorted(remaining)


def get_remaining_capacities(placements, capacity: int) -> list[int]:
    """Assert that no sequence has gaps or overflows and return the sorted remaining capacities."""
    used = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used[sequence_id]
        used[sequence_id] += length
    assert max(used.values(), default=0) <= capacity
    return sorted(capacity - size for size in used.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_finds_best_fit_sequence(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    placements = [(*packer.place(length), length) for length in lengths]
    assert get_remaining_capacities(
        placements, capacity
    ) == expected_remaining_capacities(lengths, capacity)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packer_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        BestFitPacker(8).place(length)


def test_job_splits_only_long_documents_and_packs_by_best_fit_decreasing(
    spark, folder_of
):
    rng = random.Random(2)
    texts = (
        EDGE_CASE_TEXTS
        + TOKENIZER_EDGE_CASES
        + [generate_prose(rng, rng.randint(1, 900)) for _ in range(80)]
    )
    records = make_records_with_ids(texts)
    packed = rows(
        jobs.packed_pieces(spark, folder_of(documents=documents(spark, records)))
    )
    expected = expected_pieces(records, "word_bpe_49k.json", 2048, 0)
    assert [row[:5] for row in packed] == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = sorted((row[3] for row in expected), reverse=True)
    placements = [
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in packed
    ]
    assert get_remaining_capacities(placements, 2048) == expected_remaining_capacities(
        lengths, 2048
    )


@pytest.fixture(scope="module")
def encoder():
    return tokens._Encoder(Path(vocabulary("word_bpe_49k.json")).read_text("utf-8"))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from("aSt'Éß×Σ7 \n.,!\"*<|\u0301\xa0")) | st.text()))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    texts = pa.array(texts, pa.string())
    assert encoder.by_word(texts) == encoder.whole(texts)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    records = make_records_with_ids(EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES[:2])
    vocab_file = "byte_bpe_50k.json"
    pieces = tokens.tokenize_into_pieces(
        documents(spark, records), vocabulary(vocab_file), 7, 50256
    )
    assert rows(pieces) == expected_pieces(records, vocab_file, 7, 50256)


@pytest.mark.parametrize("remembered", [2000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(spark, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered)
    monkeypatch.setattr("casemill.llm.batches.SLICE_ROWS", 2)
    records = make_records_with_ids(
        [generate_prose(random.Random(seed), 40, (1, 2)) for seed in range(30)]
    )
    vocab_file = "word_bpe_49k.json"
    pieces = tokens.tokenize_into_pieces(
        documents(spark, records), vocabulary(vocab_file), by_word=True
    )
    assert rows(pieces) == expected_pieces(records, vocab_file, 2048, 0)


def test_shards_have_disjoint_sequence_ids_and_low_padding(spark):
    rng = random.Random(3)
    records = [
        (doc_id, 0, min(100, math.ceil(rng.expovariate(1 / 25))))
        for doc_id in range(6000)
    ]
    pieces = frame(spark, PIECES_SCHEMA, records).selectExpr("*", "'old' AS offset")
    packed = pack_pieces(pieces, shards=4, capacity=100)
    placements = rows(packed, "sequence_id", "offset", "length")
    assert len(placements) == len(records)
    assert (
        len(get_remaining_capacities(placements, 100))
        <= sum(length for *_, length in records) / 100 + 8
    )


def test_shard_count_scales_with_corpus_size_up_to_max_tasks(spark, monkeypatch):
    monkeypatch.setattr("casemill.llm.packing.SHARD_TEXT_BYTES", 1000)
    monkeypatch.setattr("casemill.llm.packing.MAX_TASKS", 5)
    corpora = [documents(spark, [(1, "x" * size)]) for size in (0, 2500, 90_000)]
    assert [estimate_shard_count(docs) for docs in corpora] == [1, 3, 5]


def test_empty_input_returns_no_pieces(spark, folder_of):
    assert (
        rows(jobs.packed_pieces(spark, folder_of(documents=documents(spark, [])))) == []
    )
