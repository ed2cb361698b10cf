"""Test multi-index hashing against a brute-force nearest-neighbour search."""

import random

import pytest
from pyspark.sql.functions import col

from casemill.llm.hamming_search import nearest_codes, sign_code
from tests.helpers import frame, rows
from tests.llm.corpus import add_conflicting_columns

CODES_SCHEMA = "id long, code binary"


def brute_force_search(queries, codes, k) -> list[tuple]:
    def get_valid_records(records):
        return {
            (code_id, code) for code_id, code in records if code_id is not None and code
        }

    results = []
    for query_id, query in get_valid_records(queries):
        distances = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in get_valid_records(codes)
            if len(code) == len(query)
        )
        results += [
            (query_id, rank, code_id, d)
            for rank, (d, code_id) in enumerate(distances[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("tiling", [{}, {"shard_rows": 150, "block_queries": 20}])
def test_matches_brute_force_across_code_lengths_with_ties_and_skew(spark, tiling):
    rng = random.Random(1)
    codes = [rng.randbytes(length) for length in (1, 3, 8, 16) for _ in range(120)]
    codes = list(
        enumerate(codes + [codes[250]] * 240 + [b"\0" * 5, b"\xff" * 5, None, b""])
    )
    codes += [codes[0], (None, b"\1"), (0, b"\2")]
    queries = codes[::17] + codes[-7:] + [(9000, b"no such length")]
    result = nearest_codes(
        frame(spark, CODES_SCHEMA, queries),
        add_conflicting_columns(frame(spark, CODES_SCHEMA, codes)),
        k=5,
        **tiling
    )
    assert rows(result) == brute_force_search(queries, codes, 5)


def test_returns_no_rows_when_either_input_is_empty(spark):
    codes_df = frame(spark, CODES_SCHEMA, [(1, b"a")])
    empty_df = frame(spark, CODES_SCHEMA, [])
    assert (
        rows(nearest_codes(codes_df, empty_df))
        == rows(nearest_codes(empty_df, codes_df))
        == []
    )


def test_sign_code_sets_bits_only_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -0.0, 3.0], [], None]
    df = frame(spark, "no long, vector array<float>", list(enumerate(vectors)))
    codes = df.select("no", sign_code(col("vector")))
    assert rows(codes) == [(0, bytes([0b10000110, 0b10000000])), (1, None), (2, None)]
