"""Test the Jaccard join against an all-pairs comparison, and DivideSkip against naive counting."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casemill.llm.divide_skip import InvertedIndex, merge_skip
from casemill.llm.jaccard_join import (
    drop_near_duplicates,
    duplicate_components,
    link_counts,
    similar_pairs,
)
from casemill.llm.shingles import rare_prefixes
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_records,
    make_records_with_ids,
    generate_prose,
    split_words,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def expected_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]


def expected_components(
    records: list[tuple], width: int, threshold: float
) -> list[tuple]:
    sets = [make_shingles(text, width) for _, text in records]
    labels = np.arange(len(records))
    for a, b, _ in expected_similar_pairs(sets, threshold):
        labels[labels == labels[a]] = labels[b]
    label_id_pairs = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, records)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return sort_records(
        (doc_id, len(s), min_id_by_label.get(label))
        for (doc_id, _), s, label in zip(records, sets, labels)
    )


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Build texts with shared boilerplate, an edit chain, exact duplicates and many varied near-duplicates."""
    rng = random.Random(1)

    def apply_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["oh"], [words[pos], "ah"]])
        return " ".join(words)

    boilerplate = generate_prose(rng, 60)
    base_text = generate_prose(rng, 90)
    texts = [
        f"{boilerplate} {generate_prose(rng, rng.randint(0, 40))}" for _ in range(60)
    ]
    texts += accumulate(
        range(25),
        lambda text, _: apply_edits(text, 1),
        initial=generate_prose(rng, 120),
    )
    texts += [apply_edits(base_text, rng.randint(0, 5)) for _ in range(140)] + [
        base_text.upper()
    ] * 30
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two\tWORDS", "É", "é"]
    rng.shuffle(texts)
    return make_records_with_ids([*texts, base_text])


@given(SETS_STRATEGY, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    entries = [value for values in posting_lists for value in sorted(values)]
    result = merge_skip(
        entries, list(accumulate(map(len, posting_lists), initial=0)), min_count
    )
    assert list(result) == sorted(
        item for item in Counter(entries).items() if item[1] >= min_count
    )


@given(SETS_STRATEGY, st.integers(1, 8))
def test_divide_skip_finds_sets_meeting_min_overlap(sets, min_overlap):
    tokens = np.array([token for members in sets for token in members], np.uint64)
    index = InvertedIndex(tokens, np.cumsum([0, *map(len, sets)]))
    eligible = np.arange(len(sets)) != 1
    overlaps = [(i, len(sets[0] & members)) for i, members in enumerate(sets) if i != 1]
    assert list(index.search(0, min_overlap, eligible)) == [
        o for o in overlaps if o[1] >= min_overlap
    ]


@given(SETS_STRATEGY)
def test_overlap_never_exceeds_upper_bound(sets):
    # Use few distinct low bits so that many tokens collide on the same bit.
    tokens = np.array(
        [2**64 - 1 - 16 * token for members in sets for token in members], np.uint64
    )
    bounds = InvertedIndex(tokens, np.cumsum([0, *map(len, sets)])).overlap_bounds(0)
    assert all(
        len(sets[0] & members) <= bound for members, bound in zip(sets[1:], bounds[1:])
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(3, 0.9, 9000), (5, 0.8, 2000)]
)
def test_components_match_brute_force(spark, records, width, threshold, tile):
    result = duplicate_components(documents(spark, records), width, threshold, tile)
    expected = expected_components(records, width, threshold)
    assert rows(result, "doc_id", "n_shingles", "component_id") == expected


def test_prefixes_are_unchanged_when_shingle_buckets_share_a_task(
    spark, records, monkeypatch
):
    docs = documents(spark, records)
    baseline = rows(rare_prefixes(docs, 3, Fraction(9, 10)), "set_id", "prefix")
    monkeypatch.setattr("casemill.llm.shingles.MAX_TASKS", 3)
    assert rows(rare_prefixes(docs, 3, Fraction(9, 10)), "set_id", "prefix") == baseline
    assert any(prefix for _, prefix in baseline)


def test_similar_pairs_match_brute_force_across_tiles(
    spark, records, without_broadcasts
):
    records = records[:-2]
    members, pairs = similar_pairs(
        documents(spark, records), 2, 0.85, tile_shingles=3000
    )
    first_id_by_set = {
        make_shingles(text, 2): doc_id
        for doc_id, text in reversed(records)
        if split_words(text)
    }
    assert rows(members) == [
        (doc_id, first_id_by_set.get(make_shingles(t, 2), doc_id))
        for doc_id, t in records
    ]
    ids = list(first_id_by_set.values())
    edges = expected_similar_pairs(list(first_id_by_set), 0.85)
    assert rows(pairs) == sorted(
        (*sorted([ids[a], ids[b]]), similarity) for a, b, similarity in edges
    )


def test_link_counts_match_brute_force(spark, records):
    edges = expected_similar_pairs(
        [make_shingles(text, 3) for _, text in records], 0.85
    )
    degrees = Counter(node for *pair, _ in edges for node in pair)
    result = link_counts(documents(spark, records), 3, 0.85, tile_shingles=3000)
    expected = sort_records(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(records)
    )
    assert rows(result, "doc_id", "n_links") == expected


def test_deduplicates_long_texts_and_pairs_at_exact_threshold(spark):
    long_text = generate_prose(random.Random(2), 300_000)
    words = [f"w{i}" for i in range(15)]
    at_threshold = [
        (3, " ".join(words[:14])),
        (4, " ".join(words[:12])),
        (5, " ".join(words[3:])),
    ]
    records = [
        (1, long_text),
        (2, f"{long_text} and more"),
        *at_threshold,
        (6, None),
        (7, None),
    ]
    docs = documents(
        spark, [*records, at_threshold[0], (None, long_text), (3, "another text")]
    )
    expected = docs.filter("doc_id IN (1, 3, 5, 6, 7)").distinct()
    assert rows(drop_near_duplicates(docs)) == rows(expected)


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_components_handle_empty_input_and_empty_texts(spark, records):
    result = duplicate_components(documents(spark, records))
    assert rows(result, "doc_id", "n_shingles", "component_id") == [
        (doc_id, 0, doc_id) for doc_id, _ in records
    ]
