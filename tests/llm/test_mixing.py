"""Test source mixing targets against exact arithmetic and check that the schedule is balanced."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from casemill.llm import jobs
from casemill.llm.mixing import mix_sources, mixed_documents
from tests.helpers import frame, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_records, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def make_records(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    records = [
        ("w " * size, "xx", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


def compute_exact_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_mix_meets_capped_targets_and_is_deterministic(spark, folder_of):
    rng = random.Random(1)
    doc_counts = {
        "Z": 3,
        "a": 200,
        "b": 30,
        "c": 25,
        "é": 1,
        "～": 40,
        "😀": 9,
        None: 20,
    }
    records = make_records(
        {s: [rng.randint(1, 400) for _ in range(n)] for s, n in doc_counts.items()}
    )
    records += [(None, text, None, "b") for text in [*EDGE_CASE_TEXTS, "w " * 50_000]]
    records += [records[5], records[5], (-1, None, None, "wordless")]
    docs = documents(spark, records)
    mix = rows(jobs.source_mix(spark, folder_of(documents=docs)))

    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in records:
        sizes[source] += len(split_words(text))
    targets = compute_exact_targets(sizes)
    assert [row[:2] for row in mix] == sort_records(
        (doc_id, len(split_words(t))) for doc_id, t, *_ in records
    )
    for _, size, source_size, target, words, source in mix:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert size * int(target / max(source_size, 1)) <= words <= 2 * size
        sampled_words[source] += words
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    assert rows(jobs.source_mix(spark, folder_of(documents=docs.repartition(7)))) == mix


def test_blocks_are_full_and_schedule_prefixes_approximate_weights(
    spark, without_broadcasts
):
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    docs = documents(
        spark, make_records(dict.fromkeys([*weights, "unlisted"], [7, 30, 113] * 50))
    )
    mix = mix_sources(
        docs,
        frame(spark, WEIGHTS_SCHEMA, list(weights.items())),
        0.8,
        2,
        block_words=16,
    )
    words_by_slot = Counter()
    source_by_slot = {}
    doc_offsets = defaultdict(int)
    for slot, offset, source, doc_id, epoch, first_word, words in rows(mix.schedule):
        assert (offset, first_word) == (words_by_slot[slot], doc_offsets[doc_id, epoch])
        assert source_by_slot.setdefault(slot, source) == source
        words_by_slot[slot] += words
        doc_offsets[doc_id, epoch] += words
    assert list(words_by_slot.values()) == [16] * 1500

    block_counts = Counter()
    for length, source in enumerate(source_by_slot.values(), start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - length * weights[s]) < math.log2(1500) / 2
            for s in weights
        )
    first_epoch, second_epoch = (
        [i for i, epoch in doc_offsets if i < 150 and epoch == e] for e in (0, 1)
    )
    assert (
        sorted(first_epoch) == list(range(150)) != first_epoch
        and first_epoch[:20] != second_epoch[:20]
    )


def test_mixed_documents_repeats_full_rows_by_sample_count(spark):
    records = make_records({"up": [10] * 5, "down": [10] * 40, "empty": [0]})
    docs = documents(spark, [*records, records[0]])
    weights = frame(spark, WEIGHTS_SCHEMA, [("up", 100.0), ("down", 1.0)])
    mixed = mixed_documents(
        docs, mix_sources(docs, weights, total_share=0.5, max_epochs=2)
    )
    assert set(rows(mixed)) <= set(rows(docs))
    assert rows(mixed.groupBy("source").count()) == [("down", 11), ("up", 12)]
    assert mixed.filter("doc_id = 0").count() == 4


@pytest.mark.parametrize("records", [[], [(1, None, None, None)]])
def test_source_mix_handles_empty_input_and_null_text(spark, folder_of, records):
    mix = jobs.source_mix(spark, folder_of(documents=documents(spark, records)))
    assert rows(mix) == [(1, 0, 0, 0.0, 0, None)] * len(records)
