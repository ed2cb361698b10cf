"""Test quality metrics and quantile sketches against exact values, and adaptive outlier thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from casemill.llm import jobs, quantile_sketch
from casemill.llm.quality_rules import evaluate_documents, filter_documents
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    make_records_with_ids,
    generate_prose,
    split_words,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_python_reference(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "B",
        "é#",
        "<*>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0c",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(150)]
    extra_edge_cases = [
        "a a a a",
        "x y z\n\n \nx y z\n \n",
        generate_prose(rng, 900_000),
    ]
    records = make_records_with_ids([*EDGE_CASE_TEXTS, *extra_edge_cases, *texts])
    results = jobs.quality_verdicts(
        spark, folder_of(documents=documents(spark, records))
    )
    expected = sort_records(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in records
    )
    assert [row[:7] for row in rows(results)] == expected
    assert results.filter("base_failed AND kept").isEmpty()


def test_outlier_thresholds_depend_on_language_and_source(spark, without_broadcasts):
    rng = random.Random(2)

    def generate_markup_text() -> str:
        return generate_prose(rng, 100).replace(" ", " *", 40)

    inliers = [(generate_prose(rng, 100), "aa", "books") for _ in range(500)]
    inliers += [(generate_markup_text(), "aa", None) for _ in range(120)]
    inliers += [(generate_prose(rng, 100, (4, 7)), None, "books") for _ in range(60)]
    inliers += [(generate_prose(rng, 100) + " R&D", "aa", "books")]
    outliers = [
        (generate_markup_text(), "aa", "books"),
        (generate_prose(rng, 100, (4, 7)), "aa", "books"),
    ]
    outliers += [(generate_prose(rng, 100).upper(), "aa", "only one")]
    records = [(doc_id, *record) for doc_id, record in enumerate(outliers + inliers)]
    docs = documents(spark, [*records, records[0], records[-1]])

    rejected = evaluate_documents(docs).filter("NOT kept")
    assert rows(rejected, "doc_id", "broken_rules") == [
        (0, ["symbols"]),
        (0, ["symbols"]),
        (1, ["word_length"]),
        (2, ["upper_case"]),
    ]
    assert rows(filter_documents(docs)) == rows(docs.filter("doc_id > 2"))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(3).lognormal(0, 3, 4000), np.zeros(1000))
    records = [(0, i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    sketches = quantile_sketch.sketch(
        frame(spark, "a int, b int, x double", records), ["a", "b"], "x"
    )
    merged = quantile_sketch.merge(sketches, ["a"])
    [(_, count, *estimates)] = rows(
        quantile_sketch.quantiles(merged, ["a"], p=0.1, q=0.5, r=0.99)
    )
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == len(values)
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_rules_agree_with_unseen_labels(spark, medium_data):
    results = jobs.quality_verdicts(spark, medium_data).filter("NOT base_failed")
    labelled = results.join(jobs.read_table(spark, medium_data, "labels"), "doc_id")
    pass_rates = dict(rows(labelled.groupBy("quality").agg(expr("avg(int(kept))"))))
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_empty_input_returns_no_results(spark):
    assert rows(evaluate_documents(documents(spark, []))) == []
