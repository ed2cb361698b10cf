"""Test the quality classifier on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from casemill.llm import jobs, quality_classifier
from casemill.llm.quality_classifier import Training, fit_quality_model
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_records_with_ids,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING = Training(steps=2000)


def generate_synthetic_corpus(seed: int, num_docs: int) -> tuple[list[str], list[int]]:
    """Return texts and labels for clean prose and prose corrupted by caps, symbols or repetition."""
    rng = random.Random(seed)
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: " ".join([w] * 9),
    ]
    texts, labels = [], []
    for i in range(num_docs):
        text = generate_prose(rng, rng.randint(30, 120), (2, 4))
        is_clean = i % 4 > 0
        texts.append(
            text if is_clean else " ".join(map(corruptions[i % 3], text.split()))
        )
        labels.append(int(is_clean))
    return texts, labels


def collect_scores(model, docs) -> list[float]:
    return [score for _, score in rows(docs.select("doc_id", model.score("text")))]


@pytest.fixture(scope="module")
def labelled(spark):
    texts, labels = generate_synthetic_corpus(1, 120)
    labels_with_edge_cases = [
        *enumerate(labels),
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (9999, 0),
    ]
    return documents(spark, make_records_with_ids(texts)), frame(
        spark, LABELS_SCHEMA, labels_with_edge_cases
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, FAST_TRAINING)


def test_classifies_unseen_documents(spark, model):
    texts, labels = generate_synthetic_corpus(2, 60)
    scores = collect_scores(model, documents(spark, list(enumerate(texts))))
    assert [int(score >= 0.7) for score in scores] == labels


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    prefix = generate_prose(rng, 5000, (2, 4))
    suffix = generate_prose(rng, 400_000, (2, 4))
    texts = [f"{prefix} {suffix}", f"{prefix} {suffix.replace(' ', '$$$ ')}"]
    clean_score, corrupted_score = collect_scores(
        model, documents(spark, list(enumerate(texts)))
    )
    assert corrupted_score < 0.3 and clean_score > 0.7


def test_edge_case_scores_are_in_range_and_blank_texts_score_equally(spark, model):
    scores = collect_scores(model, documents(spark, list(enumerate(EDGE_CASE_TEXTS))))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] == pytest.approx(0.75, abs=0.01)


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = fit_quality_model(
        *(df.repartition(5) for df in labelled), FAST_TRAINING
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 10}, {"max_text_bytes": 4000}])
def test_training_sample_respects_size_limits(labelled, monkeypatch, bound):
    monkeypatch.setattr(quality_classifier, "_descend", lambda bags, *_: len(bags))
    assert 0 < fit_quality_model(*labelled, Training(**bound)) <= 10


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_are_neutral_without_labels(spark, folder_of, texts):
    docs = documents(spark, [(None, text) for text in texts])
    scored = jobs.quality_scores(
        spark, folder_of(documents=docs, labels=frame(spark, LABELS_SCHEMA, []))
    )
    assert rows(scored) == [(None, False, 0.5, 0)] * len(texts)


def test_job_is_accurate_on_holdout_without_label_leakage(
    spark, medium_data, folder_of
):
    docs, labels = (
        jobs.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    holdout_condition = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "quality", F.abs(holdout_condition.cast("int") - col("quality"))
    )
    scored = rows(
        jobs.quality_scores(spark, folder_of(documents=docs, labels=flipped_labels))
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in scored
    )
    true_labels = dict(rows(labels, "doc_id", "quality"))
    correct = [
        pred == true_labels[doc_id]
        for doc_id, held_out, _, pred in scored
        if held_out and doc_id in true_labels
    ]
    assert np.mean(correct) >= 0.97
