"""A quality classifier on supervised subword embeddings.

Every word, word pair and character n-gram of a text is hashed to a learned vector. The vectors are
averaged per document and a softmax layer turns the average into class probabilities (Joulin and
others, "Bag of tricks for efficient text classification", 2017). Stochastic gradient descent fits
both layers on a bounded sample of labelled documents, and tasks then score every whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from casemill.llm.batches import (
    bounds_of,
    hash_strings,
    concat_ranges,
    request_small_batches,
    mix64,
    split_words,
    text_slices,
)
from casemill.runtime import stored

_BUCKET_BITS = 18
_CHAR_NGRAM_SIZES = range(2, 5)
_SLICE_BYTES = 2 << 20
_SAMPLE_SLICE_BYTES = 128 << 10
# Every pair of equal words shares this bucket, so what is learned about one holds for all.
_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class Training:
    """Settings of a fit.

    The sample is the first labelled documents in a fixed random order: ``max_examples`` at most,
    and no more than it takes to reach ``max_text_bytes``. Its texts are used whole.
    """

    max_examples: int = 5000
    max_text_bytes: int = 16 << 20
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The vector of each hash bucket, and the softmax layer over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """The probability of label 1, from the whole text and nothing else.

        A null or wordless text gets the probability that the bias alone gives.
        """
        request_small_batches(SparkSession.active())
        # Averaging commutes with the output layer, so tasks need only each bucket's log odds.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        prior = float(self.bias[1] - self.bias[0])

        def probability(texts: pa.Array) -> pa.Array:
            means = np.zeros(len(texts))
            for some in text_slices(texts, _SLICE_BYTES):
                means[some] = _Features(texts[some]).mean(log_odds)
            return pa.array(0.5 + 0.5 * np.tanh((means + prior) / 2))

        return arrow_udf(probability, "double")(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> QualityModel:
    """Learn ``labels.quality`` from the texts of the labelled ``docs``.

    Labels without an id or other than 0 and 1 are ignored, as are all other columns. Repeated rows
    count once, and a document with both labels is an example of each. Without any example the
    model scores every text 0.5. The fit does not depend on how the tables are partitioned.
    """
    sample = _sample_training_examples(docs, labels, training)
    pa.default_memory_pool().release_unused()
    bags = [
        bag
        for texts in sample["text"].chunks
        for some in text_slices(texts, _SAMPLE_SLICE_BYTES)
        for bag in _Features(texts[some]).bags()
    ]
    return _descend(bags, sample["quality"].to_numpy(), training)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, training: Training
) -> pa.Table:
    chosen = (
        labels.selectExpr("doc_id", "CAST(quality AS int) AS quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
        .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id", "quality")
        .limit(training.max_examples)
    )
    examples = stored(
        docs.select("doc_id", "text")
        .join(broadcast(chosen), "doc_id")
        .select(xxhash64("doc_id", "text", "quality").alias("draw"), "text", "quality")
        .distinct()
    )
    sizes = examples.select(
        "draw", octet_length(coalesce("text", lit(""))).alias("bytes")
    )
    first = sizes.orderBy("draw").take(training.max_examples)
    before = accumulate((row.bytes for row in first), initial=0)
    draws = [
        row.draw for row, used in zip(first, before) if used < training.max_text_bytes
    ]
    return (
        examples.filter(col("draw") <= max(draws, default=None))
        .toArrow()
        .sort_by("draw")
    )


def _descend(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, training: Training
) -> QualityModel:
    """One example per step, in shuffled passes, at a rate that falls to zero."""
    random = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, training.dimensions), np.float32)
    output = random.standard_normal((training.dimensions, 2), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1).astype(np.float32)
    for step in range(training.steps if bags else 0):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        example = order[step % len(bags)]
        buckets, counts = bags[example]
        shares = counts.astype(np.float32) / max(int(counts.sum()), 1)
        vectors = embeddings.take(buckets, axis=0)
        hidden = shares @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - np.outer(shares, output @ error)
        output -= np.outer(hidden, error)
    return QualityModel(embeddings, output, bias)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).astype(np.int32)


class _Features:
    """The hashed features of some texts. Subwords are worked out once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts)
        hashes = hash_strings(words.vocabulary)
        self.subwords, self.subword_counts = _subword_buckets(words.vocabulary, hashes)
        own = hashes[words.ids]
        following = np.where(words.remaining() > 1, np.roll(own, -1), 0)
        self.pairs = np.where(
            own == following, _REPEATED_WORD_BUCKET, _bucket(mix64(own) + following)
        )

    def mean(self, per_bucket: np.ndarray) -> np.ndarray:
        """Per text, the mean of one number per bucket over all its features; 0 without any."""
        words = self.words
        per_word = np.add.reduceat(
            per_bucket[self.subwords], bounds_of(self.subword_counts)[:-1]
        )
        total = words.sum_by_text(per_word[words.ids] + per_bucket[self.pairs])
        return total / np.maximum(
            words.sum_by_text(self.subword_counts[words.ids] + 1), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text, its distinct buckets and how many of its features each holds."""
        starts = bounds_of(self.subword_counts)
        cuts = np.cumsum(self.words.counts)[:-1]
        for ids, pairs in zip(
            np.split(self.words.ids, cuts), np.split(self.pairs, cuts)
        ):
            subwords = self.subwords[
                concat_ranges(starts[ids], self.subword_counts[ids])
            ]
            buckets, counts = np.unique(
                np.concatenate([subwords, pairs]), return_counts=True
            )
            yield buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _subword_buckets(
    vocabulary: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Word by word, the buckets of the word and of its n-grams; and how many each word has.

    A blank on either side marks the word's ends.
    """
    marked = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    points = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    bounds = bounds_of(lengths)
    remaining = np.repeat(bounds[1:], lengths) - np.arange(len(points))
    buckets = np.full((len(points), 1 + len(_CHAR_NGRAM_SIZES)), -1, np.int32)
    buckets[bounds[:-1], 0] = _bucket(hashes)
    gram = mix64(points)
    for column, size in enumerate(_CHAR_NGRAM_SIZES, start=1):
        gram = mix64(gram + np.roll(points, 1 - size))
        buckets[:, column] = np.where(remaining >= size, _bucket(gram), -1)
    counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in _CHAR_NGRAM_SIZES)
    return buckets[buckets >= 0], counts
