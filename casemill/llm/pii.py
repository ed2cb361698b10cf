"""PII detection by weak supervision, with no labelled spans required.

1. Regular expressions extract candidates, and form, gazetteer and context labelers vote on each.
2. Spark counts the vote patterns over the whole corpus. Expectation-maximisation uses the labelers'
   agreement to estimate each one's accuracy per PII kind (Dawid and Skene, 1979).
3. The resulting soft labels train a logistic span classifier. Its features include the candidate's
   shape and neighbouring words, so it can generalise beyond the labelers (Ratner et al., "Data
   programming", 2016).
4. The classifier scores every candidate.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from casemill.llm.batches import bounds_of
from casemill.llm.pii_labelers import (
    CANDIDATE_FIELDS,
    DETECTORS,
    FEATURE_BUCKETS,
    KINDS,
    label_candidates,
    vote_features,
)
from casemill.llm.rows import row_key
from casemill.llm.spans import find_spans, mask_spans
from casemill.runtime import stored

# Prior on each labeler's accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_RIDGE = 0.02
_TOLERANCE = 1e-5
_MAX_STEPS = 100_000


class Reliability(NamedTuple):
    """Label model for one kind: the fraction of candidates that are PII, and labeler accuracies."""

    share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a candidate with these votes is PII."""
        return _sigmoid(
            _logit(self.share) + np.asarray(votes) @ _logit(self.accuracies)
        )


def find_personal_data(
    docs: DataFrame, min_probability: float = 0.6, max_examples: int = 50_000
) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and PII ``spans`` (sorted by kind, then start) for each row.

    Each span has ``kind``, ``start``, ``end``, ``is_base`` and the classifier's ``probability``.
    Base spans (well-formed email and IP addresses, card numbers and international phone numbers)
    are always included. Other candidates must score at least ``min_probability``.

    Labeler accuracies are estimated from all candidates. The classifier is trained on every vote
    pattern and on at most ``max_examples`` distinct candidates, sampled by hash.

    A null text has no spans. Each row is a separate document, even with a null or duplicate id.
    Other columns are ignored, and empty input returns no rows.
    """
    candidates = find_spans("text", DETECTORS, label_candidates, CANDIDATE_FIELDS)
    scanned = stored(docs.select(row_key(), candidates.alias("candidates")))
    weights = _fit_classifier(scanned.select(inline("candidates")), max_examples)

    def to_span(candidate: Column, probability: Column) -> Column:
        return candidate.dropFields("votes", "features").withField(
            "probability", probability
        )

    spans = zip_with(
        "candidates", _probabilities(col("candidates.features"), weights), to_span
    )
    accepted = F.filter(
        spans, lambda span: span.is_base | (span.probability >= min_probability)
    )
    sorted_spans = transform(sort_array(accepted), lambda span: span.dropFields("rank"))
    return scanned.select("row_key", "row_key.doc_id", sorted_spans.alias("spans"))


def mask_personal_data(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return ``docs`` with each span from :func:`find_personal_data` replaced by its kind."""
    return mask_spans(docs, find_personal_data(docs, min_probability))


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, share: float
) -> Reliability:
    """Fit the label model by expectation-maximisation over vote patterns and their counts.

    ``share`` is the prior fraction of candidates that are PII. The priors keep the estimate defined
    when the labelers never disagree or always abstain.
    """
    params = np.array([share] + [_PRIOR_ACCURACY] * votes.shape[1])
    pseudo_counts = params * _PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        pii_counts = Reliability(params[0], params[1:]).posterior(votes) * counts
        correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        totals = np.append(counts.sum(), counts @ (votes != 0))
        prev_params = params
        params = (np.append(pii_counts.sum(), correct) + pseudo_counts) / (
            totals + _PRIOR_VOTES
        )
        if np.abs(params - prev_params).max() < _TOLERANCE:
            return Reliability(params[0], params[1:])
    raise RuntimeError("The labelers' reliabilities did not converge.")


def _fit_classifier(candidates: DataFrame, max_examples: int) -> np.ndarray:
    """Train the span classifier and return one weight per feature bucket."""
    patterns = defaultdict(dict)  # At most 27 vote patterns per kind
    for kind, votes, count in sorted(
        candidates.groupBy("kind", "votes").count().collect()
    ):
        patterns[kind][tuple(votes)] = count
    reliabilities = {
        kind: estimate_reliability(
            np.array([*freq]), np.array([*freq.values()]), KINDS[kind].prior
        )
        for kind, freq in patterns.items()
    }
    deduplicated = candidates.select("kind", "votes", "features").distinct()
    examples = deduplicated.orderBy(xxhash64("features"), "features").take(max_examples)
    examples += [
        (k, votes, vote_features(k, votes)) for k in patterns for votes in patterns[k]
    ]
    targets = np.array(
        [reliabilities[kind].posterior(votes) for kind, votes, _ in examples]
    )
    return _fit_logistic_regression([features for _, _, features in examples], targets)


def _fit_logistic_regression(
    examples: list[list[int]], targets: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft labels by accelerated gradient descent."""
    lengths = np.array([len(features) for features in examples], np.int64)
    flat_features = np.array(
        [feature for features in examples for feature in features], np.int64
    )
    buckets, columns = np.unique(flat_features, return_inverse=True)
    rows = np.repeat(np.arange(len(examples)), lengths)
    # An upper bound on the curvature along each weight gives a stable step size.
    curvature = np.bincount(columns, lengths[rows] / 4) + _RIDGE
    coef = lookahead = np.zeros(len(buckets))
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        errors = _sigmoid(np.bincount(rows, lookahead[columns])) - targets
        gradient = np.bincount(columns, errors[rows]) + _RIDGE * lookahead
        if np.abs(gradient / curvature).max(initial=0) < 10 * _TOLERANCE:
            weights = np.zeros(FEATURE_BUCKETS, np.float32)
            weights[buckets] = lookahead
            return weights
        prev_coef = coef
        coef = lookahead - gradient / curvature
        momentum_steps = 0 if gradient @ (coef - prev_coef) > 0 else momentum_steps + 1
        lookahead = coef + momentum_steps / (momentum_steps + 3) * (coef - prev_coef)
    raise RuntimeError("The span classifier did not converge.")


def _probabilities(feature_lists: Column, weights: np.ndarray) -> Column:
    """Return the predicted PII probability for each candidate in a document."""

    def score(documents: pa.Array) -> pa.Array:
        candidates = documents.flatten()
        parents = np.repeat(
            np.arange(len(candidates)), pc.list_value_length(candidates).to_numpy()
        )
        logits = np.bincount(
            parents, weights[candidates.flatten().to_numpy()], len(candidates)
        )
        offsets = bounds_of(pc.list_value_length(documents).to_numpy())
        return pa.ListArray.from_arrays(offsets, _sigmoid(logits))

    return arrow_udf(score, "array<double>")(feature_lists)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
