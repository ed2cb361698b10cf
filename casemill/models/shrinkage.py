"""Empirical Bayes signal scores that are robust to small report counts.

Implements the gamma-Poisson shrinker (DuMouchel, "Bayesian data mining in large frequency tables",
1999). The count of each substance-reaction pair is Poisson with mean equal to its expected count
times an unknown ratio. The prior on the ratios is a two-component gamma mixture fitted to the data.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, floor, log

from casemill.analytics.signals import contingency_tables
from casemill.functions.gamma import digamma, log_gamma, trigamma
from casemill.runtime import stored
from casemill.schemas import StarSchema

_Z_ONE_SIDED_95 = 1.645
_BINS_PER_LOG_UNIT = 10

# Prior standard deviation of each log-parameter around its initial value.
_LOG_PARAMETER_STDDEV = 1.5


class GammaComponent(NamedTuple):
    """One gamma component of the prior, with its mixture weight."""

    weight: float
    shape: float
    rate: float


Prior = tuple[GammaComponent, GammaComponent]

# Initial values from DuMouchel (1999).
INITIAL_PRIOR: Prior = (
    GammaComponent(1 / 3, 0.2, 0.1),
    GammaComponent(2 / 3, 2.0, 4.0),
)


def shrunk_signal_scores(star: StarSchema) -> DataFrame:
    """Score each co-reported pair of known substance and reaction; see :func:`score_pairings`."""
    pair_counts = stored(
        contingency_tables(star).selectExpr(
            "active_substance",
            "reaction_name",
            "a AS reports",
            "(a + b) / (a + b + c + d) * (a + c) AS expected",
        )
    )
    return score_pairings(pair_counts, fit_prior(pair_counts))


def fit_prior(pair_counts: DataFrame) -> Prior:
    """Fit the prior to the ``reports`` and ``expected`` counts by penalized maximum likelihood.

    A Gaussian penalty shrinks each log-parameter towards its initial value and keeps it finite.
    The penalty dominates when there are few pairs and loses influence as their number grows.

    Spark aggregates the pairs into a log-scale histogram with a few thousand bins regardless of
    input size. The optimizer uses only those bins.
    """
    bin_keys = [
        floor(log(name) * _BINS_PER_LOG_UNIT) for name in ("reports", "expected")
    ]
    histogram = pair_counts.groupBy(bin_keys).agg(
        avg("reports"), avg("expected"), F.count("*")
    )
    bins = sorted(row[len(bin_keys) :] for row in histogram.collect())
    counts, expected, bin_sizes = np.array(bins).reshape(-1, 3).T
    distinct_counts, count_index = np.unique(counts, return_inverse=True)
    first, second = INITIAL_PRIOR
    initial_log_params = np.log(
        [
            first.weight / second.weight,
            first.shape,
            first.rate,
            second.shape,
            second.rate,
        ]
    )

    def penalized_log_likelihood(log_params: np.ndarray) -> float:
        # Pairs with no reports are absent from the input, so the likelihood is zero-truncated.
        log_densities, prob_nonzero = [], 0.0
        for weight, shape, rate in _prior_from_log_params(log_params):
            log_rising_factorials = [
                math.lgamma(shape + count) - math.lgamma(shape)
                for count in distinct_counts
            ]
            log_prob_zero = -shape * np.log1p(expected / rate)
            log_count_term = np.take(
                log_rising_factorials, count_index
            ) - counts * np.log1p(rate / expected)
            log_densities.append(math.log(weight) + log_prob_zero + log_count_term)
            prob_nonzero -= weight * np.expm1(log_prob_zero)
        log_likelihood = bin_sizes @ (
            np.logaddexp(*log_densities) - np.log(prob_nonzero)
        )
        penalty = np.sum((log_params - initial_log_params) ** 2) / (
            2 * _LOG_PARAMETER_STDDEV**2
        )
        return (log_likelihood - penalty) / (bin_sizes.sum() + 1)

    return _prior_from_log_params(
        _maximize_by_pattern_search(penalized_log_likelihood, initial_log_params)
    )


def _maximize_by_pattern_search(
    objective: Callable[[np.ndarray], float], point: np.ndarray
) -> np.ndarray:
    """Find a local maximum by pattern search (Hooke and Jeeves, 1961)."""
    # Vary each parameter alone, and each component's shape and rate together to preserve its mean.
    directions = np.vstack([np.eye(5), [[0, 1, 1, 0, 0], [0, 0, 0, 1, 1]]])

    best_value = objective(point)
    step_size = 1.0
    momentum = np.zeros_like(point)
    while step_size > 1e-3:
        trial = point + momentum
        value = objective(trial)
        for step in step_size * np.vstack([directions, -directions]):
            if (candidate_value := objective(trial + step)) > value:
                trial, value = trial + step, candidate_value
        if value > best_value + 1e-7:
            point, best_value, momentum = trial, value, trial - point
        elif momentum.any():
            momentum = np.zeros_like(point)
        else:
            step_size /= 2
    return point


def _prior_from_log_params(log_params: np.ndarray) -> Prior:
    """Build a prior from the first component's log-odds and both log-shapes and log-rates."""
    odds, *params = np.exp(log_params).tolist()
    return GammaComponent(odds / (1 + odds), *params[:2]), GammaComponent(
        1 / (1 + odds), *params[2:]
    )


def score_pairings(pair_counts: DataFrame, prior: Prior) -> DataFrame:
    """Add ``raw_ratio``, ``ebgm`` and ``eb05`` from the ``reports`` and ``expected`` counts.

    ``ebgm`` is the geometric mean of the ratio's posterior. It is close to the raw ratio for large
    counts and close to the prior for small ones. ``eb05`` is the posterior's 5th percentile under a
    log-normal approximation; the usual signal threshold is ``eb05 > 2``.
    """

    def build_posterior(component: GammaComponent) -> Column:
        shape = f"(reports + {component.shape}D)"
        log_rate = f"ln(expected + {component.rate}D)"
        log_normalizer = component.shape * math.log(component.rate) - math.lgamma(
            component.shape
        )
        constant = math.log(component.weight) + log_normalizer
        return expr(
            f"struct({log_gamma(shape)} - {shape} * {log_rate} + {constant}D AS evidence,"
            f" {digamma(shape)} - {log_rate} AS mean, {trigamma(shape)} AS variance)"
        )

    return (
        pair_counts.withColumns(
            {"one": build_posterior(prior[0]), "two": build_posterior(prior[1])}
        )
        .selectExpr("*", "1 / (1 + exp(two.evidence - one.evidence)) AS q")
        .selectExpr(
            "*",
            "q * one.mean + (1 - q) * two.mean AS mean",
            "q * one.variance + (1 - q) * two.variance"
            " + q * (1 - q) * pow(one.mean - two.mean, 2) AS variance",
        )
        .selectExpr(
            *pair_counts.columns,
            "reports / expected AS raw_ratio",
            "exp(mean) AS ebgm",
            f"exp(mean - {_Z_ONE_SIDED_95}D * sqrt(variance)) AS eb05",
        )
    )
