"""Train a classifier from noisy labeler votes, without labelled data.

Each row has ``votes``, one per labeler (1 positive, -1 negative, 0 abstain), and named
``features``. Spark aggregates the rows into pattern counts, small models are fitted to those
counts, and the result is a plain column expression (Dawid and Skene, "Maximum likelihood estimation
of observer error-rates using the EM algorithm", 1979; Ratner et al., "Data programming", 2016).
"""

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import hash_to_unit_interval

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
MAX_TRAINING_PATTERNS = 5_000
MAX_FEATURES = 300

_MAX_STEPS, _TOLERANCE = 20_000, 1e-6
_VOTE_PENALTY, _FEATURE_PENALTY = 0.02, 1.0
_VOTE_DROPOUT_RATE = 0.25


class Classifier(NamedTuple):
    """A logistic model over votes and features; a larger vote margin down-weights the features."""

    vote_weights: list[float]
    feature_weights: dict[str, float]

    def probability(self) -> Column:
        """Return a column expression for the probability of the positive class."""
        votes = [F.col("votes")[i] for i in range(len(self.vote_weights))]
        logit = sum(vote * weight for vote, weight in zip(votes, self.vote_weights))
        if self.feature_weights:
            weights = F.create_map(
                *map(F.lit, chain.from_iterable(self.feature_weights.items()))
            )
            feature_score = F.aggregate(
                "features",
                F.lit(0.0),
                lambda total, name: total
                + F.coalesce(F.try_element_at(weights, name), F.lit(0.0)),
            )
            logit += feature_score / (1 + F.abs(sum(votes))) ** 2
        return 1 / (1 + F.exp(-logit))


def estimate_reliabilities(df: DataFrame, n_labelers: int) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation over all rows.

    At most 3 ** ``n_labelers`` patterns are collected. The class prior is uniform, as the many
    negative candidates would otherwise dominate the rare positive ones.
    """
    patterns = sorted(df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, n_labelers)
    counts = np.array([count for _, count in patterns], float)
    n_votes = counts @ np.abs(votes) + PRIOR_VOTES
    reliabilities = np.full(n_labelers, PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _logit(reliabilities))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = ((n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / n_votes).clip(
            0.5, 0.99
        )
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated
        reliabilities = updated
    # Every step increases the likelihood, so the step limit is only reached on a flat ridge.
    return reliabilities


def train_classifier(
    df: DataFrame, reliabilities: np.ndarray, max_patterns: int = MAX_TRAINING_PATTERNS
) -> Classifier:
    """Fit a classifier to soft labels derived from the weighted votes.

    Trains on a weighted sample of at most ``max_patterns`` distinct rows. Each is also included
    with its votes masked, so that the model learns to use the features when labelers abstain or
    their votes cancel out.
    """
    patterns = _sample_patterns(df, max_patterns)
    vote_weights = _logit(reliabilities)
    if not patterns:
        return Classifier(vote_weights.tolist(), {})

    feature_counts: Counter[str] = Counter()
    for pattern in patterns:
        feature_counts.update(dict.fromkeys(pattern["features"], pattern["count"]))
    names = [name for name, _ in feature_counts.most_common(MAX_FEATURES)]
    votes = np.array([pattern["votes"] for pattern in patterns], float)
    features = np.array(
        [[name in active for name in names] for _, active, *_ in patterns], float
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    margins = np.abs(votes.sum(axis=1, keepdims=True))
    weights = _fit_logistic(
        inputs=np.block(
            [[votes, features / (1 + margins) ** 2], [0 * votes, features]]
        ),
        targets=np.tile(_sigmoid(votes @ vote_weights), 2),
        counts=np.concatenate([counts, _VOTE_DROPOUT_RATE * counts]),
        centre=np.concatenate([vote_weights, np.zeros(len(names))]),
        penalties=np.repeat(
            [_VOTE_PENALTY, _FEATURE_PENALTY], [len(vote_weights), len(names)]
        ),
    ).tolist()
    return Classifier(
        weights[: len(vote_weights)], dict(zip(names, weights[len(vote_weights) :]))
    )


def _sample_patterns(df: DataFrame, max_patterns: int) -> list[Row]:
    """Sample distinct (``votes``, ``features``) pairs with the row ``count`` each represents.

    Sampling is stratified by vote pattern with equal quotas, so rare patterns are kept in full. The
    quotas sum to half of ``max_patterns``, so the sample is very unlikely to reach that limit.
    """
    totals = df.groupBy("votes").agg(F.count("*").alias("total"))
    quota = max_patterns / 2 / max(totals.count(), 1)
    pattern_counts = (
        df.groupBy("votes", "features").count().join(F.broadcast(totals), "votes")
    )
    prob = F.least(quota * F.col("count") / F.col("total"), F.lit(1.0))
    sample_key = hash_to_unit_interval(0, "votes", "features") / prob
    sample = (
        pattern_counts.filter(sample_key < 1).orderBy(sample_key).limit(max_patterns)
    )
    return sample.select(
        "votes", "features", (F.col("count") / prob).alias("count")
    ).collect()


def _fit_logistic(
    inputs: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    centre: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression using Newton's method with step halving.

    Minimises weighted cross-entropy plus an L2 penalty on the distance from ``centre``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        l2_penalty = penalties @ (weights - centre) ** 2 / 2
        return counts @ (np.logaddexp(0, logits) - targets * logits) + l2_penalty

    weights = centre
    while True:
        fitted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (fitted - targets)) + penalties * (
            weights - centre
        )
        hessian = (inputs.T * (counts * fitted * (1 - fitted))) @ inputs + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= current_loss:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
