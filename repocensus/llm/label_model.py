"""A weak supervision model that infers a latent binary label from the votes of labelling rules.

No ground truth is needed. Each rule has its own accuracy, rules are conditionally independent, and
abstentions are uninformative (Ratner et al., "Data Programming", 2016). Rows with identical votes
are interchangeable, so fitting needs only one count per vote pattern.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the number of vote patterns at 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 12

_INITIAL_ACCURACY = 0.8
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """A fitted model: the prior of the good class, per-rule accuracies and convergence status."""

    good_share: float
    accuracies: Mapping[str, float]
    converged: bool

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row with these ``votes`` is good."""
        log_odds = F.lit(float(_logit(self.good_share)))
        for name, accuracy in self.accuracies.items():
            log_odds += votes[name] * float(_logit(accuracy))
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Fit the model to the ``votes`` on all rows of ``df`` by expectation-maximisation.

    Each rule has a prior of 16 correct votes out of 20, which stabilises the estimates for
    low-coverage rules and empty tables. Accuracies are clipped to be no worse than chance, which
    prevents label switching.
    """
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(
            f"Between 1 and {MAX_RULES} rules are needed, not {len(votes)}"
        )
    pattern_counts = df.groupBy(
        *(vote.alias(f"vote_{name}") for name, vote in votes.items())
    ).count()
    table = np.array(sorted(pattern_counts.collect()), dtype=float).reshape(
        -1, len(votes) + 1
    )
    patterns, counts = table[:, :-1], table[:, -1]

    votes_cast = counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
    good_share = 0.5
    accuracies = np.full(len(votes), _INITIAL_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - patterns @ _logit(accuracies))
        )
        expected_correct = expected_good @ (patterns == GOOD) + (
            counts - expected_good
        ) @ (patterns == BAD)
        previous_params = np.append(accuracies, good_share)
        accuracies = (
            (expected_correct + _PRIOR_VOTES * _INITIAL_ACCURACY) / votes_cast
        ).clip(*_ACCURACY_RANGE)
        good_share = (expected_good.sum() + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        converged = bool(
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        )
        if converged:
            break
    return LabelModel(
        float(good_share), dict(zip(votes, accuracies.tolist())), converged
    )


def _logit(probability):
    return np.log(probability / (1 - probability))
