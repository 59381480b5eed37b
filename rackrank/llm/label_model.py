"""Estimate the accuracy of several noisy labellers without ground-truth labels.

This is the two-coin model of Dawid and Skene (1979). Its likelihood depends on the data only
through the frequency of each vote pattern, so Spark counts the patterns over all rows, and
expectation-maximisation runs on at most 3^labellers counts, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from rackrank.llm.expressions import logistic

YES, ABSTAIN, NO = 1, 0, -1

MAX_LABELLERS = 12
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# Cap accuracy so that any single labeller can still be outvoted by all the others combined.
MAX_ACCURACY = 0.9995


@dataclass(frozen=True)
class Prior:
    """The prior for a probability, and the bounds its estimate is clipped to."""

    expected: float
    lowest: float
    highest: float = MAX_ACCURACY
    worth_rows: float = 10.0

    def updated(self, successes, trials):
        estimate = (successes + self.worth_rows * self.expected) / (
            trials + self.worth_rows
        )
        return np.clip(estimate, self.lowest, self.highest)


@dataclass(frozen=True)
class LabelModelPriors:
    """Priors for the fraction of positive rows and the labellers' per-class accuracy.

    They dominate on tiny inputs and prevent label switching on heavily imbalanced inputs.
    """

    positive_share: Prior
    sensitivity: Prior
    specificity: Prior


# Each defect check passes nearly all good texts, but detects only one kind of defect.
DEFECT_CHECK_PRIORS = LabelModelPriors(
    Prior(0.8, 0.55, 0.95), Prior(0.99, 0.95), Prior(0.4, 0.15, 0.7)
)


@dataclass(frozen=True)
class LabelModel:
    """Per-labeller accuracy on positive rows (sensitivity) and negative rows (specificity)."""

    labellers: tuple[str, ...]
    positive_share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @property
    def yes_weights(self) -> np.ndarray:
        return np.log(self.sensitivity / (1 - self.specificity))

    @property
    def no_weights(self) -> np.ndarray:
        return np.log((1 - self.sensitivity) / self.specificity)

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.positive_share / (1 - self.positive_share)))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes, ignoring abstentions."""
        evidence = (votes == YES) @ self.yes_weights + (votes == NO) @ self.no_weights
        return 1 / (1 + np.exp(-self.prior_log_odds - evidence))

    def posterior(self, votes: Column) -> Column:
        """Compute :meth:`posteriors` for an array column of votes."""
        evidence = (
            when(votes[i] == YES, yes_weight)
            .when(votes[i] == NO, no_weight)
            .otherwise(0.0)
            for i, (yes_weight, no_weight) in enumerate(
                zip(self.yes_weights.tolist(), self.no_weights.tolist())
            )
        )
        return logistic(sum(evidence, lit(self.prior_log_odds)))


def check_labeller_count(labellers: Sequence) -> None:
    """Require 1 to ``MAX_LABELLERS`` labellers, so that their vote patterns fit in memory."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are needed")


def fit_label_model(
    labellers: Sequence[str],
    vote_counts: Iterable[tuple[Sequence[int], int]],
    priors: LabelModelPriors,
) -> LabelModel:
    """Fit the model to (vote pattern, row count) pairs. Empty input falls back to the priors."""
    vote_counts = sorted((tuple(pattern), count) for pattern, count in vote_counts)
    votes = np.array([pattern for pattern, _ in vote_counts]).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in vote_counts], float)

    def run_m_step(positive: np.ndarray, negative: np.ndarray) -> LabelModel:
        return LabelModel(
            tuple(labellers),
            float(
                priors.positive_share.updated(
                    positive.sum(), (positive + negative).sum()
                )
            ),
            priors.sensitivity.updated(
                positive @ (votes == YES), positive @ (votes != ABSTAIN)
            ),
            priors.specificity.updated(
                negative @ (votes == NO), negative @ (votes != ABSTAIN)
            ),
        )

    model = run_m_step(np.zeros_like(counts), np.zeros_like(counts))
    for _ in range(MAX_ITERATIONS):
        posteriors = model.posteriors(votes)
        model = run_m_step(counts * posteriors, counts * (1 - posteriors))
        if np.allclose(model.posteriors(votes), posteriors, rtol=0, atol=TOLERANCE):
            break
    return model
