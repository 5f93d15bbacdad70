"""Unsupervised match weight estimation (Fellegi and Sunter, 1969; fitted by expectation maximisation).

Record pairs are a mixture of matches and non-matches. Each class has its own probability of each agreement level
in each field (the m- and u-probabilities), and a level's weight is log2(m / u).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

AGREEMENT_LEVELS = ("different", "missing", "close", "same")
DIFFERENT, MISSING, CLOSE, SAME = range(len(AGREEMENT_LEVELS))

# Prior probability of each agreement level among true matches.
PRIOR_M_PROBABILITIES = np.array([0.1, 0.0, 0.1, 0.8])

EM_ITERATIONS = 200


@dataclass(frozen=True)
class MatchWeights:
    """Fitted weights. A pair's log2 match odds are ``prior`` plus the sum of its ``by_field[field][level]`` weights.

    ``by_chance[field][level]`` is the u-probability: how often non-matching pairs agree at that level.
    """

    prior: float
    by_field: list[list[float]]
    by_chance: list[list[float]]

    @classmethod
    def fit(cls, pair_counts: np.ndarray) -> MatchWeights:
        """Fit from the number of pairs per combination of agreement levels; ``pair_counts`` has one axis per field."""
        agreeing_fields = reduce(
            np.add.outer,
            [(np.arange(len(AGREEMENT_LEVELS)) >= CLOSE).astype(int)]
            * pair_counts.ndim,
        )
        matches = pair_counts * (agreeing_fields >= 2)
        for _ in range(EM_ITERATIONS):
            non_matches = pair_counts - matches
            prior = np.log2((matches.sum() + 1) / (non_matches.sum() + 1))
            weights, u_probs = zip(
                *(
                    _field_weights(matches, non_matches, field)
                    for field in range(pair_counts.ndim)
                )
            )
            matches = pair_counts / (
                1 + np.exp2(-prior - reduce(np.add.outer, weights))
            )
        return cls(
            round(float(prior), 6),
            np.round(weights, 6).tolist(),
            np.array(u_probs).tolist(),
        )


def _field_weights(
    matches: np.ndarray, non_matches: np.ndarray, field: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a field's weights and u-probabilities. ``MISSING`` has zero weight and ``DIFFERENT`` has the minimum."""
    non_missing = np.arange(len(AGREEMENT_LEVELS)) != MISSING

    def estimate_probs(pair_counts: np.ndarray, pseudocounts: np.ndarray) -> np.ndarray:
        counts = (
            np.moveaxis(pair_counts, field, 0)
            .reshape(len(AGREEMENT_LEVELS), -1)
            .sum(axis=1)[non_missing]
            + pseudocounts
        )
        return counts / counts.sum()

    pseudocounts = PRIOR_M_PROBABILITIES[non_missing]
    weights = np.zeros(len(AGREEMENT_LEVELS))
    u_probs = np.ones(len(AGREEMENT_LEVELS))
    u_probs[non_missing] = estimate_probs(non_matches, pseudocounts[::-1])
    weights[non_missing] = np.log2(
        estimate_probs(matches, pseudocounts) / u_probs[non_missing]
    )
    weights[CLOSE] = weights[CLOSE:].min()
    weights[DIFFERENT] = weights.min()
    return weights, u_probs
