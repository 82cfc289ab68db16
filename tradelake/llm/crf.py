"""A linear-chain conditional random field (CRF) with binary tags over hashed token features.

Sequences are concatenated into one chain whose state resets at each sequence start. Forward-backward then reduces
to a cumulative product of 2 x 2 matrices, computed with a recursive prefix scan to avoid a Python loop over tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SLOT_BITS = 22
FEATURE_SLOTS = 2**_SLOT_BITS


class TokenSequences(NamedTuple):
    """Token features as 32-bit hashes, one row per feature type, and a mask of the tokens that start a sequence."""

    features: np.ndarray
    is_first: np.ndarray

    def slots(self) -> np.ndarray:
        """Return two weight slots per feature, so a hash collision in one slot affects only half of its weight."""
        second_slots = self.features * np.uint32(0x9E3779B1) >> (32 - _SLOT_BITS)
        return np.concatenate([self.features & (FEATURE_SLOTS - 1), second_slots])


@dataclass
class Crf:
    """Feature weights for tag 1 and tag-to-tag transition weights. Each sequence starts from an implicit tag 0."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1."""
        return self.step_marginals(sequences)[:, 1].sum(axis=0)

    def step_marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return pairwise marginals: [i, j, t] is the probability that batch tokens t - 1 and t have tags i and j."""
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(sequences.is_first), axis=2
        )
        potentials[1, :, sequences.is_first] = np.exp(self.transitions[0])
        potentials[:, 1] *= np.exp(
            self.weights.take(sequences.slots()).sum(axis=0, dtype=np.float64)
        )
        forward, backward = np.ones((2, 2, potentials.shape[2]))
        forward[:, 1:] = _cumulative_matmul(potentials[:, :, :-1])[0]
        backward[:, :-1] = _cumulative_matmul(
            potentials.transpose(1, 0, 2)[:, :, :0:-1]
        ).sum(axis=0)[:, ::-1]
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))


def fit_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    steps: int = 60,
    rate: float = 0.7,
) -> Crf:
    """Fit a CRF by maximizing the conditional likelihood of the tags with AdaGrad, for at least two epochs."""
    n_tokens = sum(len(tags) for _, tags in batches)
    n_positive = sum(int(tags.sum()) for _, tags in batches)
    prior_log_odds = np.log((n_positive + 1) / (n_tokens - n_positive + 1))
    model = Crf(
        np.zeros(FEATURE_SLOTS, np.float32),
        np.array([[0.0, prior_log_odds], [0.0, prior_log_odds]]),
    )
    # Initialize the squared-gradient accumulators to 1 so that features with tiny gradients don't take full steps.
    weight_grad_sq = np.ones(FEATURE_SLOTS, np.float32)
    transition_grad_sq = np.ones((2, 2))
    for step in range(max(steps, 2 * len(batches)) if batches else 0):
        sequences, tags = batches[step % len(batches)]
        residuals = -model.step_marginals(sequences)
        residuals[
            np.roll(tags, 1).astype(int), tags.astype(int), np.arange(len(tags))
        ] += 1

        gradient = residuals.sum(axis=2, where=~sequences.is_first)
        gradient[0] += residuals[:, :, sequences.is_first].sum(axis=(0, 2))
        transition_grad_sq += gradient**2
        model.transitions += rate / 4 * gradient / np.sqrt(transition_grad_sq)

        slots, inverse = np.unique(sequences.slots().ravel(), return_inverse=True)
        gradient = np.bincount(
            inverse, np.tile(residuals[:, 1].sum(axis=0), 2 * len(sequences.features))
        )
        weight_grad_sq[slots] += gradient**2
        model.weights[slots] += rate * gradient / np.sqrt(weight_grad_sq[slots])
    return model


def _cumulative_matmul(matrices: np.ndarray) -> np.ndarray:
    """For each t, return the product of matrices [:, :, 0] through [:, :, t], up to a scale factor."""
    products = matrices.copy()
    count = matrices.shape[2]
    if count > 1:
        products[:, :, 1::2] = odd_products = _cumulative_matmul(
            _normalized_matmul(matrices[:, :, :-1:2], matrices[:, :, 1::2])
        )
        products[:, :, 2::2] = _normalized_matmul(
            odd_products[:, :, : (count - 1) // 2], matrices[:, :, 2::2]
        )
    return products


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))
