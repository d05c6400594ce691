"""A linear-chain conditional random field that tags each token 0 or 1, vectorised over many sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FEATURE_BITS = 22

_START_STATE = 2
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences: hashed ``features`` by template and token, and a ``first`` mask of sequence starts."""

    features: np.ndarray
    first: np.ndarray


@dataclass(frozen=True, eq=False)
class Crf:
    """CRF parameters: each known feature's emission weight for tag 1, and transition weights from 0, 1 and start."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batch: SequenceBatch, tags: np.ndarray, l2_penalty: float, iterations: int
    ) -> Crf:
        """Maximise the log-likelihood of ``tags`` minus ``l2_penalty`` times half the sum of squared weights."""
        feature_ids = np.unique(batch.features)
        feature_indices = [
            np.searchsorted(feature_ids, template) for template in batch.features
        ]
        observed_counts = np.zeros((3, 2))
        np.add.at(
            observed_counts,
            (np.where(batch.first, _START_STATE, np.roll(tags, 1)), tags.astype(int)),
            1,
        )

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return parameters[: len(feature_ids)], parameters[
                len(feature_ids) :
            ].reshape(observed_counts.shape)

        def gradient(parameters: np.ndarray) -> np.ndarray:
            weights, transitions = unpack(parameters)
            pair_probs = pair_marginals(
                sum(weights[indices] for indices in feature_indices),
                batch.first,
                transitions,
            )
            errors = pair_probs[:, 1].sum(axis=0) - tags
            feature_gradient = sum(
                np.bincount(indices, errors, len(feature_ids))
                for indices in feature_indices
            )
            start_counts = pair_probs[:, :, batch.first].sum(axis=2)
            expected_counts = np.vstack(
                [pair_probs.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
            )
            return (
                np.append(feature_gradient, expected_counts - observed_counts)
                + l2_penalty * parameters
            )

        weights, transitions = unpack(
            _minimise_rprop(
                gradient, len(feature_ids) + observed_counts.size, iterations
            )
        )
        return cls(feature_ids, weights.astype(np.float32), transitions)

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        emissions = (
            _build_weight_table(self).take(batch.features).sum(axis=0, dtype=float)
        )
        return pair_marginals(emissions, batch.first, self.transitions)[:, 1].sum(
            axis=0
        )


def pair_marginals(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return an array whose ``[a, b, t]`` entry is the probability of tag ``a`` at token ``t - 1`` and ``b`` at ``t``.

    The potential at a sequence start does not depend on the previous tag, so concatenated sequences stay independent.
    """
    factors = np.exp(transitions)[:, :, None]
    potentials = np.where(is_start, factors[_START_STATE], factors[:_START_STATE])
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward, backward = _forward_backward(potentials)
    pair_scores = forward[:, None] * potentials * backward[None, :]
    return pair_scores / pair_scores.sum(axis=(0, 1))


@lru_cache(maxsize=1)
def _build_weight_table(crf: Crf) -> np.ndarray:
    """Build the dense feature weight table. It is built on the worker so that only sparse weights are serialised."""
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[crf.features] = crf.weights
    return table


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message before each step and the backward message after it, each up to a scale factor.

    Adjacent potentials are multiplied to halve the chain recursively, so the number of array operations is only
    logarithmic in its length.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
    pair_forward, pair_backward = _forward_backward(
        products / products.sum(axis=(0, 1))
    )
    forward = np.repeat(pair_forward, 2, axis=1)
    backward = np.repeat(pair_backward, 2, axis=1)
    forward[:, 1::2] = _normalise_messages(
        pair_forward[0] * left[0] + pair_forward[1] * left[1]
    )
    backward[:, 0::2] = _normalise_messages(
        right[:, 0] * pair_backward[0] + right[:, 1] * pair_backward[1]
    )
    return forward[:, :length], backward[:, :length]


def _normalise_messages(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)


def _minimise_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], n_params: int, iterations: int
) -> np.ndarray:
    """Minimise with Rprop. Per-parameter step sizes let rare features converge as fast as common ones."""
    parameters = np.zeros(n_params)
    step_sizes = np.full(n_params, 0.1)
    prev_signs = np.zeros(n_params)
    for _ in range(iterations):
        signs = np.sign(gradient(parameters))
        sign_agreement = signs * prev_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_signs = np.where(sign_agreement < 0, 0.0, signs)
        parameters -= prev_signs * step_sizes
    return parameters
