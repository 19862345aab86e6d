"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorized over many sequences.

A tag sequence scores the ``log_odds`` of each tagged token, plus ``coupling`` for each adjacent tagged pair. With
two tags this is as expressive as a transition matrix, and each forward or backward message is a scalar: its odds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_LOG_ODDS = 30.0
CONVERGENCE_TOLERANCE = 1e-10


def _forward_messages(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute the forward odds of each token.

    ``potentials[t]`` is the pairwise potential for tagging both ``t`` and ``t + 1``; 1 means no coupling.
    The recursion is applied to all tokens at once, then repeated only for successors of unconverged messages.
    """
    messages = odds.copy()
    messages[1:] *= (1 + potentials * odds[:-1]) / (1 + odds[:-1])
    changed = np.flatnonzero(
        np.abs(messages - odds)[:-1] > CONVERGENCE_TOLERANCE * (1 + odds[:-1])
    )
    while len(changed):
        incoming, stale = messages[changed], changed + 1
        updated = odds[stale] * (1 + potentials[changed] * incoming) / (1 + incoming)
        changed = stale[
            (np.abs(updated - messages[stale]) > CONVERGENCE_TOLERANCE * (1 + updated))
            & (stale < len(potentials))
        ]
        messages[stale] = updated
    return messages


def forward_backward(
    log_odds: np.ndarray, is_first: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair within a sequence, is tagged."""
    odds = np.exp(np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    potentials = np.where(is_first[1:], 1.0, np.exp(coupling))
    forward = _forward_messages(odds, potentials)
    backward = _forward_messages(odds[::-1], potentials[::-1])[::-1]
    unary = forward * backward
    pairwise = potentials * forward[:-1] * backward[1:]
    return unary / (odds + unary), ~is_first[1:] * pairwise / (
        1 + forward[:-1] + backward[1:] + pairwise
    )


@dataclass(frozen=True)
class TaggedTokens:
    """Concatenated token sequences. ``features`` has shape (templates, tokens), where 0 means no feature."""

    features: np.ndarray
    is_first: np.ndarray
    tags: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return forward_backward(
            sum(self.weights[row] for row in features) + self.bias,
            is_first,
            self.coupling,
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[TaggedTokens],
        n_features: int,
        steps: int = 400,
        learning_rate: float = 1.0,
        l2: float = 0.05,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized conditional log-likelihood with mini-batch AdaGrad."""
        n_tagged = sum(batch.tags.sum() for batch in batches)
        n_tokens = sum(len(batch.tags) for batch in batches)
        if not n_tagged:
            return cls(np.zeros(n_features), -MAX_LOG_ODDS, 0.0)
        params = np.append(np.zeros(n_features), [np.log(n_tagged / n_tokens), 0.0])
        squared_grad_sum = np.ones_like(params)
        for step in range(steps):
            batch = batches[step % len(batches)]
            token_probs, pair_probs = cls(params[:-2], *params[-2:]).marginals(
                batch.features, batch.is_first
            )
            errors = batch.tags - token_probs
            n_pairs = (batch.tags[:-1] & batch.tags[1:] & ~batch.is_first[1:]).sum()
            weight_grad = sum(
                np.bincount(row, errors, n_features) for row in batch.features
            )
            gradient = (
                np.append(weight_grad, [errors.sum(), n_pairs - pair_probs.sum()])
                - l2 / len(batches) * params
            )
            gradient[0] = 0
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
        return cls(params[:-2], *params[-2:])
