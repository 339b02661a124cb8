"""Batched forward-backward inference for linear chains with binary tags.

The score of a tag sequence is the sum of its tagged tokens' emissions, plus ``coupling`` for each
adjacent tagged pair. With two tags, any transition score matrix reduces to this single parameter.
"""

from __future__ import annotations

import math

import numpy as np

# Emissions are clipped to this magnitude, which is large enough to determine a token's tag.
MAX_LOG_ODDS = 40.0


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the factor by which preceding tokens scale each token's odds of being tagged.

    With ``a = odds[t] * message[t]``, the next message is ``(1 + transitions[t] * a) / (1 + a)``.
    These maps compose as 2 x 2 matrices, so the tokens are split into blocks and scanned twice,
    vectorized across blocks: first to compose each block's transfer matrix, then to propagate
    each block's exact incoming message.
    """
    n_tokens = len(odds)
    block_size = math.isqrt(n_tokens // 32) + 1
    odds, transitions = (
        np.pad(values, (0, -n_tokens % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    numerator, denominator = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step_odds, step_transitions in zip(odds, transitions):
        tagged = numerator * step_odds
        numerator = denominator + step_transitions * tagged
        denominator = denominator + tagged
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale

    incoming = [1.0]
    for a, b, c, d in np.vstack([numerator, denominator]).T.tolist():
        incoming.append((a * incoming[-1] + b) / (c * incoming[-1] + d))
    messages = np.empty_like(odds)
    messages[0] = incoming[:-1]
    for t in range(block_size - 1):
        tagged = messages[t] * odds[t]
        messages[t + 1] = (1 + transitions[t] * tagged) / (1 + tagged)
    return messages.T.ravel()[:n_tokens]


def compute_marginals(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return per-token marginal probabilities and the expected number of adjacent tagged pairs."""
    odds = np.exp(np.clip(emissions, -MAX_LOG_ODDS, MAX_LOG_ODDS), dtype=np.float64)
    has_transition = np.ones(len(odds) + 1, bool)
    has_transition[bounds] = False
    transitions = np.where(has_transition, math.exp(coupling), 1.0)
    forward_odds = odds * _forward_messages(odds, transitions[1:])
    posterior_odds = (
        forward_odds * _forward_messages(odds[::-1], transitions[-2::-1])[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    conditional_odds = (forward_odds * transitions[1:] * has_transition[1:])[:-1]
    return marginals, float(marginals[1:] @ (conditional_odds / (1 + conditional_odds)))
