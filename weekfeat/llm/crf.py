"""Forward-backward inference for a linear-chain conditional random field with binary tags (0 and 1).

Sequences are concatenated into flat arrays. ``emissions`` holds each token's score for tag 1 relative to tag 0, and
``transitions[i, j]`` is the score of moving from tag i to tag j. ``start_mask`` marks each sequence's first token,
which is treated as following tag 0.
"""

from __future__ import annotations

import numpy as np

# At this magnitude a tag's probability is effectively 0 or 1, and the exponentials are still far from overflowing.
_SATURATION_LOGIT = 50.0


def compute_pairwise_marginals(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Return an array whose ``[i, j, t]`` entry is the probability that token t has tag j and follows tag i."""
    if not len(emissions):
        return np.zeros((2, 2, 0))
    potentials = np.repeat(
        np.exp(transitions.astype(float))[:, :, None], len(emissions), axis=2
    )
    potentials[:, 1] *= np.exp(
        np.clip(emissions, -_SATURATION_LOGIT, _SATURATION_LOGIT)
    )
    # Equal rows make a potential independent of the previous tag, so sequences don't affect each other.
    potentials[1, :, start_mask] = potentials[0, :, start_mask]
    boundary = np.ones((2, 1))
    forward = np.hstack([boundary, _compute_messages(potentials)[:, :-1]])
    backward = np.hstack(
        [boundary, _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, :-1]]
    )[:, ::-1]
    forward[:, start_mask] = [[1], [0]]
    unnormalized = forward[:, None] * potentials * backward[None]
    return unnormalized / unnormalized.sum(axis=(0, 1))


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of tag 1."""
    return np.minimum(
        compute_pairwise_marginals(emissions, transitions, start_mask)[:, 1].sum(
            axis=0
        ),
        1,
    )


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``tags`` with respect to emissions and transitions."""
    pairwise_marginals = compute_pairwise_marginals(emissions, transitions, start_mask)
    previous_tags = np.roll(tags, 1) & ~start_mask
    observed_counts = np.bincount(2 * previous_tags + tags, minlength=4).reshape(2, 2)
    return (
        pairwise_marginals[:, 1].sum(axis=0) - tags,
        pairwise_marginals.sum(axis=2) - observed_counts,
    )


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalized column sums of every prefix product of the 2 x 2 matrices ``potentials[:, :, t]``.

    Uses a parallel prefix scan: multiplying adjacent matrices halves the problem, so n tokens take O(log n) array
    operations instead of n loop iterations.
    """
    n_steps = potentials.shape[2]
    messages = np.ones((2, n_steps + 1))
    if n_steps > 1:
        left = potentials[:, :, : n_steps - 1 : 2]
        right = potentials[:, :, 1::2]
        products = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        messages[:, 2::2] = _compute_messages(products / products.sum(axis=(0, 1)))
    next_messages = (messages[:, None, :n_steps:2] * potentials[:, :, ::2]).sum(axis=0)
    messages[:, 1::2] = next_messages / next_messages.sum(axis=0)
    return messages[:, 1:]
