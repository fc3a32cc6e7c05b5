"""Batched forward-backward algorithm for linear-chain CRFs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from windrow.llm.batches import lengths_to_offsets, offsets_to_segment_ids


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``scores`` has one row per position and ``transitions`` one row per previous label, both in log space. Sequence
    ``i`` spans positions ``offsets[i]`` to ``offsets[i + 1]``.
    """
    # Pack positions in time-major order, longest sequence first, so that each time step is a contiguous slice.
    sequence_ids = offsets_to_segment_ids(offsets)
    time_steps = np.arange(len(scores)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = (
        step_offsets[time_steps]
        + np.argsort(np.argsort(-np.diff(offsets)))[sequence_ids]
    )
    step_slices = [slice(*pair) for pair in pairwise(step_offsets.tolist())]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(step_slices)
    ]

    ones = np.ones((len(transitions), 1), scores.dtype)
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = emissions / (emissions @ ones)
    for prev, curr in step_pairs:
        unnormalized = (forward[prev] @ transition_weights) * emissions[curr]
        normalizer = unnormalized @ ones
        forward[curr] = unnormalized / normalizer
        emissions[curr] /= normalizer

    backward = np.ones_like(forward)
    pairwise_sums = np.zeros_like(transition_weights)
    for prev, curr in reversed(step_pairs):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_weights.T
        pairwise_sums += forward[prev].T @ weighted_backward
    return (forward * backward)[packed_indices], pairwise_sums * transition_weights
