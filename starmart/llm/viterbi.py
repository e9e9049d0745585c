"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from starmart.llm.ragged import bounds_from_lengths, ranges


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on its sequence's best path, given ``scores[label, item]``.

    A path's score is the sum of its item scores minus ``penalty`` per label switch. Each step is
    vectorized across sequences, longest first, so the loop runs per position rather than per item.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    positions = np.repeat(np.arange(len(active_counts)), active_counts)
    item_order = bounds[longest_first][ranges(0, active_counts)] + positions
    step_bounds = bounds_from_lengths(active_counts).tolist()

    forward_scores = scores.take(item_order, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(step_bounds, step_bounds[1:]):
        step_scores = forward_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    inverse_order = np.empty_like(item_order)
    inverse_order[item_order] = np.arange(len(item_order))
    return _trace_back(forward_scores.take(inverse_order, axis=1), bounds, penalty)


def _trace_back(
    relative_scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Backtrack by span; each starts after its label last trailed the best by over ``penalty``."""
    n_items = relative_scores.shape[1]
    is_boundary = np.zeros(n_items + 1, bool)
    is_boundary[bounds] = True
    is_span_start = np.roll(relative_scores < -penalty, 1, axis=1) | is_boundary[:-1]
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(n_items, dtype=np.int32), axis=1
    )
    span_labels = np.full(n_items, -1)
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    while len(ends):
        labels = relative_scores[:, ends].argmax(axis=0)
        starts = span_start[labels, ends]
        span_labels[starts] = labels
        ends = starts[~is_boundary[starts]] - 1
    starts = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[starts], np.diff(starts, append=n_items))
