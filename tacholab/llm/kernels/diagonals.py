"""Align two tokenisations of the same bytes using their token end offsets.

Where the tokenisations agree, their end offsets match at a constant index shift, forming a run along a diagonal. Runs
are skipped with a galloping search. The mismatched group that ends a run is aligned token by token, which determines
the shift of the next run.
"""

from __future__ import annotations

import numpy as np


def mark_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_anchors: np.ndarray, b_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per side of the tokens that end a group, i.e. share an end offset with a token on the other side.

    Anchors are pairs of tokens known to start at the same byte, beginning with the first token of each side. The
    segments they delimit are processed in lockstep.
    """
    a_is_group_end = np.ones(len(a_ends), bool)
    b_is_group_end = np.ones(len(b_ends), bool)
    i = a_anchors
    shift = b_anchors - a_anchors
    stop = np.append(a_anchors[1:], len(a_ends))
    while len(i):
        i = _find_run_ends(a_ends, b_ends, i, shift, stop)
        is_unfinished = i < stop
        i, j, stop = i[is_unfinished], (i + shift)[is_unfinished], stop[is_unfinished]
        active = np.arange(len(i))
        while len(active):
            end_diff = a_ends[i[active]] - b_ends[j[active]]
            for is_group_end, index, lagging in (
                (a_is_group_end, i, active[end_diff < 0]),
                (b_is_group_end, j, active[end_diff > 0]),
            ):
                is_group_end[index[lagging]] = False
                index[lagging] += 1
            active = active[end_diff != 0]
        i, shift = i + 1, j - i
    return a_is_group_end, b_is_group_end


def find_overlapping_tokens(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of overlapping token pairs in text order. Each overlap begins where one of its tokens starts."""
    start_flags = np.zeros(a_lengths.sum(), np.uint8)
    start_flags[np.cumsum(a_lengths) - a_lengths] = 1
    start_flags[np.cumsum(b_lengths) - b_lengths] += 2
    start_flags = start_flags[np.flatnonzero(start_flags != 0)]
    return (
        np.cumsum(start_flags & 1, dtype=np.intp) - 1,
        np.cumsum(start_flags >> 1, dtype=np.intp) - 1,
    )


def _find_run_ends(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each segment's first mismatch index at or after `i`, or an index >= `stop` if there is none.

    Every position in a probe is compared, since two mismatched groups can cancel out and leave the last offsets equal.
    """
    i, active, width = i.copy(), np.flatnonzero(i < stop), 1
    while len(active):
        probe_indices = i[active] + np.arange(width)[:, None]
        is_match = a_ends.take(probe_indices, mode="clip") == b_ends.take(
            probe_indices + shift[active], mode="clip"
        )
        run_lengths = np.logical_and.accumulate(is_match).sum(axis=0)
        i[active] += run_lengths
        active = active[(run_lengths == width) & (i[active] < stop[active])]
        width *= 2
    return i
