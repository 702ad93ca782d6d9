"""Depth-limited suffix arrays and longest common prefix (LCP) arrays. Suffixes compare as if the text were zero-padded."""

from __future__ import annotations

import numpy as np

from tacholab.llm.kernels.arrays import differs_from_previous
from tacholab.llm.kernels.texts import pad_with_zeros, sliding_view

_LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` bytes of each suffix.

    Uses Larsson and Sadakane's prefix doubling ("Faster suffix sorting", 2007): each pass doubles the sorted depth and
    only re-sorts groups of suffixes that are still tied. Any remaining ties stay in text order.
    """
    size = len(data)
    index_bits = size.bit_length() or 1
    sorted_depth = (64 - index_bits) // 8
    keys = sliding_view(pad_with_zeros(data), ">u8")[:size].astype(np.uint64)
    keys >>= 64 - 8 * sorted_depth
    keys <<= index_bits
    keys |= np.arange(size, dtype=np.uint64)
    keys.sort()
    suffix_array = (keys & ((1 << index_bits) - 1)).astype(np.int32)
    keys >>= index_bits

    rank = np.zeros(size + depth, np.int32)
    tied_indices = np.arange(size, dtype=np.int32)
    tied_suffixes = suffix_array
    while sorted_depth < depth and len(tied_indices):
        is_group_start = differs_from_previous(keys)
        rank[tied_suffixes] = np.maximum.accumulate(tied_indices * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = (
            rank[tied_suffixes].astype(np.int64) << index_bits
            | rank[tied_suffixes + sorted_depth]
        )
        key_order = np.argsort(keys, kind="stable")
        keys = keys[key_order]
        tied_suffixes = tied_suffixes[key_order]
        suffix_array[tied_indices] = tied_suffixes
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, capped at `depth` bytes.

    Uses Kasai's algorithm (2001): in text order, each suffix reuses the previous match length minus one. The text is
    split into lanes to vectorise the scan. The match length is not reused when a tie beyond the sorted depth has
    reversed the order of the two shorter suffixes.
    """
    size = len(suffix_array)
    rank = np.full(size + 1, -1, np.int32)
    rank[suffix_array] = np.arange(size, dtype=np.int32)
    predecessors = suffix_array[rank[:size] - 1]
    can_reuse = rank[predecessors + 1] < rank[1:]
    blocks = sliding_view(pad_with_zeros(data, depth + _LANE_LENGTH + 8), "<u8")

    n_lanes = -(-size // _LANE_LENGTH)
    predecessors, can_reuse = (
        np.resize(values, (n_lanes, _LANE_LENGTH)).T.copy()
        for values in (predecessors, can_reuse)
    )
    lcp = np.zeros((_LANE_LENGTH, n_lanes), np.min_scalar_type(depth))
    match_lengths = np.zeros(n_lanes, np.int64)
    for step in range(_LANE_LENGTH):
        lanes = np.arange(n_lanes)
        starts = lanes * _LANE_LENGTH + step
        prev_starts = predecessors[step]
        lengths = match_lengths
        while len(lanes):
            diff_bits = blocks[starts + lengths] ^ blocks[prev_starts + lengths]
            lengths = lengths + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
            match_lengths[lanes] = lengths
            active = np.flatnonzero((diff_bits == 0) & (lengths < depth))
            lanes = lanes[active]
            starts = starts[active]
            prev_starts = prev_starts[active]
            lengths = lengths[active]
        lcp[step] = match_lengths = np.minimum(match_lengths, depth)
        match_lengths = np.maximum(match_lengths - 1, 0) * can_reuse[step]
    lcp = lcp.T.ravel()
    lcp[suffix_array[:1]] = 0
    return lcp[suffix_array]
