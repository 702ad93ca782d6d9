"""Smoothing, peak detection, non-maximum suppression and peak refinement for one tile of a signal."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def moving_mean(signal: np.ndarray, width: int) -> np.ndarray:
    """Compute a centred moving average over `width` samples, with zero padding at both ends.

    Each window sum is a suffix sum of one block plus a prefix sum of the next. Avoiding subtraction preserves precision
    in low-amplitude segments next to high-amplitude ones. When the samples entering and leaving the window are equal,
    as when it covers all of a short signal, the previous sum is reused so rounding cannot create a peak on a plateau.
    """
    width = max(width, 1)
    lookback = min(width // 2, len(signal))
    lookahead = min((width - 1) // 2, len(signal))
    size = lookback + lookahead + 1
    blocks = np.pad(signal, (0, lookahead + -(len(signal) + lookahead) % size)).reshape(
        -1, size
    )
    sums = blocks.cumsum(axis=1)
    sums[1:, :-1] += blocks[:-1, :0:-1].cumsum(axis=1)[:, ::-1]
    padded = np.pad(signal, (lookback + 1, lookahead))
    last_change = np.maximum.accumulate(
        np.arange(len(signal)) * (padded[size:] != padded[:-size])
    )
    return sums.ravel()[lookahead + last_change] / width


def find_local_maxima(signal: np.ndarray) -> np.ndarray:
    """Return the indices of local maxima. A plateau counts once, at its midpoint rounded down."""
    diffs = np.diff(signal)
    changes = np.flatnonzero(diffs)
    is_rising = diffs[changes] > 0
    turning_points = np.flatnonzero(is_rising[:-1] & ~is_rising[1:])
    return (changes[turning_points] + 1 + changes[turning_points + 1]) // 2


def suppress_non_maxima(
    positions: np.ndarray, heights: np.ndarray, distance: int, is_unresolved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily suppress peaks closer than `distance` to a retained peak, in descending order of height, then position.

    `positions` must be sorted in ascending order. `is_unresolved` marks peaks that a peak outside the tile might still
    suppress. These do not suppress their lower neighbours, but mark them as unresolved too. Returns two boolean masks:
    the retained peaks, and the retained peaks that are unresolved.
    """
    starts = np.searchsorted(positions, positions - distance, side="right")
    stops = np.searchsorted(positions, positions + distance, side="left")
    is_retained = np.ones(len(positions), dtype=bool)
    is_unresolved = is_unresolved.copy()
    by_height = np.lexsort((positions, heights))[::-1]
    for index in by_height[(stops - starts)[by_height] > 1]:
        if is_retained[index] and is_unresolved[index]:
            is_unresolved[starts[index] : stops[index]] = True
        elif is_retained[index]:
            is_retained[starts[index] : stops[index]] = False
            is_retained[index] = True
    return is_retained, is_retained & is_unresolved


def refine_peak_positions(
    signal: np.ndarray, positions: np.ndarray, radius: int, tile_offset: int
) -> np.ndarray:
    """Move each position to the first maximum of `signal` in `[position - radius, position + radius)`.

    Positions whose window is out of bounds are unchanged. Parabolic interpolation shifts a peak by less than half a
    sample, so it rounds back to the maximum unless the next sample is equal. In that case the vertex lies midway and
    is rounded half to even, using indices from the start of the series, `tile_offset` samples before `signal`.
    """
    in_bounds = (positions >= radius) & (positions + radius <= len(signal))
    if radius == 0 or not in_bounds.any():
        return positions
    starts = positions[in_bounds] - radius
    offsets = sliding_window_view(signal, 2 * radius)[starts].argmax(axis=1)
    peaks = starts + offsets
    is_interior = (offsets > 0) & (offsets < 2 * radius - 1)
    is_tie = is_interior & (signal[peaks + is_interior] == signal[peaks])
    refined = positions.copy()
    refined[in_bounds] = peaks + is_tie * ((peaks + tile_offset) % 2)
    return refined
