"""Sparse gradient histograms and split finding for tree nodes.

Weights and residuals are integers. Their sums are exact, so the chosen splits do not depend on aggregation order or
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Dense accumulation is faster than sorting while the array length is at most this multiple of the entry count.
_DENSE_RATIO = 8
# Gains below this fraction of the children's score are treated as floating-point error.
_MIN_GAIN = 1e-12


class Bins(NamedTuple):
    """Globally indexed bins of all features. Each row has one bin per `column`; column 0 is bin 0 for every row.

    A split at bin b assigns bins b to `last[b]` to the right child, i.e. the rows whose `feature[b]` is above
    `threshold[b]`. An indicator feature has a single bin, for value 1. Its zero counts are derived from bin 0.
    """

    column: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    last: np.ndarray


class SparseHistograms(NamedTuple):
    """Non-empty histogram cells for the nodes of one tree level, sorted by `keys` (node * number of bins + bin)."""

    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @staticmethod
    def summed(
        keys: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> SparseHistograms:
        """Sum weights and totals by key. Weights must be positive."""
        size = keys.max(initial=-1) + 1
        if size > _DENSE_RATIO * len(keys):
            order = np.argsort(keys)
            keys = keys[order]
            group_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
            return SparseHistograms(
                keys[group_ends],
                *(
                    np.diff(values[order].cumsum()[group_ends], prepend=0)
                    for values in (weights, totals)
                ),
            )
        sums = np.zeros((2, size), np.int64)
        np.add.at(sums[0], keys, weights)
        np.add.at(sums[1], keys, totals)
        nonempty_keys = np.flatnonzero(sums[0] > 0)
        return SparseHistograms(
            nonempty_keys, sums[0][nonempty_keys], sums[1][nonempty_keys]
        )

    @staticmethod
    def of_rows(
        offsets: np.ndarray, bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> SparseHistograms:
        """Build histograms from binned rows. Each row adds one entry per column of `bins`, keyed by offset + bin."""
        size = offsets.max(initial=0) + int(bins.max(initial=0)) + 1
        if size > _DENSE_RATIO * bins.size:
            return SparseHistograms.summed(
                (offsets + bins).ravel(),
                *(np.tile(values, len(bins)) for values in (weights, totals)),
            )
        # Process one column at a time to keep the working set in the CPU cache.
        sums = np.zeros((2, size), np.int64)
        keys = np.empty_like(offsets)
        for column in bins:
            np.add(offsets, column, out=keys)
            np.add.at(sums[0], keys, weights)
            np.add.at(sums[1], keys, totals)
        nonempty_keys = np.flatnonzero(sums[0] > 0)
        return SparseHistograms(
            nonempty_keys, sums[0][nonempty_keys], sums[1][nonempty_keys]
        )

    @staticmethod
    def merged(histograms: Iterable[SparseHistograms]) -> SparseHistograms:
        return SparseHistograms.summed(*map(np.concatenate, zip(*histograms)))

    @staticmethod
    def from_bytes(data: bytes) -> SparseHistograms:
        return SparseHistograms(*np.frombuffer(data, np.int64).reshape(3, -1))

    def to_bytes(self) -> bytes:
        return np.concatenate(self).tobytes()


class Splits(NamedTuple):
    """Best split per node, with the sums of the node and its right child. `bin` and `gain` are 0 if there is none."""

    node: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    right_weight: np.ndarray
    right_total: np.ndarray


def shrunk(totals: np.ndarray, l1: float) -> np.ndarray:
    """Soft-threshold the residual sums by the L1 penalty."""
    totals = totals.astype(np.float64)
    return totals - totals.clip(-l1, l1) if l1 else totals


def find_best_splits(
    cells: SparseHistograms, bins: Bins, min_leaf: int, l1: float, l2: float
) -> Splits:
    """Find the split of each node that minimises the regularised squared error (Chen and Guestrin, 2016).

    Ties are broken by the lowest bin index.
    """
    nodes = cells.keys // len(bins.column)
    bin_ids = cells.keys - nodes * len(bins.column)
    features = bins.feature[bin_ids]
    node_starts = np.flatnonzero(bin_ids == 0)
    n_cells = np.diff(node_starts, append=len(nodes))
    feature_ends = np.flatnonzero(np.append(features[1:] != features[:-1], True))
    feature_end_by_cell = np.repeat(feature_ends, np.diff(feature_ends, prepend=-1))

    def compute_child_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = sums.cumsum()
        right = cumulative[feature_end_by_cell] - cumulative + sums
        return np.repeat(sums[node_starts], n_cells) - right, right

    def score(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.square(shrunk(totals, l1)) / (np.maximum(weights, 1) + l2)

    (left_weights, right_weights), (left_totals, right_totals) = compute_child_sums(
        cells.weights
    ), compute_child_sums(cells.totals)
    scores = score(left_weights, left_totals) + score(right_weights, right_totals)
    scores *= (np.minimum(left_weights, right_weights) >= min_leaf) & (features >= 0)
    max_scores = np.maximum.reduceat(scores, node_starts)
    candidates = np.flatnonzero(scores == np.repeat(max_scores, n_cells))
    best = candidates[np.searchsorted(candidates, node_starts)]

    weights = cells.weights[node_starts]
    totals = cells.totals[node_starts]
    gains = max_scores - score(weights, totals)
    gains *= gains > _MIN_GAIN * max_scores
    # If empty bins separate the left and right children, split at the midpoint of the gap.
    midpoints = (bin_ids[best - 1] + 1 + bin_ids[best]) // 2
    split_bins = np.where(
        features[best - 1] == features[best], midpoints, bin_ids[best]
    ) * (gains > 0)
    return Splits(
        nodes[node_starts],
        weights,
        totals,
        split_bins,
        gains,
        right_weights[best],
        right_totals[best],
    )
