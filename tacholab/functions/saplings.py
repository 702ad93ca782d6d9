"""Level-wise construction of a regression tree from histograms computed per block of training rows.

All random sampling is determined by the seed, the tree number and the row or node id. Every task therefore samples the
same rows and features whenever it runs, and a tree does not depend on how many trees follow it.
"""

from __future__ import annotations

import math
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tacholab.functions.histograms import (
    Bins,
    SparseHistograms,
    Splits,
    find_best_splits,
    shrunk,
)

# Strategies for the number of candidate features a random forest considers at each split.
SPLIT_FEATURES = {"sqrt": math.sqrt, "log2": math.log2, "all": float}
MAX_DEPTH = 30
# Up to this many nodes from the root, evaluating every split on all rows is faster than per-row traversal.
_FEW_NODES = 127
# Bootstrap row weights follow a Poisson(1) distribution. These are its CDF values, scaled to the uint32 range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(10)]) * 2**32
).astype(np.uint32)


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters. A forest averages trees fit on bootstrap samples; boosting sums trees fit on residuals."""

    boosted: bool
    n_trees: int
    max_depth: int
    seed: int
    min_leaf: int = 1
    min_split: int = 2
    split_features: str = "all"
    learning_rate: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        is_valid = {
            "n_trees": self.n_trees >= 1,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "min_leaf": self.min_leaf >= 1,
            "split_features": self.split_features in SPLIT_FEATURES,
            **{
                name: 0 < getattr(self, name) <= 1
                for name in ("learning_rate", "row_share", "feature_share")
            },
            **{name: getattr(self, name) >= 0 for name in ("l1", "l2")},
        }
        for name in (name for name, valid in is_valid.items() if not valid):
            raise ValueError(f"{name} cannot be {getattr(self, name)!r}")

    def n_offered(self, n_features: int) -> int:
        """Return the number of candidate features per tree (boosting) or per split (random forest)."""
        n_candidates = (
            self.feature_share * n_features
            if self.boosted
            else SPLIT_FEATURES[self.split_features](n_features)
        )
        return max(int(n_candidates), 1)


class RowBlock(NamedTuple):
    """A block of rows: feature `bins`, random `draws` used as row ids, centred `targets` and the trees' `outputs`.

    The last axis of every array indexes the rows.
    """

    bins: np.ndarray
    draws: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray


class TreeSample(NamedTuple):
    """The rows of a block sampled for one tree, with each row's current node in `nodes`.

    `places` holds each bin's feature position in the tree's permutation. It is empty unless features are sampled per node.
    """

    bins: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    nodes: np.ndarray


class Subtree(NamedTuple):
    """A subset of a tree's open nodes and their descendants. Fields mirror the `TreeBuilder` attributes of the same name."""

    node_no: np.ndarray
    split_bin: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    gain: np.ndarray


class TreeBuilder:
    """Builds a tree stored in level order. A node's children are at `left` and `left + 1`; a leaf has `left` 0.

    Residuals are quantised to integer multiples of `unit`. The last level starts at node `first_open`.
    """

    def __init__(self, settings: TreeSettings, tree_no: int, bins: Bins, unit: float):
        self.settings = settings
        self.tree_no = tree_no
        self.bins = bins
        self.unit = unit
        self.left, self.split_bin, self.weight, self.total = np.zeros((4, 1), np.int64)
        self.node_no = np.ones(1, np.int64)
        self.gain = np.zeros(1)
        self.first_open = 0
        self.depth = 0
        self.is_open = np.ones(1, bool)

        rng = np.random.default_rng([settings.seed % 2**64, tree_no])
        self._multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        # Candidate features are a circular window over a random permutation. A forest offsets the window per node.
        self._n_features = int(bins.feature.max()) + 1
        self._feature_places = rng.permutation(self._n_features).astype(
            np.min_scalar_type(2 * self._n_features)
        )
        self._n_offered = settings.n_offered(self._n_features)
        self._offers_by_node = (
            not settings.boosted and self._n_offered < self._n_features
        )

    @property
    def split_rule(self) -> tuple[Bins, int, float, float]:
        """The arguments to `find_best_splits` that follow the histograms."""
        return (
            self.bins,
            self.settings.min_leaf,
            self.settings.l1 / self.unit,
            self.settings.l2,
        )

    @property
    def open_weights(self) -> np.ndarray:
        """The weight of each node in the last level, or 0 for nodes that are not open."""
        return self.weight[self.first_open :] * self.is_open

    def expected_cells(self, n_tasks: int) -> int:
        """Estimate an upper bound on the total histogram cells for the open nodes across `n_tasks` tasks."""
        # The root's weight is unknown until its histogram has been computed.
        n_rows = self.open_weights.sum() if self.depth else math.inf
        n_nodes = min(n_tasks * self.is_open.sum(), n_rows)
        n_nonempty = min(n_nodes * len(self.bins.column), n_rows * self.bins.column[-1])
        return int(n_nodes + n_nonempty * self._n_offered / self._n_features)

    def sample(self, block: RowBlock) -> TreeSample:
        row_hashes = (block.draws * self._multiplier >> 32).astype(np.uint32)
        if self.settings.boosted:
            weights, residuals = (
                row_hashes <= math.ceil(self.settings.row_share * 2**32) - 1,
                block.targets - block.outputs,
            )
        else:
            weights, residuals = (
                sum(
                    (row_hashes > threshold).view(np.uint8)
                    for threshold in _POISSON_CDF_THRESHOLDS
                ),
                block.targets,
            )
        bins = block.bins
        if self.settings.boosted and self._n_offered < self._n_features:
            bins = bins[
                np.unique(self.bins.column[self._is_counted(self.bins.feature)])
            ]
        if not weights.all():
            sampled_rows = np.flatnonzero(weights.astype(bool))
            bins, weights, residuals = (
                field.take(sampled_rows, axis=-1)
                for field in (bins, weights, residuals)
            )
        weights = weights.astype(np.int64)
        return self._at_root(
            bins, weights, np.rint(residuals / self.unit).astype(np.int64) * weights
        )

    def packed(self, sample: TreeSample) -> np.ndarray:
        """Pack each row of a random forest sample into a compact record."""
        bin_offsets, record_dtype = self._record_layout()
        records = np.empty(len(sample.nodes), record_dtype)
        records["bins"], records["weight"], records["total"] = (
            (sample.bins - bin_offsets).T,
            sample.weights,
            sample.totals,
        )
        return records

    def unpacked(self, data: bytes) -> TreeSample:
        """Deserialise `packed` records into a sample with every row at the root."""
        bin_offsets, record_dtype = self._record_layout()
        records = np.frombuffer(data, record_dtype)
        bins = np.add(records["bins"].T, bin_offsets, order="C")
        return self._at_root(
            bins, records["weight"].astype(np.int64), records["total"].copy()
        )

    def at_open_nodes(self, sample: TreeSample) -> TreeSample:
        """Route rows down the tree and keep those that reach an open node, i.e. one that can still be split."""
        sample = sample._replace(nodes=self._descend(sample.bins, sample.nodes))
        active_rows = np.flatnonzero(
            np.append(np.zeros(self.first_open, bool), self.is_open)[sample.nodes]
        )
        return (
            sample
            if len(active_rows) == len(sample.nodes)
            else TreeSample(*(field.take(active_rows, axis=-1) for field in sample))
        )

    def histogram(self, sample: TreeSample) -> SparseHistograms:
        """Build the open nodes' histograms over the candidate features, from one entry per row and input column."""
        nodes = sample.nodes - self.first_open
        n_bins = len(self.bins.column)
        if not self._offers_by_node:
            histograms = SparseHistograms.of_rows(
                nodes * n_bins, sample.bins, sample.weights, sample.totals
            )
            selected_cells = np.flatnonzero(
                self._is_counted(self.bins.feature[histograms.keys % n_bins])
            )
            return SparseHistograms(*(field[selected_cells] for field in histograms))

        node_hashes = (
            self.node_no[self.first_open :].astype(np.uint64) * self._multiplier
        )
        window_offsets = (
            (node_hashes ^ node_hashes >> 32) * self._multiplier >> 32
        ) % self._n_features
        shifted_positions = (
            sample.places + window_offsets.astype(sample.places.dtype)[nodes]
        )
        is_candidate = (
            np.minimum(shifted_positions, shifted_positions - self._n_features)
            < self._n_offered
        )
        is_candidate[0] = True
        entries = np.flatnonzero(is_candidate)
        rows = entries % max(len(nodes), 1)
        return SparseHistograms.summed(
            nodes[rows] * n_bins + sample.bins.take(entries),
            sample.weights[rows],
            sample.totals[rows],
        )

    def add_level(self, splits: Splits | None) -> None:
        """Split the open nodes. `splits` is None if no rows were sampled for the tree."""
        if splits is None:
            self.is_open[:] = False
            return
        nodes = self.first_open + splits.node
        has_split = splits.bin > 0
        self.weight[nodes], self.total[nodes] = splits.weight, splits.total
        self.split_bin[nodes], self.gain[nodes] = splits.bin, splits.gain * self.unit**2
        parents, self.first_open, self.depth = (
            nodes[has_split],
            len(self.left),
            self.depth + 1,
        )
        self.left[parents] = self.first_open + 2 * np.arange(len(parents))

        def append_children(
            field: np.ndarray, left: np.ndarray | int = 0, right: np.ndarray | int = 0
        ) -> np.ndarray:
            children = np.empty(2 * len(parents), field.dtype)
            children[::2], children[1::2] = left, right
            return np.concatenate([field, children])

        self.node_no = append_children(
            self.node_no, 2 * self.node_no[parents], 2 * self.node_no[parents] + 1
        )
        self.weight = append_children(
            self.weight,
            (splits.weight - splits.right_weight)[has_split],
            splits.right_weight[has_split],
        )
        self.total = append_children(
            self.total,
            (splits.total - splits.right_total)[has_split],
            splits.right_total[has_split],
        )
        self.left, self.split_bin, self.gain = map(
            append_children, (self.left, self.split_bin, self.gain)
        )
        has_enough_rows = self.weight[self.first_open :] >= max(
            self.settings.min_split, 2 * self.settings.min_leaf
        )
        self.is_open = has_enough_rows & (self.depth < self.settings.max_depth)

    def finish(self, sample: TreeSample) -> None:
        """Build all remaining levels. For each open node, `sample` must contain either all of its rows or none."""
        while self.is_open.any():
            sample = self.at_open_nodes(sample)
            self.add_level(
                find_best_splits(self.histogram(sample), *self.split_rule)
                if len(sample.nodes)
                else None
            )

    def branch(self, sample: TreeSample) -> Subtree:
        """Build the subtrees under the open nodes that the rows reach, without modifying this tree."""
        builder = deepcopy(self)
        sample = self.at_open_nodes(sample)
        builder.finish(sample)
        subtree_nodes = np.append(
            np.flatnonzero(np.bincount(sample.nodes)),
            np.arange(len(self.left), len(builder.left)),
        )
        return Subtree(
            *(getattr(builder, name)[subtree_nodes] for name in Subtree._fields)
        )

    def graft(self, subtrees: Subtree) -> None:
        """Complete the tree by merging in the concatenated subtrees of all its open nodes."""
        is_final = ~np.isin(self.node_no, subtrees.node_no)
        level_order = np.argsort(np.append(self.node_no[is_final], subtrees.node_no))
        for name, field in subtrees._asdict().items():
            setattr(
                self, name, np.append(getattr(self, name)[is_final], field)[level_order]
            )
        self.left = np.searchsorted(self.node_no, 2 * self.node_no) * (
            self.split_bin > 0
        )
        self.first_open, self.depth, self.is_open = (
            len(self.left),
            self.settings.max_depth,
            np.zeros(0, bool),
        )

    def outputs(self, block: RowBlock) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        return self._values().take(
            self._descend(block.bins, np.zeros(len(block.draws), np.uint8))
        )

    def described(self) -> dict[str, int | np.ndarray | None]:
        """Export the finished tree as per-node arrays, with split bins mapped to features and thresholds."""
        candidate_features = (
            np.flatnonzero(self._feature_places < self._n_offered)
            if self.settings.boosted
            else None
        )
        return {
            "tree_no": self.tree_no,
            "offered": candidate_features,
            "node_no": self.node_no,
            "left": self.left,
            "feature_no": self.bins.feature[self.split_bin],
            "threshold": self.bins.threshold[self.split_bin],
            "n_rows": self.weight,
            "gain": self.gain,
            "value": self._values(),
        }

    def _at_root(
        self, bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> TreeSample:
        feature_positions = (
            self._feature_places[self.bins.feature].take(bins)
            if self._offers_by_node
            else bins[:0]
        )
        return TreeSample(
            bins, feature_positions, weights, totals, np.zeros(len(weights), np.int64)
        )

    def _record_layout(self) -> tuple[np.ndarray, np.dtype]:
        """Return each column's bin offset and the record dtype. Records store bins relative to these offsets."""
        bin_counts = np.bincount(self.bins.column)
        bin_offsets = (bin_counts.cumsum() - bin_counts).astype(
            np.min_scalar_type(bin_counts.sum())
        )
        fields = [
            ("bins", np.min_scalar_type(bin_counts.max()), bin_counts.shape),
            ("weight", np.uint8),
            ("total", np.int64),
        ]
        return bin_offsets[:, None], np.dtype(fields)

    def _is_counted(self, features: np.ndarray) -> np.ndarray:
        return (self._feature_places[features] < self._n_offered) | (features < 0)

    def _values(self) -> np.ndarray:
        _, _, l1, l2 = self.split_rule
        return (
            self.settings.learning_rate
            * self.unit
            * shrunk(self.total, l1)
            / (np.maximum(self.weight, 1) + l2)
        )

    def _descend(self, bins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route each row to its leaf. `bins` may omit columns that the tree does not split on."""
        if not len(nodes):
            return nodes
        columns = np.searchsorted(
            self.bins.column[bins[:, 0]], self.bins.column[self.split_bin]
        )
        if nodes[0] == 0:
            nodes = self._descend_top(bins, columns)
            if len(self.left) <= _FEW_NODES:
                return nodes
        return self._follow_paths(bins, columns, nodes)

    def _descend_top(self, bins: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the deepest node each row reaches among the first `_FEW_NODES`, evaluating splits bottom-up."""
        destinations = {0: np.zeros(bins.shape[1], np.uint8)}
        for node in np.flatnonzero((self.left > 0) & (self.left < _FEW_NODES))[
            ::-1
        ].tolist():
            row_bins = bins[columns[node]]
            split_bin = int(self.split_bin[node])
            left_child = int(self.left[node])
            # The right child gets either the split bin alone or every bin from there to the end of its column.
            goes_right = (
                row_bins == split_bin
                if self.bins.last[split_bin] == split_bin
                else row_bins >= split_bin
            )
            left = destinations.pop(left_child, left_child)
            right = destinations.pop(left_child + 1, left_child + 1)
            destinations[node] = left + goes_right.view(np.uint8) * (right - left)
        return destinations[0].astype(np.int64)

    def _follow_paths(
        self, bins: np.ndarray, columns: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        column_offsets = columns * len(nodes)
        is_leaf = self.left == 0
        rows = np.arange(len(nodes))
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.left)
        first_bin, last_bin = (
            bound.astype(bins.dtype)
            for bound in (self.split_bin + is_leaf, self.bins.last[self.split_bin])
        )
        while not is_leaf.take(nodes).all():
            row_bins = bins.take(column_offsets.take(nodes) + rows)
            nodes = left.take(nodes) + (
                (row_bins >= first_bin.take(nodes)) & (row_bins <= last_bin.take(nodes))
            )
        return nodes
