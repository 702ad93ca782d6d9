"""Fitted random forests and boosted trees. An ensemble is stored as a table of trees and read in bounded batches."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.saplings import TreeSettings
from tacholab.operators.pricing.binning import BinnedRows
from tacholab.operators.pricing.growing import grow_trees
from tacholab.operators.pricing.preprocessing import Preprocessor
from tacholab.operators.reshape import arrow_schema
from tacholab.runtime.scratch import materialize

# Approximate number of tree nodes broadcast per pass, at 32 bytes each.
_NODES_PER_PASS = 2_000_000
_NODE_FIELDS = ("node_no", "left", "feature_no", "threshold", "n_rows", "gain", "value")
_LEAF_SCHEMA = (
    "tree int, node int, value double, "
    "features array<int>, lower array<double>, upper array<double>, shares array<double>"
)

Conditions = dict[int, tuple[float, float, float]]


@dataclass(frozen=True)
class TreeRegressor:
    """A tree ensemble that predicts `base` plus `tree_weight` times the summed outputs, clipped to `limits` if set."""

    trees: DataFrame
    base: float
    tree_weight: float
    limits: Sequence[float] | None
    n_nodes: int

    @classmethod
    def fit(
        cls, rows: BinnedRows, settings: TreeSettings, side_by_side: bool = False
    ) -> TreeRegressor:
        trees = grow_trees(rows, settings, side_by_side)
        label_stats = rows.labels[0]
        n_nodes = sum(size for (size,) in trees.select(F.size("left")).collect())
        if settings.boosted:
            return cls(trees, label_stats.mean, 1.0, None, n_nodes)
        # Clip predictions, since rounding error can push an average of labels outside the label range.
        return cls(
            trees,
            label_stats.mean,
            1 / settings.n_trees,
            (label_stats.low, label_stats.high),
            n_nodes,
        )

    def predict(
        self, rows: DataFrame, preprocessor: Preprocessor, output: str
    ) -> DataFrame:
        """Add predictions as the `output` column.

        A streaming DataFrame cannot be materialized between passes, so its executors hold the whole ensemble.
        """
        rows = preprocessor.with_entries(rows).withColumn(output, F.lit(0.0))
        total = F.col(output)
        n_passes = math.ceil(self.n_nodes / _NODES_PER_PASS)
        for pass_no in range(n_passes):
            rows = (
                materialize(rows, "partial-predictions")
                if pass_no and not rows.isStreaming
                else rows
            )
            tree_batch = self.trees.where(F.col("tree_no") % n_passes == pass_no)
            rows = rows.withColumn(
                output, total + _summed_outputs(tree_batch, preprocessor)
            )
        prediction = self.base + self.tree_weight * total
        if self.limits:
            prediction = F.least(
                F.greatest(prediction, F.lit(self.limits[0])), F.lit(self.limits[1])
            )
        return rows.withColumn(output, prediction).drop("feature_nos", "feature_values")

    def nodes(self, preprocessor: Preprocessor) -> DataFrame:
        """Return one row per `tree_no` and `node_no`, where the root is 1 and the children of node k are 2k and 2k + 1.

        An internal node splits its `n_rows` by sending those with `feature` <= `threshold` to 2k, which reduces the
        penalised squared error by `gain`. A leaf has a `leaf_value` instead. The root of a boosted tree lists the
        tree's candidate features in `offered`.
        """
        nodes = self.trees.select("tree_no", F.inline(F.arrays_zip(*_NODE_FIELDS)))
        internal_nodes = preprocessor.with_feature_names(
            nodes.where(F.col("left") > 0)
        ).drop("value")
        leaves = nodes.where(F.col("left") == 0).select(
            "tree_no", "node_no", "n_rows", "value"
        )
        candidate_features = self.trees.select(
            "tree_no", F.explode("offered").alias("feature_no")
        )
        feature_names = F.sort_array(F.collect_list("feature")).alias("offered")
        candidate_features = (
            preprocessor.with_feature_names(candidate_features)
            .groupBy("tree_no")
            .agg(feature_names)
        )
        return (
            internal_nodes.unionByName(leaves, allowMissingColumns=True)
            .join(
                candidate_features.withColumn("node_no", F.lit(1)),
                ["tree_no", "node_no"],
                "left",
            )
            .withColumns(
                {"node_no": F.col("node_no").cast("int"), "leaf_value": F.col("value")}
            )
            .select(
                "tree_no",
                "node_no",
                "offered",
                "feature",
                "threshold",
                "n_rows",
                "gain",
                "leaf_value",
            )
        )

    def importances(self) -> DataFrame:
        """Return the `importance` of each `feature_no` used in a split: its mean fraction of a tree's total gain."""
        split_trees = self.trees.where(F.size("left") > 1)
        total_gain = F.aggregate(
            "gain", F.lit(0.0), lambda acc, gain: acc + gain
        ).alias("all_gains")
        nodes = split_trees.select("*", total_gain).select(
            "all_gains", F.inline(F.arrays_zip("feature_no", "gain"))
        )
        importance = F.sum(F.col("gain") / F.col("all_gains")) / max(
            split_trees.count(), 1
        )
        return (
            nodes.where(F.col("gain") > 0)
            .groupBy("feature_no")
            .agg(importance.alias("importance"))
        )

    def leaves(self) -> DataFrame:
        """Return each leaf's `tree`, `node`, weighted `value` and path conditions (see `functions.shapley.Leaves`)."""
        weight = self.tree_weight
        schema = arrow_schema(_LEAF_SCHEMA)

        def extract_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree in (
                batch.slice(row_no, 1).to_pylist()[0]
                for batch in batches
                for row_no in range(len(batch))
            ):
                leaves = []
                for node, conditions in _iter_leaf_paths(tree, 0, {}):
                    path_arrays = (
                        [condition[field] for condition in conditions.values()]
                        for field in range(3)
                    )
                    leaves.append(
                        (
                            tree["tree_no"],
                            node,
                            tree["value"][node] * weight,
                            list(conditions),
                            *path_arrays,
                        )
                    )
                yield pa.record_batch(list(zip(*leaves)), schema=schema)

        return self.trees.drop("offered").mapInArrow(extract_leaves, _LEAF_SCHEMA)


def _summed_outputs(trees: DataFrame, preprocessor: Preprocessor) -> Column:
    """Evaluate the trees on each row's sparse features and sum the resulting leaf values."""
    table = (
        trees.select("tree_no", "left", "feature_no", "threshold", "value")
        .toArrow()
        .sort_by("tree_no")
    )
    tree_offsets = np.append(
        0, np.cumsum(pc.list_value_length(table["left"]).to_numpy())
    )
    nodes_bc = trees.sparkSession.sparkContext.broadcast(
        [pc.list_flatten(col).to_numpy() for col in table.columns[1:]]
    )
    feature_offsets = [block.start for _, block in preprocessor.blocks]

    @F.arrow_udf("double")
    def sum_leaf_values(feature_nos: pa.Array, feature_values: pa.Array) -> pa.Array:
        indices = feature_nos.flatten().fill_null(-1).to_numpy()
        values = feature_values.flatten().to_numpy()
        totals = np.zeros(len(feature_nos))
        for start, end in pairwise(tree_offsets):
            left, feature, threshold, value = (
                field[start:end] for field in nodes_bc.value
            )
            input_no = np.searchsorted(feature_offsets, feature, "right") - 1
            nodes = np.zeros(len(totals), np.int64)
            active = np.flatnonzero(left[nodes] > 0)
            while len(active):
                node = nodes[active]
                pos = active * len(feature_offsets) + input_no[node]
                nodes[active] = node = left[node] + (
                    (indices[pos] == feature[node]) & (values[pos] > threshold[node])
                )
                active = active[left[node] > 0]
            totals += value[nodes]
        return pa.array(totals)

    return sum_leaf_values("feature_nos", "feature_values")


def _iter_leaf_paths(
    tree: dict[str, Any], node: int, conditions: Conditions
) -> Iterator[tuple[int, Conditions]]:
    """Yield each leaf under `node` with the lower bound, upper bound and fraction of matching rows per path feature."""
    left, feature, threshold = (
        tree[field][node] for field in ("left", "feature_no", "threshold")
    )
    if not left:
        yield node, conditions
        return
    lower, upper, fraction = conditions.get(feature, (-math.inf, math.inf, 1.0))
    for child, bounds in enumerate(
        [(lower, min(upper, threshold)), (max(lower, threshold), upper)], left
    ):
        child_fraction = fraction * tree["n_rows"][child] / tree["n_rows"][node]
        yield from _iter_leaf_paths(
            tree, child, conditions | {feature: (*bounds, child_fraction)}
        )
