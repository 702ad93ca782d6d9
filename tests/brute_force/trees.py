"""Node-by-node validation of gradient-boosted trees against a dense design matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.brute_force.pricing import build_design_matrix


def assert_boosted_nodes(
    nodes: list, train: pd.DataFrame, test: pd.DataFrame, **setting: float
) -> np.ndarray:
    """Validate every value in a node table trained without row subsampling and return its predictions for `test`."""
    features = pd.concat(
        [build_design_matrix(train, train), build_design_matrix(train, test)],
        ignore_index=True,
    )
    labels = np.append(train["log_price"], test["log_price"])
    is_train = np.arange(len(features)) < len(train)
    predictions = np.full(len(features), train["log_price"].mean())
    unvisited = {(node.tree_no, node.node_no): node for node in nodes}
    seen_subsets = set()

    def visit(
        tree_no: int,
        node_no: int,
        row_mask: np.ndarray,
        residuals: np.ndarray,
        feature_subset: list[str],
    ) -> float:
        node = unvisited.pop((tree_no, node_no))
        node_residuals = residuals[row_mask & is_train]
        thresholded_sum = np.sign(node_residuals.sum()) * max(
            abs(node_residuals.sum()) - setting["l1"], 0
        )
        weight = len(node_residuals) + setting["l2"]
        assert node.n_rows == len(node_residuals) and (node.offered is None) == (
            node_no > 1
        )
        if node.feature is None:
            assert node.leaf_value == pytest.approx(
                setting["learning_rate"] * thresholded_sum / weight, rel=1e-9, abs=1e-11
            )
            assert node.threshold is node.gain is None and node_no < 2 ** (
                setting["max_depth"] + 1
            )
            predictions[row_mask] += node.leaf_value
        else:
            left_mask = features[node.feature].to_numpy() <= node.threshold
            children = enumerate(
                (row_mask & left_mask, row_mask & ~left_mask), 2 * node_no
            )
            gain = (
                sum(
                    visit(tree_no, *child, residuals, feature_subset)
                    for child in children
                )
                - thresholded_sum**2 / weight
            )
            assert 0 < node.gain == pytest.approx(gain, rel=1e-8, abs=1e-10)
            assert node.feature in feature_subset and node.leaf_value is None
        return thresholded_sum**2 / weight

    for tree_no in range(setting["n_trees"]):
        feature_subset = unvisited[tree_no, 1].offered
        assert feature_subset == sorted(set(feature_subset) & set(features))
        assert len(feature_subset) == int(features.shape[1] * setting["feature_share"])
        seen_subsets.add(tuple(feature_subset))
        visit(
            tree_no,
            1,
            np.ones(len(features), bool),
            labels - predictions,
            feature_subset,
        )
    assert not unvisited and len(seen_subsets) == setting["n_trees"] < len(nodes)
    return predictions[~is_train]
