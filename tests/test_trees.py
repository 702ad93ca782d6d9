"""Tests for histogram-based tree ensembles: node contents and reproducibility across plans and partitionings."""

import math
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacholab import cli
from tacholab.functions import histograms, saplings
from tacholab.functions.histograms import Bins, SparseHistograms, find_best_splits
from tacholab.functions.saplings import RowBlock, TreeBuilder, TreeSettings
from tacholab.operators.pricing import binning, growing, trees
from tacholab.operators.pricing.binning import BinnedRows
from tacholab.operators.pricing.model import PREDICTION, PriceModel, tree_settings
from tacholab.operators.pricing.preprocessing import TrainingStatistics
from tacholab.operators.pricing.split import Split
from tacholab.operators.pricing.trees import TreeRegressor
from tacholab.queries import pricing
from tacholab.queries.listings import build_features
from tacholab.runtime.scratch import materialize
from tacholab.sources.outputs import get_latest_finished_run
from tacholab.sources.tables import table_path
from tests.brute_force.pricing import build_design_matrix
from tests.brute_force.trees import assert_boosted_nodes

SETTINGS = {
    "random_forest": {
        "n_trees": 5,
        "max_depth": 5,
        "min_leaf": 3,
        "min_split": 9,
        "split_features": "sqrt",
    },
    "boosted_trees": {
        "n_trees": 4,
        "max_depth": 3,
        "row_share": 0.7,
        "feature_share": 0.6,
        "l1": 0.5,
        "l2": 2.0,
    },
}
# A numeric column with four values, and a categorical column with three one-hot features plus a bin for unseen values.
SMALL_BINS = Bins(
    column=np.array([0, 1, 1, 1, 1, 2, 2, 2, 2]),
    feature=np.array([-1, 0, 0, 0, 0, 1, 2, 3, -1]),
    threshold=np.array([math.nan, -math.inf, 0.5, 1.5, 2.5, 0.5, 0.5, 0.5, 0.5]),
    last=np.array([0, 4, 4, 4, 4, 5, 6, 7, 8]),
)


@pytest.fixture(scope="module")
def split(spark, sample_dir):
    return Split.of(build_features(spark, sample_dir), n_folds=2)


@pytest.fixture(scope="module")
def binned(split):
    """Return binned rows for the full training set and for the two-fold split, each in six partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binning, "_MIN_ROWS_PER_TASK", 150)
        return [
            BinnedRows.of(split.train, TrainingStatistics.of(split.train, n_folds))
            for n_folds in (None, 2)
        ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 900]), *[st.integers(0, 3)] * 2, st.integers(-9, 9)
        ),
        min_size=1,
    ),
    st.integers(1, 3),
    st.sampled_from([0.0, 2.5]),
    st.sampled_from([0.0, 3.0]),
)
@settings(deadline=None)
def test_selected_split_maximizes_gain(rows, min_leaf, l1, l2):
    nodes, numeric_values, categories, residuals = np.array(rows).T
    keys = nodes * 9 + np.array([0 * nodes, 1 + numeric_values, 5 + categories])
    histogram = SparseHistograms.summed(
        keys.ravel(), np.ones(keys.size, int), np.tile(residuals, 3)
    )
    splits = find_best_splits(histogram, SMALL_BINS, min_leaf, l1, l2)
    features = np.array(
        [numeric_values, *(categories == category for category in range(3))]
    )

    def compute_score(mask):
        return max(abs(residuals[mask].sum()) - l1, 0) ** 2 / (mask.sum() + l2)

    def compute_gain(node_mask, split_bin):
        goes_right = (
            features[SMALL_BINS.feature[split_bin]] > SMALL_BINS.threshold[split_bin]
        )
        sides = (node_mask & goes_right, node_mask & ~goes_right)
        return (
            sum(map(compute_score, sides)) - compute_score(node_mask)
            if min(map(sum, sides)) >= min_leaf
            else 0
        )

    assert splits.node.tolist() == sorted(set(nodes))
    for node, split_bin, actual_gain in zip(splits.node, splits.bin, splits.gain):
        best_gain = max(
            compute_gain(nodes == node, candidate_bin) for candidate_bin in range(1, 8)
        )
        assert (actual_gain, compute_gain(nodes == node, split_bin)) == pytest.approx(
            (best_gain, best_gain), abs=1e-9
        )


def test_rows_and_features_are_sampled_at_configured_rates():
    draws = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    bins = Bins(np.arange(17), np.arange(-1, 16), np.zeros(17), np.arange(17))
    block = RowBlock(
        np.arange(17)[:, None].repeat(len(draws), axis=1),
        draws,
        *np.zeros((2, len(draws))),
    )
    boosted = TreeBuilder(
        TreeSettings(True, 1, 3, 42, row_share=0.6, feature_share=0.7), 0, bins, 1.0
    )
    histogram = boosted.histogram(boosted.sample(block))
    assert len(histogram.keys) == 1 + 11 and histogram.weights[0] == pytest.approx(
        30_000, rel=0.02
    )

    forest = TreeBuilder(
        TreeSettings(False, 1, 9, 42, split_features="sqrt"), 0, bins, 1.0
    )
    sample, forest.node_no = forest.sample(block), np.arange(256, 512)
    assert (len(sample.weights), sample.weights.sum()) == pytest.approx(
        (50_000 * (1 - 1 / math.e), 50_000), rel=0.02
    )
    histogram = forest.histogram(
        sample._replace(nodes=np.arange(len(sample.nodes)) % 256)
    )
    assert (
        set(np.bincount(histogram.keys // 17)) == {1 + 4}
        and np.bincount(histogram.keys % 17).min() > 40
    )


@pytest.mark.parametrize("family", SETTINGS)
def test_all_execution_plans_produce_identical_trees(binned, monkeypatch, family):
    train, folds = binned
    config = tree_settings(family, SETTINGS[family], 42)
    expected = (
        growing.grow_trees(train, config, side_by_side=True).sort("tree_no").collect()
    )
    expected_errors = growing.held_out_errors(folds, config)

    monkeypatch.setattr(growing, "_LEVELS_PER_CHECKPOINT", 6)
    monkeypatch.setattr(growing, "_NODES_PER_WAVE", 4000)
    monkeypatch.setattr(growing, "DEFAULT_SIDE_BY_SIDE_ROWS", 10)
    for fold, errors in growing.held_out_errors(folds, config).items():
        np.testing.assert_allclose(errors, expected_errors[fold], rtol=1e-13)
    tiny_limits = {
        "_COLLECTED_CELLS": 0,
        "_MERGE_WIDTH": 3,
        "_CELLS_PER_SHARD": 2000,
        "_CELLS_PER_FLUSH": 300,
    }
    for name, value in tiny_limits.items():
        monkeypatch.setattr(growing, name, value)
    assert repr(
        growing.grow_trees(train, config, side_by_side=True).sort("tree_no").collect()
    ) == repr(expected)


def test_deep_levels_shuffle_trees_in_batches_and_clean_up_shuffle_files(
    spark, binned, monkeypatch
):
    local_dirs = [
        Path(jdir.getPath())
        for jdir in spark._jsc.env().blockManager().diskBlockManager().localDirs()
    ]
    config = tree_settings("random_forest", {"n_trees": 3, "max_depth": 2}, 42)
    expected = growing.grow_trees(binned[0], config).sort("tree_no").collect()
    leaked_files = []
    original_find_splits = growing._splits_of_large_level

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def find_splits_spy(*args):
        existing_files = list_shuffle_files()
        splits = original_find_splits(*args)
        deadline = time.monotonic() + 5
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.05)
        leaked_files.append(list_shuffle_files() - existing_files)
        return splits

    monkeypatch.setattr(growing, "_splits_of_large_level", find_splits_spy)
    monkeypatch.setattr(growing, "_COLLECTED_CELLS", 0)
    monkeypatch.setattr(growing, "_SHUFFLED_CELLS_PER_TASK", 1)
    assert repr(
        growing.grow_trees(binned[0], config).sort("tree_no").collect()
    ) == repr(expected)
    assert leaked_files == [set()] * 6


@pytest.mark.parametrize(
    "params", [{"max_depth": 7}, SETTINGS["boosted_trees"]], ids=["deep", "sampled"]
)
def test_narrow_bin_dtype_and_small_tree_fast_paths_do_not_change_nodes(
    binned, monkeypatch, params
):
    train = binned[0]
    config = tree_settings("boosted_trees", params, 42)
    block = growing._concat_blocks(
        block
        for _, _, block in binning.read_blocks(train.blocks.toArrow().to_batches())
    )

    def fit_trees(rows):
        builders = (
            TreeBuilder(config, tree_no, train.bins[0], train.labels[0].unit)
            for tree_no in range(4)
        )
        return [
            tree.described() | {"outputs": tree.outputs(rows)}
            for tree in growing._grow_in_task(builders, rows)
        ]

    assert block.bins.itemsize == 2
    fast_path_trees = fit_trees(block)
    monkeypatch.setattr(saplings, "_FEW_NODES", 0)
    monkeypatch.setattr(histograms, "_DENSE_RATIO", 0)
    np.testing.assert_equal(
        fast_path_trees, fit_trees(block._replace(bins=block.bins.astype(np.int32)))
    )


def test_per_row_traversal_is_used_only_below_top_of_deep_tree(binned, monkeypatch):
    train = binned[0]
    config = tree_settings(
        "random_forest", {"max_depth": 12, "split_features": "all"}, 42
    )
    block = growing._concat_blocks(
        block
        for _, _, block in binning.read_blocks(train.blocks.toArrow().to_batches())
    )
    (tree,) = growing._grow_in_task(
        [TreeBuilder(config, 0, train.bins[0], train.labels[0].unit)], block
    )
    start_nodes = []
    original_follow_paths = tree._follow_paths

    def find_leaf(row, node=0):
        while tree.left[node]:
            split_bin = tree.split_bin[node]
            node = tree.left[node] + (
                split_bin
                <= row[tree.bins.column[split_bin]]
                <= tree.bins.last[split_bin]
            )
        return node

    monkeypatch.setattr(
        tree,
        "_follow_paths",
        lambda *args: start_nodes.extend(args[-1]) or original_follow_paths(*args),
    )
    np.testing.assert_equal(
        tree.outputs(block),
        tree.described()["value"][[find_leaf(row) for row in block.bins.T]],
    )
    assert min(filter(None, tree.left[start_nodes])) == saplings._FEW_NODES


@pytest.mark.parametrize("split_features", ["all", "log2"])
def test_deep_trees_finish_with_one_shuffle_of_bounded_subtrees(
    binned, monkeypatch, split_features
):
    params = {
        "n_trees": 2,
        "max_depth": 20,
        "min_leaf": 2,
        "split_features": split_features,
    }
    config = tree_settings("random_forest", params, 42)
    expected = (
        growing.grow_trees(binned[0], config, side_by_side=True)
        .sort("tree_no")
        .collect()
    )
    subtree_weights = []
    original_add_branches = growing._add_branches

    def add_branches_spy(blocks, job):
        subtree_weights.extend(tree.open_weights for tree in job[0, 0])
        original_add_branches(blocks, job)

    monkeypatch.setattr(growing, "_add_branches", add_branches_spy)
    monkeypatch.setattr(growing, "_ROWS_PER_BRANCH", 250)
    assert repr(
        growing.grow_trees(binned[0], config).sort("tree_no").collect()
    ) == repr(expected)
    assert len(subtree_weights) == 2 and all(
        weights.max() <= 250 < weights.sum() for weights in subtree_weights
    )


def test_block_files_are_divided_evenly_between_folds(binned):
    folds = binned[1]
    files = folds.blocks.selectExpr("fit_no", "input_file_name()").distinct()
    assert dict(files.groupBy("fit_no").count().collect()) == {0: 3, 1: 3}
    blocks = binning.read_blocks(folds.blocks.toArrow().to_batches())
    assert sum(len(block.draws) for _, _, block in blocks) == 2 * folds.n_rows


@pytest.mark.parametrize(("highest", "n_bytes"), [(955, 4), (956, 8)])
def test_bins_serialize_to_one_byte_when_column_range_fits(highest, n_bytes):
    block = RowBlock(
        np.array([[0, 0], [700, highest]], np.uint16),
        np.arange(2, dtype=np.uint64),
        *np.eye(2),
    )
    batch = binning.serialize_block(3, True, block)
    assert len(batch["bins"][0].as_py()) == n_bytes
    np.testing.assert_equal(list(binning.read_blocks([batch])), [(3, True, block)])


def test_large_blocks_are_sent_one_per_arrow_batch(spark, monkeypatch):
    row_ids = np.arange(50_000)
    bins = np.array([0 * row_ids, 1 + row_ids % 4, 5 + row_ids % 3], np.uint8)
    block = binning.serialize_block(
        0,
        False,
        RowBlock(bins, row_ids.astype(np.uint64), row_ids % 4 - 1.5, 0.0 * row_ids),
    )
    blocks = materialize(
        spark.createDataFrame(pa.Table.from_batches([block] * 4)).coalesce(1),
        "blocks",
        wide=True,
    )
    rows = BinnedRows(
        blocks,
        [],
        {0: SMALL_BINS},
        {0: binning.LabelStats(200_000, 1.5, 0, 3)},
        200_000,
    )
    original_read_blocks = binning.read_blocks

    def checked_read_blocks(batches):
        for batch in batches:
            if len(batch) > 1:
                raise MemoryError(f"A batch of {len(batch)} blocks")
            yield from original_read_blocks([batch])

    monkeypatch.setattr(growing, "read_blocks", checked_read_blocks)
    assert growing.grow_trees(rows, TreeSettings(True, 1, 1, 42)).first().n_rows == [
        200_000,
        100_000,
        100_000,
    ]


def test_forest_respects_size_limits_and_multi_pass_predictions_match(
    split, binned, monkeypatch
):
    config = tree_settings("random_forest", SETTINGS["random_forest"], 42)
    preprocessor = binned[0].preprocessors[0]
    forest = TreeRegressor.fit(
        binned[0], replace(config, max_depth=12), side_by_side=True
    )
    nodes = forest.nodes(preprocessor).toPandas()
    assert (nodes["n_rows"].min(), nodes.dropna(subset="gain")["n_rows"].min()) == (
        3,
        9,
    )
    assert (
        int(nodes["node_no"].max()).bit_length() == 1 + 12
        and nodes["offered"].isna().all()
    )

    single_pass = (
        forest.predict(split.test, preprocessor, PREDICTION)
        .sort("listing_id")
        .toPandas()
    )
    monkeypatch.setattr(trees, "_NODES_PER_PASS", forest.n_nodes // 2)
    multi_pass = (
        forest.predict(split.test, preprocessor, PREDICTION)
        .sort("listing_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        multi_pass[PREDICTION], single_pass[PREDICTION], rtol=1e-14
    )


def test_penalized_tree_nodes_match_brute_force_reference(
    spark, sample_dir, split, monkeypatch
):
    monkeypatch.setitem(pricing.PENALIZED_TREES, "n_trees", 5)
    nodes = pricing.penalized_tree_nodes(spark, sample_dir).collect()
    assert_boosted_nodes(
        nodes, split.train.toPandas(), split.test.toPandas(), **pricing.PENALIZED_TREES
    )


def test_saved_model_predictions_match_its_nodes_on_edge_case_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    options = "--n-trees 3 --max-depth 3 --learning-rate 0.5 --feature-share 0.8 --l1 0.2 --l2 3 --seed 5"
    cli.main(
        [
            "train-boosted",
            "--data",
            table_path(odd_dir, "listings"),
            "--output",
            str(tmp_path),
            *options.split(),
        ]
    )
    model = PriceModel.load(spark, str(tmp_path))
    split = Split.of(build_features(spark, odd_dir), seed=5)
    nodes = get_latest_finished_run(spark, str(tmp_path)).read_table("nodes").collect()
    predictions = model.predict(split.test).toPandas()
    expected = assert_boosted_nodes(
        nodes, split.train.toPandas(), predictions, **model.params
    )
    np.testing.assert_allclose(predictions[PREDICTION], expected, rtol=1e-12)
    assert (
        len(build_design_matrix(split.train.toPandas(), predictions).columns)
        == model.preprocessor.n_features
    )


@pytest.mark.parametrize(
    "change", [{"n_trees": 0}, {"max_depth": 31}, {"row_share": 0}, {"l1": -1}], ids=str
)
def test_invalid_setting_is_named_in_error_message(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        tree_settings("boosted_trees", change, 42)
