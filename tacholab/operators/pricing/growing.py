"""Train tree ensembles on Spark and compute their validation error after each tree.

Trees are grown level-wise. In one job, each task builds histograms for its blocks, Spark aggregates them and selects
each node's split, and only the splits are collected. A job covers the trees of all folds, and many trees of a forest.
Boosted trees are sequential, so a search batches its configurations instead, one per *lane*: the binned rows are
stored and read once, with one output per lane, and each job advances every lane. The search then needs about as many
passes over the data as its longest fit alone. Histograms at deep levels are larger than the rows, so each job limits
its tree count to bound the shuffle size, and releases the shuffle when it ends. Deep forest trees avoid these
histograms: once all open nodes are small, their rows are shuffled once and each group builds a complete subtree
(Panda et al., 2009).

A search trains tens of thousands of trees, and on small folds one job per level would be almost entirely overhead.
With `side_by_side`, each fit instead runs in its own task on a copy of its rows, up to a row count limit.
Both modes produce bit-identical trees.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.functions.histograms import SparseHistograms, Splits, find_best_splits
from tacholab.functions.numeric import integer_divide
from tacholab.functions.saplings import RowBlock, Subtree, TreeBuilder, TreeSettings
from tacholab.operators.pricing.binning import (
    BLOCK_OPTIONS,
    BLOCK_SCHEMA,
    BinnedRows,
    serialize_block,
    read_blocks,
)
from tacholab.operators.reshape import arrow_schema
from tacholab.runtime.scratch import (
    new_scratch_path,
    materialize,
    successive_states,
    write_and_read_back,
)
from tacholab.runtime.session import with_small_batches

TREE_SCHEMA = (
    "tree_no int, offered array<bigint>, node_no array<bigint>, left array<bigint>, feature_no array<bigint>, "
    "threshold array<double>, n_rows array<bigint>, gain array<double>, value array<double>"
)
TASK_LOCAL_ROWS_SETTING = "spark.tacholab.sideBySideRows"
DEFAULT_SIDE_BY_SIDE_ROWS = 100_000
# Maximum number of concurrent level-wise fits across all application threads.
MAX_CONCURRENT_FITS = 6
# Maximum number of boosting configurations that share a pass. Each adds eight bytes to a stored row.
MAX_LANES = 16

# Forest trees are trained in batches whose worst-case total node count fits this limit.
_NODES_PER_WAVE = 1_000_000
# Maximum total tree levels between checkpoints of the row outputs. Every job reapplies the trees added since the last.
_LEVELS_PER_CHECKPOINT = 48
# Approximate cells per histogram shard (split at node boundaries), and the number of shards one group merges.
_CELLS_PER_SHARD = 1 << 16
_MERGE_WIDTH = 64
_CELLS_PER_FLUSH = 1 << 21
# Approximate limit on the cells a job shuffles per task, unless a single tree exceeds it.
_SHUFFLED_CELLS_PER_TASK = 1 << 22
# Histograms are collected to the driver only if their worst-case total is at most this many cells (24 bytes each).
_COLLECTED_CELLS = 1 << 20
# Maximum rows in each node that a subtree starts from, so a shard has fewer than twice this many rows in total.
_ROWS_PER_BRANCH = 1 << 16
# Approximate cost of shuffling one row, in units of a level's worst-case histogram cells.
_CELLS_PER_ROW = 2
_TREE_KEY = ["lane", "fit_no", "tree_no"]
_SHARD_KEY = (*_TREE_KEY, "shard")
_HISTOGRAM_SHARD_SCHEMA = (
    "lane bigint, fit_no bigint, tree_no bigint, shard bigint, cells binary"
)
_ROW_SHARD_SCHEMA = (
    "lane bigint, fit_no bigint, tree_no bigint, shard bigint, records binary"
)
_SPLITS, _BRANCHES = (
    "lane bigint, fit_no bigint, tree_no bigint, shard bigint, "
    + ", ".join(
        f"{name} array<{'double' if name == 'gain' else 'bigint'}>"
        for name in kind._fields
    )
    for kind in (Splits, Subtree)
)

# Ensembles are keyed by (lane, fit_no), and trees by (lane, fit_no, tree_no).
Trees = dict[tuple[int, int], list[TreeBuilder]]
Rules = dict[tuple[int, int], tuple]
TreeSplits = dict[tuple[int, int, int], Splits]
ErrorCurves = dict[int, np.ndarray]

_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


def grow_trees(
    rows: BinnedRows, settings: TreeSettings, side_by_side: bool = False
) -> DataFrame:
    """Train and materialize the ensemble for a single fit, with one `TREE_SCHEMA` row per tree."""
    spark = rows.blocks.sparkSession
    schema = arrow_schema(TREE_SCHEMA)
    if not (side_by_side and _fits_in_a_task(rows)):
        path = new_scratch_path(spark, "trees")
        with _fit_semaphore:
            for batch_no, trees in enumerate(_grow_levelwise(rows, [settings])):
                batch_df = spark.createDataFrame(
                    pa.Table.from_pylist(
                        [tree.described() for tree in trees[0, 0]], schema
                    )
                )
                write_and_read_back(
                    batch_df.coalesce(1), f"{path}/{batch_no}", wide=True
                )
        return (
            spark.read.schema(TREE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    n_batches = math.ceil(settings.n_trees / _tree_batch_size(rows, settings))
    n_tasks = (
        1
        if settings.boosted
        else min(
            max(n_batches, spark.sparkContext.defaultParallelism), settings.n_trees
        )
    )
    bins, unit = rows.bins[0], rows.labels[0].unit

    def train_trees(group: pa.Table) -> pa.Table:
        block = _concat_blocks(block for _, _, block in read_blocks(group.to_batches()))
        tree_numbers = range(group["task"][0].as_py(), settings.n_trees, n_tasks)
        trees = _grow_in_task(
            (TreeBuilder(settings, tree_no, bins, unit) for tree_no in tree_numbers),
            block,
        )
        return pa.Table.from_pylist([tree.described() for tree in trees], schema)

    replicated_df = rows.blocks.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    trees = (
        replicated_df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(train_trees, TREE_SCHEMA)
    )
    return materialize(trees, "trees", wide=True)


def held_out_errors(
    rows: BinnedRows, settings: TreeSettings, side_by_side: bool = True
) -> ErrorCurves:
    """Return the held-out RMSE after each tree, for each cross-validation fit."""
    if not rows.labels:
        return {}
    if side_by_side and _fits_in_a_task(rows):
        return _rmse_curves(rows, _compute_errors_in_tasks(rows, settings))
    curves = {}
    _compute_errors_levelwise(
        rows, [settings], lambda _, lane_curves: curves.update(lane_curves)
    )
    return curves


def uses_levelwise_growth(rows: BinnedRows) -> bool:
    """Return whether a search on these rows requires one pass over the data per tree level."""
    return bool(rows.labels) and not _fits_in_a_task(rows)


def score_in_shared_passes(
    rows: BinnedRows,
    settings: Sequence[TreeSettings],
    on_complete: Callable[[int, ErrorCurves], None],
) -> None:
    """Train boosted `settings` in shared passes, calling `on_complete(index, error_curves)` as each finishes."""
    longest_first = sorted(
        range(len(settings)),
        key=lambda index: -len(_tree_batches(rows, settings[index])),
    )
    for start in range(0, len(settings), MAX_LANES):
        indices = longest_first[start : start + MAX_LANES]
        _compute_errors_levelwise(
            rows,
            [settings[index] for index in indices],
            lambda lane, curves: on_complete(indices[lane], curves),
        )


def _rmse_curves(rows: BinnedRows, squares: dict[int, np.ndarray]) -> ErrorCurves:
    return {
        fit_no: np.sqrt(squares[fit_no] / (rows.n_rows - labels.n))
        for fit_no, labels in rows.labels.items()
    }


def _fits_in_a_task(rows: BinnedRows) -> bool:
    limit = rows.blocks.sparkSession.conf.get(
        TASK_LOCAL_ROWS_SETTING, str(DEFAULT_SIDE_BY_SIDE_ROWS)
    )
    return rows.n_rows <= int(limit)


def _tree_batch_size(rows: BinnedRows, settings: TreeSettings) -> int:
    max_nodes = 2 * min(2**settings.max_depth, rows.n_rows // settings.min_leaf + 1)
    return max(
        _NODES_PER_WAVE
        // sum(max_nodes + len(bins.column) for bins in rows.bins.values()),
        1,
    )


def _tree_batches(rows: BinnedRows, settings: TreeSettings) -> list[range]:
    """Return the tree numbers in each batch. Boosted batches have about the same total levels at any depth."""
    batch_size = (
        max(_LEVELS_PER_CHECKPOINT // settings.max_depth, 1)
        if settings.boosted
        else _tree_batch_size(rows, settings)
    )
    return [
        range(start, min(start + batch_size, settings.n_trees))
        for start in range(0, settings.n_trees, batch_size)
    ]


def _grow_levelwise(
    rows: BinnedRows, lane_settings: Sequence[TreeSettings]
) -> Iterator[Trees]:
    """Yield every ensemble's completed trees in batches. Lanes must be sorted by descending batch count."""
    blocks = with_small_batches(rows.blocks.where(~F.col("held")))
    n_tasks = blocks.rdd.getNumPartitions()
    batches = list(
        zip_longest(*(_tree_batches(rows, settings) for settings in lane_settings))
    )
    with successive_states(blocks.sparkSession, BLOCK_OPTIONS) as checkpoint:
        for n_done, batch in enumerate(batches, 1):
            trees = {
                (lane, fit_no): [
                    TreeBuilder(
                        lane_settings[lane], tree_no, bins, rows.labels[fit_no].unit
                    )
                    for tree_no in tree_numbers
                ]
                for lane, tree_numbers in enumerate(filter(None, batch))
                for fit_no, bins in rows.bins.items()
            }
            while any(
                tree.is_open.any() for builders in trees.values() for tree in builders
            ):
                _add_levels(blocks, n_tasks, trees)
            yield trees
            if lane_settings[0].boosted and n_done < len(batches):
                blocks = checkpoint(_with_outputs(blocks, trees))


def _add_levels(blocks: DataFrame, n_tasks: int, trees: Trees) -> None:
    """Add a level or full subtrees to each open forest tree, and a level to each boosted ensemble's first open tree."""
    tasks_per_fit = math.ceil(n_tasks / len({fit_no for _, fit_no in trees}))
    local_trees = {
        ensemble: [
            tree for tree in builders if _can_finish_locally(tree, tasks_per_fit)
        ]
        for ensemble, builders in trees.items()
    }
    for job in _split_into_jobs(
        local_trees, n_tasks, lambda tree: _CELLS_PER_ROW * tree.open_weights.sum()
    ):
        _add_branches(_filter_blocks_for_job(job, blocks), job)

    prior_trees, active_trees = {}, {}
    for ensemble, builders in trees.items():
        if unfinished := [tree for tree in builders if tree.is_open.any()]:
            is_boosted = builders[0].settings.boosted
            prior_trees[ensemble] = (
                builders[: builders.index(unfinished[0])] if is_boosted else []
            )
            active_trees[ensemble] = unfinished[:1] if is_boosted else unfinished
    rules = {ensemble: builders[0].split_rule for ensemble, builders in trees.items()}

    for job in _split_into_jobs(
        active_trees, n_tasks, lambda tree: tree.expected_cells(n_tasks)
    ):
        shards = _histogram_shards(
            _filter_blocks_for_job(job, blocks),
            {ensemble: prior_trees[ensemble] for ensemble in job},
            job,
        )
        max_cells = sum(
            tree.is_open.sum() * len(tree.bins.column)
            for builders in job.values()
            for tree in builders
        )
        fits_on_driver = n_tasks * max_cells <= _COLLECTED_CELLS
        best_splits = (
            _find_splits_on_driver(shards, rules)
            if fits_on_driver
            else _splits_of_large_level(shards, rules, n_tasks)
        )
        for ensemble, builders in job.items():
            for tree in builders:
                tree.add_level(best_splits.get((*ensemble, tree.tree_no)))


def _filter_blocks_for_job(job: Trees, blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("fit_no").isin(sorted({fit_no for _, fit_no in job})))


def _can_finish_locally(tree: TreeBuilder, n_tasks: int) -> bool:
    """Check that a forest tree's open nodes are small and their rows cheaper to shuffle than its remaining histograms."""
    n_levels = tree.settings.max_depth - tree.depth
    weights = tree.open_weights
    if (
        tree.settings.boosted
        or n_levels < 2
        or not 0 < weights.max(initial=0) <= _ROWS_PER_BRANCH
    ):
        return False
    # Doubling the node count fills as many cells as doubling the task count.
    return (
        sum(tree.expected_cells(n_tasks << level) for level in range(n_levels))
        > _CELLS_PER_ROW * weights.sum()
    )


def _add_branches(blocks: DataFrame, job: Trees) -> None:
    """Complete trees with a single shuffle of their rows, grouped into shards of adjacent open nodes."""
    trees = {
        (*ensemble, tree.tree_no): tree
        for ensemble, builders in job.items()
        for tree in builders
    }
    shard_schema = arrow_schema(_ROW_SHARD_SCHEMA)
    schema = arrow_schema(_BRANCHES)
    rows_per_subtree = _ROWS_PER_BRANCH

    def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_no, _, block in read_blocks(batches):
            for key, tree in (
                (key, tree) for key, tree in trees.items() if key[1] == fit_no
            ):
                sample, node_shards = (
                    tree.at_open_nodes(tree.sample(block)),
                    tree.open_weights.cumsum() // rows_per_subtree,
                )
                row_shards = node_shards.astype(
                    np.min_scalar_type(node_shards[-1])
                ).take(sample.nodes - tree.first_open)
                order = np.argsort(row_shards, kind="stable")
                shards, starts = np.unique(row_shards[order], return_index=True)
                parts = [
                    part.tobytes()
                    for part in np.split(tree.packed(sample).take(order), starts)[1:]
                ]
                yield pa.record_batch(
                    [*([value] * len(parts) for value in key), shards.tolist(), parts],
                    shard_schema,
                )

    def build_subtree(group: pa.Table) -> pa.Table:
        key = group.drop_columns("records").slice(0, 1).to_pylist()[0]
        tree = trees[tuple(key[name] for name in _TREE_KEY)]
        subtree = tree.branch(tree.unpacked(b"".join(group["records"].to_pylist())))
        return pa.Table.from_pylist([key | subtree._asdict()], schema)

    subtrees_df = (
        blocks.mapInArrow(shard_rows, _ROW_SHARD_SCHEMA)
        .groupBy(*_SHARD_KEY)
        .applyInArrow(build_subtree, _BRANCHES)
    )
    for key, subtree in _collect_by_tree(subtrees_df, Subtree).items():
        trees[key].graft(subtree)


def _split_into_jobs(
    active_trees: Trees, n_tasks: int, estimate_cells: Callable[[TreeBuilder], int]
) -> list[Trees]:
    """Split the trees into jobs that each stay within `_SHUFFLED_CELLS_PER_TASK`."""
    jobs, remaining_cells = [], -1
    for ensemble, builders in active_trees.items():
        for tree in builders:
            n_cells = estimate_cells(tree)
            if n_cells > remaining_cells:
                jobs.append({})
                remaining_cells = n_tasks * _SHUFFLED_CELLS_PER_TASK
            jobs[-1].setdefault(ensemble, []).append(tree)
            remaining_cells -= n_cells
    return jobs


def _find_splits_on_driver(shards: DataFrame, rules: Rules) -> TreeSplits:
    """Find the best splits by merging small histograms on the driver, which avoids a shuffle."""
    parts = defaultdict(list)
    for shard in shards.toArrow().to_pylist():
        parts[tuple(shard[name] for name in _TREE_KEY)].append(
            SparseHistograms.from_bytes(shard["cells"])
        )
    return {
        key: find_best_splits(SparseHistograms.merged(histograms), *rules[key[:2]])
        for key, histograms in parts.items()
    }


def _splits_of_large_level(shards: DataFrame, rules: Rules, n_tasks: int) -> TreeSplits:
    """Find the best splits on executors, merging in rounds so no group receives more than `_MERGE_WIDTH` shards."""
    schema = arrow_schema(_SPLITS)

    def sum_histograms(group: pa.Table) -> tuple[dict[str, int], SparseHistograms]:
        key = group.drop_columns("cells").slice(0, 1).to_pylist()[0]
        return key, SparseHistograms.merged(
            map(SparseHistograms.from_bytes, group["cells"].to_pylist())
        )

    def merge_shards(group: pa.Table) -> pa.Table:
        key, histograms = sum_histograms(group)
        return pa.Table.from_pylist([key | {"cells": histograms.to_bytes()}])

    def select_splits(group: pa.Table) -> pa.Table:
        key, histograms = sum_histograms(group)
        return pa.Table.from_pylist(
            [
                key
                | find_best_splits(
                    histograms, *rules[key["lane"], key["fit_no"]]
                )._asdict()
            ],
            schema,
        )

    shards = shards.withColumn("sender", F.spark_partition_id())
    while n_tasks > _MERGE_WIDTH:
        shards = shards.withColumn(
            "sender", integer_divide(F.col("sender"), _MERGE_WIDTH)
        )
        shards = shards.groupBy(*_SHARD_KEY, "sender").applyInArrow(
            merge_shards, f"{_HISTOGRAM_SHARD_SCHEMA}, sender bigint"
        )
        n_tasks = math.ceil(n_tasks / _MERGE_WIDTH)
    return _collect_by_tree(
        shards.groupBy(*_SHARD_KEY).applyInArrow(select_splits, _SPLITS), Splits
    )


def _collect_by_tree(
    shards: DataFrame, kind: type[Splits | Subtree]
) -> dict[tuple[int, int, int], Splits | Subtree]:
    """Collect the shards to the driver and concatenate each tree's nodes in shard order."""
    shards_pdf = shards.toArrow().sort_by("shard").to_pandas()
    fields = [shards_pdf[name].to_numpy() for name in kind._fields]
    by_tree = shards_pdf.groupby(_TREE_KEY)
    return {
        key: kind(*(np.concatenate(field[indices]) for field in fields))
        for key, indices in by_tree.indices.items()
    }


def _histogram_shards(
    blocks: DataFrame, prior_trees: Trees, active_trees: Trees
) -> DataFrame:
    """Build per-task histograms of the open nodes, after adding the outputs of `prior_trees` to each row."""

    def flush_shards(
        buffer: dict[tuple[tuple[int, int], TreeBuilder], list[SparseHistograms]],
    ) -> Iterator[pa.RecordBatch]:
        for (ensemble, tree), parts in buffer.items():
            histograms, n_bins = (
                SparseHistograms.merged(parts) if len(parts) > 1 else parts[0]
            ), len(tree.bins.column)
            shard_ids = histograms.keys // (n_bins * max(_CELLS_PER_SHARD // n_bins, 1))
            for start, end in pairwise(
                np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            ):
                row = (
                    *ensemble,
                    tree.tree_no,
                    shard_ids[start],
                    SparseHistograms(
                        *(field[start:end] for field in histograms)
                    ).to_bytes(),
                )
                yield pa.record_batch(
                    [[value] for value in row], [*_SHARD_KEY, "cells"]
                )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_cells = defaultdict(list), 0
        views = (
            view
            for fit_no, _, block in read_blocks(batches)
            for view in _iter_lane_blocks(fit_no, block, active_trees)
        )
        for ensemble, block in views:
            block = _add_tree_outputs(block, prior_trees[ensemble])
            for tree in active_trees[ensemble]:
                buffer[ensemble, tree].append(
                    tree.histogram(tree.at_open_nodes(tree.sample(block)))
                )
                n_cells += len(buffer[ensemble, tree][-1].keys)
                if n_cells > _CELLS_PER_FLUSH:
                    yield from flush_shards(buffer)
                    buffer, n_cells = defaultdict(list), 0
        yield from flush_shards(buffer)

    return blocks.mapInArrow(build_histograms, _HISTOGRAM_SHARD_SCHEMA)


def _iter_lane_blocks(
    fit_no: int, block: RowBlock, trees: Trees
) -> Iterator[tuple[tuple[int, int], RowBlock]]:
    """Yield a view of the block for each ensemble of its fit. All lanes initially share one row of outputs."""
    outputs = block.outputs.reshape(-1, len(block.draws))
    for lane in (lane for lane, ensemble_fit_no in trees if ensemble_fit_no == fit_no):
        yield (lane, fit_no), block._replace(
            outputs=outputs[lane if len(outputs) > 1 else 0]
        )


def _with_outputs(blocks: DataFrame, trees: Trees) -> DataFrame:
    """Apply `trees` to the blocks and add `squares`, the sum of squared errors after each tree, ordered by lane."""

    def update_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_no, is_held_out, block in read_blocks(batches):
            views, squared_errors = zip(
                *(
                    _apply_and_score_trees(view, trees[key])
                    for key, view in _iter_lane_blocks(fit_no, block, trees)
                )
            )
            block = block._replace(outputs=np.stack([view.outputs for view in views]))
            yield serialize_block(
                fit_no, is_held_out, block, squares=np.concatenate(squared_errors)
            )

    return blocks.mapInArrow(update_outputs, f"{BLOCK_SCHEMA}, squares array<double>")


def _add_tree_outputs(block: RowBlock, trees: Iterable[TreeBuilder]) -> RowBlock:
    return block._replace(
        outputs=sum((tree.outputs(block) for tree in trees), block.outputs)
    )


def _apply_and_score_trees(
    block: RowBlock, trees: Iterable[TreeBuilder]
) -> tuple[RowBlock, list[float]]:
    squared_errors = []
    for tree in trees:
        block = _add_tree_outputs(block, [tree])
        predictions = (
            block.outputs
            if tree.settings.boosted
            else block.outputs / (tree.tree_no + 1)
        )
        squared_errors.append(float(np.square(block.targets - predictions).sum()))
    return block, squared_errors


def _compute_errors_levelwise(
    rows: BinnedRows,
    lane_settings: Sequence[TreeSettings],
    on_complete: Callable[[int, ErrorCurves], None],
) -> None:
    held_out_df = rows.blocks.where("held")
    squared_errors = [
        {fit_no: np.zeros(settings.n_trees) for fit_no in rows.bins}
        for settings in lane_settings
    ]
    with _fit_semaphore, successive_states(
        held_out_df.sparkSession, BLOCK_OPTIONS
    ) as checkpoint:
        for trees in _grow_levelwise(rows, lane_settings):
            held_out_df = checkpoint(_with_outputs(held_out_df, trees))
            batch_keys = sorted(
                {
                    (lane, tree.tree_no)
                    for (lane, _), builders in trees.items()
                    for tree in builders
                }
            )
            errors_df = held_out_df.select(
                "fit_no", F.posexplode("squares").alias("place", "square")
            )
            for fit_no, index, total in (
                errors_df.groupBy("fit_no", "place").sum("square").collect()
            ):
                lane, tree_no = batch_keys[index]
                squared_errors[lane][fit_no][tree_no] = total
            for lane in (
                lane
                for lane, tree_no in batch_keys
                if tree_no == lane_settings[lane].n_trees - 1
            ):
                on_complete(lane, _rmse_curves(rows, squared_errors[lane]))


def _compute_errors_in_tasks(
    rows: BinnedRows, settings: TreeSettings
) -> dict[int, np.ndarray]:
    builder_args = {
        fit_no: (bins, rows.labels[fit_no].unit) for fit_no, bins in rows.bins.items()
    }

    def evaluate_fold(blocks: pa.Table) -> pa.Table:
        fit_no = blocks["fit_no"][0].as_py()
        blocks_by_split = defaultdict(list)
        for _, is_held_out, block in read_blocks(blocks.to_batches()):
            blocks_by_split[is_held_out].append(block)
        train = _concat_blocks(blocks_by_split[False])
        is_held_out = _concat_blocks(blocks_by_split[True])
        trees = _grow_in_task(
            (
                TreeBuilder(settings, tree_no, *builder_args[fit_no])
                for tree_no in range(settings.n_trees)
            ),
            train,
        )
        return pa.table(
            {
                "fit_no": [fit_no],
                "squares": [_apply_and_score_trees(is_held_out, trees)[1]],
            }
        )

    partitioned_df = rows.blocks.withColumn(
        "task", F.col("fit_no").cast("int")
    ).repartitionById(max(builder_args) + 1, "task")
    errors_df = partitioned_df.groupBy("task").applyInArrow(
        evaluate_fold, "fit_no bigint, squares array<double>"
    )
    return {
        fit_no: np.array(squared_errors)
        for fit_no, squared_errors in errors_df.collect()
    }


def _concat_blocks(blocks: Iterable[RowBlock]) -> RowBlock:
    """Concatenate blocks and sort the rows so that the result is independent of input order."""
    combined = RowBlock(*map(np.hstack, zip(*blocks)))
    order = np.argsort(combined.draws)
    return RowBlock(*(field.take(order, axis=-1) for field in combined))


def _grow_in_task(
    trees: Iterable[TreeBuilder], block: RowBlock
) -> Iterator[TreeBuilder]:
    for tree in trees:
        tree.finish(tree.sample(block))
        if tree.settings.boosted:
            block = _add_tree_outputs(block, [tree])
        yield tree
