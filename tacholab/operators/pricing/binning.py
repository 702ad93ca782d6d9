"""Bin training rows for tree models: encode each input as a small bin index, pack rows into blocks and materialize them.

A categorical input uses a single index regardless of its cardinality, so neither table size nor scan time depends on
the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tacholab.functions.histograms import Bins
from tacholab.functions.numeric import integer_divide
from tacholab.functions.saplings import RowBlock
from tacholab.operators import ordered
from tacholab.operators.distribution import Distribution
from tacholab.operators.listings.columns import ID, LOG_PRICE
from tacholab.operators.pricing.preprocessing import (
    MISSING,
    UNSEEN,
    Preprocessor,
    TrainingStatistics,
    encode_without_imputation,
)
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import materialize

BLOCK_SCHEMA = (
    "fit_no bigint, held boolean, bin_type string, lowest_bins binary, "
    "bins binary, draws binary, targets binary, outputs binary"
)
# Blocks are read once per tree level. They compress poorly, and decompression would cost more than building histograms.
BLOCK_OPTIONS = {"compression": "none"}
MAX_BINS = 64

_MIN_ROWS_PER_TASK = 5000
# Batches are coalesced until a block has at least this many rows, to amortize the overhead of each array operation.
_ROWS_PER_BLOCK = 25_000
# No split threshold is placed between values that differ by less than this many standard deviations.
_MIN_GAP = 1e-9
# Residual sums stay below this power of two, which leaves headroom for resampled rows in a 64-bit integer.
_SUM_BITS = 58


class LabelStats(NamedTuple):
    """Summary statistics of the training labels for one fit."""

    n: int
    mean: float
    low: float
    high: float

    @property
    def unit(self) -> float:
        """The smallest fixed-point step at which all residuals can be summed without overflow."""
        return 2.0 ** (
            math.ceil(math.log2(self.n * max(self.high - self.low, 1.0))) - _SUM_BITS
        )


@dataclass(frozen=True)
class BinnedRows:
    """Materialized `blocks` for a single fit, or for each cross-validation fit with both training and validation rows.

    Fit k learns its bins and preprocessing from every fold except k, whose blocks are flagged as `held` (held out).
    """

    blocks: DataFrame
    preprocessors: Sequence[Preprocessor]
    bins: dict[int, Bins]
    labels: dict[int, LabelStats]
    n_rows: int

    @classmethod
    def of(
        cls,
        train: DataFrame,
        statistics: TrainingStatistics,
        preprocessors: Sequence[Preprocessor] | None = None,
    ) -> BinnedRows:
        spark = train.sparkSession
        fold = (F.col("fold") if statistics.n_fits > 1 else F.lit(-1)).alias("fold")
        # Sum as decimal rather than double so the result does not depend on row order.
        label_sum = F.sum(F.col(LOG_PRICE).cast("decimal(28, 18)"))
        label = F.col(LOG_PRICE)
        fold_stats_df = train.groupBy(fold).agg(
            F.count("*").alias("n"), label_sum, F.min(label), F.max(label)
        )
        get_preprocessors = (
            (lambda: preprocessors) if preprocessors else statistics.preprocessors
        )
        preprocessors, ranges, folds = run_concurrently(
            spark,
            [
                get_preprocessors,
                lambda: _ranges(statistics.numbers),
                fold_stats_df.collect,
            ],
        )
        n_rows = sum(row.n for row in folds)
        label_stats = {
            fit_no: _merge_label_stats(train_folds)
            for fit_no in (
                [row.fold for row in folds] if statistics.n_fits > 1 else [0]
            )
            if (train_folds := [row for row in folds if row.fold != fit_no])
            and preprocessors[fit_no].inputs
        }
        bins = {
            fit_no: _build_bins(
                preprocessors[fit_no], ranges[ranges["fit_no"] == fit_no]
            )
            for fit_no in label_stats
        }

        rows = encode_without_imputation(
            train, preprocessors, fold, F.xxhash64(ID).alias("draw"), LOG_PRICE
        )
        cores = spark.sparkContext.defaultParallelism
        n_partitions = (
            min(n_rows // _MIN_ROWS_PER_TASK + 1, cores)
            if n_rows < cores * ordered.rows_per_task(rows)
            else None
        )
        blocks = _pack_blocks(
            rows.repartition(n_partitions, "draw") if n_partitions else rows,
            preprocessors,
            bins,
            label_stats,
        )
        if len(bins) > 1:
            blocks = _repartition_by_fit(
                blocks, n_partitions or rows.rdd.getNumPartitions(), statistics.n_fits
            )
        blocks = materialize(blocks, "binned-rows", wide=True, options=BLOCK_OPTIONS)
        return cls(blocks, preprocessors, bins, label_stats, n_rows)


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, RowBlock]]:
    """Deserialize Arrow batches into (fit number, held-out flag, block) tuples."""
    for batch in batches:
        for row in (
            dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)
        ):
            min_bins, offsets, draws, *float_buffers = (
                row[name].as_buffer() for name in ("lowest_bins", *RowBlock._fields)
            )
            min_bins = np.frombuffer(min_bins, row["bin_type"].as_py())
            draws = np.frombuffer(draws, np.uint64)
            offsets = np.frombuffer(
                offsets, f"u{len(offsets) // (len(min_bins) * len(draws))}"
            ).reshape(len(min_bins), -1)
            block = RowBlock(
                min_bins[:, None] + offsets, draws, *map(np.frombuffer, float_buffers)
            )
            yield row["fit_no"].as_py(), row["held"].as_py(), block


def serialize_block(
    fit_no: int, held: bool, block: RowBlock, **extra_columns: object
) -> pa.RecordBatch:
    """Serialize a block for `read_blocks`, plus any `extra_columns`. Bins are stored as offsets from their column minimum."""
    min_bins = block.bins.min(axis=1)
    offsets = block.bins - min_bins[:, None]
    arrays = {"lowest_bins": min_bins} | block._replace(
        bins=offsets.astype(np.min_scalar_type(offsets.max()))
    )._asdict()
    metadata = {"fit_no": fit_no, "held": held, "bin_type": block.bins.dtype.str}
    return pa.RecordBatch.from_pylist(
        [
            metadata
            | {name: field.tobytes() for name, field in arrays.items()}
            | extra_columns
        ]
    )


def _repartition_by_fit(blocks: DataFrame, n_partitions: int, n_fits: int) -> DataFrame:
    """Colocate each fit's blocks in a contiguous range of partitions, since every task emits its own copy of a histogram."""
    partition_id = integer_divide(
        F.col("fit_no") * n_partitions + F.spark_partition_id(), n_fits
    ).cast("int")
    return (
        blocks.withColumn("part", partition_id)
        .repartitionById(n_partitions, "part")
        .drop("part")
    )


def _merge_label_stats(folds: Sequence[Row]) -> LabelStats:
    _, counts, totals, minimums, maximums = zip(*folds)
    return LabelStats(
        sum(counts), float(sum(totals) / sum(counts)), min(minimums), max(maximums)
    )


def _ranges(distribution: Distribution) -> pd.DataFrame:
    """Return the `low` and `high` value per fit, input and bin.

    Bins are equal-frequency, except that inputs with at most `MAX_BINS` distinct values get one bin per value.
    """
    weight = F.col("weight")
    ranked_df = distribution.groups.look(
        distribution.frequencies,
        value_no=ordered.row_index(),
        n_values=ordered.group_aggregate(F.sum, F.lit(1)),
        n_before=ordered.prefix_sum(weight),
        n_rows=ordered.group_aggregate(F.sum, weight),
    )
    quantile_bin = integer_divide(F.col("n_before") * MAX_BINS, F.col("n_rows"))
    bin_no = (
        F.when(F.col("n_values") <= MAX_BINS, F.col("value_no"))
        .otherwise(quantile_bin)
        .alias("bin_no")
    )
    bounds = (F.min("value").alias("low"), F.max("value").alias("high"))
    return (
        ranked_df.groupBy("fit_no", "input_name", bin_no)
        .agg(*bounds)
        .toArrow()
        .sort_by("low")
        .to_pandas()
    )


def _build_bins(preprocessor: Preprocessor, ranges: pd.DataFrame) -> Bins:
    bin_specs = [([0], [-1], [math.nan], [0])]
    first_bin = 1
    for column, (fitted_input, feature_indices) in enumerate(preprocessor.blocks, 1):
        if fitted_input.kind == "cat":
            # The last bin holds categories unseen in training and maps to no feature.
            n_bins = len(feature_indices) + 1
            bin_specs.append(
                (
                    [column] * n_bins,
                    [*feature_indices, -1],
                    [0.5] * n_bins,
                    range(first_bin, first_bin + n_bins),
                )
            )
        else:
            input_ranges = ranges[ranges["input_name"] == fitted_input.name]
            lower = input_ranges["high"].to_numpy()[:-1]
            upper = input_ranges["low"].to_numpy()[1:]
            # The imputed median may fall exactly on the midpoint between two values.
            upper = np.where(
                (lower < fitted_input.fill) & (fitted_input.fill < upper),
                fitted_input.fill,
                upper,
            )
            thresholds = fitted_input.scaled(
                (lower / 2 + upper / 2)[upper - lower > _MIN_GAP * fitted_input.spread]
            )
            n_bins = len(thresholds) + 1
            bin_specs.append(
                (
                    [column] * n_bins,
                    [feature_indices.start] * n_bins,
                    [-math.inf, *thresholds],
                    [first_bin + n_bins - 1] * n_bins,
                )
            )
        first_bin += n_bins
    return Bins(*map(np.concatenate, zip(*bin_specs)))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks(
    rows: DataFrame,
    preprocessors: Sequence[Preprocessor],
    bins: dict[int, Bins],
    label_stats: dict[int, LabelStats],
) -> DataFrame:
    inputs = {fit_no: preprocessors[fit_no].inputs for fit_no in bins}

    def assign_bins(columns: dict[str, np.ndarray], fit_no: int) -> np.ndarray:
        bin_dtype = np.min_scalar_type(len(bins[fit_no].column))
        bin_indices = np.zeros(
            (len(inputs[fit_no]) + 1, len(columns["draw"])), bin_dtype
        )
        for column, fitted_input in enumerate(inputs[fit_no], 1):
            values, (first_bin, end_bin) = columns[fitted_input.name], np.searchsorted(
                bins[fit_no].column, [column, column + 1]
            )
            if fitted_input.kind == "cat":
                offsets = np.select(
                    [values == MISSING, values == UNSEEN],
                    [fitted_input.fill, fitted_input.n_features],
                    values,
                )
            else:
                scaled_values = fitted_input.scaled(
                    np.where(np.isfinite(values), values, fitted_input.fill)
                )
                offsets = np.searchsorted(
                    bins[fit_no].threshold[first_bin + 1 : end_bin], scaled_values
                )
            bin_indices[column] = first_bin + offsets
        return bin_indices

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            for fit_no in bins:
                targets, is_held_out = (
                    columns[LOG_PRICE] - label_stats[fit_no].mean,
                    columns["fold"] == fit_no,
                )
                full_block = RowBlock(
                    assign_bins(columns, fit_no),
                    columns["draw"],
                    targets,
                    np.zeros(len(targets)),
                )
                for held in np.unique(is_held_out).tolist():
                    yield serialize_block(
                        fit_no,
                        held,
                        RowBlock(
                            *(field[..., is_held_out == held] for field in full_block)
                        ),
                    )

    return rows.mapInArrow(pack_partition, BLOCK_SCHEMA)
