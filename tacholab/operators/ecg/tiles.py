"""Split series of any length into overlapping tiles that tasks can process independently.

Each signal processing step depends on a bounded range of samples: a window has a fixed width, and the impulse response
of a stable IIR filter decays to rounding error within a time determined by its poles. A tile contains its output range
(the *core*) plus that much overlap on each side. Results on the core therefore match those for the full series, while
task size depends only on the sampling rate and configuration. With the default settings, a core is about six minutes
long, and a shorter series is a single tile with no overlap.

If a filter's impulse response is too long to cover with overlap, its state is propagated between tiles instead.

Tiles are sent to Python as sorted strips (fixed-size sample chunks) and reassembled one at a time. Spark sizes batches
by row count, so small, fixed-size rows keep worker memory constant regardless of the number of tiles in a task.

Each row of a tile table contains the series key, `fs_hz`, `mains_hz`, `n_samples`, `tile_size`, `tile_no`,
`core_start`, `core_stop`, and `start`, the sample index at which its arrays begin.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from tacholab.functions.numeric import integer_divide
from tacholab.operators.ecg.screening import BLOCK_SAMPLES, Signals
from tacholab.operators.ecg.strips import STRIP_SAMPLES, pack_strips
from tacholab.runtime.scratch import BucketSpec, materialize

CORE_TO_OVERLAP_SETTING = "spark.tacholab.tileCoreToOverlap"
DEFAULT_CORE_TO_OVERLAP = 8
CURVE = ArrayType(DoubleType())

# The tile layout has one or two narrow rows per block. Broadcast it up to this many blocks; otherwise shuffle it.
_BROADCAST_LAYOUT_BLOCKS = 200_000
# Target number of blocks whose strips are sorted by one task (about 100 MB).
_BLOCKS_PER_TASK = 4096
# The shuffle join matches strips to tiles by span. The span length is this multiple of the maximum tile width.
_TILES_PER_SPAN = 4
# Flush an output batch from Python once its input tiles total this many samples.
_SAMPLES_PER_BATCH = 1 << 18

Tile = dict[str, Any]
PASSES = ("forward", "backward")


@dataclass(frozen=True)
class TileStep:
    """An array computation applied to a single tile.

    `reach` is the maximum distance, in samples, at which an input affects an output. `prepare` is called once per task
    and returns a function that computes `outputs` from the tile's columns and the outputs of earlier steps.

    `is_relayed` flags series longer than `relayed_above` samples that need state propagation because `reach` is not
    enough. Their tiles also have `halo`, the distance beyond the core over which the step's input is valid, and a
    `forward_state` or `backward_state` per pass. The function then also returns `forward_report` and `backward_report`:
    the state to propagate to the next tile of that pass, in the format used by `ZeroPhaseFilter.resumed`.
    """

    reach: Column
    outputs: Mapping[str, DataType]
    prepare: Callable[[], Callable[[Tile], Tile]]
    is_relayed: Column | None = None
    relayed_above: float = math.inf


def process_tiles(
    signals: Signals,
    steps: Sequence[TileStep],
    output_cols: Sequence[str],
    context: Column | None = None,
    layout: DataFrame | None = None,
) -> DataFrame:
    """Tile the usable series and apply the steps to the `raw` signal in a single round trip to Python.

    The result contains the outputs named in `output_cols`. Signal arrays cover the core plus `context` samples on each
    side. `layout` is a subset of `tile_layout`; it must include all or no tiles of a series needing state propagation.
    """
    context = F.lit(0) if context is None else context
    layout = layout or tile_layout(signals, steps, context)
    tiles = layout
    for step_idx, step in enumerate(steps):
        if (
            signals.longest > step.relayed_above
            and not signals.usable.where(step.is_relayed).isEmpty()
        ):
            halo = sum(
                (remaining_step.reach for remaining_step in steps[step_idx:]), context
            )
            states = _propagate_filter_states(
                signals, layout.where(step.is_relayed), steps[: step_idx + 1], halo
            )
            tiles = tiles.join(states, [*signals.keys, "tile_no"], "left")
    result_df = _run_tile_steps(
        _tile_strips(signals, tiles), signals.keys, steps, output_cols, context
    )
    return result_df.drop("halo", *(f"{name}_state" for name in PASSES))


def _propagate_filter_states(
    signals: Signals, layout: DataFrame, steps: Sequence[TileStep], halo: Column
) -> DataFrame:
    """Return each tile's `halo` and its initial filter states for the last step's forward and backward passes.

    Because the step is linear, each pass first runs all tiles in parallel from a zero state. The resulting state
    transitions, one small row per tile, are then applied sequentially to recover the actual states.
    """
    tile_keys = [*signals.keys, "tile_no"]
    strips = materialize(_tile_strips(signals, layout), "relayed-strips")
    states = layout.select(*tile_keys, halo.alias("halo"))
    for name in PASSES:
        strips_with_state = strips.join(states, tile_keys).repartition(
            _n_tasks(signals), *tile_keys
        )
        transitions = _run_tile_steps(
            strips_with_state, signals.keys, steps, [f"{name}_report"], F.lit(0)
        )
        transitions = transitions.select(
            *states.columns, F.col(f"{name}_report").alias("report")
        )
        schema = transitions.withColumnRenamed("report", f"{name}_state").schema
        states = materialize(
            transitions.groupBy(*signals.keys).applyInArrow(
                _make_state_propagator(name), schema
            ),
            "relayed-states",
        )
    return states


def _make_state_propagator(pass_name: str) -> Callable[[pa.Table], pa.Table]:
    def propagate_states(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("tile_no", "ascending" if pass_name == "forward" else "descending")]
        )
        transitions = np.array(
            [np.frombuffer(transition) for transition in table["report"].to_pylist()]
        )
        states = [np.zeros(math.isqrt(transitions.shape[1]))]
        for transition in transitions[:-1]:
            states.append(
                transition.reshape(len(states[0]), -1) @ np.append(states[-1], 1.0)
            )
        serialized_states = pa.array([state.tobytes() for state in states])
        return table.drop_columns("report").append_column(
            f"{pass_name}_state", serialized_states
        )

    return propagate_states


def _run_tile_steps(
    strips: DataFrame,
    keys: Sequence[str],
    steps: Sequence[TileStep],
    output_cols: Sequence[str],
    context: Column,
) -> DataFrame:
    """Run the steps and return one row per tile. All strips of a tile must be in the same partition."""
    strips = strips.sortWithinPartitions(
        *keys, "tile_no", "fs_hz", "mains_hz", "strip_no"
    ).withColumns(
        {
            "start": F.greatest(F.col("core_start") - context, F.lit(0)),
            "stop": F.least(F.col("core_stop") + context, "n_samples"),
        }
    )
    types = {"raw": CURVE} | {
        name: data_type for step in steps for name, data_type in step.outputs.items()
    }
    passthrough_schema = strips.drop("strip_no", "samples", "raw_start", "stop").schema
    schema = StructType(
        [*passthrough_schema, *(StructField(name, types[name]) for name in output_cols)]
    )
    arrow_schema = to_arrow_schema(schema)
    curves = {name for name in output_cols if types[name] == CURVE}
    step_factories = [step.prepare for step in steps]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step_fns = [factory() for factory in step_factories]
        names = arrow_schema.names
        results, n_samples = [], 0
        for tile in _assemble_tiles(batches):
            for step_fn in step_fns:
                tile |= step_fn(tile)
            output_slice = slice(
                tile["start"] - tile["raw_start"], tile["stop"] - tile["raw_start"]
            )
            results.append(
                {
                    name: (
                        tile[name][output_slice].copy()
                        if name in curves
                        else tile[name]
                    )
                    for name in names
                }
            )
            n_samples += len(tile["raw"])
            if n_samples >= _SAMPLES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, n_samples = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return strips.mapInArrow(process_partition, schema)


def _assemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Reassemble sorted strips into tiles, where `raw` holds the samples starting at `raw_start`."""

    def build_tile() -> Tile:
        return tile | {
            "raw": np.concatenate(chunks)[: tile["n_samples"] - tile["raw_start"]]
        }

    tile, chunks = None, []
    for batch in batches:
        samples = batch["samples"].flatten().to_numpy(zero_copy_only=False)
        tile_starts = np.flatnonzero(
            batch["strip_no"].to_numpy()
            == batch["raw_start"].to_numpy() // STRIP_SAMPLES
        )
        continuation, *new_chunks = np.split(samples, tile_starts * STRIP_SAMPLES)
        chunks.append(continuation)
        for next_tile, chunk in zip(
            batch.drop_columns("samples").take(tile_starts).to_pylist(), new_chunks
        ):
            if tile:
                yield build_tile()
            tile, chunks = next_tile, [chunk]
    if tile:
        yield build_tile()


def tile_buckets(signals: Signals) -> BucketSpec | None:
    """Return a bucket spec that avoids shuffling signal arrays in joins by tile, or None for small inputs."""
    needs_bucketing = signals.n_usable_blocks > _BLOCKS_PER_TASK
    return (
        BucketSpec(_n_tasks(signals), [*signals.keys, "tile_no"])
        if needs_bucketing
        else None
    )


def core_blocks(
    tiles: DataFrame, keys: Sequence[str], curves: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Split tile cores into one row per block with `keys`, `fs_hz`, `block_no`, `start`, `curves` and `extra_cols`."""
    start = F.col("block_no") * BLOCK_SAMPLES
    offset = (start - F.col("start") + 1).cast("int")
    return tiles.withColumn(
        "block_no", _explode_block_range(F.col("core_start"), F.col("core_stop"))
    ).select(
        *keys,
        "fs_hz",
        "block_no",
        start.alias("start"),
        *(F.slice(name, offset, F.lit(BLOCK_SAMPLES)).alias(name) for name in curves),
        *extra_cols,
    )


def explode_samples(
    segments: DataFrame, passthrough_cols: Sequence[str], curves: Sequence[str]
) -> DataFrame:
    """Explode blocks, or tiles without context, into one row per `sample_idx` with a column per signal array."""
    first_col, *other_cols = curves
    return segments.select(
        *passthrough_cols,
        "start",
        *other_cols,
        F.posexplode_outer(first_col).alias("offset", first_col),
    ).select(
        *passthrough_cols,
        (F.col("start") + F.col("offset")).alias("sample_idx"),
        first_col,
        *(F.get(name, F.col("offset")).alias(name) for name in other_cols),
    )


def _n_tasks(signals: Signals) -> int:
    """Derive the task count from the sample count, since strips compress so well that AQE would oversize partitions."""
    n_blocks = signals.n_usable_blocks
    parallelism = signals.series.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
        min(n_blocks * BLOCK_SAMPLES // _SAMPLES_PER_BATCH + 1, parallelism),
    )


def _tile_strips(signals: Signals, layout: DataFrame) -> DataFrame:
    """Return one row per tile and input strip, with `strip_no` and `samples`. A tile's rows share a partition."""
    layout = layout.distinct()
    # Join by block or span rather than by series to distribute a long recording across the cluster.
    strips = pack_strips(signals.samples_worth_moving(), signals.keys)
    strip_start = F.col("strip_no") * STRIP_SAMPLES
    if signals.n_usable_blocks <= _BROADCAST_LAYOUT_BLOCKS:
        joined_df = (
            strips.withColumn("block_no", integer_divide(strip_start, BLOCK_SAMPLES))
            .join(
                F.broadcast(layout.withColumn("block_no", explode_raw_blocks())),
                [*signals.keys, "block_no"],
            )
            .repartition(_n_tasks(signals), *signals.keys, "tile_no")
        )
    else:
        # Assign each tile to the span it starts in, so the join's shuffle also co-locates its strips.
        start = F.col("raw_start")
        stop = F.col("raw_stop")
        join_keys = [*signals.keys, "span_no"]
        max_width = layout.agg(F.max(stop - start)).first()[0] or 1
        span_size = max_width * _TILES_PER_SPAN
        span_bounds = (
            integer_divide(pos, span_size)
            for pos in (F.greatest(strip_start - max_width, F.lit(0)), strip_start)
        )
        strips = strips.withColumn(
            "span_no", F.explode(F.sequence(*span_bounds))
        ).repartition(_n_tasks(signals), *join_keys)
        tiles = layout.withColumn(
            "span_no", integer_divide(start, span_size)
        ).repartition(_n_tasks(signals), *join_keys)
        joined_df = strips.join(tiles.hint("shuffle_hash"), join_keys).where(
            (strip_start >= start) & (strip_start < stop)
        )
    return joined_df.select(*layout.drop("raw_stop").columns, "strip_no", "samples")


def tile_layout(
    signals: Signals, steps: Sequence[TileStep], context: Column | int = 0
) -> DataFrame:
    """Compute block-aligned tile boundaries for each usable series."""
    overlap = sum((step.reach for step in steps), F.lit(context))
    ratio = int(
        signals.series.sparkSession.conf.get(
            CORE_TO_OVERLAP_SETTING, str(DEFAULT_CORE_TO_OVERLAP)
        )
    )
    n_samples = F.col("n_samples")
    tile_size = F.col("tile_size")
    margin = F.col("margin")
    core_start = F.col("tile_no") * tile_size
    return (
        signals.usable.withColumn(
            "margin",
            (F.floor(F.least(overlap, n_samples) / BLOCK_SAMPLES) + 1) * BLOCK_SAMPLES,
        )
        .withColumn("tile_size", margin * ratio)
        .withColumn(
            "tile_no",
            F.explode(F.sequence(F.lit(0), integer_divide(n_samples - 1, tile_size))),
        )
        .select(
            *signals.keys,
            "tile_no",
            "fs_hz",
            "mains_hz",
            n_samples,
            tile_size,
            core_start.alias("core_start"),
            F.least(core_start + tile_size, n_samples).alias("core_stop"),
            F.greatest(core_start - margin, F.lit(0)).alias("raw_start"),
            F.least(core_start + tile_size + margin, n_samples).alias("raw_stop"),
        )
    )


def explode_raw_blocks() -> Column:
    """Explode a `tile_layout` row into one row per block that the tile reads."""
    return _explode_block_range(F.col("raw_start"), F.col("raw_stop"))


def _explode_block_range(start: Column, stop: Column) -> Column:
    return F.explode(
        F.sequence(
            integer_divide(start, BLOCK_SAMPLES),
            integer_divide(stop - 1, BLOCK_SAMPLES),
        )
    )
