"""R-peak detection based on Pan and Tompkins (1985).

Each tile emits the local maxima of its energy curve as proposals. Steps that depend on the rest of the series then run
on those few rows: series-wide thresholding, cross-tile non-maximum suppression, deduplication, pruning and indexing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tacholab.functions.maxima import (
    find_local_maxima,
    moving_mean,
    refine_peak_positions,
    suppress_non_maxima,
)
from tacholab.functions.numeric import integer_divide
from tacholab.functions.stretch import UNBOUNDED, samples_in
from tacholab.operators import ordered
from tacholab.operators.ecg.filtering import FILTERED, band_pass
from tacholab.operators.ecg.settings import QRS_BAND, Detector
from tacholab.operators.ecg.tiles import CURVE, Tile, TileStep
from tacholab.runtime.scratch import BucketSpec, materialize_with_total

PROPOSALS = "proposals"
SETTING = "setting"

PROPOSALS_TYPE = """array<struct<
    setting: string, min_distance: bigint, min_energy: double, n_undecided: bigint,
    sample_idx: array<bigint>, energy: array<double>, undecided: array<boolean>,
    r_sample: array<bigint>, r_mv: array<double>>>"""
# A tile resolves chains of closely spaced, increasing maxima up to this many minimum distances beyond its core.
_CHAIN_LINKS = 16
# Longer chains are resolved from the proposed maxima only, in spans of this many tiles per task.
_TILES_PER_SPAN = 64


def energy_steps(detector: Detector) -> list[TileStep]:
    """Return the steps that derive `slope_energy` and `energy` (one peak per heartbeat) from the filtered signal."""

    def compute(tile: Tile) -> Tile:
        return {
            "energy": moving_mean(
                tile["slope_energy"], _samples(tile, detector.energy_window_s)
            )
        }

    return [
        *_slope_steps(),
        TileStep(
            samples_in(detector.energy_window_s), {"energy": CURVE}, lambda: compute
        ),
    ]


def proposal_steps(detectors: Mapping[str, Detector]) -> list[TileStep]:
    """Return the steps that derive each tile's `proposals` from the filtered signal, one set of maxima per detector."""
    overlap_s = max(
        d.energy_window_s + _CHAIN_LINKS * d.min_distance_s + d.search_radius_s
        for d in detectors.values()
    )

    def compute(tile: Tile) -> Tile:
        return {
            PROPOSALS: [
                {SETTING: name, **_find_tile_proposals(tile, detector)}
                for name, detector in detectors.items()
            ]
        }

    outputs = {PROPOSALS: DataType.fromDDL(PROPOSALS_TYPE)}
    return [
        *_slope_steps(),
        TileStep(samples_in(overlap_s) + 1, outputs, lambda: compute),
    ]


def store_proposals(
    tiles: DataFrame, keys: Sequence[str], buckets: BucketSpec | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialize tiles containing `proposals` and return them along with the accepted candidates.

    Each candidate has the keys, `setting`, its `sample_idx` and `energy` on the energy curve, and the nearby peak of
    the filtered signal as `r_sample` and `r_mv`.
    """
    undecided_per_tile = F.aggregate(
        F.col(PROPOSALS)["n_undecided"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    tiles, n_undecided = materialize_with_total(
        tiles, "tiles", undecided_per_tile, buckets
    )
    group_keys = [*keys, SETTING]
    proposals = tiles.select(
        *keys, "tile_no", "tile_size", "fs_hz", F.inline(PROPOSALS)
    )
    candidates = _filter_by_series_threshold(proposals, group_keys)
    while n_undecided:
        candidates, n_undecided = materialize_with_total(
            _thin_across_tiles(candidates, group_keys),
            "candidates",
            F.col("undecided").cast("long"),
        )
    return tiles, candidates.drop("undecided")


def r_peaks(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return final peaks with the keys, `fs_hz`, `tile_no`, `r_sample`, `r_mv`, `beat_index`, `previous_r`, `next_r`.

    Candidates refined to the same sample are deduplicated. If two neighbours are closer than the minimum distance, the
    lower one is dropped (the later one on a tie). Each pair is compared once, using the neighbours before pruning.
    """
    r = F.col("r_sample")
    amplitude = F.col("r_mv")
    min_distance = F.col("min_distance")
    tile_keys = [*keys, "tile_no"]
    unique_peaks = (
        candidates.withColumn(
            "tile_no", _explode_nearby_partitions(r, F.col("tile_size"))
        )
        .repartition(*tile_keys)
        .groupBy(*tile_keys, "r_sample", "fs_hz", "tile_size", "min_distance")
        .agg(F.max("r_mv").alias("r_mv"))
    )
    window = Window.partitionBy(*tile_keys).orderBy(r)
    suppressed_by_previous = (r - F.lag(r).over(window) < min_distance) & (
        amplitude <= F.lag(amplitude).over(window)
    )
    suppressed_by_next = (F.lead(r).over(window) - r < min_distance) & (
        amplitude < F.lead(amplitude).over(window)
    )
    accepted_peaks = (
        unique_peaks.withColumn(
            "loses",
            F.coalesce(suppressed_by_previous | suppressed_by_next, F.lit(False)),
        )
        .where(
            ~F.col("loses")
            & (F.col("tile_no") == integer_divide(r, F.col("tile_size")))
        )
        .select(*tile_keys, "fs_hz", r, amplitude)
    )
    return peak_order(keys).look(
        accepted_peaks,
        beat_index=ordered.row_index(),
        previous_r=ordered.lag_value(r),
        next_r=ordered.lead_value(r),
    )


def peak_order(keys: Sequence[str]) -> ordered.OrderedGroups:
    """Return the ordering of `r_peaks` rows: by `r_sample` within each series, partitioned by `tile_no`."""
    return ordered.OrderedGroups(keys, ["r_sample"], "tile_no")


def _slope_steps() -> list[TileStep]:
    def compute(tile: Tile) -> Tile:
        return {"slope_energy": np.square(np.ediff1d(tile["qrs_mv"], to_begin=0.0))}

    return [
        band_pass(QRS_BAND, FILTERED, "qrs_mv"),
        TileStep(F.lit(1), {"slope_energy": CURVE}, lambda: compute),
    ]


def _samples(tile: Tile, seconds: float) -> int:
    return int(min(seconds * tile["fs_hz"], UNBOUNDED))


def _find_tile_proposals(tile: Tile, detector: Detector) -> dict:
    """Return the maxima in a tile's core that pass tile-local thresholding and non-maximum suppression.

    Suppression can run before the series-wide threshold because a lower maximum never affects a higher one. The core's
    local threshold is safe to apply early because the series-wide threshold is never lower.
    """
    origin, signal = tile["raw_start"], tile[FILTERED]
    min_distance = _samples(tile, detector.min_distance_s)
    energy = moving_mean(tile["slope_energy"], _samples(tile, detector.energy_window_s))
    core_start = tile["core_start"] - origin
    core_stop = tile["core_stop"] - origin
    min_energy = detector.threshold * energy[core_start:core_stop].max()

    search_start = core_start - _CHAIN_LINKS * min_distance
    search_stop = core_stop + _CHAIN_LINKS * min_distance
    maxima = find_local_maxima(energy)
    maxima = maxima[
        (energy[maxima] >= min_energy)
        & (maxima >= search_start)
        & (maxima < search_stop)
    ]
    near_boundary = (maxima < search_start + min_distance) | (
        maxima >= search_stop - min_distance
    )
    retained, undecided = suppress_non_maxima(
        maxima, energy[maxima], min_distance, near_boundary
    )

    is_proposal = retained & (maxima >= core_start) & (maxima < core_stop)
    peak_positions = refine_peak_positions(
        signal, maxima[is_proposal], _samples(tile, detector.search_radius_s), origin
    )
    return {
        "min_distance": min_distance,
        "min_energy": min_energy,
        "n_undecided": undecided[is_proposal].sum(),
        "sample_idx": maxima[is_proposal] + origin,
        "energy": energy[maxima[is_proposal]],
        "undecided": undecided[is_proposal],
        "r_sample": peak_positions + origin,
        "r_mv": signal[peak_positions],
    }


def _filter_by_series_threshold(
    proposals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return one row per proposed maximum that meets the highest threshold among its series' tiles."""
    tile_keys = [*group, "tile_no"]
    thresholds = proposals.select(
        *tile_keys,
        F.max("min_energy").over(Window.partitionBy(*group)).alias("threshold"),
    )
    maxima = F.inline(
        F.arrays_zip("sample_idx", "energy", "undecided", "r_sample", "r_mv")
    )
    return (
        proposals.join(thresholds, tile_keys)
        .select(*group, "tile_size", "fs_hz", "min_distance", "threshold", maxima)
        .where(F.col("energy") >= F.col("threshold"))
        .drop("threshold")
    )


def _thin_across_tiles(candidates: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run one pass of non-maximum suppression over multi-tile spans.

    Each pass resolves at least the highest undecided maximum of a series, and usually all of them.
    """
    columns = candidates.columns
    span_size = F.col("tile_size") * _TILES_PER_SPAN

    def suppress_in_span(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sample_idx")
        retained, undecided = suppress_non_maxima(
            pdf["sample_idx"].to_numpy(),
            pdf["energy"].to_numpy(),
            pdf["min_distance"].iloc[0],
            (pdf["undecided"] & ~pdf["own"]).to_numpy(),
        )
        return pdf.assign(undecided=pdf["undecided"] & undecided).loc[
            retained & pdf["own"], columns
        ]

    return (
        candidates.withColumn(
            "span_no", _explode_nearby_partitions(F.col("sample_idx"), span_size)
        )
        .withColumn(
            "own", F.col("span_no") == integer_divide(F.col("sample_idx"), span_size)
        )
        .groupBy(*group, "span_no")
        .applyInPandas(suppress_in_span, candidates.schema)
    )


def _explode_nearby_partitions(position: Column, partition_size: Column) -> Column:
    """Explode a row into its own partition of the series and any adjacent partition within the minimum distance."""
    distance = F.least("min_distance", partition_size)
    first = F.greatest(position - distance, F.lit(0))
    last = position + distance
    return F.explode(
        F.sequence(
            integer_divide(first, partition_size), integer_divide(last, partition_size)
        )
    )
