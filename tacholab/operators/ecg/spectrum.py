"""Frequency-domain heart rate variability: uniform resampling, Welch's power spectral density and the LF/HF ratio.

Time is the cumulative sum of the valid RR intervals, and the grid starts at the end of the first one. The sum is kept
in whole samples, so it is exact for any recording length. Once every interval has a time offset, each chunk of the
grid can be processed independently, so a long recording never has to be collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tacholab.operators import ordered
from tacholab.operators.ecg.rhythm import Beats
from tacholab.operators.ecg.settings import Rhythm

MIN_INTERVALS = 4
SEGMENT_POINTS = 256
# The standard low- and high-frequency bands in hertz. Upper bounds are exclusive.
BANDS = {"lf_power": (0.04, 0.15), "hf_power": (0.15, 0.4)}
# High-frequency power below this threshold is rounding noise, so the LF/HF ratio is left null.
NEGLIGIBLE_POWER = 1e-9

_SEGMENT_STEP = SEGMENT_POINTS // 2
# Chunk size in grid points, about half an hour. Segments that start in the same chunk are transformed together.
_CHUNK_POINTS = 64 * _SEGMENT_STEP


def resample(beats: Beats, rhythm: Rhythm = Rhythm()) -> DataFrame:
    """Interpolate the valid RR intervals onto a uniform grid: `grid_no`, `time_s`, `rr_ms` and `centered_ms`."""
    rr_samples = F.col("rr_samples")
    start_time = F.col("begins")
    fs_hz = F.col("fs_hz")
    previous_rr_ms = F.col("previous_rr_ms")
    start = F.col("first_point")
    stop = F.col("stop_point")
    grid_no = F.col("grid_no")

    def interpolate_rr(point: Column) -> Column:
        return (
            previous_rr_ms
            + (F.col("rr_ms") - previous_rr_ms)
            * (point * fs_hz / rhythm.grid_hz - start_time)
            / rr_samples
        )

    window_functions = {
        "previous_rr_ms": ordered.lag_value(F.col("rr_ms")),
        "n_valid": ordered.group_aggregate(F.sum, F.lit(1)),
    }
    intervals = (
        _timed_intervals(beats, **window_functions)
        .withColumns(
            {
                "first_point": _next_grid_point(start_time, rhythm),
                "stop_point": _next_grid_point(start_time + rr_samples, rhythm),
            }
        )
        .where((F.col("n_valid") >= MIN_INTERVALS) & (start_time >= 0) & (stop > start))
    )
    # Interpolation is linear, so the sum of an interval's points is their count times the midpoint value.
    with_totals = beats.groups.look(
        intervals,
        total_ms=ordered.group_aggregate(
            F.sum, interpolate_rr((start + stop - 1) / 2) * (stop - start)
        ),
        n_points=ordered.group_aggregate(F.max, stop),
    )
    return with_totals.withColumn(
        "grid_no", F.explode(F.sequence(start, stop - 1))
    ).select(
        *beats.keys,
        grid_no,
        (F.col("lead_in") / fs_hz + grid_no / rhythm.grid_hz).alias("time_s"),
        interpolate_rr(grid_no).alias("rr_ms"),
        (interpolate_rr(grid_no) - F.col("total_ms") / F.col("n_points")).alias(
            "centered_ms"
        ),
    )


def power_spectrum(beats: Beats, rhythm: Rhythm = Rhythm()) -> DataFrame:
    """Compute Welch's PSD estimate per group: `bin_no`, `freq_hz`, `density` in ms^2/Hz, and `n_segments`."""
    freq_hz = F.col("bin_no") * rhythm.grid_hz / F.col("segment_points")
    return (
        _chunk_spectra(beats, rhythm)
        .select(
            *beats.keys,
            "segment_points",
            "n_segments",
            F.posexplode("densities").alias("bin_no", "density"),
        )
        .groupBy(*beats.keys, "bin_no", freq_hz.alias("freq_hz"))
        .agg(_mean_per_segment("density"), F.sum("n_segments").alias("n_segments"))
    )


def band_powers(beats: Beats, rhythm: Rhythm = Rhythm()) -> DataFrame:
    """Compute `lf_power`, `hf_power` and `lf_hf_ratio` for each group with a spectrum.

    A band's power is the trapezoidal integral over its bins: 0 with one bin, null with none. Integration and averaging
    commute, so each chunk is reduced to its two band powers before the shuffle.
    """
    lf_power = F.col("lf_power")
    hf_power = F.col("hf_power")
    return (
        _chunk_spectra(beats, rhythm)
        .groupBy(*beats.keys)
        .agg(*map(_mean_per_segment, BANDS))
        .withColumn(
            "lf_hf_ratio", F.when(hf_power >= NEGLIGIBLE_POWER, lf_power / hf_power)
        )
    )


def _timed_intervals(
    beats: Beats, **window_functions: ordered.WindowFunction
) -> DataFrame:
    """Return the valid intervals with their start time (`begins`) and the first one's length (`lead_in`) in samples."""
    rr_samples = F.col("rr_samples")
    with_offsets = beats.groups.look(
        beats.valid_intervals,
        samples_before=ordered.prefix_sum(rr_samples),
        lead_in=ordered.first(rr_samples),
        **window_functions,
    )
    return with_offsets.withColumn("begins", F.col("samples_before") - F.col("lead_in"))


def _next_grid_point(time: Column, rhythm: Rhythm) -> Column:
    """Return the index of the first grid point at or after a time given in samples."""
    return F.ceil(time * rhythm.grid_hz / F.col("fs_hz"))


def _mean_per_segment(total: str) -> Column:
    return (F.sum(total) / F.sum("n_segments")).alias(total)


def _chunk_spectra(beats: Beats, rhythm: Rhythm) -> DataFrame:
    """Compute `n_segments`, `segment_points`, and the summed spectra and band powers for each chunk with a segment."""
    end_time = F.col("begins") + F.col("rr_samples")
    # A chunk needs the intervals that end inside its segments, plus one on either side for interpolation.
    max_interval_points = 60 / rhythm.min_bpm * rhythm.grid_hz + 1
    first_chunk = F.floor(
        (_next_grid_point(end_time, rhythm) - max_interval_points - SEGMENT_POINTS)
        / _CHUNK_POINTS
    )
    last_chunk = F.floor(
        (_next_grid_point(end_time, rhythm) + max_interval_points) / _CHUNK_POINTS
    )
    chunks = (
        _timed_intervals(beats)
        .withColumn(
            "bundle_no",
            F.explode(F.sequence(F.greatest(first_chunk, F.lit(0)), last_chunk)),
        )
        .groupBy(*beats.keys, "fs_hz", "bundle_no")
        .agg(F.min("begins").alias("begins"), F.collect_list(end_time).alias("ends"))
    )
    keys, grid_hz = beats.keys, rhythm.grid_hz
    result_fields = {
        "n_segments": pa.int64(),
        "segment_points": pa.int64(),
        "densities": pa.list_(pa.float64()),
    }
    result_fields |= dict.fromkeys(BANDS, pa.float64())

    def compute_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spectra = [
                _summed_spectra(
                    np.append(chunk["begins"], np.sort(end_times.values.to_numpy())),
                    chunk,
                    grid_hz,
                )
                for chunk, end_times in zip(
                    batch.drop_columns("ends").to_pylist(), batch["ends"]
                )
            ]
            results = pa.RecordBatch.from_pylist(spectra, pa.schema(result_fields))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keys).columns, *results.columns], [*keys, *result_fields]
            )

    schema = StructType(
        [*chunks.select(*keys).schema, *from_arrow_schema(pa.schema(result_fields))]
    )
    return chunks.mapInArrow(compute_spectra, schema).where(F.col("n_segments") > 0)


def _summed_spectra(times: np.ndarray, chunk: dict, grid_hz: float) -> dict:
    """Sum the one-sided spectral densities of a chunk's segments, using a periodic Hann window.

    If a recording's grid is shorter than one segment, the whole grid is used as a single segment.
    """
    fs_hz = chunk["fs_hz"]
    start = chunk["bundle_no"] * _CHUNK_POINTS
    stop = min(
        int(np.ceil(times[-1] * grid_hz / fs_hz)), start + _CHUNK_POINTS + _SEGMENT_STEP
    )
    segment_size = SEGMENT_POINTS if start else min(SEGMENT_POINTS, stop)
    if len(times) <= MIN_INTERVALS or not 1 < segment_size <= stop - start:
        return {"n_segments": 0}

    rr_samples = np.diff(times)
    # Subtract the first interval so that a constant rhythm gives exactly zero rather than rounding noise.
    resampled = np.interp(
        np.arange(start, stop) * fs_hz / grid_hz,
        times[1:],
        (rr_samples - rr_samples[0]) / fs_hz * 1000,
    )
    segments = sliding_window_view(resampled, segment_size)[::_SEGMENT_STEP]
    hann_window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(segment_size) / segment_size)
    amplitudes = np.fft.rfft(
        (segments - segments.mean(axis=1, keepdims=True)) * hann_window
    )
    densities = (np.abs(amplitudes) ** 2).sum(axis=0) / (
        grid_hz * (hann_window @ hann_window)
    )
    densities[1 : (segment_size + 1) // 2] *= 2

    result = {
        "n_segments": len(segments),
        "segment_points": segment_size,
        "densities": densities,
    }
    frequencies = np.arange(len(densities)) * grid_hz / segment_size
    for name, edges in BANDS.items():
        band = densities[slice(*np.searchsorted(frequencies, edges))]
        result[name] = (
            (band[1:] + band[:-1]).sum() / 2 * grid_hz / segment_size
            if len(band)
            else None
        )
    return result
