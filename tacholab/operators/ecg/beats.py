"""Heartbeat segmentation, wave delineation and wave measurement.

Each peak is joined to the single tile that contains it, and about one second of signal is sliced out. All later steps
are array expressions on that slice, so no step compares a beat against its entire series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.numeric import null_if_out_of_range
from tacholab.functions.stretch import (
    SignalSegment,
    first_extremum_position,
    median_of_sorted,
    samples_to_ms,
    samples_in,
    span,
    steps_to_crossing,
)
from tacholab.operators.distribution import Distribution
from tacholab.operators.ecg.filtering import FILTERED
from tacholab.operators.ecg.settings import (
    BeatWindow,
    EcgSettings,
    IntervalLimits,
    WaveSearch,
)
from tacholab.operators.ordered import PARTITION_COLUMN, OrderedGroups
from tacholab.operators.reshape import with_columns_no_pushdown

WAVE_PEAKS = {
    "P": "p_peak_sample",
    "Q": "q_sample",
    "R": "r_sample",
    "S": "s_sample",
    "T": "t_peak_sample",
}
LANDMARKS = (
    "r_sample",
    "q_sample",
    "s_sample",
    "p_onset_sample",
    "p_peak_sample",
    "t_peak_sample",
    "t_offset_sample",
)
WAVE_MEASURES = (
    "pr_interval_ms",
    "qrs_duration_ms",
    "qt_interval_ms",
    "qtc_ms",
    "st_elevation_mv",
    "p_amplitude_mv",
    "t_amplitude_mv",
)

# A curve with a peak-to-peak amplitude below this value is considered flat.
_FLAT_MV = 1e-6
# Replicate the mean beat once per 2**20 samples so that a long series' beats stay distributed across many tasks.
_PARTITION_BITS = 20
_TILE = SignalSegment(FILTERED, "start")
_BEAT_SIGNAL = SignalSegment("signal", "signal_start")


def required_context_samples(settings: EcgSettings) -> Column:
    """Return the number of samples a tile must retain beyond its core to cover every beat in the core."""
    window = settings.window
    return F.greatest(
        *_wave_search_extent(settings.waves),
        samples_in(max(window.before_s, window.after_s)),
    )


def segment_beats(
    tiles: DataFrame, peaks: DataFrame, keys: Sequence[str], window: BeatWindow
) -> DataFrame:
    """Extract the filtered signal around each peak as `wave`, skipping beats too close to either end of the series."""
    start = F.col("r_sample") - samples_in(window.before_s)
    stop = F.col("r_sample") + samples_in(window.after_s)
    return (
        _join_peaks_to_tiles(peaks, tiles, keys)
        .where((start >= 0) & (stop <= F.col("n_samples")))
        .select(*keys, "fs_hz", "r_sample", _TILE.between(start, stop).alias("wave"))
    )


def mean_beat(
    segments: DataFrame, keys: Sequence[str], window: BeatWindow
) -> DataFrame:
    """Average each series' beat segments at every `point_no`, with times relative to the R peak."""
    return (
        segments.select(*keys, "fs_hz", F.posexplode("wave").alias("point_no", "mv"))
        .groupBy(*keys, "fs_hz", "point_no")
        .agg(F.avg("mv").alias("mean_mv"), F.count("*").alias("n_waves"))
        .withColumn(
            "rel_time_s",
            (F.col("point_no") - samples_in(window.before_s)) / F.col("fs_hz"),
        )
        .select(*keys, "point_no", "rel_time_s", "mean_mv", "n_waves")
    )


def shape_match(
    segments: DataFrame, keys: Sequence[str], window: BeatWindow
) -> DataFrame:
    """Compute the Pearson `correlation` and `rms_diff_mv` between each beat segment and its series' mean beat.

    A low correlation indicates an abnormally shaped or misdetected beat. It is null if either curve is flat.
    """
    points = F.sort_array(F.collect_list(F.struct("point_no", "mean_mv")))
    templates = (
        mean_beat(segments, keys, window)
        .groupBy(*keys)
        .agg(points["mean_mv"].alias("typical"))
    )
    partitioned_segments = segments.withColumn(
        PARTITION_COLUMN, F.shiftright("r_sample", _PARTITION_BITS)
    )
    pairs = OrderedGroups(keys, ["r_sample"], PARTITION_COLUMN).attach(
        partitioned_segments, templates
    )

    def array_mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)

    def covariance(left: str, right: str) -> Column:
        return array_mean(
            F.zip_with(
                left,
                right,
                lambda x, y: (x - F.col(f"{left}_mean")) * (y - F.col(f"{right}_mean")),
            )
        )

    curves = ("wave", "typical")
    neither_flat = (
        F.least(*(F.array_max(curve) - F.array_min(curve) for curve in curves))
        >= _FLAT_MV
    )
    correlation = covariance(*curves) / F.sqrt(
        covariance("wave", "wave") * covariance("typical", "typical")
    )
    return with_columns_no_pushdown(
        pairs, {f"{curve}_mean": array_mean(F.col(curve)) for curve in curves}
    ).select(
        *keys,
        "r_sample",
        F.when(
            neither_flat, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
        ).alias("correlation"),
        F.sqrt(array_mean(F.zip_with(*curves, lambda x, y: (x - y) * (x - y)))).alias(
            "rms_diff_mv"
        ),
    )


def delineate(
    tiles: DataFrame, peaks: DataFrame, keys: Sequence[str], search: WaveSearch
) -> DataFrame:
    """Return the peaks with their surrounding `signal`, their Q, S, P and T landmarks and `baseline_mv`.

    A landmark is the first extremum in its search window, or null if the window has fewer than two samples. The
    baseline is the median of the P window before it is clipped to avoid the previous beat.
    """
    r, to_samples = F.col("r_sample"), samples_in
    lookback, lookahead = _wave_search_extent(search)
    p_start = r - to_samples(search.p_far_s)
    p_stop = r - to_samples(search.p_near_s)
    windows = {
        "q": (r - to_samples(search.q_search_s), r),
        "s": (r, r + to_samples(search.s_search_s)),
        "p_peak": (
            F.greatest(p_start, F.col("previous_r") + to_samples(search.p_clearance_s)),
            p_stop,
        ),
        "t_peak": (
            r + to_samples(search.t_near_s),
            F.least(
                r + to_samples(search.t_far_s),
                F.col("next_r") - to_samples(search.t_clearance_s),
            ),
        ),
        "rest": (p_start, p_stop),
    }
    extremum_fns = {
        "q": F.array_min,
        "s": F.array_min,
        "p_peak": F.array_max,
        "t_peak": F.array_max,
    }
    origin = F.col(_BEAT_SIGNAL.start)
    spans = {
        f"{name}_span": span(start, stop, origin)
        for name, (start, stop) in windows.items()
    }
    slices = {name: _BEAT_SIGNAL.cut(F.col(f"{name}_span")) for name in windows}
    landmarks = (
        first_extremum_position(
            F.col(name), F.col(f"{name}_span.start"), extremum_fn
        ).alias(f"{name}_sample")
        for name, extremum_fn in extremum_fns.items()
    )
    baseline = F.coalesce(
        median_of_sorted(F.col("rest")), _BEAT_SIGNAL.at(F.col("rest_span.start"))
    )
    # Compute window bounds before the join to keep the generated code that loops over samples small enough to compile.
    peaks_with_bounds = peaks.withColumns(
        {
            "signal_start": F.greatest(r - lookback, F.lit(0)),
            "signal_stop": r + lookahead,
        }
    )
    return (
        _join_peaks_to_tiles(peaks_with_bounds.withColumns(spans), tiles, keys)
        .withColumn("signal", _TILE.between(origin, F.col("signal_stop")))
        .withColumns(slices | {"rest": F.sort_array(slices["rest"])})
        .select(
            *peaks.columns,
            "n_samples",
            "signal",
            "signal_start",
            *landmarks,
            baseline.alias("baseline_mv"),
        )
    )


def with_wave_bounds(beats: DataFrame, search: WaveSearch) -> DataFrame:
    """Add `p_onset_sample` and `t_offset_sample` by searching outward from the P and T peaks."""
    p_peak = F.col("p_peak_sample")
    t_peak = F.col("t_peak_sample")
    search_paths = {
        "p_path": F.reverse(
            _BEAT_SIGNAL.between(
                p_peak - samples_in(search.p_onset_search_s), p_peak + 1
            )
        ),
        "t_path": _BEAT_SIGNAL.between(
            t_peak, t_peak + samples_in(search.t_offset_search_s) + 1
        ),
    }
    bounds = {
        "p_onset_sample": p_peak - steps_to_crossing("p_path", search.edge_fraction),
        "t_offset_sample": t_peak + steps_to_crossing("t_path", search.edge_fraction),
    }
    return beats.withColumns(search_paths).withColumns(bounds).drop(*search_paths)


def with_measures(
    beats: DataFrame, search: WaveSearch, limits: IntervalLimits
) -> DataFrame:
    """Add the seven wave measures. QTc uses Bazett's formula; the first beat falls back to the next RR interval."""
    r = F.col("r_sample")
    baseline = F.col("baseline_mv")
    qrs_onset = F.coalesce("q_sample", r)
    rr_interval_s = F.coalesce(r - F.col("previous_r"), F.col("next_r") - r) / F.col(
        "fs_hz"
    )
    qt_ms = samples_to_ms(F.col("t_offset_sample") - qrs_onset)
    st_point = F.col("s_sample") + samples_in(search.st_offset_s)
    last_idx = F.col("n_samples") - 1
    return beats.withColumns(
        {
            "pr_interval_ms": null_if_out_of_range(
                samples_to_ms(qrs_onset - F.col("p_onset_sample")), limits.pr_ms
            ),
            "qrs_duration_ms": null_if_out_of_range(
                samples_to_ms(F.col("s_sample") - F.col("q_sample")), limits.qrs_ms
            ),
            "qt_interval_ms": qt_ms,
            "qtc_ms": null_if_out_of_range(
                qt_ms / F.sqrt(rr_interval_s), limits.qtc_ms
            ),
            "st_elevation_mv": _BEAT_SIGNAL.at(
                F.when(st_point > last_idx, last_idx).otherwise(st_point)
            )
            - baseline,
            "p_amplitude_mv": _BEAT_SIGNAL.at(F.col("p_peak_sample")) - baseline,
            "t_amplitude_mv": _BEAT_SIGNAL.at(F.col("t_peak_sample")) - baseline,
        }
    )


def wave_markers(
    beats: DataFrame, keys: Sequence[str], seconds: tuple[float, float] | None = None
) -> DataFrame:
    """Return the time and amplitude of every detected wave peak, optionally filtered to an inclusive time range."""

    def build_marker(wave: str, position: Column) -> Column:
        amplitude = _BEAT_SIGNAL.at(position)
        return F.struct(
            F.lit(wave).alias("wave_name"),
            position.alias("sample_idx"),
            amplitude.alias(FILTERED),
        )

    markers = F.array(
        *(build_marker(wave, F.col(name)) for wave, name in WAVE_PEAKS.items())
    )
    detected_markers = F.filter(markers, lambda marker: marker.sample_idx.isNotNull())
    time_s = F.col("sample_idx") / F.col("fs_hz")
    return (
        beats.select(*keys, "beat_index", "fs_hz", F.inline(detected_markers))
        .where(time_s.between(*seconds) if seconds else F.lit(True))
        .select(
            *keys,
            "beat_index",
            "wave_name",
            "sample_idx",
            time_s.alias("time_s"),
            FILTERED,
        )
    )


def median_measures(measured_beats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median of each wave measure for every series with at least one measurement."""
    medians = Distribution.of_columns(measured_beats, WAVE_MEASURES, keys).describe(
        {"median": 0.5}
    )
    return medians.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(name)
            for name in WAVE_MEASURES
        )
    )


def _wave_search_extent(search: WaveSearch) -> tuple[Column, Column]:
    """Return the maximum lookback and lookahead of any wave search, in samples. The lookahead includes the peak."""
    lookback_s = max(search.q_search_s, search.p_far_s + search.p_onset_search_s)
    lookahead_s = max(
        search.s_search_s + search.st_offset_s,
        search.t_far_s + search.t_offset_search_s,
    )
    return samples_in(lookback_s) + 1, samples_in(lookahead_s) + 2


def _join_peaks_to_tiles(
    peaks: DataFrame, tiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return tiles.select(*keys, "tile_no", "n_samples", "start", FILTERED).join(
        peaks, [*keys, "tile_no"]
    )
