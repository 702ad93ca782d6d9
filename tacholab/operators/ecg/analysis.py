"""End-to-end ECG pipeline, from screened samples to per-series features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal
from tacholab.functions.numeric import integer_divide
from tacholab.operators.ecg import beats, detection
from tacholab.operators.ecg.features import (
    COUNTS,
    FEATURES,
    RHYTHM_FEATURES,
    rhythm_features,
)
from tacholab.operators.ecg.filtering import FILTERED, cleaning_steps
from tacholab.operators.ecg.rhythm import Beats, heart_rate
from tacholab.operators.ecg.screening import BLOCK_SAMPLES, OK, Signals
from tacholab.operators.ecg.settings import DETECTOR_PRESETS, Detector, EcgSettings
from tacholab.operators.ecg.tiles import (
    explode_samples,
    core_blocks,
    process_tiles,
    tile_buckets,
)
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import materialize


def energy_curves(signals: Signals, settings: EcgSettings = EcgSettings()) -> DataFrame:
    """Return one row per sample of each usable series with the detector's `slope_energy` and `energy`."""
    curves = ["slope_energy", "energy"]
    steps = [*cleaning_steps(settings), *detection.energy_steps(settings.detector)]
    return explode_samples(process_tiles(signals, steps, curves), signals.keys, curves)


def find_candidates(
    signals: Signals,
    settings: EcgSettings = EcgSettings(),
    curves: Sequence[str] = (),
    detectors: Mapping[str, Detector] | None = None,
    seconds: tuple[float, float] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Filter every usable series and detect its R-peak candidates in one pass.

    Returns the materialized tiles, including `curves`, and the candidates. If `seconds` is given, the curves are
    truncated to what that time range requires.
    """
    steps = [
        *cleaning_steps(settings),
        *detection.proposal_steps(detectors or {"default": settings.detector}),
    ]
    context_samples = beats.required_context_samples(settings) if curves else None
    tiles = process_tiles(
        signals, steps, [*curves, detection.PROPOSALS], context_samples
    )
    if seconds:
        first, last = (F.col("fs_hz") * time_s for time_s in seconds)
        length = F.when(
            F.col("core_stop") >= first, F.least(last + 2, "core_stop") - F.col("start")
        )
        tiles = tiles.withColumns(
            {
                name: F.slice(name, 1, F.greatest(length, F.lit(0)).cast("int"))
                for name in curves
            }
        )
    return detection.store_proposals(
        tiles, signals.keys, tile_buckets(signals) if curves else None
    )


def find_peaks(signals: Signals, settings: EcgSettings = EcgSettings()) -> DataFrame:
    """Return each R peak's `beat_index`, `r_sample` and `r_mv` without materializing the filtered signal."""
    _, candidates = find_candidates(signals, settings)
    return detection.r_peaks(candidates, signals.keys).select(
        *signals.keys, "beat_index", "r_sample", "r_mv"
    )


def compare_detectors(
    signals: Signals,
    detectors: Mapping[str, Detector] = DETECTOR_PRESETS,
    settings: EcgSettings = EcgSettings(),
) -> DataFrame:
    """Return candidate counts, beat counts and heart rate per usable series and detector, filtering only once."""
    keys = [*signals.keys, detection.SETTING]
    _, candidates = find_candidates(signals, settings, detectors=detectors)
    detected_beats = Beats.of_linked(
        detection.r_peaks(candidates, keys), detection.peak_order(keys), settings.rhythm
    )
    count_cols = ["n_candidates", *COUNTS]
    return (
        signals.usable.withColumn(
            detection.SETTING, F.explode(array_literal(list(detectors), "string"))
        )
        .join(
            candidates.groupBy(*keys).agg(F.count("*").alias("n_candidates")),
            keys,
            "left",
        )
        .join(heart_rate(detected_beats), keys, "left")
        .select(*keys, *count_cols, "heart_rate_bpm")
        .fillna(0, count_cols)
    )


@dataclass(frozen=True)
class Analysis:
    """Materialized tiles and R peaks for a collection of series, with methods that derive results from them."""

    signals: Signals
    settings: EcgSettings
    tiles: DataFrame
    peaks: DataFrame

    @classmethod
    def of(
        cls,
        signals: Signals,
        settings: EcgSettings = EcgSettings(),
        curves: Sequence[str] = (FILTERED,),
        seconds: tuple[float, float] | None = None,
    ) -> Analysis:
        """Eagerly filter the signals and detect their R peaks.

        `curves` selects the sample arrays to retain: none for rhythm only, `filtered_mv` for beat morphology, and also
        `raw` for the annotated signal. If `seconds` is given, they only support the annotated signal for that range.
        """
        tiles, candidates = find_candidates(signals, settings, curves, seconds=seconds)
        return cls(
            signals,
            settings,
            tiles,
            materialize(detection.r_peaks(candidates, signals.keys), "peaks"),
        )

    @property
    def keys(self) -> list[str]:
        return list(self.signals.keys)

    def filtered_signal(self) -> DataFrame:
        return explode_samples(
            core_blocks(self.tiles, self.keys, [FILTERED]), self.keys, [FILTERED]
        )

    def segments(self) -> DataFrame:
        return beats.segment_beats(
            self.tiles, self.peaks, self.keys, self.settings.window
        )

    def mean_beat(self) -> DataFrame:
        return beats.mean_beat(self.segments(), self.keys, self.settings.window)

    def shape_match(self) -> DataFrame:
        return beats.shape_match(self.segments(), self.keys, self.settings.window)

    def landmarks(self) -> DataFrame:
        return beats.delineate(self.tiles, self.peaks, self.keys, self.settings.waves)

    def measured_beats(self) -> DataFrame:
        """Return one row per peak with `beat_index`, the seven landmarks, `baseline_mv` and the seven wave measures."""
        waves = self.settings.waves
        measured = beats.with_measures(
            beats.with_wave_bounds(self.landmarks(), waves), waves, self.settings.limits
        )
        return measured.select(
            *self.keys,
            "beat_index",
            *beats.LANDMARKS,
            "baseline_mv",
            *beats.WAVE_MEASURES,
        )

    def rhythm_report(self) -> DataFrame:
        """Return `status`, `fs_hz` and the eight rhythm features per series. Features are null for unusable series."""
        detected_beats = Beats.of_linked(
            self.peaks, detection.peak_order(self.keys), self.settings.rhythm
        )
        default_count = F.when(F.col("status") == OK, 0)
        return (
            self.signals.series.join(
                rhythm_features(detected_beats, self.settings.rhythm), self.keys, "left"
            )
            .withColumns({name: F.coalesce(name, default_count) for name in COUNTS})
            .select(*self.keys, "status", "fs_hz", *RHYTHM_FEATURES)
        )

    def features(self, measured_beats: DataFrame) -> DataFrame:
        """Join the rhythm report with the median wave measures, which are set to null where `mean_rr_ms` is null."""
        has_rhythm = F.col("mean_rr_ms").isNotNull()
        report, medians = run_concurrently(
            self.peaks.sparkSession,
            [
                lambda: materialize(self.rhythm_report(), "rhythm"),
                lambda: beats.median_measures(measured_beats, self.keys),
            ],
        )
        return (
            report.join(medians, self.keys, "left")
            .withColumns(
                {name: F.when(has_rhythm, F.col(name)) for name in beats.WAVE_MEASURES}
            )
            .select(*self.keys, "status", "fs_hz", *FEATURES)
        )

    def median_intervals(self) -> DataFrame:
        """Return `n_beats` and the median wave measures per usable series. Unlike `features`, one beat is enough."""
        return (
            self.signals.usable.select(*self.keys)
            .join(
                self.peaks.groupBy(*self.keys).agg(F.count("*").alias("n_beats")),
                self.keys,
                "left",
            )
            .join(
                beats.median_measures(self.measured_beats(), self.keys),
                self.keys,
                "left",
            )
            .fillna({"n_beats": 0})
        )

    def annotated_signal(
        self, seconds: tuple[float, float] | None = None, own_times: bool = False
    ) -> DataFrame:
        """Return every sample with `time_s`, its `raw` and `filtered` values and an `r_peak` flag.

        `seconds` is an inclusive time range that only filters the output; the analysis covers the whole series. If
        `own_times` is set, `time_s` comes from the input samples instead of being derived from the sampling rate.
        """
        tiles, fs_hz = self.tiles, F.col("fs_hz")
        if seconds:
            start_s, end_s = seconds
            tiles = tiles.where(
                (F.col("core_stop") / fs_hz >= start_s)
                & (F.col("core_start") / fs_hz <= end_s)
            )
        tile_keys = [*self.keys, "tile_no"]
        block_keys = [*self.keys, "block_no"]

        def group_by_block(
            df: DataFrame, index_col: str, *extra_keys: str
        ) -> GroupedData:
            return df.groupBy(
                *self.keys,
                *extra_keys,
                integer_divide(F.col(index_col), BLOCK_SAMPLES).alias("block_no"),
            )

        block_peaks = group_by_block(self.peaks, "r_sample", "tile_no").agg(
            F.collect_list("r_sample").alias("peaks")
        )
        peaks_by_block = F.map_from_entries(
            F.collect_list(F.struct("block_no", "peaks"))
        ).alias("peaks")
        # Materializing the peaks discards their partitioning, so the planner won't shuffle the tiles to match it.
        tiles = tiles.join(
            materialize(
                block_peaks.groupBy(*tile_keys).agg(peaks_by_block), "tile-peaks"
            ),
            tile_keys,
            "left",
        )
        curves = ["raw", FILTERED]
        blocks = core_blocks(
            tiles,
            self.keys,
            curves,
            F.try_element_at("peaks", F.col("block_no")).alias("peaks"),
        )
        if own_times:
            times = F.sort_array(F.collect_list(F.struct("sample_idx", "time_s")))[
                "time_s"
            ].alias("time_s")
            # Force a sort-merge join: sample tables compress so well that their file size could trigger a broadcast.
            blocks = blocks.join(
                group_by_block(self.signals.samples, "sample_idx")
                .agg(times)
                .hint("merge"),
                block_keys,
            )
            curves.append("time_s")
        samples = explode_samples(
            blocks, [*self.keys, "fs_hz", "peaks"], curves
        ).select(
            *self.keys,
            "sample_idx",
            "time_s" if own_times else (F.col("sample_idx") / fs_hz).alias("time_s"),
            "raw",
            F.col(FILTERED).alias("filtered"),
            F.coalesce(
                F.array_contains("peaks", F.col("sample_idx")), F.lit(False)
            ).alias("r_peak"),
        )
        return samples.where(F.col("time_s").between(*seconds)) if seconds else samples
