"""Queries on the table of ECG samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.ecg import (
    analysis,
    beats,
    features,
    filtering,
    leads,
    screening,
)
from tacholab.operators.ecg.analysis import Analysis
from tacholab.operators.ecg.filtering import FILTERED
from tacholab.operators.ecg.screening import LEAD, Signals
from tacholab.operators.ecg.settings import Band, EcgSettings, Notch
from tacholab.plans import ecg_analysis
from tacholab.runtime.scratch import new_scratch_path
from tacholab.sources.outputs import export_csv
from tacholab.sources.tables import read_table, table_path

_SERIES_KEY = ("record_id", LEAD)
_BEAT_KEY = (*_SERIES_KEY, "beat_index")
_DEFAULT_LEADS = ("I", "II", "V5")


def screen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening status per recording and lead, including the reason if the series is unusable."""
    return screening.screen_series(*_load_ecg_tables(spark, data_dir))


def derive_limb_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive leads III, aVR, aVL and aVF from leads I and II."""
    return leads.derive_limb_leads(read_table(spark, data_dir, "ecg_samples"))


def limb_lead_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deviation between recorded and derived limb leads."""
    return leads.limb_lead_consistency(read_table(spark, data_dir, "ecg_samples"))


def bandpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a band-pass filter to each usable series to remove baseline wander and high-frequency noise."""
    return filtering.filtered_samples(
        _load_signals(spark, data_dir), [filtering.band_pass(Band())]
    )


def notch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a notch filter to each usable series to remove powerline interference."""
    return filtering.filtered_samples(
        _load_signals(spark, data_dir), [filtering.mains_notch(Notch())]
    )


def preprocess_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered signal used for all beat analysis."""
    return filtering.filtered_samples(
        _load_signals(spark, data_dir), filtering.cleaning_steps(EcgSettings())
    )


def qrs_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the QRS detector's energy envelope, which has one peak per beat."""
    return analysis.energy_curves(_load_signals(spark, data_dir))


def peak_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy envelope peaks that meet the height and spacing thresholds."""
    _, candidates_df = analysis.find_candidates(_load_signals(spark, data_dir))
    return candidates_df.select(*_SERIES_KEY, "sample_idx", "energy")


def refine_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each candidate with a local peak in the filtered signal. Large shifts mean the search radius is too wide."""
    _, candidates_df = analysis.find_candidates(_load_signals(spark, data_dir))
    return candidates_df.select(*_SERIES_KEY, "sample_idx", "r_sample", "r_mv")


def detect_qrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the R peak of each beat."""
    return analysis.find_peaks(_load_signals(spark, data_dir))


def detector_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare beat counts and heart rate across the default, narrow and wide detector windows."""
    return analysis.compare_detectors(_load_signals(spark, data_dir))


def lead_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement on beat positions between each pair of leads in a recording."""
    signal_analysis = Analysis.of(_load_signals(spark, data_dir), curves=())
    return leads.lead_agreement(signal_analysis.signals.usable, signal_analysis.peaks)


def segment_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a fixed window of the filtered signal around each beat."""
    return Analysis.of(_load_signals(spark, data_dir)).segments().drop("fs_hz")


def mean_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean beat of each series."""
    return Analysis.of(_load_signals(spark, data_dir)).mean_beat()


def beat_shape_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each beat's similarity to its series' mean beat to help identify abnormal or misdetected beats."""
    return Analysis.of(_load_signals(spark, data_dir)).shape_match()


def delineate_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Q, S, P and T landmarks and the baseline of each beat."""
    landmark_columns = (
        "r_sample",
        "q_sample",
        "s_sample",
        "p_peak_sample",
        "t_peak_sample",
    )
    return (
        Analysis.of(_load_signals(spark, data_dir))
        .landmarks()
        .select(*_BEAT_KEY, *landmark_columns, "baseline_mv")
    )


def wave_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P-wave onset and T-wave offset of each beat."""
    return (
        Analysis.of(_load_signals(spark, data_dir))
        .measured_beats()
        .select(*_BEAT_KEY, "p_onset_sample", "t_offset_sample")
    )


def beat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PR, QRS, QT and QTc intervals, ST level, and P and T amplitudes of each beat."""
    return (
        Analysis.of(_load_signals(spark, data_dir))
        .measured_beats()
        .select(*_BEAT_KEY, *beats.WAVE_MEASURES)
    )


def median_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median wave measurements of each series."""
    return Analysis.of(_load_signals(spark, data_dir)).median_intervals()


def wave_markers(
    spark: SparkSession, data_dir: str, seconds: tuple[float, float] | None = None
) -> DataFrame:
    """Return the time and amplitude of each P, Q, R, S and T landmark for annotating signal plots."""
    return beats.wave_markers(
        Analysis.of(_load_signals(spark, data_dir)).landmarks(), _SERIES_KEY, seconds
    )


def time_slice(
    spark: SparkSession,
    data_dir: str,
    seconds: tuple[float, float] | None = (0.0, 10.0),
) -> DataFrame:
    """Return the raw and filtered samples of each usable series within a time range, with peaks flagged."""
    return Analysis.of(
        _load_signals(spark, data_dir), curves=("raw", FILTERED), seconds=seconds
    ).annotated_signal(seconds)


def export_annotated_signal(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Export all raw and filtered samples with their peak flags to CSV and return the exported data.

    The CSV output is about 20 times the size of the sample table, so `compressed` enables gzip by default.
    """
    signal_df = time_slice(spark, data_dir, seconds=None)
    return export_csv(
        signal_df,
        output or new_scratch_path(spark, "export"),
        "annotated_signal",
        compressed,
    )


def export_beat_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each beat's landmarks and measurements to CSV and return the exported data."""
    measurements_df = (
        Analysis.of(_load_signals(spark, data_dir)).measured_beats().drop("baseline_mv")
    )
    return export_csv(
        measurements_df, output or new_scratch_path(spark, "export"), "beat_intervals"
    )


def analyze_ecg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job, which writes each stage's output, and return the 15 exported features per series."""
    paths = (table_path(data_dir, table) for table in ("ecg_samples", "ecg_records"))
    return ecg_analysis.analyze_recordings(
        spark, *paths, new_scratch_path(spark, "analysis")
    ).read_csv("features")


def select_leads(
    spark: SparkSession, data_dir: str, chosen: Sequence[str] = _DEFAULT_LEADS
) -> DataFrame:
    """Unpivot the selected lead columns of the wide-format recordings and return the written sample table."""
    run = ecg_analysis.extract_leads(
        spark,
        table_path(data_dir, "ecg_wide"),
        new_scratch_path(spark, "leads"),
        chosen,
    )
    return run.read_table("samples")


def analyze_chosen_leads(
    spark: SparkSession, data_dir: str, chosen: Sequence[str] = _DEFAULT_LEADS
) -> DataFrame:
    """Return the exported features for the selected leads of each wide-format recording, including missing leads."""
    paths = (table_path(data_dir, table) for table in ("ecg_wide", "ecg_wide_records"))
    return ecg_analysis.analyze_wide(
        spark, *paths, new_scratch_path(spark, "analysis"), chosen
    ).read_csv("features")


def cohort_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's distribution across all recordings, grouped by lead."""
    signal_analysis = Analysis.of(_load_signals(spark, data_dir))
    return features.cohort_summary(
        signal_analysis.features(signal_analysis.measured_beats())
    )


def _load_ecg_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ecg_samples"), read_table(
        spark, data_dir, "ecg_records"
    )


def _load_signals(spark: SparkSession, data_dir: str) -> Signals:
    return Signals.screened(*_load_ecg_tables(spark, data_dir))
