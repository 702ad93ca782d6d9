"""Queries on beat annotations from wearable monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.ecg import features, rhythm, spectrum
from tacholab.operators.ecg.rhythm import Beats
from tacholab.sources.tables import read_table


def rr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all RR intervals, flagging implausible ones as invalid."""
    return _load_beats(spark, data_dir).intervals.select(
        "record_id", "rr_index", "r_sample", "rr_ms", "is_valid"
    )


def poincare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of consecutive RR intervals for Poincaré plots."""
    return rhythm.poincare_pairs(_load_beats(spark, data_dir))


def heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beat count, rejected interval count and mean heart rate per recording."""
    heart_rate_df = rhythm.heart_rate(_load_beats(spark, data_dir))
    return _left_join_to_recordings(spark, data_dir, heart_rate_df).fillna(
        0, list(features.COUNTS)
    )


def hrv_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-domain heart rate variability (HRV) metrics per recording: SDNN, RMSSD and pNN50."""
    return _left_join_to_recordings(
        spark, data_dir, rhythm.time_variability(_load_beats(spark, data_dir))
    ).fillna(0, "n_valid")


def resample_rr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each recording's RR intervals onto a uniform 4 Hz grid."""
    return spectrum.resample(_load_beats(spark, data_dir))


def rr_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each recording's RR intervals."""
    return spectrum.power_spectrum(_load_beats(spark, data_dir))


def lf_hf_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low- and high-frequency power and the LF/HF ratio per recording."""
    return _left_join_to_recordings(
        spark, data_dir, spectrum.band_powers(_load_beats(spark, data_dir))
    )


def record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recording with eight rhythm features, comparable to those from the waveform analysis."""
    features_df = features.rhythm_features(_load_beats(spark, data_dir))
    return _left_join_to_recordings(spark, data_dir, features_df).fillna(
        0, list(features.COUNTS)
    )


def hrv_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate and HRV over five-minute windows of each recording."""
    return features.windowed_features(_load_beats(spark, data_dir))


def _load_beats(spark: SparkSession, data_dir: str) -> Beats:
    return Beats.of_monitors(
        read_table(spark, data_dir, "monitor_beats"),
        read_table(spark, data_dir, "ecg_records"),
    )


def _left_join_to_recordings(
    spark: SparkSession, data_dir: str, figures: DataFrame
) -> DataFrame:
    """Left join metrics onto the monitor recordings so that recordings without metrics still get a row."""
    recordings_df = rhythm.beat_only_recordings(
        read_table(spark, data_dir, "ecg_records")
    )
    return recordings_df.select("record_id").join(figures, "record_id", "left")
