"""The fifteen per-series ECG features and their cohort-level summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal
from tacholab.operators.distribution import QUARTILES, Distribution
from tacholab.operators.ecg.beats import WAVE_MEASURES
from tacholab.operators.ecg.rhythm import Beats, heart_rate, time_variability
from tacholab.operators.ecg.screening import LEAD, OK
from tacholab.operators.ecg.settings import Rhythm
from tacholab.operators.ecg.spectrum import band_powers

COUNTS = ("n_beats", "rejected_beats")
RHYTHM_FEATURES = (
    "heart_rate_bpm",
    "mean_rr_ms",
    "sdnn_ms",
    "rmssd_ms",
    "pnn50_pct",
    "lf_hf_ratio",
    *COUNTS,
)
FEATURES = (*RHYTHM_FEATURES, *WAVE_MEASURES)


def rhythm_features(beats: Beats, rhythm: Rhythm = Rhythm()) -> DataFrame:
    """Compute the eight features that depend only on beat positions, for every group with at least one beat."""
    return (
        heart_rate(beats)
        .join(time_variability(beats), beats.keys, "left")
        .join(band_powers(beats, rhythm), beats.keys, "left")
        .select(*beats.keys, *RHYTHM_FEATURES)
    )


def windowed_features(
    beats: Beats, seconds: float = 300.0, rhythm: Rhythm = Rhythm()
) -> DataFrame:
    """Compute heart rate and HRV per time window with an RR interval. Successive differences never span windows."""
    return rhythm_features(beats.in_windows(seconds), rhythm).select(
        *beats.keys,
        "window_no",
        F.col("n_beats").alias("n_intervals"),
        "rejected_beats",
        "mean_rr_ms",
        "heart_rate_bpm",
        "sdnn_ms",
        "rmssd_ms",
        "pnn50_pct",
        "lf_hf_ratio",
    )


def cohort_summary(features: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and quartiles of every feature over each lead's usable series."""
    usable = features.where(F.col("status") == OK)
    expected_rows = (
        usable.select(LEAD)
        .distinct()
        .withColumn("column_name", F.explode(array_literal(FEATURES, "string")))
    )
    return (
        expected_rows.join(
            Distribution.of_columns(usable, FEATURES, [LEAD]).describe(),
            [LEAD, "column_name"],
            "left",
        )
        .select(
            LEAD,
            F.col("column_name").alias("feature"),
            "n",
            "mean_value",
            "std",
            *QUARTILES,
        )
        .fillna({"n": 0})
    )
