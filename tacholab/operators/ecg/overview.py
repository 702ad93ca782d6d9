"""Downsampled summaries of recordings that are too long to inspect sample by sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.operators.ecg.screening import has_valid_sampling_rate


def summarize_per_second(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample count, null count, min, max and mean of `mv` per series and `second_no`.

    Series without a valid sampling rate cannot be bucketed by second and produce no rows.
    """
    return (
        samples.where(has_valid_sampling_rate())
        .groupBy(
            *keys, F.floor(F.col("sample_idx") / F.col("fs_hz")).alias("second_no")
        )
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("mv").isNull()).alias("n_missing"),
            F.min("mv").alias("min_mv"),
            F.max("mv").alias("max_mv"),
            F.avg("mv").alias("mean_mv"),
        )
    )
