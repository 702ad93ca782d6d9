"""Tests that signal screening filters out unusable series before downstream processing."""

import pytest
from pyspark.sql import functions as F

from tacholab.operators.ecg import screening
from tacholab.operators.ecg.screening import Signals
from tacholab.operators.ecg.tiles import process_tiles


@pytest.mark.parametrize(
    ("n_broadcast", "moved"), [(10, {1: 500}), (1, {1: 500, 3: 100})]
)
def test_unusable_series_are_dropped_longest_first_and_never_tiled(
    spark, monkeypatch, n_broadcast, moved
):
    monkeypatch.setattr(screening, "_BROADCAST_SERIES", n_broadcast)
    recordings_df = spark.sql(
        "FROM VALUES (1L, 500, 250D), (2L, 900, 250D), (3L, 100, NULL) AS t(record_id, n, fs_hz)"
    )
    samples_df = recordings_df.selectExpr(
        "record_id", "'II' AS lead_name", "explode(sequence(0L, n - 1)) AS sample_idx"
    )
    samples_df = samples_df.withColumn(
        "mv", F.when(F.col("record_id") == 2, 0.0).otherwise(F.sin("sample_idx"))
    )
    signals = Signals.screened(samples_df, recordings_df)
    assert (
        dict(signals.samples_worth_moving().groupBy("record_id").count().collect())
        == moved
    )
    assert [
        (tile.record_id, len(tile.raw))
        for tile in process_tiles(signals, [], ["raw"]).collect()
    ] == [(1, 500)]
