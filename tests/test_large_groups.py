"""Tests that window, rank, quantile and join results are unchanged when a group is split across partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tacholab.operators import ordered
from tacholab.operators.distribution import Distribution
from tacholab.operators.ecg import leads
from tacholab.operators.reshape import small_table
from tacholab.operators.skew import salted_join
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a hot key with closely spaced distinct values, a key with many ties, and two tiny groups."""
    rng = np.random.default_rng(0)
    groups = {
        "hot": 1e9 + rng.random(400),
        "tied": rng.integers(0, 3, 200),
        "pair": [1, 4],
        "one": [-7],
    }
    rows = [
        (key, position, float(x))
        for key, values in groups.items()
        for position, x in enumerate(values)
    ]
    return small_table(spark, rows, "key string, place bigint, x double").repartition(4)


def test_cross_partition_windows_match_standard_windows(skewed):
    x = F.col("x")
    window_functions = {
        "position": ordered.row_index(),
        "before": ordered.prefix_sum(x),
        "previous": ordered.lag_value(x),
        "following": ordered.lead_value(x),
        "first": ordered.first(x),
        "highest": ordered.group_aggregate(F.max, x),
    }
    # Use unevenly sized partitions with non-contiguous IDs.
    df = skewed.withColumn("part", F.floor(F.sqrt("place")) * 3)
    actual_df, expected_df = (
        ordered.OrderedGroups(["key"], ["place"], partition_col).look(
            df, **window_functions
        )
        for partition_col in ("part", None)
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_hot_key_quantiles_are_exact_with_bounded_partition_size(skewed, tiny_tasks):
    quantiles = {
        "lowest": 0.0,
        "low": 0.05,
        "middle": 0.5,
        "high": 0.75,
        "highest": 1.0,
    }
    distribution = Distribution.of(skewed, ["key"], "x")
    expected = [
        {
            "key": key,
            "n": len(x),
            "mean_value": x.mean(),
            "min_value": x.min(),
            "max_value": x.max(),
        }
        | {"std": x.std() if len(x) > 1 else None}
        | {name: x.quantile(quantile) for name, quantile in quantiles.items()}
        for key, x in skewed.toPandas().groupby("key")["x"]
    ]
    assert_same_rows(
        distribution.describe(quantiles), expected, absolute=1e-6, relative=0
    )
    assert (
        distribution.frequencies.groupBy(ordered.PARTITION_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 80
    )
    assert (
        distribution.beside(distribution.describe()).count() == distribution.n_entries
    )


def test_hot_key_ranks_are_consecutive_with_ties_broken(skewed, tiny_tasks):
    sorted_pdf = skewed.toPandas().sort_values(["x", "place"], ascending=[False, True])
    expected = pd.DataFrame(
        sorted_pdf.assign(rank=sorted_pdf.groupby("key").cumcount() + 1)
    ).to_dict("records")
    assert_same_rows(
        ordered.with_rank(
            skewed, ["key"], "x", "place", "rank", at_most=len(sorted_pdf)
        ),
        expected,
    )


def test_salted_join_matches_standard_join_and_distributes_hot_key(
    skewed, tiny_tasks, unmerged_shuffles
):
    counts_df = skewed.where(F.col("key") != "one").groupBy("key").count()
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(skewed, counts_df, "key", "count", "place", how),
            skewed.join(counts_df, "key", how),
        )
    key_partitions = (
        salted_join(skewed, counts_df, "key", "count", "place")
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_select_leads_on_long_recording_matches_with_and_without_broadcast(
    spark, tiny_tasks, monkeypatch
):
    rows = [(1, n, None if n else 0.5, float(n), "x", 7) for n in range(300)] + [
        (2, 0, None, 1.0, "x", 7)
    ] * 2
    schema = "record_id bigint, sample_idx bigint, lead_i double, lead_ii double, salt string, n_rows bigint"
    expected = [
        {"record_id": record_id, "lead_name": lead, "sample_idx": sample_idx, "mv": mv}
        for record_id, sample_idx, lead_i, lead_ii, *_ in set(rows)
        for lead, mv in (("I", lead_i), ("II", lead_ii))
        if (record_id, lead) != (2, "I")
    ]
    for broadcast_threshold in (2, 1):
        monkeypatch.setattr(leads, "_BROADCAST_RECORDINGS", broadcast_threshold)
        assert_same_rows(
            leads.select_leads(small_table(spark, rows, schema), ["I", "II"]), expected
        )


def test_deduplicates_samples_with_bounded_partition_size(spark, tiny_tasks):
    wide_df = spark.range(400).selectExpr(
        "id AS record_id", "0L AS sample_idx", "1D AS lead_i", "2D AS lead_ii"
    )
    samples_pdf = (
        leads.select_leads(wide_df.union(wide_df), ["I", "II"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(samples_pdf) == 800 and samples_pdf["task"].value_counts().max() <= 80
