"""Tests for scratch storage, published outputs and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tacholab.operators.reshape import small_table
from tacholab.runtime import scratch
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.storage import Location
from tacholab.sources import incremental
from tacholab.sources.outputs import (
    get_latest_finished_run,
    export_csv,
    publish_table,
    start_run,
)
from tests.compare import assert_same_rows

SCHEMA = "shelf bigint, slot bigint, label string"


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_table() -> Location:
        path = scratch.new_scratch_path(spark, "numbers")
        spark.range(3).write.parquet(path)
        return Location(spark, path)

    unscoped_location = write_scratch_table()
    with scratch.scratch_scope(spark):
        (scoped_location,) = run_concurrently(spark, [write_scratch_table])
        assert scoped_location.exists()
    assert unscoped_location.path.startswith(scratch.get_shared_folder(spark))
    assert unscoped_location.exists() and not scoped_location.exists()


def test_rerun_replaces_output_only_after_completion(spark, tmp_path):
    output_dir = str(tmp_path)
    assert get_latest_finished_run(spark, output_dir) is None
    publish_table(spark.range(1), output_dir, "numbers")
    start_run(spark, output_dir).write_table("numbers", spark.range(2))
    assert get_latest_finished_run(spark, output_dir).read_table("numbers").count() == 1
    publish_table(spark.range(3), output_dir, "numbers")
    assert get_latest_finished_run(spark, output_dir).read_table("numbers").count() == 3


def test_csv_export_round_trips_exactly(spark, tmp_path):
    texts = [None, "", " ", " padded ", 'a,"b"', "two\nlines", "a\r\nb", "a\r"]
    texts += ["#1", "back\\slash\\", "null", "\U0001fac0"]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        float("nan"),
        float("inf"),
    ]
    rows = [(text, number, number is None) for text in texts for number in numbers]
    df = small_table(spark, rows, "text string, number double, flag boolean")
    assert_same_rows(export_csv(df, str(tmp_path), "rows"), df, absolute=0, relative=0)


def test_keyed_table_matches_reference_dict_after_upserts_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_SEGMENTS", 3)
    table = incremental.KeyedTable(spark, str(tmp_path), SCHEMA, ["shelf", "slot"])
    assert table.read().isEmpty()
    expected = {}
    for batch_id, n_slots in enumerate([9, 2, 3, 1, 0, 4, 2]):
        shelf = batch_id % 2
        rows = [(shelf, slot, f"step {batch_id}") for slot in range(n_slots)]
        if batch_id in (2, 4):
            expected = {key: row for key, row in expected.items() if key[0] != shelf}
            table.replace_groups(
                small_table(spark, [(shelf,)], "shelf bigint"),
                small_table(spark, rows, SCHEMA),
                batch_id,
            )
        else:
            table.commit(small_table(spark, rows, SCHEMA), batch_id)
        expected |= {row[:2]: row for row in rows}
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.values())
    assert table.has_batch(6) and not table.has_batch(7)
    unused_folders = {
        Path(folder).name
        for folder in incremental.list_unused_folders(spark, str(tmp_path))
    }
    assert len(unused_folders) >= 4 and not unused_folders & {
        Path(file).parent.parent.name for file in table.read().inputFiles()
    }


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = incremental.AppendTable(spark, str(tmp_path), SCHEMA, ["shelf"])
    df = spark.range(4).select(
        F.col("id").alias("shelf"), F.col("id").alias("slot"), F.lit("x").alias("label")
    )
    table.commit(df, 0)
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            df.withColumn(
                "label",
                F.when(F.col("shelf") < 3, "y").otherwise(F.raise_error("stopped")),
            ),
            1,
        )
    assert table.read().count() == 4 and not table.has_batch(1)
    table.commit(df, 1)
    assert (
        table.lookup(small_table(spark, [(1,), (3,), (3,)], "shelf bigint")).count()
        == 4
    )


def test_sparse_key_lookup_scans_bounded_rows_as_table_grows(spark, tmp_path):
    def count_scanned_rows(n_slots: int) -> int:
        table = incremental.AppendTable(
            spark, f"{tmp_path}/{n_slots}", SCHEMA, ["shelf", "slot"]
        )
        column_exprs = (
            f"id div {n_slots} AS shelf",
            f"id % {n_slots} + id div {n_slots} % 7 * 50000 AS slot",
            "'' AS label",
        )
        table.commit(spark.range(1000 * n_slots).selectExpr(*column_exprs))
        keys_df = spark.range(1000).selectExpr(
            "id AS shelf", f"{n_slots} - 2 + id % 7 * 50000 AS slot"
        )
        result_df = table.lookup(keys_df, onwards="slot")
        assert len(result_df.collect()) == 2000
        scan = (
            result_df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
            .head()
        )
        return scan.metrics().apply("numOutputRows").value()

    assert (
        count_scanned_rows(15_000)
        < 1.1 * count_scanned_rows(5000)
        < 3 * 1000 * incremental._PAGE_ROWS
    )


@pytest.mark.parametrize("max_ranges", [3, 1000])
def test_range_lookup_returns_all_matching_keys(
    spark, tmp_path, monkeypatch, max_ranges
):
    monkeypatch.setattr(incremental, "_PAGE_ROWS", 2)
    monkeypatch.setattr(incremental, "_MAX_RANGES", max_ranges)
    rows = [
        (0, slot, label)
        for label in ("", "a'b", "a\\", "é", "Z", "${x}")
        for slot in (-(2**63), *range(30))
    ]
    table = incremental.AppendTable(spark, str(tmp_path), SCHEMA, ["label", "slot"])
    expected = rows[::13]
    table.commit(small_table(spark, rows, SCHEMA))
    keys_df = small_table(spark, [*expected, (0, 1, None)], SCHEMA).select(
        "label", "slot"
    )
    assert sorted(table.lookup(keys_df).collect()) == sorted(expected)


def test_dense_key_lookup_uses_few_range_predicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "_PAGE_ROWS", 10)
    table = incremental.AppendTable(spark, str(tmp_path), SCHEMA, ["shelf"])
    table.commit(
        spark.range(4000).selectExpr("id AS shelf", "0L AS slot", "'' AS label")
    )
    result_df = table.lookup(spark.range(0, 4000, 5).toDF("shelf"))
    assert sorted(row.shelf for row in result_df.collect()) == list(range(0, 4000, 5))
    assert 0 < result_df._jdf.queryExecution().analyzed().toString().count(" >= ") < 20
