"""Tests for memory use and data movement in the signal processing pipeline, using synthetic waveforms."""

import csv
import gzip
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tacholab.operators.ecg import filtering, tiles
from tacholab.operators.ecg.analysis import Analysis
from tacholab.operators.ecg.screening import Signals
from tacholab.operators.ecg.settings import Notch
from tacholab.operators.reshape import small_table
from tacholab.plans import ecg_analysis
from tacholab.queries import waveforms
from tacholab.sources import wfdb


def make_spike_signals(spark, n_series, length):
    """Build series with a narrow spike every 200 samples and a slight linear trend that makes each value unique."""
    idx_expr = f"id % {length}"
    mv_expr = f"exp(-pow({idx_expr} % 200 - 100, 2) / 8) + id / 1e8 AS mv"
    select_exprs = (
        f"id div {length} AS record_id",
        "'II' AS lead_name",
        f"{idx_expr} AS sample_idx",
        mv_expr,
    )
    recordings = spark.range(n_series).selectExpr("id AS record_id", "250D AS fs_hz")
    return Signals.screened(
        spark.range(n_series * length).selectExpr(*select_exprs), recordings
    )


def test_arrow_batch_size_is_bounded_regardless_of_tiles_per_task(spark, monkeypatch):
    signals = make_spike_signals(spark, 100, 20_001)
    original_map_in_arrow = type(signals.samples).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3_800_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(signals.samples), "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert (
        filtering.filtered_samples(signals, [filtering.mains_notch(Notch())]).count()
        == 100 * 20_001
    )


@pytest.mark.parametrize("broadcast_blocks", [0, 1000])
def test_tiling_preserves_samples_across_batch_and_span_boundaries(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(tiles, "_BROADCAST_LAYOUT_BLOCKS", broadcast_blocks)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    signals = make_spike_signals(spark, 2, 150_001)
    tiles_df = tiles.process_tiles(signals, [], ["raw"], context=F.lit(2000))
    actual_df = tiles.explode_samples(tiles_df, signals.keys, ["raw"]).distinct()
    assert (
        actual_df.toArrow().sort_by("raw").columns
        == signals.samples.toArrow().sort_by("mv").columns
    )


def test_decode_partition_count_scales_with_upload_size(spark, monkeypatch):
    monkeypatch.setattr(wfdb, "_BYTES_PER_TASK", 100)
    monkeypatch.setattr(wfdb, "_VALUES_PER_PIECE", 10)
    rows = [
        (1, "a.hea", b"a 1 250 1000\na.dat 16 200 12 0 0 0 0 II"),
        (2, "a.dat", bytes(2000)),
    ]
    files = small_table(
        spark, rows, "file_id bigint, file_name string, file_content binary"
    )
    samples = wfdb.read_samples(
        wfdb.read_recordings(
            files.withColumn("received_at", F.timestamp_seconds("file_id"))
        )
    )
    assert (samples.count(), samples.rdd.getNumPartitions()) == (1000, 20)


def test_joining_peaks_to_large_tile_table_does_not_shuffle_curves(
    spark, no_broadcasts, monkeypatch, capsys
):
    signals = make_spike_signals(spark, 2, 30_001)
    curves = ("raw", filtering.FILTERED)
    baseline_analysis = Analysis.of(signals, curves=curves)
    monkeypatch.setattr(tiles, "_BLOCKS_PER_TASK", 10)
    large_analysis = Analysis.of(signals, curves=curves)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    for get_result in (
        Analysis.annotated_signal,
        Analysis.segments,
        Analysis.measured_beats,
    ):
        get_result(large_analysis).explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        assert shuffle_inputs and filtering.FILTERED not in "".join(shuffle_inputs)
        assert (
            sorted(get_result(large_analysis).collect())
            == sorted(get_result(baseline_analysis).collect())
            != []
        )


def test_filtered_signal_stores_sample_indices_compactly(spark, tmp_path):
    signals = make_spike_signals(spark, 1, 30_001)
    paths = [str(tmp_path / name) for name in ("samples", "rates", "output")]
    signals.samples.write.parquet(paths[0])
    signals.series.select("record_id", "fs_hz").write.parquet(paths[1])
    ecg_analysis.analyze_recordings(spark, *paths)
    files = [
        pq.ParquetFile(path)
        for path in tmp_path.glob("output/*/filtered_signal/*.parquet")
    ]
    row_groups = [
        file.metadata.row_group(group_no)
        for file in files
        for group_no in range(file.num_row_groups)
    ]
    assert (
        sum(row_group.column(2).total_compressed_size for row_group in row_groups)
        < 3000
    )
    assert sorted(
        idx for file in files for idx in file.read().column(2).to_pylist()
    ) == list(range(30_001))


def test_annotated_signal_is_exported_as_compressed_csv_with_header(
    spark, odd_dir, tmp_path
):
    n_rows = waveforms.export_annotated_signal(spark, odd_dir, str(tmp_path)).count()
    csv_texts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.rglob("part-*.csv.gz")
    ]
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in csv_texts]
    assert {",".join(rows[0]) for rows in parts} == {
        "record_id,lead_name,sample_idx,time_s,raw,filtered,r_peak"
    }
    assert sum(len(rows) - 1 for rows in parts) == n_rows
