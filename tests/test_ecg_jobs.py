"""Tests for ECG tiling, physiological plausibility and job outputs."""

import struct
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tacholab.operators.ecg import (
    analysis,
    detection,
    filtering,
    leads,
    spectrum,
    tiles,
)
from tacholab.operators.ecg.rhythm import Beats
from tacholab.operators.ecg.screening import Signals
from tacholab.operators.ecg.settings import (
    Band,
    BeatWindow,
    Detector,
    EcgSettings,
    Notch,
    Rhythm,
    WaveSearch,
)
from tacholab.operators.reshape import small_table
from tacholab.operators.schema import SchemaError
from tacholab.plans import ecg_analysis, ecg_uploads
from tacholab.sources import wfdb
from tacholab.sources.tables import read_table, table_path
from tests import odd_tables
from tests.brute_force import files, waveforms
from tests.compare import assert_same_rows


def load_lead_ii(spark, data_dir, record_id, settings=EcgSettings()):
    """Return lead II of a recording as screened signals and as a list of sample values."""
    samples_df = read_table(spark, data_dir, "ecg_samples").where(
        f"record_id = {record_id} AND lead_name = 'II'"
    )
    values = samples_df.distinct().orderBy("sample_idx").toArrow()["mv"].to_pylist()
    return (
        Signals.screened(
            samples_df, read_table(spark, data_dir, "ecg_records"), settings=settings
        ),
        values,
    )


def test_long_series_is_filtered_in_tiles_with_filter_dependent_overlap(spark, odd_dir):
    signals, values = load_lead_ii(spark, odd_dir, odd_tables.LONG_RECORD)
    tile_counts = []
    for band in (Band(), Band(low_hz=0.3, high_hz=20.0, order=5)):
        tile_counts.append(
            tiles.process_tiles(signals, [filtering.band_pass(band)], []).count()
        )
        filtered = (
            filtering.filtered_samples(signals, [filtering.band_pass(band)])
            .toArrow()
            .sort_by("sample_idx")
        )
        expected = waveforms.apply_bandpass_filter(
            values, 125.0, band.low_hz, band.high_hz, band.order
        )
        np.testing.assert_allclose(
            filtered["filtered_mv"], expected, rtol=0, atol=1e-11
        )
    assert tile_counts[0] > tile_counts[1] > 2


def test_peak_suppression_across_spans_converges_in_multiple_passes(
    spark, odd_dir, monkeypatch
):
    passes = []
    run_pass = detection._thin_across_tiles
    monkeypatch.setattr(detection, "_TILES_PER_SPAN", 1)
    monkeypatch.setattr(
        detection,
        "_thin_across_tiles",
        lambda *args: passes.append(1) or run_pass(*args),
    )
    signals, values = load_lead_ii(spark, odd_dir, odd_tables.SWELLING_RECORD)
    _, candidates_df = analysis.find_candidates(signals)
    actual = sorted(row.sample_idx for row in candidates_df.collect())
    assert actual == list(waveforms.Series(values, 125.0, 60.0).candidates())
    assert len(passes) > 1


def test_analysis_job_detects_synthetic_beats_and_writes_every_stage(spark, tmp_path):
    signal, beat_times = odd_tables.make_synthetic_ecg(30, 250, seed=3)
    samples = [
        {"record_id": 1, "lead_name": "II", "sample_idx": i, "mv": mv}
        for i, mv in enumerate(signal)
    ]
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_samples=samples, ecg_records=[{"record_id": 1, "fs_hz": 250.0}]
    )
    settings = EcgSettings(window=BeatWindow(0.1, 0.2), rhythm=Rhythm(max_bpm=75))
    paths = (table_path(data_dir, table) for table in ("ecg_samples", "ecg_records"))
    run = ecg_analysis.analyze_recordings(
        spark, *paths, str(tmp_path / "out"), settings
    )

    peaks = np.sort(run.read_table("peaks").toArrow()["r_sample"])
    assert peaks / 250 == pytest.approx(beat_times, abs=0.03)
    assert run.read_table("filtered_signal").count() == len(signal)
    assert run.read_table("segments").select(F.size("wave")).distinct().collect() == [
        (25 + 50,)
    ]
    offsets_df = run.read_table("beats").agg(
        *(F.median(F.col(f"{w}_peak_sample") - F.col("r_sample")) / 250 for w in "pt")
    )
    assert tuple(offsets_df.first()) == pytest.approx((-0.18, 0.26), abs=0.01)
    features = run.read_csv("features").first()
    assert features.rejected_beats == (np.diff(peaks) < 200).sum() > 0
    assert 68 < features.heart_rate_bpm < 75


def test_slow_and_fast_rr_modulation_map_to_lf_and_hf_bands(spark):
    def make_beats(record_id, modulation_hz):
        times = accumulate(
            range(600),
            lambda time, _: time
            + 0.8
            + 0.04 * np.sin(2 * np.pi * modulation_hz * time),
        )
        return [(record_id, round(time * 1000)) for time in times]

    records = [(1, "beats", 1000.0), (2, "beats", 1000.0)]
    beats = Beats.of_monitors(
        small_table(
            spark,
            make_beats(1, 0.1) + make_beats(2, 0.25),
            "record_id bigint, r_sample bigint",
        ),
        small_table(
            spark, records, "record_id bigint, record_kind string, fs_hz double"
        ),
    )
    ratios = dict(
        spectrum.band_powers(beats).select("record_id", "lf_hf_ratio").collect()
    )
    assert ratios[1] > 100 and ratios[2] < 0.01


def test_select_leads_raises_schema_error_naming_missing_column(spark, odd_dir):
    with pytest.raises(SchemaError, match="lead_v9"):
        leads.select_leads(read_table(spark, odd_dir, "ecg_wide"), ["aVR", "V9"])


def test_notch_state_propagates_across_tiles_when_ringing_exceeds_tile_length(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filtering, "_LONGEST_NOTCH_OVERLAP", 20_000)
    sampling_rates = {1: 100.01, 2: 125.0}
    signal = odd_tables.make_synthetic_ecg(410, 100, seed=6)[0][: 20 * 2048 + 3]
    signal = (
        signal + 0.3 * np.cos(2 * np.pi * 50 / 100.01 * np.arange(len(signal)))
    ).tolist()
    samples = [
        {"record_id": n, "lead_name": "I", "sample_idx": i, "mv": v}
        for n in sampling_rates
        for i, v in enumerate(signal)
    ]
    records = [{"record_id": n, "fs_hz": fs} for n, fs in sampling_rates.items()]
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_samples=samples, ecg_records=records
    )
    signals = Signals.screened(
        *(
            read_table(spark, data_dir, table)
            for table in ("ecg_samples", "ecg_records")
        )
    )

    cleaning_steps = filtering.cleaning_steps(EcgSettings())
    assert tiles.tile_layout(signals, cleaning_steps).where("record_id = 1").count() > 4
    for steps in ([filtering.mains_notch(Notch())], cleaning_steps):
        filtered_pdf = (
            filtering.filtered_samples(signals, steps)
            .toPandas()
            .sort_values("sample_idx")
        )
        for record_id, record_pdf in filtered_pdf.groupby("record_id"):
            notch_input = (
                waveforms.apply_bandpass_filter(signal, sampling_rates[record_id])
                if len(steps) == 2
                else signal
            )
            expected = waveforms.apply_notch_filter(
                notch_input, sampling_rates[record_id], 50.0
            )
            np.testing.assert_allclose(
                record_pdf["filtered_mv"], expected, rtol=0, atol=1e-9
            )


def test_analyzes_selected_leads_of_ingested_recordings(spark, odd_dir, tmp_path):
    ingest_run = ecg_uploads.ingest_wfdb(
        spark, table_path(odd_dir, "ecg_record_files"), f"{tmp_path}/ingested"
    )
    paths = (
        ingest_run.path("samples"),
        ingest_run.path("recordings"),
        f"{tmp_path}/analysed",
    )
    features_df = ecg_analysis.analyze_recordings(
        spark, *paths, leads=["II", "V9"]
    ).read_csv("features")
    all_lead_rows = files.wfdb_results(odd_dir)["analyze_wfdb_uploads"]
    assert_same_rows(
        features_df.where("status != 'no_lead'"),
        [row for row in all_lead_rows if row["lead_name"] == "II"],
    )
    assert features_df.count() == 2 * len({row["record_name"] for row in all_lead_rows})


def test_validates_empty_and_uppercase_wfdb_files_in_directory(spark, tmp_path):
    header_template = "r 1 500 2\n{} 16 1000/mV 16 0 0 0 0 II\n"
    headers = {
        "a.hea": "",
        "b.hea": header_template.format("b.dat"),
        "C.HEA": header_template.format("C.DAT"),
    }
    for name, content in (headers | {"b.dat": "", "C.DAT": "wxyz"}).items():
        (tmp_path / name).write_text(content)
    status_df = ecg_uploads.read_wfdb(spark, str(tmp_path)).select(
        "record_name", "status"
    )
    assert dict(status_df.collect()) == {"a": "bad_header", "b": "truncated", "C": "ok"}


def test_wfdb_decoding_in_small_chunks_matches_reference(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(wfdb, "_VALUES_PER_PIECE", 50)
    run = ecg_uploads.ingest_wfdb(
        spark, table_path(odd_dir, "ecg_record_files"), str(tmp_path)
    )
    expected = files.wfdb_results(odd_dir)
    assert_same_rows(
        run.read_table("samples"), expected["ingest_wfdb"], absolute=0, relative=0
    )
    unreadable = [
        row for row in expected["validate_wfdb_records"] if row["status"] != "ok"
    ]
    assert_same_rows(run.read_csv("unreadable"), unreadable)


def test_pairs_and_decodes_wfdb_files_in_directory(spark, tmp_path):
    (tmp_path / "r1.hea").write_text("r1 1 500 2\nr1.mat 16+24 1000/mV 16 0 0 0 0 II\n")
    (tmp_path / "r1.mat").write_bytes(bytes(24) + struct.pack("<2h", 250, -1000))
    samples_df = wfdb.read_samples(ecg_uploads.read_wfdb(spark, str(tmp_path)))
    assert sorted(samples_df.collect()) == [
        ("r1", "II", 0, 500.0, 0.0, 0.25),
        ("r1", "II", 1, 500.0, 0.002, -1.0),
    ]


def test_csv_directory_export_preserves_source_timestamps(spark, tmp_path):
    signal = odd_tables.make_synthetic_ecg(5, 200, seed=4)[0].tolist()
    times = [round(100 + i / 200, 3) for i in range(len(signal))]
    (tmp_path / "trace.csv").write_text(
        "II,t\n" + "\n".join(f"{mv},{time}" for mv, time in zip(signal, times))
    )
    (tmp_path / "untimed.csv").write_text("II\n1\n")
    run = ecg_uploads.analyze_csv(
        spark, str(tmp_path), str(tmp_path / "out"), time_column="t"
    )

    annotated_pdf = run.read_csv("annotated_signal").orderBy("sample_idx").toPandas()
    assert (
        annotated_pdf["time_s"].tolist() == times
        and annotated_pdf["raw"].tolist() == signal
    )
    peaks = sorted(row.r_sample for row in run.read_csv("beat_intervals").collect())
    assert annotated_pdf.index[annotated_pdf["r_peak"]].tolist() == peaks
    assert run.read_csv("features").select("fs_hz", "n_beats").collect() == [
        (200.0, len(peaks))
    ]
    assert run.read_csv("unreadable").drop("file_id").collect() == [
        ("untimed.csv", "no_time_column")
    ]


@pytest.mark.parametrize(
    ("settings", "change"),
    [
        (Band(), {"low_hz": 50.0}),
        (Band(), {"order": 0}),
        (Detector(), {"min_distance_s": -1.0}),
        (WaveSearch(), {"p_near_s": 0.28, "p_far_s": 0.1}),
        (Rhythm(), {"min_bpm": 300.0}),
    ],
)
def test_invalid_settings_raise_value_error(settings, change):
    with pytest.raises(ValueError):
        replace(settings, **change)
