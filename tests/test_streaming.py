"""Each streaming job matches its batch result, regardless of arrival order or where it is interrupted."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tacholab.operators.listings.columns import RAW_COLUMNS
from tacholab.operators.pricing.split import Split
from tacholab.queries.listings import build_features
from tacholab.queries.pricing import save_model
from tacholab.queries.waveforms import detect_qrs
from tacholab.sources import incremental
from tacholab.sources.incremental import AppendTable
from tacholab.sources.outputs import Run, get_latest_finished_run
from tacholab.sources.tables import read_table, stream_table, table_path
from tacholab.streaming import ecg
from tacholab.streaming.ecg import (
    BeatDetectionJob,
    MinuteHeartRateJob,
    WfdbIngestionJob,
)
from tacholab.streaming.listings import (
    DailyPricesJob,
    ListingFileIngestionJob,
    PricePredictionJob,
    StockByMakeJob,
)
from tests import odd_tables
from tests.brute_force import files, pricing, waveforms
from tests.compare import assert_same_rows, run_sql_statement


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Provide a function that runs a new job instance after each input batch and returns the last instance.

    With `crash_after`, the last batch is first attempted by a job that fails just after committing that table.
    """
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()
    original_finish = Run.finish

    def run_batches(table, batches, make_job, crash_after=None):
        def finish_then_crash(output_run, **metadata):
            original_finish(output_run, **metadata)
            if Path(output_run.output.path).name == crash_after:
                raise OSError("power cut")

        for batch_no, rows in enumerate(batches, 1):
            pq.write_table(
                odd_tables.to_arrow_table(table, rows),
                input_dir / f"{batch_no}.parquet",
            )
            if crash_after and batch_no == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Run, "finish", finish_then_crash)
                    make_job(store_dir).run(stream_table(spark, str(input_dir), table))
            job = make_job(store_dir)
            job.run(stream_table(spark, str(input_dir), table))
        return job

    return run_batches


def shuffle_and_split(data_dir, table):
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    random.Random(2).shuffle(rows)
    return rows[::2], rows[1::2]


def test_daily_prices_assign_late_rows_to_their_utc_event_date(spark, odd_dir, feed):
    job = feed(
        "listings",
        shuffle_and_split(odd_dir, "listings"),
        lambda store: DailyPricesJob(spark, store),
        "days",
    )
    assert_same_rows(job.result(), run_sql_statement("daily_prices", odd_dir))


def test_listing_file_ingestion_deduplicates_records(
    spark, odd_dir, feed, tiny_csv_pieces
):
    first, second = shuffle_and_split(odd_dir, "listing_files")
    expected = files.listing_file_results(odd_dir)
    rejected = {
        row["file_id"]: row["status"]
        for row in expected["validate_listing_files"]
        if row["status"] != "ok"
    }
    duplicates = [
        file | {"file_id": file["file_id"] + 100}
        for file in first
        if file["file_id"] not in rejected
    ]
    job = feed(
        "listing_files",
        [first, second + duplicates],
        lambda store: ListingFileIngestionJob(spark, store),
    )
    assert_same_rows(
        job.result().select(*RAW_COLUMNS), expected["load_and_clean_files"]
    )
    assert job.result().where("NOT log_price <=> ln(selling_price)").isEmpty()
    assert sorted(job.rejected_files().select("file_id", "status").collect()) == sorted(
        rejected.items()
    )


def test_stock_totals_recover_from_crash_between_commits(spark, odd_dir, feed):
    updates = odd_tables.listing_updates()
    listings = read_table(spark, odd_dir, "listings")
    batches = [updates[:8], updates[8:]]
    job = feed(
        "listing_updates",
        batches,
        lambda store: StockByMakeJob(spark, store, listings),
        "totals",
    )
    prices_by_make = defaultdict(list)
    for row in filter(
        None,
        map(
            files.cleaned,
            run_sql_statement("merge_listing_updates", odd_dir).to_pylist(),
        ),
    ):
        prices_by_make[row["make"]].append(row["selling_price"])
    expected = [
        {
            "make": make,
            "n": len(prices),
            "total_price": sum(prices),
            "mean_price": sum(prices) / len(prices),
        }
        for make, prices in prices_by_make.items()
        if make is not None
    ]
    assert "Brief" not in prices_by_make
    assert_same_rows(job.result(), expected, relative=1e-14)


def test_each_price_request_gets_exactly_one_response(spark, odd_dir, feed):
    model = save_model(Split.of(build_features(spark, odd_dir)), "linear_regression")
    first, second = shuffle_and_split(odd_dir, "price_requests")
    job = feed(
        "price_requests",
        [first, second + first],
        lambda store: PricePredictionJob(spark, store, model),
    )
    assert_same_rows(job.result(), pricing.model_results(odd_dir)["predict_price"])


def test_late_beats_update_their_minute_and_the_next(spark, odd_dir, feed):
    beats = odd_tables.make_monitor_marks()[1]
    recordings = read_table(spark, odd_dir, "ecg_records")
    # Delay some whole minutes and the ends of others. The minutes that follow them receive no new beats.
    batches = [
        [beat for beat in beats if (beat["r_sample"] % 420_000 > 335_000) == late]
        for late in (False, True)
    ]
    batches[1] += batches[0][:50]
    job = feed(
        "monitor_beats",
        batches,
        lambda store: MinuteHeartRateJob(spark, store, recordings),
        "minutes",
    )
    assert_same_rows(job.result(), run_sql_statement("minute_heart_rate", odd_dir))


@pytest.mark.parametrize("crash_after", ["tiles", "series", "samples"])
def test_peaks_are_added_after_backfill_and_removed_for_invalidated_series(
    spark, tmp_path, feed, crash_after
):
    def make_rows(lead, values, start=0):
        return [
            {"record_id": 1, "lead_name": lead, "sample_idx": i, "mv": mv}
            for i, mv in enumerate(values, start)
        ]

    trace = odd_tables.make_synthetic_ecg(8, 250, seed=5)[0]
    first = (
        make_rows("I", trace)
        + make_rows("II", trace[500:], 500)
        + make_rows("V1", trace)
        + make_rows("V2", trace)
    )
    second = (
        make_rows("II", trace[:600])
        + make_rows("V1", [None], 2000)
        + make_rows("V2", trace[:400] * 5, 2000)
    )
    record_rows = [{"record_id": 1, "fs_hz": 250.0}]
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_samples=first + second, ecg_records=record_rows
    )
    recordings = read_table(spark, data_dir, "ecg_records")
    job = feed(
        "ecg_samples",
        [first, second],
        lambda store: BeatDetectionJob(spark, store, recordings),
        crash_after,
    )
    expected = waveforms.table_results(data_dir)["detect_qrs"]
    assert {row["lead_name"] for row in expected} == {"I", "II", "V2"}
    assert_same_rows(job.result(), expected)


@pytest.fixture
def rows_read(monkeypatch):
    """Record the row count returned by each `AppendTable.lookup` call, keyed by table name."""
    row_counts = defaultdict(list)
    original_lookup = AppendTable.lookup

    def lookup_spy(table, *args, **kwargs):
        df = original_lookup(table, *args, **kwargs)
        row_counts[Path(table._path).name].append(df.count())
        return df

    monkeypatch.setattr(AppendTable, "lookup", lookup_spy)
    return row_counts


def get_segment_row_counts(job, table):
    return [
        segment["n_rows"]
        for segment in get_latest_finished_run(job.spark, job.path(table)).facts()[
            "segments"
        ]
    ]


def test_beat_batch_io_is_independent_of_recording_length(
    spark, tmp_path, feed, rows_read
):
    beats = [
        {"record_id": 1, "r_sample": 80 * beat_no + beat_no % 3}
        for beat_no in range(1500)
    ]
    record_rows = [{"record_id": 1, "record_kind": "beats", "fs_hz": 100.0}]
    data_dir = odd_tables.write_tables(
        tmp_path, monitor_beats=beats, ecg_records=record_rows
    )
    recordings = read_table(spark, data_dir, "ecg_records")
    batches = [beats[start : start + 150] for start in range(0, len(beats), 150)]
    job = feed(
        "monitor_beats",
        batches,
        lambda store: MinuteHeartRateJob(spark, store, recordings),
    )
    assert (
        rows_read["minutes"] == [0] + [1] * 9
        and get_segment_row_counts(job, "minutes") == [3] * 10
    )
    assert_same_rows(job.result(), run_sql_statement("minute_heart_rate", data_dir))


def test_sample_batches_are_filtered_and_written_incrementally(
    spark, tmp_path, feed, rows_read
):
    size, n_batches = 18_432, 5
    trace = odd_tables.make_synthetic_ecg(size * n_batches / 125 + 1, 125, seed=7)[
        0
    ].tolist()
    samples = [
        {"record_id": 1, "lead_name": "I", "sample_idx": i, "mv": trace[i]}
        for i in range(size * n_batches)
    ]
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_samples=samples, ecg_records=[{"record_id": 1, "fs_hz": 125.0}]
    )
    recordings = read_table(spark, data_dir, "ecg_records")
    batches = [samples[start : start + size] for start in range(0, len(samples), size)]
    job = feed(
        "ecg_samples", batches, lambda store: BeatDetectionJob(spark, store, recordings)
    )
    first_count, *later_counts = get_segment_row_counts(job, "peaks")
    assert (
        rows_read["samples"][-1] == rows_read["samples"][-3] <= 2 * size
        and max(later_counts) < 2 * first_count
    )
    assert_same_rows(job.result(), detect_qrs(spark, data_dir))


def test_old_beats_are_reread_only_when_threshold_change_affects_them(
    spark, tmp_path, feed, rows_read
):
    size, n_batches = 61_440, 4
    trace = odd_tables.make_synthetic_ecg(size * n_batches / 125 + 1, 125, seed=7)[0][
        : size * n_batches
    ]
    # Amplify the last few minutes so that the detection threshold rises above all earlier beats.
    trace[-size // 2 :] *= 3
    samples = [
        {"record_id": 1, "lead_name": "I", "sample_idx": i, "mv": mv}
        for i, mv in enumerate(trace.tolist())
    ]
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_samples=samples, ecg_records=[{"record_id": 1, "fs_hz": 125.0}]
    )
    recordings = read_table(spark, data_dir, "ecg_records")
    batches = [samples[start : start + size] for start in range(0, len(samples), size)]
    job = feed(
        "ecg_samples", batches, lambda store: BeatDetectionJob(spark, store, recordings)
    )
    _, second_count, third_count, _, reread_count = rows_read["tiles"]
    assert third_count <= second_count + 1 < reread_count
    assert (
        max(rows_read["peaks"][:-1])
        < get_segment_row_counts(job, "peaks")[0]
        < rows_read["peaks"][-1] / 2
    )
    assert_same_rows(job.result(), detect_qrs(spark, data_dir))


@pytest.mark.parametrize("broadcast_words", [0, 1000], ids=["shuffled", "broadcast"])
def test_large_batch_uses_few_range_predicates_and_writes_bounded_part_files(
    spark, tmp_path, feed, monkeypatch, broadcast_words
):
    range_counts = []
    original_ranges = incremental._ranges

    def ranges_spy(*args):
        ranges = original_ranges(*args)
        range_counts.append(len(ranges))
        return ranges

    monkeypatch.setattr(incremental, "_ranges", ranges_spy)
    monkeypatch.setattr(incremental, "_PAGE_ROWS", 10)
    monkeypatch.setattr(ecg, "_SAMPLES_PER_TASK", 500)
    monkeypatch.setattr(ecg, "_BROADCAST_WORDS", broadcast_words)
    samples = [
        {
            "record_id": record_id,
            "lead_name": "I",
            "sample_idx": i,
            "mv": i / 8 if i % 50 else None,
        }
        for record_id in range(30)
        for i in (*range(-70, 70), *range(2040, 2060))
    ]
    random.Random(3).shuffle(samples)
    data_dir = odd_tables.write_tables(
        tmp_path, ecg_records=[{"record_id": 1, "fs_hz": 125.0}]
    )
    recordings = read_table(spark, data_dir, "ecg_records")
    feed(
        "ecg_samples",
        [samples[:3000], samples[2000:]],
        lambda store: BeatDetectionJob(spark, store, recordings),
    )
    parts = [
        pq.read_table(path, columns=list(samples[0]))
        for path in (tmp_path / "store/samples").rglob("*.parquet")
    ]
    assert max(range_counts) <= 8 and max(map(len, parts)) <= 500
    stored_rows = Counter(
        tuple(row.values()) for part in parts for row in part.to_pylist()
    )
    assert stored_rows == Counter(tuple(row.values()) for row in samples)


def test_wfdb_features_use_latest_header_and_signal_files(spark, odd_dir, feed):
    uploads = odd_tables.make_wfdb_files()
    outdated = uploads[1] | {"file_id": -1, "file_content": b"an older, broken header"}
    job = feed(
        "ecg_record_files",
        [uploads[:23], [*uploads[23:], outdated]],
        lambda store: WfdbIngestionJob(spark, store),
    )
    assert_same_rows(job.result(), files.wfdb_results(odd_dir)["analyze_wfdb_uploads"])
