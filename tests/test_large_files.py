"""Tests that listing raw files on executors and reading them by byte range matches whole-file reads."""

import logging
import random
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tacholab import cli
from tacholab.operators.listings.columns import RAW_COLUMNS
from tacholab.operators.reshape import small_table
from tacholab.operators.schema import SchemaError
from tacholab.plans.ecg_ingest import ingest_recordings
from tacholab.plans.loading import load_and_clean, load_export
from tacholab.plans.reconciliation import reconcile_folder
from tacholab.sources import csv_text, listing_csv, signal_csv, uploads, wfdb
from tacholab.sources.files import list_entries, read_byte_range
from tacholab.sources.listing_csv import validate_files
from tacholab.sources.outputs import get_latest_finished_run
from tacholab.sources.tables import read_table, table_path
from tacholab.streaming.ecg import WfdbIngestionJob
from tacholab.streaming.folders import FolderWatcher
from tacholab.streaming.listings import ListingFileIngestionJob
from tests import odd_tables
from tests.brute_force import files
from tests.compare import assert_same_rows
from tests.odd_tables import HEADERS, make_vehicle


@pytest.fixture
def ranges_of(monkeypatch):
    """Return a function that sets both the large-file threshold and the byte range size for CSV reads."""

    def set_range_size(n_bytes):
        monkeypatch.setattr(csv_text, "_LARGE_FILE_BYTES", n_bytes)
        monkeypatch.setattr(csv_text, "_RANGE_BYTES", n_bytes)

    return set_range_size


def write_folder(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def load_sorted_uploads(data_dir, table):
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    return sorted(rows, key=lambda file: (file["received_at"], file["file_id"]))


@pytest.mark.parametrize("n_bytes", [1, 2, 7])
def test_csv_parsing_is_independent_of_byte_range_boundaries(
    spark, tmp_path, ranges_of, n_bytes
):
    ranges_of(n_bytes)
    rng = random.Random(n_bytes)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        '"x\ny"',
        "\n" * 9,
    ]
    prefixes = ["", "\ufeff", "a,b,c,d,e\n", '\ufeff"a\n",b,c,d,e\r\n']
    texts = {
        f"{n}": rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for n in range(400)
    }
    chunks = csv_text.split_files(
        uploads.read_raw_files(spark, write_folder(tmp_path, texts))
    ).pieces
    chunks = (
        chunks.withColumn("records", F.transform("records", csv_text.split_cells))
        .toArrow()
        .to_pylist()
    )

    for name, text in texts.items():
        file_chunks = sorted(
            (chunk for chunk in chunks if chunk["file_name"] == name),
            key=lambda chunk: chunk["piece_no"],
        )
        expected_error, expected_records = files.parse_csv(text)
        assert {chunk["defect"] for chunk in file_chunks} == {
            expected_error
        } and file_chunks[0]["piece_no"] == 0, text
        if not expected_error:
            indexed = [
                pair
                for chunk in file_chunks
                for pair in enumerate(chunk["records"], chunk["records_before"])
            ]
            assert indexed == list(enumerate(expected_records[1:])), text
            assert all(
                (chunk["header"], chunk["n_records"])
                == (expected_records[0], len(indexed))
                for chunk in file_chunks
            ), text


def test_manifest_includes_hidden_and_special_character_file_names(spark, tmp_path):
    names = ["a.csv", "_b", ".c", "d e%20f.csv", "[g]*?.csv", "h:i#é"]
    folder = write_folder(
        tmp_path / "in box é", {name: "x" * size for size, name in enumerate(names)}
    )
    write_folder(tmp_path / "in box é" / "_below", {"a.csv": "deeper"})
    content = read_byte_range(F.lit(0), F.col("n_bytes")).cast("string")
    actual = (
        list_entries(spark, folder, recursive=True)
        .where("NOT is_folder")
        .select("file_name", content)
        .collect()
    )
    assert sorted(actual) == sorted(
        [*((name, "x" * size) for size, name in enumerate(names)), ("a.csv", "deeper")]
    )


def test_file_removed_after_listing_is_reported_as_unreadable(spark, tmp_path):
    files_df = uploads.read_raw_files(spark, write_folder(tmp_path, {"a.csv": "x,y\n"}))
    missing_files_df = files_df.withColumn("path", F.concat("path", F.lit(".gone")))
    assert (
        validate_files(csv_text.split_files(missing_files_df)).first().status
        == "unreadable"
    )


def test_hadoop_filesystem_fallback_reports_same_file_statuses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "can_list", lambda *_: False)
    text = odd_tables.to_csv_text(HEADERS, [make_vehicle(1)])
    folder = write_folder(
        tmp_path / "in", {"a.csv": text, "_b.CSV": text, "c.csv": "", "d.txt": text}
    )
    report_df = load_and_clean(spark, folder, str(tmp_path / "out")).read_table(
        "file_report"
    )
    assert dict(report_df.select("file_name", "status").collect()) == {
        "a.csv": "ok",
        "_b.CSV": "ok",
        "c.csv": "empty",
    }


def test_load_export_preserves_row_numbers(
    spark, tmp_path, ranges_of, caplog, monkeypatch
):
    ranges_of(500)
    rows = [
        make_vehicle(seed % 90) | ({"selling_price": "0"} if seed % 90 == 3 else {})
        for seed in range(100)
    ]
    lines = [
        ",".join(f'"{row[column] or ""}"' for column in RAW_COLUMNS)
        + ',"one,\n""two"""'
        for row in rows
    ]
    write_folder(
        tmp_path, {"_market.txt": "\r\n".join([",".join([*HEADERS, "Notes"]), *lines])}
    )
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    with caplog.at_level(logging.WARNING):
        cli.main(
            [
                "load-export",
                "--file",
                str(tmp_path / "_market.txt"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    run = get_latest_finished_run(spark, str(tmp_path / "out"))
    expected = [
        files.cleaned(row | {"row_no": row_no})
        for row_no, row in enumerate(rows[:90], 1)
    ]
    assert_same_rows(run.read_table("listings"), list(filter(None, expected)))
    assert run.facts()["rows"] == {
        "duplicate": 10,
        "bad_price": 1,
        "bad_mileage": 0,
        "bad_year": 0,
        "kept": 89,
    }
    assert "extra columns: Notes" in caplog.text


def test_merge_task_count_scales_with_export_size(
    spark, tmp_path, ranges_of, monkeypatch
):
    rows = [make_vehicle(0) | {"mileage": str(i % 500)} for i in range(600)]
    text = odd_tables.to_csv_text(HEADERS, rows)
    original_conf = spark.conf.getAll
    write_folder(tmp_path, {"market.csv": text})
    ranges_of(len(text) // 3)
    monkeypatch.setattr(listing_csv, "_BYTES_PER_MERGE", len(text) // 20)
    run = load_export(spark, str(tmp_path / "market.csv"), str(tmp_path / "out"))
    listings_df = run.read_table("listings")
    assert (
        max(
            n_rows
            for _, n_rows in listings_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        < 50
    )
    assert_same_rows(
        listings_df,
        [
            files.cleaned(row | {"row_no": row_no})
            for row_no, row in enumerate(rows[:500], 1)
        ],
    )
    assert (
        run.facts()["rows"]["duplicate"] == 100 and spark.conf.getAll == original_conf
    )


def test_invalid_export_raises_descriptive_error(spark, tmp_path, ranges_of):
    ranges_of(200)
    missing_column_csv = odd_tables.to_csv_text(HEADERS[1:], [make_vehicle(1)] * 3)
    write_folder(
        tmp_path, {"short.csv": missing_column_csv, "bare.csv": ",".join(HEADERS)}
    )
    with pytest.raises(SchemaError, match="short.csv lacks required columns: Make"):
        load_export(spark, str(tmp_path / "short.csv"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_export(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))
    assert (
        load_export(spark, str(tmp_path / "bare.csv"), str(tmp_path / "out"))
        .read_table("listings")
        .isEmpty()
    )


def test_batch_and_streaming_ingestion_reconcile(spark, odd_dir, tmp_path, ranges_of):
    ranges_of(600)
    content_by_id = {
        file["file_id"]: file["file_content"]
        for file in load_sorted_uploads(odd_dir, "listing_files")
    }
    names = {
        file_id: f"{['', '_', '.'][file_id % 3]}{file_id}.{['csv', 'txt'][file_id % 2]}"
        for file_id in content_by_id
    }
    contents = [(names[file_id], content) for file_id, content in content_by_id.items()]
    store_path = str(tmp_path / "store")
    folder = write_folder(tmp_path / "in", dict(contents[::2]) | {contents[1][0]: ""})
    FolderWatcher(
        ListingFileIngestionJob(spark, store_path), folder, uploads.ANY_SUFFIX
    ).run()
    write_folder(tmp_path / "in", dict(contents[1::2]))
    run = reconcile_folder(
        spark, folder, str(tmp_path / "out"), r"(-?\d+)\.", store_path
    )

    results = files.listing_file_results(odd_dir)
    seen = set()
    expected = []
    for validation in results["validate_listing_files"]:
        file_id = validation["file_id"]
        expected.append(
            validation
            | {
                "stored_name": names[file_id],
                "n_bytes": len(content_by_id[file_id].encode()),
            }
        )
        if validation["status"] == "ok":
            records = {
                files.non_missing_cells(record)
                for record in files.records_to_dicts(
                    files.parse_csv(content_by_id[file_id])[1]
                )
            }
            n_new = len(records - seen)
            n_loaded = sum(
                r["file_id"] == file_id for r in results["load_and_clean_files"]
            )
            counts = {
                "n_repeats": validation["n_rows"] - n_new,
                "n_implausible": n_new - n_loaded,
                "n_loaded": n_loaded,
            }
            expected[-1] |= counts
            seen |= records
    assert_same_rows(run.read_table("manifest"), expected)
    assert run.facts()["n_disagreements"] == 0 and len(run.facts()["files"]) == 4
    streaming_job = ListingFileIngestionJob(spark, store_path)
    assert streaming_job.file_report().count() == len(content_by_id) + 1
    assert_same_rows(
        streaming_job.result().select(*RAW_COLUMNS), results["load_and_clean_files"]
    )


def test_reconciliation_requires_existing_folder_and_unique_file_ids(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        reconcile_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    folder = write_folder(tmp_path / "in", {})
    run = reconcile_folder(
        spark, folder, f"{tmp_path}/out", stream_store=f"{tmp_path}/store"
    )
    assert run.read_table("manifest").isEmpty()
    with pytest.raises(ValueError, match="_1.csv no id of its own"):
        reconcile_folder(
            spark,
            write_folder(tmp_path / "in", {"1.csv": "", "_1.csv": ""}),
            f"{tmp_path}/out",
            r"(\d+)",
        )


def test_running_stream_discovers_new_files(spark, tmp_path):
    job = ListingFileIngestionJob(spark, str(tmp_path / "store"))
    folder = write_folder(tmp_path / "in", {})
    watcher_thread = threading.Thread(
        target=FolderWatcher(job, folder, [".csv"]).run, args=["1 second"]
    )
    watcher_thread.start()
    try:
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "store" / "listings" / "_spark_metadata" / "0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        write_folder(
            tmp_path / "in",
            {"_late.csv": odd_tables.to_csv_text(HEADERS, [make_vehicle(1)])},
        )
        while job.result().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        for query in spark.streams.active:
            query.stop()
        watcher_thread.join()
    assert job.result().count() == 1


def test_signal_csv_byte_range_reads_match_reference_rates_and_samples(
    spark, odd_dir, tmp_path, ranges_of
):
    ranges_of(40)
    contents = {
        str(file["file_id"]): file["file_content"]
        for file in load_sorted_uploads(odd_dir, "ecg_csv_files")
    }
    files_df = uploads.read_raw_files(spark, write_folder(tmp_path, contents))
    metadata_df = read_table(spark, odd_dir, "ecg_csv_files").select(
        "file_id", "time_column", "stated_fs_hz"
    )
    chunks = signal_csv.build_signal_chunks(
        files_df.withColumn("file_id", F.expr("bigint(file_name)")).join(
            metadata_df, "file_id"
        )
    )
    expected = files.signal_file_results(odd_dir)
    assert_same_rows(
        signal_csv.file_report(chunks).drop("file_name"),
        expected["infer_sampling_rate"],
    )
    assert_same_rows(signal_csv.read_samples(chunks), expected["read_signal_csv"])


def test_ingests_mixed_formats_and_reports_unreadable_recordings(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(wfdb, "_VALUES_PER_PIECE", 50)
    wfdb_files = {
        file["file_name"]: file["file_content"]
        for file in load_sorted_uploads(odd_dir, "ecg_record_files")
    }
    csv_files = {
        "a.csv": "t,II\n0,1\n0.5,\n1,3\n",
        "b.csv": "t,II\n0,1\n0.5,2\n1,6\n",
        "c.csv": 't,II\n0,"1\n',
    }
    rates_df = small_table(
        spark, [("b.csv", 3.0)], "file_name string, stated_fs_hz double"
    )
    folder = write_folder(tmp_path / "in", wfdb_files | csv_files)
    run = ingest_recordings(spark, folder, f"{tmp_path}/out", "t", None, rates_df)

    expected = files.wfdb_results(odd_dir)
    is_csv = F.col("file_format") == "csv"
    assert_same_rows(
        run.read_table("samples").where(~is_csv).drop("file_format"),
        expected["ingest_wfdb"],
        0,
        0,
    )
    unreadable = [
        row for row in expected["validate_wfdb_records"] if row["status"] != "ok"
    ]
    assert_same_rows(
        run.read_csv("unreadable"),
        [*unreadable, {"record_name": "c.csv", "status": "malformed"}],
    )
    assert sorted(
        run.read_table("overview")
        .where(is_csv)
        .drop("file_format", "lead_name")
        .collect()
    ) == [
        ("a.csv", 0, 2, 1, 1.0, 1.0, 1.0),
        ("a.csv", 1, 1, 0, 3.0, 3.0, 3.0),
        ("b.csv", 0, 3, 0, 1.0, 6.0, 3.0),
    ]


def test_reads_samples_at_offsets_beyond_4_gib(spark, tmp_path):
    offset = 5 << 30
    write_folder(
        tmp_path, {"r.hea": f"r 1 500 3\nr.dat 16+{offset} 100 16 0 0 0 0 II\n"}
    )
    with open(tmp_path / "r.dat", "wb") as sparse_file:
        sparse_file.seek(offset)
        sparse_file.write(bytes([50, 0, 100, 0, 200, 0]))
    samples_df = wfdb.read_samples(
        wfdb.read_recordings(uploads.read_raw_files(spark, str(tmp_path)))
    )
    assert sorted(samples_df.select("sample_idx", "mv").collect()) == [
        (0, 0.5),
        (1, 1.0),
        (2, 2.0),
    ]


def test_wfdb_stream_handles_out_of_order_files(spark, odd_dir, tmp_path):
    contents = list(
        {
            file["file_name"]: file["file_content"]
            for file in load_sorted_uploads(odd_dir, "ecg_record_files")
        }.items()
    )
    job = WfdbIngestionJob(spark, str(tmp_path / "store"))
    for batch in (contents[::3], contents[1::3] + contents[2::3]):
        FolderWatcher(
            job, write_folder(tmp_path / "in", dict(batch)), wfdb.SUFFIXES
        ).run()
    assert_same_rows(job.result(), files.wfdb_results(odd_dir)["analyze_wfdb_uploads"])
