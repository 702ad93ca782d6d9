"""Ingestion of a folder of recordings, each a WFDB or CSV file of any size, into a samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.ecg.overview import summarize_per_second
from tacholab.operators.ecg.screening import LEAD, OK
from tacholab.operators.reshape import union_all
from tacholab.operators.schema import require_columns
from tacholab.plans.ecg_uploads import report_unreadable
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import frees_scratch, materialize
from tacholab.sources import signal_csv, wfdb
from tacholab.sources.outputs import Run, start_run
from tacholab.sources.uploads import has_suffix, read_raw_files

_RECORDING_COLUMNS = ("record_name", "file_format")
_SAMPLE_COLUMNS = (LEAD, "sample_idx", "fs_hz", "time_s", "mv")


@frees_scratch
def ingest_recordings(
    spark: SparkSession,
    folder: str,
    output: str,
    time_column: str | None = None,
    fs_hz: float | None = None,
    stated_rates: DataFrame | None = None,
) -> Run:
    """Publish analysis-ready `samples` and `recordings`, a per-second `overview` and an `unreadable` report.

    A WFDB recording is named after its header and has `file_format` '16' or '212'. A CSV recording is named after its
    file, including the extension, and has format 'csv'. Its sampling rate comes from, in order of precedence: the
    `stated_fs_hz` for its `file_name` in `stated_rates`, the `fs_hz` argument, or inference from `time_column`.
    """
    files = read_raw_files(spark, folder)

    def load_wfdb() -> tuple[DataFrame, DataFrame]:
        recordings = wfdb.read_recordings(wfdb.normalize_header_suffix(files))
        recordings = materialize(
            recordings.withColumn("file_format", F.col("format").cast("string")),
            "recordings",
        )
        return recordings, wfdb.read_samples(recordings, "file_format")

    def load_csv() -> tuple[DataFrame, DataFrame]:
        csv_files = files.where(has_suffix(signal_csv.SUFFIXES))
        if stated_rates is not None:
            rates = require_columns(
                stated_rates, ("file_name", "stated_fs_hz"), "stated rates"
            ).groupBy("file_name")
            csv_files = csv_files.join(
                rates.agg(F.max("stated_fs_hz").alias("stated_fs_hz")),
                "file_name",
                "left",
            )
        metadata = {"record_name": F.col("file_name"), "file_format": F.lit("csv")}
        chunks = signal_csv.build_signal_chunks(
            csv_files, time_column, fs_hz, infer_always=False
        ).withColumns(metadata)
        recordings = materialize(
            signal_csv.file_report(chunks).withColumns(metadata), "recordings"
        )
        return recordings, signal_csv.read_samples(chunks, *_RECORDING_COLUMNS)

    statuses, samples = zip(*run_concurrently(spark, [load_wfdb, load_csv]))
    statuses = union_all(
        df.select(*_RECORDING_COLUMNS, "status", "fs_hz") for df in statuses
    )
    run = start_run(spark, output)
    samples = run.write_table(
        "samples",
        union_all(df.select(*_RECORDING_COLUMNS, *_SAMPLE_COLUMNS) for df in samples),
    )
    run.write_tables(
        recordings=lambda: statuses.where(F.col("status") == OK).drop("status"),
        overview=lambda: summarize_per_second(samples, [*_RECORDING_COLUMNS, LEAD]),
    )
    run.finish(
        n_unreadable=report_unreadable(run, statuses.select("record_name", "status"))
    )
    return run
