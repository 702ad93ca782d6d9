"""Jobs that process uploaded WFDB or CSV recordings. Unreadable uploads are reported and never fail a job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.ecg.analysis import Analysis
from tacholab.operators.ecg.features import RHYTHM_FEATURES
from tacholab.operators.ecg.screening import OK, Signals
from tacholab.operators.ecg.settings import DETECTOR_PRESETS, Band, EcgSettings
from tacholab.plans.ecg_analysis import write_exports
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import frees_scratch, materialize
from tacholab.sources import signal_csv, wfdb
from tacholab.sources.outputs import Run, start_run
from tacholab.sources.uploads import is_manifest, is_parquet, read_uploads

logger = logging.getLogger(__name__)

# For single-lead beat counting: a lower-order band-pass, and wide windows to avoid detecting tall T waves as beats.
RHYTHM_REPORT_SETTINGS = EcgSettings(
    band=Band(order=3), detector=DETECTOR_PRESETS["wide"]
)


def read_wfdb(spark: SparkSession, files_path: str) -> DataFrame:
    """Read and validate recordings from a folder or table of WFDB files, pairing headers with their signal files."""
    files = read_uploads(spark, files_path, wfdb.SUFFIXES)
    is_table = not is_manifest(files) and is_parquet(spark, files_path, wfdb.SUFFIXES)
    return wfdb.read_recordings(
        files if is_table else wfdb.normalize_header_suffix(files)
    )


def wfdb_signals(
    recordings: DataFrame, settings: EcgSettings, leads: Sequence[str] | None = None
) -> Signals:
    """Validate all or selected leads of materialized recordings. Decoding twice is cheaper than storing samples."""
    readable = recordings.where(F.col("status") == OK)
    return Signals.screened(
        wfdb.read_samples(recordings),
        recordings,
        "record_name",
        settings,
        leads,
        readable,
    )


@frees_scratch
def ingest_wfdb(spark: SparkSession, files_path: str, output: str) -> Run:
    """Publish analysis-ready `samples` and `recordings`, and an `unreadable` report with the failure reasons."""
    recordings = materialize(read_wfdb(spark, files_path), "recordings")
    readable = recordings.where(F.col("status") == OK).select("record_name", "fs_hz")
    run = start_run(spark, output)
    *_, n_unreadable = run_concurrently(
        spark,
        [
            lambda: run.write_table("samples", wfdb.read_samples(recordings)),
            lambda: run.write_table("recordings", readable),
            lambda: report_unreadable(run, recordings.select("record_name", "status")),
        ],
    )
    run.finish(n_unreadable=n_unreadable)
    return run


@frees_scratch
def analyze_wfdb(
    spark: SparkSession,
    files_path: str,
    output: str,
    settings: EcgSettings = EcgSettings(),
    leads: Sequence[str] | None = None,
) -> Run:
    """Publish `features`, `annotated_signal`, `beat_intervals` and `unreadable` as CSV, for all or selected leads."""
    recordings = materialize(read_wfdb(spark, files_path), "recordings")
    statuses = recordings.select("record_name", "status")
    return _export(
        wfdb_signals(recordings, settings, leads), statuses, output, settings
    )


@frees_scratch
def analyze_csv(
    spark: SparkSession,
    files_path: str,
    output: str,
    settings: EcgSettings = EcgSettings(),
    time_column: str | None = None,
    fs_hz: float | None = None,
    leads: Sequence[str] | None = None,
) -> Run:
    """Like `analyze_wfdb`, for CSV uploads. Assumes uniform sampling, but exports the source files' timestamps."""
    files = signal_csv.read_signal_files(spark, files_path, time_column, fs_hz)
    report_df, samples = run_concurrently(
        spark,
        [
            lambda: materialize(signal_csv.file_report(files), "files"),
            lambda: materialize(
                signal_csv.read_samples(files).drop("fs_hz"), "samples"
            ),
        ],
    )
    signals = Signals.screened(
        samples,
        report_df,
        "file_id",
        settings,
        leads,
        report_df.where(F.col("status") == OK),
    )
    return _export(
        signals,
        report_df.select("file_id", "file_name", "status"),
        output,
        settings,
        own_times=True,
    )


def rhythm_report(
    spark: SparkSession,
    files_path: str,
    lead: str = "II",
    settings: EcgSettings = RHYTHM_REPORT_SETTINGS,
) -> DataFrame:
    """Compute heart rate and variability from one lead of each readable WFDB recording.

    Recordings missing that lead get `status` 'no_lead'.
    """
    recordings = materialize(read_wfdb(spark, files_path), "recordings")
    report = Analysis.of(
        wfdb_signals(recordings, settings, [lead]), settings, curves=()
    ).rhythm_report()
    return report.select("record_name", "status", *RHYTHM_FEATURES)


def _export(
    signals: Signals,
    statuses: DataFrame,
    output: str,
    settings: EcgSettings,
    own_times: bool = False,
) -> Run:
    spark = statuses.sparkSession
    run = start_run(spark, output)
    _, n_unreadable = run_concurrently(
        spark,
        [
            lambda: write_exports(run, signals, settings, own_times),
            lambda: report_unreadable(run, statuses),
        ],
    )
    run.finish(n_unreadable=n_unreadable)
    return run


def report_unreadable(run: Run, statuses: DataFrame) -> int:
    """Write the rows whose status is not 'ok' to the run's `unreadable` report and return their count."""
    n_unreadable = run.write_csv(
        "unreadable", statuses.where(F.col("status") != OK)
    ).count()
    if n_unreadable:
        logger.warning(
            "Skipped %d unreadable uploads; the reasons are in %s",
            n_unreadable,
            run.path("unreadable"),
        )
    return n_unreadable
