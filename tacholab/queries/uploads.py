"""Queries on uploaded ECG recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacholab.plans import ecg_uploads
from tacholab.runtime.scratch import new_scratch_path
from tacholab.sources import signal_csv, wfdb
from tacholab.sources.tables import table_path


def validate_wfdb_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each WFDB recording's validation status, including the reason if it is unreadable."""
    return wfdb.build_validation_report(
        ecg_uploads.read_wfdb(spark, table_path(data_dir, "ecg_record_files"))
    )


def ingest_wfdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the WFDB ingestion job and return the samples in millivolts."""
    run = ecg_uploads.ingest_wfdb(
        spark,
        table_path(data_dir, "ecg_record_files"),
        new_scratch_path(spark, "ingest"),
    )
    return run.read_table("samples")


def analyze_wfdb_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the valid WFDB recordings and return the exported features for each lead."""
    run = ecg_uploads.analyze_wfdb(
        spark,
        table_path(data_dir, "ecg_record_files"),
        new_scratch_path(spark, "analysis"),
    )
    return run.read_csv("features")


def lead_two_rhythm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate and HRV from lead II of each WFDB recording."""
    return ecg_uploads.rhythm_report(spark, table_path(data_dir, "ecg_record_files"))


def infer_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal CSV file's validation status and inferred sampling rate."""
    return signal_csv.file_report(_load_csv_files(spark, data_dir)).drop("file_name")


def read_signal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid signal CSV files into one long-format sample table."""
    return signal_csv.read_samples(_load_csv_files(spark, data_dir))


def analyze_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the valid signal CSV files and return the exported features for each lead."""
    run = ecg_uploads.analyze_csv(
        spark,
        table_path(data_dir, "ecg_csv_files"),
        new_scratch_path(spark, "analysis"),
    )
    return run.read_csv("features")


def _load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_csv.read_signal_files(spark, table_path(data_dir, "ecg_csv_files"))
