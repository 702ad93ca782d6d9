"""Schemas and batch and streaming readers for the standard Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.listings.columns import RAW_COLUMNS, NUMERIC_RAW_COLUMNS, PRICE
from tacholab.runtime.storage import Location

_RAW_CELLS_DDL = ", ".join(f"{name} string" for name in RAW_COLUMNS)
_REQUEST_CELLS_DDL = ", ".join(
    f"{name} {'double' if name in NUMERIC_RAW_COLUMNS else 'string'}"
    for name in RAW_COLUMNS
    if name != PRICE
)
_LEAD_COLUMNS_DDL = ", ".join(
    f"lead_{name} double" for name in "i ii iii avr avl avf v1 v2 v3 v4 v5 v6".split()
)
_UPLOAD_DDL = "file_id bigint, file_name string, received_at timestamp"

SCHEMAS = {
    "listings": f"listing_id bigint, listed_at timestamp, {_RAW_CELLS_DDL}",
    "listing_files": f"{_UPLOAD_DDL}, file_content string",
    "listing_updates": f"update_id bigint, listing_id bigint, changed_at timestamp, withdrawn boolean, {_RAW_CELLS_DDL}",
    "price_requests": f"request_id bigint, requested_at timestamp, {_REQUEST_CELLS_DDL}",
    "ecg_records": "record_id bigint, record_kind string, started_at timestamp, fs_hz double, mains_hz double",
    "ecg_samples": "record_id bigint, lead_name string, sample_idx bigint, mv double",
    "ecg_wide_records": "record_id bigint, started_at timestamp, fs_hz double, mains_hz double",
    "ecg_wide": f"record_id bigint, sample_idx bigint, {_LEAD_COLUMNS_DDL}, marker string",
    "monitor_beats": "record_id bigint, r_sample bigint, received_at timestamp",
    "ecg_record_files": f"{_UPLOAD_DDL}, file_content binary",
    "ecg_csv_files": f"{_UPLOAD_DDL}, time_column string, stated_fs_hz double, file_content string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising `FileNotFoundError` if it does not exist."""
    return spark.read.parquet(Location(spark, path).require("input table"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table))


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in `input_dir`, using a standard table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(
        Location(spark, input_dir).require("input folder")
    )
