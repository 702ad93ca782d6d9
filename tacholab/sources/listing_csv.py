"""Read dealer listing CSV files, matching columns by header name regardless of their order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal, has_value, null_if_missing
from tacholab.operators.listings.cleaning import deduplicate_with_counts
from tacholab.operators.listings.columns import RAW_COLUMNS, HEADER_TO_COLUMN, ID
from tacholab.operators.schema import SchemaError
from tacholab.runtime.session import with_shuffle_partitions
from tacholab.sources.csv_text import (
    OK,
    SplitFiles,
    find_column_index,
    split_cells,
    split_files,
)
from tacholab.sources.tables import read_parquet
from tacholab.sources.uploads import is_parquet, read_uploads

SUFFIXES = (".csv",)
RECORD_KEY = ("file_id", "row_no")
EXTRA_CELLS = "extra_cells"

# Target CSV bytes per deduplication task. Each task needs roughly 150 MB of memory at this size.
_BYTES_PER_MERGE = 32 << 20


def read_listing_files(spark: SparkSession, path: str) -> SplitFiles:
    """Read CSV files from a directory or an uploads table and split them into records."""
    return split_files(read_uploads(spark, path, SUFFIXES))


def validate_files(files: SplitFiles, *passthrough_cols: str) -> DataFrame:
    """Return one row per file with its `status`, missing required columns, extra columns and record count.

    `status` is 'unreadable', 'empty', 'malformed', 'missing_columns' or 'ok'. Details are set only for the last two.
    """
    is_readable = F.col("defect").isNull()
    return files.pieces.where(F.col("piece_no") == 0).select(
        "file_id",
        "file_name",
        *passthrough_cols,
        _file_status().alias("status"),
        F.when(is_readable, F.sort_array(_missing_headers())).alias("missing_columns"),
        F.when(is_readable, _extra_headers()).alias("extra_columns"),
        F.when(is_readable, F.col("n_records")).alias("n_rows"),
    )


def read_records(files: SplitFiles) -> DataFrame:
    """Parse valid files into one row per record: `file_id`, 1-based `row_no`, the 18 raw columns and `extra_cells`.

    Values remain strings, and missing-value tokens become null. `extra_cells` holds the remaining non-null values
    with their headers, sorted by name so that it compares equal across files with different column orders.
    """
    header = F.col("header")

    def build_extra_cell(name: Column, index: Column) -> Column:
        return F.struct(name.alias("name"), F.get("cells", index).alias("text"))

    indexed_chunks = files.pieces.select(
        "file_id",
        "records_before",
        F.transform(
            _required_headers(), lambda name: find_column_index(header, name)
        ).alias("places"),
        _extra_headers().alias("extra_names"),
        F.transform(
            _extra_headers(), lambda name: find_column_index(header, name)
        ).alias("extra_places"),
        "records",
        _file_status().alias("status"),
    )
    records = indexed_chunks.select(
        "*",
        F.posexplode(F.when(F.col("status") == OK, F.col("records"))).alias(
            "record_no", "record"
        ),
    )
    extra_cells = F.zip_with("extra_names", "extra_places", build_extra_cell)
    parsed_df = records.withColumn("cells", split_cells(F.col("record"))).select(
        "file_id",
        (F.col("records_before") + F.col("record_no") + 1).alias("row_no"),
        *(
            F.expr(f"get(cells, places[{index}]) AS {name}")
            for index, name in enumerate(RAW_COLUMNS)
        ),
        F.filter(extra_cells, lambda cell: has_value(cell.text)).alias(EXTRA_CELLS),
    )
    return parsed_df.withColumns({name: null_if_missing(name) for name in RAW_COLUMNS})


def deduplicate_records(files: SplitFiles) -> DataFrame:
    """Deduplicate records on all cell values, keeping the lowest file id and row number and adding `n_copies`.

    The shuffle partition count scales with input size to keep tasks bounded. This may require a separate Spark
    session, so materialize anything derived from the result before joining it to other DataFrames.
    """
    records = with_shuffle_partitions(
        read_records(files), math.ceil(files.n_bytes / _BYTES_PER_MERGE)
    )
    # Pack both columns into one decimal to allow hash aggregation; a struct would force sort aggregation.
    order_key = F.col("file_id").cast("decimal(19, 0)") * F.lit(10**15).cast(
        "decimal(16, 0)"
    ) + F.col("row_no")
    return deduplicate_with_counts(records, [*RAW_COLUMNS, EXTRA_CELLS], order_key)


def require_valid(files: SplitFiles) -> SplitFiles:
    """Return the files if all are valid; otherwise raise `SchemaError` describing one invalid file."""
    invalid_file = validate_files(files).where(F.col("status") != OK).first()
    if invalid_file:
        missing_cols = ", ".join(invalid_file.missing_columns or ())
        reason = (
            f"lacks required columns: {missing_cols}"
            if missing_cols
            else f"is {invalid_file.status}"
        )
        raise SchemaError(f"{invalid_file.file_name} {reason}")
    return files


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listings from a Parquet table, a CSV file or a directory of CSV files.

    Any invalid CSV file raises `SchemaError`, so an analysis never silently runs on partial input. CSV records,
    including those already loaded into a table, get a `listing_id` hashed from their file id and row number.
    """
    if is_parquet(spark, path, SUFFIXES):
        df = read_parquet(spark, path)
        is_from_csv = ID not in df.columns and set(RECORD_KEY) <= set(df.columns)
        return (
            df.withColumn(ID, F.xxhash64(*RECORD_KEY)).drop(*RECORD_KEY)
            if is_from_csv
            else df
        )
    files = require_valid(read_listing_files(spark, path))
    return read_records(files).select(
        F.xxhash64(*RECORD_KEY).alias(ID), *RAW_COLUMNS, EXTRA_CELLS
    )


def _required_headers() -> Column:
    return array_literal(list(HEADER_TO_COLUMN), "string")


def _missing_headers() -> Column:
    return F.array_except(_required_headers(), "header")


def _extra_headers() -> Column:
    return F.sort_array(F.array_except("header", _required_headers()))


def _file_status() -> Column:
    return F.coalesce(
        "defect", F.when(F.size(_missing_headers()) > 0, "missing_columns"), F.lit(OK)
    )
