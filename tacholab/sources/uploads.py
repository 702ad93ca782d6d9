"""Read uploads into one row per file: `file_id`, `file_name`, `received_at`, and the file's content or location.

A Parquet uploads table stores each file in `file_content`. Raw files are read in place: their rows form a manifest
of `root`, `path` and `n_bytes`, which the readers use to plan byte ranges.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.reshape import names_to_frame, union_all
from tacholab.operators.schema import require_columns
from tacholab.runtime.scratch import new_scratch_path
from tacholab.runtime.storage import Location
from tacholab.sources.files import can_list, list_entries
from tacholab.sources.tables import read_parquet

UPLOAD_COLUMNS = ("file_id", "file_name", "received_at", "file_content")
# The empty suffix matches every file.
ANY_SUFFIX = ("",)
# Spark's readers skip files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
_COPY_PREFIX = "copy-of-"


def is_parquet(spark: SparkSession, path: str, suffixes: Sequence[str]) -> bool:
    """Return whether `path` is a Parquet table rather than raw files matching `suffixes`.

    True if it ends in `.parquet`, or contains Parquet files or partition directories and no matching raw files.
    """
    return path.rstrip("/").endswith(".parquet") or _detect_file_types(
        _list_path_entries(spark, path), suffixes
    ) == (False, True)


def read_uploads(spark: SparkSession, path: str, suffixes: Sequence[str]) -> DataFrame:
    """Read a Parquet uploads table, a single file, or all files in a directory matching `suffixes` (case-insensitive).

    Raises `FileNotFoundError` if nothing matches. A raw file's id is a hash of its name, so it remains stable when
    files are added or the directory is moved.
    """
    if not path.rstrip("/").endswith(".parquet"):
        entries = _list_path_entries(spark, path)
        has_raw_files, has_table_parts = _detect_file_types(entries, suffixes)
        if has_raw_files:
            return _load_raw_files(entries, path, suffixes)
        if not has_table_parts:
            raise FileNotFoundError(
                f"No Parquet table and no {', '.join(suffixes)} files at {path}"
            )
    return _ensure_min_partitions(
        require_columns(read_parquet(spark, path), UPLOAD_COLUMNS, "uploads")
    )


def read_raw_files(
    spark: SparkSession, path: str, suffixes: Sequence[str] = ANY_SUFFIX
) -> DataFrame:
    """Read raw files like `read_uploads`, without checking for a Parquet table. The directory may be empty."""
    return _load_raw_files(_list_path_entries(spark, path), path, suffixes)


def is_manifest(files: DataFrame) -> bool:
    """Return whether `files` is a manifest, meaning the file contents have not been loaded."""
    return "file_content" not in files.columns


def has_suffix(suffixes: Sequence[str]) -> Column:
    return F.col("file_name").rlike(rf"(?i)({'|'.join(map(re.escape, suffixes))})\z")


def as_uploads(
    entries: DataFrame,
    suffixes: Sequence[str],
    key_cols: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Convert manifest entries for files matching `suffixes` into upload rows."""
    return entries.where(~F.col("is_folder") & has_suffix(suffixes)).select(
        F.xxhash64(*key_cols).alias("file_id"),
        "file_name",
        F.col("modified_at").alias("received_at"),
        "root",
        "path",
        "n_bytes",
    )


def _list_path_entries(spark: SparkSession, path: str) -> DataFrame:
    if can_list(spark, path):
        return list_entries(spark, path)
    location = Location(spark, path)
    location.require("file or folder")
    return names_to_frame(spark, location.names(), "file_name").withColumn(
        "is_folder", F.lit(False)
    )


def _detect_file_types(
    entries: DataFrame, suffixes: Sequence[str]
) -> tuple[bool, bool]:
    """Return two flags: whether `entries` has matching raw files, and whether it has Parquet files or partitions."""
    is_table_part = F.col("file_name").endswith(".parquet") | F.col(
        "file_name"
    ).contains("=")
    counts = entries.agg(
        F.count_if(~F.col("is_folder") & has_suffix(suffixes)),
        F.count_if(is_table_part),
    ).first()
    return counts[0] > 0, counts[1] > 0


def _load_raw_files(
    entries: DataFrame, path: str, suffixes: Sequence[str]
) -> DataFrame:
    if "root" in entries.columns:
        return as_uploads(entries, suffixes)
    return _read_whole_files(
        Location(entries.sparkSession, path),
        entries.where(has_suffix(suffixes)).select("file_name"),
    )


def _read_whole_files(location: Location, file_names: DataFrame) -> DataFrame:
    """Read files from a file system that only Hadoop can access. Each file becomes one row, limiting it to 2 GB."""
    reader = location.spark.read.format("binaryFile")
    file_name = F.substring_index("path", "/", -1)
    files = reader.load(location.path).withColumn("file_name", file_name)
    if hidden_names := [
        name for (name,) in file_names.collect() if name.startswith(_HIDDEN_PREFIXES)
    ]:
        staging_dir = Location(
            location.spark, new_scratch_path(location.spark, "hidden-files")
        )
        for name in hidden_names:
            (location if location.is_file() else location / name).copy_to(
                staging_dir / f"{_COPY_PREFIX}{name}"
            )
        original_name = F.substr(file_name, F.lit(len(_COPY_PREFIX) + 1))
        files = files.union(
            reader.load(staging_dir.path).withColumn("file_name", original_name)
        )
    # The reader also skips zero-byte files, so add them back.
    empty_files = file_names.subtract(files.select("file_name")).withColumns(
        {"content": F.lit(b""), "length": F.lit(0)}
    )
    return union_all(
        [files.join(file_names, "file_name", "left_semi"), empty_files]
    ).select(
        F.xxhash64("file_name").alias("file_id"),
        "file_name",
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("file_content"),
        F.col("length").alias("n_bytes"),
    )


def _ensure_min_partitions(files: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since parsing a file costs far more than shuffling it."""
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(n_cores, "file_id")
        if files.rdd.getNumPartitions() < n_cores
        else files
    )
