"""List raw files of any count, name or size into a manifest and read them by byte range, both on the executors.

Spark's built-in file sources list files on the driver, skip files that are empty or whose names start with `_` or `.`,
and can split only formats that they support. Here tasks use Arrow's file systems: local and mounted folders, HDFS,
S3, GCS and Azure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.reshape import arrow_schema, small_table, union_all
from tacholab.runtime.scratch import materialize_with_total
from tacholab.runtime.storage import Location

# Maximum size of a byte range that is read into a single row.
MAX_RANGE_BYTES = 1 << 30

_MANIFEST_SCHEMA = "root string, path string, file_name string, n_bytes bigint, modified_at timestamp, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as an equivalent number of bytes read.
_OPEN_COST_BYTES = 64 << 10


def can_list(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can open the file system of `path`."""
    try:
        fs.FileSystem.from_uri(Location(spark, path).uri())
    except (OSError, pa.ArrowException):
        return False
    return True


def list_entries(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Return a materialized manifest of a folder or a single file. Raises `FileNotFoundError` if `path` is missing.

    Its columns are `root` and `path`, which locate an entry, and `file_name`, `n_bytes`, `modified_at` and `is_folder`.
    Each folder is listed by a single task, and subfolders at the same depth are listed in parallel.
    """
    location = Location(spark, path)
    location.require("file or folder")
    root = location.uri()
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(root)
        for input_path in (
            input_path for batch in batches for input_path in batch["path"].to_pylist()
        ):
            info = file_system.get_file_info(input_path)
            entries = (
                [info]
                if info.is_file
                else file_system.get_file_info(
                    fs.FileSelector(input_path, allow_not_found=True)
                )
            )
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                rows = [
                    (
                        root,
                        entry.path,
                        entry.base_name,
                        entry.size,
                        entry.mtime,
                        entry.type == fs.FileType.Directory,
                    )
                    for entry in entries[start : start + _ENTRIES_PER_BATCH]
                ]
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    folders = small_table(spark, [(fs.FileSystem.from_uri(root)[1],)], "path string")
    levels = []
    while True:
        listing_df = folders.mapInArrow(list_paths, _MANIFEST_SCHEMA)
        level_df, n_folders = materialize_with_total(
            listing_df, "manifest", F.col("is_folder").cast("int")
        )
        levels.append(level_df)
        if not (recursive and n_folders):
            return union_all(levels)
        folders = level_df.where("is_folder").repartition(
            min(n_folders, default_task_count(spark)), "path"
        )


def spread(ranges: DataFrame, n_bytes: Column) -> DataFrame:
    """Repartition evenly, sizing tasks by the `n_bytes` each row will read. Spark would use only the metadata size."""
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    if ranges.isStreaming:
        return ranges.repartition(parallelism)
    cost = ranges.agg(F.sum(n_bytes + _OPEN_COST_BYTES)).first()[0] or 0
    return ranges.repartition(
        max(
            math.ceil(cost / _BYTES_PER_TASK),
            min(cost // (4 * _OPEN_COST_BYTES) + 1, parallelism),
        )
    )


def read_byte_range(start: Column, length: Column, required: bool = True) -> Column:
    """Read `length` bytes at offset `start` from the file that a manifest row refers to.

    If the file was deleted or truncated after listing, or `length` is null, fail the job when `required` is true and
    return null otherwise.
    """

    @F.arrow_udf("binary")
    def read_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_file_system = cache(lambda root: fs.FileSystem.from_uri(root)[0])
        for batch in batches:
            contents, buffered_bytes = [], 0
            for root, path, offset, size in zip(
                *(column.to_pylist() for column in batch)
            ):
                contents.append(
                    None
                    if size is None
                    else _read_bytes(get_file_system(root), path, offset, size)
                )
                if required and contents[-1] is None:
                    raise FileNotFoundError(
                        f"{path} has gone or shrunk while it was being read"
                    )
                buffered_bytes += size or 0
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
            if contents:
                yield pa.array(contents, pa.binary())

    return read_ranges("root", "path", start.cast("long"), length.cast("long"))


def with_content(files: DataFrame) -> DataFrame:
    """Add each manifest file's full content as `file_content`, or null if the file is missing or exceeds a gigabyte."""
    size = F.when(F.col("n_bytes") <= MAX_RANGE_BYTES, F.col("n_bytes"))
    return spread(files, size).withColumn(
        "file_content", read_byte_range(F.lit(0), size, required=False)
    )


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when the input size is unknown."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _read_bytes(
    file_system: fs.FileSystem, path: str, offset: int, size: int
) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            content = file.read_at(size, offset) if size else b""
    except FileNotFoundError:
        return None
    return content if len(content) == size else None
