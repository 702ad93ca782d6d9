"""Read recordings uploaded as CSV: a header, then one record per sample with a column per lead.

In addition to the standard upload columns, each file has `time_column`, the name of its time column (in seconds),
and `stated_fs_hz`, the sampling rate declared by the sender. Either may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.functions.cells import parse_number
from tacholab.functions.stretch import median_of_sorted
from tacholab.operators.distribution import Distribution
from tacholab.operators.ecg.screening import has_valid_sampling_rate
from tacholab.operators.reshape import with_columns_no_pushdown
from tacholab.runtime.scratch import materialize
from tacholab.sources.csv_text import (
    OK,
    CHUNK_KEY,
    find_column_index,
    split_cells,
    split_files,
)
from tacholab.sources.uploads import read_uploads

SUFFIXES = (".csv",)
# Fallback sampling rate when none is stated and none can be inferred from the time column.
DEFAULT_FS_HZ = 250.0


def read_signal_files(
    spark: SparkSession,
    path: str,
    time_column: str | None = None,
    fs_hz: float | None = None,
) -> DataFrame:
    """Read CSV files from a directory or an uploads table and split them with `build_signal_chunks`."""
    return build_signal_chunks(read_uploads(spark, path, SUFFIXES), time_column, fs_hz)


def build_signal_chunks(
    files: DataFrame,
    time_column: str | None = None,
    fs_hz: float | None = None,
    infer_always: bool = True,
) -> DataFrame:
    """Split uploaded files into chunks, each with its file's status and sampling rate.

    `time_column` and `fs_hz` are defaults for files that do not specify them. The rate is inferred from the median
    time step, which is robust to repeated timestamps and gaps. A stated rate takes precedence. If `infer_always` is
    false, inference is skipped for files with a stated rate, which saves a pass over large files.
    """
    defaults = {
        "time_column": F.lit(time_column).cast("string"),
        "stated_fs_hz": F.lit(fs_hz).cast("double"),
    }
    metadata = {
        name: F.coalesce(name, value) if name in files.columns else value
        for name, value in defaults.items()
    }
    unsplit_df, split_df, chunk_keys, _ = split_files(files.withColumns(metadata))

    should_infer = F.lit(infer_always) | F.col("stated_fs_hz").isNull()
    median_step = F.col("median_step_s")
    chunks = _with_time_steps(unsplit_df, should_infer).withColumn(
        "median_step_s", median_of_sorted(F.col("steps"))
    )
    if split_df is not None:
        chunks = chunks.unionByName(
            _with_median_across_chunks(
                _with_time_steps(split_df, should_infer), chunk_keys, should_infer
            )
        )
    inferred_rate = F.when(median_step > 0, F.rint(1 / median_step)).when(
        should_infer, DEFAULT_FS_HZ
    )
    return chunks.withColumns(
        {
            "inferred_fs_hz": inferred_rate,
            "fs_hz": F.coalesce("stated_fs_hz", inferred_rate),
        }
    )


def file_report(chunks: DataFrame) -> DataFrame:
    """Return each file's `status` and, for valid files, `n_rows`, `median_step_s`, `inferred_fs_hz` and `fs_hz`.

    `status` is 'unreadable', 'empty', 'malformed', 'no_time_column' or 'ok'.
    """
    metric_names = ("n_rows", "median_step_s", "inferred_fs_hz", "fs_hz")
    metric_cols = (
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in metric_names
    )
    first_chunks = chunks.where(F.col("piece_no") == 0).withColumnRenamed(
        "n_records", "n_rows"
    )
    return first_chunks.select("file_id", "file_name", "status", *metric_cols)


def read_samples(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot valid files into `file_id`, `lead_name`, `sample_idx`, `fs_hz`, `time_s` and `mv`, in file order.

    Every column except the time column is a lead. An empty or unparseable cell produces a row with a null `mv`.
    """
    header = F.col("header")
    sample_idx = F.col("sample_idx")
    leads = F.transform(
        F.array_except(header, F.array("time_column")),
        lambda name: F.struct(
            name.alias("lead_name"), find_column_index(header, name).alias("place")
        ),
    )
    exploded_records = F.posexplode(
        F.when(F.col("status") == OK, F.col("records"))
    ).alias("record_no", "record")
    parsed_time, mv = (
        parse_number(F.get("cells", F.col(index_col)))
        for index_col in ("time_place", "place")
    )
    return (
        chunks.withColumn("leads", leads)
        .select(
            "file_id",
            *passthrough_cols,
            "fs_hz",
            "time_place",
            "leads",
            "records_before",
            exploded_records,
        )
        .withColumn("sample_idx", F.col("records_before") + F.col("record_no"))
        .withColumn("cells", split_cells(F.col("record")))
        .withColumn(
            "time_s",
            F.when(F.col("time_place") >= 0, parsed_time).when(
                has_valid_sampling_rate(), sample_idx / F.col("fs_hz")
            ),
        )
        .select("*", F.inline("leads"))
        .select(
            "file_id",
            "lead_name",
            sample_idx,
            "fs_hz",
            "time_s",
            mv.alias("mv"),
            *passthrough_cols,
        )
    )


def _with_time_steps(chunks: DataFrame, should_infer: Column) -> DataFrame:
    """Add `status`, the time column's index as `time_place`, and the sorted time `steps` that end in each chunk."""
    times = F.col("times")
    time_index = find_column_index(F.col("header"), F.col("time_column"))
    status = F.coalesce("defect", F.when(time_index < 0, "no_time_column"), F.lit(OK))
    records = F.concat(F.array("previous_record"), "records")
    time_cells = F.transform(
        records, lambda record: F.get(split_cells(record), F.col("time_place"))
    )
    steps = F.zip_with(
        F.slice(times, 2, F.size(times)),
        times,
        lambda current, previous: current - previous,
    )
    return (
        with_columns_no_pushdown(chunks, {"time_place": time_index, "status": status})
        .withColumn(
            "times",
            F.when(
                should_infer & (F.col("time_place") >= 0),
                F.transform(time_cells, parse_number),
            ),
        )
        .withColumn("steps", F.sort_array(F.array_compact(steps)))
    )


def _with_median_across_chunks(
    chunks: DataFrame, chunk_keys: DataFrame, should_infer: Column
) -> DataFrame:
    steps = chunks.where(should_infer).select(
        "file_id", F.explode_outer("steps").alias("step")
    )
    steps = Distribution.of(steps, ["file_id"], "step")
    if not steps.n_entries:
        return chunks.withColumn("median_step_s", F.lit(None).cast("double"))
    medians = steps.describe({"median_step_s": 0.5}).select("file_id", "median_step_s")
    return chunks.join(
        materialize(chunk_keys.join(medians, "file_id", "left"), "median-steps"),
        CHUNK_KEY,
    )
