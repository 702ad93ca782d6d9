"""File- and record-level reconciliation for a folder of dealer uploads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.listings import cleaning
from tacholab.operators.listings.columns import CURRENT_YEAR
from tacholab.runtime.scratch import frees_scratch, materialize
from tacholab.sources import listing_csv
from tacholab.sources.csv_text import OK, split_files
from tacholab.sources.outputs import Run, start_run
from tacholab.sources.uploads import ANY_SUFFIX, read_raw_files
from tacholab.streaming.folders import FolderWatcher
from tacholab.streaming.listings import ListingFileIngestionJob

logger = logging.getLogger(__name__)

# Use large micro-batches: each one commits every state partition, and latency does not matter during catch-up.
_CATCH_UP_FILES_PER_BATCH = 50_000


@frees_scratch
def reconcile_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    id_pattern: str | None = None,
    stream_store: str | None = None,
    current_year: int = CURRENT_YEAR,
) -> Run:
    """Publish a `manifest` with one row per file in the folder, regardless of file name or size.

    Each row contains `file_id`, `stored_name`, `n_bytes`, `status` and `n_rows`. Records are deduplicated across all
    'ok' files, keeping the copy with the lowest file ID. Each record counts toward one of `n_repeats`, `n_implausible`
    or `n_loaded` for its source file. File IDs are hashes of the file names or, if `id_pattern` is set, are extracted
    from the names using its first capture group.

    If `stream_store` is set, also runs the streaming ingestion stored there until it catches up, and publishes
    `disagreements`, the files for which the stream does not report the same status.
    """
    files = read_raw_files(spark, folder)
    files = split_files(_with_file_ids(files, id_pattern) if id_pattern else files)
    is_valid = cleaning.validation_outcome(current_year) == cleaning.KEPT
    counts_by_file = cleaning.parse_numbers(
        listing_csv.deduplicate_records(files)
    ).groupBy("file_id")
    counts_by_file = counts_by_file.agg(
        F.count_if(~is_valid).alias("n_implausible"),
        F.count_if(is_valid).alias("n_loaded"),
    )

    count_exprs = {name: F.zeroifnull(name) for name in ("n_implausible", "n_loaded")}
    count_exprs = {
        "n_repeats": F.col("n_rows") - sum(count_exprs.values()),
        **count_exprs,
    }
    manifest_df = listing_csv.validate_files(files, "n_bytes").join(
        materialize(counts_by_file, "originals"), "file_id", "left"
    )
    run = start_run(spark, output)
    manifest_df = run.write_table(
        "manifest",
        manifest_df.select(
            "file_id",
            F.col("file_name").alias("stored_name"),
            "n_bytes",
            "status",
            "n_rows",
            *(
                F.when(F.col("status") == OK, expr).alias(name)
                for name, expr in count_exprs.items()
            ),
        ),
    )
    metadata = {"files": dict(manifest_df.groupBy("status").count().collect())}
    if stream_store:
        ingestion_job = ListingFileIngestionJob(spark, stream_store, current_year)
        FolderWatcher(
            ingestion_job, folder, ANY_SUFFIX, _CATCH_UP_FILES_PER_BATCH
        ).run()
        stream_status_df = ingestion_job.file_report().select("file_name", "status")
        mismatched_df = manifest_df.select("stored_name", "status").subtract(
            stream_status_df
        )
        metadata["n_disagreements"] = run.write_table(
            "disagreements", mismatched_df
        ).count()
    logger.log(
        logging.WARNING if metadata.get("n_disagreements") else logging.INFO,
        "Reconciled %s: %s",
        folder,
        metadata,
    )
    run.finish(**metadata)
    return run


def _with_file_ids(files_df: DataFrame, id_pattern: str) -> DataFrame:
    files_df = files_df.withColumn(
        "file_id", F.regexp_extract("file_name", id_pattern, 1).try_cast("long")
    )
    id_counts_df = files_df.groupBy("file_id").agg(
        F.count("*").alias("n"), F.max("file_name").alias("file_name")
    )
    if invalid_row := id_counts_df.where(
        F.col("file_id").isNull() | (F.col("n") > 1)
    ).first():
        raise ValueError(
            f"The pattern {id_pattern!r} gives {invalid_row.file_name} no id of its own"
        )
    return files_df
