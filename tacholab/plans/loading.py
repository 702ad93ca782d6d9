"""Jobs that load dealer CSV files into a cleaned table and audit the rows dropped during cleaning."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.listings import cleaning
from tacholab.operators.listings.columns import RAW_COLUMNS, CURRENT_YEAR
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import frees_scratch, materialize
from tacholab.runtime.storage import Location
from tacholab.sources import listing_csv
from tacholab.sources.csv_text import OK, SplitFiles, split_files
from tacholab.sources.listing_csv import RECORD_KEY
from tacholab.sources.outputs import Run, start_run
from tacholab.sources.uploads import read_raw_files

logger = logging.getLogger(__name__)


@frees_scratch
def load_and_clean(
    spark: SparkSession, files_path: str, output: str, current_year: int = CURRENT_YEAR
) -> Run:
    """Validate a folder or table of CSV files and clean the valid ones as a single dataset.

    Publishes `listings` and `file_report`, which lists each file's missing and extra columns. The run metadata
    includes the rejected file count and the row count per outcome.
    """
    files = listing_csv.read_listing_files(spark, files_path)
    run = start_run(spark, output)
    file_counts, row_counts = run_concurrently(
        spark,
        [
            lambda: _report_files(run, files),
            lambda: _write_clean_rows(run, files, RECORD_KEY, current_year),
        ],
    )
    run.finish(**file_counts, rows=row_counts)
    return run


@frees_scratch
def load_export(
    spark: SparkSession, file_path: str, output: str, current_year: int = CURRENT_YEAR
) -> Run:
    """Validate and clean a full market export, delivered as a single CSV file of any name and size.

    Publishes `listings`, where `row_no` is the record's position in the file. The run metadata includes the row count
    per outcome. Raises `SchemaError` if the file is empty, malformed or missing a required column.
    """
    location = Location(spark, file_path)
    if not (location.exists() and location.is_file()):
        raise FileNotFoundError(f"No CSV file at {file_path}")
    file = listing_csv.require_valid(split_files(read_raw_files(spark, file_path)))
    if extra_columns := listing_csv.validate_files(file).first().extra_columns:
        logger.warning("%s has extra columns: %s", file_path, ", ".join(extra_columns))
    run = start_run(spark, output)
    run.finish(
        rows=_write_clean_rows(run, file, ["row_no"], current_year),
        extra_columns=extra_columns,
    )
    return run


@frees_scratch
def audit_cleaning(
    spark: SparkSession, data_path: str, output: str, current_year: int = CURRENT_YEAR
) -> Run:
    """Publish `outcomes` (raw listing counts by cleaning outcome) and `quarantine` (dropped rows with the reason)."""
    raw_df = listing_csv.read_raw_listings(spark, data_path)
    classified_df = materialize(
        cleaning.classify_listings(raw_df, current_year), "judged"
    )
    run = start_run(spark, output)
    run.write_tables(
        outcomes=lambda: cleaning.outcome_counts(classified_df),
        quarantine=lambda: cleaning.dropped_listings(raw_df, classified_df),
    )
    run.finish()
    return run


def _report_files(run: Run, files: SplitFiles) -> dict[str, int]:
    def format_example(array_column: str) -> Column:
        return F.array_join(
            F.max(F.when(F.size(array_column) > 0, F.col(array_column))), ", "
        )

    report_df = run.write_table("file_report", listing_csv.validate_files(files))
    n_files, n_rejected, n_with_extras, missing_example, extra_example = report_df.agg(
        F.count("*"),
        F.count_if(F.col("status") != OK),
        F.count_if(F.size("extra_columns") > 0),
        format_example("missing_columns"),
        format_example("extra_columns"),
    ).first()
    if n_rejected:
        detail = f" (one lacks {missing_example})" if missing_example else ""
        logger.warning(
            "Rejected %d of %d files%s; see %s",
            n_rejected,
            n_files,
            detail,
            run.path("file_report"),
        )
    if n_with_extras:
        logger.warning(
            "%d files have extra columns, such as %s", n_with_extras, extra_example
        )
    return {"n_files": n_files, "n_rejected_files": n_rejected}


def _write_clean_rows(
    run: Run, files: SplitFiles, key_columns: Sequence[str], current_year: int
) -> dict[str, int]:
    deduplicated_df = listing_csv.deduplicate_records(files)
    outcome = cleaning.validation_outcome(current_year)
    observation = Observation()
    count_exprs = {name: F.count_if(outcome == name) for name in cleaning.OUTCOMES}
    count_exprs[cleaning.DUPLICATE] = F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0))
    parsed_df = cleaning.parse_numbers(deduplicated_df).observe(
        observation, *(expr.alias(name) for name, expr in count_exprs.items())
    )
    valid_df = cleaning.trim_categories(parsed_df.where(outcome == cleaning.KEPT))
    run.write_table("listings", valid_df.select(*key_columns, *RAW_COLUMNS))
    logger.info("Rows per outcome: %s", observation.get)
    return observation.get
