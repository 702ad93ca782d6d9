"""Parse, validate and deduplicate raw listings."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.cells import null_if_missing, parse_number, strip_white_space
from tacholab.operators.listings.columns import (
    RAW_COLUMNS,
    CURRENT_YEAR,
    ID,
    NUMERIC_RAW_COLUMNS,
    PRICE,
    TEXT_RAW_COLUMNS,
)
from tacholab.operators.reshape import with_columns_no_pushdown, names_to_frame
from tacholab.operators.schema import require_columns, warn_of_extra_columns

EARLIEST_MODEL_YEAR = 1950
KEPT = "kept"
DUPLICATE = "duplicate"
OUTCOMES = (DUPLICATE, "bad_price", "bad_mileage", "bad_year", KEPT)


def nullify_missing_tokens(raw_df: DataFrame) -> DataFrame:
    """Require the 18 raw columns, read them as strings and replace missing-value tokens with null."""
    require_columns(raw_df, RAW_COLUMNS, "listings")
    return raw_df.withColumns({name: null_if_missing(name) for name in RAW_COLUMNS})


def deduplicate_with_counts(
    df: DataFrame, dedup_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Deduplicate on `dedup_cols`, keeping the row with the lowest `order_by` and adding the group size as `n_copies`.

    Uses an aggregation rather than a window so that heavily duplicated rows are combined before the shuffle.
    """
    agg_exprs = [
        F.min_by(name, order_by).alias(name)
        for name in df.columns
        if name not in dedup_cols
    ]
    deduped_df = df.groupBy(F.struct(*dedup_cols).alias("content")).agg(
        *agg_exprs, F.count("*").alias("n_copies")
    )
    return deduped_df.select("*", "content.*").select(*df.columns, "n_copies")


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the nine numeric columns as doubles; unparseable values become null."""
    parsed_cols = {name: parse_number(F.col(name)) for name in NUMERIC_RAW_COLUMNS}
    filter_cols = {
        name: parsed_cols.pop(name) for name in (PRICE, "mileage", "model_year")
    }
    return with_columns_no_pushdown(df, filter_cols).withColumns(parsed_cols)


def trim_categories(df: DataFrame) -> DataFrame:
    """Trim whitespace from the nine text columns. Case is preserved, and blank values become '' rather than null."""
    return df.withColumns(
        {name: strip_white_space(F.col(name)) for name in TEXT_RAW_COLUMNS}
    )


def validation_outcome(current_year: int = CURRENT_YEAR) -> Column:
    """Return the first validation rule that a parsed listing fails, or 'kept'. Only the price must be non-null."""
    return (
        F.when(F.coalesce(F.col(PRICE), F.lit(0.0)) <= 0, "bad_price")
        .when(F.col("mileage") < 0, "bad_mileage")
        .when(
            ~F.col("model_year").between(EARLIEST_MODEL_YEAR, current_year + 1),
            "bad_year",
        )
        .otherwise(KEPT)
    )


def parse_valid_listings(df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Parse, filter and trim listings whose missing-value tokens are already null. Supports streaming DataFrames."""
    return trim_categories(
        parse_numbers(df).where(validation_outcome(current_year) == KEPT)
    )


def deduplicate_listings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw listings, keeping the row with the smallest ID and adding `n_copies`.

    Rows are compared as untrimmed text on all columns except the ID and timestamp, including any extra columns.
    """
    require_columns(raw_df, (ID, *RAW_COLUMNS), "listings")
    extra_cols = warn_of_extra_columns(
        raw_df, (ID, "listed_at", *RAW_COLUMNS), "listings"
    )
    return deduplicate_with_counts(
        nullify_missing_tokens(raw_df), [*RAW_COLUMNS, *extra_cols], F.col(ID)
    )


def clean_listings(raw_df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Drop duplicate and invalid listings, parse numeric columns and trim categorical columns."""
    return parse_valid_listings(
        deduplicate_listings(raw_df).drop("n_copies"), current_year
    )


def classify_listings(raw_df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Return the ID, `n_copies`, validation `outcome` and `unreadable_cells` count of each deduplicated listing."""
    parse_error_count = reduce(
        operator.add,
        (
            (F.col(name).isNotNull() & parse_number(F.col(name)).isNull()).cast("long")
            for name in NUMERIC_RAW_COLUMNS
        ),
    )
    parsed_df = parse_numbers(
        deduplicate_listings(raw_df).withColumn("unreadable_cells", parse_error_count)
    )
    return parsed_df.select(
        ID,
        "n_copies",
        validation_outcome(current_year).alias("outcome"),
        "unreadable_cells",
    )


def dropped_listings(raw_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows rejected by cleaning, each with its `outcome`."""
    outcomes_df = raw_df.join(classified_df.select(ID, "outcome"), ID, "left").fillna(
        {"outcome": DUPLICATE}
    )
    return outcomes_df.where(F.col("outcome") != KEPT)


def outcome_counts(classified_df: DataFrame) -> DataFrame:
    """Count rows and unparseable numeric values per outcome, with zeros for outcomes that do not occur."""
    original = F.struct("outcome", F.lit(1).cast("long").alias("n"))
    duplicates = F.struct(
        F.lit(DUPLICATE).alias("outcome"), (F.col("n_copies") - 1).alias("n")
    )
    counts = (
        classified_df.select(
            F.inline(F.array(original, duplicates)), "unreadable_cells"
        )
        .groupBy("outcome")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col("unreadable_cells")).alias("unreadable_cells"),
        )
    )
    return (
        names_to_frame(classified_df.sparkSession, OUTCOMES, "outcome")
        .join(counts, "outcome", "left")
        .fillna(0)
    )
