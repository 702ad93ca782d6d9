"""Shared column expressions and helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_text() -> Column:
    """Return `text` that is safe to decode, substituting the replacement character for malformed UTF-8."""
    return F.make_valid_utf8(text()).alias("text")


def word_count() -> Column:
    return F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, since they cannot be ordered by id or referenced in results."""
    return documents.where(F.col("doc_id").isNotNull())


def with_row_struct(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select the input row as a `row` struct, plus `columns`. Nesting avoids name collisions with temporary columns."""
    return documents.select(F.struct("*").alias("row"), *columns)
