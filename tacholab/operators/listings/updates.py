"""Apply listing updates idempotently, regardless of arrival order.

A listing's *state* consists of its 18 raw columns, their version (`changed_at`, `last_update_id`) and the `withdrawn`
flag. Withdrawn listings are retained as tombstones so that an older, late-arriving update cannot reactivate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.operators.listings.cleaning import (
    nullify_missing_tokens,
    parse_valid_listings,
)
from tacholab.operators.listings.columns import RAW_COLUMNS, CURRENT_YEAR, ID, PRICE
from tacholab.operators.schema import require_columns

STATE_SCHEMA = (
    f"{ID} bigint, last_update_id bigint, changed_at timestamp, withdrawn boolean, "
    + ", ".join(f"{name} string" for name in RAW_COLUMNS)
)
STOCK_KEY = ("make", "unit_power")
STOCK_SCHEMA = "make string, unit_power bigint, n bigint, units decimal(38, 0)"


def initial_states(listings: DataFrame) -> DataFrame:
    """Return the initial state of each listing, before any updates."""
    return require_columns(listings, (ID, *RAW_COLUMNS), "listings").select(
        ID,
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(False).alias("withdrawn"),
        *RAW_COLUMNS,
    )


def resolve_latest_states(updates: DataFrame, states: DataFrame) -> DataFrame:
    """Return each listing's latest update if it is newer than the current state. The higher update ID breaks ties."""
    require_columns(
        updates, ("update_id", ID, "changed_at", "withdrawn", *RAW_COLUMNS), "updates"
    )
    latest_updates = (
        updates.withColumnRenamed("update_id", "last_update_id")
        .groupBy(ID)
        .agg(
            F.max_by(
                F.struct("last_update_id", "changed_at", "withdrawn", *RAW_COLUMNS),
                _version(),
            ).alias("state")
        )
        .select(ID, "state.*")
    )
    # A struct of nulls sorts first, so any update supersedes an initial state.
    current_versions = states.select(ID, _version().alias("present_version"))
    is_newer = F.col("present_version").isNull() | (
        _version() > F.col("present_version")
    )
    return (
        latest_updates.join(current_versions, ID, "left")
        .where(is_newer)
        .drop("present_version")
    )


def active_listings(states: DataFrame) -> DataFrame:
    """Return the raw listings that are not withdrawn."""
    return states.where(~F.col("withdrawn")).drop("changed_at", "withdrawn")


def compute_stock_deltas(
    added_df: DataFrame,
    removed_df: DataFrame | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute the change in listing count and total price per make from added and removed states.

    A running sum of doubles would accumulate rounding error, and one extreme price would absorb all the others. Each
    price is therefore stored as an integer number of `units` of 2 ** `unit_power`, which adds and subtracts exactly.
    """
    signed_df = added_df.withColumn("n", F.lit(1))
    if removed_df is not None:
        signed_df = signed_df.unionByName(removed_df.withColumn("n", F.lit(-1)))
    valid_df = parse_valid_listings(
        nullify_missing_tokens(active_listings(signed_df)), current_year
    ).where(F.col("make").isNotNull())
    units = (F.col(PRICE) / F.pow(2.0, "unit_power")).cast("long") * F.col("n")
    return merge_stock_entries(
        valid_df.withColumn(
            "unit_power", F.greatest(F.floor(F.log2(PRICE) / 8) * 8 - 53, F.lit(-1074))
        ).select(*STOCK_KEY, "n", units.cast("decimal(38, 0)").alias("units"))
    )


def merge_stock_entries(entries: DataFrame) -> DataFrame:
    """Sum stock entries by key, for example to apply deltas to stored totals."""
    return entries.groupBy(*STOCK_KEY).agg(
        F.sum("n").alias("n"), F.sum("units").alias("units")
    )


def stock_by_make(entries: DataFrame) -> DataFrame:
    """Return `n`, `total_price` and `mean_price` for each make that has listings."""
    total = F.sum(F.col("units").cast("double") * F.pow(2.0, "unit_power"))
    return (
        entries.where(F.col("n") > 0)
        .groupBy("make")
        .agg(
            F.sum("n").alias("n"),
            total.alias("total_price"),
            (total / F.sum("n")).alias("mean_price"),
        )
    )


def _version() -> Column:
    return F.struct("changed_at", "last_update_id")
