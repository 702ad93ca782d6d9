"""Derived listing features. All are computed row by row, so they also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.operators.listings.cleaning import clean_listings
from tacholab.operators.listings.columns import (
    RAW_COLUMNS,
    CURRENT_YEAR,
    DERIVED,
    ID,
    LOG_PRICE,
    PRICE,
)

# Assume that a vehicle of the current model year has been on the road for half a year.
YEARS_ON_ROAD_WHEN_NEW = 0.5


def with_usage_features(
    vehicles: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Add `vehicle_age`, `mileage_per_year` and `power_per_liter`. Each is null if any of its inputs is null."""
    years = current_year - F.col("model_year")
    age = F.when(years < 0, 0.0).otherwise(years)
    return vehicles.withColumns(
        {
            "vehicle_age": age,
            "mileage_per_year": F.col("mileage")
            / F.when(years <= 0, YEARS_ON_ROAD_WHEN_NEW).otherwise(years),
            "power_per_liter": F.try_divide("horsepower", "engine_size"),
        }
    )


def with_features(cleaned_df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Add the usage features and `log_price`, the label for the price models."""
    return with_usage_features(cleaned_df, current_year).withColumn(
        LOG_PRICE, F.log(PRICE)
    )


def build_listing_features(
    raw_df: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the base table for market analysis: the ID, 18 cleaned columns and four derived columns."""
    return with_features(clean_listings(raw_df, current_year), current_year).select(
        ID, *RAW_COLUMNS, *DERIVED
    )
