"""Queries that profile the cleaned listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.distribution import Distribution
from tacholab.operators.listings import categories, charts, profile
from tacholab.operators.listings.columns import MEASURES_AND_PRICE, PRICE
from tacholab.plans import profiling
from tacholab.queries.listings import build_features
from tacholab.runtime.scratch import new_scratch_path
from tacholab.sources.tables import table_path


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column."""
    return profile.missing_summary(build_features(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.numeric_summary(_values(spark, data_dir, MEASURES_AND_PRICE))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's quartiles in a single pass using quantile sketches."""
    return profile.approx_quartiles(build_features(spark, data_dir))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR bounds and counts of mild and extreme outliers for each numeric column."""
    return profile.iqr_bounds(_values(spark, data_dir, MEASURES_AND_PRICE))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric attributes by the strength of their correlation with price."""
    return profile.target_correlation(build_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns."""
    return profile.correlation_matrix(build_features(spark, data_dir))


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median price by make, body type, fuel type, transmission, owner count and accident code."""
    return categories.price_by_category(
        _prices(spark, data_dir, categories.COMPARED_ATTRIBUTES)
    )


def approx_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and approximate median price per category for each string attribute."""
    return categories.approx_price_by_category(build_features(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price box plot statistics per category for 11 attributes."""
    return categories.box_stats(_prices(spark, data_dir, categories.BOX_ATTRIBUTES))


def category_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories separately by mean price and by median price."""
    return categories.category_centers(
        _prices(spark, data_dir, categories.CENTER_ATTRIBUTES)
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per price bin."""
    return charts.histogram(_values(spark, data_dir, [PRICE]))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed density estimate of prices."""
    return charts.density(_values(spark, data_dir, [PRICE]))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the scatter plots of price against numeric attributes."""
    return charts.scatter_points(build_features(spark, data_dir))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return its summary. The job also writes the chart tables."""
    run = profiling.profile_listings(
        spark, table_path(data_dir, "listings"), new_scratch_path(spark, "profile")
    )
    return run.read_table("summary")


def _values(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> Distribution:
    return Distribution.of_columns(build_features(spark, data_dir), columns)


def _prices(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> Distribution:
    return categories.category_prices(build_features(spark, data_dir), attributes)
