"""Queries that read, clean and maintain the vehicle listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.listings import cleaning
from tacholab.operators.listings.features import build_listing_features
from tacholab.plans import loading
from tacholab.plans.listing_store import ListingStore
from tacholab.runtime.scratch import new_scratch_path
from tacholab.sources import listing_csv
from tacholab.sources.csv_text import SplitFiles
from tacholab.sources.tables import read_table, table_path


def validate_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer file's validation status and any missing or extra columns."""
    return listing_csv.validate_files(_read_files(spark, data_dir)).drop("file_name")


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all valid dealer files into one table of raw strings."""
    return listing_csv.read_records(_read_files(spark, data_dir)).drop(
        listing_csv.EXTRA_CELLS
    )


def load_and_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loading job on the dealer files and return the cleaned listings."""
    run = loading.load_and_clean(
        spark, table_path(data_dir, "listing_files"), new_scratch_path(spark, "loaded")
    )
    return run.read_table("listings")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid listings with parsed numeric columns and trimmed categorical columns."""
    return cleaning.clean_listings(read_table(spark, data_dir, "listings"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings by cleaning outcome and quarantine the dropped rows."""
    run = loading.audit_cleaning(
        spark, table_path(data_dir, "listings"), new_scratch_path(spark, "audit")
    )
    return run.read_table("outcomes")


def quarantined_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected listings unmodified, with the rejection reason, so they can be sent back to their source."""
    raw_df = read_table(spark, data_dir, "listings")
    return cleaning.dropped_listings(raw_df, cleaning.classify_listings(raw_df))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings with age, annual mileage, power per litre and log price."""
    return build_listing_features(read_table(spark, data_dir, "listings"))


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update backlog into the stored raw listings and return the result."""
    tables = (
        read_table(spark, data_dir, table) for table in ("listings", "listing_updates")
    )
    return ListingStore(spark, build_merged_store(*tables)).listings()


def build_merged_store(listings: DataFrame, updates: DataFrame) -> str:
    """Merge the updates into a temporary, application-scoped listing store and return its path."""
    path = new_scratch_path(listings.sparkSession, "listing-store")
    store = ListingStore(listings.sparkSession, path)
    store.start_from(listings)
    store.merge_backlog(updates, n_batches=2)
    return path


def _read_files(spark: SparkSession, data_dir: str) -> SplitFiles:
    return listing_csv.read_listing_files(spark, table_path(data_dir, "listing_files"))
