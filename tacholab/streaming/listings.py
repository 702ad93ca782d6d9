"""Streaming jobs for vehicle listings and price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tacholab.operators.listings import updates
from tacholab.operators.listings.cleaning import (
    nullify_missing_tokens,
    parse_valid_listings,
)
from tacholab.operators.listings.columns import (
    RAW_COLUMNS,
    CURRENT_YEAR,
    DERIVED,
    ID,
    PRICE,
    TEXT_RAW_COLUMNS,
)
from tacholab.operators.listings.features import with_features
from tacholab.operators.pricing.model import PriceModel
from tacholab.plans.listing_store import ListingStore
from tacholab.runtime.scratch import materialize
from tacholab.sources import listing_csv
from tacholab.sources.csv_text import OK, plan_chunks, split_files
from tacholab.sources.incremental import KeyedTable
from tacholab.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400


class ListingFileIngestionJob(StreamJob):
    """Validates incoming CSV files and appends each distinct listing exactly once, cleaned and with derived features."""

    def __init__(
        self, spark: SparkSession, store: str, current_year: int = CURRENT_YEAR
    ):
        super().__init__(spark, store)
        self._current_year = current_year

    def planned(self, files: DataFrame) -> DataFrame:
        return plan_chunks(files)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        files = split_files(source)
        # The deduplication state holds a 32-byte digest instead of the full raw record, and only for valid records.
        digest = F.unhex(
            F.sha2(F.to_json(F.struct(*RAW_COLUMNS, listing_csv.EXTRA_CELLS)), 256)
        )
        records = listing_csv.read_records(files).select(
            *RAW_COLUMNS, digest.alias("digest")
        )
        deduplicated = (
            parse_valid_listings(records, self._current_year)
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        return {
            "listings": self.append_to(
                "listings", with_features(deduplicated, self._current_year)
            ),
            "files": self.append_to("files", listing_csv.validate_files(files)),
        }

    def result(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {'string' if name in TEXT_RAW_COLUMNS else 'double'}"
            for name in (*RAW_COLUMNS, *DERIVED)
        )
        return self.spark.read.schema(schema).parquet(self.path("listings"))

    def file_report(self) -> DataFrame:
        """Return the validation result for every file received."""
        schema = "file_id bigint, file_name string, status string, missing_columns array<string>, n_rows bigint"
        return self.spark.read.schema(schema).parquet(self.path("files"))

    def rejected_files(self) -> DataFrame:
        return self.file_report().where(F.col("status") != OK)


class DailyPricesJob(StreamJob):
    """Maintains the count and price statistics of new listings per UTC day and make. Relisted vehicles count again."""

    def __init__(
        self, spark: SparkSession, store: str, current_year: int = CURRENT_YEAR
    ):
        super().__init__(spark, store)
        self._current_year = current_year
        schema = "listed_on date, make string, n bigint, mean_price double, min_price double, max_price double"
        self._days = KeyedTable(spark, self.path("days"), schema, ["listed_on", "make"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        utc_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("listed_at") / _SECONDS_PER_DAY).cast("int")
        )
        daily_stats = (
            parse_valid_listings(nullify_missing_tokens(source), self._current_year)
            .dropna(subset=["listed_at", "make"])
            .groupBy(utc_day.alias("listed_on"), "make")
            .agg(
                F.count("*").alias("n"),
                F.avg(PRICE).alias("mean_price"),
                F.min(PRICE).alias("min_price"),
                F.max(PRICE).alias("max_price"),
            )
        )
        return {"days": self.once_per_batch(daily_stats, self._days, self._days.commit)}

    def result(self) -> DataFrame:
        return self._days.read()


class StockByMakeJob(StreamJob):
    """Maintains the stock count and mean price per make as updates to the initial `listings` arrive.

    Each batch subtracts superseded states from the totals and adds the latest ones, avoiding a full recomputation.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        listings: DataFrame,
        current_year: int = CURRENT_YEAR,
    ):
        super().__init__(spark, store)
        self._starting_listings = listings
        self._current_year = current_year
        self._listings = ListingStore(spark, self.path("listings"))
        self._totals = KeyedTable(
            spark, self.path("totals"), updates.STOCK_SCHEMA, updates.STOCK_KEY
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        states = self._listings.states
        self._listings.start_from(self._starting_listings)
        if not self._totals.exists():
            self._totals.commit(
                updates.compute_stock_deltas(
                    states.read(), current_year=self._current_year
                )
            )
        return {"totals": self.once_per_batch(source, states, self._apply)}

    def result(self) -> DataFrame:
        return updates.stock_by_make(self._totals.read())

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        states = self._listings.states
        stored_states = materialize(states.lookup(batch.select(ID)), "present")
        latest_states = materialize(
            updates.resolve_latest_states(batch, stored_states), "winners"
        )
        superseded_states = stored_states.join(
            latest_states.select(ID), ID, "left_semi"
        )
        deltas = materialize(
            updates.compute_stock_deltas(
                latest_states, superseded_states, self._current_year
            ),
            "changes",
        )
        stored_totals = self._totals.lookup(deltas.select(*updates.STOCK_KEY))
        # Commit the totals first: their deltas can only be computed before the superseded states are overwritten.
        self._totals.commit(
            updates.merge_stock_entries(stored_totals.unionByName(deltas)), batch_id
        )
        states.commit(latest_states, batch_id)


class PricePredictionJob(StreamJob):
    """Scores each incoming price request once, using the model loaded from `model_path` when the job is created."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        model_path: str,
        current_year: int = CURRENT_YEAR,
    ):
        super().__init__(spark, store)
        self._model = PriceModel.load(spark, model_path)
        self._current_year = current_year

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        predictions = self._model.price(source, self._current_year).select(
            "request_id", "requested_at", "predicted_price"
        )
        return {
            "answers": self.append_to(
                "answers", predictions.dropDuplicates(["request_id"])
            )
        }

    def result(self) -> DataFrame:
        schema = "request_id bigint, requested_at timestamp, predicted_price double"
        return self.spark.read.schema(schema).parquet(self.path("answers"))
