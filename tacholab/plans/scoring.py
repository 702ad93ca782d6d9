"""Batch scoring with a saved price model, and input drift detection against the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.listings.columns import CURRENT_YEAR
from tacholab.operators.listings.features import build_listing_features
from tacholab.operators.pricing.drift import input_drift
from tacholab.operators.pricing.model import PREDICTION, PriceModel, with_inputs
from tacholab.operators.pricing.split import INPUTS, SEED, TEST_FRACTION, assign_splits
from tacholab.operators.schema import require_columns
from tacholab.sources.outputs import Run, publish_table
from tacholab.sources.tables import read_parquet


def score_requests(
    model: PriceModel, requests_df: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Predict one price per `request_id`. Deduplicates after scoring so that only three columns are shuffled."""
    scored_df = model.price(
        require_columns(requests_df, ["request_id"], "requests"), current_year
    )
    return scored_df.select("request_id", PREDICTION, "predicted_price").dropDuplicates(
        ["request_id"]
    )


def price_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output: str,
    current_year: int = CURRENT_YEAR,
) -> Run:
    """Score a table of requests and publish the predictions as `prices`."""
    predictions_df = score_requests(
        PriceModel.load(spark, model_path),
        read_parquet(spark, requests_path),
        current_year,
    )
    return publish_table(predictions_df, output, "prices")


def request_drift(
    raw_listings_df: DataFrame,
    requests_df: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute `input_drift` between the training set and the deduplicated requests."""
    split_df = assign_splits(
        build_listing_features(raw_listings_df, current_year),
        test_share=test_share,
        seed=seed,
    )
    request_inputs_df = with_inputs(
        require_columns(requests_df, ["request_id"], "requests"), current_year
    )
    return input_drift(
        split_df.where("side = 'train'"),
        request_inputs_df.select("request_id", *INPUTS).distinct(),
    )
