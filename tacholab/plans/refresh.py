"""Job that retrains a saved price model on updated listings."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tacholab.operators.listings.columns import RAW_COLUMNS, CURRENT_YEAR, ID
from tacholab.operators.listings.features import build_listing_features
from tacholab.operators.pricing.evaluation import error_metrics
from tacholab.operators.pricing.model import PriceModel
from tacholab.operators.pricing.split import Split
from tacholab.operators.reshape import small_table
from tacholab.plans.listing_store import ListingStore
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import frees_scratch
from tacholab.sources.outputs import Run, start_run

logger = logging.getLogger(__name__)

# Smaller RMSE improvements are floating-point noise and do not justify replacing the model.
_MIN_IMPROVEMENT = 1e-9
_COMPARISON_SCHEMA = (
    "model_version string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, mape double, "
    "is_kept boolean"
)


@frees_scratch
def refresh_model(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    output: str,
    current_year: int = CURRENT_YEAR,
) -> Run:
    """Retrain the saved model on the listings at `store_path` with the same family, hyperparameters and split.

    Train/test assignment is stable per listing, so neither model was trained on the test rows used to compare them.
    The retrained model atomically replaces the saved one only if its RMSE is lower. Publishes `comparison`.
    """
    if output.rstrip("/") == model_path.rstrip("/"):
        raise ValueError("The comparison needs an output folder other than the model's")
    current_model = PriceModel.load(spark, model_path)
    store = ListingStore(spark, store_path)
    if not store.states.exists():
        raise FileNotFoundError(
            f"No stored listings at {store_path}; merge the updates first"
        )
    features_df = build_listing_features(
        store.listings().select(ID, *RAW_COLUMNS), current_year
    )
    split = Split.of(
        features_df, test_share=current_model.test_share, seed=current_model.seed
    )
    new_model = PriceModel.fit(
        split.train, current_model.family, current_model.params, seed=split.seed
    ).under(split)

    current_metrics, new_metrics = run_concurrently(
        spark,
        [
            error_metrics(model.predict(split.test)).first
            for model in (current_model, new_model)
        ],
    )
    is_better = (
        new_metrics.n_test > 0
        and current_metrics.rmse - new_metrics.rmse > _MIN_IMPROVEMENT
    )
    logger.info(
        "Test RMSE is %s for the saved model and %s for the refitted one",
        current_metrics.rmse,
        new_metrics.rmse,
    )
    rows = [
        ("current", current_model.n_train, *current_metrics, not is_better),
        ("refitted", new_model.n_train, *new_metrics, is_better),
    ]
    run = start_run(spark, output)
    run.write_table("comparison", small_table(spark, rows, _COMPARISON_SCHEMA))
    if is_better:
        new_model.save(spark, model_path)
    run.finish(replaced=is_better)
    return run
