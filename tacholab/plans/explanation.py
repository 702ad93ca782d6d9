"""Feature attributions for a saved price model, computed on held-out listings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tacholab.operators.listings.columns import CURRENT_YEAR
from tacholab.operators.listings.features import build_listing_features
from tacholab.operators.pricing.attribution import Explanation
from tacholab.operators.pricing.model import PriceModel
from tacholab.operators.pricing.split import seeded_sample
from tacholab.runtime.scratch import frees_scratch
from tacholab.sources.listing_csv import read_raw_listings
from tacholab.sources.outputs import Run, start_run


@frees_scratch
def explain_model(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output: str,
    sample_size: int | None = None,
    current_year: int = CURRENT_YEAR,
) -> Run:
    """Publish `attributions`, `attribution_importance` and `attribution_spread`, for all test rows or a sample."""
    model = PriceModel.load(spark, model_path)
    held_out = model.held_out(
        build_listing_features(read_raw_listings(spark, data_path), current_year)
    )
    listings = (
        held_out
        if sample_size is None
        else seeded_sample(held_out, sample_size, model.seed)
    )
    explanation = Explanation.of(model, listings)
    run = start_run(spark, output)
    run.write_table("attribution_importance", explanation.importance())
    run.write_tables(
        attributions=explanation.attributions, attribution_spread=explanation.spread
    )
    run.finish(family=model.family)
    return run
