"""Queries that fit, tune, apply and explain price models."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.operators.listings.columns import ID, LOG_PRICE, PRICE
from tacholab.operators.pricing import evaluation, tuning
from tacholab.operators.pricing.attribution import Explanation
from tacholab.operators.pricing.model import BASELINE, PREDICTION, PriceModel
from tacholab.operators.pricing.preprocessing import Preprocessor, TrainingStatistics
from tacholab.operators.pricing.split import (
    N_FOLDS,
    Split,
    assign_splits,
    seeded_sample,
)
from tacholab.plans import refresh, scoring, searching, training
from tacholab.queries.listings import build_features, build_merged_store
from tacholab.runtime.scratch import new_scratch_path
from tacholab.sources.tables import read_table, table_path

PENALIZED_TREES = {
    "n_trees": 100,
    "max_depth": 4,
    "learning_rate": 0.1,
    "row_share": 1.0,
    "feature_share": 0.5,
    "l1": 1.0,
    "l2": 5.0,
}


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's inputs, label, train/test assignment and cross-validation fold."""
    return assign_splits(build_features(spark, data_dir)).drop(PRICE)


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's imputation value, centre and scale, fitted on the training set."""
    return TrainingStatistics.of(_build_split(spark, data_dir).train).report()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix for all listings in long format."""
    split = _build_split(spark, data_dir)
    preprocessor = Preprocessor.fit(split.train)
    matrix_df = preprocessor.with_feature_names(
        preprocessor.design_matrix(split.rows, [ID])
    )
    return matrix_df.select(ID, "feature", "feature_no", "feature_value")


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from the ordinary least squares (OLS) baseline."""
    return _test_predictions(spark, data_dir, BASELINE)


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from an elastic net model."""
    return _test_predictions(spark, data_dir, "elastic_net")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a random forest."""
    return _test_predictions(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from gradient-boosted trees."""
    return _test_predictions(spark, data_dir, "boosted_trees")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the OLS baseline and return the error per fold."""
    return tuning.CrossValidation(_build_split(spark, data_dir)).report()


def tune_model(
    spark: SparkSession,
    data_dir: str,
    search: tuning.Search = tuning.Search(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return random search trials. Defaults to 30 trials and five folds over each family's full search space."""
    tuning_results = tuning.tune(_build_split(spark, data_dir, n_folds), search)
    return tuning.trial_table(spark, tuning_results, n_folds).drop("is_guided")


def tune_model_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 trials of an adaptive, five-fold search over the full elastic net search space."""
    search = tuning.Search(families=["elastic_net"], guided=True)
    return tuning.trial_table(
        spark, tuning.tune(_build_split(spark, data_dir), search), N_FOLDS
    )


def resume_tree_search(
    spark: SparkSession,
    data_dir: str,
    search: tuning.Search = searching.TREE_SEARCH,
    fits_before_stop: int = 4,
) -> DataFrame:
    """Stop a hyperparameter search over both tree families early, resume it and return all per-fold scores."""
    data_path = table_path(data_dir, "listings")
    store_path = new_scratch_path(spark, "search")
    searching.search_settings(
        spark, data_path, store_path, replace(search, max_new_fits=fits_before_stop)
    )
    return searching.search_settings(spark, data_path, store_path, search).read_table(
        "trials"
    )


def penalized_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes of boosted trees trained with L1/L2 leaf penalties and 50% feature subsampling per tree."""
    data_path = table_path(data_dir, "listings")
    output = new_scratch_path(spark, "trees")
    return training.train_trees(
        spark, data_path, output, "boosted_trees", PENALIZED_TREES
    ).read_table("nodes")


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    search: tuning.Search = tuning.Search(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run the training job and return its model comparison. Uses the full hyperparameter search by default."""
    data_path = table_path(data_dir, "listings")
    output = new_scratch_path(spark, "training")
    return training.train_models(spark, data_path, output, search, n_folds).read_table(
        "comparison"
    )


def train_and_explain(
    spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 7
) -> DataFrame:
    """Train on the given split and return the best linear model's attribution distribution and metadata."""
    data_path = table_path(data_dir, "listings")
    output = new_scratch_path(spark, "training")
    search = tuning.Search(families=["elastic_net"], seed=seed)
    run = training.train_models(spark, data_path, output, search, test_share=test_share)
    best_model = PriceModel.load(spark, output)
    return run.read_table("attribution_spread").select(
        "place",
        ID,
        F.lit(best_model.test_share).cast("double").alias("test_share"),
        F.lit(best_model.seed).cast("long").alias("seed"),
        F.lit(best_model.family).alias("model_family"),
        F.lit(json.dumps(best_model.params) if best_model.params else None)
        .cast("string")
        .alias("best_params"),
        F.lit(run.read_json("metrics.json")["rmse"]).cast("double").alias("rmse"),
        "feature",
        "feature_value",
        "attribution",
        "scaled_value",
    )


def refresh_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a saved OLS baseline with one retrained on the updated listings, and report which is kept."""
    model_path = save_model(_build_split(spark, data_dir), BASELINE)
    store_path = build_merged_store(
        *(
            read_table(spark, data_dir, table)
            for table in ("listings", "listing_updates")
        )
    )
    return refresh.refresh_model(
        spark, store_path, model_path, new_scratch_path(spark, "refresh")
    ).read_table("comparison")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the price requests and the training set for each model input."""
    return scoring.request_drift(
        *(
            read_table(spark, data_dir, table)
            for table in ("listings", "price_requests")
        )
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS baseline's four test set metrics, which are also written as JSON."""
    split, model = _fit_model(spark, data_dir)
    return training.write_evaluation(
        model, split, new_scratch_path(spark, "evaluation")
    ).read_table("metrics")


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS baseline's test errors by make, body type, fuel type and age."""
    split, model = _fit_model(spark, data_dir)
    return evaluation.error_by_segment(model.predict(split.test))


def mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the OLS prediction and flag underpriced and overpriced listings."""
    split, model = _fit_model(spark, data_dir)
    return evaluation.price_verdicts(model.predict(split.rows))


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the OLS baseline, then predict a price for each request."""
    model = PriceModel.load(spark, save_model(_build_split(spark, data_dir), BASELINE))
    return scoring.score_requests(model, read_table(spark, data_dir, "price_requests"))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature attributions for each test prediction from the OLS baseline."""
    return _explain_model(spark, data_dir).attributions().drop(PREDICTION)


def tree_attributions(
    spark: SparkSession, data_dir: str, family: str = "boosted_trees"
) -> DataFrame:
    """Return exact per-feature Shapley values for each test prediction from boosted trees or a random forest."""
    return _explain_model(spark, data_dir, family).attributions()


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute attribution over the full test set."""
    return _explain_model(spark, data_dir).importance().drop("n_explained")


def sampled_attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean absolute attributions from a seeded sample of the test set."""
    split, model = _fit_model(spark, data_dir)
    importance_df = Explanation.of(model, seeded_sample(split.test)).importance()
    return importance_df.select(
        "feature", F.col("n_explained").alias("n_sampled"), "mean_abs_attribution"
    )


def forest_attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a random forest's features by mean absolute Shapley value over the full test set."""
    return _explain_model(spark, data_dir, "random_forest").importance()


def attribution_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributions and scaled feature values for the top 20 features."""
    return _explain_model(spark, data_dir).spread().drop("feature_value")


def save_model(split: Split, family: str) -> str:
    """Fit an untuned model, save it to a temporary, application-scoped location and return the path."""
    spark = split.rows.sparkSession
    path = new_scratch_path(spark, "model")
    PriceModel.fit(split.train, family).save(spark, path)
    return path


def _build_split(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> Split:
    return Split.of(build_features(spark, data_dir), n_folds)


def _fit_model(
    spark: SparkSession, data_dir: str, family: str = BASELINE
) -> tuple[Split, PriceModel]:
    split = _build_split(spark, data_dir)
    return split, PriceModel.fit(split.train, family)


def _explain_model(
    spark: SparkSession, data_dir: str, family: str = BASELINE
) -> Explanation:
    split, model = _fit_model(spark, data_dir, family)
    return Explanation.of(model, split.test)


def _test_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    split, model = _fit_model(spark, data_dir, family)
    return model.predict(split.test).select(ID, LOG_PRICE, PREDICTION)
