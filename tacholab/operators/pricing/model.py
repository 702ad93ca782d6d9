"""Fit, save, load and apply a price model that combines a preprocessor and a regressor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.functions.numeric import null_if_not_finite
from tacholab.functions.saplings import TreeSettings
from tacholab.operators.listings.columns import CURRENT_YEAR, MEASURES
from tacholab.operators.listings.features import with_usage_features
from tacholab.operators.pricing.binning import BinnedRows
from tacholab.operators.pricing.linear import LinearRegressor, Moments, compute_moments
from tacholab.operators.pricing.preprocessing import (
    Input,
    Preprocessor,
    TrainingStatistics,
)
from tacholab.operators.pricing.split import (
    BINARY_INPUTS,
    CATEGORICAL_INPUTS,
    INPUTS,
    SEED,
    TEST_FRACTION,
    Split,
    assign_splits,
)
from tacholab.operators.pricing.trees import TreeRegressor
from tacholab.operators.schema import require_columns
from tacholab.sources.outputs import Run, get_latest_finished_run, start_run

PREDICTION = "predicted_log_price"
BASELINE = "linear_regression"

LINEAR_FAMILIES = {BASELINE: Moments.least_squares, "elastic_net": Moments.elastic_net}
TREE_FAMILIES = ("random_forest", "boosted_trees")
FAMILIES = (*LINEAR_FAMILIES, *TREE_FAMILIES)

# Default hyperparameters for each model family.
DEFAULT_PARAMS = {
    BASELINE: {},
    "elastic_net": {"alpha": 0.01, "l1_ratio": 0.5},
    "random_forest": {
        "n_trees": 100,
        "max_depth": 5,
        "min_leaf": 2,
        "min_split": 2,
        "split_features": "all",
    },
    "boosted_trees": {
        "n_trees": 100,
        "max_depth": 2,
        "learning_rate": 0.25,
        "row_share": 1.0,
        "feature_share": 1.0,
        "l1": 0.0,
        "l2": 1.0,
    },
}

_METADATA_FILE = "model.json"
_TREES_TABLE = "model_trees"
_VOCABULARY_TABLE = "model_vocabulary"


@dataclass(frozen=True)
class PriceModel:
    """Predicts log price from listing features. `test_share` and `seed` identify the model's train/test split."""

    family: str
    params: Mapping[str, Any]
    preprocessor: Preprocessor
    regressor: LinearRegressor | TreeRegressor
    n_train: int
    test_share: float = TEST_FRACTION
    seed: int = SEED

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        family: str = BASELINE,
        params: Mapping[str, Any] | None = None,
        preprocessor: Preprocessor | None = None,
        seed: int = SEED,
        side_by_side: bool = False,
    ) -> PriceModel:
        """Fit a model of the given family. A supplied `preprocessor` is reused and must be fitted on the same rows.

        `seed` controls row and feature sampling for trees. `side_by_side` does not affect results; see `growing`.
        """
        if family not in FAMILIES:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
            )
        params = {**DEFAULT_PARAMS[family], **(params or {})}
        if family in LINEAR_FAMILIES:
            preprocessor = preprocessor or Preprocessor.fit(train_df)
            if preprocessor.inputs or not train_df.isEmpty():
                moments = compute_moments(train_df, [preprocessor])[0][False]
                return cls(
                    family,
                    params,
                    preprocessor,
                    LINEAR_FAMILIES[family](moments, **params),
                    moments.n,
                )
        else:
            settings = tree_settings(family, params, seed)
            rows = BinnedRows.of(
                train_df,
                TrainingStatistics.of(train_df),
                preprocessor and [preprocessor],
            )
            if rows.labels:
                regressor = TreeRegressor.fit(rows, settings, side_by_side)
                return cls(
                    family, params, rows.preprocessors[0], regressor, rows.n_rows
                )
        raise ValueError(
            "There are no training rows with input values to fit a model on"
        )

    def under(self, split: Split) -> PriceModel:
        """Return a copy of the model that records the train/test split it was fitted on."""
        return replace(self, test_share=split.test_share, seed=split.seed)

    def held_out(self, listings: DataFrame) -> DataFrame:
        """Return the featurized listings in the model's test split."""
        return assign_splits(
            listings, test_share=self.test_share, seed=self.seed
        ).where(F.col("side") == "test")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_log_price` to featurized listings."""
        return self.regressor.predict(
            require_columns(listings, INPUTS, "listings"), self.preprocessor, PREDICTION
        )

    def price(self, vehicles: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
        """Add `predicted_log_price` and `predicted_price` to raw batch or streaming vehicles with typed numeric columns.

        Rows are not filtered or cleaned. NaN and infinite values are treated as missing.
        """
        return self.predict(with_inputs(vehicles, current_year)).withColumn(
            "predicted_price", F.exp(PREDICTION)
        )

    def write_into(self, run: Run) -> None:
        """Write the model to a run's output, where `load` can read it once the run has finished."""
        metadata = {
            "family": self.family,
            "params": dict(self.params),
            "training": {
                "n_train": self.n_train,
                "test_share": self.test_share,
                "seed": self.seed,
            },
            "inputs": [asdict(input_spec) for input_spec in self.preprocessor.inputs],
        }
        run.write_table(
            _VOCABULARY_TABLE, self.preprocessor.vocabulary.hint("rebalance")
        )
        if isinstance(self.regressor, TreeRegressor):
            metadata["ensemble"] = dict(vars(self.regressor))
            run.write_table(_TREES_TABLE, metadata["ensemble"].pop("trees"), wide=True)
        else:
            metadata["linear"] = asdict(self.regressor)
        run.write_json(_METADATA_FILE, metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest run at `path`."""
        run = start_run(spark, path)
        self.write_into(run)
        run.finish(family=self.family)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load the latest model at `path`, regardless of family. Raises `FileNotFoundError` if there is none."""
        run = get_latest_finished_run(spark, path)
        if run is None or not (run.folder / _METADATA_FILE).exists():
            raise FileNotFoundError(f"No saved price model at {path}; train one first")
        metadata = run.read_json(_METADATA_FILE)
        family = metadata["family"]
        if family in TREE_FAMILIES:
            regressor = TreeRegressor(
                run.read_table(_TREES_TABLE), **metadata["ensemble"]
            )
        else:
            regressor = LinearRegressor(**metadata["linear"])
        preprocessor = Preprocessor(
            [Input(**entry) for entry in metadata["inputs"]],
            run.read_table(_VOCABULARY_TABLE),
        )
        return cls(
            family, metadata["params"], preprocessor, regressor, **metadata["training"]
        )


def tree_settings(family: str, params: Mapping[str, Any], seed: int) -> TreeSettings:
    """Build `TreeSettings` from `params`, using the family's defaults for missing values."""
    return TreeSettings(
        boosted=family == "boosted_trees",
        seed=seed,
        **{**DEFAULT_PARAMS[family], **params},
    )


def with_inputs(vehicles: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Replace NaN and infinity with null in raw vehicles with typed numeric columns, and add the derived features."""
    numeric_columns = (*MEASURES, *BINARY_INPUTS)
    require_columns(vehicles, (*numeric_columns, *CATEGORICAL_INPUTS), "vehicles")
    sanitized_df = vehicles.withColumns(
        {
            name: null_if_not_finite(F.col(name).cast("double"))
            for name in numeric_columns
        }
    )
    return with_usage_features(sanitized_df, current_year)
