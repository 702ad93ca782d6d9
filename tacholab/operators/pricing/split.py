"""Model input selection and splitting of listings into training folds and a test set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.operators.listings.columns import ID, LOG_PRICE, PRICE
from tacholab.operators.schema import require_columns
from tacholab.runtime.scratch import materialize

# Excluded: model name (cardinality too high to encode), year (redundant with age) and location (weak price predictor).
NUMERIC_INPUTS = (
    "engine_size",
    "mileage",
    "horsepower",
    "torque",
    "owners",
    "fuel_efficiency",
    "vehicle_age",
    "mileage_per_year",
    "power_per_liter",
)
CATEGORICAL_INPUTS = (
    "make",
    "fuel_type",
    "transmission",
    "service_history",
    "color",
    "body_type",
    "drivetrain",
)
BINARY_INPUTS = ("accident_history",)
INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS, *BINARY_INPUTS)

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5


def listing_hash(seed: int = SEED) -> Column:
    """Return a uniformly distributed 32-bit hash that depends only on the listing id and the seed."""
    digest = F.md5(F.concat(F.col(ID).cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def assign_splits(
    listings: DataFrame,
    n_folds: int = N_FOLDS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return each listing's id, inputs, price and label, with its split (`side`) and, for training rows, its `fold`.

    Unlike a random split, a hash-based split stays stable across task retries and as the table grows.
    """
    if n_folds < 2 or not 0 <= test_share < 1:
        raise ValueError(
            "A split needs at least two folds and a test share from 0 up to 1"
        )
    require_columns(listings, (ID, *INPUTS, PRICE, LOG_PRICE), "listings")
    is_test = F.col("draw") < test_share * 2**32
    return listings.withColumn("draw", listing_hash(seed)).select(
        ID,
        F.when(is_test, "test").otherwise("train").alias("side"),
        F.when(~is_test, (F.col("draw") % n_folds).cast("int")).alias("fold"),
        *INPUTS,
        LOG_PRICE,
        PRICE,
    )


@dataclass(frozen=True)
class Split:
    """The materialized result of `assign_splits`, shared by fitting, tuning and evaluation."""

    rows: DataFrame
    n_folds: int
    test_share: float = TEST_FRACTION
    seed: int = SEED

    @classmethod
    def of(
        cls,
        listings: DataFrame,
        n_folds: int = N_FOLDS,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Split:
        return cls(
            materialize(assign_splits(listings, n_folds, test_share, seed), "split"),
            n_folds,
            test_share,
            seed,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")


def seeded_sample(listings: DataFrame, size: int = 500, seed: int = SEED) -> DataFrame:
    """Return the `size` listings with the smallest hashes, a pseudorandom sample independent of row order."""
    return listings.orderBy(listing_hash(seed), ID).limit(size)
