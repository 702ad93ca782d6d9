"""Tests for price model training, persistence, linear solvers and categorical encoding."""

import json
import math
import time
from dataclasses import replace
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tacholab.functions import solvers
from tacholab.operators.pricing import binning, linear, preprocessing
from tacholab.operators.pricing.model import PREDICTION, PriceModel
from tacholab.operators.pricing.preprocessing import Preprocessor
from tacholab.operators.pricing.split import Split
from tacholab.queries.listings import build_features
from tacholab.sources.tables import read_table
from tests.brute_force.pricing import LinearModel
from tests.compare import assert_same_rows

SMALL_ENSEMBLES = {
    "random_forest": {"n_trees": 12, "max_depth": 4},
    "boosted_trees": {"n_trees": 12, "max_depth": 3, "row_share": 0.8},
}


@pytest.fixture(scope="module")
def split(spark, sample_dir):
    return Split.of(build_features(spark, sample_dir), n_folds=2)


@pytest.fixture(scope="module")
def preprocessor(split):
    return Preprocessor.fit(split.train)


@pytest.fixture(scope="module", params=SMALL_ENSEMBLES)
def trees(request, split, preprocessor):
    return PriceModel.fit(
        split.train, request.param, SMALL_ENSEMBLES[request.param], preprocessor
    )


def test_fit_is_independent_of_partitioning(trees, split):
    refitted_model = PriceModel.fit(
        split.train.repartition(3), trees.family, trees.params, trees.preprocessor
    )
    assert_same_rows(
        refitted_model.regressor.importances(), trees.regressor.importances()
    )


def test_reloaded_model_matches_original_on_edge_case_requests(
    spark, trees, odd_dir, tmp_path
):
    trees.save(spark, str(tmp_path))
    requests_df = read_table(spark, odd_dir, "price_requests")
    predictions = PriceModel.load(spark, str(tmp_path)).price(requests_df).toArrow()
    assert np.isfinite(predictions["predicted_price"].to_numpy()).all()
    assert_same_rows(predictions, trees.price(requests_df), absolute=0, relative=0)


def brute_force_shapley(nodes: dict, row: dict[str, float]) -> np.ndarray:
    """Compute exact Shapley values for one tree by enumerating all subsets of its split features."""

    def expected_value(subset: tuple, node) -> float:
        if node.feature is None:
            return node.leaf_value
        children = [nodes[2 * node.node_no], nodes[2 * node.node_no + 1]]
        if node.feature in subset:
            return expected_value(
                subset, children[int(row[node.feature] > node.threshold)]
            )
        return (
            sum(child.n_rows * expected_value(subset, child) for child in children)
            / node.n_rows
        )

    features = sorted({node.feature for node in nodes.values()} - {None})
    shapley_values = dict.fromkeys(row, 0.0)
    for size in range(len(features) + 1):
        for subset in combinations(features, size):
            subset_value = expected_value(subset, nodes[1])
            for feature in features:
                sign = 1 if feature in subset else -1
                shapley_values[feature] += (
                    sign
                    * subset_value
                    / (
                        len(features)
                        * math.comb(len(features) - 1, size - (feature in subset))
                    )
                )
    return np.array(list(shapley_values.values()))


def test_fit_is_independent_of_core_count(split, preprocessor, monkeypatch):
    def fit_and_predict(n_cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        model = PriceModel.fit(
            split.train, "random_forest", {"n_trees": 3}, preprocessor
        )
        return model.predict(split.test).select("listing_id", PREDICTION).toArrow()

    monkeypatch.setattr(binning, "_MIN_ROWS_PER_TASK", 100)
    assert_same_rows(fit_and_predict(2), fit_and_predict(4))


@pytest.mark.parametrize(
    "params", [{}, {"alpha": 0.01}], ids=["least squares", "elastic net"]
)
def test_iterative_solvers_match_dense_solution(split, monkeypatch, params):
    monkeypatch.setattr(linear, "_DENSE_FEATURES", 0)
    monkeypatch.setattr(preprocessing, "_INLINE_VOCABULARY_BYTES", 0)
    model = PriceModel.fit(
        split.train, "elastic_net" if params else "linear_regression"
    )
    expected = LinearModel(split.train.toPandas(), **params)
    np.testing.assert_allclose(
        model.regressor.coefficients, expected.weights, rtol=0, atol=1e-8
    )


def test_solver_reports_non_convergence_at_max_iterations(
    split, preprocessor, monkeypatch, caplog
):
    monkeypatch.setattr(linear, "_DENSE_FEATURES", 0)
    moments = linear.compute_moments(split.train, [preprocessor])[0][False]
    assert (
        moments.least_squares().converged
        and moments.elastic_net(0.01, 0.5).converged
        and not caplog.text
    )
    monkeypatch.setattr(solvers, "MAX_ITERATIONS", 3)
    assert (
        not moments.least_squares().converged
        and not moments.elastic_net(0.01, 0.5).converged
    )
    assert caplog.text.count("not converged after 3 iterations") == 2


def test_distributed_moments_match_collected_moments(split, preprocessor, monkeypatch):
    collected = linear.compute_moments(split.train, [preprocessor])[0][False]
    monkeypatch.setattr(linear, "_COLLECTED_CELLS", 10)
    distributed = linear.compute_moments(split.train, [preprocessor])[0][False]
    vector = np.random.default_rng(1).normal(size=len(collected.means))
    for statistic in (
        lambda m: m.means,
        lambda m: m.variances,
        lambda m: m.times(vector),
    ):
        np.testing.assert_allclose(
            statistic(distributed), statistic(collected), rtol=0, atol=1e-10
        )


@pytest.mark.parametrize(
    "colour", ["color", "make"], ids=["distinct inputs", "one input repeats another"]
)
def test_block_solver_matches_reference_with_few_matrix_vector_products(
    split, monkeypatch, colour
):
    train_df = split.train.withColumn("color", F.col(colour))
    matvec_calls = []

    def make_counting_matvec(entries_df):
        matvec = linear._local_product(
            *(
                column.to_numpy()
                for column in entries_df.select("i", "j", "total").toArrow().columns
            )
        )
        return lambda vector: matvec_calls.append(1) or matvec(vector)

    limits = {"_COLLECTED_CELLS": 10, "_DENSE_FEATURES": 0, "_CATEGORIES_OF_A_BLOCK": 8}
    for name, value in (
        limits | {"_distributed_product": make_counting_matvec}
    ).items():
        monkeypatch.setattr(linear, name, value)
    moments = linear.compute_moments(train_df, [Preprocessor.fit(train_df)])[0][False]
    elastic_net_fit = moments.elastic_net(0.01, 0.5)
    assert (
        len(moments.blocks) >= 3
        and elastic_net_fit.converged
        and len(matvec_calls) < 150
    )
    for fitted, params in (
        (elastic_net_fit, {"alpha": 0.01}),
        (moments.least_squares(), {}),
    ):
        expected = LinearModel(train_df.toPandas(), **params).weights
        np.testing.assert_allclose(fitted.coefficients, expected, rtol=0, atol=1e-8)
    assert len(matvec_calls) < 200 or colour == "make"


def test_low_cardinality_encoding_avoids_join_and_matches_join_encoding(split):
    colours = F.array(
        *map(F.lit, ["it's", "back\\slash", "", "é", "e\u0301", "${x}", None, "unseen"])
    )
    df = split.rows.withColumn(
        "color", F.get(colours, (F.col("listing_id") % 8).cast("int"))
    )
    inline_encoder = Preprocessor.fit(df.where("NOT color <=> 'unseen'"))
    inline_df, joined_df = (
        encoder.design_matrix(df, ["listing_id"])
        for encoder in (inline_encoder, replace(inline_encoder, short_lists={}))
    )
    assert "Join" not in inline_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(inline_df, joined_df)
