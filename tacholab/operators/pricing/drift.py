"""Measure feature drift between a model's training data and its pricing requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.operators import ordered
from tacholab.operators.pricing.preprocessing import input_kind
from tacholab.operators.pricing.split import CATEGORICAL_INPUTS, INPUTS
from tacholab.operators.reshape import names_to_frame
from tacholab.runtime.scratch import materialize_with_total

_COUNTS = ("n_train", "train_missing", "n_requests", "request_missing")


def input_drift(train_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each dataset's non-null and null counts, `n_unseen` and the distribution `distance` per model input.

    For numeric inputs, unseen means outside the training range, and the distance is the Kolmogorov-Smirnov statistic.
    For categorical inputs, it means absent from training, and total variation distance is used. Both are exact.
    """
    stack_args = ", ".join(
        (
            f"'{name}', double(NULL), {name}"
            if name in CATEGORICAL_INPUTS
            else f"'{name}', {name}, string(NULL)"
        )
        for name in INPUTS
    )
    stack_expr = f"stack({len(INPUTS)}, {stack_args}) AS (input_name, number, text)"
    unpivoted_df = train_df.selectExpr("true AS is_train", stack_expr).union(
        requests_df.selectExpr("false", stack_expr)
    )
    is_train = F.col("is_train")
    is_missing = F.col("number").isNull() & F.col("text").isNull()
    count_exprs = (
        F.count_if(dataset_filter & null_filter)
        for dataset_filter in (is_train, ~is_train)
        for null_filter in (~is_missing, is_missing)
    )
    counts_df = unpivoted_df.groupBy("input_name", "number", "text").agg(
        *(expr.alias(name) for expr, name in zip(count_exprs, _COUNTS))
    )
    counts_df, n_values = materialize_with_total(counts_df, "frequencies")
    counts_df, groups = ordered.split_large_groups(
        counts_df, n_values, ["input_name"], ["number", "text"]
    )

    n_train = F.col("n_train")
    n_requests = F.col("n_requests")
    cumulative_df = groups.look(
        counts_df,
        trained_before=ordered.prefix_sum(n_train),
        requested_before=ordered.prefix_sum(n_requests),
        all_trained=ordered.group_aggregate(F.sum, n_train),
        all_requested=ordered.group_aggregate(F.sum, n_requests),
    )

    def abs_proportion_diff(train_count: Column, request_count: Column) -> Column:
        return F.abs(
            F.try_divide(train_count, F.col("all_trained"))
            - F.try_divide(request_count, F.col("all_requested"))
        )

    is_numeric = input_kind() == "num"
    n_train_before = F.col("trained_before")
    is_unseen = (n_train == 0) & (
        ~is_numeric | (n_train_before == 0) | (n_train_before == F.col("all_trained"))
    )
    ks_statistic = F.max(
        abs_proportion_diff(
            n_train_before + n_train, F.col("requested_before") + n_requests
        )
    )
    drift_df = cumulative_df.groupBy("input_name").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.sum(F.when(is_unseen, n_requests)).alias("n_unseen"),
        F.when(is_numeric, ks_statistic)
        .otherwise(F.sum(abs_proportion_diff(n_train, n_requests)) / 2)
        .alias("distance"),
    )
    inputs_df = names_to_frame(train_df.sparkSession, INPUTS, "input_name").withColumn(
        "kind", input_kind()
    )
    return inputs_df.join(drift_df, "input_name", "left").fillna(
        0, [*_COUNTS, "n_unseen"]
    )
