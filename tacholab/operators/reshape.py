"""DataFrame reshaping helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacholab.functions.cells import number_as_text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which inlines the rows in the plan so reading them needs no Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def names_to_frame(spark: SparkSession, names: Sequence[str], column: str) -> DataFrame:
    """Create a DataFrame with one row per name, so reports can include names that have no matching data."""
    return small_table(spark, [(name,) for name in names], f"{column} string")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown. Use for expensive expressions that later filters depend on.

    The optimizer pushes a filter below a projection by inlining the projected expression, once per reference.
    It cannot do this through a generator, so the columns are produced by one.
    """
    passthrough = [name for name in df.columns if name not in columns]
    generated = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return df.select(*passthrough, generated).select(
        *dict.fromkeys([*df.columns, *columns])
    )


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot attributes to strings and drop null values, so that multiple groupings can share one shuffle.

    The result has the `id_columns`, the attribute name as `grouped_by` and its value as `category`.
    """
    dtypes = dict(df.dtypes)
    as_strings = [
        (
            F.col(name)
            if dtypes[name] == "string"
            else number_as_text(F.col(name).cast("double")).alias(name)
        )
        for name in attributes
    ]
    long_df = df.select(*id_columns, *as_strings).unpivot(
        list(id_columns), list(attributes), "grouped_by", "category"
    )
    return long_df.where(F.col("category").isNotNull())


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows of `id_columns`, `metric` (name) and `figure` (value), keeping null values."""
    metrics_df = df.select(
        *id_columns, *(F.col(name).cast("double") for name in metrics)
    )
    return metrics_df.unpivot(list(id_columns), list(metrics), "metric", "figure")
