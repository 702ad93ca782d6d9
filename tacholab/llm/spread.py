"""Skew-tolerant joins and running totals that stay distributed when one group holds much of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacholab.runtime.scratch import materialize

_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast `keys` if its row `count` is small enough, else leave it as is. Assumes a few fixed-width columns."""
    return F.broadcast(keys) if count <= _BROADCAST_KEYS else keys


def with_prefix_sums(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument with the sum of its expression over the preceding rows of the same group.

    The rows are range-partitioned. Windows run within each partition, and across a group on one total per partition.
    """
    partitioned = rows.withColumns(amounts).repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id()), "ranges"
    )

    def prefix_sum(
        name: str, partition_by: Sequence[str | Column], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    keys = [*group_cols, "range_no"]
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = totals.select(
        *keys,
        F.struct(
            *(prefix_sum(n, group_cols, ["range_no"]).alias(n) for n in amounts)
        ).alias("carried"),
    )
    sums = {
        name: F.col("carried")[name] + prefix_sum(name, keys, order) for name in amounts
    }
    return partitioned.join(offsets, keys).withColumns(sums).drop("range_no", "carried")
