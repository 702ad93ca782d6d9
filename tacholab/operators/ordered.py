"""Window functions over ordered groups of any size.

`Window.partitionBy(group)` sends an entire group to one task. This module splits each group into consecutive range
partitions of bounded size. Window functions run within each partition, and the results are combined with values for
the rest of the group, computed from a summary table with one row per partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tacholab.runtime.scratch import materialize, materialize_with_total

ROWS_PER_TASK_SETTING = "spark.tacholab.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
PARTITION_COLUMN = "part_no"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated one partition at a time.

    `over` applies the function. It runs once over the rows of each partition and once over each group's partition
    summaries, which are produced by `summarise`. `combine` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def prefix_sum(value: Column) -> WindowFunction:
    """Return the sum over all preceding rows in the group, or 0 for the first row."""
    return WindowFunction(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + offset,
    )


def row_index() -> WindowFunction:
    """Return the zero-based row index within the group."""
    return prefix_sum(F.lit(1))


def lag_value(value: Column) -> WindowFunction:
    """Return the previous row's value. Values must be non-null."""
    return WindowFunction(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> WindowFunction:
    """Return the next row's value. Values must be non-null."""
    return WindowFunction(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def first(value: Column) -> WindowFunction:
    """Return the value from the group's first row."""
    return WindowFunction(
        value,
        lambda v, window: F.first(v).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.min_by,
        lambda _, group_result: group_result,
    )


def group_aggregate(
    agg_fn: Callable[[Column], Column], value: Column
) -> WindowFunction:
    """Apply `F.sum`, `F.min` or `F.max` over the entire group."""
    return WindowFunction(
        value,
        lambda v, window: agg_fn(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda v, _: agg_fn(v),
        lambda _, group_result: group_result,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """The grouping keys, sort order and optional partition column for window functions.

    `order` must be unique within a group, and `part` names a column that is non-decreasing in that order. `part` may be
    None only if the groups are known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    part: str | None

    def look(self, rows: DataFrame, **window_fns: WindowFunction) -> DataFrame:
        """Add one column per window function."""
        if self.part is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
            )

        partition_keys = [*self.keys, self.part]
        rows = rows.where(keys_not_null(partition_keys))
        local_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(self.part)
        sort_key = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        summary_cols = {name: f"{name}_outside" for name in window_fns}

        summary_df = rows.groupBy(*partition_keys).agg(
            *(
                fn.summarise(fn.value, sort_key).alias(summary_cols[name])
                for name, fn in window_fns.items()
            )
        )
        summary_df = summary_df.withColumns(
            {
                column: window_fns[name].over(F.col(column), summary_window)
                for name, column in summary_cols.items()
            }
        )
        return (
            rows.withColumns(
                {
                    name: fn.over(fn.value, local_window)
                    for name, fn in window_fns.items()
                }
            )
            .join(summary_df, partition_keys)
            .withColumns(
                {
                    name: fn.combine(F.col(name), F.col(summary_cols[name]))
                    for name, fn in window_fns.items()
                }
            )
            .drop(*summary_cols.values())
        )

    def attach(self, rows: DataFrame, per_group_df: DataFrame) -> DataFrame:
        """Inner-join one row per group onto `rows`, adding the partition column to the join key to avoid skew."""
        if self.part is None:
            return rows.join(per_group_df, list(self.keys))
        partition_keys = [*self.keys, self.part]
        return rows.join(
            rows.select(*partition_keys).distinct().join(per_group_df, list(self.keys)),
            partition_keys,
        )


def keys_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Spark infers this filter for one side of a join anyway. Applying it before the plan branches keeps both branches
    identical, so they reuse the same shuffle exchange.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def rows_per_task(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a task should sort."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def split_large_groups(
    df: DataFrame, n_rows: int, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, OrderedGroups]:
    """Range-partition a materialized DataFrame evenly if any group exceeds the per-task row limit."""
    limit = rows_per_task(df)
    if (
        n_rows <= limit
        or df.groupBy(*keys).count().where(F.col("count") > limit).isEmpty()
    ):
        return df, OrderedGroups(keys, order_cols, None)
    # Range boundaries come from a random sample; materialize the result so all downstream reads use the same ones.
    partitioned_df = df.repartitionByRange(
        math.ceil(n_rows / limit), *keys, *order_cols
    )
    return materialize(
        partitioned_df.withColumn(PARTITION_COLUMN, F.spark_partition_id()), "ranges"
    ), OrderedGroups(keys, order_cols, PARTITION_COLUMN)


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    at_most: int,
) -> DataFrame:
    """Add a zero-based row index within each group. `at_most` is an upper bound on the total row count."""
    groups = OrderedGroups(keys, order_cols, None)
    if at_most > rows_per_task(rows):
        rows, groups = split_large_groups(
            *materialize_with_total(rows, "ranking"), keys, order_cols
        )
    return (
        groups.look(rows, **{output_col: row_index()})
        .withColumn(output_col, F.col(output_col).cast("int"))
        .drop(PARTITION_COLUMN)
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tie_break_col: str,
    output_col: str,
    at_most: int,
) -> DataFrame:
    """Rank each group's rows from 1 by descending `score_col`. `at_most` is an upper bound on the total row count."""
    rows = with_row_index(
        rows.withColumn("falling_score", -F.col(score_col)),
        keys,
        ["falling_score", tie_break_col],
        output_col,
        at_most,
    )
    return rows.withColumn(output_col, F.col(output_col) + 1).drop("falling_score")


def report_row_number(*order_cols: Column | str) -> Column:
    """Return a global one-based row number, for reports bounded in size by a column list, a model or a top-k limit."""
    return F.row_number().over(Window.orderBy(*order_cols))
