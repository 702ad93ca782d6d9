"""Exact quantiles and moments for groups of any size.

The built-in exact percentile holds all of a group's values in one aggregation buffer. Here the rows are first reduced
to a frequency table, which is partially aggregated before the shuffle and distributes a skewed group by value.
Quantiles are then computed from cumulative counts. Groups with too many distinct values for one task are
range-partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.operators import ordered
from tacholab.runtime.scratch import materialize, materialize_with_total

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """A materialized frequency table: the group keys, each distinct non-null `value`, and its row count `weight`."""

    frequencies: DataFrame
    groups: ordered.OrderedGroups
    n_entries: int
    description: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        weight: str | None = None,
    ) -> Distribution:
        """Build the frequency table of `value_col` per group, dropping rows with a null value or key."""
        frequencies = (
            df.dropna(subset=[*keys, value_col])
            .groupBy(*keys, F.col(value_col).alias("value"))
            .agg(F.sum(weight or F.lit(1)).alias("weight"))
        )
        table, n_entries = materialize_with_total(frequencies, "frequencies")
        return cls(
            *ordered.split_large_groups(table, n_entries, keys, ["value"]), n_entries
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> Distribution:
        """Build the frequency table of several numeric columns in one pass, adding `column_name` as the last key."""
        doubles = df.select(*keys, *(F.col(name).cast("double") for name in columns))
        long_form = doubles.unpivot(list(keys), list(columns), "column_name", "value")
        return cls.of(long_form, [*keys, "column_name"], "value")

    def described(self) -> Distribution:
        """Return a copy with `describe()` materialized, for reuse by callers that need only moments and quartiles."""
        return replace(self, description=materialize(self.describe(), "description"))

    def where(self, condition: Column) -> Distribution:
        """Filter to the groups whose keys satisfy the condition."""
        description = self.description and self.description.where(condition)
        return replace(
            self, frequencies=self.frequencies.where(condition), description=description
        )

    def describe(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return one row per group: `n`, `mean_value`, sample `std`, `min_value`, `max_value` and the named quantiles.

        Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly. Statistics that the
        caller does not select are never computed.
        """
        quartile_names = {prob: name for name, prob in QUARTILES.items()}
        if self.description and quartile_names.keys() >= set(quantiles.values()):
            base_cols = (
                name for name in self.description.columns if name not in QUARTILES
            )
            quantile_cols = (
                F.col(quartile_names[prob]).alias(name)
                for name, prob in quantiles.items()
            )
            return self.description.select(*base_cols, *quantile_cols)

        value, weight = F.col("value"), F.col("weight")
        cumulative = self.groups.look(
            self.frequencies,
            n_before=ordered.prefix_sum(weight),
            n_total=ordered.group_aggregate(F.sum, weight),
            value_total=ordered.group_aggregate(F.sum, value * weight),
        )
        n = F.sum(weight)
        min_value = F.min(value)
        max_value = F.max(value)
        deviation = value - F.col("value_total") / F.col("n_total")
        squared_error = F.when(min_value == max_value, 0.0).otherwise(
            F.sum(deviation * deviation * weight)
        )
        return cumulative.groupBy(*self.groups.keys).agg(
            n.alias("n"),
            F.when(min_value == max_value, min_value)
            .otherwise(F.sum(value * weight) / n)
            .alias("mean_value"),
            F.sqrt(F.try_divide(squared_error, n - 1)).alias("std"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            *(_quantile(prob).alias(name) for name, prob in quantiles.items()),
        )

    def beside(self, per_group: DataFrame) -> DataFrame:
        """Join each row of the frequency table to its group's row in `per_group`."""
        return self.groups.attach(self.frequencies, per_group)


def _quantile(prob: float) -> Column:
    position = (F.col("n_total") - 1) * prob
    cumulative_count = F.col("n_before") + F.col("weight")
    lower = F.min(F.when(cumulative_count > F.floor(position), F.col("value")))
    upper = F.min(F.when(cumulative_count > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
