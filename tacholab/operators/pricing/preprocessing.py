"""Imputation, scaling and one-hot encoding of the model inputs, using training set statistics."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tacholab.functions.cells import collection_literal, array_literal
from tacholab.functions.numeric import null_if_not_finite
from tacholab.operators.distribution import Distribution
from tacholab.operators.ordered import with_row_index
from tacholab.operators.pricing.split import (
    BINARY_INPUTS,
    CATEGORICAL_INPUTS,
    INPUTS,
    NUMERIC_INPUTS,
)
from tacholab.operators.reshape import names_to_frame, small_table
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import materialize, materialize_with_total

# Vocabularies up to this size are inlined in the query plan; larger ones are materialized.
_INLINE_VOCABULARY_BYTES = 1 << 20
_BYTES_PER_ENTRY = 64
# With an inlined vocabulary, inputs with up to this many categories use a map literal, which Spark searches linearly.
_MAX_INLINE_CATEGORIES = 64
# Maximum number of categories or features to broadcast. Larger tables are shuffled unless Spark auto-broadcasts them.
_BROADCAST_ENTRIES = 2000
# Sentinel codes that `encode_without_imputation` assigns to null and out-of-vocabulary categories.
MISSING, UNSEEN = -1, -2


@dataclass(frozen=True)
class Input:
    """A fitted input: `kind` 'num' is imputed and scaled, 'bin' only imputed, 'cat' imputed and one-hot encoded.

    For a categorical input, `fill` is the code of its most frequent category.
    """

    name: str
    kind: str
    fill: float
    center: float = 0.0
    spread: float = 1.0
    n_features: int = 1

    @property
    def code_column(self) -> str:
        return f"{self.name}_code"

    @property
    def encoded(self) -> Column:
        """The numeric feature value, or the category code (requires `with_codes`; null if unseen in training).

        NaN and infinite values are imputed like nulls.
        """
        if self.kind == "cat":
            return F.expr(f"if({self.name} IS NULL, {self.fill}, {self.code_column})")
        imputed = f"if(abs({self.name}) < double('inf'), {self.name}, {self.fill!r}D)"
        return F.expr(f"({imputed} - {self.center!r}D) * {1 / self.spread!r}D")

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Scale already imputed values. The result is bitwise identical to `encoded`."""
        return (values - self.center) * (1 / self.spread)


@dataclass(frozen=True)
class Preprocessor:
    """The fitted inputs in feature order, and their vocabulary: `input_name`, `category`, `category_no`.

    `short_lists` holds an in-memory copy of the category codes of low-cardinality inputs, keyed by UTF-8 bytes.
    """

    inputs: Sequence[Input]
    vocabulary: DataFrame
    short_lists: Mapping[str, Mapping[bytes, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessor:
        return TrainingStatistics.of(train).preprocessors()[0]

    @property
    def n_features(self) -> int:
        return sum(spec.n_features for spec in self.inputs)

    @property
    def blocks(self) -> list[tuple[Input, range]]:
        """Each input paired with its range of feature indices."""
        bounds = accumulate((spec.n_features for spec in self.inputs), initial=0)
        return [
            (spec, range(*pair)) for spec, pair in zip(self.inputs, pairwise(bounds))
        ]

    @property
    def code_columns(self) -> list[str]:
        return [spec.code_column for spec in self.inputs if spec.kind == "cat"]

    def with_codes(self, listings: DataFrame) -> DataFrame:
        """Add the `code_columns` from `short_lists`, falling back to a vocabulary join. Supports streaming input."""
        map_lookups = {}
        for spec in (spec for spec in self.inputs if spec.kind == "cat"):
            if codes := self.short_lists.get(spec.name):
                entries = ", ".join(
                    f"string(X'{category.hex()}'), {code}L"
                    for category, code in codes.items()
                )
                map_lookups[spec.code_column] = F.expr(
                    f"try_element_at(map({entries}), {spec.name})"
                )
                continue
            lookup = self.vocabulary.where(f"input_name = '{spec.name}'")
            lookup = lookup.selectExpr(
                "category AS known_category", f"category_no AS {spec.code_column}"
            )
            lookup = (
                F.broadcast(lookup) if spec.n_features <= _BROADCAST_ENTRIES else lookup
            )
            listings = listings.join(
                lookup, F.expr(f"{spec.name} = known_category"), "left"
            ).drop("known_category")
        return listings.withColumns(map_lookups)

    def with_entries(self, listings: DataFrame) -> DataFrame:
        """Add sparse features as `feature_nos` and `feature_values`, one element per input. Indices may be null."""
        indices = [
            (spec.encoded if spec.kind == "cat" else F.lit(0)) + block.start
            for spec, block in self.blocks
        ]
        values = [
            F.lit(1.0) if spec.kind == "cat" else spec.encoded for spec in self.inputs
        ]
        entries = {
            "feature_nos": F.array(*indices).cast("array<int>"),
            "feature_values": F.array(*values).cast("array<double>"),
        }
        return self.with_codes(listings).withColumns(entries).drop(*self.code_columns)

    def feature_names(self) -> DataFrame:
        """Return a lookup table from `feature_no` to its name (`feature`) and `input_no`."""
        numeric_features = [
            (block.start, f"{spec.kind}__{spec.name}", input_no)
            for input_no, (spec, block) in enumerate(self.blocks)
            if spec.kind != "cat"
        ]
        positions = {
            spec.name: [block.start, input_no]
            for input_no, (spec, block) in enumerate(self.blocks)
        }
        position = collection_literal(positions, "map<string, array<int>>")[
            F.col("input_name")
        ]
        one_hot_features = self.vocabulary.select(
            position[0] + F.col("category_no"),
            F.expr("concat('cat__', input_name, '_', category)"),
            position[1],
        )
        schema = "feature_no int, feature string, input_no int"
        return small_table(
            self.vocabulary.sparkSession, numeric_features, schema
        ).union(one_hot_features)

    def for_joining(self, features_df: DataFrame) -> DataFrame:
        """Add a join hint to a per-feature table: broadcast if there are few features, otherwise sort-merge."""
        return features_df.hint(
            "broadcast" if self.n_features <= _BROADCAST_ENTRIES else "merge"
        )

    def with_feature_names(self, rows: DataFrame) -> DataFrame:
        """Add the feature name (`feature`) and `input_no` by joining on `feature_no`."""
        return rows.join(self.for_joining(self.feature_names()), "feature_no")

    def design_matrix(
        self, listings: DataFrame, passthrough: Sequence[str]
    ) -> DataFrame:
        """Return `passthrough`, `feature_no` and `feature_value` per listing and feature, omitting one-hot zeros."""
        entries = F.inline(F.arrays_zip("feature_nos", "feature_values")).alias(
            "feature_no", "feature_value"
        )
        return (
            self.with_entries(listings)
            .select(*passthrough, entries)
            .where(F.col("feature_no").isNotNull())
        )


def encode_without_imputation(
    rows: DataFrame, preprocessors: Sequence[Preprocessor], *passthrough: Column | str
) -> DataFrame:
    """Select the `passthrough` columns, raw numeric inputs and category codes for fits that share a vocabulary."""
    inputs = list(
        {
            spec.name: spec
            for preprocessor in preprocessors
            for spec in preprocessor.inputs
        }.values()
    )
    input_columns = [
        (
            F.expr(
                f"if({spec.name} IS NULL, {MISSING}, coalesce({spec.code_column}, {UNSEEN})) AS {spec.name}"
            )
            if spec.kind == "cat"
            else F.col(spec.name)
        )
        for spec in inputs
    ]
    return (
        replace(preprocessors[0], inputs=inputs)
        .with_codes(rows)
        .select(*passthrough, *input_columns)
    )


def input_kind() -> Column:
    """Map `input_name` to its kind: 'num', 'bin' or 'cat'."""
    name = F.col("input_name")
    return (
        F.when(name.isin(*NUMERIC_INPUTS), "num")
        .when(name.isin(*BINARY_INPUTS), "bin")
        .otherwise("cat")
    )


@dataclass(frozen=True)
class TrainingStatistics:
    """Materialized frequency tables of the inputs, for a single fit or for all cross-validation fits.

    In cross-validation, fit `fit_no` holds out the fold with the same index. Counts are aggregated once per fold
    and reused across fits, so five fits need no more scans of the listings than one.
    """

    numbers: Distribution
    levels: DataFrame
    levels_bytes: int
    n_fits: int

    @classmethod
    def of(cls, train: DataFrame, n_folds: int | None = None) -> TrainingStatistics:
        def with_fit_counts(rows: DataFrame, *columns: str) -> DataFrame:
            if n_folds is None:
                return rows.withColumns({"fit_no": F.lit(0), "count": F.lit(1)})
            other_folds = F.array_remove(
                F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
            )
            return (
                rows.groupBy("fold", "input_name", *columns)
                .count()
                .withColumn("fit_no", F.explode(other_folds))
            )

        def build_distribution() -> Distribution:
            values = train.unpivot(
                "fold", [*NUMERIC_INPUTS, *BINARY_INPUTS], "input_name", "number"
            )
            finite = values.withColumn("number", null_if_not_finite(F.col("number")))
            return Distribution.of(
                with_fit_counts(finite, "number"),
                ["fit_no", "input_name"],
                "number",
                weight="count",
            )

        def count_levels() -> tuple[DataFrame, int]:
            exprs = [f"'{name}', {name}, double(NULL)" for name in CATEGORICAL_INPUTS]
            exprs += [f"'{name}', string(NULL), {name}" for name in BINARY_INPUTS]
            values = train.selectExpr(
                "fold",
                f"stack({len(exprs)}, {', '.join(exprs)}) AS (input_name, text, number)",
            )
            levels = with_fit_counts(values, "text", "number").groupBy(
                "fit_no", "input_name", "text", "number"
            )
            entry_bytes = F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ENTRY
            return materialize_with_total(
                levels.agg(F.sum("count").alias("weight")), "levels", entry_bytes
            )

        distribution, (levels, levels_bytes) = run_concurrently(
            train.sparkSession, [build_distribution, count_levels]
        )
        return cls(distribution, levels, levels_bytes, n_folds or 1)

    def table(self) -> DataFrame:
        """Return `n_missing`, `fill_number`, `fill_text`, `center`, `spread` and `n_categories` per fit and input."""
        return self._numeric_statistics().unionByName(
            self._level_statistics(), allowMissingColumns=True
        )

    def report(self) -> DataFrame:
        """Return a single fit's statistics with each input's `kind`. Every input has a row, even with no listings."""
        inputs = names_to_frame(
            self.levels.sparkSession, INPUTS, "input_name"
        ).withColumn("kind", input_kind())
        return inputs.join(self.table().drop("fit_no"), "input_name", "left").fillna(
            {"n_missing": 0}
        )

    def preprocessors(self) -> list[Preprocessor]:
        """Build one preprocessor per fit. Inputs with no training values produce no features.

        All fits share one vocabulary. If a fit never sees a category, that one-hot feature is constant and has no
        effect on the fit, as if it were omitted.
        """
        spark = self.levels.sparkSession
        stats, (vocabulary, cardinalities, code_maps) = run_concurrently(
            spark, [self.table().collect, self._vocabulary]
        )
        mode_rows = vocabulary.where(
            F.col("category").isin(*{row.fill_text for row in stats}, None)
        ).collect()
        mode_codes = {
            (name, category): category_no for name, category, category_no in mode_rows
        }

        def build_input(row: Row) -> Input:
            name = row.input_name
            if name in NUMERIC_INPUTS:
                return Input(name, "num", row.fill_number, row.center, row.spread)
            if name in BINARY_INPUTS:
                return Input(name, "bin", row.fill_number)
            return Input(
                name,
                "cat",
                mode_codes[name, row.fill_text],
                n_features=cardinalities[name],
            )

        valid_stats = [
            row
            for row in stats
            if row.fill_number is not None or row.fill_text is not None
        ]
        valid_stats.sort(key=lambda row: INPUTS.index(row.input_name))
        inputs_per_fit = (
            [build_input(row) for row in valid_stats if row.fit_no == fit]
            for fit in range(self.n_fits)
        )
        return [
            Preprocessor(inputs, vocabulary, code_maps) for inputs in inputs_per_fit
        ]

    def _vocabulary(
        self,
    ) -> tuple[DataFrame, dict[str, int], dict[str, dict[bytes, int]]]:
        """Return the vocabulary (indexed per input in code point order), input cardinalities and inline code maps."""
        categories = self.levels.where(F.col("text").isNotNull()).select(
            "input_name", F.col("text").alias("category")
        )
        max_rows = self.levels_bytes // _BYTES_PER_ENTRY
        vocabulary = with_row_index(
            categories.distinct(), ["input_name"], ["category"], "category_no", max_rows
        )
        vocabulary = vocabulary.select("input_name", "category", "category_no")
        if self.levels_bytes > _INLINE_VOCABULARY_BYTES:
            vocabulary = materialize(vocabulary, "vocabulary")
            return (
                vocabulary,
                dict(vocabulary.groupBy("input_name").count().collect()),
                {},
            )
        entries = vocabulary.toArrow()
        cardinalities = Counter(entries["input_name"].to_pylist())
        code_maps = defaultdict(dict)
        columns = (
            entries["input_name"],
            entries["category"].cast(pa.binary()),
            entries["category_no"],
        )
        for name, category, category_no in zip(
            *(column.to_pylist() for column in columns)
        ):
            if cardinalities[name] <= _MAX_INLINE_CATEGORIES:
                code_maps[name][category] = category_no
        return (
            self.levels.sparkSession.createDataFrame(entries),
            cardinalities,
            dict(code_maps),
        )

    def _numeric_statistics(self) -> DataFrame:
        """Compute each numeric input's median, and its mean and population stddev after median imputation."""
        row_counts = (
            self.levels.where(F.col("input_name") == CATEGORICAL_INPUTS[0])
            .groupBy("fit_no")
            .agg(F.sum("weight").alias("n_rows"))
            .withColumn(
                "input_name", F.explode(array_literal(NUMERIC_INPUTS, "string"))
            )
        )
        n = F.col("n")
        n_rows = F.col("n_rows")
        median = F.col("median")
        shift = median - F.col("mean_value")
        n_missing = n_rows - F.zeroifnull(n)
        variance = (
            (n - 1) * F.pow("std", 2) + shift * shift * n * n_missing / n_rows
        ) / n_rows
        return row_counts.join(
            self.numbers.describe({"median": 0.5}), ["fit_no", "input_name"], "left"
        ).select(
            "fit_no",
            "input_name",
            n_missing.alias("n_missing"),
            median.alias("fill_number"),
            F.lit(None).cast("string").alias("fill_text"),
            (F.col("mean_value") + shift * n_missing / n_rows).alias("center"),
            F.when(F.col("min_value") == F.col("max_value"), 1.0)
            .otherwise(F.sqrt(variance))
            .alias("spread"),
        )

    def _level_statistics(self) -> DataFrame:
        """Compute the mode of each categorical or binary input, breaking ties by the smallest value."""
        is_missing = F.col("text").isNull() & F.col("number").isNull()
        mode = F.min(F.when(~is_missing, F.struct(-F.col("weight"), "text", "number")))
        return self.levels.groupBy("fit_no", "input_name").agg(
            F.sum(F.when(is_missing, F.col("weight")).otherwise(0)).alias("n_missing"),
            mode["number"].alias("fill_number"),
            mode["text"].alias("fill_text"),
            F.when(F.count("text") > 0, F.count("text")).alias("n_categories"),
        )
