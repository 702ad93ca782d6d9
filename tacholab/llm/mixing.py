"""Mix data sources to target weights using only DataFrame operations.

Each source's target is filled with as many full epochs as fit, followed by weighted sampling without replacement
(Efraimidis and Spirakis, 2006). Each document's sampling key is an exponential variate divided by its quality weight,
and documents are selected in key order until their cumulative size reaches the remaining target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import with_row_struct, doc_id, text, word_count
from tacholab.llm.spread import with_prefix_sums
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_metrics

_MIN_QUALITY = 1e-6
_FULL_LENGTH_CHARS = 200
_NON_PROSE_PATTERN = r"[\p{Punct}&&[^.,'-]]"


def prose_quality() -> Column:
    """Return a cheap quality score in [0, 1] that penalizes very short and symbol-heavy texts."""
    length = F.length(text())
    symbol_ratio = F.regexp_count(text(), F.lit(_NON_PROSE_PATTERN)) / (length + 1)
    return F.least(length / _FULL_LENGTH_CHARS, F.lit(1.0)) * F.exp(-10 * symbol_ratio)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return `source` and `weight`, assigning weights round-robin to sources in code point order, nulls last."""
    sources = documents.select("source", _source_key()).distinct()
    ranked = with_prefix_sums(sources, [], ["source_key"], rank=F.lit(1))
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(weight_cycle)).cast("int")).alias("weight"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `sources` holds each source's `source_size`, `target`, full `epochs` and last sampled key."""

    sources: DataFrame
    _documents: DataFrame
    _draws: DataFrame
    _draw_columns: tuple[Column, ...]

    @staticmethod
    def plan(
        documents: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate `budget_share` of the corpus size across sources in proportion to `weights` (source, weight).

        Each target is capped at `max_epochs` times the source size, and the excess is redistributed proportionally.
        `size` defaults to the word count and `quality` to `prose_quality`; null or negative values count as zero.
        Null is treated as a regular source, and sources without a positive weight get no allocation. Documents are
        never split: the one that crosses the target is included if at least half of it fits.

        Randomness depends only on the id and seed, so results are deterministic. Duplicate rows each count toward the
        size and are included or excluded together, as are documents with tied keys. Null is treated as a regular id.
        Empty input produces an empty mix. Only the size and weight of a text are shuffled, regardless of its length.
        """
        size = F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        )
        quality = F.nanvl(
            (prose_quality() if quality is None else quality).cast("double"), F.lit(0.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id()), 12) + 0.5
        ) / 2**52
        sampling_key = -F.log(uniform) / F.greatest(quality, F.lit(_MIN_QUALITY))
        draw_columns = (doc_id(), _source_key(), sampling_key.alias("key"))
        draws = materialize(
            documents.select(*draw_columns, "source", size.alias("size")), "draws"
        )

        sources = _allocate_source_targets(draws, weights, budget_share, max_epochs)
        key_sizes = draws.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
        cumulative_sizes = with_prefix_sums(
            key_sizes, ["source_key"], ["key"], size_before=F.col("size")
        )
        remaining_target = F.col("target") - F.col("epochs") * F.col("source_size")
        sampled = salted_join(
            cumulative_sizes, sources, "source_key", "n_documents", "key"
        )
        sampled = sampled.where(
            F.col("size_before") + F.col("size") / 2 < remaining_target
        )
        last_keys = sampled.groupBy("source_key").agg(F.max("key").alias("last_key"))
        return MixPlan(
            materialize(sources.join(last_keys, "source_key", "left"), "mix"),
            documents,
            draws,
            draw_columns,
        )

    def allotments(self) -> DataFrame:
        """Return each input row's `doc_id`, `source`, `size` and `copies`, plus its source's `source_size` and `target`."""
        return self._with_copies(self._draws).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it occurs in the mix."""
        df = self._with_copies(with_row_struct(self._documents, *self._draw_columns))
        return df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, draws: DataFrame) -> DataFrame:
        df = salted_join(
            draws, self.sources.drop("source"), "source_key", "n_documents", "key"
        )
        is_sampled = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))
        return df.withColumn("copies", F.col("epochs") + is_sampled.cast("int"))


def _source_key() -> Column:
    """Encode the source as a non-null string key that sorts null sources last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def _allocate_source_targets(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common scale factor, up to its cap.

    Sources saturate in order of cap / weight. Each prefix of that order yields a candidate scale factor, assuming only
    those sources are capped. An incorrect prefix underestimates the factor, so the true value is the largest candidate.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = draws.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = sources.join(weights, "source_key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources, totals = materialize_with_metrics(
        sources, "sources", size=F.sum("source_size"), weight=F.sum("weight")
    )

    cap = F.col("source_size") * max_epochs
    weighted = sources.where(F.col("weight") > 0).withColumn(
        "headroom", cap / F.col("weight")
    )
    sort_keys = ["headroom", "source_key"]
    prefixes = with_prefix_sums(
        weighted, [], sort_keys, capped=cap, capped_weight=F.col("weight")
    )
    budget = budget_share * (totals["size"] or 0)
    total_weight = totals["weight"] or 0.0
    scale = prefixes.agg(
        F.max(
            F.try_divide(
                budget - F.col("capped"), total_weight - F.col("capped_weight")
            )
        )
    ).first()[0]

    sources = sources.withColumn(
        "target", F.least(F.col("weight") * (scale or 0.0), cap.cast("double"))
    )
    return sources.withColumn(
        "epochs",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"),
    )
