"""Detect personal data (PII) by bootstrapping from well-formed examples.

E-mail addresses, IP addresses, card numbers, phone numbers and secrets that pass strict format validation are the
*seeds*. The few words before or after a mention are its context *patterns*. Patterns and distinct identifiers, the
*instances*, form a bipartite graph that is scored iteratively: a pattern's confidence is the share of its occurrences
in the corpus that match trusted instances, and an instance takes the confidence of its best pattern. For example,
"card no:" finds numbers in formats that no validator covers, and these lead to further patterns, while a common word
like "the" is never trusted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, valid_text
from tacholab.llm.kernels.mentions import (
    MENTIONS_SCHEMA,
    all_patterns,
    all_tokens,
    mentions,
    find_context_matches,
)
from tacholab.llm.kernels.texts import iter_slices
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_total

_FILTER_WORDS = 1 << 16
_MAX_BUFFERED_OCCURRENCES = 4_000_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrap thresholds. A trusted pattern must reach `min_support` distinct trusted instances and `min_confidence`.

    Each of up to `max_rounds` rounds moves one step further from the seeds, which increases the risk of semantic drift.
    A token with less than `min_token_share` of its occurrences in trusted patterns is treated as an ordinary word.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    max_rounds: int = 4
    min_token_share: float = 0.05


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return `doc_id` and the personal data `spans`, sorted by start, for every input row regardless of its id.

    A span has `start` and `end` in code points, a `kind`, a `confidence`, and `is_seed`. Seeds of different kinds may
    overlap. A discovered span is a token that matches a trusted pattern, and takes that pattern's most common kind. A
    distinctive token, with six or more characters and a digit or an @, is reported wherever it occurs and is used to
    learn further patterns. Other tokens, such as PINs or user names, are reported only where a trusted pattern matches.

    A null text has no spans, and empty input returns no rows. Duplicate rows each count as occurrences but add no
    support. Each text, however long, is scanned in full by a single task in linear time.
    """

    @F.arrow_udf(MENTIONS_SCHEMA)
    def extract_mentions(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from map(mentions, iter_slices(column, 2 << 20))

    texts = documents.select(doc_id(), valid_text())
    texts = texts.withColumn(
        "row", F.struct("doc_id", F.xxhash64("text").alias("checksum"))
    )
    doc_mentions = materialize(
        texts.select("row", extract_mentions("text").alias("mentions")), "mentions"
    )
    all_mentions = doc_mentions.select("row", F.inline("mentions"))

    instances, patterns = _bootstrap_instances_and_patterns(
        all_mentions, texts, settings
    )
    span = F.struct(
        "start", "end", "kind", "confidence", F.lit(False).alias("is_seed")
    ).alias("span")
    candidates = all_mentions.where(F.col("kind").isNull()).drop("kind")
    discovered = salted_join(
        candidates, instances, "instance", "n_mentions", "row"
    ).select("row", span)
    if patterns is not None and not patterns.isEmpty():
        discovered = discovered.union(
            _find_context_spans(texts, patterns, settings).select("row", span)
        )
    discovered = discovered.groupBy("row").agg(F.collect_set("span").alias("found"))
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()), _seed_span
    )
    spans = F.array_sort(F.concat(seeds, F.coalesce("found", F.array())))
    return doc_mentions.join(discovered, "row", "left").select(
        "row.doc_id", spans.alias("spans")
    )


def _seed_span(mention: Column) -> Column:
    fields = (mention[name].alias(name) for name in ("start", "end", "kind"))
    return F.struct(
        *fields, F.lit(1.0).alias("confidence"), F.lit(True).alias("is_seed")
    )


def _bootstrap_instances_and_patterns(
    all_mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return trusted instances (including seeds) with `n_mentions`, `kind` and `confidence`, and trusted patterns."""
    instances = all_mentions.groupBy("instance").agg(
        F.count("*").alias("n_mentions"), F.min("kind").alias("kind")
    )
    instances = materialize(instances, "instances")
    seeds = instances.where(F.col("kind").isNotNull()).withColumn(
        "confidence", F.lit(1.0)
    )
    edges = all_mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize(
        edges.groupBy("pattern", "instance").agg(F.count("*").alias("n")), "edges"
    )
    patterns = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    patterns, n_patterns = materialize_with_total(
        patterns.where(F.col("n_instances") >= settings.min_support), "patterns"
    )
    discovered = seeds.limit(0)
    n_discovered = 0
    trusted = None
    if not n_patterns:
        return seeds, trusted

    occurrences = _count_occurrences(patterns, "pattern", texts, all_patterns)
    patterns = materialize(patterns.join(occurrences, "pattern"), "counted-patterns")
    edges = materialize(
        salted_join(edges, patterns, "pattern", "n_instances", "instance"), "graph"
    )
    candidates = instances.where(F.col("kind").isNull()).drop("kind")
    for _ in range(settings.max_rounds):
        trusted = materialize(
            _select_trusted_patterns(edges, seeds.unionByName(discovered), settings),
            "trusted-patterns",
        )
        matches = salted_join(
            edges.select("pattern", "instance"),
            trusted,
            "pattern",
            "n_instances",
            "instance",
        )
        best = matches.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = candidates.join(best, "instance").select(
            "instance", "n_mentions", "best.*"
        )
        n_previous = n_discovered
        discovered, n_discovered = materialize_with_total(discovered, "discovered")
        if n_discovered == n_previous:
            break
    return seeds.unionByName(discovered), trusted


def _find_context_spans(
    texts: DataFrame, trusted_patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the spans, with `kind` and `confidence`, of non-distinctive tokens that match a trusted pattern."""
    may_be_trusted = _build_bitmap_filter(trusted_patterns, "pattern")

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_slices(batch["text"]):
                chunk_matches = find_context_matches(chunk, may_be_trusted)
                yield chunk_matches.set_column(
                    0, "row", batch["row"].slice(offset).take(chunk_matches["row"])
                )
                offset += len(chunk)

    schema = "row struct<doc_id: long, checksum: long>, start long, end long, token long, pattern long"
    matches = texts.select("row", "text").mapInArrow(find_matches, schema)
    matches = salted_join(matches, trusted_patterns, "pattern", "n_occurrences", "row")
    span_keys = ("row", "start", "end", "token")
    spans = (
        matches.groupBy(*span_keys, "pattern", "confidence", "kind")
        .count()
        .groupBy(*span_keys)
    )
    spans = materialize(
        spans.agg(
            F.max(F.struct("confidence", "kind")).alias("best"),
            F.max("count").alias("n"),
        ),
        "fillers",
    )
    tokens, n_tokens = materialize_with_total(
        spans.groupBy("token").agg(F.sum("n").alias("n_filling")), "filling-tokens"
    )
    if n_tokens:
        tokens = tokens.join(
            _count_occurrences(tokens, "token", texts, all_tokens), "token"
        )
        meets_min_share = F.col("n_filling") >= settings.min_token_share * F.col(
            "n_occurrences"
        )
        tokens = materialize(tokens.where(meets_min_share), "telling-tokens")
    return salted_join(spans, tokens, "token", "n_filling", "row").select(
        "row", "start", "end", "best.*"
    )


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet the thresholds. The +1 in the `confidence` denominator penalizes rare patterns."""
    pattern_keys = ("pattern", "n_instances", "n_occurrences")
    by_kind = salted_join(
        edges, instances, "instance", "n_mentions", "pattern"
    ).groupBy(*pattern_keys, "kind")
    by_kind = by_kind.agg(
        F.sum(F.col("n") * F.col("confidence")).alias("weight"),
        F.count("*").alias("support"),
    )
    scored = by_kind.groupBy(*pattern_keys).agg(
        F.round(F.sum("weight") / (F.col("n_occurrences") + 1), 9).alias("confidence"),
        F.sum("support").alias("support"),
        F.max(F.struct("support", "kind"))["kind"].alias("kind"),
    )
    return scored.where(
        (F.col("support") >= settings.min_support)
        & (F.col("confidence") >= settings.min_confidence)
    )


def _build_bitmap_filter(df: DataFrame, key: str) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size filter over a hash column, with no false negatives. More hashes mean more false positives."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )
    words = df.groupBy(F.shiftright(key, 6).bitwiseAND(_FILTER_WORDS - 1)).agg(
        F.bit_or(bit)
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    for index, word in words.collect():
        bitmap[index] = word
    return (
        lambda hashes: bitmap[hashes >> 6 & _FILTER_WORDS - 1] >> (hashes & 63) & 1 == 1
    )


def _count_occurrences(
    targets: DataFrame, key: str, texts: DataFrame, extract_hashes: Callable
) -> DataFrame:
    """Count corpus-wide occurrences of the target patterns or tokens, plus any bitmap filter false positives."""
    may_be_target = _build_bitmap_filter(targets, key)

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)), [key, "n"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.zeros(0, np.int64)]
        for hashes in (
            extract_hashes(chunk)
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            buffer.append(hashes[may_be_target(hashes)])
            if sum(map(len, buffer)) > _MAX_BUFFERED_OCCURRENCES:
                yield aggregate_buffer(buffer)
                del buffer[1:]
        yield aggregate_buffer(buffer)

    counts = texts.select("text").mapInArrow(count_partition, f"{key} long, n long")
    return counts.groupBy(key).agg(F.sum("n").alias("n_occurrences"))
