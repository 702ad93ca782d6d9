"""Blocking keys for a partition-based edit distance join (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Each line is split into `max_edits + 1` segments, so any similar line must contain at least one of them unchanged at a
nearby position. Segments are indexed by line length and segment number. A *probe* looks up one `segment` of lines that
are `shortfall` characters shorter, offset by `shift` from the segment's position in those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.cells import collection_literal
from tacholab.llm.edit_distance import common_affix_length
from tacholab.operators.reshape import union_all
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize


def generate_blocking_keys(
    lines: DataFrame, max_edits: int, *columns: str
) -> DataFrame:
    """Return one row per line and probe, with `columns`, the lookup `key`, `probe` and `is_segment`.

    The input must have `line` and `length` columns. Probes for a line's own segments also serve as its index entries.
    """
    # UTF-32 is fixed-width, which avoids the scan from the start of the line that every UTF-8 substring needs.
    df = lines.withColumn("points", F.encode("line", "UTF-32"))
    # Computing one key per exploded row keeps the generated code small enough for the JVM to compile.
    df = df.withColumn("probe", F.explode(_probe_table(max_edits)))
    probe = F.col("probe")
    position, size = _probe_span(F.col("length"), probe, max_edits)
    substring = F.substring("points", 4 * position - 3, 4 * size)
    key = F.xxhash64(
        F.col("length") - probe["shortfall"], probe["segment"], substring
    ).alias("key")
    return df.select(
        *columns,
        key,
        probe,
        ((probe["shortfall"] == 0) & (probe["shift"] == 0)).alias("is_segment"),
    )


def find_shared_keys(entries: DataFrame) -> DataFrame:
    """Return the keys that have an indexed segment and more than one entry, with their entry count `n`."""
    keys = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.max("is_segment").alias("is_indexed")
    )
    return keys.where(F.col("is_indexed") & (F.col("n") > 1)).select("key", "n")


def refine_skewed_keys(
    entries: DataFrame, lines: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Split keys with more than `skew_threshold` materialized entries into finer keys without losing similar pairs.

    Similar lines stay similar after removing their shared segment and any prefix or suffix common to all lines under
    the key. The remainders are therefore segmented again, repeatedly, for as long as they are long enough to split.
    """
    is_skewed = F.col("n") > skew_threshold
    probe = F.col("probe")
    line = F.col("line")
    span = _probe_span(F.length(line), probe, max_edits)
    if entries.where(is_skewed).isEmpty():
        return entries

    results = [entries.where(~is_skewed)]
    skewed = entries.where(is_skewed).join(lines.select("place", line), "place")
    while not skewed.isEmpty():
        remainders = _strip_common_affixes(
            materialize(
                skewed.withColumn("line", F.overlay(line, F.lit(""), *span)), "rests"
            )
        )
        is_splittable = F.length(line) - probe["shortfall"] > max_edits
        matching_probes = F.filter(
            _probe_table(max_edits),
            lambda other: other["shortfall"] == probe["shortfall"],
        )
        refined = (
            remainders.where(is_splittable)
            .drop("n")
            .withColumn("probe", F.explode(matching_probes))
        )
        key = F.xxhash64("key", probe["segment"], F.substring(line, *span))
        refined = refined.withColumns(
            {"key": key, "is_segment": F.col("is_segment") & (probe["shift"] == 0)}
        )
        refined = materialize(
            salted_join(
                refined,
                materialize(find_shared_keys(refined), "keys"),
                "key",
                "n",
                "place",
            ),
            "entries",
        )
        results += [remainders.where(~is_splittable), refined.where(~is_skewed)]
        skewed = refined.where(is_skewed)
    return union_all(part.select(*entries.columns) for part in results)


def _probes(max_edits: int) -> list[dict[str, int]]:
    """List the probes. Shifts are bounded: some intact segment has at most `segment` edits before it, the rest after."""
    return [
        {"shortfall": shortfall, "segment": segment, "shift": shift}
        for shortfall in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shortfall - shift) <= max_edits - segment
    ]


def _probe_table(max_edits: int) -> Column:
    return collection_literal(
        _probes(max_edits), "array<struct<shortfall: int, segment: int, shift: int>>"
    )


def _probe_span(length: Column, probe: Column, max_edits: int) -> tuple[Column, Column]:
    """Return the 1-based position and the size of the substring that a probe reads from a line of the given length."""
    indexed_length = (length - probe["shortfall"]).cast("long")
    segment = probe["segment"]
    start, end = (
        F.floor(indexed_length * i / (max_edits + 1)).cast("int")
        for i in (segment, segment + 1)
    )
    return start + probe["shift"] + 1, end - start


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each key's common prefix and suffix. Comparing its min and max line (reversed for the suffix) suffices."""
    line = F.col("line")
    prefix_len, suffix_len = (
        common_affix_length(F.min(text), F.max(text))
        for text in (line, F.reverse(line))
    )
    affix_len = F.least(prefix_len + suffix_len, F.min(F.length(line)))
    affixes = materialize(
        df.groupBy("key", "n").agg(prefix_len.alias("head"), affix_len.alias("both")),
        "common-ends",
    )
    df = salted_join(df.drop("n"), affixes, "key", "n", "place")
    stripped = F.substring(line, F.col("head") + 1, F.length(line) - F.col("both"))
    return df.withColumn("line", stripped).drop("head", "both")
