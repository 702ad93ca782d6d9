"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is a sequence of consecutive words, and its *fingerprint* is the minimum hash of its k-grams. Equal windows
have equal fingerprints and adjacent windows usually share one, so a few fingerprints per document find every match.
Document fingerprints are broadcast-joined with the benchmark's. Only the hits are expanded to full windows, shuffled
and verified by exact comparison. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import with_row_struct, doc_id, text
from tacholab.llm.spread import broadcast_if_small
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_total,
)

# A word is a sequence of digits, lower-case ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BITS_PER_ROW = 6


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. `window_words` sets the match length; the others affect performance but not results.

    Longer k-grams produce fewer false positives but more fingerprints. The join uses `fingerprint_bits` bits and a
    benchmark bitmap with 64 bits per row, so by default at most about a million rows are broadcast for any benchmark.
    """

    window_words: int = 10
    gram_words: int = 6
    fingerprint_bits: int = 26

    def __post_init__(self) -> None:
        if (
            not 1 <= self.gram_words <= self.window_words
            or not _BITS_PER_ROW <= self.fingerprint_bits <= 30
        ):
            raise ValueError(
                "A k-gram needs from one word to a whole window, and a fingerprint from 6 to 30 bits"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, the contaminated `spans` and the sorted matching `item_ids` for each input row.

    `benchmark` must have `item_id` and `text`. Each item is split into sliding windows of `window_words` words; a
    shorter item is a single window. A-Z are lower-cased, and ASCII punctuation and whitespace are word separators. A
    span is a maximal range of matched words, given as zero-based `start` (inclusive) and `end` (exclusive).

    Null and empty texts never match. Duplicate documents and documents with a null id each produce a row. Items that
    share an id count as one; an item with a null id still matches but is omitted from `item_ids`. Empty `documents`
    yields no rows, and an empty `benchmark` yields no matches. Each text is scanned in full by a single task in linear
    time, regardless of length.
    """
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, settings),
        "windows",
        lengths=F.collect_set("length"),
    )
    lengths = sorted(metrics["lengths"]) or [settings.window_words]
    probe_results = materialize(
        _find_candidate_windows(
            documents, _build_fingerprint_bitmap(windows, settings), lengths, settings
        ),
        "hits",
    )

    candidates = probe_results.where(F.col("window").isNotNull()).select(
        "row_no", "start", "length", "window"
    )
    matched_windows = (
        candidates.groupBy("window")
        .agg(F.count("*").alias("n_occurrences"))
        .join(windows, "window")
    )
    window_items = materialize(
        matched_windows.groupBy("window", "n_occurrences").agg(
            F.collect_set("item_id").alias("items")
        ),
        "shared",
    )
    matches = salted_join(candidates, window_items, "window", "n_occurrences", "row_no")

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    word_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matches_by_row = matches.groupBy("row_no").agg(
        collect_sorted_union(word_positions).alias("hit"),
        collect_sorted_union(F.col("items")).alias("items"),
    )
    return (
        probe_results.where("is_first")
        .join(matches_by_row, "row_no", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_positions_to_spans(F.col("hit")), F.array()).alias("spans"),
            F.coalesce("items", F.array()).alias("item_ids"),
        )
    )


def count_contaminated_words(spans: Column | str = "spans") -> Column:
    """Return the total number of words covered by the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_contamination_ratio: float = 0.0,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Drop rows whose fraction of contaminated words exceeds `max_contamination_ratio`, preserving all columns.

    If a row is dropped, so is every row with the same id. Null ids are treated as equal.
    """
    contamination = find_contamination(documents, benchmark, settings)
    contaminated_ids = contamination.where(
        count_contaminated_words() > max_contamination_ratio * F.col("n_words")
    ).select(F.col("doc_id").alias("unwanted"))
    contaminated_ids = broadcast_if_small(
        *materialize_with_total(contaminated_ids.distinct(), "contaminated")
    )
    return (
        with_row_struct(documents, doc_id())
        .join(contaminated_ids, F.expr("doc_id <=> unwanted"), "left_anti")
        .select("row.*")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate(text(), ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _hash_kgrams(words: Column, k: Column) -> Column:
    """Return the hash of each k-gram in order, or null if there are fewer than `k` words."""
    starts = F.when(F.size(words) >= k, F.sequence(F.lit(1), F.size(words) - k + 1))
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, k)))


def _bitmap_position(
    fingerprint: Column, settings: WinnowingSettings
) -> tuple[Column, Column]:
    """Return a fingerprint's bitmap row and bit mask. Uses the low bits, as a minimum hash's high bits are skewed."""
    bitmap_row = F.shiftright(
        fingerprint.bitwiseAND((1 << settings.fingerprint_bits) - 1), _BITS_PER_ROW
    )
    bit_index = fingerprint.bitwiseAND((1 << _BITS_PER_ROW) - 1).cast("int")
    return bitmap_row, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _build_benchmark_windows(
    benchmark: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Explode benchmark items into one row per `window`, with its `item_id`, `length` and `fingerprint`."""
    n_words = F.size("words")
    length = F.col("length")
    window = F.col("own")
    starts = F.when(n_words > 0, F.sequence(F.lit(1), n_words - length + 1))
    fingerprint = F.array_min(
        _hash_kgrams(window, F.least(length, F.lit(settings.gram_words)))
    )
    return (
        benchmark.select("item_id", _extract_words())
        .withColumn("length", F.least(n_words, F.lit(settings.window_words)))
        .withColumn(
            "own",
            F.explode(
                F.transform(starts, lambda start: F.slice("words", start, length))
            ),
        )
        .select(
            "item_id",
            F.array_join(window, " ").alias("window"),
            length,
            fingerprint.alias("fingerprint"),
        )
    )


def _build_fingerprint_bitmap(
    windows: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    bitmap_row, bit_mask = _bitmap_position(
        F.xxhash64("fingerprint", "length"), settings
    )
    return windows.groupBy(bitmap_row.alias("packed_row")).agg(
        F.bit_or(bit_mask).alias("packed_bits")
    )


def _find_candidate_windows(
    documents: DataFrame,
    bitmap: DataFrame,
    lengths: Sequence[int],
    settings: WinnowingSettings,
) -> DataFrame:
    """Return each document `window` whose fingerprint is in the benchmark bitmap, with its `start` and `length`.

    Every document also gets exactly one `is_first` row, with or without a window, so the texts are only scanned once.
    """
    lengths_by_k = {
        k: [n for n in lengths if min(n, settings.gram_words) == k]
        for k in range(1, settings.gram_words + 1)
    }
    hashes = {
        k: _hash_kgrams(F.col("words"), F.lit(k)).alias("hashes")
        for k, window_lengths in lengths_by_k.items()
        if window_lengths
    }
    levels = [
        F.struct(
            F.lit(k).alias("k"), F.lit(lengths_by_k[k]).alias("lengths"), hashes[k]
        )
        for k in hashes
    ]
    # Outer generators prevent the optimizer from duplicating the hash expressions in inferred filters.
    kgrams = (
        documents.select(
            F.monotonically_increasing_id().alias("row_no"), doc_id(), _extract_words()
        )
        .withColumn("levels", F.array(*levels))
        .select("row_no", "doc_id", "words", F.inline_outer("levels"))
        .withColumn("length", F.explode_outer("lengths"))
        .select("*", F.posexplode_outer("hashes").alias("place", "hash"))
    )

    # A k-gram is the fingerprint of the windows starting at `first` through `last`; ties go to the rightmost hash.
    position = F.col("place")
    length = F.col("length")
    max_offset = F.col("length") - F.col("k")
    max_neighbours = settings.window_words - settings.gram_words
    is_fingerprint = F.col("first") <= F.col("last")
    fingerprints = kgrams.withColumns(
        {
            "first": position
            - F.least(_count_dominated_neighbours(-1, max_neighbours), max_offset),
            "last": position
            + F.least(_count_dominated_neighbours(1, max_neighbours), max_offset)
            - max_offset,
            "opens": (F.zeroifnull(position) == 0) & (length == lengths[0]),
        }
    ).where(is_fingerprint | F.col("opens"))

    bitmap_row, bit_mask = _bitmap_position(F.xxhash64("hash", length), settings)
    is_hit = is_fingerprint & (F.col("packed_bits").bitwiseAND(bit_mask) != 0)
    return (
        fingerprints.join(
            F.broadcast(bitmap), bitmap_row == F.col("packed_row"), "left"
        )
        .where(is_hit | F.col("opens"))
        .select(
            "*",
            F.posexplode_outer(F.when(is_hit, F.sequence("first", "last"))).alias(
                "step", "start"
            ),
        )
        .select(
            "row_no",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            (F.col("opens") & (F.zeroifnull("step") == 0)).alias("is_first"),
            "start",
            length,
            F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias(
                "window"
            ),
        )
    )


def _count_dominated_neighbours(direction: int, max_neighbours: int) -> Column:
    """Count the consecutive neighbours on one side of a k-gram that have a larger hash. Ties count on the left only."""
    n_dominated = F.lit(max_neighbours)
    current_hash = F.col("hash")
    for offset in reversed(range(max_neighbours)):
        neighbour_hash = F.get("hashes", F.col("place") + direction * (offset + 1))
        n_dominated = F.when(
            (
                current_hash <= neighbour_hash
                if direction < 0
                else current_hash < neighbour_hash
            ),
            n_dominated,
        ).otherwise(offset)
    return n_dominated


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal half-open spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
