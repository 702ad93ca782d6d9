"""Exact and fuzzy (edit distance) line deduplication using only DataFrame operations.

Exact duplicates are collapsed first. The blocking keys from `segments` are then counted, so that only lines sharing a
key enter the similarity join. The join refines skewed keys, splits large keys across a grid of tasks, and filters
candidate pairs by character counts before verifying them. Deduplication only needs each line's earliest match, so
large keys are joined in rounds, earliest lines first, and a line drops out once its earliest match is found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import WORD_PATTERN, doc_id, drop_null_ids, text
from tacholab.llm.edit_distance import MAX_EDITS, bounded_edit_distance
from tacholab.llm.segments import (
    generate_blocking_keys,
    refine_skewed_keys,
    find_shared_keys,
)
from tacholab.llm.spread import broadcast_if_small, with_prefix_sums
from tacholab.operators.reshape import with_columns_no_pushdown
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_total
from tacholab.runtime.session import with_shuffle_cleanup

# `place` encodes (document id, line number) as one decimal, which sorts like the tuple but supports hash aggregation.
_POSITION_TYPE = "decimal(30, 0)"
_MAX_LINES_PER_DOCUMENT = 1 << 31

# Characters are grouped into classes by the low bits of their code points, which separates the letters of any alphabet.
_N_CHAR_CLASSES = 64
# Four-bit encoding of counts modulo 8, where consecutive counts differ by one bit.
_JOHNSON_CODE = (0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000)
_COUNTS_PER_WORD = 16
_PROFILE_COLUMNS = [f"profile_{n}" for n in range(_N_CHAR_CLASSES // _COUNTS_PER_WORD)]
# Keys with more lines than this are joined in rounds of geometrically increasing size, earliest lines first.
_MAX_LINES_PER_JOIN = 32
_FIRST_ROUND_LINES = 2
_ROUND_GROWTH = 16


@dataclass(frozen=True)
class LineDedupSettings:
    """Similarity thresholds and join tuning for line deduplication.

    Similar lines differ by at most one edit per `chars_per_edit` characters of the shorter line, capped at `max_edits`.
    The other settings only affect performance: keys with more than `crowd_lines` lines are refined, and `block_lines`
    is the block size for each join task.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    crowd_lines: int = 2000
    block_lines: int = 2000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= MAX_EDITS
            or self.chars_per_edit <= self.max_edits
        ):
            raise ValueError(
                f"max_edits must be between 0 and {MAX_EDITS}, and less than chars_per_edit"
            )

    def edits_allowed(self, *lengths: Column) -> Column:
        return F.least(
            F.floor(F.least(*lengths) / self.chars_per_edit), F.lit(self.max_edits)
        )


def remove_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, ordering by `doc_id` and then line number.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `near_copies`, which
    lists the zero-based line number and earliest match of each line removed only as a near duplicate.

    Text is split on line feeds, and lines are compared against the original input. Lines with no words are always kept,
    and null text counts as one empty line. Rows with the same id are not deduplicated against each other at the same
    line number, and rows with a null id are dropped. Empty input returns no rows. Each text or line, regardless of
    length, is processed by a single task in linear time.
    """
    texts = drop_null_ids(documents).select(doc_id(), text())
    lines = _distinct_lines(with_shuffle_cleanup(texts))
    matches = _find_earliest_matches(*_build_line_index(lines, settings), settings)
    first_seen = lines.select("place", "checksum").join(matches, "place", "left")
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct(_line_no("place").alias("line_no"), "checksum", "earlier")
        )
    )
    first_seen = materialize(
        first_seen.groupBy(_doc_id("place").alias("doc_id")).agg(
            sorted_lines.alias("firsts")
        ),
        "first-lines",
    )

    df = texts.join(first_seen, "doc_id", "left").select(
        "doc_id", F.split("text", "\n").alias("lines"), "firsts"
    )
    checksum_matches = F.filter(
        "firsts",
        lambda entry: F.xxhash64(F.get("lines", entry["line_no"])) == entry["checksum"],
    )
    df = df.withColumn("firsts", F.coalesce(checksum_matches, F.array()))
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    )
    unique_indices = F.filter("firsts", lambda entry: entry["earlier"].isNull())[
        "line_no"
    ]
    df = df.withColumn("staying", F.sort_array(F.concat(blank_indices, unique_indices)))
    near_duplicates = F.transform(
        F.filter("firsts", lambda entry: entry["earlier"].isNotNull()),
        lambda entry: F.struct(
            entry["line_no"].alias("line_no"), *_earlier_line_columns(entry["earlier"])
        ),
    )
    return df.select(
        "doc_id",
        F.array_join(F.transform("staying", lambda i: F.get("lines", i)), "\n").alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("staying")).cast("long").alias("n_removed"),
        near_duplicates.alias("near_copies"),
    )


def find_similar_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return all pairs of distinct, similar lines, identified by first occurrence, with their edit `distance`.

    Intended for auditing: the output is quadratic in the size of each group of mutually similar lines.
    """
    lines, entries = _build_line_index(
        _distinct_lines(drop_null_ids(documents).select(doc_id(), text())), settings
    )
    pairs = _verified(
        _find_candidate_pairs(entries, entries, F.col("n"), settings), lines, settings
    )
    later_line_columns = (
        _doc_id("place").alias("doc_id"),
        _line_no("place").alias("line_no"),
    )
    return pairs.select(
        *later_line_columns, *_earlier_line_columns(F.col("earlier")), "distance"
    )


def _line_no(place: Column | str) -> Column:
    return F.pmod(place, F.lit(_MAX_LINES_PER_DOCUMENT)).cast("int")


def _doc_id(place: Column | str) -> Column:
    place = F.col(place) if isinstance(place, str) else place
    return F.call_function(
        "div", place - _line_no(place), F.lit(_MAX_LINES_PER_DOCUMENT)
    )


def _earlier_line_columns(place: Column) -> tuple[Column, Column]:
    return _doc_id(place).alias("earlier_doc_id"), _line_no(place).alias(
        "earlier_line_no"
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line that contains a word, with the position of its first occurrence as `place`."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = (
        F.col("doc_id").cast("decimal(19, 0)") * _MAX_LINES_PER_DOCUMENT
        + F.col("line_no")
    ).cast(_POSITION_TYPE)
    lines = (
        lines.where(F.col("line").rlike(WORD_PATTERN))
        .groupBy("line")
        .agg(F.min(position).alias("place"))
    )
    lines = lines.withColumns(
        {"checksum": F.xxhash64("line"), "line": F.make_valid_utf8("line")}
    )
    return materialize(lines.withColumn("length", F.length("line")), "lines")


def _add_char_profile(lines: DataFrame) -> DataFrame:
    """Add bit-packed character counts per class. An edit flips at most two bits, and an insertion flips one."""

    def encode_count(char_class: int) -> Column:
        count = F.octet_length("classes") - F.octet_length(
            F.replace("classes", F.lit(chr(char_class)))
        )
        return F.get(F.lit(list(_JOHNSON_CODE)), count % len(_JOHNSON_CODE)).cast(
            "long"
        )

    def pack_counts(class_ids: range) -> Column:
        return sum(
            F.shiftleft(encode_count(char_class), 4 * i)
            for i, char_class in enumerate(class_ids)
        )

    classes = F.transform(
        F.split("line", ""),
        lambda character: F.char(F.ascii(character) % _N_CHAR_CLASSES),
    )
    profile = {
        name: pack_counts(range(i, _N_CHAR_CLASSES, len(_PROFILE_COLUMNS)))
        for i, name in enumerate(_PROFILE_COLUMNS)
    }
    return (
        with_columns_no_pushdown(lines, {"classes": F.array_join(classes, "")})
        .withColumns(profile)
        .drop("classes")
    )


def _build_line_index(
    lines: DataFrame, settings: LineDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that are long enough to allow an edit and share a blocking key, plus their index entries."""
    lines = lines.where(F.col("length") >= settings.chars_per_edit)
    max_edits = settings.max_edits
    keys, n_keys = materialize_with_total(
        find_shared_keys(generate_blocking_keys(lines, max_edits)), "keys"
    )
    candidates = generate_blocking_keys(lines, max_edits, "checksum").join(
        broadcast_if_small(keys.select("key"), n_keys), "key", "semi"
    )
    candidates, n_candidates = materialize_with_total(
        candidates.select("checksum").distinct(), "candidates"
    )
    lines = lines.join(broadcast_if_small(candidates, n_candidates), "checksum", "semi")
    lines = materialize(
        _add_char_profile(lines.select("place", "line", "length")), "candidate-lines"
    )

    entries = salted_join(
        generate_blocking_keys(lines, max_edits, "place", "length", *_PROFILE_COLUMNS),
        keys,
        "key",
        "n",
        "place",
    )
    return lines, refine_skewed_keys(
        materialize(entries, "entries"), lines, max_edits, settings.crowd_lines
    )


def _find_earliest_matches(
    lines: DataFrame, entries: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the position of each near-duplicate line (`place`) and of its earliest match (`earlier`)."""

    def keep_earliest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("place").agg(F.min("earlier").alias("earlier"))

    is_large_key = F.col("n") > _MAX_LINES_PER_JOIN
    small_keys = entries.where(~is_large_key)
    matches = keep_earliest(
        _verified(
            _find_candidate_pairs(small_keys, small_keys, F.col("n"), settings),
            lines,
            settings,
        )
    )
    if entries.where(is_large_key).isEmpty():
        return matches

    ranked = materialize(
        with_prefix_sums(
            entries.where(is_large_key), ["key"], ["place"], rank=F.lit(1)
        ),
        "ranked-entries",
    )
    probes = ranked
    matches = materialize(matches, "likenesses")
    start = 0
    end = _FIRST_ROUND_LINES
    while True:
        # Keep probing a key only while it has unchecked lines that precede the best match so far.
        next_entries = ranked.where(F.col("rank") == start).select(
            "key", "n", F.col("place").alias("next_place")
        )
        probes = salted_join(
            probes.drop("n").join(matches, "place", "left"),
            next_entries,
            "key",
            "n",
            "place",
        )
        probes = probes.where(
            F.col("next_place") < F.coalesce("earlier", "place")
        ).select(*ranked.columns)
        probes, n_probes = materialize_with_total(probes, "seeking")
        if not n_probes:
            return matches
        batch = ranked.where(F.col("rank").between(start, end - 1))
        pairs = _find_candidate_pairs(
            batch, probes, F.least("n", F.lit(end)) - start, settings
        )
        matches = materialize(
            keep_earliest(
                matches.union(_verified(pairs, lines, settings).drop("distance"))
            ),
            "likenesses",
        )
        start, end = end, end * _ROUND_GROWTH


def _verified(
    pairs: DataFrame, lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return `place`, `earlier` and `distance` for the pairs within the allowed edit distance."""
    pairs = materialize(pairs, "pairs")
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )
    earlier_lines = materialize(
        pairs.groupBy("earlier").count().join(earlier_lines, "earlier"),
        "resembled-lines",
    )
    pairs = salted_join(
        pairs.join(lines.select("place", "line"), "place"),
        earlier_lines,
        "earlier",
        "count",
        "place",
    )
    distance = bounded_edit_distance(
        F.col("line"), F.col("earlier_line"), settings.max_edits
    )
    max_distance = settings.edits_allowed(F.length("line"), F.length("earlier_line"))
    return pairs.where(distance <= max_distance).select(
        "place", "earlier", distance.alias("distance")
    )


def _find_candidate_pairs(
    offered: DataFrame,
    probes: DataFrame,
    n_offered: Column,
    settings: LineDedupSettings,
) -> DataFrame:
    """Join `probes` to earlier `offered` entries with the same key, where at least one side is a segment.

    Each key is partitioned into a grid: `offered` entries are replicated across a row and `probes` across a column.
    """
    height, width = (F.ceil(n / settings.block_lines) for n in (n_offered, F.col("n")))
    line = F.struct("place", "length", "is_segment", *_PROFILE_COLUMNS)

    def assign_cells(n_blocks: Column, n_replicas: Column) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("place"), n_blocks), F.explode(
            F.sequence(F.lit(0), n_replicas - 1)
        )

    offered = offered.select("key", *assign_cells(height, width), line).toDF(
        "key", "row", "column", "first"
    )
    probes = probes.select("key", *assign_cells(width, height), line).toDF(
        "key", "column", "row", "second"
    )
    first, second = F.col("first"), F.col("second")
    hamming_distance = sum(
        F.bit_count(first[name].bitwiseXOR(second[name])) for name in _PROFILE_COLUMNS
    )
    lengths = (first["length"], second["length"])
    return (
        probes.join(offered, ["key", "row", "column"])
        .where(
            (first["place"] < second["place"])
            & (first["is_segment"] | second["is_segment"])
        )
        .where(
            hamming_distance + F.abs(lengths[0] - lengths[1])
            <= 2 * settings.edits_allowed(*lengths)
        )
        .select(second["place"].alias("place"), first["place"].alias("earlier"))
        .distinct()
    )
