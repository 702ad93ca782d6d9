"""Remove passages that already occur in an earlier document, using one suffix array per shard.

A *window* is the substring of `window_bytes` bytes at a given position. Documents are hash-partitioned into shards of a
few megabytes, which are processed in three steps:

1. Every window gets an *anchor* (a minimizer): the smallest hash of its substrings of about half its length. Equal
   windows have equal anchors, so a corpus-wide anchor count prunes text that cannot repeat, with no false negatives.
2. Each shard builds a suffix array of the remaining text. The LCP array identifies duplicate windows within the shard.
3. Each shard's first occurrences are shuffled, in suffix order, to their anchor's bucket. The bucket merges the sorted
   runs by binary search and marks windows that also occur in an earlier document as duplicates.

Two measures limit skew. A passage is shuffled only once per shard, even if a third of all documents share it. The
windows of a hot anchor, which may all differ, are spread across the buckets by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, drop_null_ids, text
from tacholab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    segment_sums,
)
from tacholab.llm.kernels.parcels import (
    group_by_destination,
    packed,
    rebatch_by_size,
    unpacked,
)
from tacholab.llm.kernels.suffixes import build_lcp_array, build_suffix_array
from tacholab.llm.kernels.texts import Texts, to_binary_column, sliding_view
from tacholab.runtime.scratch import materialize
from tacholab.runtime.session import with_shuffle_cleanup

_ANCHORS_SCHEMA = "bucket long, shard long, size long, keys binary, counts binary"
_SHARED_ANCHORS_SCHEMA = "shard long, is_crowded boolean, anchors binary"
# A run's sort order is stored as the four byte planes of its window indices, since the upper planes compress very well.
_ORDER_COLUMNS = [f"order_{plane}" for plane in range(4)]
_RUN_BINARY_COLUMNS = ("bytes", "fragments", *_ORDER_COLUMNS, "spans")
_RUNS_SCHEMA = "bucket long, shard long, size long, " + ", ".join(
    f"{name} binary" for name in _RUN_BINARY_COLUMNS
)
_SPANS_SCHEMA = "shard long, spans binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# A fragment is the text covered by consecutive windows of one document that are assigned to the same bucket.
_FRAGMENT_DTYPE = np.dtype([("doc_id", "i8"), ("start", "u4"), ("length", "u4")])
_SPAN_DTYPE = np.dtype([("start", "u4"), ("end", "u4")])
_LOW_32_MASK = 0xFFFFFFFF
_POSITIONS_PER_PASS = 1 << 16


def remove_repeated_passages(
    documents: DataFrame,
    window_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    crowded_anchor_documents: int = 10_000,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller `doc_id`.

    Returns, per input row, `doc_id`, `n_bytes`, the maximal `removed` byte spans, and the `kept` bytes, which may be
    cut mid-character. Windows are matched against the original input and never cross documents. Nothing is removed
    from a null text or one shorter than a window. Rows that share an id are not deduplicated against each other, and
    rows with a null id are dropped. Task memory scales with `shard_bytes` plus the task's longest text. Neither
    `shard_bytes` nor `crowded_anchor_documents` affects the result. Empty input returns no rows.
    """
    if window_bytes < 8:
        raise ValueError("A window must be at least 8 bytes long")
    texts = drop_null_ids(documents).select(doc_id(), text())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = -(-total_bytes // shard_bytes)
    search = _PassageSearch(
        window_bytes, 2 * n_shards, crowded_anchor_documents, max(shard_bytes // 16, 1)
    )
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)))

    def cogroup_with_texts(messages: DataFrame, func, schema: str) -> DataFrame:
        return (
            texts.groupBy("shard")
            .cogroup(messages.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    def count_anchors(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from search.shared_anchors(key[0].as_py(), batches)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search.merge_runs(batches)

    shards = with_shuffle_cleanup(texts).groupBy("shard")
    anchors = shards.applyInArrow(
        lambda rows: search.list_anchors(_Shard.of(rows)), _ANCHORS_SCHEMA
    )
    shared = materialize(
        anchors.groupBy("bucket").applyInArrow(count_anchors, _SHARED_ANCHORS_SCHEMA),
        "shared-anchors",
    )
    sorted_runs = cogroup_with_texts(
        shared,
        lambda rows, messages: search.sort_shard(_Shard.of(rows), messages),
        _RUNS_SCHEMA,
    )
    spans = sorted_runs.groupBy("bucket").applyInArrow(merge_runs, _SPANS_SCHEMA)
    return cogroup_with_texts(
        spans, lambda rows, messages: _Shard.of(rows).without(messages), _RESULT_SCHEMA
    )


class _Shard(NamedTuple):
    """A shard's texts, sorted by id. The layout depends only on the rows, so positions are stable across steps."""

    number: int
    ids: np.ndarray
    texts: Texts

    @staticmethod
    def of(rows: pa.Table) -> _Shard:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return _Shard(
            rows["shard"][0].as_py(),
            rows["doc_id"].to_numpy(),
            Texts.of(rows["text"].combine_chunks()),
        )

    def parcels(
        self, buckets: pa.Array, offsets: np.ndarray, **cells: pa.Array
    ) -> pa.Table:
        """Build the rows to shuffle from this shard to the given buckets."""
        shard_ids = np.full(len(buckets), self.number)
        return pa.table(
            {"bucket": buckets, "shard": shard_ids, "size": np.diff(offsets), **cells}
        )

    def without(self, messages: pa.Table) -> pa.Table:
        """Build the result rows. `messages` must contain every span to remove from this shard."""
        spans, _ = unpacked(messages["spans"], _SPAN_DTYPE)
        spans = spans[np.argsort(spans["start"])]
        starts, ends = merge_spans(
            spans["start"].astype(np.int64), spans["end"].astype(np.int64)
        )
        offsets = self.texts.offsets
        keep_mask = np.ones(self.texts.n_bytes, bool)
        keep_mask[offsets[1:] - 1] = False
        keep_mask[concat_ranges(starts, ends - starts)] = False

        n_bytes = np.diff(offsets) - 1
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        n_kept = n_bytes - segment_sums(ends - starts, span_offsets)
        return pa.table(
            {
                "doc_id": self.ids,
                "n_bytes": n_bytes,
                "removed": pa.ListArray.from_arrays(span_offsets, removed),
                "kept": to_binary_column(
                    self.texts.data[: len(keep_mask)][keep_mask],
                    lengths_to_offsets(n_kept),
                ),
            }
        )


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. An anchor is 64 bits: its bucket followed by a 32-bit key."""

    window: int
    n_buckets: int
    crowded: int
    portion: int

    def list_anchors(self, shard: _Shard) -> pa.Table:
        """Return each anchor's document frequency within the shard, grouped by bucket."""
        starts, _, anchors = self._anchored_stretches(shard.texts)
        by_anchor = np.argsort(anchors, kind="stable")
        anchors, rows = anchors[by_anchor], shard.texts.rows_at(starts)[by_anchor]
        anchors = anchors[differs_from_previous(anchors) | differs_from_previous(rows)]
        run_starts, counts = find_runs(differs_from_previous(anchors))
        buckets, offsets = group_by_destination(anchors[run_starts] >> 32)
        keys, counts = (
            packed(values.astype(np.uint32), offsets)
            for values in (anchors[run_starts], counts)
        )
        return shard.parcels(buckets, offsets, keys=keys, counts=counts)

    def shared_anchors(
        self, bucket: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's anchors that occur in multiple texts. Hot anchors are emitted without being buffered."""

        def pack_by_shard(mask: np.ndarray, hot: bool) -> pa.RecordBatch:
            entries = np.sort(shards[mask] << 32 | keys[mask])
            target_shards, offsets = group_by_destination(entries >> 32)
            anchors = packed(entries & _LOW_32_MASK | bucket << 32, offsets)
            hot_flags = np.full(len(anchors), hot)
            return pa.record_batch(
                {"shard": target_shards, "is_crowded": hot_flags, "anchors": anchors}
            )

        keys = shards = counts = hot_keys = totals = np.zeros(0, np.int64)
        for rows in rebatch_by_size(batches, "size", self.portion):
            new_keys, sizes = unpacked(rows["keys"], np.uint32)
            keys = np.concatenate([keys, new_keys])
            shards = np.concatenate(
                [shards, np.repeat(rows["shard"].to_numpy(), sizes)]
            )
            counts = np.concatenate([counts, unpacked(rows["counts"], np.uint32)[0]])
            _, inverse = np.unique(keys, return_inverse=True)
            totals = np.bincount(inverse, counts)[inverse]
            is_hot = (totals >= self.crowded) | _is_in(keys, hot_keys)
            yield pack_by_shard(is_hot, True)
            hot_keys = np.union1d(hot_keys, keys[is_hot])
            keys, shards, counts, totals = (
                values[~is_hot] for values in (keys, shards, counts, totals)
            )
        yield pack_by_shard(totals > 1, False)

    def sort_shard(self, shard: _Shard, messages: pa.Table) -> pa.Table:
        """Return the duplicate spans found within a shard, and its remaining candidate windows as sorted runs."""
        starts, counts, anchors = self._anchored_stretches(shard.texts)
        shared_anchors, sizes = unpacked(messages["anchors"], np.int64)
        hot_anchors = shared_anchors[
            np.repeat(messages["is_crowded"].to_numpy(), sizes)
        ]
        is_candidate = _is_in(anchors, shared_anchors)
        starts = starts[is_candidate]
        counts = counts[is_candidate]
        anchors = anchors[is_candidate]

        positions = concat_ranges(starts, counts)
        suffix_order, equals_previous = self._sorted_windows(
            shard.texts, starts, counts
        )
        ids = np.repeat(shard.ids[shard.texts.rows_at(starts)], counts)
        group_starts, group_sizes = find_runs(~equals_previous)
        sorted_ids = ids[suffix_order]
        is_duplicate = np.zeros(len(positions), bool)
        is_duplicate[suffix_order] = sorted_ids > np.repeat(
            np.minimum.reduceat(sorted_ids, group_starts), group_sizes
        )

        buckets = np.repeat(
            (anchors >> 32).astype(np.min_scalar_type(self.n_buckets)), counts
        )
        hot_windows = np.flatnonzero(np.repeat(_is_in(anchors, hot_anchors), counts))
        for chunk in np.split(
            hot_windows,
            range(_POSITIONS_PER_PASS, len(hot_windows), _POSITIONS_PER_PASS),
        ):
            buckets[chunk] = (
                shard.texts.hashes(positions[chunk], positions[chunk] + self.window)
                % self.n_buckets
            )

        runs = self._runs_by_bucket(
            shard, positions, ids, buckets, suffix_order[~is_duplicate[suffix_order]]
        )
        local_spans = _pack_spans_by_shard(
            positions[is_duplicate] | shard.number << 32, self.window
        )
        passthrough_buckets = pa.array([shard.number] * len(local_spans), pa.int64())
        local_spans = shard.parcels(
            passthrough_buckets,
            np.zeros(len(local_spans) + 1, np.int64),
            spans=local_spans["spans"],
        )
        return pa.concat_tables([runs, local_spans], promote_options="default")

    def merge_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's runs in batches and yield duplicate spans, retaining only each window's earliest copy."""
        merged = _WindowRuns(
            np.zeros(0, f"S{4 + self.window}"),
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
        )
        for rows in rebatch_by_size(batches, "size", self.portion):
            yield from rows.select(["shard", "spans"]).drop_null().to_batches()
            (runs, fragment_spans), duplicate_origins = (
                self._received(rows.drop_columns("spans").drop_null()),
                [],
            )
            yield fragment_spans
            while (run_numbers := runs.run_numbers()).any():
                is_odd = run_numbers & 1 == 1
                run_numbers >>= 1
                runs = runs.take(np.flatnonzero(~is_odd)).merge(
                    runs.take(np.flatnonzero(is_odd)), duplicate_origins
                )
            merged = merged.merge(runs, duplicate_origins)
            yield _pack_spans_by_shard(
                np.sort(np.concatenate([np.zeros(0, np.int64), *duplicate_origins])),
                self.window,
            )

    def _anchored_stretches(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor of each run of windows in a text that share an anchor."""
        blocks = sliding_view(texts.data, "<u8")
        ngram_bytes = max(8, self.window // 16 * 8)
        ngrams_per_window = self.window - ngram_bytes + 1
        starts = [np.zeros(0, np.int64)]
        minima = [np.zeros(0, np.uint64)]
        for start in range(0, texts.n_bytes - self.window, _POSITIONS_PER_PASS):
            end = min(start + _POSITIONS_PER_PASS, texts.n_bytes - self.window)
            hashes = np.zeros(end - start + ngrams_per_window - 1, np.uint64)
            for offset in range(start, start + ngram_bytes, 8):
                hashes += blocks[offset : offset + len(hashes)]
                hashes ^= hashes >> 32
                hashes *= GOLDEN_RATIO_64
            covered = 1
            while step := min(covered, ngrams_per_window - covered):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered = covered + step
            boundaries = differs_from_previous(hashes)
            boundaries[
                texts.offsets[slice(*np.searchsorted(texts.offsets, [start, end]))]
                - start
            ] = True
            boundaries = np.flatnonzero(boundaries)
            starts.append(boundaries + start)
            minima.append(hashes[boundaries])

        starts = np.concatenate(starts)
        minima = mix64(np.concatenate(minima))
        limits = texts.offsets[texts.rows_at(starts) + 1] - self.window
        counts = np.minimum(np.diff(starts, append=texts.n_bytes), limits - starts)
        anchors = ((minima >> 32) % self.n_buckets << 32 | minima & _LOW_32_MASK).view(
            np.int64
        )
        return starts[counts > 0], counts[counts > 0], anchors[counts > 0]

    def _sorted_windows(
        self, texts: Texts, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given runs' window indices in suffix order, and whether each window equals the previous one."""
        span_starts, span_ends = merge_spans(starts, starts + counts + self.window - 1)
        data = texts.spans(span_starts, span_ends - span_starts)
        suffix_array = build_suffix_array(data, self.window)
        groups = np.cumsum(
            build_lcp_array(data, suffix_array, self.window) < self.window,
            dtype=np.int32,
        )

        shifts = (lengths_to_offsets(span_ends - span_starts)[:-1] - span_starts)[
            np.searchsorted(span_starts, starts, "right") - 1
        ]
        indices = np.full(len(data), -1, np.int32)
        indices[concat_ranges(starts + shifts, counts)] = np.arange(
            counts.sum(), dtype=np.int32
        )
        indices = indices[suffix_array]
        return indices[indices >= 0], ~differs_from_previous(groups[indices >= 0])

    def _runs_by_bucket(
        self,
        shard: _Shard,
        positions: np.ndarray,
        ids: np.ndarray,
        buckets: np.ndarray,
        suffix_order: np.ndarray,
    ) -> pa.Table:
        """Build one row per bucket with the fragments covering its windows and the window indices in suffix order."""
        by_position = np.sort(suffix_order)
        by_position = by_position[np.argsort(buckets[by_position], kind="stable")]
        suffix_order = suffix_order[np.argsort(buckets[suffix_order], kind="stable")]
        destinations = buckets[by_position]
        target_buckets, offsets = group_by_destination(destinations)
        breaks = differs_from_previous(
            positions[by_position] - np.arange(len(by_position))
        )
        run_starts, counts = find_runs(breaks | differs_from_previous(destinations))

        starts = positions[by_position[run_starts]]
        lengths = counts + self.window - 1
        fragments = np.rec.fromarrays(
            [ids[by_position[run_starts]], starts, lengths], dtype=_FRAGMENT_DTYPE
        ).view(np.ndarray)
        fragment_offsets = np.searchsorted(run_starts, offsets)
        byte_offsets = lengths_to_offsets(lengths)
        indices = np.zeros(len(positions), "<u4")
        indices[by_position] = concat_ranges(0, np.diff(offsets))
        planes = indices[suffix_order].view(np.uint8).reshape(-1, 4).T
        return shard.parcels(
            target_buckets,
            offsets,
            bytes=packed(
                shard.texts.spans(starts, lengths), byte_offsets[fragment_offsets]
            ),
            fragments=packed(fragments, fragment_offsets),
            **{
                name: packed(plane.copy(), offsets)
                for name, plane in zip(_ORDER_COLUMNS, planes)
            },
        )

    def _received(self, rows: pa.Table) -> tuple[_WindowRuns, pa.RecordBatch]:
        """Decode each row into a run of windows. Exact duplicates of earlier fragments are returned as spans instead."""
        data, _ = unpacked(rows["bytes"], np.uint8)
        fragments, n_fragments = unpacked(rows["fragments"], _FRAGMENT_DTYPE)
        ids = fragments["doc_id"]
        lengths = fragments["length"]
        byte_offsets = lengths_to_offsets(fragments["length"])
        origins = (
            np.repeat(rows["shard"].to_numpy() << 32, n_fragments) + fragments["start"]
        )
        content_codes = (
            to_binary_column(data, byte_offsets).dictionary_encode().indices.to_numpy()
        )
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, content_codes, ids)
        is_duplicate = ids > min_ids[content_codes]
        duplicates = np.flatnonzero(is_duplicate)[np.argsort(origins[is_duplicate])]

        counts = lengths - (self.window - 1)
        n_windows = rows["size"].to_numpy()
        indices = (
            np.stack(
                [unpacked(rows[name], np.uint8)[0] for name in _ORDER_COLUMNS], axis=1
            )
            .view("<u4")
            .ravel()
        )
        indices = indices + np.repeat(lengths_to_offsets(n_windows)[:-1], n_windows)
        indices = indices[np.repeat(~is_duplicate, counts)[indices]]
        fragment_indices = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[
            indices
        ]
        starts = indices + fragment_indices * (self.window - 1)
        keys = sliding_view(
            np.concatenate([np.zeros(4, np.uint8), data]), f"S{4 + self.window}"
        )[starts]
        windows = _WindowRuns(
            keys,
            ids[fragment_indices],
            starts + (origins - byte_offsets[:-1])[fragment_indices],
        )
        windows.run_numbers()[:] = np.repeat(np.arange(len(n_windows)), n_fragments)[
            fragment_indices
        ]
        return windows, _pack_spans_by_shard(origins[duplicates], lengths[duplicates])


class _WindowRuns(NamedTuple):
    """Concatenated sorted runs of windows. Equal windows within a run have the same document id.

    A key is the four-byte run number followed by the window, so a single binary search handles all pairs of runs. An
    origin packs the shard number into the upper 32 bits and the position within the shard into the lower 32.
    """

    keys: np.ndarray
    ids: np.ndarray
    origins: np.ndarray

    def run_numbers(self) -> np.ndarray:
        """Return a writable view of each key's run number prefix."""
        return self.keys.view(
            [("number", ">u4"), ("window", f"S{self.keys.itemsize - 4}")]
        )["number"]

    def take(self, indices: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(values.take(indices) for values in self))

    def merge(
        self, other: _WindowRuns, duplicate_origins: list[np.ndarray]
    ) -> _WindowRuns:
        """Merge runs with the same number. Drop later duplicates and append their origins to `duplicate_origins`."""
        size, other_size = len(self.keys), len(other.keys)
        if not size or not other_size:
            return self if size else other
        insert_at = np.searchsorted(self.keys, other.keys)
        matches = np.flatnonzero(self.keys.take(insert_at, mode="clip") == other.keys)
        self_ids = self.ids[insert_at[matches]]
        other_ids = other.ids[matches]
        replacements = matches[other_ids < self_ids]
        replacements = replacements[differs_from_previous(insert_at[replacements])]
        n_replaced = (
            np.searchsorted(self.keys, other.keys.take(replacements), "right")
            - insert_at[replacements]
        )
        is_duplicate = np.zeros(size + other_size, bool)
        is_duplicate[concat_ranges(insert_at[replacements], n_replaced)] = True
        is_duplicate[size + matches[other_ids > self_ids]] = True

        is_from_other = np.zeros(len(is_duplicate), bool)
        is_from_other[insert_at + np.arange(other_size)] = True
        other_cumcount = np.cumsum(is_from_other)
        order = np.where(
            is_from_other,
            size + other_cumcount - 1,
            np.arange(len(is_duplicate)) - other_cumcount,
        )
        combined = _WindowRuns(*map(np.concatenate, zip(self, other)))
        duplicate_origins.append(combined.origins[is_duplicate])
        return combined.take(order[~is_duplicate[order]])


def _pack_spans_by_shard(
    origins: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    """Pack the spans to remove into one row per shard. `origins` must be sorted."""
    starts, ends = merge_spans(origins, origins + lengths)
    target_shards, offsets = group_by_destination(starts >> 32)
    spans = np.rec.fromarrays(
        [starts & _LOW_32_MASK, ends & _LOW_32_MASK], dtype=_SPAN_DTYPE
    ).view(np.ndarray)
    return pa.record_batch({"shard": target_shards, "spans": packed(spans, offsets)})


def _is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(members)).to_numpy(zero_copy_only=False)
