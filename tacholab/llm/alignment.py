"""Token alignment between two tokenizers over a corpus, for cross-tokenizer distillation or model transfer.

Token boundaries shared by tokenizers A and B split a text into *groups*. A *link* is a pair of an A and a B token whose
byte ranges overlap. The document frequency of each linked id pair determines every A id's best matches in B.

Texts are tokenised once, on the map side, and stored as packed ids. Only counts per id pair are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, valid_text
from tacholab.llm.kernels.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    segment_sums,
)
from tacholab.llm.kernels.diagonals import mark_group_ends, find_overlapping_tokens
from tacholab.llm.kernels.encoders import TokenizerFile, WordEncoder, Words
from tacholab.llm.kernels.texts import to_binary_column, flatten_column, iter_slices
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import new_scratch_path, materialize

# Larger text slices benefit more from word deduplication. Slices of packed ids are sized to fit in the CPU cache.
_TEXT_SLICE_BYTES = 4 << 20
_PACKED_SLICE_BYTES = 1 << 18
# Broadcast the counts for this many of the most frequent id pairs. The rest are looked up with a join.
_BROADCAST_PAIRS = 1_000_000
_WORDS_PER_LANE = 64
_ID_BITS = 24
_PROBE_TEXT = "Two  tokenizers,\n\tone Text: naïve 語 "
_PACKED_SCHEMA = "n long, ids binary, closes binary"
# Keep row groups small: Spark buffers a whole row group when reading or writing, and these rows are wide.
_PACKED_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary": False,
}


class _AlignedTokens(NamedTuple):
    """One tokenizer's output for a batch of texts: token `ids`, end-of-group flags (`closes`) and per-text `offsets`."""

    ids: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    def packed(self, vocab_size: int) -> pa.StructArray:
        ids = self.ids.astype(np.min_scalar_type(vocab_size - 1))
        bitmaps = [
            np.packbits(self.closes[start:end]).tobytes()
            for start, end in pairwise(self.offsets)
        ]
        fields = [
            np.diff(self.offsets),
            to_binary_column(ids, self.offsets * ids.itemsize),
            pa.array(bitmaps, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["n", "ids", "closes"])

    @staticmethod
    def unpacked(column: pa.StructArray, vocab_size: int) -> _AlignedTokens:
        counts = column.field("n").to_numpy()
        bitmaps = column.field("closes").to_pylist()
        group_ends = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n)
            for bitmap, n in zip(bitmaps, counts)
        ]
        ids = flatten_column(column.field("ids"))[0].view(
            np.min_scalar_type(vocab_size - 1)
        )
        return _AlignedTokens(
            ids.astype(np.int64),
            np.concatenate(group_ends).view(bool),
            lengths_to_offsets(counts),
        )

    def grouped(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each group and the offsets of each text's groups."""
        group_offsets = np.append(0, np.flatnonzero(self.closes) + 1).astype(np.int32)
        return pa.ListArray.from_arrays(
            group_offsets, self.ids.astype(np.int32)
        ), np.searchsorted(group_offsets, self.offsets)


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus. `rows` has one row per document: `row_no`, `doc_id`, `n_groups` and the structs `a` and `b`.

    Each struct holds one tokenizer's token count `n` and packed ids, which `groups` and `groups_digest` decode.
    """

    rows: DataFrame
    token_lengths: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, documents: DataFrame, a_path: str, b_path: str) -> Alignment:
        """Tokenise and align every text, with a prefix space and without special tokens.

        Each tokenizer is a file on the submitting machine: a `.json` byte-level BPE or a SentencePiece model. Raises
        `ValueError` if a tokenizer normalises ordinary text or has tokens that span words.

        Null or empty texts, and texts that either tokenizer cannot round-trip byte for byte, get no tokens on either
        side. Malformed UTF-8 is read as the replacement character. Every row is a separate document, including
        duplicates and rows with a null id; an empty input yields no rows. Each text is aligned in a single task
        regardless of its length, using memory proportional to that length.
        """
        files = (TokenizerFile.read(a_path), TokenizerFile.read(b_path))
        lengths = tuple(_load_validated_encoder(file).lengths for file in files)

        @F.arrow_udf(
            f"n_groups long, a struct<{_PACKED_SCHEMA}>, b struct<{_PACKED_SCHEMA}>"
        )
        def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoders = [WordEncoder(file) for file in files]
            for batch in batches:
                for texts in iter_slices(batch, _TEXT_SLICE_BYTES):
                    a, b = _align_texts(texts, encoders)
                    sides = (
                        side.packed(len(encoder.lengths))
                        for side, encoder in zip((a, b), encoders)
                    )
                    n_groups = segment_sums(a.closes, a.offsets, np.int64)
                    yield pa.StructArray.from_arrays(
                        [n_groups, *sides], ["n_groups", "a", "b"]
                    )

        aligned_df = documents.select(doc_id(), align(valid_text()).alias("aligned"))
        aligned_df = aligned_df.select(
            F.monotonically_increasing_id().alias("row_no"), "doc_id", "aligned.*"
        )
        path = new_scratch_path(aligned_df.sparkSession, "alignment")
        aligned_df.write.options(**_PACKED_WRITE_OPTIONS).parquet(path)
        return cls(
            aligned_df.sparkSession.read.schema(aligned_df.schema).parquet(path),
            lengths,
        )

    def groups(self) -> Column:
        """Return each document's groups in text order, as structs of the token ids `a` and `b`."""
        lengths = self.token_lengths

        @F.arrow_udf("array<struct<a array<int>, b array<int>>>")
        def unpack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for sides in _iter_unpacked_slices(batches, lengths):
                (a, offsets), (b, _) = (side.grouped() for side in sides)
                yield pa.ListArray.from_arrays(
                    offsets.astype(np.int32),
                    pa.StructArray.from_arrays([a, b], ["a", "b"]),
                )

        return unpack("a", "b")

    def groups_digest(self) -> Column:
        """Return the hex SHA-256 of each document's groups, serialised as `a1,a2|b1;a3|b2,b3`; empty if it has no tokens."""
        lengths = self.token_lengths

        @F.arrow_udf("string")
        def digest(a_column: pa.Array, b_column: pa.Array) -> pa.Array:
            id_strings = pa.array(
                [
                    f"{token_id}{delimiter}"
                    for token_id in range(max(map(len, lengths)))
                    for delimiter in ",|;"
                ]
            )
            digests = []
            for a, b in _iter_unpacked_slices([(a_column, b_column)], lengths):
                data, offsets = flatten_column(
                    id_strings.take(_interleave_tokens(a, b))
                )
                payloads = (
                    data[start:end]
                    for start, end in pairwise(offsets[a.offsets + b.offsets])
                )
                digests += [
                    hashlib.sha256(payload[:-1]).hexdigest() if len(payload) else ""
                    for payload in payloads
                ]
            return pa.array(digests, pa.string())

        return digest("a", "b")

    def pair_counts(self) -> DataFrame:
        """Return each linked `(a_id, b_id)` pair with its document frequency `n_documents` and an `is_best` flag.

        `is_best` marks the pairs with the highest count for their A id, including ties.
        """
        pair = F.col("pair")
        id_exprs = {
            "a_id": F.shiftright(pair, _ID_BITS),
            "b_id": pair.bitwiseAND((1 << _ID_BITS) - 1),
        }
        id_columns = (expr.cast("int").alias(name) for name, expr in id_exprs.items())
        return self._counts.select(*id_columns, "n_documents", "is_best")

    def scored(self, **derived: Column) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `derived` for each document.

        `n_best` counts the document's links whose pair `is_best`, and `count_sum` sums `n_documents` over all its links.
        A low proportion of best links indicates a text on which the tokenizers disagree in unusual ways.
        """
        top_pairs = (
            self._counts.orderBy(F.desc("n_documents"), "pair")
            .limit(_BROADCAST_PAIRS)
            .toArrow()
        )
        metrics = {
            "n_a": F.col("a.n"),
            "n_b": F.col("b.n"),
            "n_links": F.expr("a.n + b.n - n_groups"),
            **derived,
        }
        scores_df = self.rows.withColumns(
            {"score": self._score_among(top_pairs), **metrics}
        )
        scores_df = scores_df.select(
            "row_no", "doc_id", "n_groups", *metrics, "score.*"
        )
        if len(top_pairs) == _BROADCAST_PAIRS:
            scores_df = self._with_rare_links(materialize(scores_df, "scores"))
        return scores_df.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            *derived,
        )

    @cached_property
    def _counts(self) -> DataFrame:
        lengths = self.token_lengths

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for a, b in _iter_unpacked_slices(
                (batch.columns for batch in batches), lengths, 2 * _PACKED_SLICE_BYTES
            ):
                pairs, offsets = _encode_links(a, b, lengths)
                doc_pair_keys = np.sort(
                    np.repeat(
                        np.arange(len(offsets) - 1) << 2 * _ID_BITS, np.diff(offsets)
                    )
                    | pairs
                )
                doc_frequencies = pc.value_counts(
                    doc_pair_keys[differs_from_previous(doc_pair_keys)]
                    & (1 << 2 * _ID_BITS) - 1
                )
                yield pa.record_batch(doc_frequencies.flatten(), ["pair", "n"])

        partial_counts = self.rows.select("a", "b").mapInArrow(
            count_pairs, "pair long, n long"
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
        # Window partitions are bounded by B's vocabulary size: an A id has at most one row per B id.
        max_count = F.max("n_documents").over(
            Window.partitionBy(F.shiftright("pair", _ID_BITS))
        )
        return materialize(
            counts.withColumn("is_best", F.col("n_documents") == max_count),
            "pair-counts",
        )

    def _score_among(self, counts: pa.Table) -> Column:
        """Compute each document's `n_best` and `count_sum` over links found in `counts`, listing the rest in `rare`."""
        lengths = self.token_lengths
        broadcast_counts = self.rows.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in counts.columns]
        )

        # Unlike iterator UDFs, this UDF and the digest UDF share a single Python worker.
        @F.arrow_udf("n_best long, count_sum long, rare array<long>")
        def score(a_column: pa.Array, b_column: pa.Array) -> pa.Array:
            known_pairs, n_documents, is_best = broadcast_counts.value
            index = pd.Index(known_pairs)
            metrics = [np.append(metric, 0) for metric in (is_best, n_documents)]
            chunks = []
            for a, b in _iter_unpacked_slices([(a_column, b_column)], lengths):
                pairs, offsets = _encode_links(a, b, lengths)
                positions = index.get_indexer(pairs)
                unmatched = np.flatnonzero(positions < 0)
                rare_pairs = pa.ListArray.from_arrays(
                    np.searchsorted(unmatched, offsets).astype(np.int32),
                    pairs[unmatched],
                )
                sums = (segment_sums(metric[positions], offsets) for metric in metrics)
                chunks.append(
                    pa.StructArray.from_arrays(
                        [*sums, rare_pairs], ["n_best", "count_sum", "rare"]
                    )
                )
            return pa.concat_arrays(chunks)

        return score("a", "b")

    def _with_rare_links(self, rows: DataFrame) -> DataFrame:
        rare_links = rows.select("row_no", F.explode("rare").alias("pair"))
        rare_scores = salted_join(
            rare_links, self._counts, "pair", "n_documents", "row_no"
        ).groupBy("row_no")
        rare_scores = rare_scores.agg(
            F.count_if("is_best").alias("rare_n_best"),
            F.sum("n_documents").alias("rare_count_sum"),
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"rare_{name}")
            for name in ("n_best", "count_sum")
        }
        return rows.join(rare_scores, "row_no", "left").withColumns(totals)


def _load_validated_encoder(file: TokenizerFile) -> WordEncoder:
    encoder = WordEncoder(file)
    if not np.diff(
        encoder.tokens(Words.of(pa.array([_PROBE_TEXT])).distinct).offsets
    ).all():
        raise ValueError(
            f"The tokens of {file.name} do not spell their text, so they cannot be aligned"
        )
    return encoder


def _align_texts(texts: pa.Array, encoders: list[WordEncoder]) -> list[_AlignedTokens]:
    words = Words.of(texts)
    distinct_word_tokens = [encoder.tokens(words.distinct) for encoder in encoders]
    is_unencodable = np.any(
        [np.diff(tokens.offsets) == 0 for tokens in distinct_word_tokens], axis=0
    )
    has_tokens = ~segment_sums(is_unencodable[words.indices], words.offsets) & (
        pc.binary_length(texts).to_numpy() > 0
    )
    n_words = np.diff(words.offsets)
    word_indices = words.indices[np.repeat(has_tokens, n_words)]
    text_offsets = lengths_to_offsets(n_words * has_tokens)

    word_tokens = [tokens.take(word_indices) for tokens in distinct_word_tokens]
    token_ids = [tokens.values.to_numpy() for tokens in word_tokens]
    word_offsets = [np.asarray(tokens.offsets, np.int64) for tokens in word_tokens]
    byte_ends = (
        np.cumsum(encoder.lengths[ids], dtype=np.int32)
        for encoder, ids in zip(encoders, token_ids)
    )
    group_ends = mark_group_ends(
        *byte_ends, *(offsets[:-1:_WORDS_PER_LANE] for offsets in word_offsets)
    )
    return [
        _AlignedTokens(*side)
        for side in zip(
            token_ids, group_ends, (offsets[text_offsets] for offsets in word_offsets)
        )
    ]


def _iter_unpacked_slices(
    batches: Iterable[tuple[pa.Array, pa.Array]],
    lengths: tuple[np.ndarray, ...],
    max_bytes: int = _PACKED_SLICE_BYTES,
) -> Iterator[list[_AlignedTokens]]:
    for batch in batches:
        start = 0
        for chunk in iter_slices(batch[0].field("ids"), max_bytes):
            yield [
                _AlignedTokens.unpacked(
                    side.slice(start, len(chunk)), len(token_lengths)
                )
                for side, token_lengths in zip(batch, lengths)
            ]
            start += len(chunk)


def _encode_links(
    a: _AlignedTokens, b: _AlignedTokens, lengths: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into a single integer, and the offsets of each text's links."""
    a_indices, b_indices = find_overlapping_tokens(lengths[0][a.ids], lengths[1][b.ids])
    return a.ids[a_indices] << _ID_BITS | b.ids[b_indices], np.searchsorted(
        a_indices, a.offsets
    )


def _interleave_tokens(a: _AlignedTokens, b: _AlignedTokens) -> np.ndarray:
    """Interleave tokens by group, A before B, encoded as 3 * id plus 1 for a group's last A token or 2 for its last B."""
    n_preceding_a = np.repeat(
        np.flatnonzero(a.closes) + 1, np.diff(np.flatnonzero(b.closes), prepend=-1)
    )
    b_positions = np.arange(len(b.ids)) + n_preceding_a
    interleaved = np.empty(len(a.ids) + len(b.ids), np.int64)
    is_a = np.ones(len(a.ids) + len(b.ids), bool)
    interleaved[b_positions], is_a[b_positions] = 3 * b.ids + 2 * b.closes, False
    interleaved[np.flatnonzero(is_a)] = 3 * a.ids + a.closes
    return interleaved
