"""Count the SentencePiece BPE tokens in every prefix of a text using dynamic programming.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
The last piece of a prefix is therefore the unique piece ending there that forms a valid pair with the last piece of the
preceding prefix, and the token count is that shorter prefix's count plus one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tacholab.llm.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from tacholab.llm.kernels.texts import to_binary_column, flatten_column

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PIECE = 0
_CODE_POINT_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_CACHE_BITS = 20
_MIN_VECTORISED_WORDS = 32


class PrefixCounter:
    """Prefix token counter for a BPE model with identity normalisation, a dummy prefix space and byte fallback."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._encoder = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            self._encoder.is_control,
            self._encoder.is_unknown,
            self._encoder.is_byte,
        )
        ids = [
            i
            for i in range(self._encoder.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        self._ids = [[], *([i] for i in ids)]
        self._pieces = [
            "",
            *(
                piece.replace(_SPACE_MARKER, " ")
                for piece in self._encoder.id_to_piece(ids)
            ),
        ]
        piece_index = {piece: i for i, piece in enumerate(self._pieces)}
        if any(
            " " in piece.lstrip(" ") for piece in self._pieces
        ) or not piece_index.keys() >= set("".join(self._pieces)):
            raise ValueError(
                "The model's pieces must not span words, and each of their characters must be a piece"
            )

        self._lengths = np.array([max(len(piece), 1) for piece in self._pieces])
        self._longest_tail = np.array(
            [
                next(
                    (
                        piece_index[p[start:]]
                        for start in range(1, len(p))
                        if p[start:] in piece_index
                    ),
                    _NO_PIECE,
                )
                for p in self._pieces
            ]
        )
        prefixes = sorted(
            {piece[:end] for piece in self._pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes, 1)}
        self._trie_edges = pd.Index(
            [
                node_ids.get(prefix[:-1], 0) << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._trie_pieces = np.array(
            [_NO_PIECE, *(piece_index.get(prefix, _NO_PIECE) for prefix in prefixes)],
            np.int32,
        )
        # An out-of-vocabulary sentinel character stops the dummy prefix space from merging with the text being checked.
        self._fence = next(
            character
            for character in map(chr, count(1))
            if character not in piece_index
        )
        self._judged_pairs = np.zeros(1 << _CACHE_BITS, np.int64)

    def encoded_length(self, text: str) -> int:
        """Return the token count from encoding `text` directly with SentencePiece."""
        return len(self._encoder.encode(text))

    def steps(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta at each character, and the character offsets of the texts."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(column.cast(pa.string()), _SPACE_MARKER, " "), " "
        )
        data, offsets = flatten_column(prefixed)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        is_word_start[offsets[:-1]] = True
        words = to_binary_column(
            data, np.append(np.flatnonzero(is_word_start), len(data))
        ).dictionary_encode()
        deltas = flatten_column(self._word_steps(words.dictionary).take(words.indices))[
            0
        ].astype(np.int8)

        # The dummy prefix space is not part of the text, so attribute its tokens to the first real character.
        lengths = pc.utf8_length(column).to_numpy()
        dummy_positions = lengths_to_offsets(lengths + 1)[:-1]
        deltas[dummy_positions[lengths > 0] + 1] += deltas[dummy_positions[lengths > 0]]
        return np.delete(deltas, dummy_positions), lengths_to_offsets(lengths)

    def _word_steps(self, words: pa.Array) -> pa.Array:
        """Compute per-character token count deltas, vectorised across words with a scalar loop for the longest few."""
        code_points = np.frombuffer(
            flatten_column(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        lengths = pc.utf8_length(words.view(pa.string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        last_pieces = self._longest_pieces(code_points, offsets)
        counts = np.ones(len(code_points), np.int32)
        counts[last_pieces == _NO_PIECE] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points[last_pieces == _NO_PIECE], "right"
        )

        starts, n_processed = offsets[:-1], 0
        while len(starts) >= _MIN_VECTORISED_WORDS:
            self._extend(starts + n_processed, n_processed + 1, last_pieces, counts)
            n_processed += 1
            starts = starts[lengths > n_processed]
            lengths = lengths[lengths > n_processed]
        for start, length in zip(starts, lengths):
            self._finish(
                last_pieces[start : start + length],
                counts[start : start + length],
                n_processed,
            )

        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_binary_column(pa.array(deltas).cast(pa.int8()).to_numpy(), offsets)

    def _longest_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray, block_size: int = 1 << 17
    ) -> np.ndarray:
        """Find the longest piece that ends at each character and starts in the same word."""
        longest = np.zeros(len(code_points), np.int32)
        continues_word = np.ones(len(code_points) + 1, bool)
        continues_word[offsets] = False
        for block_start in reversed(range(0, len(code_points), block_size)):
            positions = np.arange(
                block_start, min(block_start + block_size, len(code_points))
            )
            nodes = np.zeros(len(positions), np.int64)
            while len(positions):
                nodes = (
                    self._trie_edges.get_indexer(
                        nodes << _CODE_POINT_BITS | code_points[positions]
                    )
                    + 1
                )
                pieces = self._trie_pieces[nodes]
                matches = np.flatnonzero(pieces)
                longest[positions[matches]] = pieces[matches]
                positions += 1
                active = np.flatnonzero((nodes > 0) & continues_word[positions])
                positions = positions[active]
                nodes = nodes[active]
        return longest

    def _extend(
        self,
        positions: np.ndarray,
        prefix_length: int,
        last_pieces: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Update `last_pieces` and `counts` in place for the `prefix_length`-character prefixes ending at `positions`."""
        while len(positions):
            pieces = last_pieces[positions]
            piece_lengths = self._lengths[pieces]
            prev_ends = positions - piece_lengths
            has_prev = piece_lengths < prefix_length
            is_valid = piece_lengths == 1
            multi_char = np.flatnonzero(~is_valid)
            is_valid[multi_char] = self._can_follow(
                last_pieces[prev_ends[multi_char]] * has_prev[multi_char],
                pieces[multi_char],
            )
            counts[positions] += counts[prev_ends] * (is_valid & has_prev)
            positions = positions[~is_valid]
            last_pieces[positions] = self._longest_tail[pieces[~is_valid]]

    def _finish(
        self, last_pieces: np.ndarray, counts: np.ndarray, n_processed: int
    ) -> None:
        """Process the remaining characters of a single word. This is the scalar equivalent of `_extend`."""
        pieces = last_pieces.tolist()
        totals = counts.tolist()
        pair_cache = {}
        for end in range(n_processed, len(pieces)):
            while (piece_length := self._lengths.item(pieces[end])) > 1:
                pair = (
                    pieces[end - piece_length] if piece_length <= end else _NO_PIECE,
                    pieces[end],
                )
                if pair not in pair_cache:
                    (pair_cache[pair],) = self._encode_as_given([pair])
                if pair_cache[pair]:
                    break
                pieces[end] = self._longest_tail.item(pieces[end])
            totals[end] += totals[end - piece_length] if piece_length <= end else 0
        last_pieces[:], counts[:] = pieces, totals

    def _can_follow(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Validate piece pairs with `_encode_as_given`, memoising the results in a fixed-size cache."""
        pairs = left_pieces.astype(np.int64) * len(self._pieces) + right_pieces
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._judged_pairs[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            uncached_pairs, inverse = np.unique(
                pairs[cache_misses], return_inverse=True
            )
            is_valid = self._encode_as_given(
                divmod(pair, len(self._pieces)) for pair in uncached_pairs.tolist()
            )
            self._judged_pairs[slots[cache_misses]] = entries[cache_misses] = (
                uncached_pairs << 1 | is_valid
            )[inverse]
        return entries & 1 == 1

    def _encode_as_given(self, pairs: Iterable[tuple[int, int]]) -> list[bool]:
        """Check whether the concatenated text of each pair encodes back to the same two pieces."""
        encode = self._encoder.encode
        pieces = self._pieces
        ids = self._ids
        sentinel = self._fence
        sentinel_ids = encode(sentinel)
        return [
            encode(sentinel + pieces[a] + pieces[b]) == sentinel_ids + ids[a] + ids[b]
            for a, b in pairs
        ]
