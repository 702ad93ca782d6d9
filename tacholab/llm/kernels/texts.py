"""Store a batch of texts in one contiguous byte array for vectorised tokenisation and hashing without Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacholab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
SLICE_ROWS = 4096
_PADDING = 64


def iter_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Split a column without nulls into slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
        yield column.slice(start, n_rows)
        start += n_rows


def flatten_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a byte buffer and value offsets. This is the inverse of `flatten_column`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pad_with_zeros(data: np.ndarray, pad_width: int = _PADDING) -> np.ndarray:
    return np.concatenate([data, np.zeros(pad_width, np.uint8)])


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose i-th element is the `dtype` value starting at byte i."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


class Tokens(NamedTuple):
    """Token byte spans in text order, with their hashes and row indices. `offsets` delimits each text's tokens."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def shifted(self, offset: int) -> np.ndarray:
        """Return the hash of the token `offset` positions after each token in the same text, or 0 if there is none."""
        count = max(len(self.rows) - abs(offset), 0)
        hashes = np.zeros(len(self.rows), np.uint64)
        target, source = (
            slice(start, start + count) for start in (max(-offset, 0), max(offset, 0))
        )
        hashes[target] = self.hashes[source] * (self.rows[target] == self.rows[source])
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each token, and a mask of the n-grams that fit within their text."""
        hashes = last_token_hashes = self.hashes
        for offset in range(1, n):
            last_token_hashes = self.shifted(offset)
            hashes = hashes * GOLDEN_RATIO_64 + last_token_hashes
        return mix64(hashes), last_token_hashes != 0


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each with a newline appended so that no word or line crosses a text boundary."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Texts:
        data, offsets = flatten_column(
            pc.binary_join_element_wise(column.cast(pa.binary()), b"", b"\n")
        )
        return Texts(pad_with_zeros(data), offsets)

    @property
    def n_bytes(self) -> int:
        return int(self.offsets[-1])

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Concatenate the bytes of the given spans, copying in blocks to avoid a per-byte index array."""
        n_blocks = -(-lengths // _PADDING)
        positions = concat_ranges(starts, n_blocks, _PADDING)
        valid_lengths = np.minimum(
            np.repeat(starts + lengths, n_blocks) - positions, _PADDING
        ).astype(np.uint8)
        blocks = sliding_view(self.data, f"V{_PADDING}")[positions].view(np.uint8)
        return blocks[
            (np.arange(_PADDING, dtype=np.uint8) < valid_lengths[:, None]).ravel()
        ]

    def character_starts(self) -> np.ndarray:
        """Return a mask that is True at the first byte of every code point."""
        return self.data[: self.n_bytes] & 0xC0 != 0x80

    def tokens(self, separators: bytes = WHITESPACE) -> Tokens:
        """Tokenise the texts into maximal runs of non-separator bytes. `separators` must include the newline."""
        translation_table = bytes(byte not in separators for byte in range(256))
        is_token_byte = np.frombuffer(
            self.data[: self.n_bytes].tobytes().translate(translation_table), bool
        )
        boundaries = np.flatnonzero(np.diff(is_token_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.searchsorted(starts, self.offsets)
        rows = np.repeat(np.arange(self.n_texts, dtype=np.int32), np.diff(offsets))
        return Tokens(starts, ends, self.hashes(starts, ends), rows, offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a non-zero 64-bit hash of each byte span. Spans must be non-empty."""
        lengths = ends - starts
        n_blocks = (lengths + 7) >> 3
        offsets = lengths_to_offsets(n_blocks)
        positions = concat_ranges(starts, n_blocks, 8)
        blocks = sliding_view(self.data, "<u8")[positions]
        blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        remaining_bytes = (np.repeat(ends, n_blocks) - positions).view(np.uint64)
        return np.maximum(
            segment_sums(mix64(blocks + remaining_bytes * GOLDEN_RATIO_64), offsets), 1
        )
