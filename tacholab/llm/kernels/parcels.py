"""Serialise NumPy arrays for a Spark shuffle as one binary payload per destination instead of one row per element.

Payloads get smaller as the number of destinations grows. Only large payloads are compressed, since a small one would
grow from the zstd frame overhead and cost an extra Python call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tacholab.llm.kernels.arrays import differs_from_previous
from tacholab.llm.kernels.texts import to_binary_column, flatten_column

_MIN_COMPRESS_BYTES = 32


def group_by_destination(destinations: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct destinations and their group offsets. The input must be sorted."""
    group_starts = np.flatnonzero(differs_from_previous(destinations))
    return pa.array(destinations[group_starts].astype(np.int64)), np.append(
        group_starts, len(destinations)
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of `values` into a binary payload.

    Small payloads are left uncompressed unless they start with the zstd frame header and would be mistaken for
    compressed data.
    """
    payloads = to_binary_column(
        np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
    )
    is_large = pc.greater_equal(pc.binary_length(payloads), _MIN_COMPRESS_BYTES)
    return _convert_masked(
        payloads,
        pc.or_(is_large, _has_frame_header(payloads)),
        zstandard.ZstdCompressor(level=1).compress,
    )


def unpacked(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise payloads, returning the concatenated values and the element count of each payload."""
    payloads = (
        payloads.combine_chunks() if isinstance(payloads, pa.ChunkedArray) else payloads
    )
    data, offsets = flatten_column(
        _convert_masked(
            payloads,
            _has_frame_header(payloads),
            zstandard.ZstdDecompressor().decompress,
        )
    )
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size_column: str, target_size: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, flushing as soon as the running total of `size_column` reaches `target_size`."""
    buffered, total_size = [], 0
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = total_size + np.cumsum(batch[size_column].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_sizes, target_size)) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            total_size = cumulative_sizes[n_rows - 1]
            if total_size >= target_size:
                yield pa.Table.from_batches(buffered)
                buffered, total_size = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _has_frame_header(payloads: pa.Array) -> pa.Array:
    return pc.starts_with(payloads, zstandard.FRAME_HEADER)


def _convert_masked(
    payloads: pa.Array, mask: pa.Array, convert: Callable[[bytes], bytes]
) -> pa.Array:
    replacements = pa.array(
        list(map(convert, payloads.filter(mask).to_pylist())), payloads.type
    )
    return pc.replace_with_mask(payloads, mask, replacements)
