"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Chunks are hash-partitioned into groups of a few thousand. Each group follows the length distribution of the whole
corpus and is packed independently. This wastes at most about one sequence per group, and that sequence is downsized.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, word_count
from tacholab.runtime.scratch import materialize_with_total

_CHUNK_SORT_KEYS = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "size", "copy", "start")),
]
_RESULT_SCHEMA = (
    "doc_id long, copy long, size long, start long, length long, "
    "sequence_id long, offset long, capacity long, used long"
)


def sequence_costs(
    lengths: Iterable[int], overhead: float = 256, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the cost of each sequence length: fixed overhead, one unit per position and a quadratic attention term."""
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = sequence_costs((512, 1024, 2048, 4096, 8192))


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    size: Column | None = None,
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Pack all documents into sequences whose allowed lengths are the keys of `costs`.

    `size` is the document length and defaults to the word count; pass a token count to pack tokens. Documents are split
    only if they exceed the maximum sequence length. Returns one row per chunk: `doc_id`, `copy`, `size`, the chunk's
    `start` and `length` in the document, its `sequence_id` and `offset` in the sequence, and that sequence's `capacity`
    and `used` length.

    Rows with the same id and size are all packed, each with a zero-based `copy` index. Null is treated as a regular id.
    A document that is empty or has a null size produces a zero-length chunk. Ties are broken by id, so results are
    deterministic. Empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(sorted(costs.items())), max(costs)
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    sizes = documents.groupBy(doc_id(), size.alias("size")).agg(
        F.count("*").alias("copies")
    )
    n_chunks = F.greatest(F.ceil(F.col("size") / max_length), F.lit(1))
    sizes, total_chunks = materialize_with_total(
        sizes, "sizes", F.col("copies") * n_chunks
    )

    chunks = sizes.select(
        "doc_id",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        "size",
    )
    chunks = chunks.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), (n_chunks - 1) * max_length, F.lit(max_length))),
    )
    group = F.pmod(
        F.xxhash64("doc_id", "copy", "size", "start"),
        F.lit(max(-(-total_chunks // pieces_per_group), 1)),
    )
    chunks = chunks.withColumns(
        {
            "length": F.least(F.col("size") - F.col("start"), F.lit(max_length)),
            "group": group,
        }
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(_CHUNK_SORT_KEYS)
        bins, offsets, used_lengths = map(
            np.array, pack_best_fit(table["length"].to_pylist(), costs)
        )
        capacities = select_cheapest_capacities(used_lengths, costs)
        assignments = {
            "sequence_id": table["group"][0].as_py() << 32 | bins,
            "offset": offsets,
            "capacity": capacities[bins],
            "used": used_lengths[bins],
        }
        return pa.table(
            {
                name: table[name]
                for name in ("doc_id", "copy", "size", "start", "length")
            }
            | assignments
        )

    return chunks.groupBy("group").applyInArrow(pack_group, _RESULT_SCHEMA)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks given in descending length order. Return each chunk's bin and offset, and each bin's used length.

    Bin capacities are chosen during packing. Because each choice is greedy, the result is compared with packings that
    use a single capacity, and the cheapest is returned.
    """
    single_size_costs = (
        {size: cost}
        for size, cost in costs.items()
        if size >= max(lengths, default=0) and len(costs) > 1
    )
    packings = (
        _assign_bins(lengths, candidate_costs)
        for candidate_costs in (costs, *single_size_costs)
    )
    return min(
        packings,
        key=lambda packing: sum(
            map(costs.get, select_cheapest_capacities(packing[2], costs).tolist())
        ),
    )


def select_cheapest_capacities(
    used_lengths: Iterable[int], costs: Mapping[int, float]
) -> np.ndarray:
    """Return the cheapest capacity that fits each bin's contents, preferring the smallest on ties."""
    sizes = sorted(costs)
    return np.array([min(sizes[i:], key=costs.get) for i in range(len(sizes))])[
        np.searchsorted(sizes, used_lengths)
    ]


def _assign_bins(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Assign each chunk to the open bin where it leaves the least free space.

    If no bin fits, simulate filling each capacity with later chunks and open the one with the lowest cost per filled
    position. The chunks used in that trial are reserved, so no two bins are sized around the same chunks.
    """
    bins, offsets, used_lengths = [], [], []
    open_bins: list[tuple[int, int]] = []
    unreserved = [
        (length, -i) for i, length in enumerate(lengths) if length and len(costs) > 1
    ][::-1]
    for i, length in enumerate(lengths):
        if unreserved and unreserved[-1] == (length, -i):
            unreserved.pop()
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            trials = {
                size: _trial_fill(unreserved, size - length)
                for size in costs
                if size >= length
            }
            free_space = min(
                trials, key=lambda size: costs[size] / max(size - trials[size][0], 1)
            )
            for index in trials[free_space][1]:
                del unreserved[index]
            bin_id = len(used_lengths)
            used_lengths.append(0)
        bins.append(bin_id)
        offsets.append(used_lengths[bin_id])
        used_lengths[bin_id] += length
        insort(open_bins, (free_space - length, bin_id))
    return bins, offsets, used_lengths


def _trial_fill(
    ascending_chunks: list[tuple[int, int]], free_space: int
) -> tuple[int, list[int]]:
    """Greedily select the longest chunks that fit. Return the remaining space and their indices in descending order."""
    indices, end = [], len(ascending_chunks)
    while end := bisect_left(ascending_chunks, (free_space, 1), hi=end):
        end -= 1
        free_space -= ascending_chunks[end][0]
        indices.append(end)
    return free_space, indices
