"""Compute the fraction of each candidate text's shingles that also occur in candidates from another cluster.

This fraction takes linear time to compute and is an upper bound on the text's similarity to any member of another
cluster. It prunes the many texts that share an LSH bucket only because they quote the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacholab.llm.kernels.arrays import differs_from_previous, find_runs, mix64
from tacholab.llm.kernels.parcels import (
    group_by_destination,
    packed,
    rebatch_by_size,
    unpacked,
)
from tacholab.llm.kernels.shingles import ShingleBags

_ENTRY_DTYPE = np.dtype(
    [
        ("shingle", "u8"),
        ("root", "i8"),
        ("node", "i8"),
        ("share", "f8"),
        ("is_shared", "?"),
    ]
)
_BATCH_BYTES = 2 << 20


def compute_overlap_fractions(
    candidates: DataFrame, words_per_shingle: int, n_buckets: int
) -> DataFrame:
    """Return each `node` that overlaps another cluster, with its overlap fraction as `share`.

    `candidates` holds each `node` with its cluster `root` and `text`. Shingles are hash-partitioned into `n_buckets`
    buckets. A shingle already found to be shared within a batch (a few megabytes of text) is shuffled only once for
    that batch, regardless of how many of its texts contain it.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_size(batches, "size", _BATCH_BYTES):
            bags = ShingleBags.of(table["text"].combine_chunks(), words_per_shingle)
            entries = np.zeros(len(bags.hashes), _ENTRY_DTYPE)
            entries["shingle"], entries["share"] = mix64(bags.hashes), bags.shares()
            entries["root"], entries["node"] = (
                table[name].to_numpy()[bags.rows()] for name in ("root", "node")
            )
            entries = np.concatenate(_compact_entries(entries))
            entries = entries[np.argsort(entries["shingle"] % n_buckets, kind="stable")]
            buckets, offsets = group_by_destination(entries["shingle"] % n_buckets)
            yield pa.record_batch(
                {"bucket": buckets, "entries": packed(entries, offsets)}
            )

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        _, totals = _compact_entries(unpacked(table["entries"], _ENTRY_DTYPE)[0])
        return pa.table(
            {"node": totals["node"].copy(), "share": totals["share"].copy()}
        )

    payloads = candidates.withColumn("size", F.octet_length("text") + 1).mapInArrow(
        partition_shingles, "bucket long, entries binary"
    )
    partial_sums = payloads.groupBy("bucket").applyInArrow(
        aggregate_bucket, "node long, share double"
    )
    return partial_sums.groupBy("node").agg(F.sum("share").alias("share"))


def _compact_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate shared shingles by node, returning the remaining entries and one overlap total per node.

    The remaining entries are those not yet known to be shared, plus one zero-weight marker per shared shingle.
    """
    entries = entries[np.argsort(entries["shingle"])]
    is_run_start = differs_from_previous(entries["shingle"])
    run_starts, run_lengths = find_runs(is_run_start)
    spans_clusters = entries["is_shared"] | (
        differs_from_previous(entries["root"]) & ~is_run_start
    )
    entries["is_shared"] = is_shared = np.repeat(
        np.logical_or.reduceat(spans_clusters, run_starts), run_lengths
    )

    nodes, node_indices = np.unique(entries["node"][is_shared], return_inverse=True)
    totals = np.ones(len(nodes), _ENTRY_DTYPE)
    totals["shingle"], totals["node"] = mix64(nodes.view(np.uint64)), nodes
    totals["share"] = np.bincount(node_indices, entries["share"][is_shared])
    entries["share"][is_shared] = 0
    return entries[is_run_start | ~is_shared], totals
