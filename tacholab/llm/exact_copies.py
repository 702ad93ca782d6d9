"""Exact document deduplication using a tree merge of sorted digest runs.

Documents are hash-partitioned into lanes, and each lane sorts its digests into a run. In each round, a lane splits its
run on one digit of the digest and shuffles the parts to the lanes whose ids differ from its own only in that digit,
which merge the incoming runs. For each digest the rounds form a binomial tree whose root depends on the digest, keeping
the load balanced. Each merge keeps one entry per text, so large duplicate groups shrink from the first sort onwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, drop_null_ids, text
from tacholab.llm.kernels.arrays import differs_from_previous
from tacholab.llm.kernels.parcels import group_by_destination, packed, unpacked
from tacholab.llm.kernels.texts import flatten_column
from tacholab.llm.survivors import filter_kept_documents
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_total

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("checksum", "i8"), ("keep_id", "i8"), ("group_size", "i8")]
)
_RUNS_SCHEMA = "lane long, run binary"


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = 8, rows_per_lane: int = 500_000
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each whitespace run to a single space.

    For each input row, returns `doc_id`, the group's minimum id `keep_id`, its row count `group_size`, and the SHA-256
    `digest` of the normalised text. Null and empty texts form one group. Duplicate rows are counted individually, and
    rows with a null id are dropped. Digest matches are verified with an independent checksum before entries are merged.
    The merge uses `fan_in` ** rounds lanes, with at least two rounds. Empty input yields no rows. Each text is hashed
    in full on the map side, regardless of length, so only its digest is shuffled.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    texts = drop_null_ids(documents).select(
        doc_id(), _normalise_whitespace().alias("text")
    )
    digests = texts.select(
        "doc_id", _digest(F.col("text")), F.xxhash64("text").alias("checksum")
    )
    digests, n_rows = materialize_with_total(digests, "digests")
    n_rounds = 2
    while fan_in**n_rounds * rows_per_lane < n_rows:
        n_rounds += 1

    bucketed_digests = digests.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(fan_in**n_rounds))
    )
    runs = bucketed_digests.groupBy("lane").applyInArrow(
        _make_merge_round(_build_initial_entries, 1, fan_in), _RUNS_SCHEMA
    )
    for level in range(1, n_rounds):
        runs = runs.groupBy("lane").applyInArrow(
            _make_merge_round(_unpack_entries, fan_in**level, fan_in), _RUNS_SCHEMA
        )
    duplicate_groups = runs.groupBy("lane").applyInArrow(
        _build_duplicate_groups, "digest binary, keep_id long, group_size long"
    )

    return salted_join(
        digests,
        materialize(duplicate_groups, "copies"),
        "digest",
        "group_size",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping the row with the smallest id. Ties go to the row that sorts first."""
    keep_flags = find_exact_duplicates(documents).withColumns(
        {"kept": F.col("doc_id") == F.col("keep_id"), "n_rows": F.lit(1)}
    )
    return filter_kept_documents(
        documents, keep_flags, digest=_digest(_normalise_whitespace())
    )


def _normalise_whitespace() -> Column:
    return F.regexp_replace(text(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _digest(normalised_text: Column) -> Column:
    return F.unhex(F.sha2(normalised_text, 256)).alias("digest")


def _make_merge_round(read_entries, stride: int, fan_in: int):
    """Return a function that merges a lane's entries and routes each to a lane based on one digit of its digest."""

    def merge_and_route(rows: pa.Table) -> pa.Table:
        lane = rows["lane"][0].as_py()
        run = _merge_entries(read_entries(rows))
        digits = (run["digest"].astype("S8").view("<u8") // stride % fan_in).astype(
            np.int64
        )
        order = np.argsort(digits, kind="stable")
        destinations, offsets = group_by_destination(
            lane + (digits[order] - lane // stride % fan_in) * stride
        )
        return pa.table({"lane": destinations, "run": packed(run[order], offsets)})

    return merge_and_route


def _build_initial_entries(rows: pa.Table) -> np.ndarray:
    entries = np.ones(rows.num_rows, _ENTRY_DTYPE)
    entries["digest"] = flatten_column(rows["digest"].combine_chunks())[0].view("S32")
    entries["checksum"], entries["keep_id"] = (
        rows["checksum"].to_numpy(),
        rows["doc_id"].to_numpy(),
    )
    return entries


def _unpack_entries(rows: pa.Table) -> np.ndarray:
    return unpacked(rows["run"], _ENTRY_DTYPE)[0]


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a sorted run with one entry per digest. NumPy's stable sort exploits presorted runs."""
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_group_start = differs_from_previous(entries["digest"])
    if (differs_from_previous(entries["checksum"]) & ~is_group_start).any():
        raise ValueError("Two texts have the same digest but different checksums")
    group_starts = np.flatnonzero(is_group_start)
    run = entries[group_starts]
    run["keep_id"] = np.minimum.reduceat(entries["keep_id"], group_starts)
    run["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return run


def _build_duplicate_groups(rows: pa.Table) -> pa.Table:
    """Run the final merge and return the duplicate groups, omitting texts that occur only once."""
    run = _merge_entries(_unpack_entries(rows))
    run = run[run["group_size"] > 1]
    digests = pa.Array.from_buffers(
        pa.binary(32), len(run), [None, pa.py_buffer(run["digest"].tobytes())]
    )
    return pa.table(
        {
            "digest": digests.cast(pa.binary()),
            "keep_id": run["keep_id"],
            "group_size": run["group_size"],
        }
    )
