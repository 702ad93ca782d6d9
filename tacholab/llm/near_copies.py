"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match on a full band share a *bucket*. Every pair in a bucket is either verified or already known
to be in the same cluster, but pairs are never materialized. Instead, texts are grouped into *tiles* of bounded size,
and each tile emits only enough edges to connect its similar texts.

1. Each text is assigned to the *neighbourhood* of the smallest id within two bucket hops. A neighbourhood is a single
   tile or, if large, a tree of slightly overlapping tiles. This resolves a dense cluster of any size in linear time.
2. Buckets that still span different clusters and tiles are compared in a second pass. A large cluster is never compared
   with itself, and oversized groups are first pruned of texts with too little shingle overlap to match any other.
   Only the remaining texts of an oversized group require quadratic work, which is distributed evenly across tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.components import components
from tacholab.llm.documents import doc_id, drop_null_ids, valid_text
from tacholab.llm.kernels.arrays import GOLDEN_RATIO_64, mix64
from tacholab.llm.kernels.shingles import ShingleBags, meets_threshold
from tacholab.llm.kernels.texts import iter_slices
from tacholab.llm.overlap import compute_overlap_fractions
from tacholab.llm.spread import broadcast_if_small
from tacholab.llm.survivors import filter_kept_documents
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize, materialize_with_total

_PARENT_TILE_SAMPLE_INTERVAL = 8
# Groups with more blocks than this are considered oversized and are pruned before comparison.
_LARGE_GROUP_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity, LSH and block size settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands: 0.00006 by default.
    A tile consists of up to two blocks of about `block_texts` texts or `block_bytes` bytes.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 32
    band_size: int = 6
    block_texts: int = 512
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0.01 <= self.threshold <= 1:
            raise ValueError("The similarity threshold must be between 0.01 and 1")


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its connected component of similar texts.

    Similarity is the probability Jaccard index of the lowercased word shingles, weighted by count. It equals the
    standard Jaccard index when no shingles repeat. A text with too few words becomes a single shingle, so all null and
    blank texts form one cluster. Rows with the same id are treated as one document with the edges of all their texts,
    and rows with a null id are dropped. Empty input returns no rows. Texts are sketched without truncation, so task
    memory is proportional to the longest text.
    """
    return _search(documents, settings).classes().drop("n_rows")


def audit_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the output of `cluster_near_duplicates` with metrics that distinguish dense clusters from chained ones.

    `similarity` is the exact similarity to the cluster root (the retained document), taking the maximum across texts
    when rows share an id. `class_size` counts the documents in the cluster, and `class_links` counts the non-root
    documents whose similarity to the root meets the threshold. Each distinct text is compared once, in a block of
    bounded size, regardless of cluster size.
    """
    clustering = _search(documents, settings)
    members = materialize(
        clustering.roots.union(clustering.roots.select("root", "root").distinct()),
        "class-members",
    )
    members = members.join(
        _compute_root_similarities(members, clustering, settings), "node", "left"
    )
    members = materialize(members.fillna({"similarity": 1.0}), "audited-members")
    matches_root = (F.col("node") != F.col("root")) & meets_threshold(
        F.col("similarity"), settings.threshold
    )
    clusters = members.groupBy("root").agg(
        F.count("*").alias("class_size"), F.count_if(matches_root).alias("class_links")
    )
    members = salted_join(
        members, materialize(clusters, "audited-classes"), "root", "class_size", "node"
    )

    ids = clustering.sketches.select("doc_id").distinct()
    df = ids.join(members.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    singleton_stats = {"class_size": 1, "class_links": 0, "similarity": 1.0}
    return df.select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"), *singleton_stats
    ).fillna(singleton_stats)


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the input row with the smallest id in each cluster, breaking ties by the row that sorts first."""
    clusters = _search(documents, settings).classes()
    return filter_kept_documents(
        documents, clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


class _ClusteringResult(NamedTuple):
    """Per-row `texts` and `sketches`, one row per distinct text, and a mapping from `node` to its smaller `root` id."""

    texts: DataFrame
    sketches: DataFrame
    originals: DataFrame
    roots: DataFrame

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its cluster (`class_id`) and row count (`n_rows`)."""
        row_counts = self.sketches.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
        df = row_counts.join(self.roots.toDF("doc_id", "root"), "doc_id", "left")
        return df.select(
            "doc_id", F.coalesce("root", "doc_id").alias("class_id"), "n_rows"
        )


def _search(documents: DataFrame, settings: NearDedupSettings) -> _ClusteringResult:
    texts = drop_null_ids(documents).select(doc_id(), valid_text())
    sketches = texts.select(
        "doc_id",
        _digest(),
        F.greatest(
            F.octet_length("text") / settings.block_bytes,
            F.lit(1 / settings.block_texts),
        ).alias("load"),
        _lsh_buckets(F.col("text"), settings).alias("buckets"),
    )
    sketches = materialize(sketches, "sketches")
    by_text = sketches.groupBy("digest", "load", "buckets")
    distinct_sketches = materialize(
        by_text.agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "originals"
    )

    duplicates = distinct_sketches.where(F.col("n") > 1).select(
        "digest", "n", F.col("node").alias("root")
    )
    exact_edges = salted_join(
        sketches.select("digest", F.col("doc_id").alias("node")),
        duplicates,
        "digest",
        "n",
        "node",
    )
    exact_edges = exact_edges.where(F.col("node") != F.col("root")).select(
        "node", "root"
    )

    roots = components(
        exact_edges.unionByName(
            _find_verified_edges(distinct_sketches, texts, settings)
        )
    )
    return _ClusteringResult(texts, sketches, distinct_sketches, roots)


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _compute_root_similarities(
    members: DataFrame, clustering: _ClusteringResult, settings: NearDedupSettings
) -> DataFrame:
    """Return each `node` and its `similarity` to the root, for clusters with multiple distinct texts.

    The root is replicated to every block of its cluster.
    """

    def score_tile(table: pa.Table) -> pa.Table:
        bags = ShingleBags.of(
            table["text"].combine_chunks(), settings.words_per_shingle
        )
        root_indices = np.flatnonzero(
            table["node"].to_numpy() == table["group"].to_numpy()
        )
        similarities = [
            min(max(bags.similarity(row, root) for root in root_indices), 1.0)
            for row in range(len(table))
        ]
        return pa.table({"digest": table["digest"], "similarity": similarities})

    variants = clustering.originals.select("node", "digest", "load", "n").join(
        members.toDF("node", "group"), "node"
    )
    variants = materialize(variants, "variants")
    node_blocks, groups = _assign_blocks(variants, min_nodes=2)
    node_blocks, n_variants = materialize_with_total(node_blocks, "placed-variants")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    assignments = (
        node_blocks.select("node", "group", "block")
        .union(groups.select("group", "group", all_blocks))
        .distinct()
    )
    texts = clustering.texts.toDF("node", "text").join(
        broadcast_if_small(node_blocks.select("node"), n_variants), "node", "semi"
    )
    tiles = (
        assignments.join(texts.distinct(), "node")
        .withColumn("digest", _digest())
        .groupBy("group", "block")
    )
    scores = tiles.applyInArrow(score_tile, "digest binary, similarity double")

    max_similarity = F.max("similarity").alias("similarity")
    scores = materialize(
        scores.groupBy("digest")
        .agg(max_similarity)
        .join(node_blocks.select("digest", "n"), "digest"),
        "similarities",
    )
    node_digests = clustering.sketches.select("digest", F.col("doc_id").alias("node"))
    return (
        salted_join(node_digests, scores, "digest", "n", "node")
        .groupBy("node")
        .agg(max_similarity)
    )


def _lsh_buckets(text: Column, settings: NearDedupSettings) -> Column:
    @F.arrow_udf("array<long>")
    def hash_bands(column: pa.Array) -> pa.Array:
        n_registers = settings.bands * settings.band_size
        hashes = [np.zeros(0, np.uint64)]
        for batch in iter_slices(column):
            signatures = ShingleBags.of(batch, settings.words_per_shingle).signatures(
                n_registers
            )
            register_hashes = mix64(
                signatures + GOLDEN_RATIO_64 * np.arange(n_registers, dtype=np.uint64)
            )
            hashes.append(register_hashes.reshape(-1, settings.band_size).sum(axis=1))
        offsets = np.arange(len(column) + 1) * settings.bands
        return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))

    return hash_bands(text)


def _find_verified_edges(
    distinct_sketches: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return `(node, root)` edges connecting all similar texts that share a bucket."""
    entries = distinct_sketches.select(
        "node", "load", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_members")
    )
    buckets = materialize(buckets.where(F.col("n_members") > 1), "buckets")
    members = materialize(
        salted_join(entries, buckets, "bucket", "n_members", "node"), "members"
    )

    pivots = members.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.max("load").alias("load")
    )
    pivots, n_candidates = materialize_with_total(pivots, "candidates")
    texts = texts.toDF("node", "text").join(
        broadcast_if_small(pivots.select("node"), n_candidates), "node", "semi"
    )
    texts = materialize(texts, "candidate-texts")

    second_hop = pivots.select(
        F.col("node").alias("pivot"), F.col("pivot").alias("group")
    )
    node_blocks, _ = _assign_blocks(
        materialize(
            pivots.join(second_hop, "pivot").select("node", "load", "group"),
            "neighbourhoods",
        )
    )
    roots = components(
        _find_edges_in_tiles(_assign_initial_tiles(node_blocks), texts, settings)
    )
    node_blocks = node_blocks.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    candidates = _prune_candidates(
        _find_remaining_candidates(materialize(node_blocks, "classes"), members),
        texts,
        settings,
    )
    return roots.unionByName(
        _find_edges_in_tiles(_assign_candidate_tiles(candidates), texts, settings)
    )


def _assign_blocks(nodes: DataFrame, min_nodes: int = 1) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each `group` into `n_blocks` blocks, each with a load of about 1.

    Returns the nodes with their `block`, and the groups. Groups with fewer than `min_nodes` are excluded from both.
    """
    groups = nodes.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("n_blocks"), F.count("*").alias("n_nodes")
    )
    groups = materialize(groups.where(F.col("n_nodes") >= min_nodes), "groups")
    joined = salted_join(nodes, groups, "group", "n_nodes", "node")
    return (
        joined.drop("n_nodes").withColumn(
            "block", F.pmod(F.xxhash64("node"), "n_blocks")
        ),
        groups,
    )


def _assign_initial_tiles(node_blocks: DataFrame) -> DataFrame:
    """Assign each node to its block's tile, and replicate a sample of nodes to the parent block's tile."""
    is_sampled = (F.col("block") > 0) & (
        F.pmod(F.hash("node"), F.lit(_PARENT_TILE_SAMPLE_INTERVAL)) == 0
    )
    target_blocks = F.when(
        is_sampled, F.array("block", F.shiftright("block", 3))
    ).otherwise(F.array("block"))
    assignments = node_blocks.select(
        "node", "group", F.explode(target_blocks).alias("block")
    )
    return assignments.select(
        "node", F.col("node").alias("root"), F.xxhash64("group", "block").alias("tile")
    )


def _find_remaining_candidates(node_blocks: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each node with every `group` containing a node that shares its bucket but neither its cluster nor block."""
    clusters = materialize(
        node_blocks.groupBy("root").agg(
            F.sum("load").alias("bulk"), F.count("*").alias("n")
        ),
        "class-sizes",
    )
    is_large = F.col("bulk") >= 0.5
    regrouped = salted_join(node_blocks, clusters, "root", "n", "node").select(
        "node",
        "root",
        "load",
        F.xxhash64("group", "block").alias("first_tile"),
        F.xxhash64(
            is_large, F.when(is_large, F.col("root")).otherwise(F.col("group"))
        ).alias("group"),
    )
    regrouped, groups = _assign_blocks(materialize(regrouped, "regrouped"))
    members = materialize(
        members.select("bucket", "n_members", "node").join(regrouped, "node"),
        "placed-members",
    )

    range_columns = ("root", "first_tile")
    range_aggs = (
        F.array(F.min(name), F.max(name)).alias(f"{name}_range")
        for name in range_columns
    )
    group_ranges = members.groupBy(
        "bucket", "n_members", F.col("group").alias("other_group")
    ).agg(*range_aggs)
    unresolved = salted_join(
        members.drop("n_members"),
        materialize(group_ranges, "present"),
        "bucket",
        "n_members",
        "node",
    )
    for name in range_columns:
        low = F.col(f"{name}_range")[0]
        high = F.col(f"{name}_range")[1]
        unresolved = unresolved.where((low != F.col(name)) | (high != F.col(name)))

    origin_columns = (
        F.xxhash64("group", "block").alias("home"),
        F.col("n_blocks").alias("home_blocks"),
    )
    candidates = unresolved.select(
        "node", "root", "load", *origin_columns, F.col("other_group").alias("group")
    ).distinct()
    return salted_join(candidates, groups, "group", "n_nodes", "node")


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Among candidates involving an oversized group, drop those that overlap the rest too little to meet the threshold."""
    is_oversized = F.greatest("home_blocks", "n_blocks") > _LARGE_GROUP_BLOCKS
    candidates, oversized_load = materialize_with_total(
        candidates, "visits", F.when(is_oversized, F.col("load"))
    )
    if not oversized_load:
        return candidates
    candidate_texts = (
        candidates.where(is_oversized)
        .select("node", "root")
        .distinct()
        .join(texts, "node")
    )
    overlaps = compute_overlap_fractions(
        candidate_texts, settings.words_per_shingle, math.ceil(oversized_load)
    )
    return candidates.join(overlaps, "node", "left").where(
        ~is_oversized | (F.col("share") >= settings.threshold - _ROUNDING_TOLERANCE)
    )


def _assign_candidate_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one tile per block of the target group, keyed by that block and its own."""
    candidates = candidates.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    target = F.xxhash64("group", "block")
    return candidates.select(
        "node",
        "root",
        F.xxhash64(F.least("home", target), F.greatest("home", target)).alias("tile"),
    )


def _find_edges_in_tiles(
    assignments: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges between the `root`s of similar nodes assigned to the same `tile`."""

    def verify_tile(table: pa.Table) -> pa.Table:
        old_roots = table["root"].to_numpy()
        new_roots = ShingleBags.of(
            table["text"].combine_chunks(), settings.words_per_shingle
        ).linked(old_roots, settings.threshold)
        return pa.table(
            {
                "node": old_roots[new_roots != old_roots],
                "root": new_roots[new_roots != old_roots],
            }
        )

    tiles = (
        assignments.join(texts, "node").select("tile", "root", "text").groupBy("tile")
    )
    return tiles.applyInArrow(verify_tile, "node long, root long")
