import random
from itertools import combinations

import pyarrow as pa
import pytest

from tacholab.llm.components import _add_min_neighbours, components
from tacholab.llm.kernels.shingles import ShingleBags
from tacholab.llm.near_copies import (
    NearDedupSettings,
    audit_near_duplicates,
    cluster_near_duplicates,
)
from tacholab.llm.overlap import compute_overlap_fractions
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    compute_cluster_stats,
    count_shingles,
    cluster_all_pairs,
    probability_jaccard,
    connected_components,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    perturb_words,
    table,
    to_sorted_tuples,
)


def test_signatures_estimate_probability_jaccard_similarity():
    rng = random.Random(4)
    phrase = generate_text(rng, 12)
    base_text = generate_text(rng, 90)
    texts = [
        f"{base_text} {phrase}",
        base_text + f" {phrase}" * 9,
        perturb_words(rng, base_text, 4),
        f"{phrase} " * 3,
    ]
    bags = ShingleBags.of(pa.array(texts), 5)
    signatures = bags.signatures(8192)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            count_shingles(texts[a]), count_shingles(texts[b])
        )
        assert bags.similarity(a, b) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.025
        )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(random.Random(n), n) for n in (0, 1, 5, 40, 3000)]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(192)
    assert batch_signatures.tolist() == [
        ShingleBags.of(pa.array([text]), 5).signatures(192)[0].tolist()
        for text in texts
    ]


def test_clusters_match_brute_force_when_groups_exceed_block_size(spark, tiny_tasks):
    rng = random.Random(5)
    dense_base = generate_text(rng, 200)
    sparse_base = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(perturb_words(rng, chain[-1], 2))
    texts = (
        [perturb_words(rng, dense_base, 1) for _ in range(60)]
        + [dense_base] * 50
        + chain
    )
    texts += [perturb_words(rng, sparse_base, rng.randint(1, 4)) for _ in range(50)]
    texts += [f"{passage} {generate_text(rng, 15)}" for _ in range(30)] + [
        "two words",
        "Two  WORDS",
        "two other words",
    ]
    threshold_words = [f"w{n}" for n in range(14)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        " ".join(threshold_words[3:]),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = cluster_near_duplicates(
        table(spark, rows), NearDedupSettings(block_texts=12)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(cluster_all_pairs(rows).items())


def test_audit_distinguishes_dense_cluster_from_transitive_chain(spark, tiny_tasks):
    rng = random.Random(32)
    dense_base = generate_text(rng, 200)
    chain = [generate_text(rng, 150)]
    for _ in range(6):
        chain.append(perturb_words(rng, chain[-1], 2))
    texts = (
        chain
        + [dense_base] * 50
        + [perturb_words(rng, dense_base, 1) for _ in range(30)]
    )
    rows = [*enumerate(texts), (9007, chain[1]), *make_edge_case_rows()]
    expected = compute_cluster_stats(rows)
    clusters = {
        row["class_id"]: (row["class_size"], row["class_links"]) for row in expected
    }
    assert (
        clusters[len(chain)] == (80, 79) and clusters[0][0] == 8 and clusters[0][1] < 4
    )
    assert_same_rows(
        audit_near_duplicates(table(spark, rows), NearDedupSettings(block_texts=12)),
        expected,
    )


def test_overlap_fractions_count_only_shingles_shared_across_clusters(spark):
    rng = random.Random(18)
    passage = generate_text(rng, 30)
    texts = (
        [f"{passage} {generate_text(rng, 5 * n)} {passage}" for n in range(12)]
        + [generate_text(rng, 20)] * 2
        + ["", ""]
    )
    rows = [(node, 12 if node == 13 else node, text) for node, text in enumerate(texts)]
    expected = {}
    for node, root, text in rows:
        other_shingles = {
            shingle
            for _, other_root, other_text in rows
            if other_root != root
            for shingle in count_shingles(other_text)
        }
        expected[node] = (
            sum(
                count
                for shingle, count in count_shingles(text).items()
                if shingle in other_shingles
            )
            / count_shingles(text).total()
        )
    actual = compute_overlap_fractions(
        spark.createDataFrame(rows, "node long, root long, text string"), 5, n_buckets=3
    )
    assert dict(actual.collect()) == pytest.approx(
        {node: fraction for node, fraction in expected.items() if fraction}
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(6).sample(range(1000), 90)
    edges = [
        (max(pair), min(pair))
        for n, pair in enumerate(zip(nodes, nodes[1:]))
        if n % 40 != 39
    ]
    expected = [
        (node, root)
        for node, root in connected_components(nodes, edges).items()
        if node != root
    ]
    assert to_sorted_tuples(
        components(spark.createDataFrame(edges, "node long, root long"))
    ) == to_sorted_tuples(expected)


def test_high_degree_nodes_at_either_endpoint_are_split_across_partitions(
    spark, tiny_tasks, unmerged_shuffles
):
    edges = [
        *((node, 1) for node in range(2, 400)),
        (1, 0),
        *((1000, root) for root in range(500, 900)),
    ]
    edges_df = spark.createDataFrame(edges, "node long, root long")
    nodes = sorted({node for edge in edges for node in edge})
    expected = [
        (node, 0 if node < 500 else 500) for node in nodes if node not in (0, 500)
    ]
    assert to_sorted_tuples(components(edges_df)) == to_sorted_tuples(expected)
    root_partitions = (
        _add_min_neighbours(edges_df)
        .selectExpr("root", "spark_partition_id()")
        .collect()
    )
    assert (
        len({partition_id for root, partition_id in root_partitions if root == 1}) > 1
    )
