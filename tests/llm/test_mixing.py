import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tacholab.llm.mixing import MixPlan, assign_cyclic_weights
from tests.llm.brute_force import redistribute_targets
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    split_words,
)


def test_sources_reach_redistributed_targets_using_full_epochs_first(spark, tiny_tasks):
    rng = random.Random(15)
    doc_counts = {
        "web": 200,
        "Z": 1,
        "books": 40,
        "é": 70,
        "": 25,
        "\uffff": 3,
        "🙂": 90,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(rng, rng.randint(5, 80)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_rows()] + [
        (8000, None, "silent")
    ]
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))

    documents = table(spark, rows)
    plan = MixPlan.plan(documents, assign_cyclic_weights(documents, (1, 2, 3)))
    allocations = plan.allotments().collect()
    assert to_sorted_tuples(row[:3] for row in allocations) == to_sorted_tuples(
        (n, source, len(split_words(text))) for n, text, source in rows
    )
    for source, target in redistribute_targets(source_sizes).items():
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = [row.copies for row in source_rows]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)

    mixed = plan.documents()
    assert mixed.columns == documents.columns
    assert to_sorted_tuples(mixed.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in allocations for _ in range(row.copies)
    )


def test_documents_are_selected_in_sampling_key_order_up_to_target(spark):
    rng = random.Random(25)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    documents = table(
        spark, [(n, "word " * size, "only") for n, size in enumerate(sizes)]
    )
    plan = MixPlan.plan(
        documents,
        assign_cyclic_weights(documents, [1]),
        1.4,
        quality=1 + F.col("doc_id") % 5,
        seed=9,
    )

    def sampling_key(doc_id):
        hashed = xxhash.xxh64_intdigest(
            struct.pack("<q", doc_id), xxhash.xxh64_intdigest(struct.pack("<i", 9), 42)
        )
        return -math.log(hashed / 2**64) / (1 + doc_id % 5)

    expected, remaining_budget = {}, 0.4 * sum(sizes)
    for n in sorted(range(len(sizes)), key=sampling_key):
        expected[n], remaining_budget = (
            1 + (sizes[n] / 2 < remaining_budget),
            remaining_budget - sizes[n],
        )
    assert dict(plan.allotments().select("doc_id", "copies").collect()) == expected


def test_sampling_follows_quality_weights_regardless_of_partitioning(spark):
    documents = table(
        spark, [(n, "word", "kept" if n < 4000 else "unlisted") for n in range(5000)]
    )
    weights = spark.createDataFrame(
        [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    options = {"budget_share": 0.08, "quality": 1 + 3 * (F.col("doc_id") % 2)}
    first, second = (
        to_sorted_tuples(
            MixPlan.plan(df, weights, **options).documents().select("doc_id", "source")
        )
        for df in (documents, documents.repartition(7))
    )
    assert (
        first == second
        and len(first) == 400
        and {source for _, source in first} == {"kept"}
    )
    assert sum(doc_id % 2 for doc_id, _ in first) / 400 == pytest.approx(0.79, abs=0.06)
