import os
import random
from itertools import pairwise

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tacholab.llm.mixing import MixPlan, assign_cyclic_weights
from tacholab.llm.queries import SOURCE_WEIGHT_CYCLE, TOKENIZER_FILE, quality_filter
from tacholab.llm.sequences import token_ids
from tacholab.runtime.scratch import materialize
from tacholab.sources.tables import read_table, table_path
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    perturb_words,
    table,
    to_sorted_tuples,
)

N_CLEAN = 120


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus of clean documents, then low-quality documents, then exact and near duplicates."""
    rng = random.Random(17)
    clean = [generate_text(rng, rng.randint(150, 250)) for _ in range(N_CLEAN)]
    low_quality = [
        generate_text(rng, 80).upper().replace(" ", "!! ") for _ in range(30)
    ] + ["spam " * 50, "too short"]
    duplicates = [text.replace(" ", "  ") for text in clean[:10]] + [
        perturb_words(rng, text, 2) for text in clean[5:20]
    ]
    rows = [
        (n, text, f"source {n % 3}")
        for n, text in enumerate(clean + low_quality + duplicates)
    ]
    labels = [(n, int(n < N_CLEAN)) for n in range(0, N_CLEAN + len(low_quality), 2)]
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, rows).write.parquet(table_path(path, "documents"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        table_path(path, "labels")
    )
    return path


def test_only_clean_deduplicated_documents_are_mixed_and_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(range(2, N_CLEAN, 3)) <= set(pieces["doc_id"]) <= set(range(N_CLEAN))
    source_fractions = (
        pieces.groupby(pieces["doc_id"] % 3)["length"].sum() / pieces["length"].sum()
    )
    assert source_fractions.tolist() == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)


def test_training_mix_is_weighted_by_classifier_probability(spark, folder):
    scores = quality_filter(spark, folder).select("doc_id", "probability")
    clean = materialize(
        read_table(spark, folder, "documents")
        .where(f"doc_id < {N_CLEAN}")
        .join(scores, "doc_id"),
        "clean",
    )
    expected = MixPlan.plan(
        clean,
        assign_cyclic_weights(clean, SOURCE_WEIGHT_CYCLE),
        quality=F.col("probability"),
    ).documents()
    expected = to_sorted_tuples(expected.select("doc_id", "probability"))
    actual = to_sorted_tuples(
        corpus_pipeline.build_training_documents(spark, folder).select(
            "doc_id", "quality_probability"
        )
    )
    assert actual == [
        (doc_id, pytest.approx(probability)) for doc_id, probability in expected
    ]


def test_token_sequences_decode_to_kept_documents(spark, folder):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decode = sentencepiece.SentencePieceProcessor(model_file=model_path).decode
    decoded = set()
    for sequence in corpus_pipeline.build_training_sequences(
        spark, folder, token_ids(model_path)
    ).collect():
        assert len(sequence.units) <= sequence.capacity
        spans = pairwise([*sequence.offsets, len(sequence.units)])
        decoded |= {
            (doc_id, decode(sequence.units[start:end]))
            for doc_id, (start, end) in zip(sequence.doc_ids, spans)
        }
    clean = set(
        read_table(spark, folder, "documents")
        .where(f"doc_id < {N_CLEAN}")
        .select("doc_id", "text")
        .collect()
    )
    assert {row for row in clean if row.doc_id % 3 == 2} <= decoded <= clean


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_filter", 8),
        ("exact_dedup", 9),
        ("near_dedup", 7),
        ("source_mix", 13),
        ("sequence_packing", 16),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = table(spark, make_edge_case_rows())
    result = materialize(stage(spark, documents, folder), name)
    assert result.count() == n_rows
    assert result.dtypes == documents.dtypes or name == "sequence_packing"
    assert stage(spark, table(spark, []), folder).collect() == []
