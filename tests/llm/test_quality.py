import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tacholab.llm.kernels.arrays import GOLDEN_RATIO_64, mix64
from tacholab.llm.kernels.quality_model import QualityModel
from tacholab.llm.kernels.texts import Texts
from tacholab.llm.quality import fit_quality_model, score_quality, filter_by_quality
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    split_words,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " | ".join(split_words(text)),
    lambda text: " ".join(
        f"{word}{n * 7919 % 1000}" for n, word in enumerate(split_words(text))
    ),
)


def compute_quality_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(10)
    fragments = ["a ", "b ", "é# ", "<|> ", "\n", "\r\n", "\u00a0", " ", "a b a b "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90)))) for n in range(200)
    ] + make_edge_case_rows()
    expected = [
        (
            doc_id,
            *compute_quality_metrics(text),
            not compute_quality_metrics(text)[-1],
            1.0,
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        score_quality(table(spark, rows), QualityModel.accepting())
    ) == to_sorted_tuples(expected)


def test_margin_sums_mean_weight_of_each_ngram_feature_group():
    weights = np.random.default_rng(26).normal(
        size=QualityModel.accepting().weights.shape
    )
    weights[:, -1] = 0
    texts = [generate_text(random.Random(n), 40) for n in range(5)] + [
        "ha ha ho ha",
        "a",
    ]

    def compute_margin(text):
        words = split_words(text)
        data = f"{text}\n".encode()
        word_hashes = [
            int(Texts.of(pa.array([word])).tokens().hashes[0]) for word in words
        ]
        bigram_hashes = [
            (left * int(GOLDEN_RATIO_64) + right) % 2**64
            for left, right in zip(word_hashes, word_hashes[1:])
        ]
        repeat_flags = [
            sum(
                offset * (words[n + offset : n + offset + 1] == [word])
                for offset in (1, 2)
            )
            for n, word in enumerate(words)
        ]
        feature_indices = [
            repeat_flags,
            *(
                mix64(np.array(ngrams, np.uint64)) >> 48
                for ngrams in (word_hashes, bigram_hashes)
            ),
        ]
        for n in (1, 3):
            ngrams = (
                int.from_bytes(data[start : start + n], "little")
                for start in range(len(data) - n + 1)
            )
            feature_indices.append(
                [ngram * int(GOLDEN_RATIO_64) % 2**64 >> 48 for ngram in ngrams]
            )
        counts = [len(words)] * 3 + [len(data)] * 2
        return 0.5 + sum(
            group_weights[indices].sum() / n
            for group_weights, indices, n in zip(
                weights, feature_indices, counts, strict=True
            )
        )

    actual = QualityModel(weights, 0.5).assess(pa.array(texts)).field("margin")
    assert actual.to_pylist() == pytest.approx(list(map(compute_margin, texts)))


def test_model_generalizes_to_unlabelled_documents(spark):
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randint(40, 150)) for _ in range(500)]
    documents = table(
        spark,
        [
            (n, text if n % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
            for n, text in enumerate(texts)
        ],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(250)] + [
        (300, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_rows=200,
    )
    assert to_sorted_tuples(filter_by_quality(documents, model)) == to_sorted_tuples(
        documents.where("doc_id % 4 > 0")
    )


def test_probability_can_overwrite_existing_column(spark):
    documents = table(spark, make_edge_case_rows())
    filtered = filter_by_quality(
        documents, QualityModel.accepting(), probability_as="size"
    )
    assert filtered.columns == documents.columns and to_sorted_tuples(
        filtered.select("size").distinct()
    ) == [(1.0,)]


def test_probabilities_are_calibrated_under_label_noise(spark):
    rng = random.Random(12)
    texts = [generate_text(rng, 50) for _ in range(3000)]
    documents = table(
        spark, [(n, text if n % 2 else text.upper()) for n, text in enumerate(texts)]
    )
    labels = [(n, int(rng.random() < (0.8 if n % 2 else 0.3))) for n in range(2000)]
    model = fit_quality_model(
        documents, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    holdout_scores = score_quality(documents.where("doc_id >= 2000"), model).collect()
    means = [
        np.mean([row.probability for row in holdout_scores if row.doc_id % 2 == parity])
        for parity in (0, 1)
    ]
    assert means == pytest.approx([0.3, 0.8], abs=0.07)


def test_falls_back_to_base_rules_without_usable_labels(spark):
    documents = table(spark, make_edge_case_rows())
    labels = spark.createDataFrame([(9004, 0), (9006, 1)], "doc_id long, quality int")
    model = fit_quality_model(documents, labels, max_bytes=1000)
    assert score_quality(documents, model).where("kept = base_failed").collect() == []
