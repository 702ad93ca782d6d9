"""Score document quality with two fixed rules and a calibrated classifier over hashed word and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import with_row_struct, doc_id, text
from tacholab.llm.kernels.quality_model import METRIC_NAMES, QualityModel
from tacholab.runtime.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality thresholds. The first two are the base rules, which apply regardless of the classifier score."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5

    def base_failed(self, n_words, n_repeat_words):
        """Return whether either base rule fails. Accepts Spark columns or NumPy arrays."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    max_rows: int = 2000,
    max_bytes: int = 16 << 20,
    penalty: float = 1e-4,
) -> QualityModel:
    """Train on the documents that are labelled 1 or 0 in `labels` (doc_id, quality) and pass the base rules.

    Documents are sampled by id hash, up to `max_rows` documents or `max_bytes` of text; only the sample is collected
    to the driver. Null labels are ignored and conflicting labels resolve to 1. If either class has no examples, the
    model accepts everything.
    """
    texts, is_good = _collect_labelled_sample(documents, labels, max_rows, max_bytes)
    metrics = QualityModel.accepting().assess(texts)
    eligible = ~rules.base_failed(
        *(metrics.field(name).to_numpy() for name in ("n_words", "n_repeat_words"))
    )
    return QualityModel.fit(texts.filter(eligible), is_good[eligible], penalty)


def score_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each row independently, regardless of its id. A null text has no words and fails the base rules.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines with a word that
    equal an earlier line), `n_repeat_words` (words in an 8-word window that occurs twice in the text), `base_failed`,
    `kept`, and the `probability` that the text is good. The probability threshold is inclusive. Empty input returns no
    rows. Each text, however long, is scored in full by a single task, using memory proportional to its length.
    """
    scored = documents.select(doc_id(), _score_text(model))
    return scored.select(
        "doc_id",
        *(F.col("assessment")[name].alias(name) for name in METRIC_NAMES),
        *_decision_columns(rules),
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    probability_as: str | None = None,
) -> DataFrame:
    """Return the input rows that `score_quality` marks as kept.

    If `probability_as` is set, the probability is added under that name, replacing any input column of the same name.
    """
    filtered = (
        with_row_struct(documents, _score_text(model))
        .select("row", *_decision_columns(rules))
        .where("kept")
    )
    if probability_as:
        filtered = filtered.withColumn(
            "row", F.col("row").withField(probability_as, F.col("probability"))
        )
    return filtered.select("row.*")


def _score_text(model: QualityModel) -> Column:
    @F.arrow_udf(
        ", ".join([*(f"{name} long" for name in METRIC_NAMES), "margin double"])
    )
    def assess(texts: pa.Array) -> pa.Array:
        return model.assess(texts)

    # Marked nondeterministic to prevent filter pushdown through the projection, which would score each text twice.
    return assess.asNondeterministic()(text()).alias("assessment")


def _decision_columns(rules: QualityRules) -> list[Column]:
    assessment = F.col("assessment")
    base_failed = rules.base_failed(assessment["n_words"], assessment["n_repeat_words"])
    probability = 1 / (1 + F.exp(-assessment["margin"]))
    is_kept = ~base_failed & (probability >= rules.min_probability)
    return [
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        probability.alias("probability"),
    ]


def _collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    labels = labels.where(F.col("quality").isNotNull()).groupBy(doc_id())
    labels = labels.agg(F.max(F.col("quality").cast("boolean")).alias("is_good"))
    labels = labels.join(documents.select(doc_id()), "doc_id", "semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sample = documents.select(doc_id(), text()).join(
        F.broadcast(labels.orderBy("draw").limit(max_rows)), "doc_id"
    )
    sample = materialize(
        sample.groupBy("draw", "is_good").agg(F.min("text").alias("text")), "labelled"
    )

    remaining_bytes, excluded_hashes = max_bytes, []
    for id_hash, n_bytes in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            excluded_hashes.append(id_hash)
    table = sample.where(~F.col("draw").isin(excluded_hashes)).toArrow().sort_by("draw")
    return table["text"].combine_chunks(), table["is_good"].to_numpy().astype(bool)
