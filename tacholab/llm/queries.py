"""Report queries that run each corpus operator with production settings on the standard tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal
from tacholab.llm.alignment import Alignment
from tacholab.llm.contamination import find_contamination, count_contaminated_words
from tacholab.llm.exact_copies import find_exact_duplicates
from tacholab.llm.kernels.mentions import FORMAT_KINDS, KINDS
from tacholab.llm.lines import remove_repeated_lines
from tacholab.llm.mixing import MixPlan, assign_cyclic_weights
from tacholab.llm.near_copies import audit_near_duplicates
from tacholab.llm.packing import pack_sequences
from tacholab.llm.passages import remove_repeated_passages
from tacholab.llm.personal_data import find_personal_data
from tacholab.llm.quality import fit_quality_model, score_quality
from tacholab.llm.starter_urls import generate_starter_urls
from tacholab.llm.tokens import index_tokens
from tacholab.llm.urls import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tacholab.llm.whitening import Whitening
from tacholab.operators.reshape import with_columns_no_pushdown
from tacholab.runtime.scratch import materialize
from tacholab.runtime.storage import Location
from tacholab.sources.tables import read_parquet, read_table, table_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
# Embeddings are quantized to integers before whitening: GRID_STEPS steps per unit, plus a large offset, GRID_LEVEL.
GRID_STEPS, GRID_LEVEL = 64, 1_000_000
WHITENED_COMPONENTS = 32
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a corpus-sized mix samples from each document, with at most three epochs per source."""
    documents = read_table(spark, data_dir, "documents")
    allocations = MixPlan.plan(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    ).allotments()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removal counts and a hash of the remainder."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter decision, using a classifier trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(
        documents, fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's well-formed addresses and numbers, and list all its spans as kind:start:end."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    seeds = F.filter(
        "spans", lambda span: span["is_seed"] & span["kind"].isin(*FORMAT_KINDS)
    )
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(seeds, kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        F.sha2(_format_spans(seeds), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        F.size(F.filter("spans", lambda span: ~span["is_seed"]))
        .cast("long")
        .alias("n_discovered"),
    )


def url_filter(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a classifier.

    The classifier is trained on the Parquet table of `url` and `blocked` at `labels_path`. By default it uses the
    `url_labels` table in `data_dir`, or the starter URLs if that table does not exist.
    """
    default_labels = Location(spark, table_path(data_dir, "url_labels"))
    has_labels = labels_path or default_labels.exists()
    labelled = (
        read_parquet(spark, labels_path or default_labels.path)
        if has_labels
        else generate_starter_urls(spark)
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), UrlModel.fit(labelled), URL_RULES
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line in the corpus, exactly or within two edits."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit the context. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return index_tokens(
        read_table(spark, data_dir, "documents"), model_path, [CONTEXT_TOKENS]
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("chars_within")[0].alias("chars_within_limit"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the cluster's cohesion. The smallest id per cluster is kept."""
    clusters = audit_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document's words are placed when packed into sequences of 512 to 8,192 words."""
    return pack_sequences(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how typical its alignment links are."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (
        os.path.join(model_dir, name) for name in (BYTE_TOKENIZER_FILE, TOKENIZER_FILE)
    )
    alignment = Alignment.of(read_table(spark, data_dir, "documents"), *paths)
    return alignment.scored(groups_sha256=alignment.groups_digest())


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the ids of those items."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, table) for table in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        count_contaminated_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to integers and report its leading whitened components, with fit diagnostics.

    `deviation` is the exact squared distance from the mean, times the square of the vector count `n`; it is null on
    64-bit overflow. Vectors that `Whitening.fit` cannot use, or that are outside the quantization range, are dropped.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled) + GRID_LEVEL)

    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = with_columns_no_pushdown(
        vectors, {"embedding": F.transform("embedding", quantize)}
    )
    vectors = materialize(
        vectors.where(F.forall("embedding", lambda value: value.isNotNull())),
        "grid-points",
    )
    whitening = Whitening.fit(vectors, n_components=WHITENED_COMPONENTS)
    vectors = vectors.where(F.size("embedding") == len(whitening.components))
    n = F.lit(whitening.covariance.n).cast("long")
    # The intermediate generator keeps Spark from recomputing the distance for each component.
    with_deviation = with_columns_no_pushdown(
        vectors, {"deviation": _scaled_squared_distance(vectors, n)}
    )
    return with_deviation.select(
        "vec_id",
        "deviation",
        F.posexplode(whitening.whitened()).alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(array_literal(whitening.explained.tolist(), "double"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def _scaled_squared_distance(vectors: DataFrame, n: Column) -> Column:
    entries = vectors.select(F.posexplode("embedding").alias("place", "entry"))
    sums = [
        total
        for _, total in sorted(
            entries.groupBy("place").agg(F.try_sum("entry")).collect()
        )
    ]
    diffs = F.zip_with(
        "embedding",
        array_literal(sums, "long"),
        lambda x, s: F.try_subtract(F.try_multiply(n, x), s),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    by_kind = F.concat(*(_filter_spans_by_kind(spans, kind) for kind in KINDS))
    return F.array_join(
        F.transform(
            by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )
