"""Tests for the corpus queries against the supplied sample tables."""

import hashlib
import os
import random
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tacholab.llm import __main__ as command_line
from tacholab.llm import queries, statements
from tacholab.llm.packing import DEFAULT_COSTS
from tacholab.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    assert_valid_packing,
    compute_cluster_stats,
    find_first_occurrences,
    find_pii_seeds,
    redistribute_targets,
    remove_repeated_spans,
)
from tests.llm.corpus import generate_text, split_words


@pytest.fixture(scope="module")
def rows(sample_dir):
    documents = pq.read_table(table_path(sample_dir, "documents"))
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_dedup, statements.EXACT_COPY_GROUPS, id="exact copies"
        ),
        pytest.param(queries.quality_filter, statements.QUALITY_MEASURES, id="quality"),
        pytest.param(queries.url_filter, statements.URL_PARTS_AND_RULES, id="urls"),
        pytest.param(
            queries.benchmark_decontamination,
            statements.BENCHMARK_OVERLAP,
            id="benchmark overlap",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(sample_dir, table)}'"
            )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


def test_passage_dedup_digests_match_brute_force(spark, sample_dir, rows):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_removed": n_bytes - len(kept_bytes),
            "n_spans": len(removed_spans),
            "kept_sha256": sha256(kept_bytes),
        }
        for doc_id, n_bytes, removed_spans, kept_bytes in remove_repeated_spans(
            rows, 50
        )
    ]
    assert_same_rows(queries.passage_dedup(spark, sample_dir), expected)


def test_pii_is_reported_by_kind_without_false_positives(spark, sample_dir, rows):
    expected = []
    for doc_id, text in rows:
        seed_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pii_seeds(text)
        ]
        all_spans = seed_spans + [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("(?i)[0-9a-f]{40}", text)
        ]
        counts = {
            f"n_{kind}": ",".join(seed_spans).count(kind)
            for kind in ("email", "ip", "card", "phone")
        }
        span_fields = {
            "base_sha256": sha256(",".join(seed_spans).encode()),
            "spans": ",".join(all_spans),
            "n_spans": len(all_spans),
        }
        expected.append({"doc_id": doc_id} | span_fields | counts)
    assert_same_rows(
        queries.personal_data(spark, sample_dir).drop("n_discovered"), expected
    )


def test_token_counts(spark, sample_dir, rows):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    texts = dict(rows)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in queries.token_counts(
        spark, sample_dir
    ).collect():
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(encode(text)),
            prefix_length < len(text),
        )
        assert len(encode(text[:prefix_length])) <= queries.CONTEXT_TOKENS


def test_near_dedup_matches_brute_force(spark, sample_dir, rows):
    expected = [
        row | {"kept": row["doc_id"] == row["class_id"]}
        for row in compute_cluster_stats(rows)
    ]
    assert_same_rows(queries.near_dedup(spark, sample_dir), expected)


def test_each_distinct_line_is_kept_once_or_reported_as_near_duplicate(
    spark, sample_dir, rows
):
    actual = queries.line_dedup(spark, sample_dir).collect()
    texts = dict(rows)
    kept_lines = [
        line for row in actual for line in row.text.split("\n") if split_words(line)
    ]
    near_duplicates = [
        texts[row.doc_id].split("\n")[duplicate.line_no]
        for row in actual
        for duplicate in row.near_copies
    ]
    assert sorted(kept_lines + near_duplicates) == sorted(find_first_occurrences(rows))


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    by_source = queries.source_mix(spark, sample_dir).toPandas().groupby("source")
    for source, target in redistribute_targets(
        by_source["size"].sum().to_dict()
    ).items():
        source_rows = by_source.get_group(source)
        assert abs(source_rows["taken"].sum() - target) <= source_rows["size"].max() / 2


@pytest.mark.parametrize(
    "n_texts", [0, 2], ids=["an empty table", "texts of megabytes"]
)
def test_document_queries_handle_empty_tables_and_large_texts(spark, tmp_path, n_texts):
    long_text = generate_text(random.Random(24), 350_000 if n_texts else 0)
    columns = {
        "doc_id": [1, 2],
        "text": [long_text, f"{long_text} again"],
        "source": ["a", None],
        "quality": [1, 1],
    }
    for name in ("documents", "labels"):
        pq.write_table(
            pa.table(columns).slice(0, n_texts), table_path(str(tmp_path), name)
        )
    n_words = len(split_words(long_text))
    n_bytes = len(long_text.encode())
    expected_last_rows = {
        queries.source_mix: {"size": n_words + 1},
        queries.passage_dedup: {"n_removed": n_bytes},
        queries.exact_dedup: {"kept": True},
        queries.quality_filter: {"n_words": n_words + 1},
        queries.personal_data: {"n_spans": 0},
        queries.line_dedup: {"n_removed": long_text.count("\n")},
        queries.token_counts: {"n_bytes": n_bytes + 6, "over_limit": True},
        queries.near_dedup: {"class_id": 1, "class_size": 2, "class_links": 1},
        queries.sequence_packing: {"size": n_words + 1},
    }
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, str(tmp_path)).sort("doc_id").collect(),
                expected_last_rows,
            )
        )
    for actual, expected in zip(results, expected_last_rows.values()):
        assert (
            expected.items() <= actual[-1].asDict().items() if n_texts else actual == []
        )


def test_packing_from_the_command_line(
    spark, sample_dir, rows, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "start_session", lambda _: spark)
    command_line.main(
        ["sequence_packing", "--data-dir", sample_dir, "--output", str(tmp_path)]
    )
    pieces = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    assert (
        assert_valid_packing(
            pieces,
            [(doc_id, len(split_words(text))) for doc_id, text in rows],
            DEFAULT_COSTS,
        )
        > 0.97
    )
