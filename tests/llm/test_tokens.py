import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tacholab.llm.kernels.prefix_counts import PrefixCounter
from tacholab.llm.queries import TOKENIZER_FILE
from tacholab.llm.tokens import index_tokens, tokens_in_prefix, truncate
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_sorted_tuples

FRAGMENTS = [
    *" \n\r\t▁\x00-=.*/(;aeinrst0éи語🙂ﬁ\ufffd",
    "    ",
    " the",
    "tion",
    "ing",
    "<s>",
    "</s>",
    "<0x0A>",
    "====",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(model_path):
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    return lambda text: len(encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_path):
    return PrefixCounter(Path(model_path).read_bytes())


def assert_every_prefix_counted(prefix_counter, count_tokens, texts):
    deltas, offsets = prefix_counter.steps(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert np.cumsum(deltas[start:end]).tolist() == [
            count_tokens(text[: n + 1]) for n in range(len(text))
        ], text


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_sentencepiece_for_small_batches(counter, count, texts):
    assert_every_prefix_counted(counter, count, texts)


def test_prefix_counts_match_sentencepiece_for_large_batch(counter, count):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(300)]
    texts += [generate_text(rng, 30) for _ in range(60)]
    assert_every_prefix_counted(counter, count, texts)


def test_document_token_counts_match_sentencepiece(spark, model_path, count):
    indexed = index_tokens(table(spark, make_edge_case_rows()), model_path)
    assert to_sorted_tuples(indexed.select("doc_id", "n_tokens")) == to_sorted_tuples(
        (doc_id, count(text)) for doc_id, text in make_edge_case_rows()
    )
    assert index_tokens(table(spark, []), model_path).collect() == []


def test_stored_index_supports_prefix_counts_and_truncation(
    spark, model_path, count, tmp_path
):
    texts = [generate_text(random.Random(n), n) for n in range(25)] + [
        "🙂" * 30,
        "internationalization " * 9,
    ]
    index_tokens(table(spark, enumerate(texts)), model_path).write.parquet(
        str(tmp_path / "index")
    )
    indexed = spark.read.parquet(str(tmp_path / "index"))

    truncated_texts = [
        max((text[:n] for n in range(len(text) + 1) if count(text[:n]) <= 12), key=len)
        for text in texts
    ]
    assert to_sorted_tuples(
        truncate(indexed, 12).drop("token_steps")
    ) == to_sorted_tuples((n, t, count(t)) for n, t in enumerate(truncated_texts))
    prefix_counts = indexed.select(
        "doc_id",
        tokens_in_prefix("token_steps", 17),
        tokens_in_prefix("token_steps", F.lit(None)),
    )
    assert to_sorted_tuples(prefix_counts) == to_sorted_tuples(
        (n, count(text[:17]), None) for n, text in enumerate(texts)
    )
