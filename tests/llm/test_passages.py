import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacholab.llm.kernels.suffixes import build_lcp_array, build_suffix_array
from tacholab.llm.passages import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    perturb_words,
    table,
    to_sorted_tuples,
)


def result(spark, rows, **options):
    deduplicated = remove_repeated_passages(table(spark, rows), **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduplicated
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abaab" * 5]), max_size=120
    ),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\x00") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 30_000, "crowded_anchor_documents": 8},
        {"window_bytes": 13, "shard_bytes": 60_000},
    ],
    ids=["one shard", "crowded anchors", "short windows"],
)
def test_passage_dedup_matches_brute_force(spark, options):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, rng.randrange(40))}"
        for _ in range(60)
    ]
    texts += [perturb_words(rng, base_text, rng.randrange(4)) for _ in range(40)] + [
        generate_text(rng, 80) for _ in range(40)
    ]
    texts += ["a" * 49, "a" * 50, "a" * 300, "ab" * 100, "ba" * 100, "\x00" * 55]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert result(spark, rows, **options) == to_sorted_tuples(
        remove_repeated_spans(rows, options.get("window_bytes", 50))
    )


def test_match_requires_full_window_within_one_earlier_document(spark):
    text = "".join(f"{n:02d}" for n in range(50))
    rows = [(1, text[:49]), (2, text[49:]), (3, text)]
    assert result(spark, rows)[2] == (3, 100, [(49, 100)], text[:49].encode())


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_table_and_null_text(spark, rows):
    assert result(spark, rows) == [(1, 0, [], b"")] * len(rows)
