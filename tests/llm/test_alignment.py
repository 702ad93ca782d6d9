import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tacholab.llm import alignment as aligning
from tacholab.llm import queries
from tacholab.llm.alignment import Alignment
from tacholab.llm.kernels.diagonals import mark_group_ends, find_overlapping_tokens
from tacholab.sources.tables import table_path
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_sorted_tuples

EDGE_CASE_TEXTS = [
    " ",
    "  ",
    "a ",
    " a  b ",
    "a\n b\n\n",
    "it's 'll",
    "<|endoftext|> <s> <0x41>",
    "x   y",
    "� à .",
]
NON_ROUND_TRIP_TEXTS = ["▁", "one two▁three four"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def align(documents):
    return Alignment.of(
        documents, path(queries.BYTE_TOKENIZER_FILE), path(queries.TOKENIZER_FILE)
    )


def brute_force_alignment(rows):
    """Yield each row's id, token groups and links by encoding the full text and mapping every byte to its token."""
    byte_tokenizer = Tokenizer.from_file(path(queries.BYTE_TOKENIZER_FILE))
    byte_tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(
        model_file=path(queries.TOKENIZER_FILE)
    )

    def token_to_bytes(token_id):
        piece = model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for doc_id, text in rows:
        a, b = byte_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ), model.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b)) != f" {text}".encode():
            yield doc_id, [], []
            continue
        a_byte_to_token = [i for i, token in enumerate(a.tokens) for _ in token]
        b_byte_to_token = [
            j for j, token_id in enumerate(b) for _ in token_to_bytes(token_id)
        ]
        links, a, groups = (
            sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True))),
            a.ids,
            [],
        )
        for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links]):
            groups += [([], [])] * (i != prev_i and j != prev_j)
            groups[-1][0].extend([a[i]] * (i != prev_i))
            groups[-1][1].extend([b[j]] * (j != prev_j))
        yield doc_id, groups, [(a[i], b[j]) for i, j in links]


def expected_tables(aligned):
    counts = Counter(pair for _, _, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    scores = []
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        count_sum = sum(map(counts.get, links))
        scores.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return to_sorted_tuples(scores), to_sorted_tuples(
        (a, b, n, n == max_counts[a]) for (a, b), n in counts.items()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    alphabet = " \n\t\r\x1c\x85\u00a0\u2003\u205fa'sé1.語🙂"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(500)
    ]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + NON_ROUND_TRIP_TEXTS
            + random_texts
            + [generate_text(rng, 80) for _ in range(30)]
        ),
        *make_edge_case_rows(),
    ]
    return align(table(spark, rows)), list(brute_force_alignment(rows))


def test_groups_match_brute_force_alignment(corpus):
    alignment, expected = corpus
    actual = alignment.rows.select("doc_id", alignment.groups()).collect()
    assert to_sorted_tuples(
        (doc_id, list(map(tuple, groups))) for doc_id, groups in actual
    ) == to_sorted_tuples(row[:2] for row in expected)
    assert sum(not groups for _, groups in actual) == len(NON_ROUND_TRIP_TEXTS) + 2


@pytest.mark.parametrize(
    "n_broadcast",
    [aligning._BROADCAST_PAIRS, 5],
    ids=["all pairs broadcast", "most joined"],
)
def test_counts_and_scores(corpus, monkeypatch, tiny_tasks, n_broadcast):
    monkeypatch.setattr(aligning, "_BROADCAST_PAIRS", n_broadcast)
    alignment, expected = corpus
    actual = to_sorted_tuples(
        alignment.scored(digest=alignment.groups_digest())
    ), to_sorted_tuples(alignment.pair_counts())
    assert actual == expected_tables(expected)


def test_aligns_multi_megabyte_text_without_truncation(spark):
    phrase = "Unbelievably naïve\n12345 語."
    n_repeats = 160_000
    ((_, *phrase_counts, _, _, _),), _ = expected_tables(
        list(brute_force_alignment([(1, phrase)]))
    )
    actual = align(table(spark, [(1, " ".join([phrase] * n_repeats))])).scored().first()
    assert list(actual[1:]) == [
        n * n_repeats for n in (*phrase_counts, phrase_counts[-1], phrase_counts[-1])
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    for rows, expected in (([], []), ([(1, None)], [(1, 0, 0, 0, 0, 0, 0, "")])):
        alignment = align(table(spark, rows))
        assert (
            to_sorted_tuples(alignment.scored(digest=alignment.groups_digest()))
            == expected
        )
    with pytest.raises(ValueError, match="word_bpe_49k"):
        Alignment.of(
            table(spark, []), path("word_bpe_49k.json"), path(queries.TOKENIZER_FILE)
        )


def test_alignment_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = pq.read_table(
        table_path(sample_dir, "documents"), columns=["doc_id", "text"]
    ).to_pylist()
    expected, _ = expected_tables(
        list(brute_force_alignment(row.values() for row in rows))
    )
    assert to_sorted_tuples(queries.tokenizer_alignment(spark, sample_dir)) == expected


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab", "ab", ""]), st.integers(1, 20))
    ),
    st.integers(1, 50),
)
def test_run_skipping_finds_exactly_the_shared_token_boundaries(runs, groups_per_lane):
    markers = [
        marker
        for marker, run_length in runs
        for _ in range(run_length if marker == "ab" else 1)
    ] + ["ab"]
    a, b = (
        np.array([end for end, marker in enumerate(markers, 1) if side in marker])
        for side in "ab"
    )
    lane_starts = np.append(0, np.intersect1d(a, b))[:-1:groups_per_lane]
    a_is_group_end, b_is_group_end = mark_group_ends(
        a, b, *(np.searchsorted(ends, lane_starts, "right") for ends in (a, b))
    )
    assert (a_is_group_end == np.isin(a, b)).all() and (
        b_is_group_end == np.isin(b, a)
    ).all()

    token_pairs = zip(
        *(
            accumulate([side in marker for marker in markers[:-1]], initial=0)
            for side in "ab"
        )
    )
    assert list(
        zip(*find_overlapping_tokens(np.diff(a, prepend=0), np.diff(b, prepend=0)))
    ) == sorted(set(token_pairs))
