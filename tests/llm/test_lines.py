import random

import pytest
from pyspark.sql import functions as F

from tacholab.llm import lines as line_join
from tacholab.llm.edit_distance import bounded_edit_distance
from tacholab.llm.lines import (
    LineDedupSettings,
    remove_repeated_lines,
    find_similar_lines,
)
from tests.llm.brute_force import (
    find_similar_line_pairs,
    edit_distance,
    find_first_occurrences,
)
from tests.llm.corpus import make_edge_case_rows, table, to_sorted_tuples


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", " ", "é", "🙂"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_similar_line_rows():
    rng = random.Random(7)
    base_lines = [
        "".join(rng.choices("ab é🙂", k=length))
        for length in (8, 19, 20, 21, 22, 45, 90)
    ] + ["a" * 30]
    lines = (
        [add_typos(rng, rng.choice(base_lines), rng.randrange(4)) for _ in range(330)]
        + ["", "  "] * 10
        + base_lines * 5
    )
    rng.shuffle(lines)
    return [(n - 5, "\n".join(lines[n::60])) for n in range(60)]


def test_bit_parallel_edit_distance_matches_brute_force(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("ab é", k=rng.choice([0, 1, 3, 15, 16, 17, 50])))
        for _ in range(1500)
    ]
    texts += [
        "".join(rng.choices("ab é", k=length)) for length in [3000] * 20 + [150_000] * 4
    ]
    pairs = spark.createDataFrame(
        [(a, add_typos(rng, a, rng.randrange(7))) for a in texts], "a string, b string"
    )
    limits = (0, 1, 2, 4)
    distance_cols = [
        bounded_edit_distance(F.col("a"), F.col("b"), limit) for limit in limits
    ]
    for a, b, *actual in pairs.select("*", *distance_cols).collect():
        assert [min(d, k + 1) for d, k in zip(actual, limits)] == [
            edit_distance(a, b, k) for k in limits
        ], (a, b)


def test_similarity_join_finds_all_pairs_when_keys_are_split(spark, tiny_tasks):
    rows = make_similar_line_rows()
    expected = [
        (*later, *earlier, distance)
        for later, earlier, distance in find_similar_line_pairs(
            find_first_occurrences(rows), 3
        )
    ]
    assert to_sorted_tuples(
        find_similar_lines(
            table(spark, rows), LineDedupSettings(max_edits=3, block_lines=9)
        )
    ) == to_sorted_tuples(expected)


def test_refining_skewed_keys_preserves_all_similar_pairs(spark):
    rng = random.Random(19)
    names = ("".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(400))
    rows = [
        *enumerate((f"Posted by the user {name} today" for name in names), 100),
        *make_similar_line_rows(),
    ]
    expected = [
        (*later, *earlier, distance)
        for later, earlier, distance in find_similar_line_pairs(
            find_first_occurrences(rows), 2
        )
    ]
    assert to_sorted_tuples(
        find_similar_lines(table(spark, rows), LineDedupSettings(crowd_lines=30))
    ) == to_sorted_tuples(expected)


def test_removes_exact_and_near_duplicates_of_earlier_lines(spark):
    rows = make_similar_line_rows() + make_edge_case_rows()
    first_occurrences = find_first_occurrences(rows)
    earlier_matches = {}
    expected = []
    for later, earlier, _ in find_similar_line_pairs(first_occurrences, 2):
        earlier_matches.setdefault(later, earlier)
    for doc_id, text in (row for row in rows if row[0] is not None):
        lines = (text or "").split("\n")
        candidate_indices = [
            n
            for n, line in enumerate(lines)
            if first_occurrences.get(line, (doc_id, n)) == (doc_id, n)
        ]
        kept_lines = [
            lines[n] for n in candidate_indices if (doc_id, n) not in earlier_matches
        ]
        near_duplicates = [
            (n, *earlier_matches[doc_id, n])
            for n in candidate_indices
            if (doc_id, n) in earlier_matches
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
                near_duplicates,
            )
        )
    actual = remove_repeated_lines(table(spark, rows)).collect()
    assert to_sorted_tuples(
        (*row[:4], list(map(tuple, row.near_copies))) for row in actual
    ) == to_sorted_tuples(expected)


@pytest.fixture
def n_verified(monkeypatch):
    """Record the number of candidate pairs passed to each edit distance verification step."""
    counts = []
    original_verified = line_join._verified
    monkeypatch.setattr(
        line_join,
        "_verified",
        lambda *args: counts.append(args[0].count()) or original_verified(*args),
    )
    return counts


def test_lines_sharing_only_a_segment_skip_verification_in_any_unicode_script(
    spark, n_verified
):
    rng, texts = random.Random(22), []
    for first_letter in "aAа一":
        letters = [chr(ord(first_letter) + n) for n in range(26)]
        texts += [
            "".join(letters[:20] + rng.choices(letters, k=40)) for _ in range(500)
        ]
    assert (
        remove_repeated_lines(table(spark, enumerate(texts)))
        .where("n_removed > 0")
        .isEmpty()
    )
    assert sum(n_verified) == 0


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    spark, n_verified
):
    texts = [
        f"Every one of these lines is {chr(0x4E00 + n)} alike" for n in range(10_000)
    ]
    near_duplicates = remove_repeated_lines(table(spark, enumerate(texts))).select(
        F.inline("near_copies")
    )
    assert near_duplicates.groupBy("earlier_doc_id").count().collect() == [(0, 9999)]
    assert sum(n_verified) < 3 * len(texts)


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
