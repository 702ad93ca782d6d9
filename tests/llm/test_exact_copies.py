import hashlib
import random
import re
from collections import defaultdict

import pytest

from tacholab.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_sorted_tuples


def make_duplicate_rows():
    rng = random.Random(3)
    texts = [generate_text(rng, 8) for _ in range(60)]
    texts += rng.choices(texts, k=60) + [
        texts[0].replace(" ", rng.choice(["\t", "  ", " \r\n"])) for _ in range(70)
    ]
    return [
        *enumerate([*texts, " lead", "lead", "\n\nlead", "Lead", "a\u00a0b", "a b"]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"fan_in": 3, "rows_per_lane": 5}],
    ids=["two rounds", "four rounds"],
)
def test_groups_duplicates_by_normalized_text(spark, tiny_tasks, options):
    groups = defaultdict(list)
    for doc_id, text in make_duplicate_rows():
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    digests = {text: hashlib.sha256(text.encode()).digest() for text in groups}
    expected = [
        (doc_id, min(ids), len(ids), digests[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert to_sorted_tuples(
        find_exact_duplicates(table(spark, make_duplicate_rows()), **options)
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_full_row_per_text(spark):
    rows = [
        (5, "a b"),
        (2, "a\tb"),
        (2, "a\tb"),
        (2, "other"),
        (1, "other"),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    expected = [(2, "a\tb"), (1, "other"), (7, None)]
    assert to_sorted_tuples(
        drop_exact_duplicates(table(spark, rows))
    ) == to_sorted_tuples(table(spark, expected))
