"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacholab.llm.kernels.mentions import find_seed_spans
from tacholab.llm.personal_data import find_personal_data
from tacholab.llm.redaction import redact_spans
from tests.llm.brute_force import find_pii_seeds
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_sorted_tuples

FRAGMENTS = [
    *"a_@.-+ (9é\n",
    "b.c",
    "x@y.z",
    "1.2.3.4",
    "256",
    "000",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_are_valid_leftmost_matches(text):
    assert find_seed_spans(text) == find_pii_seeds(text)


def test_seed_detection_takes_linear_time_on_long_character_runs():
    text = f"{'7' * 300_000} {'a' * 300_000}@ {'0' * 9000}1.2.3.4"
    assert find_seed_spans(text) == [("ip", len(text) - 9007, len(text))]


def test_spans_use_code_point_offsets_and_all_rows_are_returned(spark):
    rng = random.Random(13)
    rows = [(n, "🙂" + "".join(rng.choices(FRAGMENTS, k=20))) for n in range(100)]
    actual = find_personal_data(table(spark, rows + make_edge_case_rows())).collect()
    seeds = [
        (row.doc_id, sorted((s.kind, s.start, s.end) for s in row.spans if s.is_seed))
        for row in actual
    ]
    expected = [(n, sorted(find_pii_seeds(text))) for n, text in rows] + [
        (doc_id, []) for doc_id, _ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(seeds) == to_sorted_tuples(expected)
    assert find_personal_data(table(spark, [])).collect() == []


def test_pattern_bootstrapping_discovers_new_identifiers_in_two_rounds(spark):
    rng = random.Random(14)
    snippets = [f"Mailbox: user{n}@example.org" for n in range(40)]
    snippets += [f"mailbox=handle_{n}" for n in range(8)] + [
        f"known as handle_{n % 8}." for n in range(24)
    ]
    snippets += ["known as zed@intranet", "the model-2000", "page 123456"]
    snippets += [f"the other{n}@example.org" for n in range(9)]
    texts = [
        f"{generate_text(rng, 20)} {snippet} {generate_text(rng, 20)}"
        for snippet in snippets
    ]
    actual = find_personal_data(table(spark, enumerate(texts))).collect()
    discovered = [
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in actual
        for s in row.spans
        if not s.is_seed
    ]
    assert sorted(discovered) == sorted(
        [("email", f"handle_{n % 8}") for n in range(32)] + [("email", "zed@intranet")]
    )


def test_tokens_in_secret_key_context_are_flagged_with_pattern_confidence(spark):
    rng = random.Random(23)
    seed_keys = [rng.randbytes(20).hex() for _ in range(30)]
    non_seed_secrets = [rng.randbytes(20).hex().upper(), "4711", "swordfish", "é"]
    snippets = [f'passkey = "{value}"' for value in seed_keys + non_seed_secrets] + [
        "passkey of",
        "swordfish.",
        f"commit {'a1' * 20}",
    ]
    snippets.append(seed_keys[0].upper())
    texts = [
        f"{generate_text(rng, 200)} {snippet} {generate_text(rng, 20)}"
        for snippet in snippets
    ]
    actual = find_personal_data(table(spark, enumerate(texts))).collect()
    spans = {
        texts[row.doc_id][s.start : s.end]: (row.doc_id, s.kind, s.confidence)
        for row in actual
        for s in row.spans
    }
    assert sum(len(row.spans) for row in actual) == len(spans) and spans.keys() == {
        *seed_keys,
        *non_seed_secrets,
        seed_keys[0].upper(),
    }

    # Seeds match 30 of the pattern's 35 occurrences (36 with smoothing). The uppercase key also counts in round two.
    for doc_id, value in enumerate(non_seed_secrets, len(seed_keys)):
        assert spans[value] == (doc_id, "secret", pytest.approx((30 + 30 / 36) / 36))


def test_redaction_merges_overlapping_spans(spark):
    documents = table(
        spark, [(1, "é a@10.0.0.1 or 10.0.0.2!"), (2, "nothing"), (3, None)]
    )
    redacted = (
        find_personal_data(documents)
        .join(documents, "doc_id")
        .select("doc_id", redact_spans("text", "spans"))
    )
    assert to_sorted_tuples(redacted) == [
        (1, "é <email> or <ip>!"),
        (2, "nothing"),
        (3, None),
    ]
