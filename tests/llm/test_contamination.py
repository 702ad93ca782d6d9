import random
import re
from collections import defaultdict

import pytest

from tacholab.llm import contamination
from tacholab.llm.contamination import (
    WinnowingSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_sorted_tuples


def items(spark, rows):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_normalized_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(documents, benchmark, window_words=10):
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + window_words])].add(item_id)
    for doc_id, text in documents:
        words = split_normalized_words(text)
        matched_ids = set()
        mask = ["-"] * len(words)
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_window:
                    mask[start : start + length] = "x" * length
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), [
            run.span() for run in re.finditer("x+", "".join(mask))
        ], sorted(matched_ids - {None})


def collect_contamination(spark, documents, benchmark, settings=WinnowingSettings()):
    rows = find_contamination(
        table(spark, documents), items(spark, benchmark), settings
    ).collect()
    return to_sorted_tuples(
        (doc_id, n_words, list(map(tuple, spans)), ids)
        for doc_id, n_words, spans, ids in rows
    )


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingSettings(),
        WinnowingSettings(10, 1),
        WinnowingSettings(7, 7),
        WinnowingSettings(13, 4, 6),
    ],
    ids=str,
)
def test_contamination_matches_brute_force(spark, tiny_tasks, settings):
    rng = random.Random(12)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["ta", "TI"], [3, 1], k=n_words))

    benchmark = [(n, f"item{n} {generate_text(rng, n)}") for n in range(25)] + [
        (30 + n, generate_repetitive_text(14)) for n in range(5)
    ]
    benchmark += [
        (40, None),
        (41, "?!"),
        (None, generate_text(rng, 15)),
        (3, generate_text(rng, 12)),
        (42, "ta " * 30),
        (43, "Éa ß"),
    ]
    benchmark += [(44, benchmark[20][1]), benchmark[20]]
    documents = [
        (n, generate_repetitive_text(rng.randint(1, 40))) for n in range(60)
    ] + [(60, "éa ß"), (61, "ÉA-ß"), *make_edge_case_rows()]
    for n in range(100, 400):
        words = split_normalized_words(
            rng.choice(benchmark)[1] if n % 3 else benchmark[20][1]
        )
        excerpt = rng.choice([" ", ", ", "\n_"]).join(
            words[rng.choice([0, 0, 1, 5]) :][: rng.choice([9, 10, 11, 99])]
        )
        documents.append(
            (
                n,
                f"{generate_text(rng, rng.choice([0, 8]))} {excerpt} {generate_text(rng, rng.choice([0, 8]))}",
            )
        )
    expected = to_sorted_tuples(
        brute_force_contamination(documents, benchmark, settings.window_words)
    )
    assert collect_contamination(spark, documents, benchmark, settings) == expected
    assert 50 < sum(bool(spans) for _, _, spans, _ in expected) < len(expected) - 50


def test_finds_passage_at_end_of_multi_megabyte_text(spark):
    passage = "one two three four five six seven eight nine ten"
    actual = collect_contamination(
        spark, [(1, "filler " * 400_000 + passage.upper())], [(7, passage)]
    )
    assert actual == [(1, 400_010, [(400_000, 400_010)], [7])]


def test_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, "some words")]) == []
    assert collect_contamination(spark, [(1, "some words"), (2, None)], []) == [
        (1, 2, [], []),
        (2, 0, [], []),
    ]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    documents = table(
        spark,
        [
            (1, "a secret answer"),
            (2, "secret answer" + " more" * 20),
            (3, None),
            (None, "clean"),
        ],
    )
    for threshold, expected_ids in ((0.0, [None, 3]), (0.5, [None, 2, 3])):
        clean_df = drop_contaminated(
            documents, items(spark, [(1, "Secret answer!")]), threshold
        )
        assert (
            clean_df.columns == documents.columns
            and [row.doc_id for row in clean_df.sort("doc_id").collect()]
            == expected_ids
        )


def test_texts_are_split_once_in_the_jvm_and_never_shuffled(spark):
    packed_df = spark.range(1).selectExpr("id AS packed_row", "id AS packed_bits")
    documents = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        contamination._find_candidate_windows(
            documents, packed_df, [3, 10], WinnowingSettings()
        )
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("regexp_extract_all") == 1
    assert not re.search(r"Python|Arrow|\bExchange", plan.toString())
