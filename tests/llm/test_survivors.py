import pytest
from pyspark.sql import functions as F

from tacholab.llm import spread
from tacholab.llm.survivors import filter_kept_documents
from tacholab.runtime.scratch import materialize
from tests.llm.corpus import table, to_sorted_tuples

VERDICTS_SCHEMA = "doc_id long, length int, kept boolean, n_rows long"


@pytest.mark.parametrize("broadcast_keys", [100, 0], ids=["few go", "many go"])
def test_filter_distinguishes_rows_with_duplicate_ids(
    spark, no_broadcasts, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(spread, "_BROADCAST_KEYS", broadcast_keys)
    rows = [
        (1, None),
        (2, "a"),
        (3, "b"),
        (3, "a"),
        (3, "cc"),
        (3, "ddd"),
        (4, "e"),
        (4, "e"),
        (None, "f"),
    ]
    verdicts = [
        (1, None, True, 1),
        (2, 1, False, 1),
        (3, 1, True, 2),
        (3, 2, False, 1),
        (3, 3, True, 1),
    ]
    verdicts = spark.createDataFrame([*verdicts, (4, 1, False, 2)], VERDICTS_SCHEMA)
    filtered = filter_kept_documents(
        table(spark, rows), verdicts, length=F.length("text")
    )
    assert to_sorted_tuples(filtered) == to_sorted_tuples(
        table(spark, [(1, None), (3, "a"), (3, "ddd")])
    )


def test_filter_avoids_shuffle_when_few_documents_are_dropped(
    spark, no_broadcasts, capsys
):
    documents = materialize(table(spark, [(1, "a"), (2, "a")]), "documents")
    filter_kept_documents(
        documents,
        spark.createDataFrame([(1, 1, True, 1), (2, 1, False, 1)], VERDICTS_SCHEMA),
    ).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "hashpartitioning" not in plan
