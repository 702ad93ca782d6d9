"""Apply deduplication decisions to documents while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import with_row_struct, doc_id, drop_null_ids
from tacholab.llm.spread import broadcast_if_small
from tacholab.runtime.scratch import materialize_with_metrics, materialize_with_total


def filter_kept_documents(
    documents: DataFrame, decisions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the input rows to keep. Each decision has `doc_id`, the `extra_keys`, `kept` and the `n_rows` it covers.

    Rows with a duplicate id are distinguished by `extra_keys`, which are fixed-width expressions on a document. Any
    remaining tie goes to the row whose JSON sorts first. Only rows with duplicate ids are compared; all others are
    filtered by id, without a shuffle if few are dropped.
    """
    ids = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.sum("n_rows").alias("n_rows")
    )
    flagged_ids = ids.where(~F.col("kept") | (F.col("n_rows") > 1))
    flagged_ids, metrics = materialize_with_metrics(
        flagged_ids, "exceptions", n=F.count("*"), n_shared=F.count_if("kept")
    )
    documents = drop_null_ids(documents)
    unique_rows = with_row_struct(documents, doc_id()).join(
        broadcast_if_small(flagged_ids.select("doc_id"), metrics["n"]), "doc_id", "anti"
    )
    if not metrics["n_shared"]:
        return unique_rows.select("row.*")

    join_keys = ["doc_id", *extra_keys]
    kept_keys = decisions.where("kept").join(
        flagged_ids.where("kept"), "doc_id", "semi"
    )
    kept_keys, n_kept_keys = materialize_with_total(
        kept_keys.select(*join_keys).distinct(), "shared-ids"
    )
    candidates = with_row_struct(
        documents, doc_id(), *(expr.alias(name) for name, expr in extra_keys.items())
    )
    candidates = candidates.join(
        broadcast_if_small(kept_keys, n_kept_keys), join_keys, "semi"
    )
    deduplicated = candidates.groupBy(*join_keys).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")
