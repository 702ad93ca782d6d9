"""Populate packed sequences with the words or token ids of their documents."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import WORD_PATTERN, doc_id, text, valid_text
from tacholab.llm.kernels.texts import iter_slices


def token_ids(model_path: str) -> Column:
    """Encode the text as token ids, without BOS/EOS tokens, using a SentencePiece model on the submitting machine."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        for texts in (chunk for batch in batches for chunk in iter_slices(batch)):
            yield pa.array(
                encoder.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32())
            )

    return encode(valid_text())


def fill_sequences(
    documents: DataFrame, pieces: DataFrame, units: Column | None = None
) -> DataFrame:
    """Return one row per sequence from `pack_sequences`: `sequence_id`, `capacity`, `units`, `doc_ids` and `offsets`.

    `units` is the array whose length was used for packing, such as token ids. It defaults to the text's words.
    Sequences are not padded. Documents with the same id and size are deduplicated by taking the minimum `units`.
    """
    units = (
        F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0)
        if units is None
        else F.coalesce(units, F.array())
    )
    contents = documents.select(doc_id(), units.alias("units"))
    join_key = F.struct("doc_id", F.size("units").cast("long").alias("size")).alias(
        "document"
    )
    contents = contents.groupBy(join_key).agg(F.min("units").alias("units"))

    piece_units = F.slice(
        "units", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    ).alias("units")
    joined = pieces.withColumn("document", F.struct("doc_id", "size")).join(
        contents, "document"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", piece_units))
    )
    return joined.groupBy("sequence_id", "capacity").agg(
        F.flatten(sorted_pieces["units"]).alias("units"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
