"""Index the exact token count of every prefix of a text, and query the index without a tokenizer.

Encoding a truncated text can give different tokens than truncating its encoding, and a longer prefix can even have
fewer tokens. `index_tokens` therefore stores the token count delta of every character, as one signed byte each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.documents import doc_id, valid_text
from tacholab.llm.kernels.byte_prefix_counts import BytePrefixCounter
from tacholab.llm.kernels.prefix_counts import PrefixCounter
from tacholab.llm.kernels.texts import to_binary_column, iter_slices

_SLICE_BYTES = 4 << 20
_PROBE_TEXT = "  Naïve  tokenizers\tnormalise ﬁne １２ things,\n\nunbelievably 🙂 "


def index_tokens(
    documents: DataFrame, model_path: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens`, `token_steps` and `chars_within` for every input row, regardless of its id.

    `chars_within` precomputes `chars_within_budget` for each of `budgets`, saving a pass for budgets known in advance.

    Counts match the model's reference tokenizer without BOS/EOS tokens; null or empty text has zero tokens. The model
    is a file on the submitting machine: either a `.json` byte-level BPE tokenizer or a SentencePiece BPE model with
    byte fallback. It must leave the text unnormalised, as is usual for language models. Any other kind of model, or
    one whose counts differ from the reference tokenizer on a sample text, raises `ValueError`. Empty input returns no
    rows. Each text is processed in full by a single task, using memory proportional to its length.
    """
    model = Path(model_path).read_bytes()
    counter_cls = (
        BytePrefixCounter if Path(model_path).suffix == ".json" else PrefixCounter
    )
    if not _matches_reference_tokenizer(counter_cls(model)):
        raise ValueError(
            f"{model_path} is not a BPE model that covers all bytes and leaves the text unnormalised"
        )

    @F.arrow_udf("n_tokens long, token_steps binary, chars_within array<long>")
    def build_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(model)
        for batch in batches:
            for chunk in iter_slices(batch, _SLICE_BYTES):
                steps, offsets = counter.steps(chunk)
                steps_per_text = np.split(steps, offsets[1:-1])
                prefix_lengths = [
                    [_longest_prefix_length(text_steps, budget) for budget in budgets]
                    for text_steps in steps_per_text
                ]
                fields = {
                    "n_tokens": np.array(
                        [text_steps.sum() for text_steps in steps_per_text]
                    ),
                    "token_steps": to_binary_column(steps, offsets),
                    "chars_within": pa.array(prefix_lengths, pa.list_(pa.int64())),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    texts = documents.select(doc_id(), valid_text())
    return texts.withColumn("index", build_index("text")).select(
        "doc_id", "text", "index.*"
    )


def tokens_in_prefix(token_steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the text's first `n_chars` code points, or null if either argument is null."""
    return _query_token_steps(
        token_steps, n_chars, lambda steps, limit: steps[: max(limit, 0)].sum()
    )


def chars_within_budget(token_steps: Column | str, max_tokens: Column | int) -> Column:
    """Return the code point length of the longest prefix within `max_tokens`, or null if either argument is null."""
    return _query_token_steps(token_steps, max_tokens, _longest_prefix_length)


def truncate(indexed: DataFrame, max_tokens: Column | int) -> DataFrame:
    """Truncate each `index_tokens` row to its longest prefix within `max_tokens`. The result is also a token index."""
    df = indexed.withColumn(
        "n_chars", chars_within_budget("token_steps", max_tokens).cast("int")
    )
    return df.select(
        "doc_id",
        F.left("text", "n_chars").alias("text"),
        tokens_in_prefix("token_steps", F.col("n_chars")).alias("n_tokens"),
        F.substring("token_steps", 1, F.col("n_chars")).alias("token_steps"),
    )


def _matches_reference_tokenizer(counter: PrefixCounter | BytePrefixCounter) -> bool:
    expected = [
        counter.encoded_length(_PROBE_TEXT[: end + 1])
        for end in range(len(_PROBE_TEXT))
    ]
    return np.cumsum(counter.steps(pa.array([_PROBE_TEXT]))[0]).tolist() == expected


def _longest_prefix_length(steps: np.ndarray, max_tokens: int) -> int:
    if steps.sum() <= max_tokens:
        return len(steps)
    return int(np.flatnonzero(np.cumsum(steps) <= max_tokens).max(initial=-1)) + 1


def _query_token_steps(
    token_steps: Column | str, limit: Column | int, query_fn
) -> Column:
    @F.arrow_udf("long")
    def run_query(encoded_steps: pa.Array, limits: pa.Array) -> pa.Array:
        results = [
            (
                query_fn(np.frombuffer(blob.as_buffer(), np.int8), limit)
                if blob.is_valid and limit is not None
                else None
            )
            for blob, limit in zip(encoded_steps, limits.to_pylist())
        ]
        return pa.array(results, pa.int64())

    return run_query(token_steps, F.lit(limit).cast("long"))
