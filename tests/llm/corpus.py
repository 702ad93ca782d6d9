"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sha vor en ix ul ño ße the of and".split()
# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = "row size key digest shard lane node root group line lines place copies salt kept index a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", "\n"], [20, 2, 1])[0] for word in words
    ).strip()


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    parts = text.split(" ")
    for _ in range(n_changes):
        parts[rng.randrange(len(parts))] = generate_text(rng, 1)
    return " ".join(parts)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, and duplicate, null and extreme ids."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    return [
        (-(2**63), generate_text(rng, 40)),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n"),
        (9004, generate_text(rng, 30_000)),
        (9005, "a" * 40_000),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text(rng, 30)),
        (9007, generate_text(rng, 35)),
        (9008, "\x00" * 70 + "\u00a0🙂\u2003語" * 30 + "\x00" * 70),
        (None, generate_text(rng, 45)),
        (2**63 - 1, duplicate_text),
    ]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows, adding the `CLASHING_NAMES` columns."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    rows = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return rows.repartition(3).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a canonical order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
