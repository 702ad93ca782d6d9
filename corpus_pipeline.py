"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the standard tables, and processes the
full output of the previous stage. All stages except the last preserve the input schema. Every stage returns no rows
for an empty input and evaluates the full text of each document, regardless of length.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacholab.llm.exact_copies import drop_exact_duplicates
from tacholab.llm.mixing import MixPlan, assign_cyclic_weights
from tacholab.llm.near_copies import drop_near_duplicates
from tacholab.llm.packing import pack_sequences
from tacholab.llm.quality import fit_quality_model, filter_by_quality
from tacholab.llm.queries import SOURCE_WEIGHT_CYCLE
from tacholab.llm.sequences import fill_sequences, token_ids
from tacholab.runtime.scratch import (
    new_scratch_path,
    scratch_scope,
    materialize,
    write_and_read_back,
)
from tacholab.runtime.session import create_shuffle_cleanup_session, start_session
from tacholab.sources.outputs import publish_table
from tacholab.sources.tables import read_table

_PROBABILITY_COLUMN = "quality_probability"


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, probability_as: str | None = None
) -> DataFrame:
    """Keep the rows that pass the base rules and the quality classifier. Null and empty texts are always dropped.

    The classifier is trained on the documents table in `sf_dir`, because the labels refer to those texts.
    If `probability_as` is set, the predicted probability is added as a column with that name.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model, probability_as=probability_as)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id. Null ids are dropped."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates. Null ids are dropped."""
    return drop_near_duplicates(docs)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, quality: Column | None = None
) -> DataFrame:
    """Sample each row 0 to 3 times, so that each source's word count is proportional to its weight.

    Sampling favours rows with high `quality`, by default a score based on length and symbols. Rows with equal sampling
    keys, such as duplicates, are sampled equally often. Null counts as its own source, and a null text has zero words.
    """
    return MixPlan.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), quality=quality
    ).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into sequences and return one row per chunk.

    Chunks of equal length are ordered by id. Texts that exceed the maximum sequence length are split.
    """
    return pack_sequences(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("source_mix", mix_sources),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    return _run_stages(STAGES, spark, sf_dir)


def build_training_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages before packing, using the classifier's `quality_probability` to weight the source mix."""
    stage_kwargs = {
        filter_quality: {"probability_as": _PROBABILITY_COLUMN},
        mix_sources: {"quality": F.col(_PROBABILITY_COLUMN)},
    }
    return _run_stages(
        [
            (name, partial(stage, **stage_kwargs.get(stage, {})))
            for name, stage in STAGES[:-1]
        ],
        spark,
        sf_dir,
    )


def build_training_sequences(
    spark: SparkSession, sf_dir: str, tokens: Column
) -> DataFrame:
    """Pack the output of `build_training_documents` into sequences filled with `tokens`, such as `token_ids`."""
    mixed_df = materialize(
        build_training_documents(spark, sf_dir).select("doc_id", tokens.alias("units")),
        "units",
        wide=True,
    )
    return fill_sequences(
        mixed_df, pack_sequences(mixed_df, size=F.size("units")), F.col("units")
    )


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    cleanup_session = create_shuffle_cleanup_session(spark)
    docs = read_table(cleanup_session, sf_dir, "documents")
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_and_read_back(stage(cleanup_session, docs, sf_dir), path)
    return spark.read.schema(docs.schema).parquet(path)


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the documents and labels tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder under which the packed pieces are published",
    )
    parser.add_argument(
        "--tokenizer",
        help="a SentencePiece model; publishes sequences of its token ids instead",
    )
    options = parser.parse_args()
    spark = start_session("corpus pipeline")
    if options.tokenizer:
        table_name = "sequences"
        result_df = build_training_sequences(
            spark, options.data_dir, token_ids(options.tokenizer)
        )
    else:
        table_name = "pieces"
        result_df = run(spark, options.data_dir)
    print(publish_table(result_df, options.output, table_name).path(table_name))


if __name__ == "__main__":
    main()
