"""Tests for column expressions that parse and format cells, numbers and CSV text."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from tacholab.functions.cells import (
    WHITESPACE,
    number_as_text,
    parse_number,
    strip_white_space,
)
from tacholab.functions.numeric import round_half_even
from tacholab.operators.reshape import small_table
from tacholab.sources.csv_text import split_cells, split_files
from tests.brute_force import files


def evaluate(spark, expression, values, data_type):
    df = small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def make_malformed_strings(tokens, count, token_limit):
    """Generate reproducible malformed strings, each with fewer than `token_limit` random tokens."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    cells = make_malformed_strings(
        [*"0129+-.eEdfx, \t\n\x0b\x01\xa0", "inf", "NaN", "999"], 4000, 6
    )
    assert evaluate(spark, parse_number, cells, "string") == [
        files.number(cell) for cell in cells
    ]


def test_strips_all_leading_and_trailing_whitespace(spark):
    cells = make_malformed_strings(
        [*WHITESPACE, *"a!~\x7f\xe9\u200b\U0001f697" * 4], 2000, 6
    )
    assert evaluate(spark, strip_white_space, cells, "string") == [
        cell.strip() for cell in cells
    ]


def test_formats_numbers_as_plain_decimals(spark):
    expected = {
        2.0: "2",
        2.5: "2.5",
        -0.0: "0",
        -0.1: "-0.1",
        1e10: "10000000000",
        1e20: "1" + "0" * 20,
        1e-5: "0.00001",
    }
    assert evaluate(spark, number_as_text, [*expected, None], "double") == [
        *expected.values(),
        None,
    ]


def test_rounding_is_half_even_on_the_scaled_double(spark):
    rounded = evaluate(
        spark, lambda x: round_half_even(x, 2), [0.125, 0.375, 1.015, -0.001], "double"
    )
    assert list(map(repr, rounded)) == ["0.12", "0.38", "1.01", "0.0"]


def test_csv_parsing_matches_reference_parser(spark):
    texts = make_malformed_strings(
        [
            "a",
            "b",
            ",",
            ",",
            '"',
            '""',
            "\n",
            "\n",
            "\r",
            "\r\n",
            " ",
            "\ufeff",
            "\u2028",
        ],
        5000,
        16,
    )
    texts.append('a,b\n"' + 'long ""cell"",\n' * 50_000 + '",1')
    uploads_df = small_table(
        spark, list(enumerate(texts)), "file_id int, file_content string"
    ).repartition(4)
    parsed_df = split_files(uploads_df).pieces.select(
        "file_id", "defect", "header", F.transform("records", split_cells)
    )
    for file_id, parse_error, header, records in parsed_df.collect():
        expected_error, expected_records = files.parse_csv(texts[file_id])
        assert parse_error == expected_error, texts[file_id]
        assert parse_error or [header, *records] == expected_records, texts[file_id]


def test_csv_chunking_preserves_parse_errors_and_records(spark, tiny_csv_pieces):
    texts = make_malformed_strings(
        [
            "a",
            "b",
            "ab",
            ",",
            '"',
            '""',
            '"a"',
            "\n",
            "\n",
            "\n",
            "\r",
            "\r\n",
            chr(0xFEFF),
        ],
        3000,
        24,
    )
    uploads_df = small_table(
        spark, list(enumerate(texts)), "file_id int, file_content string"
    )
    chunks_df = split_files(uploads_df).pieces.withColumn(
        "records", F.transform("records", split_cells)
    )
    chunks_by_file = groupby(
        chunks_df.orderBy("file_id", "piece_no").collect(), lambda chunk: chunk.file_id
    )
    for text, (_, file_chunks) in zip(texts, chunks_by_file, strict=True):
        expected_error, expected_records = files.parse_csv(text)
        records = []
        for chunk in file_chunks:
            assert (chunk.defect, chunk.records_before) == (
                expected_error,
                len(records),
            ), text
            records += chunk.records
        assert expected_error or ([chunk.header, *records], chunk.n_records) == (
            expected_records,
            len(records),
        ), text
