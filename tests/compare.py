"""Helpers for comparing query results row by row, ignoring row order."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacholab.queries.sql import load_statement
from tacholab.sources.tables import SCHEMAS, table_path

Rows = DataFrame | pa.Table | Sequence[dict]


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(load_statement(name)))


def assert_same_rows(
    actual: Rows, expected: Rows, absolute: float = 1e-9, relative: float = 1e-9
) -> None:
    """Assert that floats match within the tolerances and all other values, including nulls, match exactly.

    Expected rows given as dictionaries may contain extra fields and may omit null fields.
    """
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    else:
        expected = pa.Table.from_pylist(list(expected), schema)
    assert actual.num_rows == expected.num_rows

    sortable_fields = [field for field in schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field in schema:
        actual_col, expected_col = (
            actual[field.name].combine_chunks(),
            expected[field.name].combine_chunks(),
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_list(field.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"lengths differ in {field.name}"
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        actual_col, expected_col = (
            column.drop_null().to_numpy(zero_copy_only=False)
            for column in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=relative,
                atol=absolute,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)
