"""Check that queries with a reference SQL statement return the same rows as that statement."""

from importlib.resources import files

import pyarrow as pa
import pytest

from tacholab.cli import get_named_queries
from tacholab.sources.tables import SCHEMAS
from tests import odd_tables
from tests.ahead import prefetch_query_results
from tests.compare import assert_same_rows, run_sql_statement

SQL_DIR = files("tacholab.queries.sql")
QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if (SQL_DIR / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def empty_results(request, tmp_path_factory):
    data_dir = odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return prefetch_query_results(
        request, test_empty_tables_leave_only_the_rows_of_fixed_reports, data_dir
    )


@pytest.mark.parametrize("name", ["price_histogram", "category_centers"])
def test_matches_sql_when_groups_are_split_across_tasks(
    spark, odd_dir, tiny_tasks, name
):
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql_statement(name, odd_dir))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("cleaning_audit", 5),
        ("missing_summary", 22),
        ("numeric_summary", 8),
        ("iqr_bounds", 16),
        ("correlation_matrix", 64),
        ("fit_preprocessing", 17),
        ("price_histogram", 0),
        ("design_matrix", 0),
        ("load_and_clean_files", 0),
        ("merge_listing_updates", 0),
        ("record_features", 0),
        ("analyze_ecg", 0),
        ("analyze_chosen_leads", 0),
        ("request_drift", 17),
        ("analyze_wfdb_uploads", 0),
        ("analyze_csv_uploads", 0),
    ],
)
def test_empty_tables_leave_only_the_rows_of_fixed_reports(empty_results, name, n_rows):
    result = empty_results[name].result()
    assert result.num_rows == n_rows
    for field in result.schema:
        if field.type in (pa.int64(), pa.float64()):
            is_count = field.type == pa.int64() and field.name != "n_categories"
            assert set(result[field.name].to_pylist()) <= {0 if is_count else None}
