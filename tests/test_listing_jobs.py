"""Tests for listing load, audit, merge and summary behaviour not covered by the query result tests."""

import logging

import pytest
from tacholab.operators.listings.cleaning import clean_listings
from tacholab.operators.listings.columns import TEXT_RAW_COLUMNS
from tacholab.operators.schema import SchemaError
from tacholab.plans import loading
from tacholab.plans.listing_store import ListingStore
from tacholab.queries import profile as profile_queries
from tacholab.sources.listing_csv import read_raw_listings
from tacholab.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, run_sql_statement
from tests.odd_tables import HEADERS, to_csv_text, make_vehicle, write_tables


def test_folder_load_reports_rejected_files_extra_columns_and_dropped_rows(
    spark, tmp_path, caplog
):
    valid_rows = [make_vehicle(seed) for seed in range(10)]
    invalid_rows = [
        make_vehicle(20, selling_price=None),
        make_vehicle(21, selling_price="-100"),
        make_vehicle(22, model_year="3000"),
    ]
    (tmp_path / "first one.csv").write_text(
        to_csv_text(HEADERS, valid_rows + invalid_rows)
    )
    (tmp_path / "second.csv").write_text(
        to_csv_text(["Notes", *HEADERS[::-1]], valid_rows[:5])
    )
    (tmp_path / "no price.csv").write_text(to_csv_text(HEADERS[:-1], valid_rows))
    (tmp_path / "readme.txt").write_text("not a listing file")

    with caplog.at_level(logging.WARNING):
        run = loading.load_and_clean(spark, str(tmp_path), str(tmp_path / "out"))
    expected_counts = {
        "duplicate": 5,
        "bad_price": 2,
        "bad_mileage": 0,
        "bad_year": 1,
        "kept": 10,
    }
    assert run.facts() == {"n_files": 3, "n_rejected_files": 1, "rows": expected_counts}
    assert run.read_table("listings").count() == 10
    rejected = run.read_table("file_report").where("status != 'ok'").first()
    assert (rejected.file_name, rejected.missing_columns) == (
        "no price.csv",
        ["Selling_Price"],
    )
    assert "Selling_Price" in caplog.text and "Notes" in caplog.text

    assert (
        clean_listings(
            read_raw_listings(spark, str(tmp_path / "first one.csv"))
        ).count()
        == 10
    )
    with pytest.raises(
        SchemaError, match="no price.csv lacks required columns: Selling_Price"
    ):
        read_raw_listings(spark, str(tmp_path))


def test_folder_load_reports_every_file_and_writes_readable_table(spark, tmp_path):
    for seed, name in enumerate(["a.csv", "B.CSV", "_c.csv"]):
        (tmp_path / name).write_text(to_csv_text(HEADERS, [make_vehicle(seed)]))
    (tmp_path / "empty.csv").touch()
    run = loading.load_and_clean(spark, str(tmp_path), str(tmp_path / "out"))
    statuses = dict(
        run.read_table("file_report").select("file_name", "status").collect()
    )
    assert statuses == {
        "a.csv": "ok",
        "B.CSV": "ok",
        "_c.csv": "ok",
        "empty.csv": "empty",
    }
    assert clean_listings(read_raw_listings(spark, run.path("listings"))).count() == 3


@pytest.mark.parametrize("name", ["absent", "absent.parquet"])
def test_missing_input_error_includes_path(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        loading.load_and_clean(spark, str(tmp_path / name), str(tmp_path / "out"))


def test_missing_columns_raise_and_extra_columns_warn(spark, odd_dir, caplog):
    raw_df = read_table(spark, odd_dir, "listings")
    with pytest.raises(SchemaError, match="make, selling_price"):
        clean_listings(raw_df.drop("selling_price").withColumnRenamed("make", "Make"))
    assert "notes" in clean_listings(raw_df.withColumn("notes", raw_df.color)).columns
    assert "notes" in caplog.text


def test_audit_quarantines_every_dropped_row_unchanged(spark, odd_dir, tmp_path):
    run = loading.audit_cleaning(spark, table_path(odd_dir, "listings"), str(tmp_path))
    assert_same_rows(
        run.read_table("quarantine"), run_sql_statement("quarantined_listings", odd_dir)
    )


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    listings_df = read_table(spark, odd_dir, "listings")
    updates_df = read_table(spark, odd_dir, "listing_updates")
    for batch_df in (
        updates_df.where("update_id >= 8"),
        updates_df.where("update_id < 8"),
        updates_df,
    ):
        store = ListingStore(spark, str(tmp_path))
        store.start_from(listings_df)
        store.merge(batch_df)
    assert_same_rows(
        store.listings(), run_sql_statement("merge_listing_updates", odd_dir)
    )


def assert_rank_within(values, estimate, quantile, relative_error):
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approximate_quartiles_are_within_rank_error(spark, sample_dir):
    columns = (
        run_sql_statement("numeric_values", sample_dir)
        .to_pandas()
        .dropna()
        .groupby("column_name")["x"]
    )
    rows = profile_queries.approx_numeric_quartiles(spark, sample_dir).collect()
    assert len(rows) == 24
    for name, quartile, n, estimate in rows:
        assert n == len(columns.get_group(name))
        assert_rank_within(columns.get_group(name), estimate, quartile / 4, 0.001)


def test_approximate_medians_are_within_rank_error(spark, sample_dir):
    groups = (
        run_sql_statement("category_prices", sample_dir)
        .to_pandas()
        .groupby(["grouped_by", "category"])["selling_price"]
    )
    rows = profile_queries.approx_price_by_category(spark, sample_dir).collect()
    assert {row[:2] for row in rows} == {
        key for key in groups.groups if key[0] in TEXT_RAW_COLUMNS
    }
    for row in rows:
        prices = groups.get_group(row[:2])
        assert (row.n, row.mean_price) == (len(prices), pytest.approx(prices.mean()))
        assert_rank_within(prices, row.median_estimate, 0.5, 0.005)
