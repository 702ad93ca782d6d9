"""Check queries that cannot be expressed in SQL against brute-force reference implementations."""

from functools import cache

import pytest

from tacholab.cli import get_named_queries
from tests.ahead import prefetch_query_results
from tests.brute_force import files, pricing, rhythm, waveforms
from tests.compare import assert_same_rows

QUERIES_BY_REFERENCE = {
    files.listing_file_results: [
        "validate_listing_files",
        "read_listings_csv",
        "load_and_clean_files",
    ],
    files.signal_file_results: [
        "infer_sampling_rate",
        "read_signal_csv",
        "analyze_csv_uploads",
    ],
    files.wfdb_results: [
        "validate_wfdb_records",
        "ingest_wfdb",
        "analyze_wfdb_uploads",
        "lead_two_rhythm_report",
    ],
    rhythm.monitor_results: [
        "rr_spectrum",
        "lf_hf_ratio",
        "hrv_windows",
        "record_features",
    ],
    pricing.model_results: [
        "linear_baseline",
        "elastic_net",
        "cross_validate",
        "evaluate_model",
        "error_by_segment",
        "mispriced_listings",
        "predict_price",
        "request_drift",
        "linear_attributions",
        "sampled_attribution_importance",
    ],
    waveforms.wide_results: ["select_leads", "analyze_chosen_leads"],
    waveforms.table_results: [
        "bandpass",
        "notch",
        "preprocess_signal",
        "qrs_energy",
        "peak_candidates",
        "refine_peaks",
        "detect_qrs",
        "detector_settings_sweep",
        "lead_agreement",
        "segment_beats",
        "mean_beat",
        "beat_shape_match",
        "delineate_beats",
        "wave_bounds",
        "beat_intervals",
        "median_intervals",
        "wave_markers",
        "time_slice",
        "export_annotated_signal",
        "export_beat_intervals",
        "analyze_ecg",
        "cohort_feature_summary",
    ],
}
BRUTE_FORCE = {
    name: reference_fn
    for reference_fn, names in zip(
        map(cache, QUERIES_BY_REFERENCE), QUERIES_BY_REFERENCE.values()
    )
    for name in names
}


@pytest.fixture(scope="module")
def odd_results(request, odd_dir):
    return prefetch_query_results(request, test_on_odd_tables, odd_dir)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_on_odd_tables(odd_results, odd_dir, name):
    expected = BRUTE_FORCE[name](odd_dir)[name]
    assert expected
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", ["attribution_importance", "attribution_spread"])
def test_feature_rankings_match_reference_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        get_named_queries()[name](spark, sample_dir),
        pricing.model_results(sample_dir)[name],
    )


@pytest.mark.parametrize(
    "name",
    [
        "validate_listing_files",
        "read_listings_csv",
        "infer_sampling_rate",
        "read_signal_csv",
    ],
)
def test_matches_reference_when_files_are_split_across_tasks(
    spark, odd_dir, tiny_csv_pieces, name
):
    assert_same_rows(
        get_named_queries()[name](spark, odd_dir), BRUTE_FORCE[name](odd_dir)[name]
    )


@pytest.mark.parametrize("name", ["export_beat_intervals", "record_features"])
def test_matches_reference_without_broadcast_joins(spark, odd_dir, no_broadcasts, name):
    assert_same_rows(
        get_named_queries()[name](spark, odd_dir), BRUTE_FORCE[name](odd_dir)[name]
    )
