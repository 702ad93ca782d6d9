"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tacholab.cli import get_named_queries


def get_executed_plan(spark, data_dir, query_name, capsys):
    result_df = get_named_queries()[query_name](spark, data_dir)
    result_df.collect()
    result_df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["price_density", "correlation_matrix", "lf_hf_ratio"])
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(spark, sample_dir, name, capsys):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        get_executed_plan(spark, sample_dir, name, capsys),
    )


def test_lead_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    assert "PushedFilters: [In(lead_name, [I,II])]" in get_executed_plan(
        spark, sample_dir, "derive_limb_leads", capsys
    )


def test_beat_annotations_are_scanned_once(spark, sample_dir, capsys):
    plan = get_executed_plan(spark, sample_dir, "hrv_time", capsys)
    assert plan.count("ReadSchema: struct<record_id:bigint,r_sample:bigint>") == 1
