"""Tests for the command-line interface."""

import pytest

from tacholab import cli
from tacholab.operators.ecg.settings import Band, Detector, EcgSettings, IntervalLimits
from tacholab.plans import ecg_analysis
from tacholab.sources.outputs import get_latest_finished_run
from tacholab.sources.tables import table_path
from tacholab.streaming.listings import ListingFileIngestionJob
from tests.odd_tables import HEADERS, to_csv_text, make_vehicle


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)


def test_train_price_and_explain_end_to_end_from_csv(spark, odd_dir, tmp_path, capsys):
    data_path, model_dir, prices_dir = (
        str(tmp_path / name) for name in ("stock.csv", "model", "prices")
    )
    (tmp_path / "stock.csv").write_text(
        to_csv_text(HEADERS, [make_vehicle(seed) for seed in range(200)])
    )
    cli.main(["train", "--data", data_path, "--output", model_dir, "--families"])
    cli.main(
        [
            "price",
            "--requests",
            table_path(odd_dir, "price_requests"),
            "--model",
            model_dir,
            "--output",
            prices_dir,
        ]
    )
    assert capsys.readouterr().out.split() == [
        f"{model_dir}/run-00000001",
        f"{prices_dir}/run-00000001",
    ]
    assert (
        get_latest_finished_run(spark, model_dir).read_json("metrics.json")["r2"] > 0.85
    )
    assert get_latest_finished_run(spark, prices_dir).read_table("prices").count() == 14

    cli.main(
        [
            "explain",
            "--data",
            data_path,
            "--model",
            model_dir,
            "--output",
            f"{tmp_path}/why",
            "--sample",
            "20",
        ]
    )
    top_feature = (
        get_latest_finished_run(spark, f"{tmp_path}/why")
        .read_table("attribution_importance")
        .where("place = 1")
        .first()
    )
    assert (top_feature.feature, top_feature.n_explained) == ("num__vehicle_age", 20)


def test_query_command_prints_named_query_results(odd_dir, capsys):
    cli.main(["query", "validate_wfdb_records", "--data-dir", odd_dir])
    assert "truncated" in capsys.readouterr().out


def test_streams_listing_files_from_subdirectories(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    for day, seeds in (("monday", range(4)), ("tuesday", range(2, 7))):
        (tmp_path / "inbox" / day).mkdir(parents=True)
        (tmp_path / "inbox" / day / "stock.csv").write_text(
            to_csv_text(HEADERS, [make_vehicle(seed) for seed in seeds])
        )
    cli.main(
        [
            "stream-listing-files",
            "--source",
            str(tmp_path / "inbox"),
            "--store",
            store_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert ListingFileIngestionJob(spark, store_dir).result().count() == 7


def test_ecg_options_are_passed_to_job(monkeypatch):
    calls = []
    monkeypatch.setattr(
        ecg_analysis,
        "analyze_recordings",
        lambda *args, leads, **_: calls.append((args[-1], leads)),
    )
    base_args = "--samples s --recordings r --output o --leads II V5"
    cli.main(
        f"analyze-ecg {base_args} --band.order 3 --detector.threshold 0.3 --limits.pr_ms 90 250".split()
    )
    limits = IntervalLimits(pr_ms=(90, 250))
    assert calls == [
        (
            EcgSettings(Band(order=3), detector=Detector(threshold=0.3), limits=limits),
            ["II", "V5"],
        )
    ]


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "profile",
                "--data",
                str(tmp_path / "absent.csv"),
                "--output",
                str(tmp_path),
            ]
        )
    assert exc_info.value.code == 1 and "absent.csv" in capsys.readouterr().err
