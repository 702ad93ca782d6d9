"""Jobs that analyse ECG samples in long or wide format and export the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tacholab.operators.ecg.analysis import Analysis
from tacholab.operators.ecg.filtering import FILTERED
from tacholab.operators.ecg.leads import select_leads
from tacholab.operators.ecg.screening import Signals
from tacholab.operators.ecg.settings import EcgSettings
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import frees_scratch, materialize
from tacholab.sources.outputs import Run, publish_table, start_run
from tacholab.sources.tables import read_parquet

# Delta-encode sample indices, whose deltas are nearly all 1. Unlike Snappy, Zstandard also compresses measured doubles.
_CURVE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#sample_idx": False,
}


@frees_scratch
def analyze_recordings(
    spark: SparkSession,
    samples_path: str,
    recordings_path: str,
    output: str,
    settings: EcgSettings = EcgSettings(),
    leads: Sequence[str] | None = None,
    record_key: str | None = None,
) -> Run:
    """Analyse the selected `leads` (all by default) of every recording.

    `record_key` is the join key that identifies a recording in both tables. It defaults to `record_id`, falling back to
    `record_name`. Publishes each stage as a table (`filtered_signal`, `peaks`, `segments` and `beats`) and `features`
    as CSV. A series that cannot be analysed still appears in `features`, with the reason in `status`.
    """
    samples = read_parquet(spark, samples_path)
    recordings = read_parquet(spark, recordings_path)
    use_record_name = (
        "record_id" not in samples.columns and "record_name" in samples.columns
    )
    record_key = record_key or ("record_name" if use_record_name else "record_id")
    analysis = Analysis.of(
        Signals.screened(samples, recordings, record_key, settings, leads), settings
    )
    run = start_run(spark, output)
    run_concurrently(
        spark,
        [
            lambda: run.write_csv(
                "features",
                analysis.features(run.write_table("beats", analysis.measured_beats())),
            ),
            lambda: run.write_table(
                "filtered_signal", analysis.filtered_signal(), options=_CURVE_OPTIONS
            ),
            lambda: run.write_table(
                "peaks",
                analysis.peaks.select(*analysis.keys, "beat_index", "r_sample", "r_mv"),
            ),
            lambda: run.write_table(
                "segments", analysis.segments(), options=_CURVE_OPTIONS
            ),
        ],
    )
    run.finish()
    return run


@frees_scratch
def extract_leads(
    spark: SparkSession, wide_path: str, output: str, leads: Sequence[str]
) -> Run:
    """Publish the selected leads of wide-format recordings as a `samples` table that `analyze_recordings` accepts."""
    return publish_table(
        select_leads(read_parquet(spark, wide_path), leads), output, "samples"
    )


@frees_scratch
def analyze_wide(
    spark: SparkSession,
    wide_path: str,
    recordings_path: str,
    output: str,
    leads: Sequence[str],
    settings: EcgSettings = EcgSettings(),
) -> Run:
    """Run `write_exports` on the selected leads of wide-format recordings. Missing leads get status 'no_lead'."""
    wide_df = read_parquet(spark, wide_path)
    recordings = read_parquet(spark, recordings_path)
    samples = materialize(select_leads(wide_df, leads), "samples")
    run = start_run(spark, output)
    write_exports(
        run,
        Signals.screened(
            samples, recordings, settings=settings, leads=leads, expected=wide_df
        ),
        settings,
    )
    run.finish()
    return run


def write_exports(
    run: Run, signals: Signals, settings: EcgSettings, own_times: bool = False
) -> None:
    """Analyse the signals and write `features`, `annotated_signal` and `beat_intervals` as CSV."""
    analysis = Analysis.of(signals, settings, curves=("raw", FILTERED))
    beats = materialize(analysis.measured_beats(), "beats")
    run_concurrently(
        beats.sparkSession,
        [
            lambda: run.write_csv("features", analysis.features(beats)),
            lambda: run.write_csv(
                "annotated_signal", analysis.annotated_signal(own_times=own_times)
            ),
            lambda: run.write_csv("beat_intervals", beats.drop("baseline_mv")),
        ],
    )
