"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tacholab.operators.ecg.settings import EcgSettings
from tacholab.operators.listings.columns import CURRENT_YEAR
from tacholab.operators.pricing.model import DEFAULT_PARAMS
from tacholab.operators.pricing.search import QUICK_SPACES, SPACES
from tacholab.operators.pricing.split import N_FOLDS, SEED, TEST_FRACTION
from tacholab.operators.pricing.tuning import TUNED_FAMILIES, Search
from tacholab.plans import (
    business,
    ecg_analysis,
    ecg_uploads,
    loading,
    market_run,
    profiling,
    scoring,
    training,
)
from tacholab.plans.ecg_ingest import ingest_recordings
from tacholab.plans.explanation import explain_model
from tacholab.plans.listing_store import ListingStore
from tacholab.plans.reconciliation import reconcile_folder
from tacholab.plans.refresh import refresh_model
from tacholab.plans.searching import search_settings
from tacholab.queries import (
    listings,
    market,
    pricing,
    profile,
    rhythm,
    uploads,
    waveforms,
)
from tacholab.runtime.session import start_session
from tacholab.sources import listing_csv, wfdb
from tacholab.sources.outputs import Run, publish_table
from tacholab.sources.tables import read_parquet, stream_table
from tacholab.sources.uploads import is_parquet
from tacholab.streaming.ecg import (
    BeatDetectionJob,
    MinuteHeartRateJob,
    WfdbIngestionJob,
)
from tacholab.streaming.folders import FolderWatcher
from tacholab.streaming.job import StreamJob
from tacholab.streaming.listings import (
    DailyPricesJob,
    ListingFileIngestionJob,
    PricePredictionJob,
    StockByMakeJob,
)

Job = Callable[[SparkSession, Namespace], Run | DataFrame | None]
Option = Callable[[ArgumentParser], object]

_JOBS: dict[str, tuple[Job, Sequence[Option]]] = {}
_RAW_FILE_SUFFIXES = {
    "listing_files": listing_csv.SUFFIXES,
    "ecg_record_files": wfdb.SUFFIXES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its output path or the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.job(start_session(f"tacholab {options.command}"), options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"error: {error}\n")
    if isinstance(result, Run):
        print(result.folder.path)
    elif result is not None:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tacholab",
        description="Used-vehicle market analytics and ECG analysis on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `tacholab.queries` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in (listings, profile, market, pricing, waveforms, rhythm, uploads)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _path(flag: str, help_text: str) -> Option:
    return _option(flag, help_text, required=True, metavar="PATH")


def _build_ecg_options(
    defaults: EcgSettings = EcgSettings(), only: str | None = None
) -> list[Option]:
    """Build one CLI option per ECG setting, such as `--band.low_hz`."""
    return [
        (
            _option(
                f"--{group}.{name}",
                "lower and upper limit",
                default=value,
                type=float,
                nargs=2,
                metavar="MS",
            )
            if isinstance(value, tuple)
            else _option(
                f"--{group}.{name}",
                f"{group} setting",
                default=value,
                type=type(value),
                metavar="X",
            )
        )
        for group, values in asdict(defaults).items()
        if only in (None, group)
        for name, value in values.items()
    ]


def _parse_ecg_settings(options: Namespace) -> EcgSettings:
    overrides: dict[str, dict] = {}
    for flag, value in vars(options).items():
        group, dot, name = flag.partition(".")
        if dot:
            overrides.setdefault(group, {})[name] = (
                tuple(value) if isinstance(value, list) else value
            )
    defaults = EcgSettings()
    return replace(
        defaults,
        **{
            group: replace(getattr(defaults, group), **values)
            for group, values in overrides.items()
        },
    )


def _search(options: Namespace) -> Search:
    spaces = QUICK_SPACES if options.quick else SPACES
    return Search(
        tuple(options.families),
        options.trials,
        options.guided,
        spaces,
        options.seed,
        options.trials_per_fit,
    )


def _build_tree_options(family: str) -> list[Option]:
    defaults = DEFAULT_PARAMS[family].items()
    return [
        _option(
            f"--{name.replace('_', '-')}", "setting", default=value, type=type(value)
        )
        for name, value in defaults
    ]


def _train_trees(spark: SparkSession, options: Namespace, family: str) -> Run:
    params = {name: getattr(options, name) for name in DEFAULT_PARAMS[family]}
    return training.train_trees(
        spark,
        options.data,
        options.output,
        family,
        params,
        options.seed,
        options.test_share,
        options.current_year,
    )


def _run_streaming_job(job: StreamJob, table: str, options: Namespace) -> DataFrame:
    if table in _RAW_FILE_SUFFIXES and not is_parquet(
        job.spark, options.source, _RAW_FILE_SUFFIXES[table]
    ):
        FolderWatcher(
            job, options.source, _RAW_FILE_SUFFIXES[table], options.files_per_batch
        ).run(options.interval)
    else:
        job.run(
            stream_table(job.spark, options.source, table, options.files_per_batch),
            options.interval,
        )
    return job.result()


_DATA = _path(
    "--data", "raw listings: a Parquet table, a CSV file or a folder of CSV files"
)
_FILES = _path("--files", "a folder of files, or a Parquet table with one row per file")
_FOLDER = _path("--folder", "a folder of loose files")
_OUTPUT = _path("--output", "the folder under which the run is published")
_MODEL = _path("--model", "the output folder of a training run")
_RECORDINGS = _path("--recordings", "the Parquet catalogue of recordings")
_STORE = _path("--store", "the folder that holds the job's tables and checkpoints")
_YEAR = _option(
    "--current-year",
    "the year from which ages are counted",
    type=int,
    default=CURRENT_YEAR,
)
_REQUESTS = _path("--requests", "the Parquet table of vehicles to price")
_WIDE_TABLE = _path(
    "--wide", "the Parquet table of recordings with one column per lead"
)
_LEADS = _option("--leads", "analyse only these leads", nargs="+", metavar="LEAD")
_REQUIRED_LEADS = _option(
    "--leads",
    "the leads to take, such as I II aVR",
    nargs="+",
    required=True,
    metavar="LEAD",
)
_TEST_FRACTION = _option(
    "--test-share",
    "the share of listings held out for testing",
    type=float,
    default=TEST_FRACTION,
)
_SEED = _option(
    "--seed", "draws the split, the folds and the trials", type=int, default=SEED
)
_CSV_TIMING_OPTIONS = (
    _option("--time-column", "the header of the column of seconds"),
    _option("--fs-hz", "the sampling rate, instead of inferring it", type=float),
)
_TUNING_OPTIONS = (
    _SEED,
    _option(
        "--trials",
        "settings tried per model family",
        type=int,
        default=Search().n_trials,
    ),
    _option(
        "--trials-per-fit",
        "trials that differ only in tree count",
        type=int,
        default=Search().trials_per_fit,
    ),
    _option("--folds", "cross-validation folds", type=int, default=N_FOLDS),
    _option(
        "--families",
        "the families to tune",
        nargs="*",
        choices=TUNED_FAMILIES,
        default=TUNED_FAMILIES,
    ),
    _option(
        "--guided",
        "choose each trial from the scores of the earlier ones",
        action="store_true",
    ),
    _option("--quick", "search only small, shallow ensembles", action="store_true"),
)
_STREAM_OPTIONS = (
    _path("--source", "the folder into which new files arrive"),
    _STORE,
    _option(
        "--interval",
        "keep running with a batch every, say, '1 minute'; otherwise stop when caught up",
    ),
    _option(
        "--files-per-batch",
        "the most files taken into one batch",
        type=int,
        default=1000,
    ),
)


@_command(
    "query",
    _option(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="NAME",
    ),
    _path("--data-dir", "the folder of standard Parquet tables"),
    _option(
        "--output",
        "publish the whole result here instead of showing its first rows",
        metavar="PATH",
    ),
)
def _query(spark: SparkSession, options: Namespace) -> Run | DataFrame:
    """Run a named query."""
    result_df = get_named_queries()[options.name](spark, options.data_dir)
    return (
        publish_table(result_df, options.output, options.name)
        if options.output
        else result_df
    )


@_command("load-listings", _FILES, _OUTPUT, _YEAR)
def _load_listings(spark: SparkSession, options: Namespace) -> Run:
    """Validate dealers' CSV files and write the clean listings."""
    return loading.load_and_clean(
        spark, options.files, options.output, options.current_year
    )


@_command("load-export", _path("--file", "one CSV file of any size"), _OUTPUT, _YEAR)
def _load_export(spark: SparkSession, options: Namespace) -> Run:
    """Validate and clean a single CSV file, preserving record numbers."""
    return loading.load_export(
        spark, options.file, options.output, options.current_year
    )


@_command(
    "reconcile",
    _FOLDER,
    _OUTPUT,
    _option(
        "--id-pattern",
        "a regular expression whose first group is the id in a file's name",
    ),
    _option(
        "--stream-store",
        "also update the streaming load kept here, and compare the two",
        metavar="PATH",
    ),
    _YEAR,
)
def _reconcile(spark: SparkSession, options: Namespace) -> Run:
    """Reconcile all files and records in a folder of dealer uploads."""
    return reconcile_folder(
        spark,
        options.folder,
        options.output,
        options.id_pattern,
        options.stream_store,
        options.current_year,
    )


@_command("audit-listings", _DATA, _OUTPUT, _YEAR)
def _audit_listings(spark: SparkSession, options: Namespace) -> Run:
    """Count and quarantine the listings dropped during cleaning."""
    return loading.audit_cleaning(
        spark, options.data, options.output, options.current_year
    )


@_command(
    "merge-updates",
    _DATA,
    _path("--updates", "the Parquet table of changes"),
    _STORE,
    _option("--batches", "the number of commits", type=int, default=1),
)
def _merge_updates(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge updates into the listing store, using the given data as the initial snapshot."""
    store = ListingStore(spark, options.store)
    store.start_from(listing_csv.read_raw_listings(spark, options.data))
    store.merge_backlog(read_parquet(spark, options.updates), options.batches)
    return store.listings()


@_command("profile", _DATA, _OUTPUT, _YEAR)
def _profile(spark: SparkSession, options: Namespace) -> Run:
    """Profile the listings and write a summary and the chart data tables."""
    return profiling.profile_listings(
        spark, options.data, options.output, options.current_year
    )


@_command("train", _DATA, _OUTPUT, *_TUNING_OPTIONS, _TEST_FRACTION, _YEAR)
def _train(spark: SparkSession, options: Namespace) -> Run:
    """Train and tune the price models and save the best."""
    return training.train_models(
        spark,
        options.data,
        options.output,
        _search(options),
        options.folds,
        options.current_year,
        options.test_share,
    )


@_command(
    "search",
    _DATA,
    _path(
        "--store",
        "the folder that keeps the scores, the refitted models and the table of trials",
    ),
    *_TUNING_OPTIONS,
    _option("--max-new-fits", "stop after so many fits per family", type=int),
    _TEST_FRACTION,
    _YEAR,
)
def _search_settings(spark: SparkSession, options: Namespace) -> Run | None:
    """Tune hyperparameters and save the best model of each family; rerun to resume."""
    search = replace(_search(options), max_new_fits=options.max_new_fits)
    return search_settings(
        spark,
        options.data,
        options.store,
        search,
        options.folds,
        options.test_share,
        options.current_year,
    )


@_command(
    "train-forest",
    _DATA,
    _OUTPUT,
    *_build_tree_options("random_forest"),
    _SEED,
    _TEST_FRACTION,
    _YEAR,
)
def _train_forest(spark: SparkSession, options: Namespace) -> Run:
    """Fit and save a random forest, with a table of its nodes."""
    return _train_trees(spark, options, "random_forest")


@_command(
    "train-boosted",
    _DATA,
    _OUTPUT,
    *_build_tree_options("boosted_trees"),
    _SEED,
    _TEST_FRACTION,
    _YEAR,
)
def _train_boosted(spark: SparkSession, options: Namespace) -> Run:
    """Fit and save a gradient-boosted tree model, with a table of its nodes."""
    return _train_trees(spark, options, "boosted_trees")


@_command(
    "refresh",
    _path("--store", "the store that merge-updates keeps"),
    _MODEL,
    _OUTPUT,
    _YEAR,
)
def _refresh(spark: SparkSession, options: Namespace) -> Run:
    """Refit a saved model on the merged listings, and replace it if the new one is better."""
    return refresh_model(
        spark, options.store, options.model, options.output, options.current_year
    )


@_command("drift", _DATA, _REQUESTS, _OUTPUT, _TEST_FRACTION, _SEED, _YEAR)
def _drift(spark: SparkSession, options: Namespace) -> Run:
    """Report data drift between the training set and the price requests."""
    raw_df = listing_csv.read_raw_listings(spark, options.data)
    requests_df = read_parquet(spark, options.requests)
    drift_df = scoring.request_drift(
        raw_df, requests_df, options.test_share, options.seed, options.current_year
    )
    return publish_table(drift_df, options.output, "drift")


@_command(
    "explain",
    _DATA,
    _MODEL,
    _OUTPUT,
    _option("--sample", "explain only so many test rows", type=int),
    _YEAR,
)
def _explain(spark: SparkSession, options: Namespace) -> Run:
    """Compute feature contributions for a saved model's test set predictions."""
    return explain_model(
        spark,
        options.data,
        options.model,
        options.output,
        options.sample,
        options.current_year,
    )


@_command("business", _DATA, _MODEL, _OUTPUT, _YEAR)
def _business(spark: SparkSession, options: Namespace) -> Run:
    """Answer the seven business questions."""
    return business.answer_questions(
        spark, options.data, options.model, options.output, options.current_year
    )


@_command("market-run", _DATA, _OUTPUT, *_TUNING_OPTIONS, _YEAR)
def _market_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run profiling, training and reporting end to end; rerun to resume."""
    return market_run.run_market_analysis(
        spark,
        options.data,
        options.output,
        _search(options),
        options.folds,
        options.current_year,
    )


@_command("price", _REQUESTS, _MODEL, _OUTPUT, _YEAR)
def _price(spark: SparkSession, options: Namespace) -> Run:
    """Predict vehicle prices with a saved model."""
    return scoring.price_requests(
        spark, options.requests, options.model, options.output, options.current_year
    )


@_command(
    "analyze-ecg",
    _path("--samples", "the Parquet table of samples"),
    _RECORDINGS,
    _OUTPUT,
    _LEADS,
    _option(
        "--record-key",
        "the column that names a recording, if neither record_id nor record_name",
    ),
    *_build_ecg_options(),
)
def _analyze_ecg(spark: SparkSession, options: Namespace) -> Run:
    """Analyse the recordings in a table of samples."""
    paths = (options.samples, options.recordings, options.output)
    return ecg_analysis.analyze_recordings(
        spark,
        *paths,
        _parse_ecg_settings(options),
        leads=options.leads,
        record_key=options.record_key,
    )


@_command("select-leads", _WIDE_TABLE, _OUTPUT, _REQUIRED_LEADS)
def _select_leads(spark: SparkSession, options: Namespace) -> Run:
    """Unpivot the selected lead columns of wide-format recordings into a table of samples."""
    return ecg_analysis.extract_leads(
        spark, options.wide, options.output, options.leads
    )


@_command(
    "analyze-wide",
    _WIDE_TABLE,
    _RECORDINGS,
    _OUTPUT,
    _REQUIRED_LEADS,
    *_build_ecg_options(),
)
def _analyze_wide(spark: SparkSession, options: Namespace) -> Run:
    """Analyse the selected leads of wide-format recordings and export the results as CSV."""
    paths = (options.wide, options.recordings, options.output)
    return ecg_analysis.analyze_wide(
        spark, *paths, options.leads, _parse_ecg_settings(options)
    )


@_command("ingest-wfdb", _FILES, _OUTPUT)
def _ingest_wfdb(spark: SparkSession, options: Namespace) -> Run:
    """Decode WFDB recordings into a table of samples."""
    return ecg_uploads.ingest_wfdb(spark, options.files, options.output)


@_command(
    "ingest-recordings",
    _FOLDER,
    _OUTPUT,
    *_CSV_TIMING_OPTIONS,
    _option(
        "--stated-rates",
        "a Parquet table of the CSV files' file_name and stated_fs_hz",
        metavar="PATH",
    ),
)
def _ingest_recordings(spark: SparkSession, options: Namespace) -> Run:
    """Load WFDB and CSV recordings of any size into a table of samples, with a per-second summary."""
    rates_df = (
        read_parquet(spark, options.stated_rates) if options.stated_rates else None
    )
    return ingest_recordings(
        spark,
        options.folder,
        options.output,
        options.time_column,
        options.fs_hz,
        rates_df,
    )


@_command("analyze-wfdb", _FILES, _OUTPUT, _LEADS, *_build_ecg_options())
def _analyze_wfdb(spark: SparkSession, options: Namespace) -> Run:
    """Analyse WFDB recordings and export the results as CSV."""
    return ecg_uploads.analyze_wfdb(
        spark,
        options.files,
        options.output,
        _parse_ecg_settings(options),
        options.leads,
    )


@_command(
    "analyze-csv",
    _FILES,
    _OUTPUT,
    _LEADS,
    *_CSV_TIMING_OPTIONS,
    *_build_ecg_options(),
)
def _analyze_csv(spark: SparkSession, options: Namespace) -> Run:
    """Analyse signal CSV files and export the results as CSV."""
    return ecg_uploads.analyze_csv(
        spark,
        options.files,
        options.output,
        _parse_ecg_settings(options),
        options.time_column,
        options.fs_hz,
        options.leads,
    )


@_command(
    "rhythm-report",
    _FILES,
    _OUTPUT,
    _option("--lead", "the lead to analyse", default="II"),
    *_build_ecg_options(ecg_uploads.RHYTHM_REPORT_SETTINGS),
)
def _rhythm_report(spark: SparkSession, options: Namespace) -> Run:
    """Report heart rate and variability from one lead of each WFDB recording."""
    report_df = ecg_uploads.rhythm_report(
        spark, options.files, options.lead, _parse_ecg_settings(options)
    )
    return publish_table(report_df, options.output, "rhythm_report")


@_command("stream-listing-files", *_STREAM_OPTIONS, _YEAR)
def _stream_listing_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate and append listings from incoming CSV files."""
    return _run_streaming_job(
        ListingFileIngestionJob(spark, options.store, options.current_year),
        "listing_files",
        options,
    )


@_command("stream-daily-prices", *_STREAM_OPTIONS, _YEAR)
def _stream_daily_prices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Aggregate incoming listings by day and make."""
    return _run_streaming_job(
        DailyPricesJob(spark, options.store, options.current_year), "listings", options
    )


@_command("stream-stock", *_STREAM_OPTIONS, _DATA, _YEAR)
def _stream_stock(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track stock by make as updates to the given listings arrive."""
    initial_df = listing_csv.read_raw_listings(spark, options.data)
    return _run_streaming_job(
        StockByMakeJob(spark, options.store, initial_df, options.current_year),
        "listing_updates",
        options,
    )


@_command("stream-prices", *_STREAM_OPTIONS, _MODEL, _YEAR)
def _stream_prices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each incoming price request exactly once."""
    return _run_streaming_job(
        PricePredictionJob(spark, options.store, options.model, options.current_year),
        "price_requests",
        options,
    )


@_command("stream-wfdb", *_STREAM_OPTIONS, *_build_ecg_options())
def _stream_wfdb(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update ECG features as WFDB recordings arrive."""
    return _run_streaming_job(
        WfdbIngestionJob(spark, options.store, _parse_ecg_settings(options)),
        "ecg_record_files",
        options,
    )


@_command("stream-beats", *_STREAM_OPTIONS, _RECORDINGS, *_build_ecg_options())
def _stream_beats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the detected peaks of each series as samples arrive."""
    recordings_df = read_parquet(spark, options.recordings)
    return _run_streaming_job(
        BeatDetectionJob(
            spark, options.store, recordings_df, _parse_ecg_settings(options)
        ),
        "ecg_samples",
        options,
    )


@_command(
    "stream-heart-rate",
    *_STREAM_OPTIONS,
    _RECORDINGS,
    *_build_ecg_options(only="rhythm"),
)
def _stream_heart_rate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the heart rate per monitor and minute as beat events arrive."""
    job = MinuteHeartRateJob(
        spark,
        options.store,
        read_parquet(spark, options.recordings),
        _parse_ecg_settings(options).rhythm,
    )
    return _run_streaming_job(job, "monitor_beats", options)
