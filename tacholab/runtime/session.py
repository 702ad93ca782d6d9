"""The Spark session for command-line jobs, and cloned sessions for steps that need config overrides."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Folds, trials and streaming batches repeat the same plans; a larger cache lets them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression more than doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Waveforms compress to about a byte per sample, so the default 4 MB minimum split would hold millions of rows.
    "spark.sql.files.openCostInBytes": "256k",
}
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def start_session(
    app_name: str, master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without `master`, the choice of cluster and its sizing are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with shuffle file cleanup after each action, for steps that materialize their results.

    `spark` and its concurrent queries are not affected. If `spark` already sets the cleanup option explicitly, that
    value takes precedence and the session is returned unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return spark
    return _clone_session(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind `df`, and every DataFrame derived from the result, to a session from `create_shuffle_cleanup_session`."""
    return _transfer_to_session(df, create_shuffle_cleanup_session(df.sparkSession))


def with_small_batches(df: DataFrame) -> DataFrame:
    """Like `with_shuffle_cleanup`, but rows of about a megabyte are read and sent to Python one at a time.

    Python processes one row while the next is read, and neither side has to grow and copy buffers for a large batch.
    """
    spark = df.sparkSession
    cleanup_conf = {
        SHUFFLE_CLEANUP_SETTING: spark.conf.get(SHUFFLE_CLEANUP_SETTING, "true")
    }
    return _transfer_to_session(
        df, _clone_session(spark, _SMALL_BATCH_SETTINGS | cleanup_conf)
    )


def with_shuffle_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Bind `df` to a cloned session with `n_partitions` shuffle partitions, unless it already has enough parallelism.

    Unlike `repartition`, this preserves map-side partial aggregation before the shuffle.
    """
    spark = df.sparkSession
    if n_partitions <= min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    ):
        return df
    overrides = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _transfer_to_session(df, _clone_session(spark, overrides))


def without_file_packing(table: DataFrame) -> DataFrame:
    """Reload a materialized Parquet table in a cloned session that never packs multiple files into one partition."""
    spark = table.sparkSession
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cloned_session = _clone_session(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
    return cloned_session.read.schema(table.schema).parquet(*table.inputFiles())


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Application-wide configs cannot be set here, but they already apply to every session.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _transfer_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    if target_session is spark:
        return df
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
