"""Intermediate tables in the cluster's shared checkpoint folder.

A result that several downstream steps read is materialized once as Parquet. Unlike a cache, the table survives
executor loss, supports column pruning for each reader, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tacholab.runtime.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark buffers a whole row group when reading or writing, so wide rows (many kilobytes each) use small row groups.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

Job = TypeVar("Job", bound=Callable)
Options = Mapping[str, Any] | None

_folders: dict[tuple[str, str], str] = {}
_folders_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


class BucketSpec(NamedTuple):
    """Bucketing of a table: rows are hash-partitioned by `key` into `n` buckets."""

    n: int
    key: Sequence[str]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tacholab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _folders_lock:
        if cache_key not in _folders:
            _folders[cache_key] = (
                Location(spark, parent).make_temporary_child("tacholab").path
            )
    return f"{_scoped_folder.get() or _folders[cache_key]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Intended for long-running applications."""
    with Location(spark, get_shared_folder(spark)).temporary_child(
        "tacholab"
    ) as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def frees_scratch(job: Job) -> Job:
    """Decorate a `(spark, ...)` job to run in its own scratch scope. Its result must not read an intermediate table."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **options: Any) -> Any:
        with scratch_scope(spark):
            return job(spark, *args, **options)

    return wrapper


def write_and_read_back(
    rows: DataFrame, path: str, wide: bool = False, options: Options = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Set `wide` for rows of many kilobytes each."""
    rows.write.options(**(_WIDE_ROW_OPTIONS if wide else {})).options(
        **(options or {})
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, wide: bool = False, options: Options = None
) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read them back, truncating their lineage."""
    return write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, label), wide, options
    )


@contextmanager
def successive_states(
    spark: SparkSession, options: Options = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes an iteration's next state as wide rows, then deletes the previous state."""
    parent = Location(spark, get_shared_folder(spark))

    def materialize_state(rows: DataFrame) -> DataFrame:
        with stack.pop_all():
            folder = stack.enter_context(parent.temporary_child("tacholab"))
            return write_and_read_back(
                rows, (folder / "state").path, wide=True, options=options
            )

    with ExitStack() as stack:
        yield materialize_state


def materialize_bucketed(rows: DataFrame, label: str, buckets: BucketSpec) -> DataFrame:
    """Materialize a large table with bucketing, so that joins on the bucket key do not shuffle it.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"tacholab_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets.n, *buckets.key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, label: str, buckets: BucketSpec | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates during the write, without an extra pass.

    With `buckets`, use `materialize_bucketed` instead. The aggregates then re-read the columns they need.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if buckets:
        table = materialize_bucketed(rows, label, buckets)
        return table, table.agg(*agg_exprs).first().asDict()
    observation = Observation()
    table = materialize(rows.observe(observation, *agg_exprs), label)
    return table, observation.get


def materialize_with_total(
    rows: DataFrame,
    label: str,
    amount: Column | None = None,
    buckets: BucketSpec | None = None,
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the sum of `amount`, or the row count by default."""
    table, metrics = materialize_with_metrics(
        rows, label, buckets, total=F.sum(F.lit(1) if amount is None else amount)
    )
    return table, metrics["total"] or 0
