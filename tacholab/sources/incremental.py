"""Parquet tables that are updated incrementally, one batch of changes at a time.

A commit writes only its own rows, as a run (see `tacholab.sources.outputs`), and its marker lists the runs that now
make up the table. A partial commit is therefore invisible to readers, and a replayed streaming batch is detected by
its id. Small runs are compacted periodically to keep the list short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tacholab.operators.ordered import with_row_index
from tacholab.operators.reshape import union_all
from tacholab.runtime.scratch import materialize_with_total
from tacholab.runtime.storage import Location
from tacholab.sources.outputs import Run, list_runs, get_latest_finished_run, start_run

_MAX_SEGMENTS = 16
# Scans skip whole Parquet pages of this many rows. One key range is pushed down for every few pages, up to a limit.
_PAGE_ROWS = 1024
_PAGES_PER_RANGE = 4
_MAX_RANGES = 2048
# Ranges that each cover more leading keys than this prune almost no pages, and cost more to evaluate than they save.
# Such a lookup falls back to a few ranges.
_KEYS_PER_RANGE = 4
_FEW_RANGES = 8
# So does a lookup of more than this fraction of the rows: a large predicate costs far more per row than reading it.
_SPARSE_FRACTION = 1 / 64
_ROWS = "rows"


class AppendTable:
    """An append-only table. Files are sorted by `key`, so that lookups can skip most of the data."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = f"{schema}, is_removal boolean, commit_name string"

    def exists(self) -> bool:
        return get_latest_finished_run(self._spark, self._path) is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the streaming batch with this id has been committed."""
        return batch_id <= self._state()["batch_id"]

    def read(self) -> DataFrame:
        return self._current(lambda rows: rows)

    def lookup(
        self, lookup_df: DataFrame, onwards: str | None = None, rows_per_key: int = 1
    ) -> DataFrame:
        """Return the rows that match a row of `lookup_df`, whose columns must be a prefix of the table's key.

        Pass the last of those columns as `onwards` to match it with `>=` instead of `=`. The requested range for each
        leading key is pushed down to the scan, which reads only the matching pages regardless of table size.
        `rows_per_key` estimates how many rows a key can match. It is a performance hint and does not affect the result.
        """
        equality_columns = [name for name in lookup_df.columns if name != onwards]
        # Materialize the keys so their size is known: Spark can broadcast a few, or split skewed partitions for many.
        keys, n_keys = materialize_with_total(lookup_df.dropna().distinct(), "keys")
        n_rows = sum(segment["n_rows"] for segment in self._state()["segments"])
        n_ranges = min(n_rows // _PAGE_ROWS // _PAGES_PER_RANGE, n_keys, _MAX_RANGES)
        if n_keys * rows_per_key > _SPARSE_FRACTION * n_rows:
            n_ranges = min(n_ranges, _FEW_RANGES)
        in_range = (
            _build_range_predicate(
                _ranges(keys, n_keys, n_ranges), lookup_df.columns, equality_columns
            )
            if n_ranges
            else str(n_keys > 0)
        )

        keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
        join_conditions = [
            f"{name} {'=' if name in equality_columns else '>='} wanted_{name}"
            for name in lookup_df.columns
        ]
        return self._current(
            lambda rows: rows.where(in_range).join(
                keys, F.expr(" AND ".join(join_conditions)), "left_semi"
            )
        )

    def commit(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add rows atomically, unless they belong to a streaming batch that has already been committed."""
        self._commit(
            rows.select(*self._columns, F.lit(False).alias("is_removal")), batch_id
        )

    def _state(self) -> dict[str, Any]:
        run = get_latest_finished_run(self._spark, self._path)
        return run.facts() if run else {"batch_id": -1, "segments": []}

    def _scan(self, segments: Sequence[dict[str, Any]]) -> DataFrame:
        paths = [
            Run(Location(self._spark, self._path), segment["run"]).path(_ROWS)
            for segment in segments
        ]
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _current(self, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return narrow(self._scan(self._state()["segments"])).select(*self._columns)

    def _folded(self, changes: DataFrame) -> DataFrame:
        return changes

    def _commit(self, changes: DataFrame, batch_id: int | None) -> None:
        state = self._state()
        run = start_run(self._spark, self._path)
        if batch_id is not None and batch_id <= state["batch_id"]:
            return
        segments, changes = state["segments"], changes.withColumn(
            "commit_name", F.lit(run.name)
        )
        if len(segments) >= _MAX_SEGMENTS:
            # Compacting a segment only once the newer ones add up to its size keeps write amplification logarithmic.
            sizes = [segment["n_rows"] for segment in segments]
            start = next(
                (
                    i
                    for i in range(len(segments) - 2)
                    if sizes[i] <= sum(sizes[i + 1 :])
                ),
                len(segments) - 2,
            )
            segments, changes = segments[:start], self._folded(
                self._scan(segments[start:]).unionByName(changes)
            )
        observation = Observation()
        sorted_df = changes.observe(
            observation, F.count("*").alias("n_rows")
        ).sortWithinPartitions(*self._key)
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            run.path(_ROWS)
        )
        run.finish(
            batch_id=state["batch_id"] if batch_id is None else batch_id,
            segments=[*segments, {"run": run.name, **observation.get}],
        )


class KeyedTable(AppendTable):
    """A table with one row per `key`. Commits upsert rows by key."""

    def replace_groups(
        self,
        group_keys: DataFrame,
        rows: DataFrame,
        batch_id: int | None = None,
        onwards: str | None = None,
    ) -> None:
        """Replace all rows matching `group_keys` (as in `lookup`) with `rows`. Only the changes are written."""
        existing_df = self.lookup(group_keys, onwards)
        deletes = existing_df.select(*self._key).join(
            rows.select(*self._key), self._key, "left_anti"
        )
        upserts = (
            rows.select(*self._columns)
            .subtract(existing_df)
            .withColumn("is_removal", F.lit(False))
        )
        self._commit(
            union_all([upserts, deletes.withColumn("is_removal", F.lit(True))]),
            batch_id,
        )

    def _current(self, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge segments on read. The oldest, usually by far the largest, is only anti-joined against newer keys."""
        segments = self._state()["segments"]
        rows = narrow(self._scan(segments[:1]))
        if len(segments) > 1:
            changes = narrow(self._scan(segments[1:]))
            unchanged_df = rows.join(changes.select(*self._key), self._key, "left_anti")
            rows = unchanged_df.unionByName(
                self._folded(changes) if len(segments) > 2 else changes
            )
        return rows.where(~F.col("is_removal")).select(*self._columns)

    def _folded(self, changes: DataFrame) -> DataFrame:
        payload = F.struct(*(name for name in changes.columns if name not in self._key))
        return (
            changes.groupBy(*self._key)
            .agg(F.max_by(payload, "commit_name").alias("last"))
            .select(*self._key, "last.*")
        )


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders the table no longer references, for a retention policy to delete once their readers finish."""
    latest_run = get_latest_finished_run(spark, path)
    if latest_run is None:
        return []
    live_runs = {segment["run"] for segment in latest_run.facts()["segments"]}
    return [
        run.folder.path
        for run in list_runs(spark, path)
        if run.name < latest_run.name and run.name not in live_runs
    ]


def _ranges(keys: DataFrame, n_keys: int, at_most: int) -> list[Row]:
    """Group adjacent keys into sorted ranges, each with the min and max of every column.

    Each leading key gets its own range. If that exceeds `at_most` ranges, adjacent keys share one, and a very high
    key cardinality falls back to a few coarse ranges.
    """
    agg_funcs = {"low": F.min, "high": F.max}
    bounds = [
        agg_func(name).alias(f"{side}_{name}")
        for name in keys.columns
        for side, agg_func in agg_funcs.items()
    ]
    ranges = keys.groupBy(keys.columns[0]).agg(*bounds).take(at_most + 1)
    if len(ranges) > at_most:
        if (
            at_most > _FEW_RANGES
            and keys.select(keys.columns[0]).distinct().count()
            > _KEYS_PER_RANGE * at_most
        ):
            at_most = _FEW_RANGES
        range_id = F.floor(F.col("key_no") * (at_most / n_keys))
        ranges = (
            with_row_index(keys, [], keys.columns, "key_no", n_keys)
            .groupBy(range_id)
            .agg(*bounds)
            .collect()
        )
    return sorted(ranges)


def _build_range_predicate(
    ranges: Sequence[Row], columns: Sequence[str], bounded_above: Sequence[str]
) -> str:
    """Build a predicate for Parquet page pruning. It is a binary search tree, so few terms are evaluated per row."""

    def format_bound(key_range: Row, side: str, name: str) -> str:
        value = key_range[f"{side}_{name}"]
        literal = (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"'{value}'"
        )
        return f"{name} {'>=' if side == 'low' else '<='} {literal}"

    if len(ranges) == 1:
        lower_bounds = [format_bound(*ranges, "low", name) for name in columns]
        return " AND ".join(
            [
                *lower_bounds,
                *(format_bound(*ranges, "high", name) for name in bounded_above),
            ]
        )
    left = ranges[: len(ranges) // 2]
    right = ranges[len(ranges) // 2 :]
    left_guard = format_bound(left[-1], "high", columns[0]) if bounded_above else "true"
    branches = zip(
        (left_guard, format_bound(right[0], "low", columns[0])), (left, right)
    )
    predicate = " OR ".join(
        f"{guard} AND {_build_range_predicate(half, columns, bounded_above)}"
        for guard, half in branches
    )
    return f"({predicate})"
