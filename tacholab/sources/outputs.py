"""Publish job outputs atomically.

Each run writes to a new numbered directory under the job's output path and commits by writing a success marker. The
current output is the highest-numbered directory with a marker. A rerun therefore supersedes all previous outputs
atomically, a partial run is never mistaken for a finished one, and no job has to delete anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import Options, write_and_read_back
from tacholab.runtime.storage import Location

_RUN_NAME_PATTERN = re.compile(r"run-(\d{8})")
_SUCCESS_MARKER = "_FINISHED.json"
_SCHEMA_FILE = "_schema.json"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Run:
    """The output directory of a single job run."""

    output: Location
    name: str

    @property
    def folder(self) -> Location:
        return self.output / self.name

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def write_table(
        self, name: str, df: DataFrame, wide: bool = False, options: Options = None
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        return write_and_read_back(df, self.path(name), wide, options)

    def write_tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write several tables concurrently."""

        def write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.output.spark, (partial(write, name) for name in builders)
                ),
            )
        )

    def read_table(self, name: str) -> DataFrame:
        return self.output.spark.read.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, compressed: bool = False
    ) -> DataFrame:
        """Write CSV files with a header and read them back. Nulls are written as empty cells; no precision is lost.

        If `compressed` is true, the files are written as `.csv.gz`.
        """
        df.write.options(**_CSV_DIALECT, **(_GZIP if compressed else {})).csv(
            self.path(name)
        )
        self.write_json(f"{name}/{_SCHEMA_FILE}", df.schema.jsonValue())
        return self.read_csv(name)

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV export with the schema it was written with."""
        # With the default nullValue, the reader would also parse a quoted empty string as null.
        reader = self.output.spark.read.options(
            **_CSV_DIALECT, multiLine=True, nullValue="\0"
        )
        return reader.schema(
            StructType.fromJson(self.read_json(f"{name}/{_SCHEMA_FILE}"))
        ).csv(self.path(name))

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a single column of sorted lines. Concatenating the part files in name order gives the full text."""
        lines.write.text(self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        (self.folder / name).write_json(document)

    def read_json(self, name: str) -> Any:
        return (self.folder / name).read_json()

    def finish(self, **metadata: Any) -> None:
        """Commit this run as the current output by writing `metadata` to its success marker."""
        self.write_json(_SUCCESS_MARKER, metadata)

    def is_finished(self) -> bool:
        return (self.folder / _SUCCESS_MARKER).exists()

    def facts(self) -> dict[str, Any]:
        return self.read_json(_SUCCESS_MARKER)


def list_runs(spark: SparkSession, output_path: str) -> list[Run]:
    """List all runs under an output path, including unfinished ones, oldest first."""
    location = Location(spark, output_path)
    return [
        Run(location, name)
        for name in location.names()
        if _RUN_NAME_PATTERN.fullmatch(name)
    ]


def start_run(spark: SparkSession, output_path: str) -> Run:
    """Return a new run with the next run number. Concurrent writers to the same output path are not supported."""
    previous_runs = list_runs(spark, output_path)
    run_number = (
        int(_RUN_NAME_PATTERN.fullmatch(previous_runs[-1].name)[1]) + 1
        if previous_runs
        else 1
    )
    return Run(Location(spark, output_path), f"run-{run_number:08d}")


def get_latest_finished_run(spark: SparkSession, output_path: str) -> Run | None:
    """Return the latest finished run under an output path, or None if no run has finished."""
    return next(
        (run for run in reversed(list_runs(spark, output_path)) if run.is_finished()),
        None,
    )


def publish_table(df: DataFrame, output_path: str, name: str) -> Run:
    """Publish a run that consists of a single Parquet table."""
    run = start_run(df.sparkSession, output_path)
    run.write_table(name, df)
    run.finish()
    return run


def export_csv(
    df: DataFrame, output_path: str, name: str, compressed: bool = False
) -> DataFrame:
    """Publish a single CSV export and read it back."""
    run = start_run(df.sparkSession, output_path)
    exported_df = run.write_csv(name, df, compressed)
    run.finish()
    return exported_df
