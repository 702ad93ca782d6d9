"""Base class for streaming jobs, providing a store directory, checkpoints within it, and two trigger modes."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tacholab.runtime.scratch import new_scratch_path, scratch_scope
from tacholab.runtime.storage import Location
from tacholab.sources.incremental import AppendTable

_POLL_SECONDS = 1


class StreamJob(ABC):
    """Incrementally maintains a result under `store`. A new job on the same store resumes from its checkpoints.

    No job sets a watermark, so rows are processed however late they arrive. State is therefore never evicted and
    should be kept in a disk-backed state store.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = Location(spark, store)

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def planned(self, files: DataFrame) -> DataFrame:
        """Convert newly discovered files into rows for the job's streaming source."""
        return files

    def start(
        self, source: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering a batch every `interval`. Without one, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(source).items()
        ]

    def run(
        self,
        source: DataFrame,
        interval: str | None = None,
        refresh_source: Callable[[], None] | None = None,
    ) -> None:
        """Start the queries and await termination, calling `refresh_source` once per interval.

        If a query fails, the others are stopped and its error is raised.
        """
        interval_s = (
            self.spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds()
            if interval
            else math.inf
        )
        queries = self.start(source, interval)
        last_refresh = time.monotonic()
        try:
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                if refresh_source and time.monotonic() - last_refresh >= interval_s:
                    last_refresh = time.monotonic()
                    refresh_source()
        finally:
            for query in queries:
                query.stop()

    def path(self, name: str) -> str:
        return (self.store / name).path

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends `df` to a Parquet table through Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", self.path(name))

    def once_per_batch(
        self,
        df: DataFrame,
        final_table: AppendTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Return a writer that calls `process_batch` on each micro-batch not yet committed to `final_table`.

        `final_table` must be the last table that `process_batch` commits to. The batch is materialized first, so
        `process_batch` can read it repeatedly without rerunning the stream's stateful operators, and its queries are
        planned in the job's own session with adaptive query execution.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                path = new_scratch_path(self.spark, "batch")
                batch.write.parquet(path)
                if not final_table.has_batch(batch_id):
                    process_batch(
                        self.spark.read.schema(batch.schema).parquet(path), batch_id
                    )

        return df.writeStream.outputMode("update").foreachBatch(handle_batch)
