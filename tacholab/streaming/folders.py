"""Stream files from a folder using the same manifest as the batch jobs, so that both see the same files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tacholab.runtime.scratch import scratch_scope, materialize_with_total
from tacholab.runtime.storage import Location
from tacholab.sources.files import list_entries
from tacholab.sources.uploads import as_uploads
from tacholab.streaming.job import StreamJob

# A modified file is treated as a new upload.
_FILE_KEY = ("path", "n_bytes", "modified_at")


@dataclass(frozen=True)
class FolderWatcher:
    """Watches a folder recursively and streams new files to a job, tracking seen files in a ledger in the job's store.

    Every file with one of the `suffixes` is included, even if it is empty or its name starts with `_` or `.`. Producers
    should move completed files into the folder, because a partially written file is read as is and reread when it
    changes. A file that is read in byte ranges must stay in place until it is processed; otherwise the job fails.
    """

    job: StreamJob
    folder: str
    suffixes: Sequence[str]
    files_per_batch: int = 1000

    def run(self, interval: str | None = None) -> None:
        """Process the files in the folder and, if `interval` is set, keep polling for new ones."""
        self.take_in_new_files()
        reader = self.job.spark.readStream.schema(
            self.job.spark.read.parquet(self._ledger).schema
        )
        source = reader.option("maxFilesPerTrigger", 1).parquet(self._ledger)
        self.job.run(source, interval, self.take_in_new_files)

    def take_in_new_files(self) -> None:
        """Append newly discovered files to the ledger. If interrupted, the next call appends the rest."""
        spark = self.job.spark
        with scratch_scope(spark):
            files = as_uploads(
                list_entries(spark, self.folder, recursive=True),
                self.suffixes,
                _FILE_KEY,
            )
            is_initialized = Location(spark, self._ledger).exists()
            if is_initialized:
                seen = spark.read.schema("file_id bigint").parquet(self._ledger)
                files, is_initialized = files.join(seen, "file_id", "left_anti"), bool(
                    seen.inputFiles()
                )
            files, n_new = materialize_with_total(files, "new-files")
            if n_new or not is_initialized:
                entries = self.job.planned(files).repartition(
                    max(-(-n_new // self.files_per_batch), 1), "file_id"
                )
                entries.write.mode("append").parquet(self._ledger)

    @property
    def _ledger(self) -> str:
        return self.job.path("ledger")
