"""Paths on any file system that Spark can access, for markers, manifests and other small metadata files."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _jvm_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._jvm_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI in the form that Arrow file systems accept."""
        qualified_uri = (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )
        return re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", qualified_uri))

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self, description: str) -> str:
        """Return the path if it exists, or raise `FileNotFoundError` with a `description` of what was expected."""
        if not self.exists():
            raise FileNotFoundError(f"No {description} at {self.path}")
        return self.path

    def names(self) -> list[str]:
        """List the sorted names of this folder's children, or a file's own name. Empty if the path does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._jvm_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target` without overwriting."""
        src_dst_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        self._jvm_class("org.apache.hadoop.fs.FileUtil").copy(
            *src_dst_args, False, False, self._file_system.getConf()
        )

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._file_system.mkdirs(child._hadoop_path)
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        child = self.make_temporary_child(prefix)
        try:
            yield child
        finally:
            child._file_system.delete(child._hadoop_path, True)
            child._file_system.cancelDeleteOnExit(child._hadoop_path)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a new JSON file via a temporary file and a rename, so that readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode() + b"\n")
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"Another writer has already created {self.path}")
