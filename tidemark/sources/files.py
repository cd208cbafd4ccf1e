"""File system utilities for the table helpers, backed by whichever storage Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from functools import cache, partial
from typing import Any

from pyspark.sql import SparkSession


@cache
def _java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since each Py4J call costs a fraction of a millisecond.
        java_class = partial(_java_class, self.spark._jvm)
        paths = java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = (
            java_class("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write."""
        staging_file = (
            Location(self.spark, self._path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.publish_as(self)

    def create_json(self, document: Any) -> None:
        self.create(json.dumps(document).encode())

    def publish_as(self, target: Location) -> None:
        """Commit a staged file or directory by renaming it to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.path}; is another writer running?"
            )

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path, True)


class Journal:
    """A directory of small, numbered JSON entries, each written atomically.

    Long-running jobs can set `keep` to retain only that many of their latest entries. Entries from other runs are
    never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self._folder = Location(spark, path)
        self._keep = keep
        self._added: list[Location] = []

    def numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._folder.names()]

    def entry(self, entry_id: int) -> dict[str, Any]:
        return self._file(entry_id).read_json()

    def last(self, before: int | None = None) -> dict[str, Any]:
        """Return the latest entry, limited to IDs below `before` if given, or an empty dict if there is none."""
        entry_ids = [
            entry_id
            for entry_id in self.numbers()
            if before is None or entry_id < before
        ]
        return self.entry(entry_ids[-1]) if entry_ids else {}

    def add(self, entry_id: int, entry: dict[str, Any]) -> None:
        file = self._file(entry_id)
        file.create_json(entry)
        self._added.append(file)
        if self._keep and len(self._added) > self._keep:
            self._added.pop(0).remove()

    def __contains__(self, entry_id: int) -> bool:
        return self._file(entry_id).exists()

    def _file(self, entry_id: int) -> Location:
        return self._folder / f"{entry_id:012d}.json"
