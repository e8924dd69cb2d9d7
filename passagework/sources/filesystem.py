"""Lightweight file operations on any file system configured for Spark (HDFS, S3, local, ...)."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from contextlib import closing
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


class MetadataStore:
    """A directory that stores small JSON documents alongside Spark's own files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._root).toString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system usable on executors, and this directory's path in it."""
        scheme, path = re.fullmatch(
            r"(\w+:(?://[^/]*)?)(.*)", self.qualified_path, re.S
        ).groups()
        if scheme.startswith("file:"):
            return fs.LocalFileSystem(), path
        filesystem, bucket = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", scheme))
        return filesystem, bucket.rstrip("/") + path

    def make(self) -> MetadataStore:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)
        return self

    def has_any(self, dir_prefix: str, file_suffix: str) -> bool:
        """Return whether a subdirectory with the given prefix has a file with the given suffix."""
        return any(
            file.getPath().getName().endswith(file_suffix)
            for child in self._files.listStatus(self._root)
            if child.getPath().getName().startswith(dir_prefix)
            for file in self._files.listStatus(child.getPath())
        )

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._files.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read a JSON document."""
        with closing(self._files.open(self._child(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, document: Any) -> None:
        """Atomically create a JSON document. Raises FileExistsError instead of overwriting."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(document).encode())
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another job has already written {self.qualified_path}/{name}"
            )

    def _child(self, name: str) -> Any:
        return self._path_class(self._root, name)


class CommitLog:
    """A log of JSON entries with consecutive versions from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = MetadataStore(spark, path)

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Uses exponential and binary search, which is far cheaper than listing many files.
        """
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._has(n),
        )

    def read(self, version: int) -> Any:
        """Read the entry for `version`."""
        return self._folder.read_json(f"{version}.json")

    def add(self, version: int, entry: Any) -> None:
        """Write the entry for `version`. Fails if another job has already committed it."""
        self._folder.create_json(f"{version}.json", entry)

    def _has(self, version: int) -> bool:
        return self._folder.has(f"{version}.json")
