"""Commit log that tracks completed writes in an output folder.

Jobs never overwrite or delete data. They write to new folders, then commit a small versioned JSON
file that references them. Readers use the latest entry, so commits are atomic, even on object
stores, and partial output from failed jobs is never read. Only one job may write at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from upliftspark.sources import files


class CommitLog:
    """Holds a folder's latest commit as of when the log was opened. Version 0 has no entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.version = self._newest_version()
        self.entry = {}
        if self.version:
            self.entry = json.loads(files.read_text(spark, self._file(self.version)))

    def fresh_name(self) -> str:
        """Generate a data folder name for the next version, unique to each write attempt."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def is_settled(self, name: str) -> bool:
        """Return whether a ``fresh_name``'s version is committed, so no job is still writing it."""
        return int(name[1:].partition("-")[0]) <= self.version

    def add(self, entry: dict) -> None:
        """Commit ``entry`` as the next version. Fails if another job has committed concurrently."""
        files.create_text_atomically(
            self._spark, self._file(self.version + 1), json.dumps(entry)
        )
        self.version += 1
        self.entry = entry

    def _file(self, version: int) -> str:
        return f"{self._folder}/_ledger/{version:08d}.json"

    def _newest_version(self) -> int:
        """Binary-search the contiguous versions for the latest, to avoid listing a long history."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
