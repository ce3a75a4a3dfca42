"""Atomic commits for outputs that require multiple writes.

A job writes its data to new directories, then adds a numbered JSON commit record that references
them. Readers use the latest commit, so they never see partial writes, and a failed job leaves the
previous commit in effect. Nothing is overwritten or deleted.
"""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from matchframe.sources import filesystem

Record = dict[str, Any]


@dataclass(frozen=True)
class Commit:
    """A published commit: its sequence number and the metadata recorded by its writer."""

    number: int
    record: Record


@dataclass(frozen=True)
class CommitFolder:
    """A directory with data under ``data/`` and a commit log under ``commits/``."""

    spark: SparkSession
    root: str

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been published.

        Commit numbers are contiguous, so this uses binary search instead of a directory listing.
        """
        low, high = 0, 1
        while filesystem.exists(self.spark, self._record_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if filesystem.exists(self.spark, self._record_path(mid)):
                low = mid
            else:
                high = mid
        if not low:
            return None
        return Commit(low, filesystem.read_json(self.spark, self._record_path(low)))

    def publish(self, record: Record, after: Commit | None) -> None:
        """Commit ``record``; raise if another job has committed since ``after``."""
        number = after.number + 1 if after else 1
        filesystem.create_json(self.spark, self._record_path(number), record)

    def path(self, *parts: str) -> str:
        """Return the full path of ``parts`` under the root directory."""
        return filesystem.join(self.root, *parts)

    def _record_path(self, number: int) -> str:
        return self.path("commits", f"{number:012d}.json")


def new_data_path() -> str:
    """Return a unique data path relative to a commit folder."""
    return f"data/{uuid.uuid4().hex}"
