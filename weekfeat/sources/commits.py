"""Commit markers that record which job outputs are complete.

A job writes its data to a new directory before adding a commit marker. Readers use the latest marker, so
they never see partial writes, and a job that finds its own marker can skip the work. A single writer per
location is assumed. Superseded directories are never deleted here, since readers may still be using them.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from weekfeat.session import unique_name
from weekfeat.sources.folders import Folder

_BATCH_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class CommitLog:
    """The commit log for one location. Each marker stores a batch ID and its commit details.

    Markers have consecutive version numbers, and every batch except the latest has a pointer file with its version.
    Any marker can therefore be found with a few existence checks and no directory listing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._seen = 0

    def new_folder(self, batch_id: str | int) -> str:
        """Generate a unique directory name for one attempt to write a batch."""
        return unique_name(_validate_batch_name(batch_id))

    def commit(self, batch_id: str | int, details: dict[str, Any]) -> None:
        """Commit a batch as the latest version."""
        count = self._count()
        if count and not self._markers.has(
            pointer := f"{self._marker(count - 1)['batch']}.number"
        ):
            self._markers.create_text(pointer, str(count - 1))
        self._markers.create_text(
            f"{count}.json",
            json.dumps({"batch": _validate_batch_name(batch_id), "details": details}),
        )

    def find(self, batch_id: str | int) -> dict[str, Any] | None:
        """Return a batch's commit details, or ``None`` if it has not been committed."""
        marker = self._marker(self._count() - 1)
        if self._markers.has(pointer := f"{_validate_batch_name(batch_id)}.number"):
            marker = self._marker(int(self._markers.read_text(pointer)))
        return marker["details"] if marker["batch"] == str(batch_id) else None

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit's details, or ``None`` if the log is empty."""
        return self._marker(self._count() - 1)["details"]

    def _marker(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self._markers.read_text(f"{version}.json"))
            if version >= 0
            else {"batch": "", "details": None}
        )

    def _count(self) -> int:
        def is_missing(version: int) -> bool:
            return not self._markers.has(f"{version}.json")

        offset = 0
        while not is_missing(self._seen + offset):
            offset = 2 * offset + 1
        self._seen += bisect_left(
            range(self._seen, self._seen + offset), True, key=is_missing
        )
        return self._seen


def _validate_batch_name(batch_id: str | int) -> str:
    if not _BATCH_NAME.fullmatch(str(batch_id)):
        raise ValueError(
            f"batch name {batch_id!r} may hold only letters, digits, '_', '.' and '-'"
        )
    return str(batch_id)
