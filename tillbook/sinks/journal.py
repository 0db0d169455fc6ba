"""An append-only log of small JSON records, where the latest record holds the current state."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tillbook.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has appended a record since this writer's last read."""


class Journal:
    """An append-only log of immutable records with consecutive versions starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its record, or ``(0, {})`` if the journal is empty."""
        # A stream adds a record per micro-batch, so use exponential search to avoid listing files.
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        version = (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free) - 1
        )
        return version, (
            json.loads(self._folder.read_text(_file_name(version))) if version else {}
        )

    def add(self, record: dict[str, Any], *, after: int) -> int:
        """Append ``record`` as version ``after + 1`` and return that version."""
        try:
            self._folder.create_text(
                _file_name(after + 1), json.dumps(record, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"another run has written {exc}") from exc
        return after + 1

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(_file_name(version))


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
