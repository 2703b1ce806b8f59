"""Parquet folders that each store a range of batch IDs.

Each batch is written to its own new folder and is committed once Spark writes the ``_SUCCESS``
marker. Failed writes are therefore invisible to readers, and a replayed batch is detected by its
ID. A compacted folder supersedes its source folders through the same commit mechanism.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptrail.storage import Folder, hadoop_path

_PART_NAME = re.compile(r"batches-(\d+)-(\d+)-[0-9a-f]+")


class Part(NamedTuple):
    """A folder containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


class BatchFolders:
    """Manages the parts under one folder. Supports only one writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: set[Part] = set()
        self.allows_gaps = False

    def parts(self, before: int | None = None) -> list[Part]:
        """List the committed parts that compaction has not superseded, oldest first."""
        matches = filter(None, map(_PART_NAME.fullmatch, self._folder.names()))
        all_parts = [
            Part(int(m[1]), int(m[2]), (self._folder / m[0]).path) for m in matches
        ]
        active_parts: list[Part] = []
        for part in sorted(
            all_parts, key=lambda part: (part.first, -part.last, part.path)
        ):
            is_new = not active_parts or part.first > active_parts[-1].last
            if (
                is_new
                and (before is None or part.last < before)
                and self._is_complete(part)
            ):
                active_parts.append(part)
        return active_parts

    def is_due(self, batch_id: int, parts: Sequence[Part]) -> bool:
        """Return True if the batch follows ``parts``, or False if it replays the latest batch.

        Raises ``ValueError`` for an older ID, which indicates a checkpoint reset. Unless gaps are
        allowed, it also raises for a skipped ID, which indicates a lost batch.
        """
        next_id = parts[-1].last + 1 if parts else batch_id
        if batch_id < next_id - 1 or (batch_id > next_id and not self.allows_gaps):
            raise ValueError(
                f"{self._folder.path} expects batch {next_id}, not {batch_id}."
            )
        return batch_id >= next_id

    def write(
        self,
        rows: DataFrame,
        first: int,
        last: int,
        options: Mapping[str, int] | None = None,
        folders_by: str | None = None,
    ) -> None:
        name = f"batches-{first:09d}-{last:09d}-{uuid.uuid4().hex[:12]}"
        part = Part(first, last, (self._folder / name).path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options or {}).parquet(part.path, partitionBy=folders_by)
        self._own.add(part)

    def remove_replaced(self) -> None:
        """Delete the parts written by this instance that compaction has superseded."""
        for stale_part in self._own.difference(self.parts()):
            file_system, path = hadoop_path(Folder(self._folder.spark, stale_part.path))
            file_system.delete(path, True)
            self._own.remove(stale_part)

    def _is_complete(self, part: Part) -> bool:
        return (
            part in self._own
            or (Folder(self._folder.spark, part.path) / "_SUCCESS").exists()
        )
