"""Append-only Parquet logs with exactly-once writes, tracked by batch ID."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sinks.batch_folders import BatchFolders, Part
from shoptrail.sources.literals import literal_rows
from shoptrail.storage import Folder

# Ten minutes of micro-batches at the live trigger interval.
BATCHES_PER_PERIOD = 300

_PERIOD_PREFIX = "period-"


class BatchLog:
    """An append-only log of batches. Appending never reads or rewrites earlier batches.

    Batches are grouped into periods, and :meth:`compact` can merge closed periods while the stream
    is running. If ``folders_by`` is set, the output is partitioned by that column and rebalanced so
    that the file count scales with the data size.
    """

    def __init__(self, folder: Folder, schema: str, folders_by: str | None = None):
        self._folder = folder
        self._schema = schema
        self._struct = StructType.fromDDL(schema)
        self._folders_by = folders_by
        self._allows_gaps = False
        self._periods: dict[int, BatchFolders] = {}
        self._compacted: set[int] = set()

    def allowing_gaps(self) -> Self:
        """Allow gaps in batch IDs, for job components that can be temporarily disabled."""
        self._allows_gaps = True
        return self

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Append the next batch. Replaying the latest batch is a no-op that returns False."""
        period = self._period(batch_id // BATCHES_PER_PERIOD)
        if not period.is_due(batch_id, period.parts() or self._newest_parts()):
            return False
        self._write(period, rows.to(self._struct), batch_id, batch_id)
        return True

    def read(self, since: int = 0) -> DataFrame:
        """Read all rows, optionally starting from the period that contains batch ``since``."""
        period_ids = [n for n in self._numbers() if n >= since // BATCHES_PER_PERIOD]
        return self._scan(
            [part for n in period_ids for part in self._period(n).parts()]
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by ``batch_id``, which must be the latest batch."""
        parts = self._period(batch_id // BATCHES_PER_PERIOD).parts()
        return self._scan([part for part in parts if part.first == batch_id])

    def compact(self) -> None:
        """Compact each closed period into one folder, so that a row is rewritten at most once.

        Safe to run on a separate thread from the stream. Superseded folders written by this
        instance are not deleted until the next call, giving in-flight readers time to finish.
        """
        latest_batch_id = max((part.last for part in self._newest_parts()), default=0)
        for period_id in sorted(set(self._numbers()) - self._compacted):
            if period_id >= latest_batch_id // BATCHES_PER_PERIOD:
                break
            period = self._period(period_id)
            if len(parts := period.parts()) > 1:
                rows = self._scan(parts).hint("rebalance")
                self._write(period, rows, parts[0].first, parts[-1].last)
            else:
                period.remove_replaced()
                self._compacted.add(period_id)

    def _numbers(self) -> list[int]:
        names = (
            name for name in self._folder.names() if name.startswith(_PERIOD_PREFIX)
        )
        return sorted(int(name.removeprefix(_PERIOD_PREFIX)) for name in names)

    def _period(self, period_id: int) -> BatchFolders:
        folders = BatchFolders(self._folder / f"{_PERIOD_PREFIX}{period_id:07d}")
        folders.allows_gaps = self._allows_gaps
        return self._periods.setdefault(period_id, folders)

    def _newest_parts(self) -> list[Part]:
        parts_newest_first = (
            self._period(n).parts() for n in reversed(self._numbers())
        )
        return next(filter(None, parts_newest_first), [])

    def _write(
        self, period: BatchFolders, rows: DataFrame, first: int, last: int
    ) -> None:
        # Partition by a copy of the column so that the original stays in the data files.
        copy_col = self._folders_by and f"of_{self._folders_by}"
        if copy_col:
            rows = rows.withColumn(copy_col, F.col(self._folders_by)).hint(
                "rebalance", copy_col
            )
        period.write(rows, first, last, folders_by=copy_col)

    def _scan(self, parts: list[Part]) -> DataFrame:
        spark = self._folder.spark
        if not parts:
            return literal_rows(spark, [], self._schema)
        paths = [part.path for part in parts]
        return spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)
