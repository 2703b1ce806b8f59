"""Parquet tables with exactly-once writes, tracked by batch ID.

These tables are the sinks for streaming jobs and incremental loads. They emulate ``MERGE``, which
plain Parquet does not support. Write cost scales with the batch size rather than the table size.
Rows with the same key are merged on read and during compaction.

Consume DataFrames read from a live table promptly: their folders can be deleted two compactions
later.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.joins import build_pushdown_filter
from shoptrail.sinks.batch_folders import BatchFolders, Part
from shoptrail.sources.literals import literal_rows
from shoptrail.storage import Folder

Measures = Mapping[str, Callable[[str], Column]]

# Number of parts that triggers compaction.
MAX_PARTS = 16
# Rows per Parquet row group in clustered tables. Lookups read or skip whole row groups.
ROW_GROUP_ROWS = 10_000


class BatchTable:
    """An append-only table of batches. Supports only one writer at a time.

    ``cluster_by`` names a column with low cardinality within a batch, such as a time column. Files
    are sorted by it so that lookups of a batch's keys can skip unrelated row groups.
    """

    def __init__(self, folder: Folder, schema: str, cluster_by: str | None = None):
        self._spark = folder.spark
        self._folders = BatchFolders(folder)
        self._schema = schema
        self._struct = StructType.fromDDL(schema)
        self._cluster_by = cluster_by
        self.columns = self._struct.names

    def allowing_gaps(self) -> Self:
        """Allow gaps in batch IDs, for job components that can be temporarily disabled."""
        self._folders.allows_gaps = True
        return self

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            part.first <= batch_id <= part.last for part in self._folders.parts()
        )

    def newest(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max((part.last for part in self._folders.parts()), default=-1)

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Write the next batch. Replaying the latest batch is a no-op that returns False."""
        parts = self._folders.parts()
        if not self._folders.is_due(batch_id, parts):
            return False
        if len(parts) >= MAX_PARTS:
            self._merge_newest(parts)
        self._write(self._prepare(rows, batch_id), batch_id, batch_id)
        return True

    def read(
        self,
        before: int | None = None,
        select: Callable[[DataFrame], DataFrame] | None = None,
        combined: bool = True,
    ) -> DataFrame:
        """Read the current table, or its snapshot ``before`` the batch being processed.

        ``select`` filters stored rows by key before the shuffle that merges them. Callers that
        aggregate the result anyway can pass ``combined=False`` to avoid that shuffle.
        """
        parts = self._folders.parts(before)
        rows = self._scan(parts)
        if parts and select:
            rows = select(rows).to(self._struct)
        return self.combine(rows) if combined and len(parts) > 1 else rows

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by ``batch_id``, which must be the latest batch."""
        return self._scan(
            [part for part in self._folders.parts() if part.first == batch_id]
        )

    def earlier(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys`` as they were before the given batch."""
        return self.read(before=batch_id, select=partial(self._matching, keys))

    def touched(
        self, batch_id: int, keys: DataFrame, combined: bool = True
    ) -> DataFrame:
        """Like :meth:`earlier`, but include the latest batch. ``keys`` must cover all its rows."""
        new_rows = self.batch(batch_id)
        parts = self._folders.parts(before=batch_id)
        if not parts:
            return new_rows
        rows = new_rows.unionByName(self._matching(keys, self._scan(parts)))
        return self.combine(rows) if combined else rows

    def combine(self, rows: DataFrame) -> DataFrame:
        """Apply the table's merge logic to ``rows``. The base class returns them unchanged."""
        return rows

    def _prepare(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return self.combine(rows)

    def _matching(self, keys: DataFrame, stored_rows: DataFrame) -> DataFrame:
        if self._cluster_by in keys.columns:
            predicate, is_exact = build_pushdown_filter(keys, self._cluster_by)
            stored_rows = stored_rows.filter(predicate)
            if is_exact and keys.columns == [self._cluster_by]:
                return stored_rows
        return stored_rows.join(keys, keys.columns, "left_semi")

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return literal_rows(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(part.path for part in parts)
        )

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows, options = rows.to(self._struct), {}
        if self._cluster_by:
            rows = rows.sortWithinPartitions(self._cluster_by)
            options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS}
        self._folders.write(rows, first, last, options)

    def _merge_newest(self, parts: Sequence[Part]) -> None:
        """Compact the most recent parts using a size-tiered policy.

        Leading parts with more batches than all later parts combined are skipped, so a row is
        rewritten only when its part doubles in size. Parts superseded by the previous compaction
        are deleted now that in-flight readers have had time to finish.
        """
        self._folders.remove_replaced()
        latest_id = parts[-1].last
        small_indices = (
            i for i, p in enumerate(parts) if p.last - p.first < latest_id - p.last
        )
        parts_to_merge = parts[next(small_indices, 0) :]
        rows = self.combine(self._scan(parts_to_merge))
        if self._cluster_by:
            rows = rows.hint("rebalance", self._cluster_by)
        self._write(rows, parts_to_merge[0].first, latest_id)


class MergeTable(BatchTable):
    """A table with one row per key, which each batch can insert or update.

    ``measures`` maps each measure column to the aggregate that merges its values, such as
    ``F.sum``. Aggregates must be associative and commutative. The remaining columns form the key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        measures: Measures,
        cluster_by: str | None = None,
    ):
        super().__init__(folder, schema, cluster_by)
        self._measures = measures
        self.keys = [column for column in self.columns if column not in measures]

    def combine(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self._measures.items()
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs).to(self._struct)


class CounterTable(MergeTable):
    """A table of counters per key. Rows whose counters are all zero are dropped."""

    def __init__(
        self,
        folder: Folder,
        key_schema: str,
        *counters: str,
        cluster_by: str | None = None,
    ):
        schema = ", ".join([key_schema, *(f"{counter} bigint" for counter in counters)])
        super().__init__(folder, schema, dict.fromkeys(counters, F.sum), cluster_by)

    def count(self, rows: DataFrame, batch_id: int) -> None:
        """Increment the counters for each row's key by one."""
        self.add(rows.withColumns(dict.fromkeys(self._measures, F.lit(1))), batch_id)

    def revise(self, removed: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Subtract the counts in ``removed`` and add the counts in ``added``."""
        negated = removed.withColumns(
            {counter: -F.col(counter) for counter in self._measures}
        )
        self.add(added.to(self._struct).union(negated.to(self._struct)), batch_id)

    def combine(self, rows: DataFrame) -> DataFrame:
        abs_sum = sum(F.abs(counter) for counter in self._measures)
        return super().combine(rows).filter(abs_sum > 0)


class UpsertTable(MergeTable):
    """A table that keeps the latest values for each key, with the ``batch_id`` that wrote them.

    Keys must be unique within a batch.
    """

    def __init__(
        self,
        folder: Folder,
        key_schema: str,
        value_schema: str,
        cluster_by: str | None = None,
    ):
        value_columns = StructType.fromDDL(value_schema).names
        measures = dict.fromkeys(
            value_columns, lambda column: F.max_by(column, "batch_id")
        )
        schema = f"{key_schema}, {value_schema}, batch_id bigint"
        super().__init__(folder, schema, {**measures, "batch_id": F.max}, cluster_by)

    def _prepare(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.withColumn("batch_id", F.lit(batch_id))
