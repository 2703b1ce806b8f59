"""Key-value stores that serve live reports to a dashboard.

A store maps a ``store_key`` and a ``field`` to string ``content``. Entries hold absolute values
rather than increments, so writes are idempotent. Null content deletes an entry.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.sinks.batch_tables import UpsertTable
from shoptrail.storage import Folder

ENTRY_COLUMNS = ("store_key", "field", "content")


class KeyedStore(Protocol):
    """A sink for the entries that changed in each batch."""

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert or delete the given entries, leaving all others unchanged."""


class TableStore:
    """A key-value store backed by a Parquet table in the folder of the job that writes to it."""

    def __init__(self, folder: Folder):
        key_schema = "store_key string, field string"
        self._table = UpsertTable(folder / "store", key_schema, "content string")
        self._corrections = UpsertTable(
            folder / "store_corrections",
            key_schema,
            "content string, after_batch bigint",
        )

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        self._table.add(entries, batch_id)

    def correct(self, entries: DataFrame) -> None:
        """Upsert or delete entries from outside the stream. Later batches can overwrite them."""
        corrections = entries.withColumn("after_batch", F.lit(self._table.newest()))
        self._corrections.add(corrections, self._corrections.newest() + 1)

    def read(self, store_key: str | None = None) -> DataFrame:
        """Read all entries, optionally filtered by ``store_key``."""
        entries = self._table.read()
        if self._corrections.newest() >= 0:
            version = F.coalesce(F.col("after_batch") + 0.5, "batch_id")
            entries = (
                entries.unionByName(self._corrections.read(), allowMissingColumns=True)
                .groupBy("store_key", "field")
                .agg(F.max_by("content", version).alias("content"))
            )
        if store_key is not None:
            entries = entries.filter(F.col("store_key") == store_key)
        return entries.filter(F.col("content").isNotNull()).select(*ENTRY_COLUMNS)


@dataclass(frozen=True)
class RedisStore:
    """A store backed by Redis hashes. Each task opens one connection and pipelines its commands."""

    connect: Callable[[], Any]
    connections: int = 8
    commands_per_request: int = 1000

    @classmethod
    def at(cls, url: str) -> "RedisStore":
        """Create a store from a ``redis://`` URL. Executors also need the ``redis`` package."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "Publishing to Redis needs the package 'redis'."
            ) from error
        return cls(partial(redis.from_url, url))

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        entries.select(*ENTRY_COLUMNS).repartition(self.connections).foreachPartition(
            self._send
        )

    def _send(self, entries: Iterable[Row]) -> None:
        entries = iter(entries)
        with self.connect() as client:
            while chunk := list(islice(entries, self.commands_per_request)):
                pipeline = client.pipeline(transaction=False)
                for store_key, field, content in chunk:
                    if content is None:
                        pipeline.hdel(store_key, field)
                    else:
                        pipeline.hset(store_key, field, content)
                pipeline.execute()
