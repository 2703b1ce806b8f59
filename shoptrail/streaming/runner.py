"""Start checkpointed streaming queries.

Each job stores its checkpoint and tables in one folder, and resumes from the checkpoint when
restarted with that folder. With a trigger ``interval`` such as ``"2 seconds"``, the job runs until
stopped; without one, it processes all available input and terminates.
"""

import logging
from collections.abc import Callable, Sequence
from threading import Thread
from time import sleep
from typing import Protocol, runtime_checkable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sinks.batch_tables import UpsertTable
from shoptrail.storage import Folder

COMPACTION_SECONDS = 300

_log = logging.getLogger(__name__)


@runtime_checkable
class Compactable(Protocol):
    """A job component whose append-only logs accumulate small files."""

    def compact(self) -> None:
        """Compact the files of closed periods."""


class LiveReport(Protocol):
    """A report maintained by its own streaming query."""

    def start(
        self, stream: DataFrame, /, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""

    def read(self) -> DataFrame:
        """Return the current report."""


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``on_batch`` with each micro-batch and its ID. A restart may replay the last batch."""
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").path
    )


def start_aggregation(
    aggregate: DataFrame,
    table: UpsertTable,
    folder: Folder,
    interval: str | None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation and upsert each batch's updated groups into ``table``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.add(updates, batch_id):
            # A replayed batch must still be evaluated for Spark to commit its state store.
            updates.write.format("noop").mode("append").save()
        if after_batch:
            after_batch(batch_id)

    return start_stream(aggregate, upsert_batch, folder, interval, output_mode="update")


def start_background_compaction(
    query: StreamingQuery, components: Sequence[Compactable]
) -> None:
    """Compact logs periodically while ``query`` runs, in a thread that doesn't block batches."""

    def run_compaction_loop() -> None:
        while query.isActive:
            for component in components:
                try:
                    component.compact()
                except (Py4JError, PySparkException):
                    _log.exception("A compaction failed and will be tried again.")
            sleep(COMPACTION_SECONDS)

    Thread(target=run_compaction_loop, name="log compaction", daemon=True).start()
