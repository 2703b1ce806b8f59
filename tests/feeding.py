"""Helpers for feeding micro-batches to streaming queries and simulating restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.schemas import TableSchema
from shoptrail.sources.tables import stream_files
from shoptrail.storage import Folder
from tests.builders import write_input_file


class Feed:
    """A file-based streaming source that emits one micro-batch per list of rows added."""

    def __init__(self, folder: Folder, table: TableSchema):
        self._inbox = folder / "inbox"
        self._table = table
        Path(self._inbox.path).mkdir()

    def add(self, *batches: list[dict]) -> "Feed":
        for rows in batches:
            write_input_file(self._inbox.path, self._table, rows)
        return self

    def stream(self) -> DataFrame:
        return stream_files(
            self._inbox.spark, self._inbox.path, self._table, files_per_batch=1
        )


def cut(rows: list[dict], num_batches: int) -> list[list[dict]]:
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()


def run_with_restarts(
    start_query: Callable[[DataFrame], StreamingQuery],
    folder: Folder,
    table: TableSchema,
    batches: list[list[dict]],
) -> None:
    """Run all but the last batch, simulate a pre-commit crash, then restart with the last batch."""
    feed = Feed(folder, table)
    start_query(feed.add(*batches[:-1]).stream()).awaitTermination()
    commits_dir = Path(folder.path, "checkpoint", "commits")
    latest_batch_id = len(batches) - 2
    (commits_dir / f"{latest_batch_id}").unlink()
    (commits_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)
    start_query(feed.add(batches[-1]).stream()).awaitTermination()
