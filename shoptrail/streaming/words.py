"""Case-sensitive word counts over a text stream.

Each micro-batch's counts are added to a table, so executors hold no state, no watermark is needed,
and late lines are still counted in the correct windows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.text import NON_WORD, WHITE_SPACE, tokens
from shoptrail.functions.times import second_text
from shoptrail.sinks.batch_tables import CounterTable
from shoptrail.storage import Folder
from shoptrail.streaming.runner import start_stream


def word_totals(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word, splitting on ASCII whitespace."""
    return (
        lines.select(F.explode(tokens("line", WHITE_SPACE)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )


def window_word_counts(lines: DataFrame, length: str, slide: str) -> DataFrame:
    """Count words per sliding window of arrival time. A word matches ``[A-Za-z0-9_]+``."""
    window_start = second_text(F.unix_millis("window.start")).alias("window_start")
    return (
        lines.select("arrival_time", tokens("line", NON_WORD).alias("words"))
        .select(F.window("arrival_time", length, slide), "words")
        .select(window_start, "words")
        .select("window_start", F.explode("words").alias("word"))
        .groupBy("window_start", "word")
        .agg(F.count("*").alias("word_count"))
    )


class WordCount:
    """Applies ``count`` to each micro-batch and accumulates the results in a counter table."""

    def __init__(
        self,
        folder: Folder,
        table: CounterTable,
        count: Callable[[DataFrame], DataFrame],
    ):
        self._folder = folder
        self._table = table
        self._count = count

    def start(
        self, lines: DataFrame, interval: str | None = None, printed: int = 0
    ) -> StreamingQuery:
        """Start or resume the query. Each batch prints the top ``printed`` totals it updated."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.add(self._count(batch_df), batch_id)
            if printed:
                updated_keys = self._table.batch(batch_id).select(*self._table.keys)
                totals = self._table.touched(batch_id, updated_keys)
                totals.orderBy(F.desc("word_count"), *self._table.keys).show(
                    printed, False
                )

        return start_stream(lines, process_batch, self._folder, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class RunningWordCount(WordCount):
    """Accumulates :func:`word_totals` from the start of the stream."""

    def __init__(self, folder: Folder):
        table = CounterTable(folder / "word_totals", "word string", "word_count")
        super().__init__(folder, table, word_totals)


class WindowedWordCount(WordCount):
    """Accumulates :func:`window_word_counts` across micro-batches."""

    def __init__(
        self, folder: Folder, length: str = "12 seconds", slide: str = "4 seconds"
    ):
        key_schema = "window_start string, word string"
        table = CounterTable(
            folder / "window_words", key_schema, "word_count", cluster_by="window_start"
        )
        super().__init__(
            folder, table, partial(window_word_counts, length=length, slide=slide)
        )
