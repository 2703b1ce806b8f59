"""The ad-click job: parse each micro-batch, apply the blacklist, and update the reports.

Processing runs in ``foreachBatch`` because a stream-static join would not pick up changes to the
blacklist files. Reports keep their aggregates in tables rather than in Spark's state store, so
arbitrarily late clicks can count toward their event date without unbounded state on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.schemas import AD_LOG
from shoptrail.storage import Folder, cached
from shoptrail.streaming.runner import (
    Compactable,
    start_background_compaction,
    start_stream,
)

LIVE_INTERVAL = "2 seconds"


class ClickFilterResult(NamedTuple):
    """The accepted clicks of a batch, and any clicks retracted from earlier batches."""

    clicks: DataFrame
    recalled: DataFrame | None = None


class ClickFilter(Protocol):
    """Filters clicks by user, using the blacklist or a daily limit that adds users to it."""

    def admit(self, clicks: DataFrame, batch_id: int) -> ClickFilterResult:
        """Filter a batch of clicks. The last batch may be replayed after a restart."""


@dataclass(frozen=True)
class AdBatch:
    """A micro-batch with its ID, raw records, and the fields of its :class:`ClickFilterResult`.

    The dashboard and the stored clicks apply the retractions in ``recalled``; other reports ignore
    them. ``last_arrival_ms`` is the latest arrival time of any record, if already computed.
    """

    id: int
    records: DataFrame
    clicks: DataFrame
    recalled: DataFrame | None = None
    last_arrival_ms: int | None = None

    def changes(self) -> DataFrame:
        """Return the clicks with a ``change`` column: 1 if accepted, -1 if retracted."""
        added = self.clicks.withColumn("change", F.lit(1))
        if self.recalled is None:
            return added
        return added.unionByName(self.recalled.withColumn("change", F.lit(-1)))


class AdSink(Protocol):
    """A sink for the ad job's micro-batches."""

    def update(self, batch: AdBatch) -> None:
        """Process a batch. Must be idempotent, as a restart may replay the last batch."""


class AdReport(AdSink, Protocol):
    """A sink that maintains a report."""

    def read(self) -> DataFrame:
        """Return the current report."""


def start_ad_job(
    records: DataFrame,
    folder: Folder,
    sinks: Sequence[AdSink],
    click_filter: ClickFilter | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start streaming ad log records to ``sinks``, which process each batch concurrently."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Live batches are small and may come from a broker, so cache them to avoid refetching.
        with cached(rows, only_if=interval is not None):
            clicks = ad_clicks(rows)
            result = (
                click_filter.admit(clicks, batch_id)
                if click_filter
                else ClickFilterResult(clicks)
            )
            batch = AdBatch(batch_id, rows, *result)
            with cached(batch.clicks, only_if=len(sinks) > 1):
                run_concurrently(
                    rows.sparkSession, [partial(sink.update, batch) for sink in sinks]
                )

    query = start_stream(AD_LOG.check(records), process_batch, folder, interval)
    if interval:
        start_background_compaction(query, _filter_compactable(click_filter, *sinks))
    return query


def run_ad_job(
    records: DataFrame,
    folder: Folder,
    sinks: Sequence[AdSink],
    click_filter: ClickFilter | None = None,
    interval: str | None = None,
) -> None:
    """Run :func:`start_ad_job` until it terminates. Catch-up runs then compact their logs."""
    start_ad_job(records, folder, sinks, click_filter, interval).awaitTermination()
    if not interval:
        for component in _filter_compactable(click_filter, *sinks):
            component.compact()


def _filter_compactable(*components: object) -> list[Compactable]:
    return [component for component in components if isinstance(component, Compactable)]
