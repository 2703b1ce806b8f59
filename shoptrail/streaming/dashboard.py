"""Live ad reports for the dashboard, and the jobs that publish them to a key-value store.

====================  ========================  ================================================
store key             field                     content
====================  ========================  ================================================
day:area:city:ads     <day>:<area>:<city>:<ad>  click count
area:ads:top3<day>    <area>                    top ads, e.g. ``[{"4":27},{"1":26}]``
last_hour_ads_click   <ad>                      clicks per minute, e.g. ``[{"23:58":3}]``
day:userID:adsId      <day>:<user>:<ad>         click count (blocking dashboard only)
blacklist             <user>                    empty (blocking dashboard only)
====================  ========================  ================================================
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.text import counts_json
from shoptrail.functions.times import HOUR_MS, SECOND_MS, clock_text, period_index
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.ads import DAILY_CLICK_LIMIT
from shoptrail.sinks.batch_tables import BatchTable, CounterTable
from shoptrail.sinks.keyed_store import KeyedStore
from shoptrail.sources.literals import literal_rows
from shoptrail.sources.schemas import BLOCKED_USERS
from shoptrail.storage import Folder, cached
from shoptrail.streaming.ad_job import (
    LIVE_INTERVAL,
    AdBatch,
    AdReport,
    ClickFilter,
    start_ad_job,
)
from shoptrail.streaming.ad_records import Quarantine
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.daily_limit import COUNTER_KEY_COLUMNS, SlottedDailyLimit

# Store keys that the dashboard reads the reports from.
CITY_COUNTS_KEY = "day:area:city:ads"
AREA_TOP_KEY_PREFIX = "area:ads:top3"
LAST_HOUR_KEY = "last_hour_ads_click"
USER_COUNTS_KEY = "day:userID:adsId"
BLACKLIST_KEY = "blacklist"

CITY_COUNTER_COLUMNS = ("day", "area", "city", "ad_id")


class DashboardReport(AdReport, Protocol):
    """An ad report that is published to a key-value store."""

    def changed_entries(self, batch_id: int) -> DataFrame:
        """Return ``store_key``, ``field`` and ``content`` for each entry the batch changed."""


def start_dashboard(
    records: DataFrame,
    blacklist: ClickFilter,
    store: KeyedStore,
    folder: Folder,
    interval: str | None = LIVE_INTERVAL,
    reports: Sequence[DashboardReport] = (),
) -> StreamingQuery:
    """Start publishing ``reports`` to ``store``, quarantining malformed records.

    Defaults to the three ad reports: daily counts, top ads and last-hour clicks.
    """
    reports = reports or [DailyAdCounts(folder), LastHourClicks(folder)]
    publisher = _Publisher(reports, store, Quarantine(folder))
    return start_ad_job(records, folder, [publisher], blacklist, interval)


def start_blocking_dashboard(
    records: DataFrame,
    blacklist: Blacklist,
    store: KeyedStore,
    folder: Folder,
    interval: str | None = LIVE_INTERVAL,
    limit: int = DAILY_CLICK_LIMIT,
) -> StreamingQuery:
    """Start the dashboard with the daily limit, also publishing the blacklist and user counts."""
    reports = [
        DailyAdCounts(folder),
        LastHourClicks(folder),
        _UserCounts(folder),
        _BlacklistEntries(folder, blacklist),
    ]
    click_filter = SlottedDailyLimit(blacklist, folder, limit)
    return start_dashboard(records, click_filter, store, folder, interval, reports)


def counter_field(columns: Sequence[str]) -> Column:
    """Build a counter's colon-delimited ``field``. Values containing colons can collide."""
    return F.concat_ws(":", *columns).alias("field")


@dataclass(frozen=True)
class _Publisher:
    """Updates reports and upserts all of a batch's changes into the store in a single write."""

    reports: Sequence[DashboardReport]
    store: KeyedStore
    quarantine: Quarantine

    def update(self, batch: AdBatch) -> None:
        self._publish(replace(batch, last_arrival_ms=self._quarantine(batch)))

    def compact(self) -> None:
        self.quarantine.compact()

    def _quarantine(self, batch: AdBatch) -> int | None:
        """Quarantine malformed records. Return the latest arrival time if the batch was scanned."""
        metrics = Observation()
        records = batch.records.observe(
            metrics, F.max(F.unix_millis("arrival_time")).alias("last")
        )
        was_read = self.quarantine.update(replace(batch, records=records))
        return metrics.get["last"] if was_read else None

    def _publish(self, batch: AdBatch) -> None:
        def refresh(report: DashboardReport) -> DataFrame:
            report.update(batch)
            return report.changed_entries(batch.id)

        spark = batch.records.sparkSession
        with cached(batch.clicks, only_if=len(self.reports) > 1) as clicks:
            if clicks.is_cached:
                # Materialize the cache first so concurrent reports don't each compute the clicks.
                clicks.count()
            entries = run_concurrently(
                spark, [partial(refresh, report) for report in self.reports]
            )
        self.store.upsert(reduce(DataFrame.unionByName, entries), batch.id)


class ClickCounts:
    """Click counts grouped by ``columns``, under one store key. The first column is the day."""

    def __init__(self, folder: Folder, store_key: str, columns: Sequence[str]):
        self._store_key = store_key
        self._columns = columns
        key_schema = ", ".join(f"{column} string" for column in [*columns, "field"])
        self._counts = CounterTable(folder, key_schema, "click_count", cluster_by="day")

    def update(self, batch: AdBatch) -> None:
        counts = (
            batch.changes()
            .groupBy(*self._columns)
            .agg(F.sum("change").alias("click_count"))
        )
        self._counts.add(counts.select("*", counter_field(self._columns)), batch.id)

    def read(self) -> DataFrame:
        return self._counts.read().drop("field")

    def changed_entries(self, batch_id: int) -> DataFrame:
        deltas = self._counts.batch(batch_id)
        daily_counts = self._counts.touched(
            batch_id, deltas.select("day"), combined=False
        )
        # Skip the join for the first batch, which holds the backlog and changes every count.
        changed = (
            deltas if batch_id == 0 else daily_counts.join(deltas, "field", "left_semi")
        )
        return self._entries(changed, daily_counts)

    def _entries(self, changed: DataFrame, daily_counts: DataFrame) -> DataFrame:
        return changed.groupBy(F.lit(self._store_key).alias("store_key"), "field").agg(
            F.nullifzero(F.sum("click_count")).cast("string").alias("content")
        )


class _UserCounts(ClickCounts):
    """Accepted click counts per day, user and ad, for batches with the daily limit enabled."""

    def __init__(self, folder: Folder):
        super().__init__(folder / "user_counts", USER_COUNTS_KEY, COUNTER_KEY_COLUMNS)
        self._counts.allowing_gaps()


class DailyAdCounts(ClickCounts):
    """Click counts per day, area, city and ad, plus the top ``n`` ads per day and area."""

    def __init__(
        self, folder: Folder, n: int = 3, top_key_prefix: str = AREA_TOP_KEY_PREFIX
    ):
        super().__init__(folder / "daily_counts", CITY_COUNTS_KEY, CITY_COUNTER_COLUMNS)
        self._n = n
        self._top_key_prefix = top_key_prefix

    def top_ads(self) -> DataFrame:
        """Return the top ads with their rank, breaking ties by ``ad_id`` in lexicographic order."""
        return self._leaders(self._counts.read())

    def _entries(self, changed: DataFrame, daily_counts: DataFrame) -> DataFrame:
        # The rows are pre-aggregated, so one shuffle covers the sum, ranking and JSON aggregation.
        area_entries = (
            self._leaders(daily_counts.repartition("day", "area"))
            .groupBy("day", "area")
            .agg(counts_json("ad_id", "click_count", order="rank").alias("content"))
            .select(F.concat(F.lit(self._top_key_prefix), "day"), "area", "content")
        )
        return super()._entries(changed, daily_counts).union(area_entries)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("day", "area", "ad_id").agg(
            F.sum("click_count").alias("click_count")
        )
        return top_per_group(
            totals, ["day", "area"], [F.desc("click_count"), "ad_id"], self._n
        )


class LastHourClicks:
    """Counts of clicks that arrived in the last hour, per ad and event-time minute (``HH:mm``).

    The window advances in steps of ``slide_ms`` and ends at the step of the latest arrival of any
    record. Clicks are aggregated once per step; a native sliding window would copy each 600 times.

    One table stores the per-step counts, their totals (null ``step``) and the window-end marker
    (null ``ad_id``). Each batch adds its steps and subtracts expired ones in a single write, which
    keeps all three consistent. Expired steps are removed by the next merge.
    """

    def __init__(
        self, folder: Folder, length_ms: int = HOUR_MS, slide_ms: int = 6 * SECOND_MS
    ):
        if length_ms % slide_ms:
            raise ValueError("The window's length must be a multiple of its slide.")
        self._slide_ms = slide_ms
        self._steps_inside = length_ms // slide_ms
        key = "step bigint, ad_id string, minute string"
        self._counts = CounterTable(
            folder / "last_hour", key, "click_count", cluster_by="step"
        )

    def update(self, batch: AdBatch) -> None:
        step = period_index(F.unix_millis("arrival_time"), self._slide_ms).alias("step")
        stored = self._counts.read(before=batch.id, combined=False)
        markers = stored.filter(F.col("ad_id").isNull()).select(
            "step", F.col("step").alias("was")
        )
        steps = markers.unionByName(
            _arrival_times(batch).select(step), allowMissingColumns=True
        )
        old_end, new_end = steps.agg(F.max("was"), F.max("step")).first()

        minute = clock_text(F.col("ts")).alias("minute")
        incoming = (
            batch.changes()
            .select(step, "ad_id", minute, "change")
            .filter(self._inside(new_end))
        )
        expired = stored.filter(
            self._inside(old_end) & ~self._inside(new_end) & F.col("ad_id").isNotNull()
        )
        deltas = incoming.union(
            expired.withColumn("click_count", -F.col("click_count"))
        )
        marker_rows = [
            (end, delta)
            for end, delta in [(old_end, -1), (new_end, 1)]
            if end is not None
        ]
        marker_deltas = literal_rows(
            batch.records.sparkSession, marker_rows, "step bigint, change bigint"
        )
        updates = (
            deltas.withColumn("step", F.explode(F.array("step", F.lit(None))))
            .unionByName(marker_deltas, allowMissingColumns=True)
            .withColumnRenamed("change", "click_count")
        )
        self._counts.add(updates, batch.id)

    def read(self) -> DataFrame:
        return self._counts.read().filter(F.col("step").isNull()).drop("step")

    def changed_entries(self, batch_id: int) -> DataFrame:
        # An ad whose clicks have all expired gets null content, which deletes its entry.
        is_total = F.col("step").isNull()
        changed_ads = self._counts.batch(batch_id).filter(is_total).select("ad_id")
        return (
            self._counts.touched(batch_id, changed_ads, combined=False)
            .filter(is_total)
            .repartition("ad_id")
            .groupBy("ad_id", "minute")
            .agg(F.sum("click_count").alias("click_count"))
            .groupBy(
                F.lit(LAST_HOUR_KEY).alias("store_key"), F.col("ad_id").alias("field")
            )
            .agg(counts_json("minute", "click_count", order="minute").alias("content"))
        )

    def _inside(self, last_step: int | None) -> Column:
        """Return whether a row's ``step`` is inside the window ending at ``last_step``."""
        return F.col("step") > F.lit(last_step) - self._steps_inside


class _BlacklistEntries:
    """Publishes each blocked user once, regardless of the source of the block."""

    def __init__(self, folder: Folder, blacklist: Blacklist):
        self._blacklist = blacklist
        self._published = BatchTable(
            folder / "published_users", BLOCKED_USERS.ddl
        ).allowing_gaps()

    def update(self, batch: AdBatch) -> None:
        already_published = self._published.read(before=batch.id)
        self._published.add(
            self._blacklist.users().subtract(already_published), batch.id
        )

    def read(self) -> DataFrame:
        return self._published.read()

    def changed_entries(self, batch_id: int) -> DataFrame:
        entries = self._published.batch(batch_id).select(
            F.lit(BLACKLIST_KEY), "user_id", F.lit("")
        )
        return entries.toDF("store_key", "field", "content")


def _arrival_times(batch: AdBatch) -> DataFrame:
    """Return the batch's ``arrival_time`` values, or only the latest if it is already known."""
    if batch.last_arrival_ms is None:
        return batch.records.select("arrival_time")
    latest = literal_rows(
        batch.records.sparkSession, [(batch.last_arrival_ms,)], "millis bigint"
    )
    return latest.select(F.timestamp_millis("millis").alias("arrival_time"))
