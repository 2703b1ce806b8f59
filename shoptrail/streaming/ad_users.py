"""Ad job reports on per-user click behaviour.

These reports depend on the event-time order of a user's clicks, including late arrivals. Each
batch therefore reads and updates only the stored aggregates adjacent in time to its clicks.
The tables are clustered by time, so the data read per batch does not grow with their history.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shoptrail.functions.logic import any_of
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_index,
)
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import assign_sessions, rolling_totals
from shoptrail.sinks.batch_tables import CounterTable, MergeTable
from shoptrail.storage import Folder, cached
from shoptrail.streaming.ad_job import AdBatch

MAX_TIME_RANGES = 100


class DoubleClicks:
    """Duplicate and billable click counts per day and ad.

    A click is a duplicate if the same user clicked the same ad within the previous ``gap_ms``.
    Clicks are bucketed into periods of that length. Within a period, every click after the first
    is a duplicate, and the first depends only on the previous period's last click. Three aggregates
    per period therefore suffice at any click volume. Clicks without a user ID are never duplicates.
    """

    def __init__(self, folder: Folder, gap_ms: int = 10 * SECOND_MS):
        if DAY_MS % gap_ms:
            raise ValueError("A day must be a multiple of the gap.")
        self._gap_ms = gap_ms
        self._periods = MergeTable(
            folder / "click_periods",
            "day string, user_id string, ad_id string, period bigint, "
            "click_count bigint, first_ts bigint, last_ts bigint",
            {"click_count": F.sum, "first_ts": F.min, "last_ts": F.max},
            cluster_by="period",
        )
        self._totals = CounterTable(
            folder / "double_clicks",
            "day string, ad_id string",
            "click_count",
            "double_count",
        )

    def update(self, batch: AdBatch) -> None:
        ts = F.col("ts")
        measures = {"click_count": F.lit(1), "first_ts": ts, "last_ts": ts}
        clicks = batch.clicks.withColumns(
            {"period": period_index(ts, self._gap_ms), **measures}
        )
        self._periods.add(clicks, batch.id)
        new_periods = self._periods.batch(batch.id)
        adjacent_keys = _adjacent_periods(new_periods, ["user_id", "ad_id"])
        with cached(self._periods.earlier(batch.id, adjacent_keys)) as existing:
            merged = self._periods.combine(existing.unionByName(new_periods))
            self._totals.revise(self._tally(existing), self._tally(merged), batch.id)

    def read(self) -> DataFrame:
        billable_count = F.col("click_count") - F.col("double_count")
        return self._totals.read().withColumn("billable_count", billable_count)

    def _tally(self, periods: DataFrame) -> DataFrame:
        # Partition by day to bound the window size. Each day's last period is also copied into
        # the next day's partition so that lag() works across midnight.
        periods_per_day = DAY_MS // self._gap_ms
        day, next_day = (
            period_index(F.col("period") + step, periods_per_day) for step in (0, 1)
        )
        day_window = Window.partitionBy("user_id", "ad_id", "seen_from").orderBy(
            "period"
        )
        elapsed_ms = F.col("first_ts") - F.lag("last_ts").over(day_window)
        duplicates = F.col("click_count") - F.when(
            elapsed_ms <= self._gap_ms, 0
        ).otherwise(1)
        return (
            periods.withColumn("seen_from", F.explode(F.sequence(day, next_day)))
            .withColumn(
                "double_count", F.when(F.col("user_id") != "", duplicates).otherwise(0)
            )
            .filter(F.col("seen_from") == day)
        )


class RateLimit:
    """Users with more than ``limit`` clicks, across all ads, in any rolling window of ``span_ms``.

    Additional clicks can only raise a user's peak or move their first violation earlier. Results
    from partial data therefore remain valid and can be merged with max and min.
    """

    def __init__(self, folder: Folder, limit: int = 20, span_ms: int = MINUTE_MS):
        self._limit = limit
        self._span_ms = span_ms
        self._moments = CounterTable(
            folder / "click_moments",
            "user_id string, period bigint, ts bigint",
            "click_count",
            cluster_by="period",
        )
        self._offenders = MergeTable(
            folder / "rate_offenders",
            "user_id string, peak_clicks bigint, first_ts bigint",
            {"peak_clicks": F.max, "first_ts": F.min},
        )

    def update(self, batch: AdBatch) -> None:
        clicks = batch.clicks.withColumn(
            "period", period_index(F.col("ts"), self._span_ms)
        )
        self._moments.count(clicks.filter(F.col("user_id") != ""), batch.id)
        adjacent_keys = _adjacent_periods(self._moments.batch(batch.id), ["user_id"])
        counts_by_ts = self._moments.touched(batch.id, adjacent_keys)
        violations = (
            rolling_totals(counts_by_ts, "user_id", "ts", "click_count", self._span_ms)
            .filter(F.col("total") > self._limit)
            .withColumnsRenamed({"total": "peak_clicks", "ts": "first_ts"})
        )
        self._offenders.add(violations, batch.id)

    def read(self) -> DataFrame:
        return self._offenders.read()


class ClickSessions:
    """Per-user click sessions that end after more than ``gap_ms`` of inactivity.

    The table has one row per session and ad. Each batch reads the sessions that its clicks could
    extend or bridge, merges them with those clicks, and replaces them with the result.
    """

    def __init__(self, folder: Folder, gap_ms: int = 30 * MINUTE_MS):
        self._gap_ms = gap_ms
        self._sessions = CounterTable(
            folder / "click_sessions",
            "user_id string, start bigint, end bigint, ad_id string",
            "click_count",
            cluster_by="end",
        )

    def update(self, batch: AdBatch) -> None:
        spans = (
            batch.clicks.filter(F.col("user_id") != "")
            .groupBy(
                "user_id",
                "ad_id",
                period_index(F.col("ts"), self._gap_ms).alias("period"),
            )
            .agg(
                F.min("ts").alias("start"),
                F.max("ts").alias("end"),
                F.count("*").alias("click_count"),
            )
            .drop("period")
        )
        with cached(spans), cached(self._within_reach(spans, batch.id)) as prior:
            merged = assign_sessions(
                spans.unionByName(prior), "user_id", self._gap_ms
            ).withColumns(
                {"start": F.col("session_start"), "end": F.col("session_end")}
            )
            self._sessions.revise(prior, merged, batch.id)

    def read(self) -> DataFrame:
        return (
            self._sessions.read()
            .groupBy(
                "user_id",
                F.col("start").alias("start_ts"),
                F.col("end").alias("end_ts"),
            )
            .agg(
                F.sum("click_count").alias("click_count"),
                F.count("*").alias("ad_count"),
            )
        )

    def _within_reach(self, spans: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within ``gap_ms`` of their user's time range in this batch."""
        start, end = F.col("start"), F.col("end")

        def is_near(min_ts: Column | int, max_ts: Column | int) -> Column:
            return (start <= max_ts + self._gap_ms) & (end >= min_ts - self._gap_ms)

        def filter_sessions(df: DataFrame) -> DataFrame:
            df = df.filter(
                any_of(is_near(*bounds) for bounds in _covering_time_ranges(spans))
            )
            user_ranges = spans.groupBy("user_id").agg(
                F.min(start).alias("from"), F.max(end).alias("to")
            )
            return lookup(df, user_ranges, "user_id").filter(
                is_near(F.col("from"), F.col("to"))
            )

        return self._sessions.read(before=batch_id, select=filter_sessions)


def _adjacent_periods(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct keys paired with their previous, current and next period."""
    periods = F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1)).alias(
        "period"
    )
    return df.select(*keys, periods).distinct()


def _covering_time_ranges(spans: DataFrame) -> list[Row]:
    """Return at most ``MAX_TIME_RANGES`` ranges covering all spans, bucketed by hour or coarser."""
    bucket_ms = HOUR_MS
    while True:
        buckets = spans.groupBy(
            period_index(F.col("start"), bucket_ms).alias("stretch")
        )
        ranges = (
            buckets.agg(F.min("start"), F.max("end"))
            .drop("stretch")
            .take(MAX_TIME_RANGES + 1)
        )
        if len(ranges) <= MAX_TIME_RANGES:
            return ranges
        bucket_ms *= 24
