"""Ad job reports that count clicks and distinct users per ad over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sketches import distinct_estimate, distinct_sketch
from shoptrail.functions.times import HOUR_MS, MINUTE_MS, minute_text, period_index
from shoptrail.sinks.batch_logs import BatchLog
from shoptrail.sinks.batch_tables import CounterTable, MergeTable
from shoptrail.sources.ad_log import CLICK_SCHEMA
from shoptrail.storage import Folder
from shoptrail.streaming.ad_job import AdBatch


class MinuteCounts:
    """Click counts per ad in one-minute event-time windows, with ``grace_ms`` of allowed lateness.

    Lateness is based on each click's arrival time rather than a watermark, which a single fast
    clock could advance. Late clicks are counted separately and retained.
    """

    def __init__(self, folder: Folder, grace_ms: int = 10 * MINUTE_MS):
        self._grace_ms = grace_ms
        self._counts = CounterTable(
            folder / "minute_counts",
            "ad_id string, minute bigint",
            "click_count",
            "late_count",
        )
        self._late = BatchLog(
            folder / "late_clicks", f"{CLICK_SCHEMA}, arrival_time timestamp"
        )

    def update(self, batch: AdBatch) -> None:
        minute = period_index(F.col("ts"), MINUTE_MS) * MINUTE_MS
        is_late = F.col("arrival_time") > F.timestamp_millis(
            minute + MINUTE_MS + self._grace_ms
        )
        counts = {
            "click_count": (~is_late).cast("int"),
            "late_count": is_late.cast("int"),
        }
        self._counts.add(
            batch.clicks.withColumns({"minute": minute, **counts}), batch.id
        )
        self._late.add(batch.clicks.filter(is_late), batch.id)

    def read(self) -> DataFrame:
        return self._counts.read().withColumn("minute", minute_text(F.col("minute")))

    def late_clicks(self) -> DataFrame:
        return self._late.read()

    def compact(self) -> None:
        self._late.compact()


class TrailingCounts:
    """Click counts per ad in sliding arrival-time windows of length ``steps * step_ms``.

    Clicks are pre-aggregated per step, so only the counts are exploded into the windows.
    """

    def __init__(self, folder: Folder, step_ms: int = 5 * MINUTE_MS, steps: int = 12):
        self._step_ms = step_ms
        self._steps = steps
        self._counts = CounterTable(
            folder / "trailing_counts", "window_end bigint, ad_id string", "click_count"
        )

    def update(self, batch: AdBatch) -> None:
        window_end_steps = F.sequence(F.col("step") + 1, F.col("step") + self._steps)
        counts = (
            _count_clicks_per_step(batch.clicks, self._step_ms)
            .withColumn("end", F.explode(window_end_steps))
            .withColumn("window_end", F.col("end") * self._step_ms)
        )
        self._counts.add(counts, batch.id)

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "window_end", minute_text(F.col("window_end"))
        )


class SpikeAlerts:
    """Hours when an ad's clicks reach ``min_clicks`` and exceed ``factor`` times its trailing mean.

    Each hour's clicks are also added to the baselines of the next ``hours`` hours, so every row
    can be evaluated on its own, regardless of batch order.
    """

    def __init__(
        self, folder: Folder, min_clicks: int = 20, factor: int = 3, hours: int = 24
    ):
        self._min_clicks = min_clicks
        self._factor = factor
        self._hours = hours
        self._counts = CounterTable(
            folder / "hourly_levels",
            "ad_id string, hour bigint",
            "click_count",
            "previous_count",
        )

    def update(self, batch: AdBatch) -> None:
        is_current_hour = F.col("ahead") == 0
        click_count = F.col("click_count")
        counts = (
            _count_clicks_per_step(batch.clicks, HOUR_MS)
            .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(self._hours))))
            .select(
                "ad_id",
                ((F.col("step") + F.col("ahead")) * HOUR_MS).alias("hour"),
                F.when(is_current_hour, click_count).otherwise(0).alias("click_count"),
                F.when(is_current_hour, 0)
                .otherwise(click_count)
                .alias("previous_count"),
            )
        )
        self._counts.add(counts, batch.id)

    def read(self) -> DataFrame:
        click_count = F.col("click_count")
        is_spike = click_count * self._hours > F.col("previous_count") * self._factor
        alerts = self._counts.read().filter(
            (click_count >= self._min_clicks) & is_spike
        )
        return alerts.withColumn("hour", minute_text(F.col("hour")))


class Reach:
    """Click counts and approximate distinct users per ad, by day and across ``all`` days.

    Each row stores a fixed-size HyperLogLog sketch, and overall reach is estimated from the union
    of the daily sketches. Clicks without a user ID are excluded.
    """

    def __init__(self, folder: Folder):
        self._days = MergeTable(
            folder / "reach",
            "ad_id string, day string, click_count bigint, users binary",
            {"click_count": F.sum, "users": F.hll_union_agg},
        )

    def update(self, batch: AdBatch) -> None:
        daily_stats = (
            batch.clicks.filter(F.col("user_id") != "")
            .groupBy("ad_id", "day")
            .agg(
                F.count("*").alias("click_count"),
                distinct_sketch("user_id").alias("users"),
            )
        )
        self._days.add(daily_stats, batch.id)

    def read(self) -> DataFrame:
        return (
            self._days.read()
            .withColumn("day", F.explode(F.array("day", F.lit("all"))))
            .groupBy("ad_id", "day")
            .agg(
                F.sum("click_count").alias("click_count"),
                distinct_estimate("users").alias("reach"),
            )
        )


def _count_clicks_per_step(clicks: DataFrame, step_ms: int) -> DataFrame:
    step = period_index(F.col("arrival_ms"), step_ms).alias("step")
    return clicks.groupBy("ad_id", step).agg(F.count("*").alias("click_count"))
