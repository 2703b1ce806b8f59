"""Forecast a day's ad clicks per area and hour of arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY_MS, HOUR_MS, day_start_ms, period_index
from shoptrail.plans.ads import drop_blocked
from shoptrail.storage import materialize


def hourly_forecast(
    clicks: DataFrame, blocked: DataFrame, day: str, training_days: int = 5
) -> DataFrame:
    """Return the ``forecast`` and the ``actual_count`` so far for each area and hour of ``day``.

    The forecast is the area's mean daily click count over the preceding ``training_days``, times
    the hour's share of clicks across all areas. Pooling the hourly profile reduces noise from
    small areas. Clicks from ``blocked`` users are excluded from both forecasts and actuals.
    """
    start_ms = day_start_ms(day)
    arrival = F.col("arrival_time")
    since = F.timestamp_millis(F.lit(start_ms - training_days * DAY_MS))
    until = F.timestamp_millis(F.lit(start_ms + DAY_MS))
    counts = materialize(
        drop_blocked(clicks.filter((arrival >= since) & (arrival < until)), blocked)
        .groupBy(
            "area",
            (period_index(F.col("arrival_ms"), HOUR_MS) % 24).cast("int").alias("hour"),
        )
        .agg(
            F.count_if(F.col("arrival_ms") < start_ms).alias("learned"),
            F.count_if(F.col("arrival_ms") >= start_ms).alias("actual_count"),
        ),
        "hourly-clicks",
    )
    training_total = counts.agg(F.sum("learned")).scalar()
    hourly_totals = counts.groupBy("hour").agg(F.sum("learned").alias("in_hour"))
    return (
        counts.groupBy("area")
        .agg((F.sum("learned") / training_days).alias("per_day"))
        .filter(F.col("per_day") > 0)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts, ["area", "hour"], "left")
        .join(F.broadcast(hourly_totals), "hour", "left")
        .fillna(0, ["actual_count", "in_hour"])
        .withColumn("forecast", F.col("per_day") * F.col("in_hour") / training_total)
        .select("area", "hour", "actual_count", "forecast")
    )
