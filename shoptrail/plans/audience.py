"""Audience reports: traffic by area and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import is_day


def area_traffic(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute exact action, session, user and payer counts by date and area, by date, and overall.

    The rollup and distinct counts expand their input, so the log is pre-aggregated to roughly one
    row per session.
    """
    sessions = (
        visits.join(cities.select("city_id", "area"), "city_id", "left")
        .groupBy("date", "area", "session_id", "user_id")
        .agg(
            F.count("*").alias("actions"), F.count("pay_product_ids").alias("payments")
        )
    )
    level = (
        F.when(F.grouping("date") == 1, "all")
        .when(F.grouping("area") == 1, "day")
        .otherwise("area")
    )
    counts = {
        "action_count": F.sum("actions"),
        "session_count": F.count_distinct("session_id"),
        "user_count": F.count_distinct("user_id"),
        "payer_count": F.count_distinct(
            F.when(F.col("payments") > 0, F.col("user_id"))
        ),
    }
    return (
        sessions.rollup("date", "area")
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
        .select("level", "date", "area", *counts)
    )


def retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active day."""
    active_days = (
        visits.filter(F.col("user_id").isNotNull() & is_day(F.col("date")))
        .select("user_id", F.col("date").try_cast("date").alias("day"))
        .distinct()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    )
    return (
        active_days.groupBy(
            F.col("first_day").cast("string").alias("cohort_date"),
            F.date_diff("day", "first_day").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        # Every user in a cohort is active on day 0, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
