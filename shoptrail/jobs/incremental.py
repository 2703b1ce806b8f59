"""Aggregate tables that are updated incrementally, without reprocessing earlier loads.

Load ids are consecutive. Applying a load is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    ACTION_COUNT_COLUMNS,
    category_action_type,
    count_by_action_type,
)
from shoptrail.functions.sketches import distinct_estimate, distinct_sketch
from shoptrail.functions.times import is_day
from shoptrail.sinks.batch_tables import Measures, MergeTable
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.storage import Folder


class IncrementalTable(ABC):
    """Base class for tables maintained by merging in each load's aggregates."""

    def __init__(self, folder: Folder, schema: str, measures: Measures):
        self._table = MergeTable(folder, schema, measures)

    def apply(self, df: DataFrame, load_id: int) -> None:
        """Upsert the load into the table, unless it has already been applied."""
        if not self._table.has(load_id):
            self._table.add(self._summarize(df, load_id), load_id)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._table.read()

    @abstractmethod
    def _summarize(self, df: DataFrame, load_id: int, /) -> DataFrame:
        """Transform a load into the table's key and measure columns."""


class AdTotals(IncrementalTable):
    """Click counts per day, area and ad, with the first and last contributing load ids."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "ad_totals",
            "day string, area string, ad_id string, "
            "click_count bigint, first_load int, last_load int",
            {"click_count": F.sum, "first_load": F.min, "last_load": F.max},
        )

    def _summarize(self, records_df: DataFrame, load_id: int) -> DataFrame:
        measures = {
            "click_count": F.lit(1),
            "first_load": F.lit(load_id),
            "last_load": F.lit(load_id),
        }
        return ad_clicks(records_df).withColumns(measures)


class UserProfiles(IncrementalTable):
    """Per-user first and last action times, counts by action type, last city and last load id."""

    def __init__(self, folder: Folder):
        count_cols = ["action_count", *ACTION_COUNT_COLUMNS]
        super().__init__(
            folder / "user_profiles",
            "user_id bigint, first_time string, last_time string, "
            + "".join(f"{name} bigint, " for name in count_cols)
            + "last_city struct<action_time: string, city_id: bigint>, last_load int",
            {
                "first_time": F.min,
                **dict.fromkeys(count_cols, F.sum),
                **dict.fromkeys(["last_time", "last_city", "last_load"], F.max),
            },
        )

    def _summarize(self, visits_df: DataFrame, load_id: int) -> DataFrame:
        # Store the event time with the city, since later loads may contain late-arriving actions.
        city_with_time = F.when(
            F.col("city_id").isNotNull(), F.struct("action_time", "city_id")
        )
        return (
            visits_df.filter(F.col("user_id").isNotNull())
            .withColumn("kind", category_action_type())
            .groupBy("user_id")
            .agg(
                F.min("action_time").alias("first_time"),
                F.max("action_time").alias("last_time"),
                F.count("*").alias("action_count"),
                *count_by_action_type(),
                F.max(city_with_time).alias("last_city"),
                F.lit(load_id).alias("last_load"),
            )
        )

    def read(self) -> DataFrame:
        profiles_df = super().read().withColumn("last_city", F.col("last_city.city_id"))
        return profiles_df.withColumnRenamed("last_city", "last_city_id")


class ActiveUsers(IncrementalTable):
    """Approximate daily and weekly active users, from one HLL sketch of at most 16 kB per day."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "active_users",
            "date string, action_count bigint, users binary",
            {"action_count": F.sum, "users": F.hll_union_agg},
        )

    def _summarize(self, visits_df: DataFrame, load_id: int) -> DataFrame:
        return (
            visits_df.filter(F.col("user_id").isNotNull() & is_day(F.col("date")))
            .groupBy("date")
            .agg(
                F.count("*").alias("action_count"),
                distinct_sketch("user_id").alias("users"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per stored date; weekly users cover the 7-day window ending on it."""
        is_same_day = F.col("ahead") == 0
        week_end = F.date_add(F.col("date").cast("date"), "ahead").cast("string")
        return (
            self._table.read()
            .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .groupBy(week_end.alias("date"))
            .agg(
                F.sum(F.when(is_same_day, F.col("action_count"))).alias("action_count"),
                distinct_estimate(F.when(is_same_day, F.col("users"))).alias(
                    "daily_users"
                ),
                distinct_estimate("users").alias("weekly_users"),
            )
            .filter(F.col("action_count").isNotNull())
        )
