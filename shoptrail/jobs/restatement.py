"""Restate published ad counts to exclude duplicate records and subsequently blocked users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import salted_join
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.storage import materialize
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.dashboard import (
    CITY_COUNTER_COLUMNS,
    CITY_COUNTS_KEY,
    counter_field,
)


def restate_counts(
    records_df: DataFrame, blacklist: Blacklist, store: TableStore
) -> DataFrame:
    """Recompute the published counts per day, area, city and ad from ``records_df``.

    ``records_df`` must contain every record the dashboard has consumed. Records are deduplicated,
    and all clicks from blocked users are excluded regardless of click time. Only changed counts are
    written and zero counts are deleted, so the job is idempotent. If the dashboard later
    republishes a field, that field shows the live count until the next run.

    Returns a per-field audit of clicks, excluding manually blacklisted users: ``repeat_count``
    counts duplicate deliveries, while ``blocked_count`` and ``valid_count`` count distinct
    records.
    """
    audit_df = materialize(_audit_clicks(records_df, blacklist), "count-audit")
    restated_count = F.nullifzero("valid_count").cast("string")
    corrections_df = (
        store.read(CITY_COUNTS_KEY)
        .join(audit_df, "field", "left")
        .filter(~restated_count.eqNullSafe(F.col("content")))
        .select("store_key", "field", restated_count.alias("content"))
    )
    store.correct(corrections_df)
    return audit_df


def _audit_clicks(records_df: DataFrame, blacklist: Blacklist) -> DataFrame:
    blocked_users_df = materialize(blacklist.read(), "blacklist")
    return (
        salted_join(ad_clicks(records_df), blocked_users_df, "user_id", "left")
        .filter(F.coalesce("is_new", F.lit(True)))
        .groupBy(
            "log_shard", "log_offset", counter_field(CITY_COUNTER_COLUMNS), "is_new"
        )
        .agg(F.count("*").alias("deliveries"))
        .groupBy("field")
        .agg(
            F.sum(F.col("deliveries") - 1).alias("repeat_count"),
            F.count("is_new").alias("blocked_count"),
            F.count_if(F.col("is_new").isNull()).alias("valid_count"),
        )
    )
