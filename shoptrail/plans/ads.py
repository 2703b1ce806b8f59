"""Batch reports on the ad clicks returned by :func:`shoptrail.sources.ad_log.ad_clicks`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import age_band
from shoptrail.functions.sketches import bitmap_bit_mask, bitmap_word_index
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    day_text,
    period_index,
)
from shoptrail.operators.joins import lookup, salted_join
from shoptrail.operators.overlap import linked_components
from shoptrail.operators.ranking import share_within
from shoptrail.operators.sequences import as_of_join
from shoptrail.plans.visits import with_epoch_seconds
from shoptrail.storage import materialize

# Maximum clicks allowed per user, ad and day.
DAILY_CLICK_LIMIT = 100
CANDIDATE_LIMITS = (5, 10, 20, 50, 100, 200, 500)
# Exclusive upper bounds. A delay is assigned to the first band that matches.
DELAY_BANDS = {
    "early": 0,
    "under_2s": 2 * SECOND_MS,
    "under_1m": MINUTE_MS,
    "under_1h": HOUR_MS,
    "under_1d": DAY_MS,
}


def drop_blocked(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` is on the blacklist, using an exact string match.

    The blacklist grows with the shop, so it is broadcast only while it is small.
    """
    return salted_join(df, blacklist, "user_id", "left_anti").select(*df.columns)


def mark_blocked(user_counts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag to per-user counts, true if ``user_id`` is on the blacklist."""
    flags = blacklist.select("user_id").distinct().withColumn("is_listed", F.lit(True))
    return lookup(user_counts, flags, "user_id", "left").fillna({"is_listed": False})


def audience_profile(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Count clicks and users per ad, gender and age band, deduplicating accounts first."""
    accounts = users.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.min("gender").alias("gender"), age_band(F.max("age")).alias("age_band")
    )
    user_counts = clicks.groupBy("ad_id", "user_id").agg(F.count("*").alias("clicks"))
    return (
        lookup(user_counts, accounts, "user_id", "left")
        .groupBy("ad_id", "gender", "age_band")
        .agg(F.sum("clicks").alias("click_count"), F.count("*").alias("user_count"))
        .withColumn("share", share_within("click_count", ["ad_id"]))
    )


def blacklist_impact(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Count blacklisted, over-limit and valid clicks per day and ad."""
    user_counts = clicks.groupBy("day", "ad_id", "user_id").agg(
        F.count("*").alias("clicks")
    )
    blacklisted = F.when(F.col("is_listed"), F.col("clicks")).otherwise(0)
    excess = F.greatest(F.col("clicks") - blacklisted - limit, F.lit(0))
    return (
        mark_blocked(user_counts, blacklist)
        .groupBy("day", "ad_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(blacklisted).alias("listed_count"),
            F.sum(excess).alias("excess_count"),
            F.sum(F.col("clicks") - blacklisted - excess).alias("valid_count"),
        )
    )


def limit_sweep(
    clicks: DataFrame, blacklist: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the blacklisted and other users who exceed each candidate daily limit.

    ``listed_share`` is the recall: the fraction of blacklisted users with clicks the limit flags.
    """
    peaks = (
        clicks.groupBy("day", "user_id", "ad_id")
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("peak"))
    )
    is_blacklisted = F.col("is_listed")

    def evaluate(limit: int) -> Column:
        exceeds_limit = F.col("peak") > limit
        true_positives = F.count_if(exceeds_limit & is_blacklisted)
        return F.struct(
            F.lit(limit).alias("daily_limit"),
            true_positives.alias("listed_users"),
            F.count_if(exceeds_limit & ~is_blacklisted).alias("other_users"),
            F.try_divide(true_positives, F.count_if(is_blacklisted)).alias(
                "listed_share"
            ),
        )

    metrics = mark_blocked(peaks, blacklist).agg(
        F.array(*map(evaluate, limits)).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes"))


def delivery_audit(records: DataFrame) -> DataFrame:
    """Report the offset range and the duplicate and missing record counts per raw log shard.

    Offsets are aggregated into bitmaps, so only one row per 64 offsets is shuffled.
    """
    first = F.min("first")
    last = F.max("last")
    distinct_count = F.sum(F.bit_count("bits"))
    return (
        records.groupBy("log_shard", bitmap_word_index("log_offset"))
        .agg(
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.bit_or(bitmap_bit_mask("log_offset")).alias("bits"),
            F.count("*").alias("deliveries"),
        )
        .groupBy("log_shard")
        .agg(
            first.alias("first_offset"),
            last.alias("last_offset"),
            distinct_count.alias("record_count"),
            (F.sum("deliveries") - distinct_count).alias("repeat_count"),
            (last - first + 1 - distinct_count).alias("missing_count"),
        )
    )


def order_attribution(
    clicks: DataFrame, visits: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Count clicks, orders and buyers per ad using last-click attribution."""
    clicks = materialize(
        clicks.select("user_id", F.col("ts").alias("time"), "ad_id"), "clicks"
    )
    orders = (
        with_epoch_seconds(visits.dropna(subset=["user_id", "order_product_ids"]))
        .select(
            F.col("user_id").cast("string").alias("user_id"),
            "session_id",
            (F.col("second") * SECOND_MS).alias("time"),
        )
        .distinct()
    )
    conversions = (
        as_of_join(
            orders, clicks, ["user_id"], lookback_ms, tick=SECOND_MS, labels=["ad_id"]
        )
        .groupBy("ad_id")
        .agg(
            F.sum("probes").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )
    click_counts = clicks.groupBy("ad_id").agg(F.count("*").alias("click_count"))
    return click_counts.join(conversions, "ad_id", "left").fillna(0)


def arrival_lateness(clicks: DataFrame) -> DataFrame:
    """Count clicks per arrival day and delay band (arrival time minus event time)."""
    delay = F.col("arrival_ms") - F.col("ts")
    bands = [F.when(delay < bound, name) for name, bound in DELAY_BANDS.items()]
    return (
        clicks.groupBy(
            day_text(F.col("arrival_ms")).alias("arrival_day"),
            F.coalesce(*bands, F.lit("later")).alias("band"),
        )
        .agg(F.count("*").alias("click_count"), F.max(delay).alias("max_delay_ms"))
        .withColumn("share", share_within("click_count", ["arrival_day"]))
    )


def detect_click_rings(
    clicks: DataFrame, blacklist: DataFrame, min_coclicks: int = 3
) -> DataFrame:
    """Find connected components of accounts linked by at least ``min_coclicks`` co-clicks.

    Two accounts co-click when they click the same ad from the same city in the same second.
    """
    click_key = F.struct(
        "ad_id", "city", period_index(F.col("ts"), SECOND_MS).alias("second")
    )
    user_groups = (
        clicks.filter(F.col("user_id") != "")
        .select(F.col("user_id").alias("item"), click_key.alias("group"))
        .distinct()
    )
    sizes = (
        user_groups.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = lookup(user_groups, sizes, "group").withColumn("weight", F.lit(1))
    clusters = linked_components(materialize(members, "occasions"), min_coclicks)
    accounts = clusters.select(
        F.col("item").alias("user_id"), F.col("component").alias("ring_id")
    )
    rings = (
        mark_blocked(accounts, blacklist)
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_size"),
            F.count_if("is_listed").alias("listed_count"),
        )
    )
    return lookup(accounts, rings, "ring_id").select("user_id", *rings.columns)
