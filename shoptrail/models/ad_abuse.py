"""Detect ad click abuse from account behaviour. Clicks without a user are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR_MS, MINUTE_MS, period_index
from shoptrail.models.classifier import with_probability
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.ads import DAILY_CLICK_LIMIT, drop_blocked, mark_blocked
from shoptrail.storage import materialize

# Clicks before this UTC hour count as night-time, when most of the shop's customers are asleep.
NIGHT_END_HOUR = 6
# Per-account features. Higher values are more suspicious.
SIGNALS = (
    "volume",
    "bursts",
    "long_runs",
    "same_ads",
    "city_hopping",
    "night",
    "wrong_clock",
)

# Below this variance, a signal is constant across accounts apart from rounding error.
_MIN_VARIANCE = 1e-12


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Return one row per user with their ``click_count`` and the :data:`SIGNALS`."""
    hour = period_index(F.col("ts"), HOUR_MS)
    count = F.count("*")

    def duplicate_ratio(column: Column | str) -> Column:
        return 1 - F.count_distinct(column) / count

    return (
        clicks.filter(F.col("user_id") != "")
        .groupBy("user_id")
        .agg(
            count.alias("click_count"),
            F.ln(count).alias("volume"),
            duplicate_ratio(period_index(F.col("ts"), MINUTE_MS)).alias("bursts"),
            duplicate_ratio(hour).alias("long_runs"),
            duplicate_ratio("ad_id").alias("same_ads"),
            F.ln(F.count_distinct("city")).alias("city_hopping"),
            (F.count_if(hour % 24 < NIGHT_END_HOUR) / count).alias("night"),
            (
                F.count_if(F.abs(F.col("arrival_ms") - F.col("ts")) > HOUR_MS) / count
            ).alias("wrong_clock"),
        )
    )


def abuse_scores(clicks: DataFrame, blocked: DataFrame, held_out: Column) -> DataFrame:
    """Score the ``held_out`` users from 0 to 1 by how closely they resemble blacklisted users.

    The model is trained on the click features of all other users, labelled by blacklist membership.
    """
    users = materialize(
        mark_blocked(build_click_features(clicks), blocked), "behaviour"
    )
    scored = with_probability(
        users.filter(~held_out), users.filter(held_out), SIGNALS, "is_listed"
    )
    return scored.select(
        "user_id", "click_count", "is_listed", F.col("probability").alias("score")
    )


def detect_anomalous_accounts(
    clicks: DataFrame,
    blocked: DataFrame,
    prior_clicks: int = 10,
    min_score: float = 3.0,
    limit: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Score every non-blacklisted account within the daily click limit and flag the outliers.

    An account's ``score`` is the z-score of its strongest ``signal`` relative to the ``typical``
    value. Small samples are noisy, so it is shrunk as if the account had ``prior_clicks`` extra
    typical clicks. ``is_unusual`` is true when the score is at least ``min_score``.
    """
    clicks = drop_blocked(clicks, blocked)
    over_limit = (
        clicks.groupBy("day", "user_id", "ad_id").count().filter(F.col("count") > limit)
    )
    accounts = build_click_features(clicks).join(over_limit, "user_id", "left_anti")
    weight = F.col("click_count") / (F.col("click_count") + prior_clicks)
    value = F.col("value")
    signals = materialize(accounts, "behaviour").unpivot(
        ["user_id", "click_count"], list(SIGNALS), "signal", "value"
    )
    mean = F.sum(weight * value) / F.sum(weight)
    variance = F.sum(weight * value * value) / F.sum(weight) - mean * mean
    # Deviations are shrunk, so scale the standard deviation by the weighted mean shrinkage factor.
    stddev = (
        F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE)))
        * F.sum(weight**2)
        / F.sum(weight)
    )
    signal_stats = signals.groupBy("signal").agg(
        mean.alias("typical"), stddev.alias("spread")
    )
    z_score = weight * (value - F.col("typical")) / F.col("spread")
    scored = signals.join(F.broadcast(signal_stats), "signal").withColumn(
        "score", z_score
    )
    return (
        top_per_group(scored, ["user_id"], [F.desc("score"), "signal"], 1)
        .select("user_id", "click_count", "signal", "value", "typical", "score")
        .withColumn("is_unusual", F.col("score") >= min_score)
    )
