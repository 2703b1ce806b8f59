"""Predict from a session's early activity whether it will result in an order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.conditions import PURCHASE_FLOW, PageFlow
from shoptrail.functions.actions import age_band, is_product_click
from shoptrail.functions.times import SECOND_MS, day_start_ms
from shoptrail.models.classifier import with_probability
from shoptrail.operators.joins import lookup, salted_join
from shoptrail.plans.visits import with_epoch_seconds
from shoptrail.storage import materialize

_FEATURES = (
    "actions",
    "searches",
    "clicks",
    "flow_views",
    "flow_depth",
    "stayed",
    "age_band",
    "gender",
    "professional",
    "past_odds",
)
# Pseudo-counts of sessions with and without an order, used to smooth each user's historical odds.
_PRIOR_ORDERS, _PRIOR_MISSES = 1, 3


def order_propensity(
    visits: DataFrame,
    users: DataFrame,
    cutoff_day: str,
    window_seconds: int = 60,
    flow: PageFlow = PURCHASE_FLOW,
) -> DataFrame:
    """Score sessions starting on or after ``cutoff_day`` with no order in their observation window.

    The window covers a session's first ``window_seconds``. ``probability`` is based on activity in
    that window, account attributes and the user's session outcomes before the cutoff. ``ordered``
    is the actual outcome. Events from ``cutoff_day`` onwards are excluded from training, including
    late orders in sessions that started earlier.
    """
    cutoff = day_start_ms(cutoff_day) // SECOND_MS
    sessions = materialize(
        _early_session_features(visits, users, window_seconds, flow), "openings"
    )
    history = sessions.filter(F.col("start") + window_seconds < cutoff).withColumn(
        "ordered", F.coalesce(F.col("first_order") < cutoff, F.lit(False))
    )
    user_stats = history.groupBy("user_id").agg(
        F.count_if("ordered").alias("orders"),
        F.count_if(~F.col("ordered")).alias("misses"),
    )

    def with_past_odds(
        df: DataFrame, excluded_orders: Column, excluded_misses: Column
    ) -> DataFrame:
        orders = F.coalesce(F.col("orders") - excluded_orders, F.lit(0)) + _PRIOR_ORDERS
        misses = F.coalesce(F.col("misses") - excluded_misses, F.lit(0)) + _PRIOR_MISSES
        with_stats = lookup(df, user_stats, "user_id", "left")
        return with_stats.withColumn("past_odds", F.ln(orders / misses))

    # Exclude each training session's own outcome from its user's history to avoid target leakage.
    label = F.col("ordered").cast("int")
    train_df = materialize(with_past_odds(history, label, 1 - label), "training")
    scoring_df = with_past_odds(
        sessions.filter(F.col("start") >= cutoff), F.lit(0), F.lit(0)
    )
    return with_probability(train_df, scoring_df, _FEATURES, "ordered").select(
        "session_id", F.col("first_order").isNotNull().alias("ordered"), "probability"
    )


def _early_session_features(
    visits: DataFrame, users: DataFrame, seconds: int, flow: PageFlow
) -> DataFrame:
    """Build features from each session's first ``seconds``, dropping those that ordered by then."""
    events = with_epoch_seconds(visits)
    event_time = F.col("second")
    window_end = F.col("start") + seconds
    eligible_sessions = (
        events.groupBy("session_id")
        .agg(
            F.min(event_time).alias("start"),
            F.min(F.when(F.col("order_product_ids").isNotNull(), event_time)).alias(
                "first_order"
            ),
        )
        .filter(F.col("first_order").isNull() | (F.col("first_order") > window_end))
    )
    flow_step = F.array_position(
        F.lit(list(flow.order)).cast("array<bigint>"), F.col("page_id")
    )
    session_features = (
        salted_join(events, eligible_sessions, "session_id")
        .filter(event_time <= window_end)
        .groupBy("session_id", "start", "first_order")
        .agg(
            F.min("user_id").alias("user_id"),
            F.log1p(F.count("*")).alias("actions"),
            F.log1p(F.count("search_keyword")).alias("searches"),
            F.log1p(F.count_if(is_product_click())).alias("clicks"),
            F.log1p(F.count_if(flow.has_page())).alias("flow_views"),
            F.max(flow_step).cast("string").alias("flow_depth"),
            ((F.max(event_time) - F.col("start")) / seconds).alias("stayed"),
        )
    )
    user_features = users.groupBy("user_id").agg(
        age_band(F.max("age")).cast("string").alias("age_band"),
        *(
            F.min(F.lower(F.trim(column))).alias(column)
            for column in ("gender", "professional")
        ),
    )
    return lookup(session_features, user_features, "user_id", "left")
