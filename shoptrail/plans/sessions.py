"""Session metrics and gap-based sessionization. Rows without a valid timestamp are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    category_action_type,
    count_by_action_type,
    sum_action_counts,
)
from shoptrail.functions.sketches import bitmap_bit_mask, bitmap_word_index
from shoptrail.functions.times import SECOND_MS, day_text, period_index, second_text
from shoptrail.operators.sequences import assign_sessions, as_of_join
from shoptrail.plans.visits import with_epoch_seconds
from shoptrail.storage import materialize

# Inclusive lower bounds of the session duration and action count buckets.
LENGTH_BUCKETS = {"seconds": (0, 1, 10, 60, 300, 1800), "actions": (1, 2, 4, 10, 30)}
DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def summarize_sessions(visits: DataFrame) -> DataFrame:
    """Return one row per session with its user, time range and action counts by type.

    Distinct pages are aggregated into bitmaps, so only a row or two per session is shuffled.
    """
    start, end = F.min("start"), F.max("end")
    return (
        with_epoch_seconds(visits)
        .withColumn("kind", category_action_type())
        .groupBy("session_id", bitmap_word_index("page_id"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.count("*").alias("actions"),
            F.bit_or(bitmap_bit_mask("page_id")).alias("pages"),
            F.count("search_keyword").alias("searches"),
            *count_by_action_type(),
        )
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            _format_epoch_seconds(start).alias("start_time"),
            _format_epoch_seconds(end).alias("end_time"),
            (end - start).alias("duration_seconds"),
            F.sum("actions").alias("action_count"),
            F.sum(F.bit_count("pages")).alias("page_count"),
            F.sum("searches").alias("search_count"),
            *sum_action_counts(),
        )
    )


def length_distribution(visits: DataFrame) -> DataFrame:
    """Count sessions per duration bucket and per action count bucket, including empty buckets."""

    def aggregate_bucket(measure: str, start: int, end: int | None) -> Column:
        in_bucket = (
            F.col(measure).between(start, end - 1) if end else F.col(measure) >= start
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(start).cast("bigint").alias("band_start"),
            F.count_if(in_bucket).alias("session_count"),
            F.try_divide(F.count_if(in_bucket), F.count("*")).alias("share"),
        )

    buckets = [
        aggregate_bucket(measure, start, end)
        for measure, lower_bounds in LENGTH_BUCKETS.items()
        for start, end in zip(lower_bounds, [*lower_bounds[1:], None])
    ]
    return (
        _session_lengths(visits)
        .agg(F.array(*buckets).alias("bands"))
        .select(F.inline("bands"))
    )


def duration_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p90 and p99 session durations by session start date.

    Each quantile is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "seconds", list(DURATION_QUANTILES.values()), accuracy
    )
    return (
        _session_lengths(visits)
        .groupBy(day_text(F.col("start") * SECOND_MS).alias("day"))
        .agg(
            F.count("*").alias("session_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def sessionize_by_inactivity(visits: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Sessionize each user's actions, splitting on inactivity gaps over ``max_gap`` seconds."""
    intervals = (
        with_epoch_seconds(visits.filter(F.col("user_id").isNotNull()))
        .groupBy(
            "user_id",
            "session_id",
            period_index(F.col("second"), max_gap).alias("period"),
        )
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.count("*").alias("rows"),
        )
    )
    return (
        assign_sessions(materialize(intervals, "spans"), "user_id", max_gap)
        .groupBy("user_id", F.col("session_number").alias("visit_number"))
        .agg(
            _format_epoch_seconds(F.min("start")).alias("start_time"),
            _format_epoch_seconds(F.max("end")).alias("end_time"),
            F.sum("rows").alias("action_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def match_order_payments(visits: DataFrame, max_delay: int = 1800) -> DataFrame:
    """Return each order with its payment status and time to payment.

    A payment matches if it has the same session and product list, within ``max_delay`` seconds.
    """

    def select_events(ids_col: str) -> DataFrame:
        # Negate the timestamp so that the backward as-of join finds the next payment.
        return with_epoch_seconds(visits.filter(F.col(ids_col).isNotNull())).select(
            "session_id",
            F.col(ids_col).alias("product_ids"),
            (-F.col("second")).alias("time"),
        )

    orders = select_events("order_product_ids")
    payments = select_events("pay_product_ids")
    return as_of_join(
        orders, payments, ["session_id", "product_ids"], max_delay
    ).select(
        "session_id",
        _format_epoch_seconds(-F.col("time")).alias("order_time"),
        "product_ids",
        F.col("lag").isNotNull().alias("is_paid"),
        F.col("lag").alias("seconds_to_pay"),
    )


def _session_lengths(visits: DataFrame) -> DataFrame:
    return (
        with_epoch_seconds(visits)
        .groupBy("session_id")
        .agg(
            F.min("second").alias("start"),
            (F.max("second") - F.min("second")).alias("seconds"),
            F.count("*").alias("actions"),
        )
    )


def _format_epoch_seconds(seconds: Column) -> Column:
    return second_text(seconds * SECOND_MS)
