"""User behaviour reports: pages, sessions, searches and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.plans import audience, pages, search, sessions
from shoptrail.queries.common import (
    create_scratch_tables,
    load_standard_visits,
    load_standard_flow_visits,
)
from shoptrail.sources.tables import Tables

SESSIONS = "sessions"


def page_conversion_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase flow conversion for the standard visits, using only direct transitions."""
    return pages.direct_conversion(load_standard_visits(spark, data_dir), PURCHASE_FLOW)


def page_flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in the standard visits that reach each step of the purchase funnel."""
    return pages.flow_funnel(load_standard_flow_visits(spark, data_dir), PURCHASE_FLOW)


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page transition's count, session count and share of its source page."""
    return pages.page_transitions(Tables(spark, data_dir).visits)


def landing_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return pages.entries_and_exits(Tables(spark, data_dir).visits)


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 dwell time (seconds until the next action) per page."""
    return pages.dwell_times(Tables(spark, data_dir).visits)


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-page paths."""
    return pages.top_paths(Tables(spark, data_dir).visits)


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit to each page leads to an order."""
    return pages.order_chances(Tables(spark, data_dir).visits)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table with one row per session: its user, time range and action counts."""
    results = create_scratch_tables(spark)
    results.replace(
        SESSIONS, sessions.summarize_sessions(Tables(spark, data_dir).visits)
    )
    return results.read(SESSIONS)


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket sessions in the standard visits by duration and by action count."""
    return sessions.length_distribution(load_standard_visits(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 session durations per day."""
    return sessions.duration_quantiles(Tables(spark, data_dir).visits)


def sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, splitting on inactivity gaps over 30 minutes."""
    return sessions.sessionize_by_inactivity(Tables(spark, data_dir).visits)


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was paid within 30 minutes, and its time to payment."""
    return sessions.match_order_payments(Tables(spark, data_dir).visits)


def daily_keyword_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 search keywords by session count."""
    return search.daily_top_keywords(Tables(spark, data_dir).visits)


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate per keyword, counting product clicks up to the next search."""
    return search.click_through(Tables(spark, data_dir).visits)


def daily_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, sessions, users and payers per day and area, with daily and grand totals."""
    tables = Tables(spark, data_dir)
    return audience.area_traffic(tables.visits, tables.cities)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return audience.retention_cohorts(Tables(spark, data_dir).visits)
