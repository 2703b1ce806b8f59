"""Batch reports on the stored ad log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import ads
from shoptrail.queries.common import load_non_blacklisted_clicks
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.tables import Tables


def ad_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ad's clicks by user gender and age group."""
    tables = Tables(spark, data_dir)
    return ads.audience_profile(load_non_blacklisted_clicks(tables), tables.users)


def ad_blacklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blacklisted clicks, clicks over the daily limit and remaining clicks per day and ad."""
    tables = Tables(spark, data_dir)
    return ads.blacklist_impact(ad_clicks(tables.ad_log), tables.blocked_users)


def ad_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the users blocked by daily limits from 5 to 500 clicks, to help tune the limit."""
    tables = Tables(spark, data_dir)
    return ads.limit_sweep(ad_clicks(tables.ad_log), tables.blocked_users)


def ad_log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered and missing records per topic partition."""
    return ads.delivery_audit(Tables(spark, data_dir).ad_log)


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders per ad using last-click attribution with a 24-hour lookback window."""
    tables = Tables(spark, data_dir)
    return ads.order_attribution(load_non_blacklisted_clicks(tables), tables.visits)


def ad_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure click arrival delays, to help set the allowed lateness for streaming counts."""
    return ads.arrival_lateness(ad_clicks(Tables(spark, data_dir).ad_log))


def ad_click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts with coordinated clicks, which per-user limits would miss."""
    tables = Tables(spark, data_dir)
    return ads.detect_click_rings(ad_clicks(tables.ad_log), tables.blocked_users)
