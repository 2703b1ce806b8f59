"""Model queries. Each trains on one part of the logs and predicts on a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models.ad_abuse import abuse_scores, detect_anomalous_accounts
from shoptrail.models.ad_forecast import hourly_forecast
from shoptrail.models.order_propensity import order_propensity
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import interest_segments
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.tables import Tables

HOLDOUT_START_DATE = "2019-07-29"


def session_order_model(
    spark: SparkSession, data_dir: str, first_day: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict order probability for each session from ``first_day`` on, using its first minute."""
    tables = Tables(spark, data_dir)
    return order_propensity(tables.visits, tables.users, first_day)


def product_recommendations(
    spark: SparkSession, data_dir: str, before_day: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten unseen products per user, training on all clicks before ``before_day``."""
    return recommend_products(
        Tables(spark, data_dir).visits.filter(F.col("date") < before_day)
    )


def user_interest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their category clicks."""
    return interest_segments(Tables(spark, data_dir).visits)


def ad_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict abuse scores for users whose ID ends in 0, 1 or 2, training on all other users."""
    tables = Tables(spark, data_dir)
    is_holdout = F.right("user_id", F.lit(1)).isin("0", "1", "2")
    return abuse_scores(ad_clicks(tables.ad_log), tables.blocked_users, is_holdout)


def ad_click_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click anomaly scores for non-blacklisted accounts within the daily limit."""
    tables = Tables(spark, data_dir)
    return detect_anomalous_accounts(ad_clicks(tables.ad_log), tables.blocked_users)


def ad_click_forecast(
    spark: SparkSession, data_dir: str, day: str = "2019-07-27"
) -> DataFrame:
    """Forecast hourly ad clicks per area on ``day`` from the prior five days, alongside actuals."""
    tables = Tables(spark, data_dir)
    return hourly_forecast(ad_clicks(tables.ad_log), tables.blocked_users, day)
