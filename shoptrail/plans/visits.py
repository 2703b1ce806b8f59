"""Visit log filters shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.conditions import Condition
from shoptrail.functions.times import epoch_seconds, is_valid_timestamp
from shoptrail.operators.joins import salted_join


def filter_visits(
    visits: DataFrame, users: DataFrame, condition: Condition
) -> DataFrame:
    """Return visits matching the condition, unchanged, once per matching user row.

    Visits without a known user are dropped. Both sides are filtered before the join, which is
    salted to handle skew from users that account for a large share of the log.
    """
    filtered_visits = visits.filter(condition.visit_filter())
    filtered_users = users.filter(condition.user_filter()).select("user_id")
    return salted_join(filtered_visits, filtered_users, "user_id").select(
        *visits.columns
    )


def with_epoch_seconds(visits: DataFrame) -> DataFrame:
    """Keep visits with a valid ``action_time`` and add its epoch seconds as ``second``."""
    time_col = F.col("action_time")
    return visits.filter(is_valid_timestamp(time_col)).withColumn(
        "second", epoch_seconds(time_col)
    )
