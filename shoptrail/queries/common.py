"""Input and output helpers shared by the predefined queries."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.conditions import DEFAULT_CONDITION
from shoptrail.plans.ads import drop_blocked
from shoptrail.plans.visits import filter_visits
from shoptrail.sinks.results import DatabaseTables, ParquetTables
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.tables import Tables
from shoptrail.storage import create_scratch_folder

JDBC_URL_SETTING = "spark.shoptrail.jdbc.url"


def load_standard_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits matching the default condition."""
    tables = Tables(spark, data_dir)
    return filter_visits(tables.visits, tables.users, DEFAULT_CONDITION)


def load_standard_flow_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load standard visits to purchase flow pages, filtering out other pages before the join."""
    tables = Tables(spark, data_dir)
    flow_visits = tables.visits.filter(DEFAULT_CONDITION.flow.has_page())
    return filter_visits(flow_visits, tables.users, DEFAULT_CONDITION)


def load_non_blacklisted_clicks(tables: Tables) -> DataFrame:
    """Load ad clicks from non-blacklisted users."""
    return drop_blocked(ad_clicks(tables.ad_log), tables.blocked_users)


def get_report_database(
    spark: SparkSession,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DatabaseTables:
    """Return the database at the JDBC ``url``, defaulting to ``spark.shoptrail.jdbc.url``.

    If neither is set, use a new in-memory Derby database, which is only reachable in local mode.
    """
    derby_url = f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"
    return DatabaseTables(
        spark, url or spark.conf.get(JDBC_URL_SETTING, derby_url), options or {}
    )


def create_scratch_tables(spark: SparkSession) -> ParquetTables:
    """Create a Parquet sink for result tables in a new scratch folder."""
    return ParquetTables(create_scratch_folder(spark, "results"))
