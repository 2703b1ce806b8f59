"""Standard batch reports, run individually or as a single job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.functions.actions import CLICK, KINDS, ORDER, PAY
from shoptrail.jobs.reports import STANDARD_NAMES, ReportRun, report_lines, run_reports
from shoptrail.plans import requests
from shoptrail.plans.categories import sessions_of_top_categories, top_categories
from shoptrail.plans.pages import flow_conversion
from shoptrail.plans.products import area_top_products
from shoptrail.queries.common import (
    create_scratch_tables,
    load_standard_visits,
    load_standard_flow_visits,
)
from shoptrail.sources.tables import Tables
from shoptrail.storage import materialize


def filtered_visit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize visits within the default date and age ranges for reuse across reports."""
    return materialize(load_standard_visits(spark, data_dir), "visit-base")


def category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 categories, ranked by clicks, then orders, then payments."""
    report = top_categories(load_standard_visits(spark, data_dir))
    return ReportRun(create_scratch_tables(spark)).publish(
        STANDARD_NAMES.categories, report
    )


def hot_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 sessions by clicks, orders and payments in each top category."""
    report = _top_category_sessions(spark, data_dir, KINDS)
    return ReportRun(create_scratch_tables(spark)).publish(
        STANDARD_NAMES.sessions, report
    )


def hot_category_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 sessions by orders and payments in each top category."""
    report = _top_category_sessions(spark, data_dir, (ORDER, PAY))
    return ReportRun(create_scratch_tables(spark)).publish(
        STANDARD_NAMES.sessions, report
    )


def hot_category_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by clicks in each top category."""
    return _top_category_sessions(spark, data_dir, (CLICK,)).withColumnRenamed(
        "action_count", "click_count"
    )


def page_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish step conversion rates for the purchase flow, allowing off-flow pages in between."""
    report = flow_conversion(load_standard_flow_visits(spark, data_dir), PURCHASE_FLOW)
    return ReportRun(create_scratch_tables(spark)).publish(
        STANDARD_NAMES.conversion, report
    )


def area_product_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 3 products by clicks per area, with the click shares of their top cities."""
    tables = Tables(spark, data_dir)
    results = create_scratch_tables(spark)
    report = area_top_products(tables.visits, tables.cities, tables.products)
    results.replace(STANDARD_NAMES.products, report)
    return results.read(STANDARD_NAMES.products)


def offline_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job twice against the same sink and return its four tables as text."""
    tables = Tables(spark, data_dir)
    results = create_scratch_tables(spark)
    inputs = (tables.visits, tables.users, tables.cities, tables.products)
    run_reports(*inputs, results)
    run_reports(*inputs, results)
    report_dfs = [
        table.select(F.lit(name).alias("report"), "key1", "key2", "result")
        for name, table in zip(
            STANDARD_NAMES, report_lines(*map(results.read, STANDARD_NAMES))
        )
    ]
    return reduce(DataFrame.union, report_dfs)


def condition_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, sessions and users matching all filters of each saved request."""
    tables = Tables(spark, data_dir)
    return requests.request_audiences(tables.requests, tables.visits, tables.users)


def condition_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories within each saved request's date and age ranges."""
    tables = Tables(spark, data_dir)
    return requests.request_top_categories(tables.requests, tables.visits, tables.users)


def condition_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion for each saved request's page flow, within its date and age ranges."""
    tables = Tables(spark, data_dir)
    return requests.request_conversion(tables.requests, tables.visits, tables.users)


def _top_category_sessions(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...]
) -> DataFrame:
    return sessions_of_top_categories(load_standard_visits(spark, data_dir), kinds)
