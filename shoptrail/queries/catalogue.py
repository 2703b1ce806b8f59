"""Reports on categories and products over the whole visit log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.city_remark import register_city_remark
from shoptrail.plans import baskets, categories, products
from shoptrail.sources.tables import Tables

_CITY_SHARES_SQL = """
SELECT
    area,
    product_name,
    sum(clicks) AS click_count,
    city_remark(collect_list(struct(city_name, clicks))) AS remark
FROM {clicks}
GROUP BY area, product_name
"""


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_counts(Tables(spark, data_dir).visits)


def daily_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 categories with their previous-day rank."""
    return categories.daily_top_categories(Tables(spark, data_dir).visits)


def segment_category_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories per gender and age group."""
    tables = Tables(spark, data_dir)
    return categories.segment_top_categories(tables.visits, tables.users)


def category_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each step of the click, order and payment funnel per category."""
    return categories.category_funnel(Tables(spark, data_dir).visits)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four categories, with a minimum support of 0.1% of orders."""
    return baskets.category_sets(Tables(spark, data_dir).visits)


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per product, with its name and orders per click."""
    tables = Tables(spark, data_dir)
    return products.product_counts(tables.visits, tables.products)


def city_share_remark_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top cities per area and product, using the ``city_remark`` SQL function."""
    tables = Tables(spark, data_dir)
    register_city_remark(spark)
    clicks = products.city_product_clicks(tables.visits, tables.cities, tables.products)
    return spark.sql(_CITY_SHARES_SQL, clicks=clicks)


def area_paid_product_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by payment count per area and seller type."""
    tables = Tables(spark, data_dir)
    return products.area_top_paid_products(
        tables.visits, tables.cities, tables.products
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most frequently ordered with each product."""
    return baskets.bought_together(Tables(spark, data_dir).visits)


def product_copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products linked by repeated co-purchases."""
    return baskets.copurchase_groups(Tables(spark, data_dir).visits)


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of click transitions."""
    return products.click_trail_scores(Tables(spark, data_dir).visits)
