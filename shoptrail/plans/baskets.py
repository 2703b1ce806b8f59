"""Market basket analysis.

A basket is the set of items in one order. Identical baskets are aggregated into one weighted row
before items are paired, so repeated baskets add no extra cost.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import fingerprint, item_set
from shoptrail.operators.components import connected_components
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.operators.joins import lookup
from shoptrail.operators.overlap import symmetrize_pairs, shared_groups
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage import materialize


def weighted_baskets(visits: DataFrame, ids_col: str) -> DataFrame:
    """Return each distinct set of ``items`` in ``ids_col``, with its order count as ``weight``."""
    return (
        visits.filter(F.col(ids_col).isNotNull())
        .select("session_id", "action_time", ids_col)
        .distinct()
        .groupBy(item_set(ids_col).alias("items"))
        .agg(F.count("*").alias("weight"))
        .filter(F.size("items") > 0)
    )


def bought_together(visits: DataFrame, n: int = 5, min_baskets: int = 2) -> DataFrame:
    """Return the top ``n`` co-purchased products for each product, with confidence and lift."""
    baskets = materialize(weighted_baskets(visits, "order_product_ids"), "baskets")
    members = _memberships(baskets, fingerprint("items"))
    pairs = (
        shared_groups(members.filter(F.col("size") > 1), min_baskets)
        .groupBy("item", "other")
        .agg(F.sum("weight").alias("basket_count"))
        .filter(F.col("basket_count") >= min_baskets)
    )
    top_pairs = top_per_group(
        symmetrize_pairs(pairs), ["item"], [F.desc("basket_count"), "other"], n
    )
    item_counts = members.groupBy("item").agg(F.sum("weight"))
    total_baskets = baskets.agg(F.sum("weight")).scalar()
    confidence = F.col("basket_count") / F.col("item_baskets")
    return (
        top_pairs.join(item_counts.toDF("item", "item_baskets"), "item")
        .transform(lookup, item_counts.toDF("other", "other_baskets"), "other")
        .select(
            F.col("item").alias("product_id"),
            "rank",
            F.col("other").alias("other_id"),
            "basket_count",
            confidence.alias("confidence"),
            (confidence / (F.col("other_baskets") / total_baskets)).alias("lift"),
        )
    )


def copurchase_groups(visits: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find connected components of products co-purchased in at least ``min_sessions`` sessions."""
    orders = (
        visits.filter(F.col("order_product_ids").contains(","))
        .select(item_set("order_product_ids").alias("items"), "session_id")
        .distinct()
    )
    # Cap sessions per basket: min_sessions already links all its products, so more add no links.
    capped_orders = top_per_group(orders, ["items"], ["session_id"], min_sessions)
    baskets = materialize(capped_orders.withColumn("weight", F.lit(1)), "baskets")
    members = _memberships(
        baskets, F.struct(fingerprint("items").alias("list"), "session_id")
    )
    links = materialize(
        shared_groups(members, min_sessions)
        .groupBy("item", "other")
        .agg(F.count_distinct("group.session_id").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions),
        "links",
    )
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    degrees = (
        symmetrize_pairs(links).groupBy("item").agg(F.count("*").alias("link_count"))
    )
    return (
        lookup(components.join(degrees, "item"), sizes, "component")
        .withColumnsRenamed({"item": "product_id", "component": "group_id"})
        .select("product_id", "group_id", "group_size", "link_count")
    )


def category_sets(
    visits: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent category itemsets that meet both ``min_baskets`` and ``min_support``."""
    baskets = materialize(weighted_baskets(visits, "order_category_ids"), "baskets")
    total_baskets = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    return frequent_itemsets(baskets, min_count, max_size).select(
        F.array_join("itemset", ",").alias("category_ids"),
        F.size("itemset").alias("set_size"),
        F.col("weight").alias("basket_count"),
        F.try_divide("weight", F.lit(total_baskets)).alias("support"),
    )


def _memberships(baskets: DataFrame, group_key: Column) -> DataFrame:
    keyed_baskets = baskets.select(
        group_key.alias("group"), F.size("items").alias("size"), "*"
    )
    return keyed_baskets.select(
        F.explode("items").alias("item"), "group", "size", "weight"
    )
