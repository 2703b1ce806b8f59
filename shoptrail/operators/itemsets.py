"""Mine frequent itemsets of bounded size, level by level (Apriori; Agrawal and Srikant, 1994).

MLlib's FP-growth has no size limit, so a few duplicates of one large basket would make it enumerate
every subset of that basket.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import fingerprint
from shoptrail.storage import materialize


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return each frequent, sorted ``itemset`` up to ``max_size``, with its support (``weight``).

    ``baskets`` must be materialized, with one row per distinct sorted set of ``items`` and its
    ``weight``. Within a basket, only frequent itemsets are extended, and only with frequent items
    that come later in sort order.
    """
    items = baskets.select(F.explode("items").alias("item"), "weight")
    levels = [
        _filter_frequent(
            items.select(F.array("item").alias("itemset"), "weight"), min_support
        )
    ]
    candidates = _extend_itemsets(
        _prune_baskets(
            baskets, levels[0].select(F.get("itemset", 0).alias("item"))
        ).select(
            F.slice("items", 1, 0).alias("itemset"),
            F.col("items").alias("later"),
            "weight",
        )
    )
    for size in range(2, max_size + 1):
        if size > 2:
            candidates = candidates.join(levels[-1], "itemset", "left_semi")
        candidates = _extend_itemsets(candidates)
        levels.append(_filter_frequent(candidates, min_support))
    return reduce(DataFrame.unionByName, levels)


def _filter_frequent(candidates: DataFrame, min_support: int) -> DataFrame:
    support = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
    return materialize(support.filter(F.col("weight") >= min_support), "itemsets")


def _prune_baskets(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Remove infrequent items, then drop baskets with fewer than two items left."""
    pruned = (
        baskets.select(fingerprint("items").alias("basket"), "items", "weight")
        .select("basket", F.explode("items").alias("item"), "weight")
        .join(frequent_items, "item", "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    return materialize(pruned.drop("basket"), "baskets")


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", F.posexplode("later").alias("place", "item")).select(
        F.concat("itemset", F.array("item")).alias("itemset"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "weight",
    )
