"""Recommend products that a user has not clicked yet.

Each product is ranked by popularity in two *scopes* (the ``shelf`` column): the category it is most
often clicked in, and the global scope. A user's weight for a category is their click count in it,
while the global scope has a small fixed weight. A product's score is that weight times its share of
the scope's popularity, taking the maximum over both scopes. Higher-ranked products in that scope
score at least as much, so only the top unseen products in each of a user's scopes are candidates.
The cost therefore scales with the number of clicks, and the result matches full-catalogue scoring.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import NO_CLICK, is_product_click
from shoptrail.operators.joins import lookup, salted_join
from shoptrail.operators.partitions import spread
from shoptrail.operators.ranking import number_rows, top_per_group
from shoptrail.storage import materialize

_GLOBAL_SCOPE = "all"
# The global scope has the same weight as this many clicks in a category.
_GLOBAL_WEIGHT = 1.0
# Generate ranks in chunks of this size to avoid a huge array for a user who clicked a whole scope.
_RANKS_PER_CHUNK = 1000
# Approximate number of candidate ranks scored per task.
RANKS_PER_TASK = 1_000_000


def recommend_products(visits: DataFrame, n: int = 10) -> DataFrame:
    """Rank and score the top ``n`` unseen products for each signed-in user with a product click."""
    clicks = materialize(
        visits.filter(F.col("user_id").isNotNull() & is_product_click())
        .groupBy("user_id", F.col("click_product_id").alias("product_id"))
        .agg(
            F.count("*").alias("clicks"),
            F.max(F.coalesce("click_category_id", F.lit(NO_CLICK))).alias("category"),
        ),
        "product-clicks",
    )
    rankings = materialize(_rank_by_popularity(clicks), "shelves")
    interests = materialize(_user_interests(clicks, rankings, n), "interests")
    tasks = math.ceil((interests.agg(F.sum("depth")).first()[0] or 0) / RANKS_PER_TASK)
    candidates = _expand_candidate_ranks(interests).select(
        "user_id", "pull", "run", _rank_join_key()
    )
    ranked_products = rankings.select(_rank_join_key(), "product_id", "share")
    scores = (
        salted_join(candidates, ranked_products, "position", tasks=tasks)
        .withColumn("score", F.col("pull") * F.col("share"))
        .transform(spread, "user_id", "product_id", tasks=tasks)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.min("run").alias("run"))
        .join(clicks, ["user_id", "product_id"], "left_anti")
    )

    def select_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        order = [F.desc("score"), "product_id"]
        return top_per_group(spread(df, *group_cols, tasks=tasks), group_cols, order, n)

    # Take the top n per chunk first, to limit skew from users who clicked much of the catalogue.
    return select_top_n(
        select_top_n(scores, "user_id", "run").drop("run", "rank"), "user_id"
    )


def _rank_join_key() -> Column:
    return F.concat_ws(":", "shelf", "place").alias("position")


def _rank_by_popularity(clicks: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and ``share`` of users in both of its scopes."""
    primary_category = F.max(F.struct("users", "category"))["category"].cast("string")
    products = materialize(
        clicks.groupBy("product_id", "category")
        .agg(F.count("*").alias("users"))
        .groupBy("product_id")
        .agg(primary_category.alias("home"), F.sum("users").alias("users"))
        .withColumn("shelf", F.explode(F.array("home", F.lit(_GLOBAL_SCOPE)))),
        "products",
    )
    totals = products.groupBy("shelf").agg(F.sum("users").alias("total"))
    return lookup(
        number_rows(products, "shelf", "users", "product_id"), totals, "shelf"
    ).select(
        "shelf", "place", "product_id", (F.col("users") / F.col("total")).alias("share")
    )


def _user_interests(clicks: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Return the weight (``pull``) and rank cutoff (``depth``) for each user and scope.

    The cutoff is large enough to include ``n`` products the user has not clicked.
    """
    weight = F.when(F.col("shelf") == _GLOBAL_SCOPE, _GLOBAL_WEIGHT).otherwise(
        F.sum("clicks")
    )
    return (
        salted_join(clicks, rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(weight.alias("pull"), (F.count("*") + n).alias("depth"))
    )


def _expand_candidate_ranks(interests: DataFrame) -> DataFrame:
    """Explode to one row per rank (``place``) up to ``depth``, with its chunk start (``run``)."""
    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_CHUNK))
    ranks = F.sequence("run", F.least(F.col("run") + _RANKS_PER_CHUNK - 1, "depth"))
    return interests.withColumn("run", F.explode(chunk_starts)).withColumn(
        "place", F.explode(ranks)
    )
