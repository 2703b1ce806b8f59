"""Search keyword rankings and click-through rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_product_click
from shoptrail.functions.text import normal_keyword
from shoptrail.functions.times import hour_label
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import with_next


def daily_top_keywords(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return the daily top ``n`` keywords, ranked by sessions first so one bot cannot dominate."""
    counts = (
        _select_searches(visits)
        .groupBy("date", "keyword")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count("*").alias("search_count"),
        )
    )
    order_by = [F.desc("session_count"), F.desc("search_count"), "keyword"]
    return top_per_group(counts, ["date"], order_by, n)


def click_through(visits: DataFrame) -> DataFrame:
    """Compute the click-through rate per keyword.

    A search counts as clicked if a product click follows no later than the next search. Sessions
    are filtered to searches and clicks, so only the next timestamp needs checking for a click.
    """
    actions = (
        _select_searches(visits, along_with=is_product_click())
        .dropna(subset=["session_id", "action_time"])
        .withColumn("is_click", F.coalesce(is_product_click(), F.lit(False)))
    )
    hour = hour_label("action_time")
    return (
        with_next(
            actions, ["session_id"], ["action_time"], hour, "is_click", allow_ties=True
        )
        .filter(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_if("next").alias("clicked_count"),
        )
        .withColumn("click_rate", F.col("clicked_count") / F.col("search_count"))
    )


def _is_search() -> Column:
    return F.trim("search_keyword") != ""


def _select_searches(visits: DataFrame, along_with: Column | bool = False) -> DataFrame:
    """Select searches and rows matching ``along_with``, and add a normalized ``keyword``.

    The keyword is null or empty for non-search rows.
    """
    filtered = visits.filter(_is_search() | along_with)
    return filtered.withColumn("keyword", normal_keyword("search_keyword"))
