"""Validate the visit log's formats, action markers and referential integrity before reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_category_click, is_product_click
from shoptrail.functions.logic import any_of
from shoptrail.functions.times import is_day, is_valid_timestamp
from shoptrail.operators.joins import salted_join
from shoptrail.sinks.results import ResultTables
from shoptrail.sources import schemas
from shoptrail.storage import materialize

FAILED_VISITS = "failed_visits"

_REQUIRED_ID_COLUMNS = ("user_id", "click_category_id", "click_product_id", "city_id")
_ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
# Search for invalid syntax, since a full regex match on a long list could overflow the stack.
_MALFORMED_LIST_PATTERN = r"[^0-9,]|(?:\A|,)(?:,|\z)"


def validate_visits(
    visits_df: DataFrame,
    users_df: DataFrame,
    cities_df: DataFrame,
    products_df: DataFrame,
    sink: ResultTables,
) -> DataFrame:
    """Return the failed row count per rule and overwrite the failed visits table.

    That table holds the original rows plus a comma-separated ``failed_rules`` column. A missing or
    wrongly typed column raises :class:`~shoptrail.sources.schemas.SchemaError` before any write.
    """
    visits_df = schemas.VISITS.check(visits_df)
    foreign_key_rules = {
        "unknown_user": (
            F.col("user_id"),
            schemas.USERS.check(users_df).select("user_id"),
        ),
        "unknown_city": (
            F.col("city_id"),
            schemas.CITIES.check(cities_df).select("city_id"),
        ),
        "unknown_product": (
            F.when(is_product_click(), F.col("click_product_id")),
            schemas.PRODUCTS.check(products_df).select("product_id"),
        ),
    }
    flagged_df = visits_df
    for rule, (foreign_key, lookup_df) in foreign_key_rules.items():
        unknown_df = _find_unknown_ids(visits_df, foreign_key, lookup_df).withColumn(
            rule, F.lit(True)
        )
        flagged_df = salted_join(
            flagged_df.withColumn("id", foreign_key), unknown_df, "id", "left"
        )
    rules = {**_row_rules(), **{rule: F.col(rule) for rule in foreign_key_rules}}
    failed_rules = F.concat_ws(
        ",", *(F.when(violated, rule) for rule, violated in rules.items())
    )
    checked_df = flagged_df.select(
        *visits_df.columns, failed_rules.alias("failed_rules")
    )
    sink.replace(FAILED_VISITS, checked_df.filter(F.col("failed_rules") != ""))

    def count_failures(rule: str) -> Column:
        failed_count = F.count_if(F.find_in_set(F.lit(rule), "failed_rules") > 0)
        return F.struct(F.lit(rule).alias("rule"), failed_count.alias("failed_rows"))

    total_rows = visits_df.agg(F.count("*")).scalar().alias("total_rows")
    counts_df = sink.read(FAILED_VISITS).agg(
        F.array(*map(count_failures, rules)).alias("tallies")
    )
    return counts_df.select(F.inline("tallies")).select("*", total_rows)


def _row_rules() -> dict[str, Column]:
    """Return the row-level rules as a mapping of rule name to failure predicate."""
    action_flags = [
        F.col("search_keyword").isNotNull(),
        is_category_click(),
        F.col("order_category_ids").isNotNull(),
        F.col("pay_category_ids").isNotNull(),
    ]
    return {
        "bad_date": ~is_day(F.col("date")),
        "bad_time": ~is_valid_timestamp(F.col("action_time")),
        "date_mismatch": F.col("date") != F.col("action_time").substr(1, 10),
        "null_id": any_of(F.col(column).isNull() for column in _REQUIRED_ID_COLUMNS),
        "several_kinds": sum(F.when(flag, 1).otherwise(0) for flag in action_flags) > 1,
        "bad_list": any_of(
            F.col(column).rlike(_MALFORMED_LIST_PATTERN) for column in _ID_LIST_COLUMNS
        ),
    }


def _find_unknown_ids(
    visits_df: DataFrame, foreign_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Return the distinct non-null ``foreign_key`` values missing from ``lookup_df``, as ``id``.

    The result is usually small even when the lookup table is large, so it can be broadcast when
    joined back to the visit log, which avoids shuffling all of the log's columns.
    """
    ids_df = visits_df.select(foreign_key.alias("id")).dropna().distinct()
    return materialize(
        ids_df.join(lookup_df.toDF("id"), "id", "left_anti"), "unknown-ids"
    )
