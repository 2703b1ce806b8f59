"""Column expressions for classifying and counting visit log actions.

A row has at most one action type, in order of precedence: click, order, payment. The type is
derived independently from the category and product columns, which can disagree in dirty data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.text import list_items

NO_CLICK = -1
CLICK, ORDER, PAY = KINDS = ("click", "order", "pay")
ACTION_COUNT_COLUMNS = tuple(f"{action_type}_count" for action_type in KINDS)


def is_category_click() -> Column:
    return F.col("click_category_id") != NO_CLICK


def is_product_click() -> Column:
    return F.col("click_product_id") > NO_CLICK


def category_action_type() -> Column:
    """Derive the action type from the category columns; null for searches and page views."""
    return _action_type(is_category_click(), "order_category_ids", "pay_category_ids")


def product_action_type() -> Column:
    """Derive the action type from the product columns; null for searches and page views."""
    return _action_type(is_product_click(), "order_product_ids", "pay_product_ids")


def action_category_ids() -> Column:
    """Return the category ids of the row's click, order or payment as a string array."""
    id_list = F.coalesce("order_category_ids", "pay_category_ids")
    return _action_ids(is_category_click(), "click_category_id", id_list)


def action_product_ids() -> Column:
    """Return the product ids of the row's click, order or payment as a string array."""
    id_list = F.coalesce("order_product_ids", "pay_product_ids")
    return _action_ids(is_product_click(), "click_product_id", id_list)


def count_by_action_type() -> list[Column]:
    """Build aggregate expressions that count rows per action type in the ``kind`` column."""
    return [
        F.count_if(F.col("kind") == action_type).alias(name)
        for action_type, name in zip(KINDS, ACTION_COUNT_COLUMNS)
    ]


def sum_action_counts() -> list[Column]:
    """Build aggregate expressions that sum the counts from :func:`count_by_action_type`."""
    return [F.sum(name).alias(name) for name in ACTION_COUNT_COLUMNS]


def age_band(age: Column) -> Column:
    """Round the age down to a multiple of ten."""
    return (F.floor(age / 10) * 10).try_cast("int")


def _action_type(is_click: Column, order_ids_col: str, pay_ids_col: str) -> Column:
    return (
        F.when(is_click, CLICK)
        .when(F.col(order_ids_col).isNotNull(), ORDER)
        .when(F.col(pay_ids_col).isNotNull(), PAY)
    )


def _action_ids(is_click: Column, click_id_col: str, id_list: Column) -> Column:
    clicked_ids = F.array(F.col(click_id_col).cast("string"))
    return F.when(is_click, clicked_ids).otherwise(list_items(id_list))
