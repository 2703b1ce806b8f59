"""Schema definitions and validation for all inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class TableSchema:
    """A table name and an ordered mapping of column names to SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def check(self, rows: DataFrame) -> DataFrame:
        """Validate ``rows`` with :meth:`check_types` and select the declared columns."""
        self.check_types(dict(rows.dtypes))
        return rows.selectExpr(*self.columns)

    def check_types(self, actual_types: Mapping[str, str]) -> None:
        """Raise a :class:`SchemaError` listing any missing columns and type mismatches."""
        errors = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {sql_type}"
            for column, sql_type in self.columns.items()
            if actual_types.get(column) != sql_type
        ]
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")


VISITS = TableSchema(
    "user_visit_action",
    {
        "date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
)
USERS = TableSchema(
    "user_info",
    {
        "user_id": "bigint",
        "username": "string",
        "name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
)
PRODUCTS = TableSchema(
    "product_info",
    {"product_id": "bigint", "product_name": "string", "extend_info": "string"},
)
CITIES = TableSchema(
    "city_info", {"city_id": "bigint", "city_name": "string", "area": "string"}
)
REQUESTS = TableSchema(
    "report_conditions",
    {
        "condition_id": "bigint",
        "start_date": "string",
        "end_date": "string",
        "start_age": "int",
        "end_age": "int",
        "professionals": "string",
        "city": "string",
        "gender": "string",
        "keywords": "string",
        "category_ids": "string",
        "target_page_flow": "string",
    },
)
AD_LOG = TableSchema(
    "ads_log",
    {
        "log_shard": "bigint",
        "log_offset": "bigint",
        "arrival_time": "timestamp",
        "line": "string",
    },
)
BLOCKED_USERS = TableSchema("blocked_users", {"user_id": "string"})
TEXT_LINES = TableSchema("text_lines", {"arrival_time": "timestamp", "line": "string"})
