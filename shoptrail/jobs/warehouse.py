"""Load the shop's tables into the warehouse, as a full refresh or by date partition."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.times import is_day
from shoptrail.sinks.results import ResultTables
from shoptrail.sources.literals import literal_rows
from shoptrail.sources.schemas import CITIES, PRODUCTS, USERS, VISITS
from shoptrail.sources.tables import Tables
from shoptrail.storage import Folder

WAREHOUSE_TABLES = (VISITS, USERS, PRODUCTS, CITIES)


def load_warehouse(source: Tables, warehouse: ResultTables) -> None:
    """Overwrite the visit log and its three lookup tables with the unmodified source data.

    All inputs are validated before any table is written.
    """
    inputs = {schema.name: source.read(schema) for schema in WAREHOUSE_TABLES}
    run_concurrently(
        source.spark, [partial(warehouse.replace, *table) for table in inputs.items()]
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, row count, null count and exact distinct count of every column."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    # Unpivot to one narrow row per cell. Per-column distinct counts would replicate the full row
    # once for each column.
    cells = F.array(*(F.col(column).cast("string") for column in df.columns))
    counts = (
        df.select(F.posexplode(cells).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy((F.col("place") + 1).alias("column_position"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    columns = literal_rows(
        df.sparkSession,
        [
            (table_name, column, position)
            for position, column in enumerate(df.columns, start=1)
        ],
        "table_name string, column_name string, column_position int",
    )
    profile = columns.join(counts, "column_position", "left").fillna(0)
    return profile.select("table_name", "column_name", *counts.columns)


class DailyVisitLog:
    """The visit log, partitioned by date so that reports benefit from partition pruning."""

    def __init__(self, folder: Folder):
        self._days = folder / "by_date"
        self._quarantine = folder / "undated"

    def load(self, visits: DataFrame, delivery: str) -> None:
        """Overwrite only the date partitions present in ``visits``.

        Rows with a null or invalid date are quarantined as is, overwriting the quarantine
        partition for this ``delivery``.
        """
        visits = VISITS.check(visits)
        has_valid_date = F.coalesce(is_day(F.col("date")), F.lit(False))
        self._quarantine.replace_partition(
            visits.filter(~has_valid_date), "delivery", delivery
        )
        # Rebalance so that a partition's file count depends on its size, not on the task count.
        self._days.replace_partitions(
            visits.filter(has_valid_date).hint("rebalance", "date"), "date"
        )

    def read(self) -> DataFrame:
        return self._days.read(VISITS.ddl).select(*VISITS.columns)

    def quarantined(self) -> DataFrame:
        return self._quarantine.read(f"{VISITS.ddl}, delivery string")

    def inventory(self) -> DataFrame:
        """Count rows, sessions and users per date, with quarantined rows under a null date."""
        quarantined = self.quarantined().drop("date", "delivery")
        return (
            self.read()
            .unionByName(quarantined, allowMissingColumns=True)
            .groupBy("date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("session_id").alias("session_count"),
                F.count_distinct("user_id").alias("user_count"),
            )
        )
