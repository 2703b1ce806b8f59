"""Builders for synthetic test rows, DataFrames and Parquet tables."""

import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources import schemas
from shoptrail.sources.schemas import TableSchema

TABLES = [table for table in vars(schemas).values() if isinstance(table, TableSchema)]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# 2019-07-22 12:00:00 in epoch milliseconds.
NOON_MS = 1_563_796_800_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_offsets = count()


def datetime_from_millis(millis: float) -> datetime:
    return EPOCH + timedelta(microseconds=round(millis * 1000))


def make_visit(session_id="s", page_id=1, second=0, **overrides) -> dict:
    """Build a page view by user 1, ``second`` seconds after noon, with column ``overrides``."""
    action_time = datetime_from_millis(NOON_MS + 1000 * second).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    return {
        "date": action_time[:10],
        "user_id": 1,
        "session_id": session_id,
        "page_id": page_id,
        "action_time": action_time,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **overrides,
    }


def make_record(line: str | None, arrival: float = NOON_MS) -> dict:
    """Build an ad log record with a unique offset."""
    position = {"log_shard": 0, "log_offset": next(_offsets)}
    return {**position, "arrival_time": datetime_from_millis(arrival), "line": line}


def make_click(
    user="u", ad="1", ts=NOON_MS, arrival=None, area="North", city="Alton"
) -> dict:
    """Build a well-formed click record. The arrival time defaults to the event time."""
    return make_record(
        f"{ts},{area},{city},{user},{ad}", ts if arrival is None else arrival
    )


def make_arrow_table(table: TableSchema, rows: list[dict]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_input_df(
    spark: SparkSession, table: TableSchema, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_input_file(path: Path | str, table: TableSchema, rows: list[dict]) -> str:
    """Add a Parquet file to a directory. Streams read the files in the order they were written."""
    os.makedirs(path, exist_ok=True)
    file_index = len(os.listdir(path))
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    temp_path = f"{path}/.delivery"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (NOON_MS // 1000 + file_index,) * 2)
    os.rename(temp_path, f"{path}/delivery-{file_index}.parquet")
    return str(path)


def write_tables(path: Path, **rows: list[dict]) -> str:
    """Write all input tables to a data directory. Tables not given in ``rows`` are empty."""
    for table in TABLES:
        write_input_file(
            path / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(path)
