"""Batch and streaming readers for the Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import schemas
from shoptrail.sources.schemas import TableSchema
from shoptrail.storage import Folder

# Per-core limit on micro-batch size when processing a backlog of files.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Read timezone-naive timestamps as UTC, and partition values such as date=2019-07-20 as strings.
_READ_TYPE_MAPPING = {"timestamp_ntz": "timestamp", "date": "string"}


def validate_stored_schema(spark: SparkSession, path: str, schema: TableSchema) -> None:
    """Raise a ``SchemaError`` unless the Parquet data at ``path`` has the declared columns."""
    dtypes = spark.read.parquet(path).dtypes
    schema.check_types(
        {
            column: _READ_TYPE_MAPPING.get(sql_type, sql_type)
            for column, sql_type in dtypes
        }
    )


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a Parquet file or folder with its declared schema.

    The stored schema is validated first, since a missing column would otherwise be read as nulls.
    """
    validate_stored_schema(spark, path, schema)
    return spark.read.schema(schema.ddl).parquet(path).selectExpr(*schema.columns)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The input tables in ``data_dir``, each a file or folder named ``<table name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, schema: TableSchema) -> str:
        return f"{self.data_dir}/{schema.name}.parquet"

    def read(self, schema: TableSchema) -> DataFrame:
        return read_table(self.spark, self.path(schema), schema)

    def stream(self, schema: TableSchema) -> DataFrame:
        path = self.path(schema)
        validate_stored_schema(self.spark, path, schema)
        if Folder(self.spark, path).is_file():
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            path = f"{self.data_dir}/{{{schema.name}.parquet}}"
        return stream_files(self.spark, path, schema)

    @property
    def visits(self) -> DataFrame:
        return self.read(schemas.VISITS)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def cities(self) -> DataFrame:
        return self.read(schemas.CITIES)

    @property
    def requests(self) -> DataFrame:
        return self.read(schemas.REQUESTS)

    @property
    def ad_log(self) -> DataFrame:
        return self.read(schemas.AD_LOG)

    @property
    def blocked_users(self) -> DataFrame:
        return self.read(schemas.BLOCKED_USERS)
