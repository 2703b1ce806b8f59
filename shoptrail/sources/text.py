"""Streaming text sources that tag each line with its micro-batch's processing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from text files as they arrive in a folder."""
    return _with_arrival_time(spark.readStream.text(path))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. For testing only, since a socket cannot be replayed."""
    return _with_arrival_time(
        spark.readStream.format("socket").options(host=host, port=port).load()
    )


def _with_arrival_time(lines: DataFrame) -> DataFrame:
    return lines.select(F.current_timestamp(), "value").toDF("arrival_time", "line")
