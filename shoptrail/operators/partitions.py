"""Repartitioning helpers that scale the task count with input size to bound per-task memory.

Spark shuffles into a fixed number of partitions and coalesces them based on compressed size. Log
data compresses so well that one such partition can take gigabytes once it is hashed or sorted.
"""

import math

from pyspark.sql import DataFrame

# Target on-disk input size per task: roughly 300,000 visits in Parquet.
SOURCE_BYTES_PER_TASK = 4 * 1024 * 1024
# Cap on the estimated task count, unless the session's shuffle partition count is higher.
MAX_TASKS = 20_000


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for ``rows`` from the size of its source tables.

    Does not trigger a Spark job. Ignores filters and sources of unknown size.
    """
    conf = rows.sparkSession._jconf
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = {source.semanticHash(): source.stats().sizeInBytes() for source in sources}
    known_bytes = sum(
        size for size in sizes.values() if size < conf.defaultSizeInBytes()
    )
    task_limit = max(MAX_TASKS, conf.numShufflePartitions())
    return min(math.ceil(known_bytes / SOURCE_BYTES_PER_TASK), task_limit)


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions ahead of a join, aggregation or window.

    ``tasks`` defaults to :func:`estimate_task_count`. Returns the input unchanged if Spark's
    default parallelism and shuffle partition count are both sufficient.
    """
    spark = rows.sparkSession
    tasks = estimate_task_count(rows) if tasks is None else tasks
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows
    return rows.repartition(tasks, *keys)


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`spread`, but always repartition by exactly ``keys``, even for small inputs."""
    partitioned_df = spread(rows, *keys)
    return rows.repartition(*keys) if partitioned_df is rows else partitioned_df
