"""Joins for large tables that may have skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.partitions import spread, estimate_task_count

# A key is salted if it may account for HOT_KEY_FRACTION of the rows in a SAMPLE_FRACTION sample.
HOT_KEY_FRACTION = 0.005
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4
MAX_FILTER_VALUES = 10_000


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` table; ``how`` must be inner or one of the left joins.

    Spark broadcasts the dimension if it is small enough. Otherwise, ``facts`` is sampled to find at
    most ``1 / HOT_KEY_FRACTION`` hot keys. Their rows are salted across all tasks, and only their
    dimension rows are replicated. The result does not depend on the sample.

    The salt is derived from a row's input partition ID. This separates even identical rows and,
    unlike a random salt, is deterministic when a lost partition is recomputed. However, it blocks
    predicate pushdown, so ``facts`` must be filtered beforehand.

    By default, ``tasks`` is estimated from the size of ``facts``. Set it for exploded inputs.
    """
    if _is_broadcastable(dimension):
        return facts.join(dimension, key, how)
    if how in ("inner", "left_semi"):
        facts = facts.filter(F.col(key).isNotNull())
    sample = facts.select(key).sample(SAMPLE_FRACTION, seed=0)
    hot_keys = sample.stat.freqItems([key], HOT_KEY_FRACTION).first()[0]
    is_hot = F.col(key).isin(hot_keys) | F.col(key).isNull()
    tasks = estimate_task_count(facts) if tasks is None else tasks
    num_partitions = max(
        tasks, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_salts = F.when(is_hot, SALTS_PER_PARTITION * num_partitions).otherwise(1)
    salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        spread(salted, key, "_salt", tasks=tasks)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def lookup(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``summary`` that was aggregated on the join key.

    Adaptive query execution broadcasts the summary if it is small at runtime, and otherwise splits
    the skewed partitions of ``facts``. Skew handling only applies to joins that read two shuffles
    directly, but Spark would reuse the aggregate's partitioning instead of shuffling the summary.
    Rebalancing the summary, which is the cheaper side, forces that shuffle.
    """
    if not _is_broadcastable(summary):
        summary = summary.hint("rebalance")
    return facts.join(summary, on if isinstance(on, str) else list(on), how)


def build_pushdown_filter(df: DataFrame, column: str) -> tuple[Column, bool]:
    """Return a predicate matching all non-null values of ``column``, and whether it is exact.

    The column must be a string or integer. Pushed down to the scan on the other side of a join, the
    predicate skips whole row groups. It is an exact IN list for up to ``MAX_FILTER_VALUES``
    distinct values, and a min/max range otherwise.
    """
    non_null = df.select(column).dropna()
    values = [row[0] for row in non_null.distinct().take(MAX_FILTER_VALUES + 1)]
    if len(values) > MAX_FILTER_VALUES:
        return (
            F.col(column).between(*non_null.agg(F.min(column), F.max(column)).first()),
            False,
        )
    if values and isinstance(values[0], int):
        # Building the IN list as SQL text takes one JVM call instead of one per value.
        return F.expr(f"{column} IN ({', '.join(map(str, values))})"), True
    return F.col(column).isin(values), True


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
