"""Top-N rankings, shares and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.partitions import partition_by, spread

# Number of buckets used to distribute tied rows across tasks when numbering them.
TIE_BUCKETS = 256


def top_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a leading 1-based ``rank``.

    Negate a numeric column to rank in descending order. Each task emits only its local top ``n``.
    """
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
    )
    return top_rows.select(F.posexplode("all.row").alias("place", "row")).select(
        (F.col("place") + 1).alias("rank"), "row.*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``rank`` after the group columns.

    With ``keep_ties``, tied rows share a rank and a group may return more than ``n`` rows. Spark
    applies the limit map-side before the shuffle, so no task receives all of a skewed group.
    """
    rank_expr = F.rank() if keep_ties else F.row_number()
    rank = rank_expr.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= n
    )


def number_rows(
    df: DataFrame, group_col: str, count_col: str, tie_break: str
) -> DataFrame:
    """Add ``place``, a 1-based row number within each group by descending ``count_col``.

    Ties are broken by the numeric column ``tie_break``, ascending. To avoid sorting a whole group,
    rows are numbered within small buckets of equal count and offset by cumulative bucket sizes.
    Materialize ``df``, as it is read several times.
    """
    keys = [group_col, count_col, "_bucket"]
    low, high = (
        bound or 0 for bound in df.agg(F.min(tie_break), F.max(tie_break)).first()
    )
    bucket_width = (high - low) / TIE_BUCKETS + 1
    df = df.withColumn("_bucket", F.floor(F.col(tie_break) / bucket_width))
    offset_window = Window.partitionBy(group_col).orderBy(F.desc(count_col), "_bucket")
    offsets = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_length"))
        .select(
            *keys,
            (F.sum("_length").over(offset_window) - F.col("_length")).alias("_offset"),
        )
    )
    row_num = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*keys).orderBy(tie_break)
    )
    # If Spark broadcasts df, the join output stays partitioned by group, like the offsets.
    bucketed = partition_by(df.join(offsets, keys), *keys)
    return bucketed.withColumn("place", row_num).drop("_bucket", "_offset")


def share_within(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return each row's share of its group total. Intended for small, pre-aggregated groups."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
    tasks: int = 1,
) -> DataFrame:
    """Compute each group's ``total`` weight, ``mean`` value and one column per named quantile.

    Quantile ``q`` is the value at position ``ceil(q * total)``. It is computed from a histogram,
    so the cost per group scales with distinct values rather than rows. Set ``tasks`` if the
    histograms of all groups may need more tasks than Spark would use by default.
    """
    tagged = df.select(
        group_col, value_col, weight_col, F.spark_partition_id().alias("_part")
    )
    parts = spread(tagged, group_col, value_col, "_part", tasks=tasks)
    if parts is not tagged:
        # Pre-aggregate per input partition so that a frequent value does not overload one task.
        sums = parts.groupBy(group_col, value_col, "_part").agg(
            F.sum(weight_col).alias(weight_col)
        )
        df = spread(sums, group_col, tasks=tasks)
    group_window = Window.partitionBy(group_col)
    histogram = (
        df.groupBy(group_col, value_col)
        .agg(F.sum(weight_col).alias("weight"))
        .withColumn("reached", F.sum("weight").over(group_window.orderBy(value_col)))
        .withColumn("total", F.sum("weight").over(group_window))
    )

    def value_at(quantile: Fraction) -> Column:
        is_reached = (
            F.col("reached") * quantile.denominator
            >= F.col("total") * quantile.numerator
        )
        return F.min(F.when(is_reached, F.col(value_col)))

    return histogram.groupBy(group_col).agg(
        F.sum("weight").alias("total"),
        (F.sum(F.col(value_col) * F.col("weight")) / F.sum("weight")).alias("mean"),
        *(value_at(quantile).alias(name) for name, quantile in quantiles.items()),
    )
