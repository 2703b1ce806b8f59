"""Skew-resistant operators on ordered sequences, such as sessions.

A window over a whole sequence would sort it in a single task, even if it holds most of the rows.
These operators split each sequence into time blocks, process the blocks in parallel, and combine
them using a few summary rows per block. The block duration bounds how much of one sequence a task
processes. The task count scales with input size, which bounds the number of sequences per task.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.times import period_index
from shoptrail.operators.partitions import partition_by, spread


def group_duplicates_by_block(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block: Column
) -> GroupedData:
    """Group duplicate rows within each ``block``, partitioned as :func:`with_next` requires."""
    partitioned_df = partition_by(df.withColumn("block", block), *keys, "block")
    return partitioned_df.groupBy(*keys, "block", *order_cols)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    value_col: str,
    output_cols: Sequence[str] = ("next",),
    changes_only: bool = False,
    allow_ties: bool = False,
) -> DataFrame:
    """Add a ``next`` column: the lead of ``value_col`` within ``keys``, or null for the last row.

    Aggregate duplicates first: ``df`` must be unique on ``keys`` and ``order_cols``. ``value_col``
    must not be null, and ``block`` must be non-decreasing when sorted by ``order_cols``.

    Multiple ``output_cols`` look further ahead using the same two shuffles: each holds the lead of
    the previous column. With ``changes_only``, each step keeps only rows whose next value differs.

    With ``allow_ties`` (single step only), rows need not be unique. All rows tied on ``order_cols``
    get the maximum value at the next distinct sort position.
    """

    def ordered_window(*group_cols: str) -> WindowSpec:
        return Window.partitionBy(*group_cols).orderBy(
            *order_cols, *([F.desc(value_col)] if allow_ties else [])
        )

    def next_value(input_col: str, *group_cols: str) -> Column:
        lead = F.lead(input_col).over(ordered_window(*group_cols))
        if not allow_ties:
            return lead
        last_row_lead = F.max_by(lead, F.row_number().over(ordered_window(*group_cols)))
        return last_row_lead.over(Window.partitionBy(*group_cols, *order_cols))

    steps = list(pairwise([value_col, *output_cols]))
    block_keys = [*keys, "_block"]
    lead_df = (
        df.withColumn("_block", block)
        # Without this, input partitioned by the keys alone would keep that partitioning. Spark
        # skips the shuffle if the input is already partitioned by keys and block.
        .transform(partition_by, *keys, "_block").withColumn("_at_edge", F.lit(False))
    )
    for input_col, output_col in steps:
        is_block_start = F.lag(input_col).over(ordered_window(*block_keys)).isNull()
        lead_df = lead_df.withColumns(
            {output_col: next_value(input_col, *block_keys), "_opens": is_block_start}
        )
        is_boundary = F.col("_at_edge") | F.col("_opens") | F.col(output_col).isNull()
        lead_df = lead_df.withColumn("_at_edge", is_boundary)
        if changes_only:
            # Keep boundary rows until the cross-block pass, since another block may need them.
            lead_df = lead_df.withColumn(
                output_col,
                F.when(F.col(output_col) != F.col(input_col), F.col(output_col)),
            )
            lead_df = lead_df.filter(F.col("_at_edge") | F.col(output_col).isNotNull())

    is_unresolved = F.col(output_cols[-1]).isNull()
    boundary_df = spread(lead_df.filter("_at_edge"), *keys).withColumn(
        "_was_open", is_unresolved
    )
    for input_col, output_col in steps:
        boundary_df = boundary_df.withColumn(
            output_col, F.coalesce(output_col, next_value(input_col, *keys))
        )
        if changes_only:
            boundary_df = boundary_df.filter(F.col(output_col) != F.col(input_col))

    columns = [*df.columns, *output_cols]
    return (
        lead_df.filter(~is_unresolved)
        .select(columns)
        .union(boundary_df.filter("_was_open").select(columns))
    )


def funnel_depth(
    df: DataFrame,
    key: str,
    time_col: str,
    block: Column,
    value_col: str,
    steps: Sequence,
) -> DataFrame:
    """Compute each key's funnel ``depth``: the number of ``steps`` it completes in order.

    Rows are ordered by ``time_col``, then ``value_col``. Other rows may occur between steps, and
    duplicates count once, so a block holds each step at most once per timestamp. Each block is
    reduced to a mapping from entry depth to exit depth, and the mappings are applied in order.
    """
    funnel_steps = F.array(*map(F.lit, steps))

    def advance_depth(depth: Column, value: Column) -> Column:
        return depth + value.eqNullSafe(F.get(funnel_steps, depth)).cast("int")

    blocks = (
        df.filter(F.col(value_col).isin(*steps))
        .groupBy(key, block.alias("block"))
        .agg(
            F.sort_array(F.collect_set(F.struct(time_col, value_col)))[value_col].alias(
                "seen"
            )
        )
    )
    exit_depths = F.array(
        *(
            F.aggregate("seen", F.lit(depth), advance_depth)
            for depth in range(len(steps))
        ),
        F.lit(len(steps)),
    )
    depth_mappings = F.sort_array(
        F.collect_list(F.struct("block", exit_depths.alias("leads_to")))
    )
    depth = F.aggregate(
        depth_mappings, F.lit(0), lambda acc, x: F.get(x["leads_to"], acc)
    )
    return blocks.groupBy(key).agg(depth.alias("depth"))


def assign_sessions(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Sessionize each key's intervals, starting a new session after inactivity longer than ``gap``.

    ``intervals`` has numeric ``start`` and ``end`` columns. Adds ``session_number`` (1-based per
    key), ``session_start`` and ``session_end``. Intervals that start in the same period of length
    ``gap`` always share a session, so only one row per period needs to be sorted.
    """
    intervals = intervals.withColumn("_period", period_index(F.col("start"), gap))
    key_window = Window.partitionBy(key).orderBy("_period")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(key, "session_number")
    periods = (
        intervals.groupBy(key, "_period")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn(
            "opens", F.coalesce(F.col("start") - previous_max_end > gap, F.lit(True))
        )
        .withColumn("session_number", F.count_if("opens").over(key_window))
        .select(
            key,
            "_period",
            "session_number",
            F.min("start").over(session_window).alias("session_start"),
            F.max("end").over(session_window).alias("session_end"),
        )
    )
    return intervals.join(periods, [key, "_period"]).drop("_period")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    tick: int = 1,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Match each left row on ``keys`` to the latest right row at most ``lookback`` before it.

    Both inputs have ``keys`` and a numeric ``time``. Left times and ``lookback`` must be multiples
    of ``tick``. Returns one row per distinct keys and ``time`` in ``left_df``, with the left row
    count (``probes``), the ``lag`` since the matched row and that row's ``labels``. The last two
    are null if there is no match. Ties on time are broken by the smallest labels.

    Time is split into blocks of length ``lookback`` with at most one row per tick. Each right row
    is replicated to the start of the next block, the only other block in which it can match.
    """
    rounded_time = F.ceil(F.col("time") / tick) * tick
    next_block_start = (period_index(F.col("time"), lookback) + 1) * lookback
    candidates = right_df.select(
        *keys,
        F.struct((-F.col("time")).alias("minus_time"), *labels).alias("mark"),
        F.explode(F.array(rounded_time, next_block_start)).alias("at"),
    )
    timeline = (
        left_df.select(*keys, F.col("time").alias("at"), F.lit(1).alias("probes"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(F.min("mark").alias("mark"), F.sum("probes").alias("probes"))
    )
    block_window = Window.partitionBy(
        *keys, period_index(F.col("at"), lookback)
    ).orderBy("at")
    lag = F.col("at") + F.col("mark.minus_time")
    return (
        timeline.withColumn("mark", F.min("mark").over(block_window))
        .filter(F.col("probes") > 0)
        .select(
            *keys,
            F.col("at").alias("time"),
            "probes",
            F.when(lag <= lookback, lag).alias("lag"),
            *(
                F.when(lag <= lookback, F.col("mark")[label]).alias(label)
                for label in labels
            ),
        )
    )


def rolling_totals(
    df: DataFrame, key: str, time_col: str, weight_col: str, length: int
) -> DataFrame:
    """Compute a rolling ``total`` of ``weight_col`` per key over a trailing window of ``length``.

    A row exactly ``length`` earlier is excluded. ``df`` must be unique on ``key`` and ``time_col``.
    Each weight is added to a running sum in its own period and subtracted in the next. This takes
    linear time, whereas a sliding window frame would recompute the sum for every row.
    """
    increment = F.struct(F.col(time_col), F.col(weight_col).alias("change"))
    decrement = F.struct(
        (F.col(time_col) + length).alias(time_col), (-F.col(weight_col)).alias("change")
    )
    change = F.col("change")
    period_window = Window.partitionBy(key, "period").orderBy(time_col)
    full_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_period_total = -F.sum(F.least(change, F.lit(0))).over(full_window)
    return (
        df.select(key, F.inline(F.array(increment, decrement)))
        .withColumn("period", period_index(F.col(time_col), length))
        .withColumn("total", previous_period_total + F.sum(change).over(period_window))
        .filter(change > 0)
        .select(key, time_col, "total")
    )
