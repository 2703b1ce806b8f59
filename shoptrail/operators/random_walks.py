"""Random walks on a graph of transition counts with ``source``, ``target`` and ``weight``."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.storage import Workspace, cached, materialize

# Salt a node's outgoing edges into buckets ("lanes") of about this size to split hubs across tasks.
EDGES_PER_LANE = 200_000
# Each task pre-aggregates contributions by target node, so fewer, larger tasks shuffle less data.
EDGES_PER_TASK = 4_000_000
# Number of power iterations between materializations.
STEPS_PER_SWEEP = 6


def page_rank(
    transitions: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` within a relative ``tolerance``. Scores sum to 1.

    Both inputs should be materialized, and ``transitions`` must not contain self-loops. Dangling
    nodes distribute their score uniformly across all nodes. Edges are partitioned once, so each
    iteration shuffles only the scores.
    """
    outgoing = transitions.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / EDGES_PER_LANE).alias("lanes"),
    )
    workspace = Workspace()
    scores = workspace.store(
        nodes.join(outgoing, nodes.node == outgoing.source, "left").select(
            "node",
            F.coalesce("lanes", F.lit(0)).alias("lanes"),
            F.lit(1.0).alias("score"),
        ),
        "scores",
    )
    stats = _sweep_summary(scores.withColumn("previous", F.lit(0.0)))
    if not stats.nodes:
        return scores.select("node", "score")

    weighted_edges = lookup(transitions, outgoing, "source").select(
        F.col("source").alias("node"),
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    # A self-loop with a null share keeps each node in the output of every iteration.
    self_loops = scores.select(
        "node", F.lit(0).alias("lane"), F.col("node").alias("target")
    )
    edges = weighted_edges.unionByName(self_loops, allowMissingColumns=True)

    # Salt the join key only if there is a hub. Without the salt, each iteration's output is
    # already partitioned for the next.
    key = ["node", "lane"] if stats.lanes > 1 else ["node"]
    # Approximate upper bound on the path length over which a residual propagates. Normalizing the
    # scores to sum to 1 can double the error.
    horizon = math.log(stats.nodes / (1 - damping), 1 / damping) + 1 / (1 - damping)
    tasks = _edge_task_count(transitions, stats.nodes)
    with cached(edges.repartition(tasks, *key).sortWithinPartitions(*key)) as edges:
        # Populate the cache first, or Spark won't know its partitioning and will reshuffle it.
        edges.count()
        while 2 * horizon * stats.change > tolerance:
            teleport_score = (
                (1 - damping) * stats.total + damping * stats.stranded
            ) / stats.nodes
            # Rescale so the teleport term is 1, letting every pass reuse Spark's generated code.
            scores = scores.withColumn("score", F.col("score") / teleport_score)
            for _ in range(STEPS_PER_SWEEP):
                scores = _page_rank_step(scores, edges, key, tasks)
            scores = workspace.store(scores, "scores")
            stats = _sweep_summary(scores)
    return scores.select("node", (F.col("score") / stats.total).alias("score"))


def _edge_task_count(transitions: DataFrame, node_count: int) -> int:
    """Return the smallest task count that fits the edges and keeps the session's cores busy."""
    spark = transitions.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(
        min_tasks, math.ceil((transitions.count() + node_count) / EDGES_PER_TASK)
    )


def _page_rank_step(
    scores: DataFrame, edges: DataFrame, key: list[str], tasks: int
) -> DataFrame:
    """Run one PageRank iteration, keeping each node's old score in ``previous``.

    The new ``score`` is the teleport term of 1 plus the node's incoming contributions.
    """
    if "lane" in key:
        salts = F.sequence(F.lit(0), F.greatest(F.col("lanes") - 1, F.lit(0)))
        scores = scores.withColumn("lane", F.explode(salts))
    is_self_loop = F.col("share").isNull()
    return (
        edges.join(scores.repartition(tasks, *key).hint("merge"), key)
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.max(F.when(is_self_loop, F.col("lanes"))).alias("lanes"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
            F.sum(F.coalesce(F.col("score") * F.col("share"), F.lit(1.0))).alias(
                "score"
            ),
        )
    )


def _sweep_summary(scores: DataFrame) -> Row:
    return scores.agg(
        F.count("*").alias("nodes"),
        F.max("lanes").alias("lanes"),
        F.sum("score").alias("total"),
        F.sum(F.when(F.col("lanes") == 0, F.col("score")).otherwise(0.0)).alias(
            "stranded"
        ),
        F.max(F.abs(1 - F.col("previous") / F.col("score"))).alias("change"),
    ).first()


def goal_probability(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Compute each ``node``'s outgoing ``weight`` and its ``probability`` of ending at the goal.

    A transition with a null target ends the walk, at the goal if ``is_goal`` is true. Every walk
    must be able to terminate. Iteration n adds ``gain``, the probability of reaching the goal in
    exactly n transitions. Iteration stops once the lower and upper bounds on the final sum agree
    within a relative ``tolerance``.
    """
    transitions = materialize(transitions, "moves")
    weight, total = F.col("weight"), F.sum("weight")
    gain = F.sum(F.when(F.col("is_goal"), weight).otherwise(0)) / total
    workspace = Workspace()
    initial_state = transitions.groupBy(F.col("source").alias("node")).agg(
        total.alias("total"),
        gain.alias("reached"),
        gain.alias("gain"),
        (F.sum(F.when(F.col("target").isNotNull(), weight).otherwise(0)) / total).alias(
            "walking"
        ),
    )
    probabilities = workspace.store(initial_state, "chances")
    # A self-loop with a null weight carries each node's own state into the next iteration.
    self_loops = probabilities.select(F.col("node").alias("source"), "node")
    non_terminal = transitions.select(
        "source", F.col("target").alias("node"), "weight"
    ).dropna(subset="node")
    edges = materialize(
        non_terminal.unionByName(self_loops, allowMissingColumns=True), "edges"
    )
    while True:
        for _ in range(STEPS_PER_SWEEP):
            probabilities = _goal_probability_step(probabilities, edges)
        probabilities = workspace.store(probabilities, "chances")
        if (result := _result_if_converged(probabilities, tolerance)) is not None:
            return result


def _goal_probability_step(probabilities: DataFrame, edges: DataFrame) -> DataFrame:
    def self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("weight").isNull(), F.col(column)))

    def weighted_mean(column: str) -> Column:
        return F.coalesce(
            F.sum(F.col("weight") * F.col(column)), F.lit(0.0)
        ) / self_loop_value("total")

    return (
        lookup(edges, probabilities, "node")
        .groupBy(F.col("source").alias("node"))
        .agg(
            self_loop_value("total").alias("total"),
            (self_loop_value("reached") + weighted_mean("gain")).alias("reached"),
            self_loop_value("gain").alias("previous"),
            weighted_mean("gain").alias("gain"),
            weighted_mean("walking").alias("walking"),
        )
    )


def _result_if_converged(
    probabilities: DataFrame, tolerance: float
) -> DataFrame | None:
    """Return the final probabilities if they have converged, otherwise ``None``.

    Convergence requires that the bounds agree within ``tolerance`` and that no node reached the
    goal for the first time in the last iteration.

    If all gains decayed by ratios within some range, so will all later gains, which bounds their
    sum by two geometric series. That sum is also at most the probability the walk has not ended.
    """
    reached = F.col("reached")
    gain = F.col("gain")
    previous_gain = F.col("previous")
    decay_ratio = F.when(previous_gain > 0, gain / previous_gain).when(gain > 0, 1.0)
    min_ratio, max_ratio, newly_reached_count = probabilities.agg(
        F.min(decay_ratio),
        F.max(decay_ratio),
        F.count_if((gain > 0) & (gain == reached)),
    ).first()
    min_ratio = min_ratio or 0.0
    max_ratio = max_ratio or 0.0
    lower = reached + gain * (min_ratio / (1 - min_ratio) if min_ratio < 1 else 0)
    upper = reached + F.least(
        "walking", gain * (max_ratio / (1 - max_ratio)) if max_ratio < 1 else F.lit(1.0)
    )
    if (
        newly_reached_count
        or not probabilities.filter(
            (lower > 0) & (upper - lower > tolerance * lower)
        ).isEmpty()
    ):
        return None
    probability = (
        F.when(lower > 0, (lower + upper) / 2).otherwise(0.0).alias("probability")
    )
    return probabilities.select("node", F.col("total").alias("weight"), probability)
