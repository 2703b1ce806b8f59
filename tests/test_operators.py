"""Test the generic operators against brute-force results on random data with one hot key."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise, zip_longest
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.functions.times import period_index
from shoptrail.operators import overlap, random_walks, ranking, sequences
from shoptrail.operators.components import connected_components
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.operators.joins import (
    MAX_FILTER_VALUES,
    salted_join,
    build_pushdown_filter,
)
from shoptrail.storage import materialize
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.measuring import job_group, get_stage_metrics

EVENT_SCHEMA = "key string, time bigint, value int"


def generate_events(count, seed=0):
    rng = Random(seed)
    return [
        (rng.choice("aaaabcde"), rng.randint(-200, 200), rng.randint(1, 4))
        for _ in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(rest)
    return groups


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]


def make_memberships(spark, groups, weights):
    rows = [
        (item, group_id, len(items), weights[group_id])
        for group_id, items in enumerate(groups)
        for item in items
    ]
    return materialize(
        make_df(spark, "item int, group int, size int, weight int", rows), "members"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    fact_df = make_df(
        spark, EVENT_SCHEMA, [*generate_events(3_000), (None, 0, 1), ("a", None, 1)]
    )
    dim_df = make_df(
        spark, "key string, label int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    expected = fact_df.join(dim_df, "key", how).collect()
    assert_rows_equal(salted_join(fact_df, dim_df, "key", how), expected)


@pytest.mark.parametrize(
    ("values", "passing"),
    [(0, 0), (3, 3), (MAX_FILTER_VALUES + 1, 2 * MAX_FILTER_VALUES + 1)],
)
def test_pushdown_filter_falls_back_to_range_above_value_limit(spark, values, passing):
    predicate, is_exact = build_pushdown_filter(spark.range(0, 2 * values, 2), "id")
    assert spark.range(-5, 3 * MAX_FILTER_VALUES).filter(predicate).count() == passing
    assert is_exact == (values == passing)


def test_top_n_keeps_ties_only_when_requested(spark):
    df = make_df(
        spark, "key string, score int", [(None, 9), (None, 5), (None, 5), ("b", 1)]
    )
    expected = [(None, 1, 9), (None, 2, 5), ("b", 1, 1)]
    assert_rows_equal(
        ranking.top_per_group(df, ["key"], [F.desc("score")], 2), expected
    )
    with_ties_df = ranking.top_per_group(
        df, ["key"], [F.desc("score")], 2, keep_ties=True
    )
    assert_rows_equal(with_ties_df, [*expected, (None, 2, 5)])
    assert_rows_equal(
        ranking.top_overall(df, [-F.col("score")], 2), [(1, None, 9), (2, None, 5)]
    )


def test_number_rows_is_consecutive_by_descending_count(spark):
    rows = [
        (key, index, value)
        for index, (key, _, value) in enumerate(generate_events(900))
    ]
    numbered_df = ranking.number_rows(
        make_df(spark, EVENT_SCHEMA, rows), "key", "value", "time"
    )
    expected = [
        (key, rank, value)
        for key, events in group_by_key(rows).items()
        for rank, value in enumerate(
            sorted((value for _, value in events), reverse=True), start=1
        )
    ]
    assert_rows_equal(numbered_df.select("key", "place", "value"), expected)


def test_exact_quantiles(spark):
    rows = generate_events(60)
    expected = []
    for key, events in group_by_key(rows).items():
        values = [time for time, weight in events for _ in range(weight)]
        expected.append(
            (key, len(values), np.mean(values), values[(len(values) - 1) // 2])
        )
    quantiles = {"median": Fraction(1, 2)}
    actual = ranking.exact_quantiles(
        make_df(spark, EVENT_SCHEMA, rows), "key", "time", "value", quantiles
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("block", [1, 25, 10_000])
def test_with_next_is_independent_of_block_size(spark, block):
    rows = list(set(generate_events(300)))
    expected = [
        (key, *row, next_row and next_row[1])
        for key, events in group_by_key(rows).items()
        for row, next_row in zip_longest(events, events[1:])
    ]
    df = make_df(spark, EVENT_SCHEMA, rows)
    block_col = period_index(F.col("time"), block)
    actual = sequences.with_next(df, ["key"], ["time", "value"], block_col, "value")
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("block", [1, 25, 10_000])
def test_with_next_gives_tied_rows_max_value_at_next_timestamp(spark, block):
    rows = generate_events(600) + generate_events(100)
    expected = []
    for key, events in group_by_key(rows).items():
        max_by_time = dict(events)
        next_values = {
            time: max_by_time[next_time] for time, next_time in pairwise(max_by_time)
        }
        expected += [
            (key, time, value, next_values.get(time)) for time, value in events
        ]
    df = make_df(spark, EVENT_SCHEMA, rows)
    block_col = period_index(F.col("time"), block)
    actual = sequences.with_next(
        df, ["key"], ["time"], block_col, "value", allow_ties=True
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("changes_only", [False, True])
@pytest.mark.parametrize("block", [1, 25, 10_000])
def test_two_step_lookahead_is_independent_of_block_size(spark, block, changes_only):
    rows = list(set(generate_events(300)))
    expected = []
    for key, events in group_by_key(rows).items():
        if changes_only:
            events = [max(run) for _, run in groupby(events, lambda row: row[1])]
        values = [value for _, value in events]
        lookahead = (zip if changes_only else zip_longest)(
            events, values[1:], values[2:]
        )
        expected += [(key, *row, second, third) for row, second, third in lookahead]
    df = make_df(spark, EVENT_SCHEMA, rows)
    block_col = period_index(F.col("time"), block)
    actual = sequences.with_next(
        df,
        ["key"],
        ["time", "value"],
        block_col,
        "value",
        ["second", "third"],
        changes_only,
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("steps", [(1, 2, 3, 4), (4, 3, 4, 1, 1, 2)])
def test_funnel_depth(spark, steps):
    rows = generate_events(50) * 2
    depths = Counter()
    for key, _, value in sorted(set(rows)):
        depths[key] += steps[depths[key] : depths[key] + 1] == (value,)
    df = make_df(spark, EVENT_SCHEMA, rows)
    block_col = period_index(F.col("time"), 40)
    actual = sequences.funnel_depth(df, "key", "time", block_col, "value", steps)
    assert_rows_equal(actual, depths.items())


def test_assign_sessions_splits_when_inactivity_exceeds_gap(spark):
    spans = [
        (key, time, time + (value - 1) ** 3)
        for key, time, value in generate_events(120)
    ]
    expected = []
    for key, key_spans in group_by_key(spans).items():
        sessions = []
        for start, end in key_spans:
            if not sessions or start - max(end for _, end in sessions[-1]) > 5:
                sessions.append([])
            sessions[-1].append((start, end))
        for session_number, session in enumerate(sessions, start=1):
            bounds = (session[0][0], max(end for _, end in session))
            expected += [(key, *span, session_number, *bounds) for span in session]
    df = make_df(spark, "key string, start bigint, end bigint", spans)
    assert_rows_equal(sequences.assign_sessions(df, "key", 5), expected)


@pytest.mark.parametrize("tick", [1, 5])
def test_as_of_join_matches_latest_row_within_tolerance(spark, tick):
    right = generate_events(150, seed=1)
    left = [
        (key, time // tick * tick, value) for key, time, value in generate_events(400)
    ]
    expected = []
    for (key, time), count in Counter(row[:2] for row in left).items():
        matches = [
            (time - ts, label)
            for ts, label in group_by_key(right)[key]
            if 0 <= time - ts <= 10
        ]
        expected.append((key, time, count, *min(matches, default=(None, None))))
    actual = sequences.as_of_join(
        make_df(spark, EVENT_SCHEMA, left),
        make_df(spark, EVENT_SCHEMA, right),
        ["key"],
        10,
        tick,
        ["value"],
    )
    assert_rows_equal(actual, expected)


def test_rolling_totals(spark):
    rows = list({row[:2]: row for row in generate_events(400)}.values())
    events_by_key = group_by_key(rows)
    expected = [
        (
            key,
            time,
            sum(weight for ts, weight in events_by_key[key] if 0 <= time - ts < 12),
        )
        for key, time, _ in rows
    ]
    actual = sequences.rolling_totals(
        make_df(spark, EVENT_SCHEMA, rows), "key", "time", "value", 12
    )
    assert_rows_equal(actual, expected)


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    actual = connected_components(make_df(spark, "item int, other int", edges))
    assert_rows_equal(actual, reference_components(edges))


def test_frequent_itemsets(spark):
    rng = Random(0)
    transactions = [rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(80)]
    baskets = Counter(tuple(sorted(items)) for items in transactions)
    supports = Counter(
        itemset
        for items in baskets.elements()
        for size in (1, 2, 3)
        for itemset in combinations(items, size)
    )
    df = make_df(spark, "items array<string>, weight bigint", list(baskets.items()))
    actual = {
        tuple(itemset): support
        for itemset, support in frequent_itemsets(df, 9, 3).collect()
    }
    assert actual == {
        itemset: support for itemset, support in supports.items() if support >= 9
    }


@pytest.fixture
def all_groups_are_large(monkeypatch):
    monkeypatch.setattr(overlap, "SMALL_GROUP", 3)
    monkeypatch.setattr(overlap, "TILE_SIZE", 4)
    monkeypatch.setattr(overlap, "CROWD", 8)


@pytest.mark.usefixtures("all_groups_are_large")
@pytest.mark.parametrize("min_weight", [1, 2, 3])
def test_shared_groups_returns_all_groups_for_pairs_meeting_min_weight(
    spark, min_weight
):
    rng = Random(min_weight)
    groups = [rng.sample(range(60), size) for size in [50, 30, 30, *[2, 3, 6, 9] * 5]]
    weights = [rng.choice([1, 1, 1, 2]) for _ in groups]
    groups_by_pair = defaultdict(list)
    for group_id, items in enumerate(groups):
        for pair in combinations(sorted(items), 2):
            groups_by_pair[pair].append((group_id, weights[group_id]))

    actual = defaultdict(list)
    rows = overlap.shared_groups(
        make_memberships(spark, groups, weights), min_weight
    ).collect()
    for item, other, group, weight in sorted(rows):
        actual[item, other].append((group, weight))
    assert actual == {pair: groups_by_pair[pair] for pair in actual}
    for pair in groups_by_pair.keys() - actual:
        assert sum(weight for _, weight in groups_by_pair[pair]) < min_weight


def test_shared_groups_avoids_pair_explosion_in_large_groups(spark):
    members_df = make_memberships(
        spark, [range(5_000), range(4_000), [1, 2]], [1, 1, 1]
    )
    assert_rows_equal(
        overlap.shared_groups(members_df, 3), [(1, 2, group, 1) for group in range(3)]
    )


@pytest.mark.usefixtures("all_groups_are_large")
@pytest.mark.parametrize(
    "listed_groups", [0, 4, 100], ids=["paired", "mixed", "listed"]
)
def test_linked_components_with_dense_clusters(spark, monkeypatch, listed_groups):
    monkeypatch.setattr(overlap, "FEW_GROUPS", listed_groups)
    monkeypatch.setattr(overlap, "MANY_GROUPS", listed_groups)
    rng = Random(0)
    clusters = [range(20), range(30, 45)] * 4
    groups = [
        {*rng.sample(cluster, 13), *rng.sample(range(70), 8)} for cluster in clusters
    ]
    groups += [rng.sample(range(50, 70), 5) for _ in range(20)]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    actual = overlap.linked_components(
        make_memberships(spark, groups, [1] * len(groups)), 3
    )
    assert_rows_equal(
        actual,
        reference_components(pair for pair, count in pair_counts.items() if count >= 3),
    )


def test_linked_components_shuffle_scales_roughly_linearly_with_members(spark):
    def count_shuffle_records(num_items):
        rng, groups = Random(0), [[] for _ in range(300)]
        for item in range(num_items):
            for group in rng.sample(groups, 5):
                group.append(item)
        members_df = make_memberships(spark, groups, [1] * len(groups))
        with job_group(spark) as job_group_id:
            overlap.linked_components(members_df, 3).count()
        return sum(
            stage.shuffleWriteRecords()
            for stage in get_stage_metrics(spark, job_group_id)
        )

    assert count_shuffle_records(10_000) < 15 * count_shuffle_records(1_000)


def test_page_rank_with_hub_split_across_salt_buckets(spark, monkeypatch):
    monkeypatch.setattr(random_walks, "EDGES_PER_LANE", 4)
    edges = [
        *((0, leaf, leaf) for leaf in range(1, 11)),
        (1, 0, 1),
        (2, 3, 5),
        (3, 2, 1),
    ]
    transition_matrix = np.zeros((12, 12))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight / sum(
            edge[2] for edge in edges if edge[0] == source
        )
    scores = np.linalg.solve(np.eye(12) - 0.5 * transition_matrix.T, np.ones(12))

    actual = random_walks.page_rank(
        make_df(spark, "source bigint, target bigint, weight bigint", edges),
        spark.range(12).toDF("node"),
        damping=0.5,
        tolerance=1e-3,
    )
    assert dict(actual.collect()) == pytest.approx(
        dict(enumerate(scores / scores.sum())), rel=1e-3
    )


def test_goal_probability(spark):
    goal_path_edges = [
        (1, 1, False, 40),
        (1, 2, False, 1),
        (2, 1, False, 1),
        (2, None, True, 3),
    ]
    dead_end_edges = [
        (1, 3, False, 3),
        (3, 4, False, 1),
        (4, 3, False, 1),
        (4, None, False, 1),
    ]
    schema = "source bigint, target bigint, is_goal boolean, weight bigint"
    edges_df = make_df(spark, schema, goal_path_edges + dead_end_edges)
    actual = random_walks.goal_probability(edges_df, 1e-3).drop("weight")
    assert dict(actual.collect()) == pytest.approx(
        {1: 0.2, 2: 0.8, 3: 0, 4: 0}, rel=1e-3, abs=0
    )


def test_goal_probability_matches_exact_solution_for_long_walks(spark):
    weights = np.random.default_rng(0).integers(1, 1_000, (20, 20))
    edges = [(*pair, False, int(weights[pair])) for pair in np.ndindex(weights.shape)]
    edges += [(0, None, True, 5), (1, None, False, 50)]
    out_weights = weights.sum(axis=1) + np.pad([5, 50], (0, 18))
    expected = np.linalg.solve(np.diag(out_weights) - weights, np.pad([5], (0, 19)))
    edges = make_df(
        spark, "source bigint, target bigint, is_goal boolean, weight bigint", edges
    )
    actual = random_walks.goal_probability(edges, 1e-3).drop("weight")
    assert dict(actual.collect()) == pytest.approx(dict(enumerate(expected)), rel=1e-3)
