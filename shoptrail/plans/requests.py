"""Compute reports for all saved requests in a single pass over the visit log.

Requests are treated as configuration: each is compiled to a filter and assigned one bit of a
bitmask. Rows carry the bitmask through the first aggregation and the join with users, and are only
then exploded to one row per matching request. Requests beyond the bitmask width need extra passes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.conditions import Condition
from shoptrail.functions.actions import sum_action_counts
from shoptrail.functions.logic import any_of
from shoptrail.operators.joins import salted_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.categories import category_counts, hottest_first
from shoptrail.plans.pages import page_moves, page_stops, step_counts
from shoptrail.storage import materialize

REQUESTS_PER_PASS = 31


def request_audiences(
    requests: DataFrame, visits: DataFrame, users: DataFrame
) -> DataFrame:
    """Count actions, sessions and users matching all filters of each request, including zeros."""

    def build_report(group: _RequestGroup) -> DataFrame:
        sessions = (
            group.mark(visits, Condition.visit_filter)
            .groupBy("user_id", "session_id", "mask")
            .agg(F.count("*").alias("actions"))
        )
        joined = salted_join(
            materialize(sessions, "sessions"), group.accounts(users), "user_id"
        )
        return (
            group.expand(joined)
            .groupBy("condition_id")
            .agg(
                F.sum("actions").alias("action_count"),
                F.count_distinct("session_id").alias("session_count"),
                F.count_distinct("user_id").alias("user_count"),
            )
        )

    counts = _union_request_reports(requests, build_report)
    return (
        requests.select("condition_id").join(counts, "condition_id", "left").fillna(0)
    )


def request_top_categories(
    requests: DataFrame, visits: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories within each request's date and age ranges."""

    def build_report(group: _RequestGroup) -> DataFrame:
        group = group.bounds_only()
        per_user = category_counts(
            group.mark(visits, Condition.visit_filter), ["user_id", "mask"]
        )
        counts = (
            group.expand(per_user.join(group.accounts(users), "user_id"))
            .groupBy("condition_id", "category_id")
            .agg(*sum_action_counts())
        )
        return top_per_group(counts, ["condition_id"], hottest_first(), n)

    return _union_request_reports(requests, build_report)


def request_conversion(
    requests: DataFrame, visits: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute conversion rates for each request's page flow, within its date and age ranges."""

    def build_report(group: _RequestGroup) -> DataFrame:
        group = group.bounds_only()
        group_cols = ["condition_id"]
        flow_visits = group.mark(
            visits, lambda cond: cond.visit_filter() & cond.flow.has_page()
        )
        joined = salted_join(flow_visits, group.accounts(users), "user_id")
        page_views = page_stops(group.expand(joined), group_cols)
        return (
            step_counts(page_moves(page_views, group_cols), group_cols)
            .filter(group.own_test(lambda cond: cond.flow.has_step()))
            .withColumn("rate", F.col("transition_count") / F.col("view_count"))
        )

    return _union_request_reports(requests, build_report)


@dataclass(frozen=True)
class _RequestGroup:
    """Requests evaluated in the same pass, keyed by ``condition_id``."""

    conditions: dict[int, Condition]

    def bounds_only(self) -> "_RequestGroup":
        return _RequestGroup(
            {key: cond.bounds_only() for key, cond in self.conditions.items()}
        )

    def mark(
        self, df: DataFrame, build_filter: Callable[[Condition], Column]
    ) -> DataFrame:
        """Keep rows matching any request's filter and add a ``mask`` of the matching requests."""
        predicates = [build_filter(cond) for cond in self.conditions.values()]
        bits = (
            F.when(pred, 1 << bit).otherwise(0) for bit, pred in enumerate(predicates)
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0))
        return df.filter(any_of(predicates)).withColumn("mask", mask)

    def accounts(self, users: DataFrame) -> DataFrame:
        """Return users matching any request, with an ``account_mask`` of the matching requests."""
        matched_users = self.mark(users, Condition.user_filter)
        return matched_users.select("user_id", F.col("mask").alias("account_mask"))

    def expand(self, joined: DataFrame) -> DataFrame:
        """Explode joined rows to one row per ``condition_id`` whose bit is set in both masks."""
        mask = F.col("mask").bitwiseAND(F.col("account_mask"))
        ids = [
            F.when(F.getbit(mask, F.lit(bit)) == 1, key)
            for bit, key in enumerate(self.conditions)
        ]
        exploded = joined.withColumn(
            "condition_id", F.explode(F.array(*ids).cast("array<bigint>"))
        )
        return exploded.filter(F.col("condition_id").isNotNull())

    def own_test(self, build_filter: Callable[[Condition], Column]) -> Column:
        """Build a predicate that checks each row against the filter for its ``condition_id``."""
        id_col = F.col("condition_id")
        return any_of(
            (id_col == key) & build_filter(cond)
            for key, cond in self.conditions.items()
        )


def _union_request_reports(
    requests: DataFrame, build_report: Callable[[_RequestGroup], DataFrame]
) -> DataFrame:
    pending = (
        (row.condition_id, Condition.from_request(row.asDict()))
        for row in requests.toLocalIterator()
    )
    results = [build_report(_RequestGroup(dict(islice(pending, REQUESTS_PER_PASS))))]
    while conditions := dict(islice(pending, REQUESTS_PER_PASS)):
        results.append(materialize(build_report(_RequestGroup(conditions)), "requests"))
    return reduce(DataFrame.unionByName, results)
