"""Live reports on the visit log. Rows are aggregated by event time, however late they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.conditions import PageFlow
from shoptrail.functions.actions import ACTION_COUNT_COLUMNS, is_product_click
from shoptrail.functions.times import hour_label, is_valid_timestamp
from shoptrail.operators.joins import lookup, build_pushdown_filter
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.categories import category_counts, hottest_first
from shoptrail.plans.pages import STOP_ORDER, page_moves, page_stops
from shoptrail.sinks.batch_tables import BatchTable, CounterTable, UpsertTable
from shoptrail.storage import Folder, Workspace
from shoptrail.streaming.runner import start_aggregation, start_stream

_DATED_ORDER = (*STOP_ORDER, "date")


class HourlyTopCategories:
    """The top ``n`` categories per hour. Each batch re-ranks only the hours it affects."""

    def __init__(self, folder: Folder, n: int = 3):
        schema = ", ".join(f"{column} bigint" for column in ACTION_COUNT_COLUMNS)
        self._folder = folder
        self._n = n
        self._counts = UpsertTable(
            folder / "hourly_counts",
            "hour string, category_id string",
            schema,
            cluster_by="hour",
        )
        self._ranking = UpsertTable(
            folder / "hourly_ranking",
            "hour string, rank int",
            f"category_id string, {schema}",
        )

    def start(self, visits: DataFrame, interval: str | None = None) -> StreamingQuery:
        valid_visits = visits.filter(is_valid_timestamp(F.col("action_time")))
        counts = category_counts(
            valid_visits, by=[hour_label("action_time").alias("hour")]
        )
        return start_aggregation(
            counts, self._counts, self._folder, interval, self._rank
        )

    def read(self) -> DataFrame:
        return self._ranking.read().drop("batch_id")

    def _rank(self, batch_id: int) -> None:
        counts = self._counts.touched(
            batch_id, self._counts.batch(batch_id).select("hour")
        )
        self._ranking.add(
            top_per_group(counts, ["hour"], hottest_first(), self._n), batch_id
        )


class HotProducts:
    """Heavy hitters: products with at least ``1 / one_in`` of clicks, tracked in constant memory.

    The state is one frequent-items sketch with ``20 * one_in`` counters, whose estimation error is
    under a quarter of that threshold. A cutoff at three quarters of the threshold therefore gives
    no false negatives and excludes every product below half the threshold.
    """

    def __init__(self, folder: Folder, one_in: int = 500):
        self._folder = folder
        self._one_in = one_in
        self._latest = UpsertTable(
            folder / "hot_products",
            "one_in int",
            "leaders array<struct<item: bigint, count: bigint>>, total_clicks bigint",
        )

    def start(self, visits: DataFrame, interval: str | None = None) -> StreamingQuery:
        k = F.lit(2 * self._one_in)
        max_tracked = F.lit(20 * self._one_in)
        summary = visits.filter(is_product_click()).agg(
            F.lit(self._one_in).alias("one_in"),
            F.call_function("approx_top_k", "click_product_id", k, max_tracked).alias(
                "leaders"
            ),
            F.count("*").alias("total_clicks"),
        )
        return start_aggregation(summary, self._latest, self._folder, interval)

    def read(self) -> DataFrame:
        top_products = F.inline("leaders").alias("product_id", "click_estimate")
        return (
            self._latest.read()
            .select(top_products, "total_clicks", "one_in")
            .filter(
                4 * F.col("click_estimate") * F.col("one_in")
                >= 3 * F.col("total_clicks")
            )
            .drop("one_in")
        )


class DailyConversion:
    """Daily conversion rates for each step of a page flow.

    A late row is ordered into its session by event time and may invalidate a counted transition.
    Each batch therefore aggregates the affected part of its sessions with and without the new rows
    and applies the delta to the totals. Page views are stored in time order to colocate each
    session's rows, so Parquet dictionary filtering can skip row groups with no affected sessions.
    """

    def __init__(self, folder: Folder, flow: PageFlow):
        self._folder = folder
        self._flow = flow
        self._stops = BatchTable(
            folder / "flow_stops",
            "date string, session_id string, action_time string, page_id bigint, views bigint, "
            "block string, session_key bigint",
            cluster_by="block",
        )
        self._totals = CounterTable(
            folder / "flow_totals",
            "date string, from_page bigint",
            "view_count",
            "transition_count",
        )

    def start(self, visits: DataFrame, interval: str | None = None) -> StreamingQuery:
        flow_visits = visits.filter(self._flow.has_page()).select(
            "date", "session_id", *STOP_ORDER
        )
        return start_stream(flow_visits, self._update, self._folder, interval)

    def read(self) -> DataFrame:
        rate = F.col("transition_count") / F.col("view_count")
        return self._totals.read().withColumn("rate", rate)

    def _update(self, visits: DataFrame, batch_id: int) -> None:
        page_views = page_stops(visits, order=_DATED_ORDER)
        self._stops.add(
            page_views.withColumn("session_key", F.xxhash64("session_id")), batch_id
        )
        new = self._stops.batch(batch_id)
        affected = self._stops.read(
            before=batch_id, select=partial(_affected_stops, new)
        )
        with Workspace() as workspace:
            # Materialize the affected rows so task count reflects their size, not the full history.
            existing = workspace.store(affected, "affected-stops")
            self._totals.revise(
                self._tally(existing), self._tally(existing.union(new)), batch_id
            )

    def _tally(self, page_views: DataFrame) -> DataFrame:
        page_views = page_stops(page_views, order=_DATED_ORDER, views=F.sum("views"))
        conversions = F.when(self._flow.has_step(), F.col("moves")).otherwise(0)
        return (
            page_moves(page_views, order=_DATED_ORDER)
            .filter(F.col("from_page").isin([page for page, _ in self._flow.steps]))
            .withColumns(
                {"view_count": F.col("moves"), "transition_count": conversions}
            )
        )


def _affected_stops(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored page views affected by ``new``.

    For each session in ``new``, start at the last stored view before its first new one, if any.
    """
    ts = F.col("action_time")
    starts = new.groupBy("session_id").agg(F.min(ts).alias("start"))
    views = lookup(
        stored.filter(build_pushdown_filter(new, "session_key")[0]),
        starts,
        "session_id",
    )
    before_start = views.filter(ts < F.col("start"))
    anchors = before_start.groupBy("session_id").agg(F.max(ts).alias("anchor"))
    return lookup(views, anchors, "session_id", "left").filter(
        ts >= F.coalesce("anchor", "start")
    )
