"""Blacklist users who exceed the daily click limit on a single ad.

Clicks count towards the day of their event time (``ts``), however late they arrive. Counters are
persisted in tables, so there is no executor state to evict. Only batches processed while the
limit is enabled are counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import SECOND_MS, period_index, second_text
from shoptrail.operators.joins import lookup, salted_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.ads import DAILY_CLICK_LIMIT, drop_blocked, mark_blocked
from shoptrail.sinks.batch_logs import BatchLog
from shoptrail.sinks.batch_tables import CounterTable, MergeTable
from shoptrail.sources.ad_log import CLICK_SCHEMA
from shoptrail.storage import Folder
from shoptrail.streaming.ad_job import ClickFilterResult
from shoptrail.streaming.blacklist import Blacklist

COUNTER_KEY_COLUMNS = ("day", "user_id", "ad_id")
_COUNTER_KEY_SCHEMA = "day string, user_id string, ad_id string"


class DailyLimit:
    """Applies the blacklist, and blocks users from the batch after they exceed the limit."""

    def __init__(
        self, blacklist: Blacklist, folder: Folder, limit: int = DAILY_CLICK_LIMIT
    ):
        self._blacklist = blacklist
        self._folder = folder / "daily_limit"
        self._limit = limit
        self._counters = CounterTable(
            self._folder / "counters",
            _COUNTER_KEY_SCHEMA,
            "click_count",
            cluster_by="day",
        ).allowing_gaps()
        self._caught = blacklist.catches_of(self._folder)

    def admit(self, clicks: DataFrame, batch_id: int) -> ClickFilterResult:
        previously_detected = self._caught.read(before=batch_id).select("user_id")
        blocked = self._blacklist.users(except_from=self._folder).union(
            previously_detected
        )
        self._counters.count(clicks, batch_id)
        totals = self._counters.touched(
            batch_id, self._counters.batch(batch_id).select(*COUNTER_KEY_COLUMNS)
        )
        over_limit_users = totals.filter(F.col("click_count") > self._limit).select(
            "user_id"
        )
        detected = over_limit_users.join(blocked, "user_id", "left_anti")
        self._caught.add(
            detected.withColumn("blocked_from", F.lit(None).cast("bigint")), batch_id
        )
        return ClickFilterResult(drop_blocked(clicks, blocked))

    def read(self) -> DataFrame:
        """Return the counters with an ``over_limit`` flag, excluding users blocked elsewhere."""
        over_limit = (F.col("click_count") > self._limit).alias("over_limit")
        blocked = self._blacklist.users(except_from=self._folder)
        counters = self._counters.read().join(blocked, "user_id", "left_anti")
        return counters.select(*COUNTER_KEY_COLUMNS, "click_count", over_limit)


class SlottedDailyLimit:
    """Blocks users from the end of the arrival-time slot in which they exceed the limit.

    Processing a backlog therefore drops the same clicks as live processing, regardless of batch
    boundaries. If batches are out of arrival order, the block is backdated to the correct slot
    and any clicks accepted after that slot are retracted.
    """

    def __init__(
        self,
        blacklist: Blacklist,
        folder: Folder,
        limit: int = DAILY_CLICK_LIMIT,
        slot_ms: int = 2 * SECOND_MS,
    ):
        self._blacklist = blacklist
        self._folder = folder / "slotted_limit"
        self._limit = limit
        self._slot_ms = slot_ms
        self._slots = MergeTable(
            self._folder / "slots",
            f"{_COUNTER_KEY_SCHEMA}, slot_end bigint, is_listed boolean, "
            "click_count bigint, first_batch bigint",
            {"click_count": F.sum, "first_batch": F.min},
            cluster_by="day",
        ).allowing_gaps()
        self._admitted = BatchLog(
            self._folder / "admitted",
            f"{CLICK_SCHEMA}, arrival_time timestamp, arrival_ms bigint, day string",
        ).allowing_gaps()
        self._caught = blacklist.catches_of(self._folder)

    def admit(self, clicks: DataFrame, batch_id: int) -> ClickFilterResult:
        slotted = self._slotted(clicks)
        blocked = self._blacklist.users(except_from=self._folder)
        counts = slotted.groupBy(*COUNTER_KEY_COLUMNS, "slot_end").agg(
            F.count("*").alias("click_count"), F.lit(batch_id).alias("first_batch")
        )
        self._slots.add(mark_blocked(counts, blocked), batch_id)
        self._caught.add(self._slots_over_limit(batch_id), batch_id)
        joined = salted_join(
            drop_blocked(slotted, blocked), self._caught.read(), "user_id", "left"
        )
        self._admitted.add(joined.filter(_is_before_block()), batch_id)
        return ClickFilterResult(
            self._admitted.batch(batch_id), self._recalled(batch_id)
        )

    def read(self) -> DataFrame:
        """Return each user's accepted and dropped click counts, and when this job blocked them."""
        click_count = F.col("click_count")
        accepted_count = F.when(
            _is_before_block() & ~F.col("is_listed"), click_count
        ).otherwise(0)
        return (
            lookup(self._slots.read(), self._caught.read(), "user_id", "left")
            .groupBy("user_id")
            .agg(
                F.sum(accepted_count).alias("kept_count"),
                F.sum(click_count - accepted_count).alias("dropped_count"),
                second_text(F.min("blocked_from")).alias("blocked_from"),
            )
        )

    def compact(self) -> None:
        self._admitted.compact()

    def _slotted(self, clicks: DataFrame) -> DataFrame:
        slot = period_index(F.col("arrival_ms"), self._slot_ms)
        return clicks.withColumn("slot_end", (slot + 1) * self._slot_ms)

    def _slots_over_limit(self, batch_id: int) -> DataFrame:
        counter_keys = self._slots.batch(batch_id).select(*COUNTER_KEY_COLUMNS)
        slots = self._slots.touched(batch_id, counter_keys).filter(~F.col("is_listed"))
        totals = slots.groupBy(*COUNTER_KEY_COLUMNS).agg(
            F.sum("click_count").alias("total")
        )
        candidates = lookup(
            slots,
            totals.filter(F.col("total") > self._limit),
            COUNTER_KEY_COLUMNS,
            "left_semi",
        )
        # Every slot has at least one click, so the limit is exceeded in the first limit + 1 slots.
        first_slots = top_per_group(
            candidates, COUNTER_KEY_COLUMNS, ["slot_end"], self._limit + 1
        )
        running_total = F.sum("click_count").over(
            Window.partitionBy(*COUNTER_KEY_COLUMNS).orderBy("slot_end")
        )
        return (
            first_slots.withColumn("so_far", running_total)
            .filter(F.col("so_far") > self._limit)
            .select("user_id", F.col("slot_end").alias("blocked_from"))
        )

    def _recalled(self, batch_id: int) -> DataFrame | None:
        """Return previously accepted clicks to retract for this batch's new or backdated blocks."""
        if batch_id == 0:
            return None
        blocks = self._caught.batch(batch_id).withColumnRenamed(
            "blocked_from", "moved_to"
        )
        blocks = blocks.join(self._caught.read(before=batch_id), "user_id", "left")
        changed_blocks = blocks.filter(
            "blocked_from IS NULL OR moved_to < blocked_from"
        )
        if (min_block_ms := changed_blocks.agg(F.min("moved_to")).first()[0]) is None:
            return None

        def filter_newly_blocked(df: DataFrame) -> DataFrame:
            joined = lookup(
                df.filter(F.col("slot_end") > min_block_ms), changed_blocks, "user_id"
            )
            return joined.filter(
                (F.col("slot_end") > F.col("moved_to")) & _is_before_block()
            )

        slots = filter_newly_blocked(self._slots.read(before=batch_id))
        if (first_batch := slots.agg(F.min("first_batch")).first()[0]) is None:
            return None
        accepted = self._admitted.read(since=first_batch)
        return filter_newly_blocked(self._slotted(accepted)).select(*accepted.columns)


def _is_before_block() -> Column:
    return F.col("blocked_from").isNull() | (F.col("slot_end") <= F.col("blocked_from"))
