from itertools import permutations

import pytest

from shoptrail.functions.times import DAY_MS
from shoptrail.jobs.restatement import restate_counts
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.schemas import AD_LOG, BLOCKED_USERS, USERS, SchemaError
from shoptrail.streaming.ad_job import start_ad_job
from shoptrail.streaming.ad_records import AcceptedClicks
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.daily_limit import DailyLimit, SlottedDailyLimit
from shoptrail.streaming.dashboard import (
    CITY_COUNTS_KEY,
    start_blocking_dashboard,
    start_dashboard,
)
from tests.builders import NOON_MS, make_click, write_input_file, make_input_df
from tests.comparing import assert_rows_equal
from tests.feeding import Feed


@pytest.fixture
def listed(folder):
    write_input_file((folder / "listed").path, BLOCKED_USERS, [{"user_id": "7"}])
    return folder / "listed"


def accepted_users(spark, click_filter, *user_ids):
    clicks_df = ad_clicks(
        make_input_df(spark, AD_LOG, [make_click(user_id) for user_id in user_ids])
    )
    return {
        row.user_id
        for row in click_filter.admit(clicks_df, batch_id=0).clicks.collect()
    }


def test_user_ids_are_matched_as_exact_strings(spark, listed):
    assert accepted_users(spark, Blacklist(listed), "7", "07", " 7", "") == {
        "07",
        " 7",
        "",
    }


def test_empty_blacklist_blocks_no_users(spark, folder):
    assert accepted_users(spark, Blacklist(folder), "7") == {"7"}


def test_rejects_blacklist_with_wrong_column_type(folder):
    write_input_file(folder.path, USERS, [{"user_id": 7}])
    with pytest.raises(SchemaError, match="user_id is bigint, expected string"):
        Blacklist(folder)


def test_blocks_user_only_when_a_single_counter_exceeds_limit(spark, folder, listed):
    feed = Feed(folder, AD_LOG).add(
        [
            make_click(user_id)
            for user_id in ("at", "over", "two-ads", "two-days", "7")
            for _ in range(2)
        ],
        [
            make_click("two-ads", ad="2"),
            make_click("two-days", ts=NOON_MS + DAY_MS),
            make_click("7"),
        ],
        [make_click("over", arrival=NOON_MS + 30 * DAY_MS)],
    )
    query = start_ad_job(
        feed.stream(), folder, [], DailyLimit(Blacklist(listed), folder, limit=2)
    )
    query.awaitTermination()

    assert_rows_equal(Blacklist(listed).read(), [("7", False), ("over", True)])
    assert accepted_users(spark, Blacklist(listed), "at", "over", "7") == {"at"}
    assert query.lastProgress.stateOperators == []


@pytest.mark.parametrize(
    ("catcher", "other"), [*permutations([DailyLimit, SlottedDailyLimit])]
)
def test_blocked_user_is_filtered_across_jobs_and_modes(folder, listed, catcher, other):
    def run_job(limiter_cls, *records):
        limiter = limiter_cls(Blacklist(listed), folder, limit=1)
        stream = feed.add(list(records)).stream()
        start_ad_job(
            stream, folder, [AcceptedClicks(folder)], limiter
        ).awaitTermination()

    feed = Feed(folder, AD_LOG)
    run_job(catcher, make_click("ann"), make_click("ann"))
    run_job(other, make_click("ann", ad="2"), make_click("bea", ad="2"))
    run_job(catcher, make_click("ann", ad="2", ts=NOON_MS + 2_000))

    assert_rows_equal(
        AcceptedClicks(folder).read().filter("ad_id = '2'").select("user_id"),
        [("bea",)],
    )
    for click_filter in (
        Blacklist(listed),
        catcher(Blacklist(listed), folder / "second-job"),
    ):
        assert accepted_users(folder.spark, click_filter, "ann", "bea") == {"bea"}


def test_daily_limit_rejects_single_file_blacklist(folder, listed):
    with pytest.raises(NotADirectoryError):
        DailyLimit(Blacklist(listed / "delivery-0.parquet"), folder)


def test_block_takes_effect_from_next_time_slot(folder, listed):
    feed = Feed(folder, AD_LOG).add(
        [
            make_click("ann", ts=NOON_MS + offset_ms)
            for offset_ms in (0, 2_000, 2_001, 3_999, 4_000)
        ],
        [
            make_click("ann", ad="2", ts=NOON_MS + DAY_MS),
            make_click("bea", ts=NOON_MS + DAY_MS),
            make_click("7"),
        ],
    )
    limiter = SlottedDailyLimit(Blacklist(listed), folder, limit=2)
    accepted_clicks = AcceptedClicks(folder)
    start_ad_job(feed.stream(), folder, [accepted_clicks], limiter).awaitTermination()

    assert_rows_equal(
        limiter.read(),
        [("ann", 4, 2, "2019-07-22 12:00:04"), ("bea", 1, 0, None), ("7", 0, 1, None)],
    )
    accepted_offsets_ms = sorted(
        row.ts - NOON_MS for row in accepted_clicks.read().collect()
    )
    assert accepted_offsets_ms == [0, 2_000, 2_001, 3_999, DAY_MS]


def test_backdated_block_retracts_clicks_from_dashboard(folder, listed):
    shards = [
        [make_click("ann", ad="3", ts=NOON_MS + 9_000, area="South")],
        [
            make_click("ann", ad="2", ts=NOON_MS + 5_000),
            make_click("ann", ad="2", ts=NOON_MS + 5_000),
        ],
        [make_click("ann"), make_click("ann")],
    ]
    stream = Feed(folder, AD_LOG).add(*shards).stream()
    store = TableStore(folder)
    query = start_blocking_dashboard(
        stream, Blacklist(listed), store, folder, None, limit=1
    )
    query.awaitTermination()

    assert_rows_equal(
        store.read(),
        [
            ("blacklist", "7", ""),
            ("blacklist", "ann", ""),
            ("day:userID:adsId", "2019-07-22:ann:1", "2"),
            ("day:area:city:ads", "2019-07-22:North:Alton:1", "2"),
            ("area:ads:top32019-07-22", "North", '[{"1":2}]'),
            ("last_hour_ads_click", "1", '[{"12:00":2}]'),
        ],
    )


def test_restatement_corrects_counts_and_dashboard_resumes(spark, folder, listed):
    def publish(records):
        stream = feed.add(records).stream()
        start_dashboard(
            stream, Blacklist(listed), store, folder, None
        ).awaitTermination()

    def read_counts():
        return {
            row.field[-1]: row.content for row in store.read(CITY_COUNTS_KEY).collect()
        }

    feed = Feed(folder, AD_LOG)
    store = TableStore(folder)
    duplicate = make_click("bea")
    log = [
        duplicate,
        duplicate,
        make_click("bea"),
        make_click("ann"),
        make_click("ann", ad="2"),
        make_click("bea", ad="3"),
    ]
    publish(log)
    write_input_file(listed.path, BLOCKED_USERS, [{"user_id": "ann"}])
    for _ in range(2):
        restate_counts(make_input_df(spark, AD_LOG, log), Blacklist(listed), store)
        assert read_counts() == {"1": "2", "3": "1"}
    publish([make_click("bea", ad="3")])
    assert read_counts() == {"1": "2", "3": "2"}
