from pathlib import Path

import pytest

from shoptrail.functions.times import DAY_MS, HOUR_MS
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sources.ad_log import ad_clicks
from shoptrail.sources.schemas import AD_LOG, BLOCKED_USERS
from shoptrail.streaming.ad_job import AdBatch
from shoptrail.streaming.ad_records import Quarantine
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.dashboard import LastHourClicks, start_dashboard
from tests.builders import (
    NOON_MS,
    make_click,
    write_input_file,
    make_record,
    make_input_df,
)
from tests.comparing import assert_rows_equal
from tests.feeding import Feed, running


@pytest.fixture
def publish(folder):
    """Yield a function that sends a batch to a running dashboard and returns the store as a nested dict."""
    feed = Feed(folder, AD_LOG)
    store = TableStore(folder)
    blacklist_dir = folder / "listed"
    write_input_file(blacklist_dir.path, BLOCKED_USERS, [{"user_id": "bot"}])

    def process_batch(*records):
        feed.add(list(records))
        query.processAllAvailable()
        entries = {}
        for store_key, field, value in store.read().collect():
            entries.setdefault(store_key, {})[field] = value
        return entries

    query = start_dashboard(
        feed.stream(), Blacklist(blacklist_dir), store, folder, interval="0 seconds"
    )
    with running(query):
        yield process_batch


def test_store_entries_update_after_each_batch(publish):
    assert publish(
        make_click(ad="4"),
        make_click(ad="4"),
        make_click(ad="9"),
        make_click("bot", ad="5"),
    ) == {
        "day:area:city:ads": {
            "2019-07-22:North:Alton:4": "2",
            "2019-07-22:North:Alton:9": "1",
        },
        "area:ads:top32019-07-22": {"North": '[{"4":2},{"9":1}]'},
        "last_hour_ads_click": {"4": '[{"12:00":2}]', "9": '[{"12:00":1}]'},
    }

    store = publish(
        make_click(ad="10", city="Brig"),
        make_click(ad="2"),
        make_click(ad="4", ts=NOON_MS - DAY_MS, arrival=NOON_MS),
    )
    assert store["area:ads:top32019-07-22"] == {"North": '[{"4":2},{"10":1},{"2":1}]'}
    assert store["area:ads:top32019-07-21"] == {"North": '[{"4":1}]'}
    assert store["last_hour_ads_click"]["4"] == '[{"12:00":3}]'


def test_any_record_advances_last_hour_window_and_expires_old_ads(publish):
    publish(make_click(ad="1"), make_click(ad="2", arrival=NOON_MS + 6_000))
    assert set(
        publish(make_record("noise", NOON_MS + HOUR_MS - 1))["last_hour_ads_click"]
    ) == {"1", "2"}
    assert set(
        publish(make_record("noise", NOON_MS + HOUR_MS))["last_hour_ads_click"]
    ) == {"2"}

    store = publish(make_click("bot", ts=NOON_MS + DAY_MS))
    assert "last_hour_ads_click" not in store
    assert len(store["day:area:city:ads"]) == 2


@pytest.mark.parametrize("line", [None, "", f"{NOON_MS},North,Alton,bot,1"])
def test_filtered_record_after_last_click_in_batch_advances_window(publish, line):
    duplicate_click = make_click("", ad="2", arrival=NOON_MS + 6_000.5)
    store = publish(
        make_record(line, NOON_MS + HOUR_MS),
        make_click(ad="1"),
        duplicate_click,
        duplicate_click,
    )
    assert store["last_hour_ads_click"] == {"2": '[{"12:00":2}]'}


def test_batches_without_arrival_time_do_not_advance_window(publish):
    assert publish() == {}
    last_hour_clicks = publish(make_click())["last_hour_ads_click"]
    assert publish()["last_hour_ads_click"] == last_hour_clicks
    store = publish({**make_click(), "arrival_time": None})
    assert store["last_hour_ads_click"] == last_hour_clicks
    assert store["day:area:city:ads"] == {"2019-07-22:North:Alton:1": "2"}


def test_batch_quarantined_before_crash_advances_window_on_replay(spark, folder):
    records = [
        make_click(ad="1"),
        make_click(ad="2", arrival=NOON_MS + 6_000),
        make_record(None, NOON_MS + HOUR_MS),
    ]
    batch_df = make_input_df(spark, AD_LOG, records)
    store = TableStore(folder)
    blacklist_dir = folder / "listed"
    write_input_file(blacklist_dir.path, BLOCKED_USERS, [])
    Quarantine(folder).update(AdBatch(0, batch_df, ad_clicks(batch_df)))

    stream_df = Feed(folder, AD_LOG).add(records).stream()
    start_dashboard(
        stream_df, Blacklist(blacklist_dir), store, folder, None
    ).awaitTermination()
    assert_rows_equal(LastHourClicks(folder).read(), [("2", "12:00", 1)])
    assert Quarantine(folder).read().count() == 1


def test_blacklist_update_applies_without_restart(publish, folder):
    publish(make_click("ann"), make_click("bea"))
    write_input_file((folder / "listed").path, BLOCKED_USERS, [{"user_id": "ann"}])
    store = publish(make_click("ann"), make_click("bea"))
    assert store["day:area:city:ads"] == {"2019-07-22:North:Alton:1": "3"}


def test_counts_are_summed_when_composite_keys_collide(publish):
    publish(make_click(area="a:b", city="c"))
    assert publish(make_click(area="a", city="b:c"))["day:area:city:ads"] == {
        "2019-07-22:a:b:c:1": "2"
    }


def test_user_blacklisted_before_replay_leaves_no_stale_counts_in_later_window(
    spark, folder
):
    def make_batch(batch_id, *records):
        batch_df = make_input_df(spark, AD_LOG, list(records))
        return AdBatch(batch_id, batch_df, ad_clicks(batch_df))

    LastHourClicks(folder).update(make_batch(0, make_click("ann"), make_click("bea")))
    next(Path(folder.path).glob("last_hour/*/_SUCCESS")).unlink()

    restarted_report = LastHourClicks(folder)
    restarted_report.update(make_batch(0, make_click("ann")))
    restarted_report.update(
        make_batch(1, make_click("ann", ad="2", ts=NOON_MS + HOUR_MS))
    )
    assert_rows_equal(restarted_report.read(), [("2", "13:00", 1)])


def test_window_length_must_be_multiple_of_slide(folder):
    with pytest.raises(ValueError, match="multiple"):
        LastHourClicks(folder, length_ms=10_000, slide_ms=6_000)
