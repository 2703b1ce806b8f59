"""Test that I/O per micro-batch does not grow with the number of previous batches."""

from pathlib import Path
from time import sleep

import pytest
from pyspark.sql import functions as F

from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.sinks import batch_logs, batch_tables
from shoptrail.sinks.batch_logs import BatchLog
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sources.schemas import AD_LOG, VISITS
from shoptrail.sources.tables import stream_files
from shoptrail.streaming import ad_users, runner
from shoptrail.streaming.ad_job import run_ad_job, start_ad_job
from shoptrail.streaming.ad_records import ParsedLog
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.dashboard import LastHourClicks, start_blocking_dashboard
from shoptrail.streaming.visits import DailyConversion
from tests.builders import NOON_MS, make_click, make_visit
from tests.comparing import assert_rows_equal
from tests.feeding import Feed, cut, running
from tests.measuring import get_stage_metrics


def list_data_files(folder):
    return set(Path(folder.path).rglob("part-*.parquet"))


def count_input_rows(query, spark):
    query.awaitTermination()
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, query.runId))


def test_batch_log_never_rewrites_earlier_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_logs, "BATCHES_PER_PERIOD", 30)
    log, files = BatchLog(folder, "id bigint"), set()
    for batch_id in range(100):
        log.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        if batch_id in (29, 30, 50):
            log = BatchLog(folder, "id bigint")
            log.add(spark.range(5), batch_id)
        assert files < (files := list_data_files(folder)) and len(files) == batch_id + 1
    assert_rows_equal(log.read(), [(i,) for i in range(100)])
    for out_of_order_id in (0, 120):
        with pytest.raises(ValueError, match="expects batch"):
            log.add(spark.range(1), out_of_order_id)


def test_compaction_merges_closed_periods_and_keeps_files_from_earlier_runs(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_logs, "BATCHES_PER_PERIOD", 3)
    df = spark.range(0, 40, 1, 8).withColumn("day", F.col("id") % 2)
    BatchLog(folder, "id bigint, day bigint", folders_by="day").add(df, 0)
    earlier_run_files = list_data_files(folder)
    log = BatchLog(folder, "id bigint, day bigint", "day")
    for batch_id in range(1, 5):
        log.add(df, batch_id)
    assert len(list_data_files(folder)) == 2 * 5

    for _ in range(2):
        log.compact()
        assert_rows_equal(log.read(), df.collect() * 5)
    assert (
        earlier_run_files < list_data_files(folder)
        and len(list_data_files(folder)) == 2 * 4
    )


def test_long_running_job_compacts_logs_in_background(folder, monkeypatch):
    monkeypatch.setattr(batch_logs, "BATCHES_PER_PERIOD", 2)
    monkeypatch.setattr(runner, "COMPACTION_SECONDS", 0.1)
    feed = Feed(folder, AD_LOG).add([make_click()], [make_click()], [make_click()])
    log = ParsedLog(folder)
    with running(
        start_ad_job(feed.stream(), folder, [log], interval="0 seconds")
    ) as query:
        query.processAllAvailable()
        for _ in range(300):
            if len(list_data_files(folder / "parsed")) > 2:
                sleep(0.1)
    assert (len(list_data_files(folder / "parsed")), log.read().count()) == (2, 3)


def test_catch_up_job_compacts_logs_on_completion(folder, monkeypatch):
    monkeypatch.setattr(batch_logs, "BATCHES_PER_PERIOD", 2)
    feed = Feed(folder, AD_LOG).add([make_click()], [make_click()], [make_click()])
    log = ParsedLog(folder)
    run_ad_job(feed.stream(), folder, [log])
    assert (len(log.read().inputFiles()), log.read().count()) == (2, 3)


@pytest.mark.parametrize(
    "kind",
    [
        ad_users.DoubleClicks,
        ad_users.RateLimit,
        ad_users.ClickSessions,
        DailyConversion,
    ],
)
def test_batch_reads_stay_bounded_with_10x_history(spark, folder, monkeypatch, kind):
    def make_event(age_minutes):
        """Build an event. Each user or session gets 20 events, one minute apart."""
        if kind is DailyConversion:
            return make_visit(
                str(age_minutes // 20),
                page_id=1 + age_minutes % 7,
                second=-60 * age_minutes,
            )
        return make_click(
            str(age_minutes // 20),
            ad=str(age_minutes % 20),
            ts=NOON_MS - 60_000 * age_minutes,
        )

    def measure_rows_read(history_size):
        run_folder = folder / str(history_size)
        Path(run_folder.path).mkdir()
        feed = Feed(run_folder, VISITS if kind is DailyConversion else AD_LOG)
        for ages in (range(history_size), [*range(-20, 5), 700]):
            stream = feed.add(list(map(make_event, ages))).stream()
            if kind is DailyConversion:
                rows_read = count_input_rows(
                    kind(run_folder, PURCHASE_FLOW).start(stream), spark
                )
            else:
                rows_read = count_input_rows(
                    start_ad_job(stream, run_folder, [kind(run_folder)]), spark
                )
        return rows_read

    monkeypatch.setattr(batch_tables, "ROW_GROUP_ROWS", 500)
    assert 500 < measure_rows_read(20_000) <= 1.3 * measure_rows_read(2_000)


def test_backlog_is_not_rescanned_for_stream_time_or_counter_lookup(spark, folder):
    num_files, rows_per_file = 10, 400
    clicks = [
        make_click(str(i), ts=NOON_MS + 1_000 * i)
        for i in range(num_files * rows_per_file)
    ]
    Feed(folder, AD_LOG).add(*cut(clicks, num_files))
    stream = stream_files(spark, (folder / "inbox").path, AD_LOG)
    store = TableStore(folder)
    Path((blacklist_folder := folder / "listed").path).mkdir()
    query = start_blocking_dashboard(
        stream, Blacklist(blacklist_folder), store, folder, None
    )
    # Expect three scans of the log, two of its time slots, and one each of accepted clicks and their counters.
    assert count_input_rows(query, spark) < 7.5 * len(clicks)
    assert store.read("day:userID:adsId").count() == len(clicks)


def test_compaction_evicts_rows_outside_last_hour_window(folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "MAX_PARTS", 3)
    feed = Feed(folder, AD_LOG).add(
        *([make_click(ts=NOON_MS + 7_200_000 * step)] for step in range(4))
    )
    start_ad_job(feed.stream(), folder, [LastHourClicks(folder)]).awaitTermination()
    [compacted_path] = Path(folder.path).glob("last_hour/batches-000000000-000000002-*")
    compacted_df = folder.spark.read.parquet(str(compacted_path))
    assert {row.minute for row in compacted_df.collect()} == {"16:00", None}
