"""Streaming ad reports. Each runs until it has processed the entire stored ad log."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.restatement import restate_counts
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sources.schemas import AD_LOG, BLOCKED_USERS
from shoptrail.sources.tables import Tables, stream_files
from shoptrail.storage import Folder, materialize, create_scratch_folder
from shoptrail.streaming import ad_traffic, ad_users, dashboard
from shoptrail.streaming.ad_job import AdReport, start_ad_job
from shoptrail.streaming.ad_records import (
    AcceptedClicks,
    Archive,
    ParsedLog,
    Quarantine,
)
from shoptrail.streaming.blacklist import Blacklist
from shoptrail.streaming.daily_limit import DailyLimit, SlottedDailyLimit

Report = TypeVar("Report", bound=dashboard.DashboardReport)


def realtime_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three dashboard reports to a key-value store and return its entries."""
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    store = TableStore(folder)
    dashboard.start_dashboard(
        records, blacklist, store, folder, None
    ).awaitTermination()
    return store.read()


def ad_shared_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard with the daily limit, and return the store with blacklist and counters."""
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    store = TableStore(folder)
    dashboard.start_blocking_dashboard(
        records, blacklist, store, folder, None
    ).awaitTermination()
    return store.read()


def ad_counts_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily counts, blacklist users in a separate job, then restate the counts twice.

    Returns each field's original count, duplicate and blocked clicks removed, and final count.
    """
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    store = TableStore(folder)
    reports = [dashboard.DailyAdCounts(folder)]

    def read_counts(count_col: str) -> DataFrame:
        entries = store.read(dashboard.CITY_COUNTS_KEY)
        return entries.select("field", F.col("content").cast("bigint").alias(count_col))

    dashboard.start_dashboard(
        records, blacklist, store, folder, None, reports
    ).awaitTermination()
    published = materialize(read_counts("published_count"), "published-counts")
    _apply_daily_limit(records, blacklist, folder / "blocking")
    ad_log = Tables(spark, data_dir).ad_log
    audit = restate_counts(ad_log, blacklist, store).drop("valid_count")
    restate_counts(ad_log, blacklist, store)
    return published.join(audit, "field").join(
        read_counts("click_count"), "field", "left"
    )


def ad_clicks_day_area_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running click counts per day, area, city and ad."""
    return _published(spark, data_dir, dashboard.DailyAdCounts).read()


def ad_day_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 ads by clicks per day and area."""
    return _published(spark, data_dir, dashboard.DailyAdCounts).top_ads()


def ad_clicks_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad and minute over the last hour of the stream."""
    return _published(spark, data_dir, dashboard.LastHourClicks).read()


def ad_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with parse status and typed fields, and quarantine malformed ones."""
    records, _, folder = _prepare_job_inputs(spark, data_dir)
    parsed = ParsedLog(folder)
    start_ad_job(records, folder, [parsed, Quarantine(folder)]).awaitTermination()
    return parsed.read()


def ad_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records with their raw line and rejection reason, for upstream producers."""
    records, _, folder = _prepare_job_inputs(spark, data_dir)
    quarantine = Quarantine(folder)
    start_ad_job(records, folder, [quarantine]).awaitTermination()
    return quarantine.read().drop("arrival_time")


def ad_blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks from non-blacklisted users."""
    return _run_ad_report(spark, data_dir, AcceptedClicks)


def ad_blacklist_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist after adding users who click one ad over 100 times in a day."""
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    _apply_daily_limit(records, blacklist, folder)
    return blacklist.read()


def ad_blacklist_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped clicks per user when blocking takes effect within two seconds."""
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    limiter = SlottedDailyLimit(blacklist, folder)
    start_ad_job(records, folder, [AcceptedClicks(folder)], limiter).awaitTermination()
    return limiter.read()


def ad_user_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click counters per day, user and ad that are used for blacklisting."""
    return _apply_daily_limit(*_prepare_job_inputs(spark, data_dir)).read()


def stream_ad_double_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks and duplicates within ten seconds, per day and ad."""
    return _run_ad_report(spark, data_dir, ad_users.DoubleClicks)


def stream_ad_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with more than 20 clicks in a one-minute window."""
    return _run_ad_report(spark, data_dir, ad_users.RateLimit)


def stream_ad_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ad clicks with a 30-minute inactivity gap."""
    return _run_ad_report(spark, data_dir, ad_users.ClickSessions)


def stream_ad_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad and minute, reporting those over ten minutes late separately."""
    return _run_ad_report(spark, data_dir, ad_traffic.MinuteCounts)


def stream_ad_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad over a one-hour window sliding every five minutes."""
    return _run_ad_report(spark, data_dir, ad_traffic.TrailingCounts)


def stream_ad_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an ad's clicks spike above its previous-day baseline."""
    return _run_ad_report(spark, data_dir, ad_traffic.SpikeAlerts)


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per ad, daily and overall."""
    return _run_ad_report(spark, data_dir, ad_traffic.Reach)


def stream_ad_log_archive(
    spark: SparkSession, data_dir: str, restart_at: str = "2019-07-25T12:00:00Z"
) -> DataFrame:
    """Archive the ad log, restarting at arrival time ``restart_at``, and count records per day."""
    ad_log = Tables(spark, data_dir).ad_log
    folder = create_scratch_folder(spark, "ad-archive")
    input_path = (folder / "inbox").path
    before_restart = F.col("arrival_time") < F.lit(restart_at).cast("timestamp")
    for batch in (ad_log.filter(before_restart), ad_log.filter(~before_restart)):
        batch.write.mode("append").parquet(input_path)
        records = stream_files(spark, input_path, AD_LOG)
        start_ad_job(records, folder, [Archive(folder)]).awaitTermination()
    return Archive(folder).read()


def _prepare_job_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Blacklist, Folder]:
    """Return the ad log stream, a blacklist seeded from the stored one, and a new job folder."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "ad-job")
    blacklist = Blacklist(
        folder / "blacklist", seed=Folder(spark, tables.path(BLOCKED_USERS))
    )
    return tables.stream(AD_LOG), blacklist, folder


def _apply_daily_limit(
    records: DataFrame, blacklist: Blacklist, folder: Folder
) -> DailyLimit:
    limiter = DailyLimit(blacklist, folder)
    start_ad_job(records, folder, [], limiter).awaitTermination()
    return limiter


def _run_ad_report(
    spark: SparkSession, data_dir: str, kind: Callable[[Folder], AdReport]
) -> DataFrame:
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    report = kind(folder)
    start_ad_job(records, folder, [report], blacklist).awaitTermination()
    return report.read()


def _published(
    spark: SparkSession, data_dir: str, kind: Callable[[Folder], Report]
) -> Report:
    records, blacklist, folder = _prepare_job_inputs(spark, data_dir)
    report, store = kind(folder), TableStore(folder)
    query = dashboard.start_dashboard(records, blacklist, store, folder, None, [report])
    query.awaitTermination()
    return report
