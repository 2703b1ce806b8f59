"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.arguments import (
    add_blacklist_options,
    json_file,
    blacklist_from_args,
)
from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.sinks.keyed_store import RedisStore, TableStore
from shoptrail.sources.ad_log import DEFAULT_TOPIC, stream_topic
from shoptrail.sources.schemas import AD_LOG, VISITS
from shoptrail.sources.tables import stream_files
from shoptrail.sources.text import stream_socket, stream_text_files
from shoptrail.storage import Folder
from shoptrail.streaming import ad_records, ad_traffic, ad_users
from shoptrail.streaming.ad_job import LIVE_INTERVAL, ClickFilter, run_ad_job
from shoptrail.streaming.daily_limit import DailyLimit, SlottedDailyLimit
from shoptrail.streaming.dashboard import start_blocking_dashboard, start_dashboard
from shoptrail.streaming.visits import DailyConversion, HotProducts, HourlyTopCategories
from shoptrail.streaming.words import RunningWordCount, WindowedWordCount

AD_REPORTS = {
    "clicks": ad_records.AcceptedClicks,
    "quarantine": ad_records.Quarantine,
    "positions": ad_records.TopicOffsets,
    "archive": ad_records.Archive,
    "minutes": ad_traffic.MinuteCounts,
    "trailing-hour": ad_traffic.TrailingCounts,
    "spikes": ad_traffic.SpikeAlerts,
    "reach": ad_traffic.Reach,
    "double-clicks": ad_users.DoubleClicks,
    "rate-limit": ad_users.RateLimit,
    "click-sessions": ad_users.ClickSessions,
}
VISIT_REPORTS = {
    "hourly-categories": HourlyTopCategories,
    "hot-products": HotProducts,
    "conversion": partial(DailyConversion, flow=PURCHASE_FLOW),
}
WORD_REPORTS = {"words": RunningWordCount, "window-words": WindowedWordCount}


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Stream the dashboard's ad reports to a key-value store."""
    folder = Folder(spark, args.folder)
    records_df = _read_ad_stream(spark, args)
    store = RedisStore.at(args.redis_url) if args.redis_url else TableStore(folder)
    if args.daily_limit is not None and args.block_within_batch:
        start_query = partial(start_blocking_dashboard, limit=args.daily_limit)
        query = start_query(
            records_df, blacklist_from_args(spark, args), store, folder, args.interval
        )
    else:
        query = start_dashboard(
            records_df, _create_click_filter(folder, args), store, folder, args.interval
        )
    query.awaitTermination()


def dashboard_options(options: ArgumentParser) -> None:
    _add_ad_options(options)
    options.add_argument(
        "--redis-url", help="publish to Redis and not to a table in the folder"
    )


def ads(spark: SparkSession, args: Namespace) -> None:
    """Update the selected ad click reports from a single stream."""
    folder = Folder(spark, args.folder)
    records_df = _read_ad_stream(spark, args)
    reports = [AD_REPORTS[name](folder) for name in set(args.reports)]
    run_ad_job(
        records_df, folder, reports, _create_click_filter(folder, args), args.interval
    )


def ads_options(options: ArgumentParser) -> None:
    options.add_argument("reports", nargs="+", choices=AD_REPORTS)
    _add_ad_options(options)


def visits(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming report on the visit log."""
    report = VISIT_REPORTS[args.report](Folder(spark, args.folder))
    report.start(
        stream_files(spark, args.input, VISITS), args.interval
    ).awaitTermination()


def visits_options(options: ArgumentParser) -> None:
    options.add_argument("report", choices=VISIT_REPORTS)
    options.add_argument(
        "--input", required=True, help="a folder in which Parquet visits land"
    )
    _add_stream_options(options)


def words(spark: SparkSession, args: Namespace) -> None:
    """Compute running or sliding-window word counts on a text stream and print the top counts."""
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        lines_df = stream_socket(spark, host, int(port))
    else:
        lines_df = stream_text_files(spark, args.input)
    folder = Folder(spark, args.folder)
    report = (
        WindowedWordCount(folder, *args.window)
        if args.window
        else RunningWordCount(folder)
    )
    report.start(lines_df, args.interval, printed=args.rows).awaitTermination()


def words_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="a folder in which text files land")
    source.add_argument("--socket", help="the HOST:PORT of a peer that sends lines")
    options.add_argument(
        "--window", nargs=2, metavar=("LENGTH", "SLIDE"), help='like "4 seconds"'
    )
    options.add_argument(
        "--rows", type=int, default=20, help="how many counts to print per batch"
    )
    _add_stream_options(options)


def _add_ad_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="the Kafka bootstrap servers")
    source.add_argument(
        "--input", help="a folder in which Parquet files of the ad log land"
    )
    options.add_argument("--topic", default=DEFAULT_TOPIC, help="the Kafka topic")
    options.add_argument(
        "--kafka-options", type=json_file, help="a JSON file of source options"
    )
    add_blacklist_options(options)
    options.add_argument(
        "--daily-limit", type=int, help="block users with more clicks on one ad"
    )
    options.add_argument(
        "--block-within-batch",
        action="store_true",
        help="apply it even inside one batch",
    )
    _add_stream_options(options)


def _add_stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--folder", required=True, help="the job's own folder on shared storage"
    )
    trigger = options.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval", default=LIVE_INTERVAL, help="the time between micro-batches"
    )
    trigger.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        help="read what is there, then end",
    )


def _read_ad_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        return stream_topic(spark, args.brokers, args.topic, args.kafka_options)
    return stream_files(spark, args.input, AD_LOG)


def _create_click_filter(folder: Folder, args: Namespace) -> ClickFilter:
    blacklist = blacklist_from_args(folder.spark, args)
    if args.daily_limit is None:
        return blacklist
    filter_cls = SlottedDailyLimit if args.block_within_batch else DailyLimit
    return filter_cls(blacklist, folder, args.daily_limit)
