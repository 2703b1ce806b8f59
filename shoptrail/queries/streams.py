"""Streaming reports on the visit log and text feed. Each processes all available input."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.sources.schemas import TEXT_LINES, VISITS
from shoptrail.sources.tables import Tables
from shoptrail.storage import create_scratch_folder
from shoptrail.streaming.runner import LiveReport
from shoptrail.streaming.visits import DailyConversion, HotProducts, HourlyTopCategories
from shoptrail.streaming.words import RunningWordCount, WindowedWordCount


def stream_hourly_category_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories per hour."""
    report = HourlyTopCategories(create_scratch_folder(spark, "hourly-categories"))
    return _run_to_completion(report, Tables(spark, data_dir).stream(VISITS))


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily purchase flow conversion, updated as late data arrives."""
    report = DailyConversion(
        create_scratch_folder(spark, "daily-conversion"), PURCHASE_FLOW
    )
    return _run_to_completion(report, Tables(spark, data_dir).stream(VISITS))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (at least 0.2% of clicks) without a counter per product."""
    report = HotProducts(create_scratch_folder(spark, "hot-products"))
    return _run_to_completion(report, Tables(spark, data_dir).stream(VISITS))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative word counts since the start of the feed."""
    report = RunningWordCount(create_scratch_folder(spark, "words"))
    return _run_to_completion(report, Tables(spark, data_dir).stream(TEXT_LINES))


def word_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a 12-second window sliding every 4 seconds."""
    report = WindowedWordCount(
        create_scratch_folder(spark, "words"), "12 seconds", "4 seconds"
    )
    return _run_to_completion(report, Tables(spark, data_dir).stream(TEXT_LINES))


def word_count_short_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a 6-second window sliding every 4 seconds."""
    report = WindowedWordCount(
        create_scratch_folder(spark, "words"), "6 seconds", "4 seconds"
    )
    return _run_to_completion(report, Tables(spark, data_dir).stream(TEXT_LINES))


def _run_to_completion(report: LiveReport, stream: DataFrame) -> DataFrame:
    report.start(stream).awaitTermination()
    return report.read()
