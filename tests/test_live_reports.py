"""Tests for streaming visit and word count reports across micro-batches and restarts."""

from collections import Counter
from functools import partial
from random import Random

import pytest

from shoptrail.conditions import PURCHASE_FLOW
from shoptrail.sources.schemas import TEXT_LINES, VISITS
from shoptrail.streaming.visits import DailyConversion, HotProducts, HourlyTopCategories
from shoptrail.streaming.words import RunningWordCount, WindowedWordCount
from tests.builders import NOON_MS, datetime_from_millis, make_visit
from tests.comparing import assert_rows_equal
from tests.feeding import Feed, cut, run_with_restarts

REPORTS = {
    "stream_hourly_category_top3": (VISITS, HourlyTopCategories),
    "stream_page_conversion": (VISITS, partial(DailyConversion, flow=PURCHASE_FLOW)),
    "word_count_running": (TEXT_LINES, RunningWordCount),
    "word_count_sliding": (
        TEXT_LINES,
        partial(WindowedWordCount, length="12 seconds", slide="4 seconds"),
    ),
}


def test_late_event_retracts_counted_page_transition(folder):
    feed = Feed(folder, VISITS)
    report = DailyConversion(folder, PURCHASE_FLOW)

    def process_and_read_counts(*rows):
        report.start(feed.add(list(rows)).stream()).awaitTermination()
        return report.read().select("from_page", "view_count", "transition_count")

    visits = [make_visit(page_id=page, second=7_200 * page) for page in (1, 2, 3)]
    assert_rows_equal(
        process_and_read_counts(*visits), [(1, 1, 1), (2, 1, 1), (3, 1, 0)]
    )
    assert_rows_equal(
        process_and_read_counts(make_visit(page_id=7, second=15_000)),
        [(1, 1, 1), (2, 1, 0), (3, 1, 0)],
    )
    assert_rows_equal(
        process_and_read_counts(make_visit(page_id=4, second=30_000)).filter(
            "from_page = 3"
        ),
        [(3, 1, 1)],
    )


def test_hot_products_finds_heavy_hitters_when_cardinality_exceeds_counters(folder):
    product_ids = [*[1] * 3_000, *[2] * 400, *[3] * 199, *range(100, 16_501)]
    Random(0).shuffle(product_ids)
    batches = cut(
        [
            make_visit(click_product_id=product_id)
            for product_id in [*product_ids, -1, None]
        ],
        3,
    )
    make_report = partial(HotProducts, folder, one_in=50)
    run_with_restarts(
        lambda stream_df: make_report().start(stream_df), folder, VISITS, batches
    )

    rows = make_report().read().collect()
    exact_counts = Counter(product_ids)
    assert {(row.product_id, row.total_clicks) for row in rows} == {
        (1, 20_000),
        (2, 20_000),
    }
    assert all(
        abs(row.click_estimate - exact_counts[row.product_id]) <= 100 for row in rows
    )


def test_windowed_word_count_includes_late_lines_without_stateful_operators(folder):
    offsets_ms = (0, 10**10, 0)
    batches = [
        [{"arrival_time": datetime_from_millis(NOON_MS + offset), "line": "tea"}]
        for offset in offsets_ms
    ]
    report = WindowedWordCount(folder, "12 seconds", "4 seconds")
    query = report.start(Feed(folder, TEXT_LINES).add(*batches).stream())
    query.awaitTermination()

    assert_rows_equal(report.read().select("word_count"), [(2,), (1,)] * 3)
    assert query.lastProgress.stateOperators == []
