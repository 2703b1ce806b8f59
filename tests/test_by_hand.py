"""Query tests on small synthetic datasets with manually calculated expected results."""

import pytest

from shoptrail.functions.times import DAY_MS, HOUR_MS
from shoptrail.queries import all_queries
from tests.builders import NOON_MS, make_click, make_record, make_visit, write_tables
from tests.comparing import assert_rows_equal

SECONDS_PER_DAY = 86_400
MONDAY = "2019-07-22"
TUESDAY = "2019-07-23"
THURSDAY = "2019-07-25"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_account(user_id, age=30, gender=None):
    return {"user_id": user_id, "age": age, "gender": gender}


def product(product_id, name, seller=None):
    return {"product_id": product_id, "product_name": name, "extend_info": seller}


def walk(session_id, *pages, pause=1, **columns):
    return [
        make_visit(session_id, page, pause * step, **columns)
        for step, page in enumerate(pages)
    ]


def test_category_ranking_applies_each_conditions_filters(run):
    result_df = run(
        "condition_category_top10",
        report_conditions=[
            {"condition_id": 1, "start_age": 0, "end_date": "", "gender": "ignored"},
            {"condition_id": 2, "start_age": 30, "end_age": 30, "end_date": MONDAY},
            {"condition_id": 3, "start_date": THURSDAY},
        ],
        user_info=[make_account(1), make_account(1, age=40)],
        user_visit_action=[
            make_visit(click_category_id=9, order_category_ids="5"),
            make_visit(click_category_id=10),
            make_visit(
                second=SECONDS_PER_DAY, order_category_ids="9,,9", pay_category_ids="5"
            ),
            make_visit(user_id=7, click_category_id=5),
        ],
    )
    first_condition_rows = [(1, 1, "9", 2, 4, 0), (1, 2, "10", 2, 0, 0)]
    assert_rows_equal(
        result_df, [*first_condition_rows, (2, 1, "10", 1, 0, 0), (2, 2, "9", 1, 0, 0)]
    )


def test_page_conversion_uses_each_conditions_page_flow(run):
    flows = ["1,2,,1,2", "1,9,2", "1,02", None]
    result_df = run(
        "condition_page_conversion",
        report_conditions=[
            {"condition_id": condition_id, "target_page_flow": flow}
            for condition_id, flow in enumerate(flows)
        ],
        user_info=[make_account(1)],
        user_visit_action=walk("a", 1, 9, 2, 1) + walk("b", 1, 1),
    )
    first_condition_rows = [(0, 1, 2, 1, 4, 0.25), (0, 2, 1, 1, 1, 1.0)]
    assert_rows_equal(
        result_df, [*first_condition_rows, (1, 1, 9, 1, 4, 0.25), (1, 9, 2, 1, 1, 1.0)]
    )


def test_previous_rank_uses_prior_calendar_day_even_outside_top10(run):
    visits = [make_visit(click_category_id=category) for category in range(10, 21)]
    visits += [
        make_visit(second=day * SECONDS_PER_DAY, pay_category_ids="20")
        for day in (1, 3)
    ]
    visits += [make_visit(date="2019-02-30", click_category_id=1)]
    expected = [(MONDAY, rank, str(9 + rank), 1, 0, 0, None) for rank in range(1, 11)]
    expected += [(TUESDAY, 1, "20", 0, 0, 1, 11), (THURSDAY, 1, "20", 0, 0, 1, None)]
    assert_rows_equal(run("daily_category_top10", user_visit_action=visits), expected)


def test_segments_round_ages_down_and_keep_null_groups(run):
    result_df = run(
        "segment_category_top3",
        user_info=[
            make_account(1, 29, "F"),
            make_account(2, -1),
            make_account(2, None, "f"),
        ],
        user_visit_action=[
            make_visit(click_category_id=4),
            make_visit(order_category_ids="3,3,2,1"),
            make_visit(user_id=2, pay_category_ids="8"),
        ],
    )
    female_rows = [
        ("F", 20, 1, "4", 1, 0, 0),
        ("F", 20, 2, "3", 0, 2, 0),
        ("F", 20, 3, "1", 0, 1, 0),
    ]
    assert_rows_equal(
        result_df,
        [*female_rows, (None, -10, 1, "8", 0, 0, 1), ("f", None, 1, "8", 0, 0, 1)],
    )


def test_category_funnel_requires_sequential_or_simultaneous_steps(run):
    def make_session(name, click_second, order_second, pay_second):
        return [
            make_visit(name, second=click_second, click_category_id=1),
            make_visit(name, second=order_second, order_category_ids="1,1,3"),
            make_visit(name, second=pay_second, pay_category_ids="1,2"),
        ]

    visits = make_session("at once", 0, 0, 0) + make_session("pays early", 0, 2, 1)
    visits += make_session("clicks late", 1, 0, 2) + [
        make_visit("at once", click_category_id=2)
    ]
    expected = [("1", 3, 2, 1, 2 / 3, 0.5), ("2", 1, 0, 0, 0.0, None)]
    assert_rows_equal(
        run("category_session_funnel", user_visit_action=visits), expected
    )


def test_product_counts_deduplicate_products_using_min_name(run):
    result_df = run(
        "product_action_counts",
        product_info=[product(0, "lamp"), product(0, "Lamp"), product(0, None)],
        user_visit_action=[
            make_visit(click_product_id=0, order_product_ids="5"),
            make_visit(click_product_id=-2, order_product_ids="0,0,00"),
            make_visit(pay_product_ids=",0"),
        ],
    )
    assert_rows_equal(
        result_df, [("0", "Lamp", 1, 2, 1, 2.0), ("00", None, 0, 1, 0, None)]
    )


def test_top_paid_products_keep_ties_and_compute_shares_before_rank_filter(run):
    result_df = run(
        "area_paid_product_top3",
        city_info=[{"city_id": 1}],
        product_info=[*map(product, range(1, 6), "abcde"), product(6, "f", "own")],
        user_visit_action=[
            make_visit(click_product_id=1, pay_product_ids="1,1,1,2,2,3,3,4,4,5,6,7"),
            make_visit(city_id=2, pay_product_ids="5,5"),
        ],
    )
    tied_rows = [(None, None, name, 2, 2, 0.2) for name in "bcd"]
    assert_rows_equal(
        result_df,
        [(None, None, "a", 1, 3, 0.3), *tied_rows, (None, "own", "f", 1, 1, 1.0)],
    )


def test_duplicate_rows_are_not_bounces_and_page_id_breaks_timestamp_ties(run):
    visits = walk("a", 3, 2, 1, pause=0) + walk("", 1) + walk("twice", 1, 1, pause=0)
    expected = [(1, 4, 3, 2, 1, 1 / 3), (2, 1, 0, 0, 0, None), (3, 1, 0, 1, 0, None)]
    assert_rows_equal(run("landing_exit_pages", user_visit_action=visits), expected)


def test_dwell_time_includes_only_gaps_from_zero_to_30_minutes(run):
    visits = [make_visit(second=second) for second in (0, 0, 10, 30, 1830, 3631)]
    visits += [
        make_visit(page_id=2, second=3661),
        make_visit(page_id=3, action_time="noon"),
    ]
    assert_rows_equal(
        run("page_dwell_time", user_visit_action=visits), [(1, 5, 372.0, 20, 1800)]
    )


def test_page_paths_overlap_and_collapse_consecutive_duplicates_across_long_gaps(run):
    visits = walk("a", 10, 10, 9, 9, 10, 9, 10, pause=4000) + walk("b", 9, 10, 9, 9, 3)
    expected = [(1, 9, 10, 9, 2, 2), (2, 10, 9, 10, 2, 1), (3, 10, 9, 3, 1, 1)]
    assert_rows_equal(run("top_page_paths", user_visit_action=visits), expected)


def test_page_paths_handle_duplicates_and_missing_session_time_or_page(run):
    visits = (
        2 * walk(None, 1, 2, 3) + 2 * walk("", 1, 2, 3) + walk("a", 7, 7, None, 8, 9)
    )
    visits += [
        make_visit("b", 4, action_time=None),
        make_visit("b", 5, action_time=""),
        make_visit("b", 6),
    ]
    expected = [(1, 1, 2, 3, 2, 1), (2, 4, 5, 6, 1, 1), (3, 7, 8, 9, 1, 1)]
    assert_rows_equal(run("top_page_paths", user_visit_action=visits), expected)


def test_page_transitions_include_self_transitions(run):
    visits = walk("", 1, 2, 1, 2, pause=4000) + walk("b", 2, 1, 1, pause=0)
    expected = [(1, 1, 1, 1, 0.25), (1, 2, 3, 2, 0.75), (2, 1, 1, 1, 1.0)]
    assert_rows_equal(run("page_transition_counts", user_visit_action=visits), expected)


def test_session_summary_aggregates_across_midnight(run):
    visits = [
        make_visit(
            user_id=None, search_keyword="", click_category_id=1, order_category_ids="1"
        ),
        make_visit(page_id=2, user_id=8, order_category_ids="1,2"),
        make_visit(second=SECONDS_PER_DAY, user_id=3, pay_category_ids=""),
        make_visit(page_id=5, user_id=2, action_time="2019-07-22 25:00:00"),
    ]
    expected = (
        "s",
        3,
        f"{MONDAY} 12:00:00",
        f"{TUESDAY} 12:00:00",
        SECONDS_PER_DAY,
        3,
        2,
        1,
        1,
        1,
        1,
    )
    assert_rows_equal(run("session_summary", user_visit_action=visits), [expected])


def test_session_length_buckets_have_inclusive_lower_bounds(run):
    result_df = run(
        "session_length_distribution",
        user_info=[
            make_account(1, 20),
            make_account(2, 50),
            make_account(2, 50),
            make_account(3, 51),
        ],
        user_visit_action=[
            *walk("a", 1),
            *walk("b", 1, 2, pause=9),
            *walk("c", 1, 2, pause=10, user_id=2),
            *walk("d", 1, 2, 3, pause=900),
            *walk("too old", 1, user_id=3),
        ],
    )
    buckets = {
        "seconds": {0: 1, 1: 1, 10: 1, 60: 0, 300: 0, 1800: 1},
        "actions": {1: 1, 2: 2, 4: 1, 10: 0, 30: 0},
    }
    expected = [
        (metric, start, n, n / 4)
        for metric in buckets
        for start, n in buckets[metric].items()
    ]
    assert_rows_equal(result_df, expected)


def test_keywords_rank_by_session_count_then_search_count(run):
    searches = [("b", "TEA"), *(("a", keyword) for keyword in [" Tea ", *"ÉÉÉé\t "])]
    visits = [
        make_visit(session_id, search_keyword=keyword)
        for session_id, keyword in searches
    ]
    expected = [(1, "tea", 2, 2), (2, "É", 1, 3), (3, "\t", 1, 1), (4, "é", 1, 1)]
    result_df = run("daily_keyword_top10", user_visit_action=visits)
    assert_rows_equal(result_df, [(MONDAY, *row) for row in expected])


def test_clicks_are_attributed_to_strictly_earlier_searches(run):
    searches = [(0, "tea"), (0, "Cup"), (5, "pot"), (9, "tea"), (9, "tea"), (20, "tea")]
    visits = [
        make_visit(second=second, search_keyword=keyword)
        for second, keyword in searches
    ]
    visits += [make_visit(second=second, click_product_id=0) for second in (5, 10, 11)]
    visits += [make_visit("other", second=21, click_product_id=0)]
    expected = [("tea", 4, 3, 0.75), ("cup", 1, 1, 1.0), ("pot", 1, 0, 0.0)]
    assert_rows_equal(run("search_click_through", user_visit_action=visits), expected)


def test_shared_click_attribution_spans_days_and_requires_non_null_session_and_time(
    run,
):
    visits = [
        make_visit("", search_keyword=keyword) for keyword in ("tea", "tea", "cup")
    ]
    visits += [
        make_visit("", second=1, search_keyword=" ", click_product_id=None),
        make_visit(
            "", second=SECONDS_PER_DAY, search_keyword="mug", click_product_id=None
        ),
        make_visit(
            "", second=SECONDS_PER_DAY, search_keyword="pot", click_product_id=0
        ),
        make_visit("a", search_keyword="jar", action_time=""),
        make_visit("a", search_keyword="no time", action_time=None),
        make_visit("a", search_keyword="", click_product_id=0),
        make_visit(None, search_keyword="no session"),
        make_visit(None, second=1, click_product_id=0),
    ]
    expected = [("tea", 2, 2, 1.0), ("cup", 1, 1, 1.0), ("jar", 1, 1, 1.0)]
    expected += [("mug", 1, 0, 0.0), ("pot", 1, 0, 0.0)]
    assert_rows_equal(run("search_click_through", user_visit_action=visits), expected)


def test_traffic_counts_distinct_sessions_and_users_per_rollup_level(run):
    result_df = run(
        "daily_area_traffic",
        city_info=[{"city_id": 1, "area": "North"}],
        user_visit_action=[
            make_visit(pay_product_ids=""),
            make_visit(city_id=9),
            make_visit("t", city_id=None, user_id=None, pay_product_ids="1"),
            make_visit(second=SECONDS_PER_DAY),
        ],
    )
    expected = [
        ("area", MONDAY, "North", 1, 1, 1, 1),
        ("area", MONDAY, None, 2, 2, 1, 0),
        ("area", TUESDAY, "North", 1, 1, 1, 0),
        ("day", MONDAY, None, 3, 2, 1, 1),
        ("day", TUESDAY, None, 1, 1, 1, 0),
        ("all", None, None, 4, 2, 1, 1),
    ]
    assert_rows_equal(result_df, expected)


def test_retention_cohort_is_users_first_valid_date(run):
    user_days = [(1, 0), (1, 3), (1, 3), (2, 0), (3, 1), (None, 2)]
    visits = [
        make_visit(user_id=user, second=day * SECONDS_PER_DAY)
        for user, day in user_days
    ]
    visits += [make_visit(user_id=3, date="2019-7-1")]
    expected = [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 3, 1, 2, 0.5), (TUESDAY, 0, 1, 1, 1.0)]
    assert_rows_equal(run("user_retention_cohorts", user_visit_action=visits), expected)


def test_audience_profile_deduplicates_accounts_using_min_gender_and_max_age(run):
    result_df = run(
        "ad_audience_profile",
        user_info=[make_account(1, 19, "F"), make_account(1, 41, "M"), make_account(2)],
        blocked_users=[{"user_id": "2"}],
        ads_log=[make_click(user) for user in ("1", "1", "1", "01", "", "2")],
    )
    assert_rows_equal(
        result_df, [("1", "F", 40, 3, 1, 0.6), ("1", None, None, 2, 2, 0.4)]
    )


def test_only_clicks_over_the_limit_count_as_excess(run):
    click_counts = {"listed": 150, "": 103, "at": 100}
    records = [
        make_click(user) for user, count in click_counts.items() for _ in range(count)
    ]
    records += [make_click("", ad="2"), make_record("noise")]
    result_df = run(
        "ad_blacklist_impact", ads_log=records, blocked_users=[{"user_id": "listed"}]
    )
    assert_rows_equal(
        result_df, [(MONDAY, "1", 353, 150, 3, 200), (MONDAY, "2", 1, 0, 0, 1)]
    )


def test_lateness_buckets_have_exclusive_upper_bounds(run):
    delays_ms = [-1, 0, 1999, 2000, 60_000, HOUR_MS, DAY_MS - 1, DAY_MS]
    records = [
        make_click(ts=NOON_MS - delay_ms, arrival=NOON_MS + 0.9)
        for delay_ms in delays_ms
    ]
    expected = [
        ("early", 1, -1),
        ("under_2s", 2, 1999),
        ("under_1m", 1, 2000),
        ("under_1h", 1, 60_000),
        ("under_1d", 2, DAY_MS - 1),
        ("later", 1, DAY_MS),
    ]
    result_df = run("ad_arrival_lateness", ads_log=records)
    assert_rows_equal(result_df, [(MONDAY, *row, row[1] / 8) for row in expected])


def test_limit_sweep_flags_users_whose_max_click_count_exceeds_limit(run):
    click_counts = [
        ("bot", "1", 11),
        ("sleeper", "1", 1),
        ("fan", "1", 10),
        ("fan", "2", 10),
    ]
    result_df = run(
        "ad_limit_sweep",
        ads_log=[
            make_click(user, ad)
            for user, ad, count in click_counts
            for _ in range(count)
        ],
        blocked_users=[{"user_id": user} for user in ("bot", "sleeper", "absent")],
    )
    zero_count_rows = [(limit, 0, 0, 0.0) for limit in (20, 50, 100, 200, 500)]
    assert_rows_equal(result_df, [(5, 1, 1, 0.5), (10, 1, 0, 0.5), *zero_count_rows])


def test_delivery_audit_distinguishes_duplicate_and_missing_offsets(run):
    shard_offsets = [(0, 62), (0, 63), (0, 63), (0, 63), (0, 66), (1, 63)]
    records = [
        {**make_record(None), "log_shard": shard, "log_offset": offset}
        for shard, offset in shard_offsets
    ]
    expected = [(0, 62, 66, 3, 2, 2), (1, 63, 63, 1, 0, 0)]
    assert_rows_equal(run("ad_log_delivery_audit", ads_log=records), expected)
