from pathlib import Path

from shoptrail.jobs.incremental import ActiveUsers, UserProfiles
from shoptrail.jobs.warehouse import DailyVisitLog
from shoptrail.sources.schemas import CITIES, PRODUCTS, USERS, VISITS
from tests.builders import make_input_df, make_visit
from tests.comparing import assert_rows_equal

SECONDS_PER_DAY = 86_400


def test_reload_overwrites_only_matching_date_and_delivery_partitions(spark, folder):
    visit_log = DailyVisitLog(folder)
    history_df = make_input_df(
        spark,
        VISITS,
        [
            make_visit("a"),
            make_visit("b", second=SECONDS_PER_DAY),
            make_visit("c", date="../x"),
        ],
    )
    visit_log.load(history_df, "history")
    visit_log.load(history_df, "history")
    visit_log.load(
        make_input_df(spark, VISITS, [make_visit("d"), make_visit("e", date="")]),
        "correction",
    )

    assert_rows_equal(
        visit_log.read().select("session_id", "date"),
        [("d", "2019-07-22"), ("b", "2019-07-23")],
    )
    assert_rows_equal(
        visit_log.quarantined().select("session_id", "date"), [("c", "../x"), ("e", "")]
    )
    assert visit_log.read().dtypes == list(VISITS.columns.items())


def test_corrected_delivery_clears_its_quarantined_rows(spark, folder):
    visit_log = DailyVisitLog(folder)
    visit_log.load(
        make_input_df(
            spark, VISITS, [make_visit("a"), make_visit("b", date="22.07.2019")]
        ),
        "monday",
    )
    visit_log.load(
        make_input_df(spark, VISITS, [make_visit("a"), make_visit("b")]), "monday"
    )
    assert (visit_log.read().count(), visit_log.quarantined().count()) == (2, 0)


def test_small_load_writes_one_file_per_date_regardless_of_input_partitions(
    spark, folder
):
    visits = [
        make_visit(str(index), second=index % 2 * SECONDS_PER_DAY)
        for index in range(100)
    ]
    DailyVisitLog(folder).load(
        make_input_df(spark, VISITS, visits).repartition(10), "history"
    )
    assert len(list(Path(folder.path).glob("by_date/*/part-*"))) == 2


def test_user_profiles_handle_late_events_and_replayed_loads(spark, folder):
    profiles = UserProfiles(folder)
    loads = [
        [make_visit(second=5, city_id=2)],
        [make_visit(city_id=3), make_visit(second=9, city_id=None)],
    ]
    for load_id in (1, 2, 1, 2):
        profiles.apply(make_input_df(spark, VISITS, loads[load_id - 1]), load_id)
    expected = (1, "2019-07-22 12:00:00", "2019-07-22 12:00:09", 3, 0, 0, 0, 2, 2)
    assert_rows_equal(profiles.read(), [expected])


def test_weekly_active_users_are_computed_from_persisted_daily_state(spark, folder):
    daily_users = [(0, [1, 2]), (6, [2, 3]), (7, [3]), (0, [1, 4])]
    for load_id, (day, users) in enumerate(daily_users):
        visits = [
            make_visit(second=day * SECONDS_PER_DAY, user_id=user) for user in users
        ]
        ActiveUsers(folder).apply(make_input_df(spark, VISITS, visits), load_id)
    expected = [
        ("2019-07-22", 4, 3, 3),
        ("2019-07-28", 2, 2, 4),
        ("2019-07-29", 1, 1, 2),
    ]
    assert_rows_equal(ActiveUsers(folder).read(), expected)
