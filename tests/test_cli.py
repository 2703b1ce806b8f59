import json
import uuid

import pytest

from shoptrail.cli import main
from shoptrail.functions.times import DAY_MS
from shoptrail.sources.schemas import AD_LOG, USERS, VISITS
from tests.builders import (
    NOON_MS,
    make_click,
    write_input_file,
    make_visit,
    write_tables,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: main([*command.split(), *extra_args], spark)


@pytest.fixture
def shown(spark, run, tmp_path):
    def export_and_read(name):
        run(f"show {name} --folder {tmp_path} --output {tmp_path}/shown-{name}")
        return spark.read.parquet(f"{tmp_path}/shown-{name}")

    return export_and_read


def printed_rows(capsys):
    """Parse the table in captured stdout into rows of cells, excluding the header."""
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]


def test_reports_read_date_partitioned_log(spark, run, tmp_path):
    data_dir = write_tables(tmp_path / "data", user_info=[{"user_id": 1, "age": 30}])
    input_path = write_input_file(
        tmp_path / "day", VISITS, [make_visit(click_category_id=4)]
    )
    run(f"load-days --input {input_path} --delivery monday --folder {tmp_path}/log")
    run(f"reports --data {data_dir} --daily-log {tmp_path}/log --output {tmp_path}/out")
    top_categories_df = spark.read.parquet(f"{tmp_path}/out/table=category_top10")
    assert_rows_equal(top_categories_df.drop("task_id"), [(1, "4", 1, 0, 0)])


def test_reports_reject_unknown_filter_field(run, awkward_data, tmp_path):
    (tmp_path / "request.json").write_text(json.dumps({"first_date": "2019-07-15"}))
    with pytest.raises(SystemExit, match="no field first_date"):
        run(
            f"reports --data {awkward_data} --output {tmp_path} --request {tmp_path}/request.json"
        )


def test_merge_is_idempotent_per_load_id(run, shown, tmp_path):
    input_path = write_input_file(tmp_path / "load", AD_LOG, [make_click()])
    for load_id in (1, 2, 2):
        run(
            f"merge ad-totals --input {input_path} --load {load_id} --folder {tmp_path}"
        )
    assert_rows_equal(shown("ad-totals"), [("2019-07-22", "North", "1", 2, 1, 2)])


def test_validate_prints_the_rules(run, awkward_data, tmp_path, capsys):
    run(f"validate --data {awkward_data} --output {tmp_path}")
    assert "unknown_product" in capsys.readouterr().out


def test_schema_mismatch_exits_with_clear_error(run, tmp_path):
    write_input_file(tmp_path / "user_visit_action.parquet", USERS, [])
    with pytest.raises(SystemExit, match="Table user_visit_action: date is missing"):
        run(f"reports --data {tmp_path} --output {tmp_path}/out")


@pytest.mark.parametrize("mode", ["", "--block-within-batch"])
def test_daily_limit_applies_to_late_clicks_and_incorrect_timestamps(
    run, tmp_path, capsys, mode
):
    event_times = {"late": NOON_MS - 4 * DAY_MS, "seconds": NOON_MS // 1000}
    records = [
        make_click(user, ts=ts, arrival=NOON_MS)
        for user, ts in event_times.items()
        for _ in range(101)
    ]
    data_dir = write_tables(
        tmp_path, ads_log=[*records, *(make_click("at") for _ in range(100))]
    )
    run(
        f"dashboard --input {data_dir}/ads_log.parquet --folder {tmp_path} --catch-up "
        f"--blacklist {tmp_path}/list --seed-list {data_dir}/blocked_users.parquet "
        f"--daily-limit 100 {mode}"
    )
    run(f"show blacklist --folder {tmp_path}/list")
    assert sorted(printed_rows(capsys)) == [["late", "true"], ["seconds", "true"]]


def test_restate_corrects_published_counts(run, shown, tmp_path):
    data_dir = write_tables(tmp_path, ads_log=[make_click()] * 2)
    options = f"--input {data_dir}/ads_log.parquet --folder {data_dir}"
    options += f" --blacklist {data_dir}/blocked_users.parquet"
    run(f"dashboard {options} --catch-up")
    run(f"restate {options}")
    assert ("day:area:city:ads", "2019-07-22:North:Alton:1", "1") in shown(
        "dashboard"
    ).collect()


def test_catch_up_drops_clicks_after_user_is_blocked(run, shown, tmp_path):
    data_dir = write_tables(
        tmp_path, ads_log=[make_click(ts=NOON_MS + 2_000 * slot) for slot in range(4)]
    )
    run(
        f"ads clicks --input {data_dir}/ads_log.parquet --folder {tmp_path} --catch-up "
        f"--blacklist {data_dir}/blocked_users.parquet --daily-limit 1 --block-within-batch"
    )
    assert_rows_equal(shown("clicks").select("ts"), [(NOON_MS,), (NOON_MS + 2_000,)])


def test_show_fails_on_missing_folder(run, tmp_path):
    with pytest.raises(SystemExit, match="There is no folder"):
        run(f"show spikes --folder {tmp_path}/mistyped")


def test_word_counts_are_persisted_printed_and_resumed(run, shown, tmp_path, capsys):
    def run_word_count(filename, text):
        (tmp_path / "feed").mkdir(exist_ok=True)
        (tmp_path / "feed" / filename).write_text(text)
        run(f"words --input {tmp_path}/feed --folder {tmp_path} --catch-up --rows 2")
        return printed_rows(capsys)

    assert run_word_count("first.txt", "tea for two\ntea\n") == [
        ["tea", "2"],
        ["for", "1"],
    ]
    assert run_word_count("second.txt", "two,\ttwo\n") == [["two", "2"], ["two,", "1"]]
    assert_rows_equal(shown("words"), [("tea", 2), ("for", 1), ("two", 2), ("two,", 1)])


def test_each_word_is_counted_in_three_sliding_windows(run, shown, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines.txt").write_text("tea-time\ntea\n")
    window_args = ("--window", "12 seconds", "4 seconds")
    run(f"words --input {tmp_path}/feed --folder {tmp_path} --catch-up", *window_args)
    assert_rows_equal(
        shown("window-words").drop("window_start"), [("tea", 2), ("time", 1)] * 3
    )
