import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import text, times
from shoptrail.functions.actions import age_band
from shoptrail.functions.sketches import bitmap_bit_mask, bitmap_word_index
from tests.builders import NOON_MS, make_df, datetime_from_millis
from tests.comparing import assert_rows_equal


def evaluate_column_function(spark, sql_type, values, function):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def corrupted_variants(value):
    """Return variants of a string with up to two characters replaced, inserted or deleted at each position."""
    replacements = [
        "",
        "0",
        "3",
        "9",
        " ",
        "T",
        "Z",
        "+",
        "-",
        ":",
        ".",
        "\n",
        "٣",
        "00",
        "24",
        "60",
    ]
    return {
        value[:index] + replacement + value[index + delete_count :]
        for index in range(len(value) + 1)
        for replacement in replacements
        for delete_count in (0, 1, 2)
    }


def parse_datetime_or_none(value, pattern):
    try:
        return datetime.fromisoformat(re.fullmatch(pattern, value, re.ASCII)[0])
    except (TypeError, ValueError):
        return None


def test_is_day_accepts_only_valid_dates_in_strict_format(spark):
    values = (
        corrupted_variants("2019-02-28")
        | corrupted_variants("2020-02-29")
        | {"1900-02-29", "2000-02-29"}
    )
    expected = {
        value: bool(parse_datetime_or_none(value, r"\d{4}-\d\d-\d\d"))
        for value in values
    }
    assert evaluate_column_function(spark, "string", values, times.is_day) == expected


def test_only_valid_timestamps_in_strict_format_convert_to_epoch_seconds(spark):
    # The first timestamp falls in the spring DST gap of the session time zone.
    values = corrupted_variants("2019-03-10 02:30:59") | corrupted_variants(
        "1969-12-31 23:59:59"
    )
    datetimes = {
        value: parse_datetime_or_none(value, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        for value in values
    }
    actual = evaluate_column_function(
        spark,
        "string",
        values,
        lambda col: F.when(times.is_valid_timestamp(col), times.epoch_seconds(col)),
    )
    assert actual == {
        value: parsed and parsed.replace(tzinfo=UTC).timestamp()
        for value, parsed in datetimes.items()
    }


@pytest.mark.parametrize(
    ("function", "layout"),
    [
        (times.day_text, "%Y-%m-%d"),
        (times.second_text, "%Y-%m-%d %H:%M:%S"),
        (times.minute_text, "%Y-%m-%d %H:%M"),
        (times.clock_text, "%H:%M"),
    ],
)
def test_timestamps_are_formatted_in_utc(spark, function, layout):
    values = [-1, 0, times.DAY_MS - 1, times.DAY_MS, NOON_MS, 10**13 - 1]
    expected = {
        millis: datetime_from_millis(millis).strftime(layout) for millis in values
    }
    assert evaluate_column_function(spark, "bigint", values, function) == expected


def test_percentages_use_half_even_rounding(spark):
    pairs = [
        (part, total)
        for total in (3, 32, 800, 20_000)
        for part in range(min(total, 300) + 1)
    ]
    pairs += [(25, 2), (10**12 + 1, 800 * 10**12), (3 * 10**12 - 1, 800 * 10**12)]
    result_df = make_df(spark, "part bigint, whole bigint", pairs).withColumn(
        "text", F.expr(text.percent_sql("part", "whole"))
    )
    two_places = Decimal("0.01")
    assert_rows_equal(
        result_df,
        [
            (a, b, f"{(Decimal(100 * a) / b).quantize(two_places, ROUND_HALF_EVEN)}%")
            for a, b in pairs
        ],
    )


def test_list_items_preserves_values_and_drops_empty_items(spark):
    expected = {"3,3": ["3", "3"], ",07,, 7,": ["07", " 7"], "": [], None: None}
    assert (
        evaluate_column_function(spark, "string", expected, text.list_items) == expected
    )


def test_keyword_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {
        "  Tea  POT ": "tea  pot",
        "\tTea\u00a0": "\ttea\u00a0",
        "ÉCLAIR": "Éclair",
    }
    assert (
        evaluate_column_function(spark, "string", expected, text.normal_keyword)
        == expected
    )


def test_age_bands_round_down(spark):
    expected = {-1: -10, 0: 0, 29: 20, 30: 30, None: None}
    assert evaluate_column_function(spark, "int", expected, age_band) == expected


def test_distinct_integers_map_to_distinct_bitmap_positions(spark):
    values = [-(2**63), *range(-130, 130), 2**63 - 1]
    positions = evaluate_column_function(
        spark,
        "bigint",
        values,
        lambda n: F.struct(bitmap_word_index(n), bitmap_bit_mask(n)),
    )
    assert len(set(positions.values())) == len(values)
