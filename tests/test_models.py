"""Check that models score the expected rows, beat simple baselines and avoid holdout data leakage."""

from collections import defaultdict

import numpy as np
import pytest

from shoptrail.functions.times import HOUR_MS, day_start_ms
from shoptrail.queries import models
from tests.builders import NOON_MS, make_click, make_visit, write_tables
from tests.comparing import assert_rows_equal, database, fetch_rows


def area_under_curve(scores, labels):
    positive_ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def clicked_products(data_dir, date_predicate):
    sql = f"""SELECT user_id, list(click_product_id) FROM user_visit_action
        WHERE user_id IS NOT NULL AND click_product_id > -1 AND date {date_predicate} GROUP BY 1"""
    return {user: set(products) for user, products in fetch_rows(data_dir, sql)}


def recommendations(spark, data_dir):
    rows_by_user = defaultdict(list)
    for row in sorted(models.product_recommendations(spark, data_dir).collect()):
        rows_by_user[row.user_id].append(row)
    return rows_by_user


def test_order_model_meets_auc_threshold_and_is_calibrated(spark, large_data):
    predictions = models.session_order_model(spark, large_data).toPandas()
    assert area_under_curve(predictions.probability, predictions.ordered) >= 0.57
    assert predictions.probability.mean() == pytest.approx(
        predictions.ordered.mean(), abs=0.07
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        ("classifier", models.ad_fraud_model),
        ("segments", models.user_interest_segments),
    ],
)
def test_fit_raises_when_model_does_not_converge(
    spark, awkward_data, monkeypatch, module, query
):
    monkeypatch.setattr(f"shoptrail.models.{module}.MAX_ITERATIONS", 1)
    monkeypatch.setattr("shoptrail.models.segments.MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="converged"):
        query(spark, awkward_data)


@pytest.mark.parametrize("different", [1, 3, 8])
def test_low_cardinality_input_gets_one_segment_per_distinct_profile(
    spark, tmp_path, different
):
    visits = [
        make_visit(user_id=user, click_category_id=min(user, different - 1))
        for user in range(40)
        for _ in range(5 + user % 3)
    ]
    segments_df = models.user_interest_segments(
        spark, write_tables(tmp_path, user_visit_action=visits)
    )
    assert segments_df.select("segment").distinct().count() == different
    assert {row.distance for row in segments_df.collect()} == {0.0}


def test_fraud_model_meets_auc_threshold_for_blacklisted_users(spark, large_data):
    predictions = models.ad_fraud_model(spark, large_data).toPandas()
    assert area_under_curve(predictions.score, predictions.is_listed) >= 0.78


def test_fraud_model_returns_scores_with_empty_blacklist(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ads_log=[make_click("10"), make_click("15"), make_click("16")]
    )
    assert_rows_equal(models.ad_fraud_model(spark, data_dir), [("10", 1, False, 0.0)])


def test_anomaly_detection_flags_city_hopping(spark, tmp_path):
    def make_hourly_clicks(user, city):
        return [
            make_click(user, str(n), NOON_MS + n * HOUR_MS, city=city or f"C{n}")
            for n in range(12)
        ]

    records = [
        record
        for user in range(30)
        for record in make_hourly_clicks(str(user), "Alton")
    ]
    for user in ("hopper", "listed", "over-limit"):
        records += make_hourly_clicks(user, city=None)
    records += [
        make_click("once", arrival=NOON_MS + 2 * HOUR_MS),
        *[make_click("over-limit")] * 101,
    ]
    data_dir = write_tables(
        tmp_path, ads_log=records, blocked_users=[{"user_id": "listed"}]
    )
    result_df = models.ad_click_anomalies(spark, data_dir)
    assert_rows_equal(
        result_df.where("is_unusual").select("user_id", "signal"),
        [("hopper", "city_hopping")],
    )
    assert {row.user_id for row in result_df.collect()} == {
        "hopper",
        "once",
        *map(str, range(30)),
    }


def test_forecast_excludes_target_day_from_training_data(spark, tmp_path):
    target_day_ms = day_start_ms("2019-07-27")
    records = [
        make_click(area=""),
        make_click(area="", ts=target_day_ms),
        make_click(area="New", ts=target_day_ms),
    ]
    forecast_df = models.ad_click_forecast(
        spark, write_tables(tmp_path, ads_log=records)
    )
    assert_rows_equal(
        forecast_df,
        [("", hour, int(hour == 0), 0.2 * (hour == 12)) for hour in range(24)],
    )
