"""Test the physical plan properties that query performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoptrail.conditions import DEFAULT_CONDITION, Condition
from shoptrail.functions.times import period_index
from shoptrail.jobs.warehouse import DailyVisitLog
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import with_next
from shoptrail.plans.search import click_through
from shoptrail.plans.visits import filter_visits
from shoptrail.queries import all_queries
from shoptrail.sources.tables import Tables

NUM_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure, no_broadcast):
    """Return a skewed DataFrame with 32 partitions, where user 0 has a third of the rows."""
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    user_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    df = spark.range(0, NUM_ROWS, numPartitions=32)
    return df.select(user_id.alias("user_id"), F.col("id").alias("action_time"))


def max_partition_fraction(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in sizes) / NUM_ROWS


def shuffle_keys(df):
    """Execute ``df`` and return the key columns of each hash shuffle in the final plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    keys = re.findall(r"- Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", key) for key in keys]


@pytest.fixture
def plans_at_scale(spark, sample_data, no_broadcast, plan_of, monkeypatch):
    """Return a function that explains a query's Parquet writes and result, with broadcast off."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    def explain(query_name):
        result_df = all_queries()[query_name](spark, sample_data)
        return "".join([*plans, plan_of(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return explain


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("page_conversion_rate", ["In(page_id", "IsNotNull(user_id)"]),
        ("page_flow_funnel", ["In(page_id", "IsNotNull(user_id)"]),
        (
            "ad_click_forecast",
            ["GreaterThanOrEqual(arrival_time", "LessThan(arrival_time"],
        ),
    ],
)
def test_filters_are_pushed_down_through_salted_join(plans_at_scale, name, filters):
    scans = re.findall("PushedFilters: .*", plans_at_scale(name))
    assert any(all(predicate in scan for predicate in filters) for scan in scans)


@pytest.mark.parametrize("kinds", ["", "buyer_", "click_"])
def test_hot_category_sessions_scans_visit_log_once(plans_at_scale, kinds):
    assert (
        plans_at_scale(f"hot_category_{kinds}sessions").count(
            "user_visit_action.parquet"
        )
        == 1
    )


def test_click_through_avoids_shuffle_join(spark, awkward_data, no_broadcast):
    keys = shuffle_keys(click_through(Tables(spark, awkward_data).visits))
    assert sorted(keys) == [["keyword"], ["session_id"], ["session_id", "_block"]]


def test_date_filter_prunes_partitions(spark, folder, awkward_data, plan_of):
    tables = Tables(spark, awkward_data)
    visit_log = DailyVisitLog(folder)
    visit_log.load(tables.visits, "history")
    plan = plan_of(filter_visits(visit_log.read(), tables.users, DEFAULT_CONDITION))
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2019-07-15", plan)


def test_filter_visits_spreads_duplicate_hot_key_rows_across_partitions(spark, skewed):
    visits_df = skewed.select("user_id")
    users_df = spark.range(5_000).toDF("user_id")
    assert max_partition_fraction(visits_df.join(users_df, "user_id")) > 0.3
    assert max_partition_fraction(filter_visits(visits_df, users_df, Condition())) < 0.1


def test_with_next_spreads_hot_key_across_partitions(skewed):
    block_col = period_index(F.col("action_time"), 600)
    result_df = with_next(
        skewed, ["user_id"], ["action_time"], block_col, "action_time"
    )
    assert max_partition_fraction(result_df) < 0.1


def test_aqe_splits_skewed_join_with_aggregate(skewed, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert (
        max_partition_fraction(
            lookup(skewed, skewed.groupBy("user_id").count(), "user_id")
        )
        < 0.1
    )
