"""Check that every query with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.queries import all_queries
from tests.comparing import DEFINITIONS, assert_matches_sql

QUERIES = all_queries()
CASES = [
    *(
        (name, dataset)
        for name in DEFINITIONS
        for dataset in ("awkward", "sample", "empty")
    ),
    *((name, "empty") for name in QUERIES if name not in DEFINITIONS),
]


def check(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in DEFINITIONS:
        assert_matches_sql(result_df, name, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, awkward_data, sample_data, empty_data):
    """Run the selected cases on four threads, since query planning dominates their runtime."""
    # Disable automatic broadcast joins for the sample dataset to simulate large tables.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "awkward": (spark, awkward_data),
        "sample": (no_broadcast_spark, sample_data),
        "empty": (spark, empty_data),
    }
    items = [item for item in request.session.items if "checks" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, name, *setups[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
