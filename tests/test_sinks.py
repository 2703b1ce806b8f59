import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from shoptrail.sinks import batch_tables
from shoptrail.sinks.batch_tables import BatchTable, CounterTable
from shoptrail.sinks.keyed_store import RedisStore, TableStore
from tests.builders import make_df
from tests.comparing import assert_rows_equal

ENTRY_SCHEMA = "store_key string, field string, content string"


def words(spark, *values):
    return make_df(spark, "word string", [(value,) for value in values])


def test_batch_table_ignores_replay_and_rejects_out_of_order_batches(spark, folder):
    assert BatchTable(folder, "word string").add(words(spark, "a"), 5)
    table = BatchTable(folder, "word string")
    assert not table.add(words(spark, "again"), 5)
    for out_of_order_id in (0, 7):
        with pytest.raises(ValueError, match=f"expects batch 6, not {out_of_order_id}"):
            table.add(words(spark, "b"), out_of_order_id)
    assert_rows_equal(table.read(), [("a",)])


def test_batch_table_ignores_uncommitted_write(spark, folder):
    BatchTable(folder, "word string").add(words(spark, "half"), 0)
    next(Path(folder.path).glob("*/_SUCCESS")).unlink()
    table = BatchTable(folder, "word string")
    assert_rows_equal(table.read(), [])
    assert table.add(words(spark, "whole"), 0)
    assert_rows_equal(table.read(), [("whole",)])


def test_compaction_preserves_counts_and_previous_run_folders(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MAX_PARTS", 3)
    CounterTable(folder, "word string", "n").count(words(spark, "all"), 0)
    previous_run_folders = set(folder.names())
    table = CounterTable(folder, "word string", "n", cluster_by="word")
    for batch_id in range(1, 14):
        table.count(words(spark, "all", f"{batch_id % 2}"), batch_id)

    assert_rows_equal(table.read(), [("all", 14), ("0", 6), ("1", 7)])
    assert_rows_equal(table.earlier(13, words(spark, "1", "absent")), [("1", 6)])
    assert_rows_equal(
        table.touched(13, table.batch(13).select("word")), [("all", 14), ("1", 7)]
    )
    assert previous_run_folders < set(folder.names())
    assert len(folder.names()) <= 7


def test_counter_table_omits_zero_counts(spark, folder):
    table = CounterTable(folder, "word string", "n")
    table.count(words(spark, "a", "b"), 0)
    table.revise(
        table.read().filter("word = 'a'"), table.read().filter("word = 'b'"), 1
    )
    assert_rows_equal(table.read(), [("b", 2)])


def test_table_store_upserts_and_deletes_individual_entries(spark, folder):
    store = TableStore(folder)
    store.upsert(
        make_df(
            spark, ENTRY_SCHEMA, [("k", "a", "1"), ("k", "b", "1"), ("k", "c", "1")]
        ),
        0,
    )
    store.upsert(
        make_df(
            spark, ENTRY_SCHEMA, [("k", "b", "2"), ("k", "c", None), ("l", "a", "3")]
        ),
        1,
    )
    assert_rows_equal(store.read(), [("k", "a", "1"), ("k", "b", "2"), ("l", "a", "3")])


def test_redis_store_pipelines_commands_over_one_connection_per_task(spark, tmp_path):
    class FakeRedisClient(list):
        """Fake Redis client that records requests and writes them to a file on exit."""

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self))

        def pipeline(self, transaction):
            self.commands = []
            return self

        def hset(self, *args):
            self.commands.append(["hset", *args])

        def hdel(self, *args):
            self.commands.append(["hdel", *args])

        def execute(self):
            self.append(self.commands)

    entries_df = make_df(
        spark, ENTRY_SCHEMA, [("k", "a", "1"), ("k", "b", None), ("l", "a", "2")]
    )
    RedisStore(FakeRedisClient, connections=1, commands_per_request=2).upsert(
        entries_df, 0
    )

    (connection_log,) = tmp_path.iterdir()
    first_request, second_request = json.loads(connection_log.read_text())
    expected = [["hdel", "k", "b"], ["hset", "k", "a", "1"], ["hset", "l", "a", "2"]]
    assert sorted(first_request + second_request) == expected
