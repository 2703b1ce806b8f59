from pathlib import Path
from unittest.mock import Mock

import pytest

from shoptrail.concurrency import run_concurrently
from shoptrail.storage import (
    CHECKPOINT_DIR_SETTING,
    Workspace,
    materialize,
    create_scratch_folder,
)
from tests.comparing import assert_rows_equal


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(root.removeprefix("file:") in file for file in df.inputFiles())
    assert_rows_equal(df, [(0,), (1,), (2,)])


def test_workspace_deletes_replaced_results_and_cleans_up_on_exit(spark):
    def exists_on_disk(df):
        return any(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    with Workspace() as workspace:
        first_df = workspace.store(spark.range(3), "numbers")
        second_df = workspace.store(first_df.filter("id > 0"), "numbers")
        assert (exists_on_disk(first_df), second_df.count()) == (False, 2)
    assert not exists_on_disk(second_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(mock_spark, "numbers")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
