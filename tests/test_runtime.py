"""Tests for the shared checkpoint directory, broadcast limits and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from chalkline import runtime
from chalkline.errors import OutputError


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_is_read_from_session_config():
    spark = session("yarn", "hdfs:///shared")
    assert runtime.get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(runtime.get_shared_dir(session("local[2]", None))).is_dir()
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session("yarn", None))


@pytest.mark.parametrize("limit", [None, "BROADCAST_ROW_LIMIT", "BROADCAST_BYTE_LIMIT"])
def test_materialized_df_is_broadcast_only_within_row_and_byte_limits(
    spark, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(runtime, limit, 99)
    plan = (
        runtime.materialize_and_broadcast_if_small(spark.range(100))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert ("strategy=broadcast" in plan) == (limit is None)


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
