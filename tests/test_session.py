"""Test scratch storage, temporary session settings and concurrent step execution."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from backflow.session import (
    run_concurrently,
    default_settings,
    materialize,
    new_scratch_path,
)
from tests.support import Interrupted, values

UNSET_CONFIG_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
PRESET_CONFIG_KEY = "spark.sql.shuffle.partitions"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")


def test_defaults_respect_session_config_and_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {UNSET_CONFIG_KEY: "5", PRESET_CONFIG_KEY: "5"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            spark.conf.get(UNSET_CONFIG_KEY),
            spark.conf.get(PRESET_CONFIG_KEY),
        ) == ("5", "8")
    assert (
        spark.conf.get(UNSET_CONFIG_KEY, None),
        spark.conf.get(PRESET_CONFIG_KEY),
    ) == (None, "8")


def test_failed_step_does_not_cancel_other_steps(spark):
    failing_step = Mock(side_effect=Interrupted)
    other_step = Mock()
    with pytest.raises(Interrupted):
        run_concurrently(spark, [failing_step, other_step])
    other_step.assert_called_once()
