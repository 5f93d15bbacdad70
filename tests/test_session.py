from unittest.mock import Mock

import pytest

from funnelhouse.session import (
    CHECKPOINT_DIR,
    default_settings,
    in_parallel,
    scratch_folder,
)


def mock_cluster_session(conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    assert scratch_folder(
        mock_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(mock_cluster_session({}), "x")


def test_default_settings_preserve_user_config_and_reset_after_outermost_block(spark):
    session = spark.newSession()
    defaults = {"test.chosen": "default", "test.open": "default"}
    session.conf.set("test.chosen", "own")
    with default_settings(session, defaults):
        with default_settings(session, defaults):
            pass
        assert [session.conf.get(key) for key in defaults] == ["own", "default"]
    assert [session.conf.get(key, None) for key in defaults] == ["own", None]


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError, match="Also failed: IndexError"):
        in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count()), [].pop
        )
    assert results == [3]
