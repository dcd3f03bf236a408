from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from musterbook.session import session_settings
from musterbook.workspace import materialize, scratch_scope, get_shared_folder, stored


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_stored_decorator_keeps_results_and_removes_intermediate_tables(spark):
    materialized_dfs = []

    @stored
    def run_step(df):
        materialized_dfs.extend(materialize(df) for _ in range(2))
        return materialized_dfs[0], materialized_dfs[1].filter("id > 0")

    with scratch_scope():
        unchanged_df, filtered_df = run_step(spark.range(3))
        assert unchanged_df is materialized_dfs[0] and (
            unchanged_df.count(),
            filtered_df.count(),
        ) == (3, 2)
        assert not get_first_input_file(materialized_dfs[1]).exists()
    assert (
        not get_first_input_file(unchanged_df).exists()
        and not get_first_input_file(filtered_df).exists()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_session_settings_preserve_user_config_and_revert_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {user_set_key: "999", unset_key: "5"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
