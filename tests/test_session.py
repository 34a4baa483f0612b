"""Tests for scratch directories, temporary session config and concurrent actions."""

from unittest import mock

import pytest

from hazeline.session import (
    materialize_as_parquet,
    run_concurrently,
    scratch_scope,
    session_settings,
    work_folder,
)
from hazeline.sources import files


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_folder_returns_unique_paths_under_checkpoint_dir():
    spark = make_session("yarn", "hdfs://cluster/shared/")
    first_path = work_folder(spark, "marts")
    second_path = work_folder(spark, "marts")
    assert (
        first_path.startswith("hdfs://cluster/shared/hazeline/marts-")
        and first_path != second_path
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(make_session("yarn", None), "marts")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize_as_parquet(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize_as_parquet(spark.range(1))
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (outer_df, scoped_df)
    ] == [True, False]


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError):
        with session_settings(
            spark,
            {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"},
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "refresh")
    results = run_concurrently(
        spark, lambda n: (spark.range(n).count(), sc.getLocalProperty("owner")), [3, 1]
    )
    sc.setLocalProperty("owner", None)
    assert results == [(3, "refresh"), (1, "refresh")]
