"""Tests for scratch tables and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from salecast.errors import SetupError
from salecast.runtime import (
    get_checkpoint_root,
    run_concurrently,
    materialize,
    scratch_scope,
)


def _fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def _input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_root(
            _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_root(_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_checkpoint_root(_fake_session("yarn", {}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(lambda: materialize(spark.range(3)))
        files = _input_files(scoped_df)
        assert all(
            file.exists()
            and file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
            for file in files
        )
    assert files
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_concurrent_actions_inherit_caller_job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            lambda: spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        ) == ["nightly"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
