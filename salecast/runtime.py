"""Runtime utilities shared by all jobs: scratch tables, size estimates and concurrent actions."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salecast.errors import SetupError
from salecast.sources.files import hadoop_path

BROADCAST_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 56
MAX_CONCURRENT_ACTIONS = 8

_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise SetupError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="salecast-")


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_scope.get() or get_checkpoint_root(spark)}/salecast-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch tables in a new directory and delete it on exit.

    DataFrames built inside the block may read those tables, so they must not be used after it exits.
    """
    scratch_dir = new_scratch_path(spark, "run")
    fs, fs_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(fs_path)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(fs_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a shared scratch table and read it back, optionally in another session.

    The table survives executor loss, supports downstream column pruning and gives Spark exact size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes for a scan. Exceeds ``UNKNOWN_BYTES`` without statistics."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Unlike the plan estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or an aggregate of one, if it is small; otherwise it is shuffled."""
    return broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_BYTES else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stages with few tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, _inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _inherit_job_group(action: Callable[[], Any]) -> Callable[[], Any]:
    return inheritable_thread_target(SparkSession.active())(action)
