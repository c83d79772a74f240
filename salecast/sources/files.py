"""File operations using the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

STAMP_FORMAT = "%Y%m%d%H%M%S"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(fs_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with at least one entry that Spark's readers do not skip."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def fingerprint_files(spark: SparkSession, uris: Collection[str]) -> str:
    """Return a hash of the files' URIs, sizes and modification times."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        fs, fs_path = hadoop_path(spark, unquote(uri))
        status = fs.getFileStatus(fs_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:32]


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return True if this call created it, or False if it already existed."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.createNewFile(fs_path)


def reserve_timestamp(spark: SparkSession, folder: str) -> str:
    """Reserve a unique timestamp string in ``folder``: the current UTC time, plus one second per collision."""
    timestamp = datetime.now(UTC)
    while not create_marker(spark, f"{folder}/_claimed/{timestamp:{STAMP_FORMAT}}"):
        timestamp += timedelta(seconds=1)
    return f"{timestamp:{STAMP_FORMAT}}"
