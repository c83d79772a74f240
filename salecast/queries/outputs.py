"""Output locations for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from salecast.runtime import new_scratch_path
from salecast.sources.store import Store


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared checkpoint folder."""
    return output_dir or new_scratch_path(spark, "output")


def get_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return a store rooted at the path from :func:`resolve_output_folder`."""
    return Store(spark, resolve_output_folder(spark, output_dir))
