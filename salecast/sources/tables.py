"""Input table readers. Each table is stored as ``NAME.parquet``, either a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.sources.files import hadoop_path, has_data
from salecast.sources.schemas import TABLES, conform_to_schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and enforce its declared schema. Missing columns raise an error instead of being null-filled."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, starting with any existing files."""
    path = table_path(data_dir, table)
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in TABLES[table].items()
    )
    reader = spark.readStream.schema(
        spark.read.parquet(path).schema if has_data(spark, path) else schema_ddl
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, fs_path = hadoop_path(spark, path)
    if fs.getFileStatus(fs_path).isFile():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{table}.parquet}}"
    return conform_to_schema(reader.parquet(path), table)
