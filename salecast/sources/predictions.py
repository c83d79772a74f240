"""Published predictions: one CSV file with a header per target date, in ``date=YYYY-MM-DD`` partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salecast.runtime import get_shuffle_partitions

MAX_WRITE_TASKS = 64

_SCHEMA = "company string, probability_pct double, target_date date, kind string"
# Use standard CSV quoting and preserve leading and trailing whitespace in company names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions: DataFrame, folder: str) -> None:
    """Write one CSV file per target date, overwriting only the partitions present in ``predictions``."""
    df = predictions.selectExpr(
        "company", "probability_pct", "target_date", "kind", "target_date AS date"
    )
    partitioned_df = df.repartition(
        min(get_shuffle_partitions(df.sparkSession), MAX_WRITE_TASKS), "date"
    )
    writer = partitioned_df.sortWithinPartitions("date", "company").write.partitionBy(
        "date"
    )
    writer.options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS).mode(
        "overwrite"
    ).csv(folder)


def read_predictions(
    spark: SparkSession, folder: str, days: Collection[date] = ()
) -> DataFrame:
    """Read the predictions for ``days``, or all partitions if ``days`` is empty."""
    reader = spark.read.schema(_SCHEMA).options(
        multiLine=True, lineSep="\n", recursiveFileLookup=True, **_CSV_OPTIONS
    )
    return reader.csv([f"{folder}/date={day}" for day in days] or folder).fillna(
        {"company": ""}
    )
