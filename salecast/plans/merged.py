"""Jobs that read a stored merged table, or plain tables that use the original sheet headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.errors import SetupError
from salecast.operators.features import FeatureTable, build_features
from salecast.operators.market import History, merged_rows
from salecast.plans.refresh import merged_day_table
from salecast.plans.training import TrainingRun, train
from salecast.sources import files
from salecast.sources.store import Store


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged rows from a job's output directory or a plain Parquet table.

    In an output directory, the first available table is used: the latest load of ``merged_sheets``, the refreshed
    ``merged_history``, then all rows appended to ``merged`` by the trade stream.
    """
    store = Store(spark, path)
    if not files.exists(spark, path):
        raise SetupError(f"There is no merged table at {path}.")
    if store.loads("merged_sheets"):
        return store.newest("merged_sheets")
    if (history_table := merged_day_table(store)).newest:
        return history_table.read()
    return store.read("merged") if store.loads("merged") else spark.read.parquet(path)


def store_merged_sheets(
    trade_sheet: DataFrame, market_sheet: DataFrame, output_dir: str
) -> None:
    """Merge trade and market tables that use the sheet headers, and write the result to ``merged_sheets``."""
    merged = merged_rows(History.of_sheets(trade_sheet, market_sheet))
    Store(trade_sheet.sparkSession, output_dir).add({"merged_sheets": merged})


def store_features(history: History, output_dir: str) -> FeatureTable:
    """Build the features and write them to the wide table ``features``."""
    features = build_features(history)
    Store(history.trades.sparkSession, output_dir).add(
        {"features": features.stored().wide()}
    )
    return features


def features_from_merged(
    spark: SparkSession, path: str, output_dir: str
) -> FeatureTable:
    """Run :func:`store_features` with a stored merged table as the only input."""
    return store_features(History.of_merged(read_merged_table(spark, path)), output_dir)


def train_from_merged(spark: SparkSession, path: str, output_dir: str) -> TrainingRun:
    """Train on the dated rows of a stored merged table, and publish the model, its report and its thresholds."""
    run = train(History.of_merged(read_merged_table(spark, path)).dated())
    run.publish(output_dir)
    return run


def train_from_sheets(
    trade_sheet: DataFrame, market_sheet: DataFrame, output_dir: str
) -> TrainingRun:
    """Merge two tables that use the sheet headers, store the result and run the full training job on it."""
    store_merged_sheets(trade_sheet, market_sheet, output_dir)
    return train_from_merged(trade_sheet.sparkSession, output_dir, output_dir)
