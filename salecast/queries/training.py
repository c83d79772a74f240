"""Queries that train models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.operators.market import History
from salecast.plans import backtest, merged, training
from salecast.plans.forecast import predict_and_write
from salecast.plans.ingest import ingest_trade_lines, workbook_history
from salecast.queries.outputs import resolve_output_folder, get_output_store
from salecast.sources.models import SavedModels
from salecast.sources.tables import read_table


def train_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training pipeline, save the model, report and thresholds, and return the report."""
    return (
        training.train(History.read(spark, data_dir))
        .publish(resolve_output_folder(spark, output_dir))
        .report
    )


def train_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training pipeline on the workbook history and return each class's final threshold."""
    store = get_output_store(spark, output_dir)
    history = workbook_history(read_table(spark, data_dir, "workbooks"), store)
    return training.train(history.dated()).publish(store.folder).thresholds


def train_from_sheet_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training pipeline on valid CSV export lines; return per-class thresholds and holdout TP/FP/FN."""
    store = get_output_store(spark, output_dir)
    ingest_trade_lines(read_table(spark, data_dir, "trade_csv_lines"), store)
    run = merged.train_from_sheets(
        store.read("csv_trades"),
        read_table(spark, data_dir, "market_quotes"),
        store.folder,
    )
    row_counts = (
        run.features.activity.days.groupBy("company")
        .sum("n_trades")
        .toDF("company", "n_merged")
    )
    class_summary = row_counts.join(run.thresholds.drop("train_f1"), "company")
    return class_summary.join(
        run.holdout_metrics("company").select("company", "tp", "fp", "fn"), "company"
    )


def train_then_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then load the latest one and write predictions for the last known day and the next."""
    history = History.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    training.train(history, n_folds=0).save(f"{folder}/models")
    calendar = history.activity.calendar
    models = SavedModels(spark, f"{folder}/models")
    return predict_and_write(
        history, models, f"{folder}/predictions", calendar.last, calendar.ahead()
    )


def train_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one classifier per company on the training split and score every day."""
    return training.train(History.read(spark, data_dir), n_folds=0).final_scores()


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's training and holdout loss per boosting round, to check that it has enough trees."""
    return training.train(History.read(spark, data_dir), n_folds=0).loss_curve()


def cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return confusion counts and thresholds per fold and class; write pooled per-fold metrics to ``fold_metrics``."""
    class_metrics, pooled_metrics = training.cross_validate(
        History.read(spark, data_dir)
    )
    get_output_store(spark, output_dir).add({"fold_metrics": pooled_metrics})
    return class_metrics


def train_lagged_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day forecasts for the holdout period, using only features available before each day."""
    return backtest.forecast_holdout(History.read(spark, data_dir)).drop("refit_date")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day forecasts for the holdout period, refitting at the start of each quarter."""
    return backtest.forecast_holdout(
        History.read(spark, data_dir), refit_quarterly=True
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sale probability for the day after the history ends, using only earlier days."""
    return backtest.forecast_next_day(History.read(spark, data_dir))


def train_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model for each top product and return its holdout confusion counts."""
    return backtest.train_by_product(History.read(spark, data_dir))
