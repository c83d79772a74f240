"""Operators for the score log, which holds the predicted probabilities of previous runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from salecast.operators.activity import Activity
from salecast.operators.metrics import (
    best_f1_thresholds,
    apply_thresholds,
    micro_metrics,
    pr_curve,
)
from salecast.runtime import broadcast_if_small, materialize


def filter_evaluable_scores(score_log: DataFrame, activity: Activity) -> DataFrame:
    """Return scores with a non-null probability up to the last trade date. Later outcomes are not yet known."""
    _, last_day = activity.calendar.bounds()
    evaluable = score_log.filter(
        isnotnull("probability") & (col("score_date") <= last_day)
    )
    return evaluable.select("run_id", "fold", "score_date", "company", "probability")


def with_labels(scores: DataFrame, activity: Activity) -> DataFrame:
    """Add ``label``: 1 if the company had a sale on the score date, otherwise 0."""
    sales = activity.sales().selectExpr(
        "trade_date AS score_date", "company", "1 AS label"
    )
    return scores.join(
        broadcast_if_small(sales), ["score_date", "company"], "left"
    ).fillna({"label": 0})


def get_labelled_scores(score_log: DataFrame, activity: Activity) -> DataFrame:
    """Return the deduplicated evaluable scores with their ground-truth ``label``."""
    return with_labels(
        filter_evaluable_scores(score_log, activity).distinct(), activity
    )


def compare_thresholds(scores: DataFrame) -> DataFrame:
    """Compute micro-averaged metrics of each run's final-model scores under 'default' and 'tuned' thresholds.

    Tuned thresholds maximize each company's F1 on the run's validation folds.
    """
    classifier_keys = ("run_id", "company")
    thresholds = best_f1_thresholds(
        pr_curve(scores.filter("fold IS NOT NULL"), *classifier_keys), *classifier_keys
    )
    final_scores = scores.filter("fold IS NULL")
    default_predictions = apply_thresholds(final_scores).withColumn(
        "cutoff", lit("default")
    )
    tuned_predictions = apply_thresholds(
        final_scores, thresholds, classifier_keys
    ).withColumn("cutoff", lit("tuned"))
    return micro_metrics(
        default_predictions.unionByName(tuned_predictions), "run_id", "cutoff"
    )


def get_latest_run_scores(score_log: DataFrame) -> DataFrame:
    """Return the final-model scores of the latest run for each ``score_date``, renamed to ``trade_date``."""
    final_scores = score_log.filter("fold IS NULL")
    latest_runs = final_scores.groupBy("score_date").agg(
        expr("max(struct(scored_at, run_id)).run_id AS run_id")
    )
    latest_scores = final_scores.join(
        broadcast_if_small(materialize(latest_runs)),
        ["score_date", "run_id"],
        "left_semi",
    )
    return latest_scores.selectExpr(
        "score_date AS trade_date", "company", "probability"
    ).distinct()


def format_predictions(scores: DataFrame, last_day: Column) -> DataFrame:
    """Format scores as percentages for publishing. ``kind`` is 'future' after ``last_day``, otherwise 'historical'."""
    return scores.select(
        "company",
        (col("probability") * 100).alias("probability_pct"),
        col("trade_date").alias("target_date"),
        when(col("trade_date") > last_day, "future")
        .otherwise("historical")
        .alias("kind"),
    )
