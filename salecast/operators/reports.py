"""Validation reports in long format: ``section``, ``fold``, ``subject``, ``metric`` and ``value``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salecast.operators.metrics import (
    best_f1_thresholds,
    apply_thresholds,
    micro_metrics,
    pr_curve,
)

MICRO_METRICS = ("precision", "recall", "f1")


def build_report_section(
    df: DataFrame,
    section: str,
    metrics: Sequence[str],
    subject: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the ``metrics`` columns into report rows. ``fold`` defaults to 0 and ``subject`` to an empty string."""
    stack_args = ", ".join(
        f"'{metric}', CAST({metric} AS double)" for metric in metrics
    )
    return df.selectExpr(
        *by,
        f"'{section}' AS section",
        "fold" if "fold" in df.columns else "0 AS fold",
        f"{subject} AS subject" if subject else "'' AS subject",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def build_evaluation_report(scores: DataFrame, *by: str) -> DataFrame:
    """Build an evaluation report from labelled scores, where a null ``fold`` marks the holdout.

    Section 'cv' has micro-averaged metrics per fold, 'cv_threshold' the best threshold per fold and company, and
    'holdout' the micro-averaged holdout metrics.
    """
    classifier_keys = (*by, "fold", "company")
    thresholds = best_f1_thresholds(
        pr_curve(scores.filter("fold IS NOT NULL"), *classifier_keys), *classifier_keys
    )
    metrics = build_report_section(
        micro_metrics(apply_thresholds(scores), *by, "fold"), "cv", MICRO_METRICS, by=by
    )
    report = metrics.withColumn(
        "section", expr("IF(fold IS NULL, 'holdout', section)")
    ).fillna({"fold": 0})
    return union_tables(
        report,
        build_report_section(
            thresholds, "cv_threshold", ["threshold", "f1"], "company", by
        ),
    )
