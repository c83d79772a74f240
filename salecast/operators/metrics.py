"""Binary predictions, micro-averaged metrics, precision-recall curves and threshold tuning.

Scores need only ``probability`` and a 0/1 ``label``, so they can come from a newly fitted model or a score log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from salecast.operators.blocks import BLOCK, RANK, split_into_blocks, with_rank
from salecast.runtime import broadcast_if_small, materialize

# A sale is predicted strictly above the default threshold. Epsilon keeps F1 defined when precision and recall are 0.
DEFAULT_THRESHOLD = 0.5
F1_EPSILON = 1e-8


def apply_thresholds(
    scores: DataFrame,
    thresholds: DataFrame | None = None,
    on: Sequence[str] = ("company",),
) -> DataFrame:
    """Add ``predicted``: 1 if ``probability > 0.5`` or, given tuned ``thresholds``, if ``probability >= threshold``.

    Rows with no match in ``thresholds`` use a threshold of 0.5.
    """
    if thresholds is None:
        return scores.selectExpr(
            "*", f"IF(probability > {DEFAULT_THRESHOLD}, 1, 0) AS predicted"
        )
    joined_df = scores.join(
        thresholds.select(*on, "threshold"), list(on), "left"
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return joined_df.selectExpr(
        *scores.columns, "IF(probability >= threshold, 1, 0) AS predicted"
    )


def micro_metrics(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute confusion counts and micro-averaged precision, recall and F1 per group. Undefined metrics are 0."""
    counts_df = predictions.groupBy(*by).agg(
        expr("count(*) AS n_scores"),
        expr("count_if(predicted = 1 AND label = 1) AS tp"),
        expr("count_if(predicted = 1 AND label = 0) AS fp"),
        expr("count_if(predicted = 0 AND label = 1) AS fn"),
    )
    return _with_micro_metrics(counts_df)


def merge_metrics(metrics: DataFrame, *by: str) -> DataFrame:
    """Merge partial :func:`micro_metrics` results computed from disjoint sets of scores."""
    sum_exprs = (F.sum(name).alias(name) for name in ("n_scores", "tp", "fp", "fn"))
    return _with_micro_metrics(metrics.groupBy(*by).agg(*sum_exprs))


def _with_micro_metrics(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    )


def compute_calibration(scores: DataFrame, *by: str, n_bins: int = 10) -> DataFrame:
    """Compute mean probability, positive rate and Brier score per group and equal-width bin (``band``, 0-based)."""
    bin_col = expr(f"least(int(probability * {n_bins}), {n_bins - 1}) AS band")
    return scores.groupBy(*by, bin_col).agg(
        expr("count(*) AS n_scores"),
        expr("avg(probability) AS mean_probability"),
        expr("avg(label) AS sale_share"),
        expr("avg(pow(probability - label, 2)) AS brier"),
    )


def pr_curve(scores: DataFrame, *by: str) -> DataFrame:
    """Compute a precision-recall curve per group, using each distinct probability as an inclusive threshold.

    Each group is sorted in one task, which suits a single classifier's scores (at most one per day). For
    unbounded groups, use :func:`pooled_pr_curve`.
    """
    return _build_pr_curve(_count_labels_by_threshold(scores.repartition(*by), by), by)


def pooled_pr_curve(scores: DataFrame, *by: str) -> DataFrame:
    """Compute :func:`pr_curve` for groups of any size, offsetting per-block running counts by higher blocks' totals."""
    label_counts_df = split_into_blocks(
        materialize(_count_labels_by_threshold(scores, by)), by, ["threshold"]
    ).rows
    group_window = Window.partitionBy(*by)
    higher_blocks_window = group_window.orderBy(desc(BLOCK)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = label_counts_df.groupBy(*by, BLOCK).agg(
        F.sum(F.sum("hits")).over(higher_blocks_window).alias("tp_above"),
        F.sum(F.sum("misses")).over(higher_blocks_window).alias("fp_above"),
        F.sum(F.sum("hits")).over(group_window).alias("n_positive"),
    )
    running_window = Window.partitionBy(*by, BLOCK).orderBy(desc("threshold"))
    joined_df = label_counts_df.join(
        broadcast_if_small(materialize(offsets_df.fillna(0, ["tp_above", "fp_above"]))),
        [*by, BLOCK],
    )
    count_exprs = {
        "tp": col("tp_above") + F.sum("hits").over(running_window),
        "fp": col("fp_above") + F.sum("misses").over(running_window),
    }
    return _with_precision_recall(joined_df.withColumns(count_exprs), by)


def _count_labels_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by, col("probability").alias("threshold")).agg(
        expr("count_if(label = 1) AS hits"), expr("count_if(label = 0) AS misses")
    )


def _build_pr_curve(label_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy(desc("threshold"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("hits")
    negatives = F.sum("misses")
    count_exprs = {
        "tp": positives.over(running_window),
        "fp": negatives.over(running_window),
        "n_positive": positives.over(group_window),
    }
    return _with_precision_recall(label_counts.withColumns(count_exprs), by)


def _with_precision_recall(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "coalesce(try_divide(tp, n_positive), 1) AS recall",
    )


def best_f1_thresholds(curve: DataFrame, *by: str) -> DataFrame:
    """Return the ``threshold`` that maximizes ``f1`` per group (the lowest on ties), along with the group's counts."""
    f1_df = curve.selectExpr(
        "*", f"2 * precision * recall / (precision + recall + {F1_EPSILON}) AS f1"
    )
    best_df = f1_df.groupBy(*by).agg(
        expr("min(struct(-f1 AS loss, threshold, f1)) AS best"),
        expr("max(tp + fp) AS n_scores"),
        expr("max(tp) AS n_positive"),
    )
    return best_df.selectExpr(
        *by, "best.threshold", "best.f1", "n_scores", "n_positive"
    )


def approx_f1_thresholds(
    scores: DataFrame, *by: str, n_candidates: int = 500
) -> DataFrame:
    """Find near-optimal thresholds from materialized scores without sorting them. The reported ``f1`` is exact.

    The candidates are quantiles of the *positive* scores. Raising the optimal threshold to the next candidate adds no
    false positives and loses about 1/``n_candidates`` of the positives, which reduces F1 by at most twice that.
    """
    percentages = f"array({', '.join(f'{step / n_candidates}D' for step in range(n_candidates + 1))})"
    quantiles = f"percentile_approx(probability, {percentages}, {20 * n_candidates})"
    candidates_df = (
        scores.filter("label = 1")
        .groupBy(*by)
        .agg(expr(f"array_distinct({quantiles}) AS candidates"))
    )
    joined_df = scores.join(
        broadcast_if_small(materialize(candidates_df)), list(by), "left"
    )
    ranked_df = with_rank(joined_df, "probability", "candidates", n_candidates + 1)
    binned_df = ranked_df.selectExpr(
        *by, "label", f"coalesce(get(candidates, {RANK} - 1), 0) AS probability"
    )
    return best_f1_thresholds(
        _build_pr_curve(_count_labels_by_threshold(binned_df, by), by), *by
    )
