"""Queries that evaluate logged scores against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.operators import metrics, reports, score_log
from salecast.operators.activity import Activity
from salecast.queries.outputs import resolve_output_folder, get_output_store
from salecast.queries.shared_sql import CLASSIFICATION_METRICS, SCORES
from salecast.runtime import materialize
from salecast.sources import predictions
from salecast.sources.files import reserve_timestamp
from salecast.sources.reports import write_thresholds
from salecast.sources.tables import read_table

# CTE template: the precision-recall curve and best-F1 threshold of `{rows}` for each `{group}`.
_TUNING = """
curve AS (
    SELECT {group}, probability AS threshold, (sum(sum(label)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - label)) OVER falling)::BIGINT AS fp, tp / (tp + fp) AS "precision",
           coalesce(tp / nullif(sum(sum(label)) OVER (PARTITION BY {group}), 0), 1) AS recall
    FROM {rows} GROUP BY {group}, probability WINDOW falling AS (PARTITION BY {group} ORDER BY probability DESC)
),
best AS (
    SELECT {group}, threshold, 2 * "precision" * recall / ("precision" + recall + 1e-8) AS f1,
           max(tp + fp) OVER (PARTITION BY {group}) AS n_scores
    FROM curve QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY f1 DESC, threshold) = 1
)"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = Activity.of(read_table(spark, data_dir, "trades"))
    return score_log.get_labelled_scores(
        read_table(spark, data_dir, "score_log"), activity
    )


def decide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged probability with its predicted and actual labels."""
    predictions_df = metrics.apply_thresholds(_scores(spark, data_dir))
    return predictions_df.select(
        "run_id", "score_date", "company", "probability", "predicted", "label"
    )


DECIDE_LABELS_SQL = f"WITH {SCORES} SELECT run_id, score_date, company, probability, predicted, label FROM scores"


def micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged precision, recall and F1 per run and fold. The final model is reported as fold 0."""
    return metrics.micro_metrics(
        metrics.apply_thresholds(_scores(spark, data_dir)).fillna({"fold": 0}),
        "run_id",
        "fold",
    )


MICRO_METRICS_SQL = f"""
WITH {SCORES}
SELECT run_id, coalesce(fold, 0) AS fold, count(*) AS n_scores, {CLASSIFICATION_METRICS} FROM scores GROUP BY 1, 2"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed sale rates, per company and probability bin of width 0.1."""
    return metrics.compute_calibration(_scores(spark, data_dir), "company")


SCORE_CALIBRATION_SQL = f"""
WITH {SCORES}
SELECT company, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_scores,
       avg(probability) AS mean_probability, avg(label) AS sale_share, avg((probability - label) ** 2) AS brier
FROM scores GROUP BY company, band"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's precision and recall at every distinct logged probability."""
    return metrics.pooled_pr_curve(_scores(spark, data_dir), "company")


PR_CURVE_SQL = f"WITH {SCORES}, {_TUNING.format(rows='scores', group='company')} SELECT * FROM curve"


def best_f1_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each company's best-F1 threshold over the full score log and write JSON to ``thresholds/TIMESTAMP``."""
    thresholds_df = metrics.best_f1_thresholds(
        pr_curve(spark, data_dir), "company"
    ).drop("n_positive")
    folder = f"{resolve_output_folder(spark, output_dir)}/thresholds"
    return write_thresholds(
        thresholds_df, f"{folder}/{reserve_timestamp(spark, folder)}"
    )


BEST_F1_THRESHOLDS_SQL = f"WITH {SCORES}, {_TUNING.format(rows='scores', group='company')} SELECT * FROM best"


def approx_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold per company with an F1 within 0.005 of the best, without sorting the score log."""
    scores_df = materialize(
        _scores(spark, data_dir).select("company", "probability", "label")
    )
    thresholds_df = metrics.approx_f1_thresholds(scores_df, "company")
    return thresholds_df.select("company", "n_scores", "n_positive", "threshold", "f1")


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's fold metrics, fold thresholds and hold-out metrics to the ``report`` table and return it."""
    store = get_output_store(spark, output_dir)
    store.add(
        {"report": reports.build_evaluation_report(_scores(spark, data_dir), "run_id")}
    )
    return store.newest("report")


EVALUATION_REPORT_SQL = f"""
WITH {SCORES}, {_TUNING.format(rows="scores WHERE fold IS NOT NULL", group="run_id, fold, company")},
pooled AS (SELECT run_id, fold, {CLASSIFICATION_METRICS} FROM scores GROUP BY run_id, fold)
SELECT run_id, CASE WHEN fold IS NULL THEN 'holdout' ELSE 'cv' END AS section, coalesce(fold, 0) AS fold,
       '' AS subject, unnest(['precision', 'recall', 'f1']) AS metric, unnest(["precision", recall, f1]) AS value
FROM pooled
UNION ALL
SELECT run_id, 'cv_threshold', fold, company, unnest(['threshold', 'f1']), unnest([threshold, f1]) FROM best"""


def apply_tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare thresholds tuned on each run's validation scores with the default of 0.5, using its final scores."""
    return score_log.compare_thresholds(_scores(spark, data_dir)).drop("n_scores")


APPLY_TUNED_THRESHOLDS_SQL = f"""
WITH {SCORES}, {_TUNING.format(rows="scores WHERE fold IS NOT NULL", group="run_id, company")},
decisions AS (
    SELECT run_id, label, unnest(['default', 'tuned']) AS cutoff,
           unnest([predicted, (probability >= coalesce(threshold, 0.5))::INT]) AS predicted
    FROM scores LEFT JOIN best USING (run_id, company) WHERE fold IS NULL
)
SELECT run_id, cutoff, {CLASSIFICATION_METRICS} FROM decisions GROUP BY run_id, cutoff"""


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest logged predictions to one CSV file per date and read them back."""
    last_trade_date = (
        read_table(spark, data_dir, "trades").agg(F.max("trade_date")).scalar()
    )
    scores_df = score_log.get_latest_run_scores(
        read_table(spark, data_dir, "score_log")
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/predictions"
    predictions.write_predictions(
        score_log.format_predictions(scores_df, last_trade_date), folder
    )
    return predictions.read_predictions(spark, folder)


WRITE_PREDICTIONS_SQL = """
SELECT DISTINCT company, 100 * if(isnan(probability), NULL, probability) AS probability_pct, score_date AS target_date,
       CASE WHEN score_date > (SELECT max(trade_date) FROM trades) THEN 'future' ELSE 'historical' END AS kind
FROM score_log WHERE fold IS NULL
QUALIFY run_id = first(run_id) OVER (PARTITION BY score_date ORDER BY scored_at DESC, run_id DESC)"""
