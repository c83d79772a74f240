"""The training job: features, time-series cross-validation, per-company classifiers, thresholds and publishing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from salecast.learning.classifiers import Classifiers, Examples, fit_classifiers
from salecast.learning.saved import (
    to_saved_trees,
    feature_importances,
    importance_summary,
)
from salecast.learning.settings import DEFAULT_SETTINGS, BoostSettings
from salecast.operators.activity import fold_label_balance
from salecast.operators.calendar import N_FOLDS, TEST_FRACTION
from salecast.operators.features import FeatureTable, build_features
from salecast.operators.market import History
from salecast.operators.metrics import (
    best_f1_thresholds,
    apply_thresholds,
    micro_metrics,
    pr_curve,
)
from salecast.operators.reports import (
    build_evaluation_report,
    build_report_section,
    union_tables,
)
from salecast.runtime import run_concurrently, materialize
from salecast.sources.models import Manifest, reserve_model_name, save_model
from salecast.sources.reports import write_report, write_thresholds

# The final model is fitted as fold 0, alongside the validation folds.
_FINAL = "model_id = 0"


@dataclass(frozen=True)
class Published:
    """Artifacts of a training job: the model manifest, and the report and thresholds read back from storage."""

    manifest: Manifest
    report: DataFrame
    thresholds: DataFrame


@dataclass(frozen=True)
class TrainingRun:
    """Fitted classifiers for the final model and any validation folds, with their scores, metrics and artifacts."""

    features: FeatureTable
    examples: Examples
    classifiers: Classifiers

    def final_scores(self) -> DataFrame:
        """Return the final model's ``probability`` for every calendar day and class, with ``split`` and ``label``."""
        return self.classifiers.score(self.examples.rows.filter(_FINAL)).selectExpr(
            "trade_date",
            "company",
            "IF(is_train, 'train', 'test') AS split",
            "label",
            "probability",
        )

    def loss_curve(self) -> DataFrame:
        """Return the final model's training and hold-out loss per boosting round for classes trained on both labels."""
        curve = self.classifiers.loss_curve(self.examples.rows.filter(_FINAL))
        return curve.filter("train_sale_share NOT IN (0, 1)").select(
            "company", "n_trees", "train_loss", "test_loss"
        )

    @cached_property
    def thresholds(self) -> DataFrame:
        """Each class's train and test sale-day counts, and the threshold that maximises F1 on the training set."""
        scores = self._scores.filter(_FINAL)
        best_thresholds = best_f1_thresholds(
            pr_curve(scores.filter("is_train"), "company"), "company"
        )
        test_counts = scores.groupBy("company").agg(
            expr("count_if(label = 1 AND NOT is_train) AS test_sale_days")
        )
        columns = (
            "company",
            "n_positive AS train_sale_days",
            "test_sale_days",
            "threshold",
            "f1 AS train_f1",
        )
        return materialize(
            best_thresholds.join(test_counts, "company").selectExpr(*columns)
        )

    def holdout_metrics(self, *by: str) -> DataFrame:
        """Compute the final model's confusion counts and micro-averaged metrics on the hold-out set."""
        return micro_metrics(
            apply_thresholds(self._scores.filter(f"{_FINAL} AND NOT is_train")), *by
        )

    def report(self) -> DataFrame:
        """Union the targets, fold metrics and thresholds, hold-out metrics, final thresholds and importances."""
        spark = self.classifiers.table.sparkSession
        thresholds = self.thresholds
        targets = thresholds.selectExpr(
            "company", "train_sale_days + test_sale_days AS sale_days"
        )
        eval_scores = self._scores.filter("NOT is_train").selectExpr(
            "*", "CAST(nullif(model_id, 0) AS int) AS fold"
        )
        importances = importance_summary(
            feature_importances(self._manifest(0, "").as_row(spark), self._trees())
        )
        summary = importances.withColumnsRenamed(
            {f"{stat}_importance": stat for stat in ("mean", "std", "max")}
        )
        return union_tables(
            build_report_section(targets, "target", ["sale_days"], "company"),
            build_evaluation_report(eval_scores),
            build_report_section(thresholds, "threshold", ["threshold"], "company"),
            build_report_section(
                summary, "importance", ["mean", "std", "max"], "feature"
            ),
        )

    def save(self, models_dir: str) -> Manifest:
        """Save the final model to ``models_dir`` under a new timestamped name."""
        manifest = self._manifest(
            *reserve_model_name(self.classifiers.table.sparkSession, models_dir)
        )
        save_model(manifest, self._trees(), models_dir)
        return manifest

    def publish(self, output_dir: str) -> Published:
        """Write ``reports/NAME`` (Parquet) and ``thresholds/NAME`` (JSON), then save the model to ``models``.

        The model is written last, so scoring never loads one from an incomplete run. Earlier runs are retained.
        """
        spark = self.classifiers.table.sparkSession
        models_dir = f"{output_dir}/models"
        manifest = self._manifest(*reserve_model_name(spark, models_dir))
        report, thresholds = run_concurrently(
            partial(
                write_report,
                self.report(),
                f"{output_dir}/reports/{manifest.model_name}",
            ),
            partial(
                write_thresholds,
                self.thresholds,
                f"{output_dir}/thresholds/{manifest.model_name}",
            ),
        )
        save_model(manifest, self._trees(), models_dir)
        return Published(manifest, report, thresholds)

    @cached_property
    def _scores(self) -> DataFrame:
        return materialize(
            self.classifiers.score(
                self.examples.rows.filter(f"{_FINAL} OR NOT is_train")
            )
        )

    def _trees(self) -> DataFrame:
        return to_saved_trees(
            self.classifiers.table.filter(_FINAL), self.features.names
        )

    def _manifest(self, model_id: int, name: str) -> Manifest:
        return Manifest(
            model_id,
            name,
            self.features.activity.classes(),
            self.features.products,
            self.features.names,
        )


def train(
    history: History,
    n_folds: int = N_FOLDS,
    test_share: float = TEST_FRACTION,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Fit the final model on the training days and one model per validation fold; ``n_folds=0`` skips the folds."""
    calendar = history.activity.calendar
    folds = [
        calendar.holdout(test_share),
        *(calendar.folds(n_folds, test_share) if n_folds else []),
    ]
    features = build_features(history).stored()
    examples = Examples.of(features, folds)
    return TrainingRun(features, examples, fit_classifiers(examples, settings))


def cross_validate(
    history: History,
    n_folds: int = N_FOLDS,
    test_share: float = TEST_FRACTION,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Run expanding-window cross-validation, refitting on each fold.

    Returns confusion counts and the best threshold per fold and class, and metrics per fold.
    """
    folds = history.activity.calendar.folds(n_folds, test_share)
    examples = Examples.of(build_features(history).stored(), folds)
    scores = fit_classifiers(examples, settings).score(
        examples.rows.filter("NOT is_train")
    )
    predictions = materialize(
        apply_thresholds(scores).withColumn("fold", col("model_id").cast("int"))
    )
    keys = ["fold", "company"]
    class_metrics = (
        fold_label_balance(history.activity, n_folds, test_share)
        .join(micro_metrics(predictions, *keys).drop("f1"), keys)
        .join(best_f1_thresholds(pr_curve(predictions, *keys), *keys), keys)
        .selectExpr(
            *keys,
            "train_sale_days",
            "validate_sale_days",
            "tp",
            "fp",
            "fn",
            "threshold",
            "f1 AS best_f1",
        )
    )
    return class_metrics, micro_metrics(predictions, "fold")
