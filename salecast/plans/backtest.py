"""Jobs that fit models without publishing them: out-of-sample forecasts, backtests and per-product models."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from itertools import pairwise
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from salecast.functions.values import string_array_literal
from salecast.learning.classifiers import Examples, fit_classifiers
from salecast.learning.settings import DEFAULT_SETTINGS, BoostSettings
from salecast.operators.calendar import TEST_FRACTION, Fold
from salecast.operators.daily import top_product_names
from salecast.operators.features import build_features, lagged_features
from salecast.operators.market import History, merged_totals
from salecast.operators.metrics import apply_thresholds, micro_metrics
from salecast.operators.score_log import format_predictions
from salecast.runtime import run_concurrently

_PRODUCT_COUNTS = (
    "train_days",
    "test_days",
    "train_sale_days",
    "test_sale_days",
    "tp",
    "fp",
    "fn",
)


def build_quarterly_folds(holdout: Fold) -> list[Fold]:
    """Split a holdout into expanding-window folds at calendar quarter boundaries; each trains on all earlier days."""
    years = range(holdout.train_end.year, holdout.end.year + 1)
    quarters = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    boundaries = [
        holdout.train_end,
        *(day for day in quarters if holdout.train_end < day < holdout.end),
        holdout.end,
    ]
    return [
        Fold(fold_id, start, end)
        for fold_id, (start, end) in enumerate(pairwise(boundaries))
    ]


def forecast_holdout(
    history: History,
    refit_quarterly: bool = False,
    test_fraction: float = TEST_FRACTION,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each holdout day from lagged features, so ``probability`` can be compared to ``label`` without leakage.

    Each row's classifier is fitted on the days before its ``refit_date``, for the companies with a sale by then.
    """
    holdout = history.activity.calendar.holdout(test_fraction)
    folds = build_quarterly_folds(holdout) if refit_quarterly else [holdout]
    examples = Examples.of(
        lagged_features(history, test_fraction).stored(), folds, known_classes_only=True
    )
    scores = fit_classifiers(examples, settings).score(
        examples.rows.filter("NOT is_train")
    )
    refit_date = get(
        lit([fold.train_end for fold in folds]), col("model_id").cast("int")
    )
    return scores.select(
        "trade_date", "company", refit_date.alias("refit_date"), "label", "probability"
    )


def forecast_next_day(
    history: History, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the lagged features of the full history and predict the next day, without using synthetic trades."""
    calendar = history.activity.calendar
    features = lagged_features(history, test_share=0, days_ahead=1).stored()
    examples = Examples.of(features, [Fold(0, calendar.ahead(1), calendar.ahead(2))])
    scores = fit_classifiers(examples, settings).score(
        examples.rows.filter("NOT is_train")
    )
    return format_predictions(scores, lit(calendar.last))


def train_by_product(
    history: History,
    test_fraction: float = TEST_FRACTION,
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a separate model on each top product's trades and return per-class confusion counts on the holdout.

    Every product has its own calendar, features and classes. A product with no training days predicts no sales.
    Each feature build shuffles only its product's rows, and all classifiers are then fitted in one stage.
    """

    def build_product_examples(model_id: int, product: str) -> Examples | None:
        product_history = history.of_product(product)
        calendar = product_history.activity.calendar
        if not calendar.observed:
            return None
        fold = calendar.holdout(test_fraction)._replace(number=model_id)
        return Examples.of(
            build_features(product_history, [product]).stored(),
            [fold],
            allow_untrained=True,
        )

    products = top_product_names(merged_totals(history))
    product_examples = run_concurrently(
        *(
            partial(build_product_examples, i, product)
            for i, product in enumerate(products)
        )
    )
    if not any(product_examples):
        count_fields = ", ".join(f"{name} bigint" for name in _PRODUCT_COUNTS)
        return history.trades.sparkSession.createDataFrame(
            [], f"product string, company string, {count_fields}"
        )
    examples = reduce(add, filter(None, product_examples))

    classifier_keys = ["model_id", "company"]
    train_counts = examples.rows.groupBy(*classifier_keys).agg(
        expr("count_if(is_train) AS train_days"),
        expr("count_if(is_train AND label = 1) AS train_sale_days"),
    )
    predictions = apply_thresholds(
        fit_classifiers(examples, settings).score(examples.rows.filter("NOT is_train"))
    )
    with_product = train_counts.withColumn(
        "product", get(string_array_literal(products), col("model_id").cast("int"))
    )
    test_metrics = micro_metrics(predictions, *classifier_keys).selectExpr(
        "*", "n_scores AS test_days", "tp + fn AS test_sale_days"
    )
    return with_product.join(test_metrics, classifier_keys).select(
        "product", "company", *_PRODUCT_COUNTS
    )
