"""Scoring jobs that use a saved model to predict each company's sale probability on past and future dates.

Companies, products and feature order always come from the model, never from the current data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, get, least, lit

from salecast.errors import DateError
from salecast.functions.values import typed_literal
from salecast.learning.classifiers import Classifiers
from salecast.learning.saved import load_classifiers, score_days
from salecast.operators.calendar import TEST_FRACTION, Calendar
from salecast.operators.features import FeatureTable, build_features
from salecast.operators.market import History
from salecast.operators.metrics import apply_thresholds, micro_metrics
from salecast.operators.replay import replayed_features
from salecast.operators.requests import filter_valid_requests, validate_requests
from salecast.operators.score_log import format_predictions
from salecast.runtime import broadcast_if_small, run_concurrently, materialize
from salecast.sources.models import Manifest, SavedModels
from salecast.sources.predictions import read_predictions, write_predictions


def parse_target_date(text: str) -> date:
    """Parse ``text`` as a YYYY-MM-DD date, ignoring leading and trailing spaces."""
    date_error = DateError(f"'{text}' is not a date. Write a real day as YYYY-MM-DD.")
    if not re.fullmatch(r" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text):
        raise date_error
    try:
        return date.fromisoformat(text.strip())
    except ValueError as error:
        raise date_error from error


def _load_features_and_classifiers(
    history: History,
    models: SavedModels,
    manifests: Sequence[Manifest],
    future_days: Sequence[date] = (),
    between: tuple[date, date] | None = None,
) -> tuple[FeatureTable, Classifiers]:
    """Build one feature table for the given models' products and companies, loading their classifiers concurrently."""
    products = sorted(
        {product for manifest in manifests for product in manifest.products}
    )
    companies = sorted(
        {company for manifest in manifests for company in manifest.subjects}
    )
    feature_task = partial(
        build_features, history, products, between, companies, future_days
    )
    return tuple(
        run_concurrently(feature_task, partial(load_classifiers, models, manifests))
    )


def predict(
    history: History, models: SavedModels, start: date, end: date | None = None
) -> DataFrame:
    """Return the latest model's predictions for ``start``, or for every date from ``start`` to ``end`` inclusive.

    Future dates are scored by forward-filling the last merged row. Within a range, the rows filled for earlier
    future dates count as history for the later ones.
    """
    manifest = models.latest
    calendar = history.activity.calendar
    end = end or start
    if start < calendar.first:
        raise DateError(
            f"{start} precedes the history, which runs from {calendar.first} to {calendar.last}."
        )
    if end < start:
        raise DateError(f"The range from {start} to {end} is empty.")
    horizons = range(
        max((start - calendar.last).days, 1), (end - calendar.last).days + 1
    )
    future_days = [calendar.ahead(horizon) for horizon in horizons]
    features, classifiers = _load_features_and_classifiers(
        history, models, [manifest], future_days, (start, end)
    )
    return format_predictions(
        score_days(features, [manifest], classifiers), lit(calendar.last)
    )


def predict_and_write(
    history: History,
    models: SavedModels,
    output_dir: str,
    start: date,
    end: date | None = None,
) -> DataFrame:
    """Run :func:`predict`, overwrite the CSV files for those dates in ``output_dir`` and read them back."""
    write_predictions(predict(history, models, start, end), output_dir)
    days = [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), (end or start).toordinal() + 1)
    ]
    return read_predictions(models.spark, output_dir, days)


def score_history(history: History, models: SavedModels) -> DataFrame:
    """Return the latest model's ``probability`` and prediction for each of its companies on every calendar day."""
    features, classifiers = _load_features_and_classifiers(
        history, models, [models.latest]
    )
    scores = score_days(features, [models.latest], classifiers)
    return apply_thresholds(scores.select("trade_date", "company", "probability"))


def replay_forecasts(history: History, models: SavedModels) -> DataFrame:
    """Backtest the latest model: forecast each past day from earlier rows only, and include the actual ``label``."""
    manifest = models.latest
    calendar = history.activity.calendar
    feature_task = partial(
        replayed_features, history, manifest.products, sorted(manifest.subjects)
    )
    features, classifiers = run_concurrently(
        feature_task, partial(load_classifiers, models, [manifest])
    )
    as_of_dates = typed_literal(
        list(calendar.last_known_days().values()), "array<date>"
    )
    as_of_date = get(as_of_dates, datediff("trade_date", calendar.bounds()[0])).alias(
        "last_known_date"
    )
    scores = score_days(features.stored(), [manifest], classifiers)
    return scores.select(
        col("trade_date").alias("target_date"),
        "company",
        as_of_date,
        "probability",
        "label",
    )


def compare_models(
    history: History, models: SavedModels, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Compute micro-averaged hold-out metrics per saved model, from one feature table covering all their products."""
    calendar = history.activity.calendar
    manifests = models.all()
    holdout_range = (
        (calendar.holdout(test_share).train_end, calendar.last)
        if calendar.observed
        else None
    )
    features, classifiers = _load_features_and_classifiers(
        history, models, manifests, between=holdout_range
    )
    metrics = micro_metrics(
        apply_thresholds(score_days(features, manifests, classifiers)), "model_id"
    )
    return (
        models.manifests.select("model_id", "model_name")
        .join(metrics, "model_id", "left")
        .fillna(0)
    )


@dataclass(frozen=True)
class Forecaster:
    """Serves predictions for any number of dates from a single pass over the history.

    Windows are defined over rows and observed days, so all future dates share the same features except weekday,
    month and quarter. ``table`` therefore holds the history plus one future date, which is reused for all the others.
    """

    table: FeatureTable
    classifiers: Classifiers
    model: Manifest
    calendar: Calendar

    @staticmethod
    def prepare(history: History, models: SavedModels) -> Forecaster:
        """Build the features and load the latest model."""
        manifest = models.latest
        calendar = history.activity.calendar
        future_days = [calendar.ahead()] if calendar.observed else []
        features, classifiers = _load_features_and_classifiers(
            history, models, [manifest], future_days
        )
        return Forecaster(features.stored(), classifiers, manifest, calendar)

    def predict(self, targets: DataFrame) -> DataFrame:
        """Score each distinct ``target_date``. Future dates are forward-filled independently of one another."""
        _, last_day = self.calendar.bounds()
        date_map = targets.select(
            "target_date",
            least("target_date", date_add(last_day, 1)).alias("trade_date"),
        )
        matched = date_map.distinct().join(self.table.days, "trade_date")
        target_rows = matched.selectExpr(
            "target_date AS trade_date", "sellers", "features"
        )
        features = self.table.with_own_calendar(
            target_rows, where=col("trade_date") > last_day
        )
        return format_predictions(
            score_days(features, [self.model], self.classifiers), last_day
        )

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return predictions for every valid request, scoring each distinct date only once."""
        valid = filter_valid_requests(
            validate_requests(requests, self.calendar)
        ).select("request_id", "target_date")
        predictions = materialize(self.predict(valid))
        return valid.join(broadcast_if_small(predictions), "target_date").select(
            "request_id", *predictions.columns
        )
