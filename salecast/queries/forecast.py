"""Queries for inspecting saved models and running inference."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from salecast.functions.values import is_sale
from salecast.learning import saved
from salecast.operators.calendar import Calendar, dated
from salecast.operators.daily import top_products
from salecast.operators.features import build_features
from salecast.operators.market import History, merged_totals
from salecast.operators.metrics import apply_thresholds, micro_metrics
from salecast.operators.requests import filter_rejected_requests, validate_requests
from salecast.plans import forecast
from salecast.plans.ingest import workbook_history
from salecast.queries.outputs import resolve_output_folder, get_output_store
from salecast.queries.shared_sql import (
    REQUEST_PREDICTIONS,
    CALENDAR,
    CLASSIFICATION_METRICS,
    KNOWN_HISTORY,
    LAST_ROW,
    LATEST_MODEL,
    MERGED,
    MODEL_INPUTS,
    NEXT_DAY_HISTORY,
    PROBABILITIES,
    REQUESTS,
    SALES,
    TOP_PRODUCTS,
)
from salecast.runtime import materialize
from salecast.sources.models import SavedModels
from salecast.sources.tables import read_table

WEEK = 7

_IMPORTANCES = """
importances AS (
    SELECT model_id, company, feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS importance
    FROM (SELECT model_id, company, unnest(features) AS feature
          FROM (SELECT *, unnest(companies) AS company FROM saved_models))
    LEFT JOIN (SELECT model_id, company, unnest(nodes, recursive := true) FROM model_trees)
    USING (model_id, company, feature) GROUP BY ALL
)"""


def load_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each classifier in the latest saved model."""
    return SavedModels(spark, data_dir).describe_latest()


LOAD_LATEST_MODEL_SQL = f"""
WITH {LATEST_MODEL},
listed AS (
    SELECT model_id, model_name, unnest(companies) AS company, unnest(range(len(companies)))::INT AS class_index,
           len(features)::INT AS n_features
    FROM models
)
SELECT listed.*, count(tree_id) AS n_trees, coalesce(sum(len(nodes)), 0)::BIGINT AS n_nodes
FROM listed LEFT JOIN model_trees USING (model_id, company) GROUP BY ALL"""


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances (mean split gain) for each classifier of every saved model."""
    models = SavedModels(spark, data_dir)
    return saved.feature_importances(models.manifests, models.trees)


FEATURE_IMPORTANCES_SQL = f"WITH {_IMPORTANCES} SELECT * FROM importances"


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean importance across its companies."""
    return saved.importance_summary(feature_importances(spark, data_dir))


IMPORTANCE_SUMMARY_SQL = f"""
WITH {_IMPORTANCES}
SELECT model_id, feature, avg(importance) AS mean_importance, stddev_pop(importance) AS std_importance,
       max(importance) AS max_importance,
       row_number() OVER (PARTITION BY model_id ORDER BY mean_importance DESC, feature)::INT AS feature_rank
FROM importances GROUP BY model_id, feature"""


def model_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current selling companies and top products with the latest saved model's vocabulary."""
    history = History.read(spark, data_dir)
    companies_df = dated(history.trades).filter(is_sale()).select("company").dropna()
    products = top_products(merged_totals(history))
    return saved.vocabulary_drift(
        SavedModels(spark, data_dir).latest_manifest, companies_df, products
    )


MODEL_VOCABULARY_DRIFT_SQL = f"""
WITH {MERGED}, {TOP_PRODUCTS}, {SALES}, {LATEST_MODEL},
today AS (SELECT 'company' AS kind, company AS subject FROM sales UNION SELECT 'product', product FROM top_products),
saved AS (
    SELECT 'company' AS kind, unnest(companies) AS subject FROM models
    UNION SELECT 'product', unnest(products) FROM models
)
SELECT kind, subject,
       CASE WHEN saved.kind IS NULL THEN 'new' WHEN today.kind IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM today FULL JOIN saved USING (kind, subject)"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector per calendar day, in the feature order used to train the latest saved model."""
    model = SavedModels(spark, data_dir).latest
    feature_table = build_features(
        History.read(spark, data_dir), model.products, companies=sorted(model.subjects)
    )
    return feature_table.days.select(
        "trade_date", saved.build_feature_vector(feature_table, model).alias("features")
    )


FEATURE_VECTORS_SQL = f"""
WITH {KNOWN_HISTORY}, {CALENDAR}, {LATEST_MODEL}, {MODEL_INPUTS},
slots AS (SELECT trade_date, unnest(features) AS feature, unnest(range(len(features))) AS slot FROM calendar, models)
SELECT trade_date, list(value ORDER BY slot) AS features FROM slots LEFT JOIN inputs USING (trade_date, feature)
GROUP BY trade_date"""


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical day with the latest saved model, returning a probability for each of its companies."""
    return forecast.score_history(
        History.read(spark, data_dir), SavedModels(spark, data_dir)
    )


SCORE_HISTORY_SQL = f"""
WITH RECURSIVE {KNOWN_HISTORY}, {CALENDAR}, {LATEST_MODEL},
targets AS (SELECT 0 AS scenario, trade_date FROM calendar), {PROBABILITIES}
SELECT trade_date, company, probability, (probability > 0.5)::INT AS predicted FROM probabilities"""


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged metrics for every saved model on the current hold-out set."""
    return forecast.compare_models(
        History.read(spark, data_dir), SavedModels(spark, data_dir)
    )


COMPARE_SAVED_MODELS_SQL = f"""
WITH RECURSIVE {KNOWN_HISTORY}, {CALENDAR}, {SALES}, models AS (FROM saved_models),
targets AS (SELECT 0 AS scenario, trade_date FROM calendar WHERE split = 'test'), {PROBABILITIES},
decisions AS (
    SELECT model_id, (probability > 0.5)::INT AS predicted, (sales.company IS NOT NULL)::INT AS label
    FROM probabilities LEFT JOIN sales USING (trade_date, company)
)
SELECT model_id, model_name, count(label) AS n_scores, {CLASSIFICATION_METRICS}
FROM models LEFT JOIN decisions USING (model_id) GROUP BY model_id, model_name"""


def _predict(
    read_history: Callable[[], History],
    models: SavedModels,
    output_dir: str | None,
    date_text: str | None,
    ahead: int,
) -> DataFrame:
    """Write and return predictions. Fail fast on an invalid date or missing model before reading any trades."""
    target_date = None if date_text is None else forecast.parse_target_date(date_text)
    models.require_latest()
    history = read_history()
    folder = f"{resolve_output_folder(models.spark, output_dir)}/predictions"
    return forecast.predict_and_write(
        history, models, folder, target_date or history.activity.calendar.ahead(ahead)
    )


def predict_historical_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_text: str | None = None,
) -> DataFrame:
    """Write and return predictions for ``date_text`` (YYYY-MM-DD), by default the last trade date."""
    read_history = partial(History.read, spark, data_dir)
    return _predict(
        read_history, SavedModels(spark, data_dir), output_dir, date_text, ahead=0
    )


PREDICT_HISTORICAL_DATE_SQL = f"""
WITH RECURSIVE {KNOWN_HISTORY}, {LATEST_MODEL},
targets AS (SELECT scenario, max(trade_date) AS trade_date FROM history GROUP BY scenario), {PROBABILITIES}
SELECT company, 100 * probability AS probability_pct, trade_date AS target_date, 'historical' AS kind
FROM probabilities"""


def predict_future_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_text: str | None = None,
) -> DataFrame:
    """Write and return predictions for ``date_text`` (YYYY-MM-DD), by default the day after the last trade date."""
    read_history = partial(History.read, spark, data_dir)
    return _predict(
        read_history, SavedModels(spark, data_dir), output_dir, date_text, ahead=1
    )


PREDICT_FUTURE_DATE_SQL = f"""
WITH RECURSIVE {NEXT_DAY_HISTORY}, {LATEST_MODEL},
targets AS (SELECT scenario, max(trade_date) AS trade_date FROM history GROUP BY scenario), {PROBABILITIES}
SELECT company, 100 * probability AS probability_pct, trade_date AS target_date, 'future' AS kind FROM probabilities"""


def predict_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_text: str | None = None,
) -> DataFrame:
    """Write and return predictions like :func:`predict_future_date`, reading the history from the workbooks."""
    store = get_output_store(spark, output_dir)
    read_history = partial(
        workbook_history, read_table(spark, data_dir, "workbooks"), store
    )
    return _predict(
        read_history, SavedModels(spark, data_dir), store.folder, date_text, ahead=1
    )


def replay_future_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each past day as a future date. Write ``replay_metrics`` and return the forecasts with outcomes."""
    forecasts_df = materialize(
        forecast.replay_forecasts(
            History.read(spark, data_dir), SavedModels(spark, data_dir)
        )
    )
    get_output_store(spark, output_dir).add(
        {"replay_metrics": micro_metrics(apply_thresholds(forecasts_df))}
    )
    return forecasts_df


def forecast_week_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next seven days. Each step's history includes the forward-filled rows of earlier steps."""
    history = History.read(spark, data_dir)
    calendar = history.activity.calendar
    forecasts_df = forecast.predict(
        history, SavedModels(spark, data_dir), calendar.ahead(1), calendar.ahead(WEEK)
    )
    step = datediff("target_date", lit(calendar.last)).alias("step")
    return forecasts_df.select(step, "target_date", "company", "probability_pct")


FORECAST_WEEK_CHAINED_SQL = f"""
WITH RECURSIVE {MERGED}, {LAST_ROW}, {LATEST_MODEL}, steps AS (SELECT unnest(range(1, 8))::INT AS step),
history AS (
    SELECT step AS scenario, merged.* FROM steps, merged
    UNION ALL
    SELECT steps.step, last_row.* REPLACE (trade_date + made.step AS trade_date)
    FROM steps JOIN steps made ON made.step <= steps.step, last_row
),
targets AS (SELECT scenario, max(trade_date) AS trade_date FROM history GROUP BY scenario), {PROBABILITIES}
SELECT scenario AS step, trade_date AS target_date, company, 100 * probability AS probability_pct FROM probabilities"""


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested date and classify it as malformed, unavailable, historical or future."""
    calendar = Calendar.of(read_table(spark, data_dir, "trades"))
    validated_df = validate_requests(
        read_table(spark, data_dir, "forecast_requests"), calendar
    )
    return validated_df.select(
        "request_id", "target_date", "status", "first_date", "last_date"
    )


VALIDATE_FORECAST_REQUESTS_SQL = f"WITH {REQUESTS} SELECT * FROM requests"


def serve_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predictions for valid requests and write rejected requests, with the reason, to ``unanswered``."""
    requests_df = read_table(spark, data_dir, "forecast_requests")
    forecaster = forecast.Forecaster.prepare(
        History.read(spark, data_dir), SavedModels(spark, data_dir)
    )
    get_output_store(spark, output_dir).add(
        {
            "unanswered": filter_rejected_requests(
                validate_requests(requests_df, forecaster.calendar)
            )
        }
    )
    return forecaster.serve(requests_df)


SERVE_FORECAST_REQUESTS_SQL = (
    f"WITH RECURSIVE {REQUEST_PREDICTIONS} SELECT * FROM answers"
)
