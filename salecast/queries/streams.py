"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same ``output_dir``, each query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.operators.activity import Activity
from salecast.operators.market import History
from salecast.plans.forecast import Forecaster
from salecast.queries.outputs import get_output_store
from salecast.queries.shared_sql import (
    REQUEST_PREDICTIONS,
    DAILY,
    CLASSIFICATION_METRICS,
    KNOWN_HISTORY,
    MERGED,
    PANEL,
    POLLS,
    ROLLING,
    SCORES,
)
from salecast.sources.models import SavedModels
from salecast.sources.tables import read_table, stream_table
from salecast.streaming import feeds, trades


def stream_enrich_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the trade stream with quotes using a stream-static join."""
    trade_stream = stream_table(spark, data_dir, "trades")
    quotes = read_table(spark, data_dir, "market_quotes")
    merged = (
        trades.enrich_trades(trade_stream, quotes, get_output_store(spark, output_dir))
        .catch_up()
        .read("merged")
    )
    value_exprs = (
        "trade_date",
        "company",
        "amount",
        "destination_city",
        "price - cbot AS spread",
    )
    return merged.selectExpr("txn_id", "quote_id", *value_exprs)


STREAM_ENRICH_TRADES_SQL = f"""
WITH {MERGED}
SELECT txn_id, quote_id, trade_date, company, amount, destination_city, price - cbot AS spread FROM merged"""


def stream_trade_quote_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the trade and quote streams, matching records loaded within a week of each other."""
    trade_stream = stream_table(spark, data_dir, "trades")
    quote_stream = stream_table(spark, data_dir, "market_quotes")
    return (
        trades.pair_with_quotes(
            trade_stream, quote_stream, get_output_store(spark, output_dir)
        )
        .catch_up()
        .read("pairs")
    )


STREAM_TRADE_QUOTE_JOIN_SQL = f"""
WITH {MERGED}
SELECT txn_id, quote_id, trade_date, company, date_sub('second', loaded_at, quote_loaded_at) AS quote_delay_s,
       price - cbot AS spread
FROM merged WHERE quote_loaded_at BETWEEN loaded_at - INTERVAL 168 HOURS AND loaded_at + INTERVAL 168 HOURS"""


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily volume, product count, price and spread, including late-arriving trades."""
    trade_stream = stream_table(spark, data_dir, "trades")
    quotes = read_table(spark, data_dir, "market_quotes")
    return (
        trades.daily_summary(trade_stream, quotes, get_output_store(spark, output_dir))
        .catch_up()
        .newest("daily")
    )


STREAM_DAILY_SUMMARY_SQL = f"""
WITH {KNOWN_HISTORY}, {DAILY} SELECT trade_date, total_amount, n_trades, n_products, avg_price, avg_spread FROM daily"""


def stream_company_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each company's last sale, recency and frequency, handling out-of-order trades."""
    job = trades.company_state(
        stream_table(spark, data_dir, "trades"), get_output_store(spark, output_dir)
    )
    return job.catch_up().newest("companies")


STREAM_COMPANY_STATE_SQL = f"""
WITH {KNOWN_HISTORY}, {PANEL}
SELECT company, sum(sold)::BIGINT AS sale_days, max(trade_date) FILTER (sold = 1) AS last_sale_date,
       max_by(since_sale, trade_date) AS since_sale, max_by(sold_prev, trade_date) AS sold_prev,
       max_by(sale_freq_7, trade_date) AS sale_freq_7
FROM panel GROUP BY company"""


def stream_rolling_amount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute volume statistics and trend over each company's latest 30 merged rows."""
    trade_stream = stream_table(spark, data_dir, "trades")
    quotes = read_table(spark, data_dir, "market_quotes")
    return (
        trades.rolling_amount(trade_stream, quotes, get_output_store(spark, output_dir))
        .catch_up()
        .newest("rolling")
    )


STREAM_ROLLING_AMOUNT_SQL = f"""
WITH {KNOWN_HISTORY}, {ROLLING}
SELECT company, txn_id AS last_txn_id, sum_30, mean_30, std_30, trend FROM rolling
QUALIFY row_number() OVER (PARTITION BY company ORDER BY trade_date DESC, txn_id DESC, quote_id DESC) = 1"""


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest trades from the workbook stream. A file redelivered at the same path replaces its earlier rows."""
    job = feeds.trade_workbooks(
        stream_table(spark, data_dir, "workbooks"), get_output_store(spark, output_dir)
    )
    value_cols = "trade_date", "company", "product", "price", "amount"
    return feeds.read_current_trades(job.catch_up()).select(
        "file_path", "row_no", "file_id", *value_cols
    )


def stream_fx_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the closing USD/BRL rate and the number of failed polls for each day."""
    job = feeds.fx_rates(
        stream_table(spark, data_dir, "fx_quotes"), get_output_store(spark, output_dir)
    )
    return job.catch_up().newest("rates").drop("last_poll")


STREAM_FX_RATE_SQL = f"""
WITH {POLLS}
SELECT ts::DATE AS poll_date, count(*) AS n_polls, count(*) - count(bid) AS n_failed,
       coalesce(last(bid ORDER BY ts, poll_id), 5.0) AS rate
FROM polls GROUP BY poll_date"""


def stream_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest predictions and the request count for each requested date."""
    forecaster = Forecaster.prepare(
        History.read(spark, data_dir), SavedModels(spark, data_dir)
    )
    request_stream = stream_table(spark, data_dir, "forecast_requests")
    job = feeds.forecast_requests(
        request_stream, forecaster, get_output_store(spark, output_dir)
    )
    return job.catch_up().newest("answers")


STREAM_FORECAST_REQUESTS_SQL = f"""
WITH RECURSIVE {REQUEST_PREDICTIONS}
SELECT target_date, company, probability_pct, kind, count(*) AS n_requests FROM answers GROUP BY ALL"""


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each company's monthly precision, recall and F1 over the scores logged so far."""
    score_stream = stream_table(spark, data_dir, "score_log")
    activity = Activity.of(read_table(spark, data_dir, "trades"))
    return (
        feeds.score_monitor(score_stream, activity, get_output_store(spark, output_dir))
        .catch_up()
        .newest("monthly")
    )


STREAM_SCORE_MONITOR_SQL = f"""
WITH {SCORES}
SELECT company, date_trunc('month', score_date)::DATE AS month_start, count(*) AS n_scores, {CLASSIFICATION_METRICS}
FROM scores GROUP BY company, month_start"""
