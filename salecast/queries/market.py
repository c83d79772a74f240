"""Queries for the trade-quote join, currency conversion and input data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.operators import future, fx, quality
from salecast.operators.market import History, merged_rows
from salecast.operators.reports import union_tables
from salecast.queries.shared_sql import (
    CLEAN_QUOTES,
    CLEAN_TRADES,
    LAST_ROW,
    MERGED,
    POLLS,
)
from salecast.sources.schemas import TABLES, TRADE_SHEET
from salecast.sources.tables import read_table

MERGED_COLUMNS = (
    *TRADE_SHEET,
    "market_company",
    "destination_city",
    "destination_state",
    "market_price",
    "cbot",
)
ENRICHED_COLUMNS = (*MERGED_COLUMNS, "cbot_local")
_INPUTS = ("trades", "market_quotes")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its quotes and convert the benchmark price to local currency at the current FX rate."""
    rate = fx.current_rate(read_table(spark, data_dir, "fx_quotes"))
    enriched_df = fx.fx_convert(merged_rows(History.read(spark, data_dir)), rate)
    return enriched_df.select("txn_id", "quote_id", *ENRICHED_COLUMNS)


ENRICH_TRANSACTIONS_SQL = f"""
WITH {MERGED}, {POLLS}
SELECT txn_id, quote_id, {", ".join(MERGED_COLUMNS)}, cbot * rate AS cbot_local FROM merged, current_rate"""


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest merged row, which is forward-filled to forecast future dates."""
    return future.latest_row(History.read(spark, data_dir)).select(
        "txn_id", "quote_id", *MERGED_COLUMNS
    )


LATEST_ROW_SQL = f"WITH {MERGED}, {LAST_ROW} SELECT txn_id, quote_id, {', '.join(MERGED_COLUMNS)} FROM last_row"


def extend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows plus a copy of the latest row, dated the day after the last trade date."""
    extended_df = future.with_future_row(History.read(spark, data_dir))
    value_columns = (
        "trade_date",
        "company",
        "product",
        "price",
        "amount",
        "destination_city",
        "cbot",
    )
    return extended_df.select("txn_id", "quote_id", "is_copy", *value_columns)


EXTEND_TO_DATE_SQL = f"""
WITH {MERGED}, {LAST_ROW}
SELECT txn_id, quote_id, false AS is_copy, trade_date, company, product, price, amount, destination_city, cbot
FROM merged
UNION ALL
SELECT txn_id, quote_id, true, trade_date + 1, company, product, price, amount, destination_city, cbot FROM last_row"""


def latest_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current USD exchange rate and whether it is the fallback rate."""
    return fx.latest_fx_rate(read_table(spark, data_dir, "fx_quotes"))


LATEST_FX_RATE_SQL = f"WITH {POLLS} SELECT * FROM current_rate"


def fx_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote's benchmark price to local currency at the current FX rate."""
    rate = fx.current_rate(read_table(spark, data_dir, "fx_quotes"))
    converted_df = fx.fx_convert(read_table(spark, data_dir, "market_quotes"), rate)
    return converted_df.select("quote_id", "cbot", "rate", "cbot_local")


FX_CONVERT_SQL = f"""
WITH {CLEAN_QUOTES}, {POLLS} SELECT quote_id, cbot, rate, cbot * rate AS cbot_local FROM clean_quotes, current_rate"""


def fx_convert_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote's benchmark price to local currency at the FX rate as of its quote date."""
    quotes_df = read_table(spark, data_dir, "market_quotes")
    fx_quotes_df = read_table(spark, data_dir, "fx_quotes")
    return fx.fx_convert_by_day(quotes_df, fx_quotes_df).select(
        "quote_id", "quote_date", "poll_id", "rate", "cbot_local"
    )


FX_CONVERT_BY_DAY_SQL = f"""
WITH {CLEAN_QUOTES}, {POLLS},
known AS (
    SELECT quote_date, poll_id, bid
    FROM (SELECT DISTINCT quote_date FROM clean_quotes) JOIN polls ON ts::DATE <= quote_date AND bid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY quote_date ORDER BY ts DESC, poll_id DESC) = 1
)
SELECT quote_id, quote_date, poll_id, coalesce(bid, 5.0) AS rate, cbot * rate AS cbot_local
FROM clean_quotes LEFT JOIN known USING (quote_date)"""


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of the trade and quote tables."""
    profiles = {
        table: quality.profile_columns(read_table(spark, data_dir, table))
        for table in _INPUTS
    }
    return union_tables(
        *(
            df.selectExpr(f"'{table}' AS table_name", "*")
            for table, df in profiles.items()
        )
    )


INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct
    FROM (SELECT {f"if(isnan({column}), NULL, {column})" if dtype == "double" else column} AS value FROM {table})"""
    for table in _INPUTS
    for column, dtype in TABLES[table].items()
)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the unmatched trades and how much join fan-out inflates row counts and volumes."""
    return quality.join_fanout_audit(History.read(spark, data_dir))


JOIN_FANOUT_AUDIT_SQL = f"""
WITH {MERGED}, per_trade AS (SELECT txn_id, trade_date, amount, count(quote_id) AS quotes FROM merged GROUP BY ALL)
SELECT trade_date, count(*) AS n_trades, count(*) FILTER (quotes = 0) AS n_unmatched,
       count(*) FILTER (quotes >= 2) AS n_multiplied, max(quotes) AS max_quotes,
       sum(greatest(quotes, 1))::BIGINT AS n_merged, coalesce(sum(amount), 0) AS amount_before,
       coalesce(sum(amount * greatest(quotes, 1)), 0) AS amount_after
FROM per_trade GROUP BY trade_date"""


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trades resent under a new ID and sum their volume, per day and company."""
    return quality.count_duplicate_trades(read_table(spark, data_dir, "trades"))


RESENT_TRADES_SQL = f"""
WITH {CLEAN_TRADES}
SELECT trade_date, company, count(*) AS n_resent, coalesce(sum(amount), 0) AS resent_amount
FROM (FROM clean_trades QUALIFY row_number() OVER (PARTITION BY {", ".join(TRADE_SHEET)} ORDER BY txn_id) > 1)
GROUP BY trade_date, company"""


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company, product and city names that differ only in case or leading and trailing spaces."""
    return quality.find_name_collisions(read_table(spark, data_dir, "trades"))


NAME_COLLISIONS_SQL = """
SELECT column_name, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS n_trades,
       count(*) OVER (PARTITION BY column_name, folded) AS n_spellings
FROM (UNPIVOT (SELECT company, product, origin_city FROM trades) ON COLUMNS(*) INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling QUALIFY n_spellings > 1"""
