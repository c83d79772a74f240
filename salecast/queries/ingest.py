"""Queries that ingest source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.operators import fx
from salecast.operators.market import merged_rows
from salecast.plans.ingest import (
    ingest_trade_lines,
    ingest_workbooks,
    read_ingested_rows,
    workbook_history,
)
from salecast.queries.market import ENRICHED_COLUMNS
from salecast.queries.outputs import get_output_store
from salecast.sources.schemas import TRADE_SHEET
from salecast.sources.tables import read_table
from salecast.sources.workbooks import check_headers, decode_workbooks


def check_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook's normalised column names against the required columns for its type."""
    validated_df = check_headers(
        decode_workbooks(read_table(spark, data_dir, "workbooks"))
    )
    return validated_df.select(
        "file_id", "column_names", "missing_names", "doubled_names", "status"
    )


def ingest_trade_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the trade workbooks into a store and return its valid and quarantined rows."""
    store = get_output_store(spark, output_dir)
    ingest_workbooks(read_table(spark, data_dir, "workbooks"), store, ["trades"])
    return read_ingested_rows(store, "trades").drop("file_path")


def ingest_market_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the market workbooks into a store and return its valid and quarantined rows."""
    store = get_output_store(spark, output_dir)
    ingest_workbooks(read_table(spark, data_dir, "workbooks"), store, ["market"])
    return read_ingested_rows(store, "market").drop("file_path")


def merge_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the trade and market workbooks, join their valid rows and write ``merged_sheets``.

    The result includes the benchmark price converted to local currency.
    """
    store = get_output_store(spark, output_dir)
    history = workbook_history(read_table(spark, data_dir, "workbooks"), store)
    enriched_df = fx.fx_convert(
        merged_rows(history), fx.current_rate(read_table(spark, data_dir, "fx_quotes"))
    )
    store.add(
        {
            "merged_sheets": enriched_df.select(
                *history.trade_ids, *history.quote_ids, *ENRICHED_COLUMNS
            )
        }
    )
    return store.newest("merged_sheets")


def ingest_trade_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported CSV lines into a store and return its valid and quarantined rows."""
    store = get_output_store(spark, output_dir)
    ingest_trade_lines(read_table(spark, data_dir, "trade_csv_lines"), store)
    return read_ingested_rows(store, "csv_trades").select(
        "line_id", *TRADE_SHEET, "status"
    )


INGEST_TRADE_CSV_SQL = r"""
WITH split AS (
    SELECT line_id, '("(?:[^"]|"")*"|[^",][^,]*|),' AS field,
           CASE WHEN regexp_full_match(line_text || ',', repeat(field, 10))
                THEN regexp_extract_all(line_text || ',', field, 1) END AS raw
    FROM trade_csv_lines WHERE line_no <> 1 AND line_text <> ''
),
texts AS (
    SELECT line_id, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f
    FROM split
)
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND f[1] NOT LIKE '0000%'
            THEN try_cast(f[1][:10] AS DATE) END AS trade_date,
       f[2] AS trade_time, f[3] AS company,
       CASE WHEN regexp_full_match(f[4], '-?\d+(\.0+)?') THEN try_cast(f[4] AS BIGINT) END AS seller_id,
       CASE WHEN regexp_full_match(f[5], '-?\d+(\.0+)?') THEN try_cast(f[5] AS BIGINT) END AS buyer_id,
       CASE WHEN regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN try_cast(f[6] AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(f[7], '-?\d+(\.\d+)?') THEN try_cast(f[7] AS DOUBLE) END AS amount,
       f[8] AS product, f[9] AS origin_city, f[10] AS origin_state,
       CASE WHEN f IS NULL THEN 'bad_fields'
            WHEN f[1] IS NOT NULL AND trade_date IS NULL THEN 'bad_date'
            WHEN list_count(f[4:7]) > list_count([seller_id, buyer_id, price, amount]) THEN 'bad_number'
            ELSE 'ok' END AS status
FROM texts"""
