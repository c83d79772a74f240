"""Queries that create a table as of a cutoff time and then refresh it incrementally.

When rerun with the same ``output_dir``, each query applies and reports only the changes loaded since its last run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salecast.operators.daily import daily_summary
from salecast.operators.market import History
from salecast.plans.refresh import (
    DayPartitionedTable,
    TableVersion,
    loaded_before,
    merged_day_table,
    classify_row_changes,
)
from salecast.queries.outputs import get_output_store
from salecast.queries.shared_sql import DAILY, KNOWN_HISTORY, MERGED, JOIN_CONDITION

# Default cutoff between the initial load and the incremental refresh on the first run in an output folder.
CUTOFF = datetime(2024, 10, 1)


def _refresh_table(
    table: DayPartitionedTable, history: History, cutoff: datetime | None
) -> TableVersion:
    if not table.newest:
        cutoff = cutoff or CUTOFF
        table.create(loaded_before(history, cutoff))
    return table.refresh(history, cutoff)


def refresh_merged_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Apply the rows loaded since ``cutoff`` to the stored merged table and return each row's change type."""
    table = merged_day_table(get_output_store(spark, output_dir))
    version = _refresh_table(table, History.read(spark, data_dir), cutoff)
    columns = "txn_id", "quote_id", "trade_date", "company", "amount", "cbot"
    before_df, after_df = (
        table.read(v).select(*columns) for v in (table.edition(version.base), version)
    )
    return classify_row_changes(before_df, after_df, version.touched, columns[:2])


REFRESH_MERGED_TABLE_SQL = f"""
WITH {MERGED},
versions AS (
    SELECT txn_id, quote_id, trade_date, t.company, amount, cbot, 'deleted' AS if_alone
    FROM clean_trades t LEFT JOIN clean_quotes q ON {JOIN_CONDITION} AND q.loaded_at < '{CUTOFF}'
    WHERE t.loaded_at < '{CUTOFF}'
    UNION ALL
    SELECT txn_id, quote_id, trade_date, company, amount, cbot, 'inserted' FROM merged
)
SELECT * EXCLUDE (if_alone), CASE WHEN count(*) = 2 THEN 'kept' ELSE min(if_alone) END AS outcome
FROM versions GROUP BY ALL"""


def refresh_daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Upsert the days affected by rows loaded since ``cutoff`` into the stored daily summary and return it."""
    table = DayPartitionedTable(
        get_output_store(spark, output_dir), "daily_features", daily_summary
    )
    version = _refresh_table(table, History.read(spark, data_dir), cutoff)
    value_columns = "total_amount", "n_trades", "avg_spread", "n_routes"
    return table.read().selectExpr(
        "trade_date", *value_columns, f"edition = {version.number} AS refreshed"
    )


REFRESH_DAILY_FEATURES_SQL = f"""
WITH {KNOWN_HISTORY}, {DAILY},
touched AS (
    SELECT trade_date FROM trades WHERE loaded_at >= '{CUTOFF}'
    UNION SELECT quote_date FROM market_quotes WHERE loaded_at >= '{CUTOFF}'
)
SELECT trade_date, total_amount, n_trades, avg_spread, n_routes, touched.trade_date IS NOT NULL AS refreshed
FROM daily LEFT JOIN touched USING (trade_date)"""
