"""Incrementally ingest source files into typed tables, quarantining invalid rows. Reruns append only new data.

For workbooks, a store holds ``trades`` and ``market`` (valid rows), ``trades_quarantine`` and
``market_quarantine`` (invalid rows, with their raw cells), ``accepted_files`` and ``rejected_files``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salecast.operators.market import History
from salecast.runtime import materialize
from salecast.sources.store import Store
from salecast.sources.trade_csv import parse_trade_lines
from salecast.sources.workbooks import (
    FILE_COLUMNS,
    SHEETS,
    check_headers,
    decode_workbooks,
    parse_sheet_rows,
)


def build_workbook_tables(
    workbooks: DataFrame, store: Store, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    """Build each table's new rows from workbooks of the given kinds, skipping ingested files before decoding."""
    new_files = _filter_new_rows(
        workbooks.filter(col("kind").isin(*kinds)),
        "file_id",
        store,
        "accepted_files",
        "rejected_files",
    )
    decoded = materialize(decode_workbooks(new_files))
    file_statuses = check_headers(decoded)
    tables = {
        "accepted_files": file_statuses.filter("status = 'ok'").select(*FILE_COLUMNS),
        "rejected_files": file_statuses.filter("status <> 'ok'").withColumnRenamed(
            "status", "reason"
        ),
    }
    for kind in kinds:
        tables |= _split_valid_and_quarantined(
            parse_sheet_rows(decoded, kind), kind, raw="cell_texts"
        )
    return tables


def _split_valid_and_quarantined(
    df: DataFrame, table_name: str, raw: str
) -> dict[str, DataFrame]:
    return {
        table_name: df.filter("status = 'ok'").drop("status", raw),
        f"{table_name}_quarantine": df.filter("status <> 'ok'").withColumnRenamed(
            "status", "reason"
        ),
    }


def _filter_new_rows(
    df: DataFrame, join_key: str, store: Store, *table_names: str
) -> DataFrame:
    """Return the rows whose ``join_key`` is not in any of the given stored tables."""
    for table_name in table_names:
        if (existing := store.read(table_name)) is not None:
            df = df.join(existing.select(join_key), join_key, "left_anti")
    return df


def ingest_workbooks(
    workbooks: DataFrame, store: Store, kinds: Sequence[str] = tuple(SHEETS)
) -> None:
    """Ingest the workbooks that are not already in the store."""
    store.add(build_workbook_tables(workbooks, store, kinds))


def ingest_trade_lines(lines: DataFrame, store: Store) -> None:
    """Append CSV lines that are not already in the store to ``csv_trades`` and ``csv_trades_quarantine``."""
    new_lines = _filter_new_rows(
        lines, "line_id", store, "csv_trades", "csv_trades_quarantine"
    )
    store.add(
        _split_valid_and_quarantined(
            materialize(parse_trade_lines(new_lines)), "csv_trades", raw="line_text"
        )
    )


def read_ingested_rows(store: Store, table_name: str) -> DataFrame:
    """Return the union of a stored table's valid and quarantined rows, distinguished by ``status``."""
    valid = store.read(table_name).withColumn("status", lit("ok"))
    quarantined = store.read(f"{table_name}_quarantine").withColumnRenamed(
        "reason", "status"
    )
    return valid.unionByName(quarantined.select(valid.columns))


def workbook_history(workbooks: DataFrame, store: Store) -> History:
    """Ingest trade and market workbooks and return their valid rows, ordered within each day by file and row.

    Files ingested by earlier runs are included only if they are still present in ``workbooks``.
    """
    has_prior_loads = bool(store.loads("accepted_files"))
    ingest_workbooks(workbooks, store)
    trades, quotes = (store.read(kind).drop("file_path") for kind in SHEETS)
    if has_prior_loads:
        trades, quotes = (
            df.join(workbooks.select("file_id"), "file_id", "left_semi")
            for df in (trades, quotes)
        )
    key_renames = {"file_id": "quote_file_id", "row_no": "quote_row_no"}
    return History(
        trades,
        quotes.withColumnsRenamed(key_renames),
        tuple(key_renames),
        tuple(key_renames.values()),
    )
