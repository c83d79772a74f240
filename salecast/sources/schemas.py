"""Input table schemas and helpers to enforce them on DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from salecast.errors import SchemaError

Schema = Mapping[str, str]

NODE_TYPE = "struct<feature:string,cut:double,below:int,above:int,missing:int,gain:double,leaf:double>"

# The ten columns of a trade sheet, in CSV export order.
TRADE_SHEET: Schema = {
    "trade_date": "date",
    "trade_time": "string",
    "company": "string",
    "seller_id": "bigint",
    "buyer_id": "bigint",
    "price": "double",
    "amount": "double",
    "product": "string",
    "origin_city": "string",
    "origin_state": "string",
}

MARKET_SHEET: Schema = {
    "quote_date": "date",
    "company": "string",
    "origin_city": "string",
    "origin_state": "string",
    "destination_city": "string",
    "destination_state": "string",
    "product": "string",
    "price": "double",
    "cbot": "double",
}

# The merged-row columns used to build features, and the alternative sets of ID columns that order rows within a day.
MERGED_ROW: Schema = {
    "trade_date": "date",
    "company": "string",
    "price": "double",
    "amount": "double",
    "product": "string",
    "origin_city": "string",
    "origin_state": "string",
    "destination_city": "string",
    "cbot": "double",
}
MERGED_IDS = (
    ("txn_id", "quote_id"),
    ("file_id", "row_no", "quote_file_id", "quote_row_no"),
)

TABLES: Mapping[str, Schema] = {
    "trades": {"txn_id": "bigint", **TRADE_SHEET, "loaded_at": "timestamp_ntz"},
    "market_quotes": {
        "quote_id": "bigint",
        **MARKET_SHEET,
        "loaded_at": "timestamp_ntz",
    },
    "fx_quotes": {
        "poll_id": "bigint",
        "ts": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
    },
    "workbooks": {
        "file_id": "bigint",
        "file_path": "string",
        "kind": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    "trade_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "date_text": "string",
    },
    "score_log": {
        "run_id": "bigint",
        "fold": "int",
        "score_date": "date",
        "company": "string",
        "probability": "double",
        "scored_at": "timestamp_ntz",
    },
    "saved_models": {
        "model_id": "bigint",
        "model_name": "string",
        "companies": "array<string>",
        "products": "array<string>",
        "features": "array<string>",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_id": "bigint",
        "company": "string",
        "tree_no": "int",
        "nodes": f"array<{NODE_TYPE}>",
    },
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def conform_to_schema(
    df: DataFrame, table: str, schema: Schema | None = None
) -> DataFrame:
    """Select and cast the columns declared for ``table``, or in ``schema`` if given, matching names case-insensitively.

    NaN is converted to null once, here, because Spark would otherwise sort it above every number and count it as a sale.
    Timestamps are converted to ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
    """
    df, schema = normalize_columns(df), schema or TABLES[table]
    columns, dtypes = df.columns, dict(df.dtypes)
    if missing := [name for name in schema if name not in columns]:
        raise SchemaError(
            f"{table} lacks the column(s) {', '.join(missing)}; it has {', '.join(columns)}."
        )
    if duplicates := [name for name in schema if columns.count(name) > 1]:
        raise SchemaError(
            f"{table} has the column(s) {', '.join(duplicates)} more than once."
        )
    return df.selectExpr(
        *(
            f"{_build_cast_expr(name, dtypes[name], target_type)} AS {name}"
            for name, target_type in schema.items()
        )
    )


def conform_sheet(df: DataFrame, table: str, schema: Schema) -> DataFrame:
    """Apply :func:`conform_to_schema`, accepting the sheet headers 'date' and 'time' for the date and time columns."""
    df = normalize_columns(df)
    aliased_cols = [
        name
        for name in schema
        if name.endswith(("_date", "_time")) and name not in df.columns
    ]
    source_schema = {
        name.rpartition("_")[2] if name in aliased_cols else name: data_type
        for name, data_type in schema.items()
    }
    return conform_to_schema(df, table, source_schema).toDF(*schema)


def _build_cast_expr(name: str, source_type: str, target_type: str) -> str:
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return (
            f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({name}) * INTERVAL 1 MICROSECOND"
        )
    expr = name if source_type == target_type else f"CAST({name} AS {target_type})"
    return f"nanvl({expr}, NULL)" if target_type == "double" else expr
