"""Helpers for writing small input tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salecast.queries.catalog import QUERIES, get_query_sql
from salecast.sources.schemas import NODE_TYPE, TABLES

_NODE = pa.struct(
    {
        "feature": pa.string(),
        "cut": pa.float64(),
        "below": pa.int32(),
        "above": pa.int32(),
        "missing": pa.int32(),
        "gain": pa.float64(),
        "leaf": pa.float64(),
    }
)
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    f"array<{NODE_TYPE}>": pa.list_(_NODE),
}
_ROW_DEFAULTS = {
    "product": "soy",
    "origin_city": "Sorriso",
    "origin_state": "MT",
    "loaded_at": datetime(2024, 1, 1),
}


def trade(txn_id, trade_date, company="A", amount=1.0, **others):
    """Build a trade row whose join key matches the default quote for the same date."""
    return {
        **_ROW_DEFAULTS,
        "txn_id": txn_id,
        "trade_date": trade_date,
        "company": company,
        "amount": amount,
        **others,
    }


def quote(quote_id, quote_date, destination_city="Santos", cbot=10.0, **others):
    """Build a quote row whose join key matches the default trade for the same date."""
    ids = {"quote_id": quote_id, "quote_date": quote_date}
    return {
        **_ROW_DEFAULTS,
        **ids,
        "destination_city": destination_city,
        "cbot": cbot,
        **others,
    }


def one_split_model(feature, threshold):
    """Build model tables that score company A 25% below the threshold, 75% at or above it and 90% for a missing value."""
    split = {
        "feature": feature,
        "cut": threshold,
        "below": 1,
        "above": 2,
        "missing": 3,
        "gain": 1.0,
    }
    nodes = [split, *({"leaf": math.log(odds)} for odds in (1 / 3, 3, 9))]
    model = {
        "model_id": 1,
        "model_name": "model_1",
        "companies": ["A"],
        "products": [],
        "features": [feature],
    }
    tree = {"tree_id": 1, "model_id": 1, "company": "A", "tree_no": 1, "nodes": nodes}
    return {"saved_models": [model], "model_trees": [tree]}


def append_to_tables(data_dir, **tables):
    """Append rows to each named input table in ``data_dir`` as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def _arrow_table(name, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _TYPES[dtype] for column, dtype in TABLES[name].items()}),
    )


def write_tables(data_dir, **tables):
    """Write each list of dicts to the named input table, filling missing columns with nulls."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def _sort_key(row):
    values = list(row.values())
    exact_keys = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_keys, [
        f"{value + 1e-7:.4f}" for value in values if isinstance(value, float)
    ]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(spark, data_dir, name):
    """Assert that a catalog query returns the same rows as its reference SQL."""
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_query_sql(name))
    )
