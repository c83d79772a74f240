"""Read Excel workbooks as DataFrames. Files are decoded in parallel; Spark validates headers and casts cells."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from salecast.functions.parsing import parse_as, row_status
from salecast.runtime import UNKNOWN_BYTES, estimate_size_bytes, get_shuffle_partitions
from salecast.sources import xlsx
from salecast.sources.schemas import (
    MARKET_SHEET,
    TRADE_SHEET,
    Schema,
    conform_to_schema,
)

SHEETS: Mapping[str, Schema] = {"trades": TRADE_SHEET, "market": MARKET_SHEET}
# Maps column names to sheet headers where the two differ.
HEADERS = {"trade_date": "date", "trade_time": "time", "quote_date": "date"}
FILE_COLUMNS = ("file_id", "file_path", "kind", "received_at")

ROWS_PER_PART = 2_000
MIN_TASK_BYTES = 16 << 10
MAX_TASK_BYTES = 16 << 20
# The epoch of Excel serial dates, and the serial number of 9999-12-31.
EXCEL_EPOCH = "1899-12-30"
MAX_DATE_SERIAL = 2_958_465

_CELL = pa.struct({"text": pa.string(), "numeric": pa.bool_()})
_DECODED = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "kind": pa.string(),
        "received_at": pa.timestamp("us"),
        "part_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "date_shift": pa.int32(),
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": pa.list_(_CELL)})),
    }
)

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Recursively read the .xlsx files at ``path`` into the ``workbooks`` schema. A modified file gets a new ID."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(path)
    )
    workbooks = files.selectExpr(
        "xxhash64(path, modificationTime, length) AS file_id",
        "path AS file_path",
        "modificationTime AS received_at",
        "content",
    )
    return conform_to_schema(workbooks.withColumn("kind", lit(kind)), "workbooks")


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode each file into its raw ``header`` and bounded chunks of ``rows``. Unreadable files get a null header.

    Decoding is expensive, so materialize the result before reading both headers and rows from it.
    """

    def decode_file(file: dict) -> Iterator[dict]:
        try:
            rows, date_shift = xlsx.read_first_sheet(file.pop("content"))
        except xlsx.DAMAGE:
            yield {**file, "part_no": 0, "rows": []}
            return
        metadata = {
            **file,
            "header": [cell and cell[0] for cell in rows.pop(1, [])],
            "date_shift": date_shift,
        }
        numbered_rows = list(rows.items())
        for part_no, start in enumerate(
            range(0, max(len(numbered_rows), 1), ROWS_PER_PART)
        ):
            yield {
                **metadata,
                "part_no": part_no,
                "rows": numbered_rows[start : start + ROWS_PER_PART],
            }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for part in (
            part
            for batch in batches
            for file in batch.to_pylist()
            for part in decode_file(file)
        ):
            buffer.append(part)
            n_rows += 1 + len(part["rows"])
            if n_rows >= ROWS_PER_PART:
                yield pa.RecordBatch.from_pylist(buffer, _DECODED)
                buffer, n_rows = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _DECODED)

    repartitioned = workbooks.select(*FILE_COLUMNS, "content").repartition(
        _estimate_decode_partitions(workbooks), "file_id"
    )
    return repartitioned.mapInArrow(
        decode_partition, from_arrow_schema(_DECODED, prefer_timestamp_ntz=True)
    )


def _estimate_decode_partitions(workbooks: DataFrame) -> int:
    """Estimate the partition count. Decoding costs far more than I/O, so partitions are much smaller than a scan's."""
    size_bytes = max(estimate_size_bytes(workbooks), 1)
    n_partitions = get_shuffle_partitions(workbooks.sparkSession)
    task_bytes = min(max(size_bytes / n_partitions, MIN_TASK_BYTES), MAX_TASK_BYTES)
    return (
        n_partitions
        if size_bytes > UNKNOWN_BYTES
        else math.ceil(size_bytes / task_bytes)
    )


def _with_header_status(decoded: DataFrame) -> DataFrame:
    """Add the normalized header ``names``, any missing or duplicated required names, and ``status``."""
    required_cases = " ".join(
        f"WHEN '{kind}' THEN array{tuple(sorted(HEADERS.get(name, name) for name in schema))}"
        for kind, schema in SHEETS.items()
    )
    normalized = decoded.selectExpr(
        "*",
        "transform(header, name -> replace(lower(name), ' ', '_')) AS names",
        f"CASE kind {required_cases} END AS required",
    )
    duplicates = (
        "filter(required, wanted -> size(filter(names, name -> name = wanted)) > 1)"
    )
    status = """
        CASE WHEN header IS NULL THEN 'unreadable'
             WHEN size(missing_names) + size(doubled_names) = 0 THEN 'ok'
             ELSE 'bad_header' END"""
    return normalized.selectExpr(
        "*",
        "array_except(required, names) AS missing_names",
        f"IF(names IS NULL, NULL, {duplicates}) AS doubled_names",
    ).selectExpr("*", f"{status} AS status")


def check_headers(decoded: DataFrame) -> DataFrame:
    """Return each file's column names, missing or duplicated names, and status: 'ok', 'bad_header' or 'unreadable'."""
    return _with_header_status(decoded.where("part_no = 0")).selectExpr(
        *FILE_COLUMNS,
        "array_compact(names) AS column_names",
        "missing_names",
        "doubled_names",
        "status",
    )


def parse_sheet_rows(decoded: DataFrame, kind: str) -> DataFrame:
    """Parse accepted files of the given kind into typed rows, each with its ``status`` and raw ``cell_texts``."""
    schema = SHEETS[kind]
    indices = (
        f"CAST(array_position(names, '{HEADERS.get(name, name)}') AS int) - 1 AS {name}"
        for name in schema
    )
    accepted = _with_header_status(decoded.where(col("kind") == kind)).where(
        "status = 'ok'"
    )
    cells = (
        accepted.selectExpr("file_id", "file_path", "date_shift", "rows", *indices)
        .selectExpr("* EXCEPT (rows)", "inline(rows)")
        .withColumns({f"raw_{name}": get("cells", name) for name in schema})
    )
    typed = cells.withColumns(
        {
            name: _parse_cell(f"raw_{name}", data_type)
            for name, data_type in schema.items()
        }
    )
    cell_texts = col("cells.text").alias("cell_texts")
    return typed.select(
        "file_id", "file_path", "row_no", *schema, row_status(schema), cell_texts
    )


def _parse_cell(cell_col: str, data_type: str) -> Column:
    text = col(f"{cell_col}.text")
    if data_type == "string":
        return text
    as_double = f"nanvl(try_cast({cell_col}.text AS double), NULL)"
    as_decimal = f"try_cast({cell_col}.text AS decimal(38, 18))"
    serial = f"{as_double} + date_shift"
    numeric_casts = {
        "double": expr(as_double),
        "bigint": expr(
            f"IF({as_decimal} = floor({as_decimal}), try_cast({as_decimal} AS bigint), NULL)"
        ),
        "date": expr(
            f"IF(floor({serial}) BETWEEN 0 AND {MAX_DATE_SERIAL}, DATE '{EXCEL_EPOCH}' + int({serial}), NULL)"
        ),
    }
    return when(col(f"{cell_col}.numeric"), numeric_casts[data_type]).otherwise(
        parse_as(text, data_type)
    )
