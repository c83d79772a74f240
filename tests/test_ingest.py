"""Tests for workbook and CSV ingestion and schema enforcement on read."""

import contextlib
import itertools
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from salecast import History, Store, merged_rows, read_workbook_files, workbook_history
from salecast.errors import SchemaError
from salecast.plans.ingest import ingest_workbooks
from salecast.queries import forecast, ingest
from salecast.queries.catalog import get_query_sql
from salecast.sources import workbooks, xlsx
from salecast.sources.schemas import conform_to_schema
from salecast.sources.tables import read_table
from tests.support.tables import assert_same_rows, collect_rows, run_sql, write_tables
from tests.support.xlsx import (
    MARKET_HEADER,
    TRADE_HEADER,
    RawCell,
    build_workbook,
    expected_rows,
)

DAY = date(2024, 2, 29)
ROW = [DAY, "10:00:00", " Grãos & <Co> ", 7, 8, 61.5, -2.25, "soy", "Sorriso", "MT"]


def _write_workbooks(data_dir, *contents):
    metadata = {"kind": "trades", "received_at": datetime(2024, 3, 1)}
    files = [
        {"file_id": idx, "file_path": f"{idx}.xlsx", "content": content, **metadata}
        for idx, content in enumerate(contents)
    ]
    return write_tables(data_dir, workbooks=files)


def _expected_workbook_rows(data_dir, kind):
    files = (
        pq.read_table(f"{data_dir}/workbooks.parquet").sort_by("file_id").to_pylist()
    )
    return [
        row for file in files if file["kind"] == kind for row in expected_rows(file)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_ingested_rows_match_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        ingest.ingest_trade_workbooks(spark, data_dir),
        _expected_workbook_rows(data_dir, "trades"),
    )
    assert_same_rows(
        ingest.ingest_market_workbooks(spark, data_dir),
        _expected_workbook_rows(data_dir, "market"),
    )


def test_parses_all_cell_types(spark, tmp_path):
    # Synthetic cells; several are intentionally malformed.
    cases = [
        (0, "2024-02-29 23:59:59", DAY, "ok"),
        (0, 45351.99, DAY, "ok"),
        (0, RawCell('t="d"><v>2024-02-29T10:00:00</v>'), DAY, "ok"),
        (0, None, None, "ok"),
        (0, "2023-02-29", None, "bad_date"),
        (0, "45351", None, "bad_date"),
        (0, 1e30, None, "bad_date"),
        (
            2,
            RawCell(
                't="inlineStr"><is><r><t>Al</t></r><r><t>fa</t></r><rPh><t>guide</t></rPh></is>'
            ),
            "Alfa",
            "ok",
        ),
        (2, RawCell('t="str"><f>A1</f><v>Formula</v>'), "Formula", "ok"),
        (2, "", None, "ok"),
        (3, "12", 12, "ok"),
        (3, RawCell("><v>1.2E3</v>"), 1200, "ok"),
        (3, 2**60 + 1, 2**60 + 1, "ok"),
        (3, 1.5, None, "bad_number"),
        (3, 1e30, None, "bad_number"),
        (5, RawCell('t="e"><v>#N/A</v>'), None, "ok"),
        (5, RawCell("><v>1.5E-3</v>"), 0.0015, "ok"),
        (5, "1.5E-3", None, "bad_number"),
        (5, "1.000,5", None, "bad_number"),
    ]
    sheet = [
        TRADE_HEADER,
        *([*ROW[:col_idx], cell, *ROW[col_idx + 1 :]] for col_idx, cell, _, _ in cases),
    ]
    rows = (
        ingest.ingest_trade_workbooks(
            spark, _write_workbooks(tmp_path, build_workbook(sheet))
        )
        .orderBy("row_no")
        .collect()
    )
    expected = [
        [*ROW[:col_idx], value, *ROW[col_idx + 1 :], status]
        for col_idx, _, value, status in cases
    ]
    assert [list(row[2:]) for row in rows] == expected


def test_large_sheet_with_reordered_columns_round_trips(spark, tmp_path):
    n_rows = workbooks.ROWS_PER_PART * 2 + 1
    sheet = [["Note", None, *(name.upper() for name in TRADE_HEADER[::-1])], []]
    sheet += [["x", "y", *[*ROW[:3], idx, *ROW[4:]][::-1]] for idx in range(n_rows)]
    date1904_workbook = build_workbook(
        [TRADE_HEADER, [43889, *ROW[1:]]], book_options='<workbookPr date1904="1"/>'
    )
    ingested_df = ingest.ingest_trade_workbooks(
        spark,
        _write_workbooks(tmp_path, build_workbook(sheet, False), date1904_workbook),
    )
    expected = [
        (0, idx + 3, *ROW[:3], idx, *ROW[4:], "ok") for idx in range(n_rows)
    ] + [(1, 2, *ROW, "ok")]
    assert sorted(map(tuple, ingested_df.collect())) == expected


def test_validates_headers(spark, tmp_path):
    names = [name.replace(" ", "_") for name in TRADE_HEADER]
    # Synthetic files; all but the first are intentionally malformed.
    cases = {
        build_workbook([["Obs Gerais", None, *map(str.title, TRADE_HEADER)]]): (
            ["obs_gerais", *names],
            [],
            [],
            "ok",
        ),
        build_workbook([[*TRADE_HEADER[2:], "SELLER_ID"]]): (
            [*names[2:], "seller_id"],
            ["date", "time"],
            ["seller_id"],
            "bad_header",
        ),
        build_workbook([[], TRADE_HEADER]): ([], sorted(names), [], "bad_header"),
        build_workbook([TRADE_HEADER, ROW], sheet_end="<row"): (
            None,
            None,
            None,
            "unreadable",
        ),
        build_workbook([TRADE_HEADER, [RawCell('t="s"><v>99</v>')]]): (
            None,
            None,
            None,
            "unreadable",
        ),
        build_workbook([TRADE_HEADER])[:-30]: (None, None, None, "unreadable"),
        b"": (None, None, None, "unreadable"),
    }
    results = (
        ingest.check_workbook_headers(spark, _write_workbooks(tmp_path, *cases))
        .orderBy("file_id")
        .collect()
    )
    assert [tuple(row[1:]) for row in results] == list(cases.values())


def test_corrupt_bytes_raise_only_handled_errors():
    # Corrupt a synthetic workbook at each byte offset in turn.
    content = build_workbook([TRADE_HEADER, ROW])
    for offset, byte in itertools.product(range(len(content)), (0, 1, 12, 14, 255)):
        with contextlib.suppress(*xlsx.DAMAGE):
            xlsx.read_first_sheet(
                content[:offset] + bytes([byte]) + content[offset + 1 :]
            )


def test_invalid_input_is_quarantined_and_reruns_ingest_only_new_files(
    spark, odd_dir, tmp_path
):
    files_df = read_table(spark, odd_dir, "workbooks")
    store = Store(spark, str(tmp_path))
    for batch_df in (files_df.filter("file_id < 4"), files_df, files_df):
        ingest_workbooks(batch_df, store)
    assert store.read("trades").count() == sum(
        row["status"] == "ok" for row in _expected_workbook_rows(odd_dir, "trades")
    )
    rejected = sorted(
        (row.file_id, row.reason) for row in store.read("rejected_files").collect()
    )
    assert rejected == [(2, "unreadable"), (7, "bad_header"), (9, "unreadable")]
    quarantined = sorted(
        (row.row_no, row.reason, row.cell_texts[-1])
        for row in store.read("trades_quarantine").collect()
    )
    assert quarantined == [(252, "bad_date", "Alfa"), (253, "bad_number", "1.5")]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_workbook_and_table_inputs_produce_same_results(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    valid_rows = (
        [
            row
            for row in _expected_workbook_rows(data_dir, kind)
            if row["status"] == "ok"
        ]
        for kind in ("trades", "market")
    )
    trades, quotes = (
        [{**row, id_col: row["file_id"] * 10_000 + row["row_no"]} for row in rows]
        for rows, id_col in zip(valid_rows, ("txn_id", "quote_id"), strict=True)
    )
    other_tables = {
        name: collect_rows(run_sql(data_dir, f"FROM {name}"))
        for name in ("fx_quotes", "saved_models", "model_trees")
    }
    tables_dir = write_tables(
        tmp_path, trades=trades, market_quotes=quotes, **other_tables
    )

    merged_df = ingest.merge_workbooks(spark, data_dir)
    id_exprs = (
        "file_id * 10000 + row_no AS txn_id",
        "quote_file_id * 10000 + quote_row_no AS quote_id",
    )
    assert_same_rows(
        merged_df.selectExpr(*id_exprs, *merged_df.columns[4:]),
        run_sql(tables_dir, get_query_sql("enrich_transactions")),
    )
    predictions_df = forecast.predict_from_workbooks(spark, data_dir)
    assert_same_rows(
        predictions_df, run_sql(tables_dir, get_query_sql("predict_future_date"))
    )


def test_updated_file_replaces_previously_ingested_rows(spark, tmp_path):
    (tmp_path / "market.xlsx").write_bytes(
        build_workbook([MARKET_HEADER, [DAY, "B", *ROW[8:], "X", "Y", "soy", 1, 2]])
    )
    for n_rows in (1, 3):
        (tmp_path / "trades.xlsx").write_bytes(
            build_workbook([TRADE_HEADER, *[ROW] * n_rows])
        )
        trades_df, market_df = (
            read_workbook_files(spark, f"{tmp_path}/{kind}.xlsx", kind)
            for kind in ("trades", "market")
        )
        history = workbook_history(
            trades_df.union(market_df), Store(spark, f"{tmp_path}/store")
        )
        assert [row.cbot for row in merged_rows(history).collect()] == [2] * n_rows


def test_csv_ingest_is_idempotent_and_quarantine_preserves_raw_text(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        rows = (
            ingest.ingest_trade_csv(spark, odd_dir, str(tmp_path))
            .orderBy("line_id", ascending=False)
            .collect()
        )
    statuses = (
        ["ok"] * 3
        + ["bad_fields", "ok"]
        + ["bad_date"] * 2
        + ["bad_number"] * 3
        + ["bad_fields"] * 4
        + ["ok"]
    )
    assert [row.status for row in rows] == statuses
    assert tuple(rows[2])[1:-1] == (
        date(2024, 9, 1),
        None,
        'a, "b"',
        1,
        2,
        3,
        4,
        " soy ",
        'Sor"riso',
        '"',
    )
    quarantined = (
        Store(spark, str(tmp_path))
        .read("csv_trades_quarantine")
        .filter("line_no = 6")
        .collect()
    )
    assert [(row.line_text, row.reason) for row in quarantined] == [(" ", "bad_fields")]


def test_normalizes_case_and_spaces_in_column_names(spark, odd_dir):
    trades_df, quotes_df = (
        spark.read.parquet(f"{odd_dir}/{name}.parquet")
        for name in ("trades", "market_quotes")
    )
    uppercase_df = trades_df.toDF(
        *(name.upper().replace("_", " ") for name in trades_df.columns)
    )
    assert_same_rows(
        History.of(uppercase_df, quotes_df).trades, read_table(spark, odd_dir, "trades")
    )
    with pytest.raises(
        SchemaError, match="market_quotes lacks the column.* origin_state"
    ):
        History.of(trades_df, quotes_df.drop("origin_state"))
    with pytest.raises(SchemaError, match="price more than once"):
        History.of(trades_df.selectExpr("*", "1 AS PRICE"), quotes_df)


def test_converts_timestamps_to_utc_regardless_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/Sao_Paulo")
    poll_df = spark.sql(
        "SELECT 1 poll_id, TIMESTAMP '2024-03-01 01:30:00.25Z' ts, 200 http_status, '' payload"
    )
    assert conform_to_schema(poll_df, "fx_quotes").first().ts == datetime(
        2024, 3, 1, 1, 30, 0, 250_000
    )
