"""Tests for jobs that read a stored merged table, tables with spreadsheet headers, or workbooks."""

from datetime import date, datetime

import pytest

from salecast import History, SavedModels, Store, merged_rows, predict
from salecast.cli import main
from salecast.errors import SchemaError
from salecast.plans import merged
from salecast.queries import features, training
from salecast.queries.catalog import QUERIES, get_query_sql
from salecast.queries.shared_sql import MERGED, JOIN_CONDITION
from tests.support.tables import assert_same_rows, run_sql, write_tables
from tests.support.xlsx import MARKET_HEADER, TRADE_HEADER, build_workbook


@pytest.mark.parametrize("job", ["refresh_merged_table", "stream_enrich_trades"])
def test_features_from_merged_table_match_features_from_source_tables(
    spark, odd_dir, tmp_path, job
):
    QUERIES[job](spark, odd_dir, f"{tmp_path}/merged")
    feature_table = merged.features_from_merged(
        spark, f"{tmp_path}/merged", f"{tmp_path}/out"
    )
    assert_same_rows(
        feature_table.long(), run_sql(odd_dir, get_query_sql("build_features"))
    )
    assert len(Store(spark, f"{tmp_path}/out").newest("features").columns) == 2 + len(
        feature_table.names
    )


def test_features_from_merged_workbooks(spark, odd_dir, tmp_path):
    features_df = features.features_from_merged_table(spark, odd_dir, str(tmp_path))
    merged_ctes = f"""
        merged AS (
            SELECT *, (file_id, row_no) AS txn_id, (quote_file_id, quote_row_no) AS quote_id
            FROM '{tmp_path}/merged_sheets/*/*/*.parquet'
        ), trades AS (FROM merged)"""
    assert_same_rows(
        features_df,
        run_sql(tmp_path, get_query_sql("build_features").replace(MERGED, merged_ctes)),
    )


def test_predicts_future_date_from_merged_rows(spark, odd_dir):
    history = History.of_merged(merged_rows(History.read(spark, odd_dir)))
    predictions = predict(
        history, SavedModels(spark, odd_dir), history.activity.calendar.ahead()
    )
    assert_same_rows(
        predictions, run_sql(odd_dir, get_query_sql("predict_future_date"))
    )


def test_schema_error_lists_missing_columns(spark, odd_dir):
    history = History.read(spark, odd_dir)
    with pytest.raises(
        SchemaError, match=r"merged table lacks the column\(s\) quote_id, cbot;"
    ):
        History.of_merged(merged_rows(history).drop("cbot", "quote_id"))
    with pytest.raises(SchemaError, match=r"market sheet lacks the column\(s\) date;"):
        History.of_sheets(history.trades, history.quotes.drop("quote_date"))


def test_trains_on_valid_rows_of_csv_exports(spark, small_dir, tmp_path):
    class_stats = training.train_from_sheet_tables(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    expected_sql = f"""
        WITH days AS (
            SELECT t.company, amount > 0 AS sale, trade_date - min(trade_date) OVER () AS day_no,
                   (max(trade_date) OVER () - min(trade_date) OVER () + 1) * 4 // 5 AS n_train
            FROM ({get_query_sql("ingest_trade_csv")}) t LEFT JOIN market_quotes q ON {JOIN_CONDITION}
            WHERE status = 'ok' AND trade_date IS NOT NULL
        )
        SELECT company, count(*) AS n_merged,
               count(DISTINCT day_no) FILTER (sale AND day_no < n_train) AS train_sale_days,
               count(DISTINCT day_no) FILTER (sale AND day_no >= n_train) AS test_sale_days
        FROM days WHERE company IS NOT NULL GROUP BY company HAVING bool_or(sale)"""
    assert_same_rows(class_stats.select(range(4)), run_sql(small_dir, expected_sql))
    assert class_stats.column_names[4:] == ["threshold", "tp", "fp", "fn"]
    assert (
        class_stats.to_pandas()
        .eval("tp + fn == test_sale_days and 0 <= threshold <= 1")
        .all()
    )
    assert SavedModels(spark, f"{tmp_path}/models").latest.companies == sorted(
        class_stats["company"].to_pylist()
    )


def test_features_from_csv_files_with_sheet_headers(spark, tmp_path):
    trades = [
        "2024-01-01,10:00:00,A,1,2,30,4,soy,Sorriso,MT",
        '2024-01-02,11:00:00,"B, Ltd",1,2,30,5,soy,Sinop,MT',
    ]
    quotes = [
        f"2024-01-01,M,Sorriso,MT,{city},SP,soy,28,10" for city in ("Santos", "Itu")
    ]
    (tmp_path / "trades.csv").write_text(
        "\n".join([",".join(TRADE_HEADER).title(), *trades])
    )
    (tmp_path / "market.csv").write_text(
        "\n".join([",".join(MARKET_HEADER).upper(), *quotes])
    )
    csv_args = ["--csv", f"{tmp_path}/trades.csv", f"{tmp_path}/market.csv"]
    assert main(["features", *csv_args, "--output", f"{tmp_path}/out"]) == 0
    features_df = Store(spark, f"{tmp_path}/out").newest("features")
    daily_rows = features_df.select(
        "trade_date", "sellers", "total_amount", "avg_spread"
    ).collect()
    assert sorted(daily_rows) == [
        (date(2024, 1, 1), ["A"], 8, 20),
        (date(2024, 1, 2), ["B, Ltd"], 5, None),
    ]


def test_product_selection_ignores_undated_workbook_rows(spark, tmp_path):
    def make_row(day, product):
        return [day, "10:00:00", "A", 1, 2, 30.0, 4.0, product, "Sorriso", "MT"]

    rows = [make_row(f"2024-01-{day + 10}", "abcde"[day % 5]) for day in range(10)] + [
        make_row(None, "undated")
    ] * 3
    content = build_workbook([TRADE_HEADER, *rows])
    file = {
        "file_id": 1,
        "file_path": "t",
        "kind": "trades",
        "received_at": datetime(2024, 2, 1),
        "content": content,
    }
    training.train_from_workbooks(
        spark, write_tables(tmp_path, workbooks=[file]), f"{tmp_path}/out"
    )
    assert SavedModels(spark, f"{tmp_path}/out/models").latest.products == list("abcde")
