"""Tests for feature table invariants."""

import re
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from salecast import History, Store, build_features, lagged_features
from salecast.errors import DateError
from salecast.functions.names import column_names, feature_names
from salecast.operators.future import extend_to_dates
from salecast.queries import companies, features, forecast
from tests.support.odd_tables import DAYS
from tests.support.tables import (
    assert_same_rows,
    one_split_model,
    collect_rows,
    trade,
    write_tables,
)


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return History.read(spark, odd_dir)


@pytest.fixture(scope="module")
def whole(history):
    return build_features(history).stored()


@pytest.mark.parametrize(
    "between",
    [
        (DAYS[0], DAYS[0]),
        (DAYS[3] - timedelta(1), DAYS[3] - timedelta(1)),
        (DAYS[20], DAYS[26]),
    ],
    ids=["first day", "day without trades", "middle week"],
)
def test_date_range_features_match_full_table(history, whole, between):
    subset = build_features(history, whole.products, between)
    assert_same_rows(subset.days, whole.days.where(col("trade_date").between(*between)))


def test_lagged_features_do_not_leak_same_day_or_future_data(history):
    cutoff = DAYS[-4]
    on_or_after_cutoff = col("trade_date") >= cutoff
    overrides = {
        "amount": -col("amount"),
        "company": lit("usurper"),
        "product": lit("sand"),
    }
    modified_cols = {
        name: when(on_or_after_cutoff, expr).otherwise(col(name))
        for name, expr in overrides.items()
    }
    trades_df = history.trades.withColumns(modified_cols)
    baseline_df, modified_df = (
        lagged_features(source).long()
        for source in (history, History(trades_df, history.quotes))
    )
    assert_same_rows(
        modified_df.where(col("trade_date") <= cutoff),
        baseline_df.where(col("trade_date") <= cutoff),
    )


def test_first_future_day_carries_forward_last_day_features(history, whole):
    future_df = (
        lagged_features(history, test_share=0, days_ahead=1)
        .long()
        .where(col("trade_date") > DAYS[-1])
    )
    last_day_df = whole.long().where(
        (col("trade_date") == DAYS[-1]) & (col("feature") != "avg_days_to_last")
    )
    expected_df = last_day_df.selectExpr(
        "trade_date + 1 AS trade_date",
        "feature",
        "value + int(feature = 'weekday') AS value",
    )
    assert_same_rows(future_df, expected_df)


def test_stored_wide_table_matches_long_table(spark, odd_dir, whole, tmp_path):
    long_rows = collect_rows(features.build_features(spark, odd_dir, str(tmp_path)))
    wide_by_date = {
        row["trade_date"]: row
        for row in collect_rows(Store(spark, str(tmp_path)).newest("features"))
    }
    columns = dict(zip(whole.names, column_names(whole.names), strict=True))
    assert list(wide_by_date[DAYS[0]]) == ["trade_date", "sellers", *columns.values()]
    assert all(
        wide_by_date[row["trade_date"]][columns[row["feature"]]] == row["value"]
        for row in long_rows
    )


def test_colliding_company_names_get_distinct_columns(spark, odd_dir, tmp_path):
    array_rows = collect_rows(
        companies.company_features_wide(spark, odd_dir, str(tmp_path))
    )
    wide_by_date = {
        row["trade_date"]: row
        for row in collect_rows(Store(spark, str(tmp_path)).newest("company_features"))
    }
    for company, column in {
        "ALFA": "amount__alfa",
        "Alfa": "amount__alfa__2",
        "Alfa ": "amount__alfa__3",
    }.items():
        assert all(
            wide_by_date[row["trade_date"]][column]
            == row["amount"][row["companies"].index(company)]
            for row in array_rows
        )


@given(st.lists(st.text("aA _.2:é") | st.text(), unique=True, max_size=8))
def test_column_names_are_distinct_identifiers(vocabulary):
    names = column_names(feature_names(vocabulary, vocabulary))
    assert len(set(names)) == len(names) == 15 + 7 * len(vocabulary)
    assert all(re.fullmatch("[a-z][a-z0-9_]*", name) for name in names)


def test_extend_to_dates_rejects_date_within_history(history):
    with pytest.raises(DateError, match="not after the last day"):
        extend_to_dates(history, [DAYS[-1]])


def test_results_are_complete_with_high_company_cardinality(spark, tmp_path):
    trades = [trade(idx, date(2024, 1, 1), f"junk {idx}") for idx in range(10_000)]
    trades += [
        trade(10_000, date(2024, 1, 1), "A", 4.0),
        trade(10_001, date(2024, 1, 2), "junk 7", 2.0),
    ]
    data_dir = write_tables(
        tmp_path,
        trades=trades,
        market_quotes=[],
        **one_split_model("total_amount", 10_004.0),
    )

    (prediction,) = forecast.predict_historical_date(
        spark, data_dir, date_text="2024-01-01"
    ).collect()
    assert (prediction.company, prediction.probability_pct) == ("A", pytest.approx(75))
    future = dict(
        features.future_date_features(spark, data_dir)
        .select("feature", "value")
        .collect()
    )
    assert len(future) == 15 + 1 + 6 * 10_001
    assert (
        future["amount:junk 7"],
        future["since_sale:junk 9999"],
        future["avg_amount_7:A"],
    ) == (2, 2, 4)
    lagged = (
        features.lagged_features(spark, data_dir)
        .toPandas()
        .set_index(["trade_date", "feature"])["value"]
    )
    assert len(lagged) == 2 * (14 + 1 + 6 * 10_001)
    assert lagged[date(2024, 1, 2), "amount:junk 9999"] == 1
