"""Check against hand-calculated values to catch bugs shared by the code and its reference SQL."""

from datetime import date, timedelta

import pytest

from salecast import History, build_features, merged_rows
from salecast.errors import HistoryError
from salecast.operators.calendar import Calendar, Fold
from salecast.operators.rolling import rolling_amounts
from salecast.plans.backtest import build_quarterly_folds
from tests.support.tables import quote, collect_rows, trade, write_tables

FRIDAY, SATURDAY, SUNDAY, MONDAY = (date(2024, 11, day) for day in (1, 2, 3, 4))
CORN = {"product": "corn", "origin_city": "Cascavel", "origin_state": "PR"}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    trades = [
        trade(1, FRIDAY, "A", 10, price=100),
        trade(2, FRIDAY, "B", 20, price=60, **CORN),
        trade(3, SATURDAY, "A", 30, price=110),
        trade(4, SATURDAY, "B", 0, price=62, **CORN),
        trade(5, MONDAY, "B", 40, price=64, **CORN),
        trade(6, MONDAY, "C", 10, price=120),
    ]
    quotes = [
        quote(1, FRIDAY, "Santos", 10),
        quote(2, FRIDAY, "Paranagua", 10),
        quote(3, SATURDAY, "Santos", 11),
        quote(4, MONDAY, "Paranagua", 4, **CORN),
    ]
    return History.read(
        spark,
        write_tables(
            tmp_path_factory.mktemp("worked"), trades=trades, market_quotes=quotes
        ),
    )


@pytest.fixture(scope="module")
def table(history):
    return build_features(history).stored()


@pytest.fixture(scope="module")
def wide(table):
    return {row["trade_date"]: row for row in collect_rows(table.wide())}


def test_join_returns_one_row_per_matching_quote_and_keeps_unmatched_trades(history):
    pairs = {(row.txn_id, row.quote_id) for row in merged_rows(history).collect()}
    assert pairs == {(1, 1), (1, 2), (2, None), (3, 3), (4, None), (5, 4), (6, None)}


@pytest.mark.parametrize(
    ("column", "expected"),
    {
        "total_amount": (40, 30, 50),
        "avg_price": (86.666667, 86, 92),
        "n_products": (2, 2, 2),
        "n_trades": (3, 2, 2),
        "weekday": (4, 5, 0),
        "quarter": (4, 4, 4),
        "share__soy": (0.666667, 0.5, 0.5),
        "avg_spread": (90, 99, 60),
        "n_routes": (3, 2, 2),
        "avg_amount": (13.333333, 15, 25),
        "avg_mean_30": (13.333333, 13.333333, 15),
        "avg_std_30": (0, 12.844571, 10),
        "avg_days_to_last": (1.666667, 1, 0),
        "amount__a": (20, 30, None),
        "amount__b": (20, 0, 40),
        "sold_prev__b": (0, 1, 0),
        "since_sale__a": (0, 0, 1),
        "since_sale__c": (-1, -1, 0),
        "sale_freq_7__b": (1, 1, 2),
        "avg_amount_7__a": (20, 25, 25),
        "avg_amount_7__b": (20, 10, 20),
        "dominant__a": (0, 1, 0),
        "dominant__b": (0, 0, 1),
    }.items(),
)
def test_feature_values(wide, column, expected):
    assert tuple(
        wide[day][column] for day in (FRIDAY, SATURDAY, MONDAY)
    ) == pytest.approx(expected, abs=1e-6)


def test_day_without_trades_has_no_sellers_and_null_features(wide):
    assert [wide[day]["sellers"] for day in sorted(wide)] == [
        ["A", "B"],
        ["A"],
        [],
        ["B", "C"],
    ]
    assert list(wide[SUNDAY].values())[2:] == [None] * (15 + 2 + 6 * 3)


def test_training_set_metadata_includes_feature_and_label_names(table):
    training_df = table.training_set()
    assert training_df.schema["features"].metadata["names"] == table.names
    assert training_df.schema["labels"].metadata["names"] == ["A", "B", "C"]
    assert tuple(table.layout().first()) == (table.names, ["A", "B", "C"])
    daily_labels = [
        (row.split, row.labels) for row in training_df.orderBy("trade_date").collect()
    ]
    assert daily_labels == [
        ("train", [1, 1, 0]),
        ("train", [1, 0, 0]),
        ("train", [0, 0, 0]),
        ("test", [0, 1, 1]),
    ]


def test_rolling_window_boundaries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trades=[trade(n, FRIDAY, "A", n) for n in range(1, 36)],
        market_quotes=[],
    )
    rows_by_id = {
        row.txn_id: row
        for row in rolling_amounts(History.read(spark, data_dir)).collect()
    }
    expected = {
        1: (1, 1, 0, 1),
        8: (36, 4.5, 2.449490, 5),
        30: (465, 15.5, 8.803408, 27),
        35: (615, 20.5, 8.803408, 32),
    }
    for txn_id, expected_stats in expected.items():
        row = rows_by_id[txn_id]
        assert (row.sum_30, row.mean_30, row.std_30, row.mean_7) == pytest.approx(
            expected_stats, abs=1e-6
        )
    assert [rows_by_id[txn_id].trend for txn_id in range(1, 9)] == [0] * 7 + [0.5]


def test_holdout_and_folds():
    calendar = Calendar((date(1995, 1, 2), date(2001, 11, 4)))
    assert calendar.holdout().train_end == date(2000, 6, 23)
    folds = calendar.folds()
    assert [(fold.train_end - calendar.first).days for fold in folds] == [
        334,
        667,
        1000,
        1333,
        1666,
    ]
    assert {(fold.end - fold.train_end).days for fold in folds} == {333}


def test_cross_validation_requires_more_training_days_than_folds():
    assert len(Calendar((FRIDAY, FRIDAY + timedelta(7))).folds()) == 5
    with pytest.raises(HistoryError, match="but there are 5"):
        Calendar((FRIDAY, FRIDAY + timedelta(6))).folds()
    with pytest.raises(HistoryError, match="no dated trades"):
        Calendar(()).folds()


def test_refits_at_start_of_holdout_and_each_quarter():
    folds = build_quarterly_folds(Fold(0, date(2023, 12, 30), date(2024, 7, 1)))
    assert [fold.train_end for fold in folds] == [
        date(2023, 12, 30),
        date(2024, 1, 1),
        date(2024, 4, 1),
    ]
    assert folds[-1].end == date(2024, 7, 1)
