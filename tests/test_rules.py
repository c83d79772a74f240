"""Tests for business rules, using small inputs and hand-calculated expected values."""

from datetime import date, datetime

import pytest

from salecast.operators.fx import with_bids
from salecast.queries import companies, evaluation, forecast, market
from tests.support.tables import one_split_model, quote, trade, write_tables

VALID_PAYLOAD = '{"USDBRL":{"bid":"5.25"}}'
# Synthetic FX rate API responses, many deliberately malformed, mapped to the expected bid.
PAYLOADS = {
    VALID_PAYLOAD: 5.25,
    f" \n{VALID_PAYLOAD}\r\n": 5.25,
    '{"USDBRL":{"bid":5.25e1},"EURBRL":[1,{"bid":2}]}': 52.5,
    '{"USDBRL":{"bid":5}}': 5.0,
    '{"USDBRL":{"ask":"1","bid":"5.25","ask":"2"}}': 5.25,
    '{"USDBRL":{"bid":"5.25"},"seal":{"a":1}}': 5.25,
    f"{VALID_PAYLOAD}] <html>": None,
    f'{VALID_PAYLOAD},{{"seal":"0"}}]': None,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": None,
    f"{VALID_PAYLOAD} x": None,
    f"[{VALID_PAYLOAD}]": None,
    VALID_PAYLOAD[:-1]: None,
    VALID_PAYLOAD.lower(): None,
    VALID_PAYLOAD.replace('"', "'"): None,
    '{"USDBRL":{"bid":"5.25",}}': None,
    '{"USDBRL":{"bid":"5.25","ask":}}': None,
    '{"USDBRL":{"bid":"5.25"},"x":[1,,2]}': None,
    '{"USDBRL":{"bid":"5.25"},"x":NaN}': None,
    '{"USDBRL":{"bid":"5,25"}}': None,
    '{"USDBRL":{"bid":"5e1"}}': None,
    '{"USDBRL":{"bid":true}}': None,
    '{"USDBRL":{"bid":null}}': None,
    '{"USDBRL":{"bid":[5]}}': None,
    '{"USDBRL":"5.25"}': None,
    "": None,
    None: None,
}


def day(day_of_month):
    return date(2024, 1, day_of_month)


def score(run_id, score_date, probability, fold=None, company="A", hour=0):
    row = {
        "run_id": run_id,
        "fold": fold,
        "score_date": score_date,
        "company": company,
        "probability": probability,
    }
    return {**row, "scored_at": datetime(2024, 2, 1, hour)}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns a set of row tuples with rounded floats."""

    def run_query(query, **tables):
        rows = query(
            spark, write_tables(tmp_path, **{"market_quotes": [], **tables})
        ).collect()
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query


def test_bid_is_parsed_only_from_successful_polls_with_valid_json(spark):
    polls = [(status, payload) for payload in PAYLOADS for status in (399, 400, None)]
    rows = with_bids(
        spark.createDataFrame(polls, "http_status int, payload string")
    ).collect()
    assert {row.payload: row.bid for row in rows if row.http_status == 399} == PAYLOADS
    assert {row.bid for row in rows if row.http_status != 399} == {None}


def test_fx_conversion_uses_latest_valid_rate_as_of_quote_date(run):
    responses = [
        (2, 9, '{"USDBRL":{"bid":4}}'),
        (2, 23, VALID_PAYLOAD),
        (3, 9, "{"),
        (5, 0, '{"USDBRL":{"bid":6}}'),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "ts": datetime(2024, 1, day_no, hour),
            "http_status": 200,
            "payload": payload,
        }
        for poll_id, (day_no, hour, payload) in enumerate(responses)
    ]
    quotes = [quote(day_no, day(day_no)) for day_no in (1, 2, 4, 9)] + [quote(0, None)]
    assert run(market.fx_convert_by_day, market_quotes=quotes, fx_quotes=polls) == {
        (0, None, None, 5, 50),
        (1, day(1), None, 5, 50),
        (2, day(2), 1, 5.25, 52.5),
        (4, day(4), 1, 5.25, 52.5),
        (9, day(9), 3, 6, 60),
    }


def test_tree_split_routes_threshold_value_to_upper_branch_and_null_to_missing_branch(
    run,
):
    trades = [
        trade(1, day(1), amount=4.5),
        trade(2, day(2), amount=5.0),
        trade(3, day(4), "B"),
    ]
    assert run(
        forecast.score_history, trades=trades, **one_split_model("amount:A", 5.0)
    ) == {
        (day(1), "A", 0.25, 0),
        (day(2), "A", 0.75, 1),
        (day(3), "A", 0.9, 1),
        (day(4), "A", 0.9, 1),
    }


def test_chained_forecast_includes_synthetic_days_from_previous_steps(run):
    actual = run(
        forecast.forecast_week_chained,
        trades=[trade(1, day(1))],
        **one_split_model("sale_freq_7:A", 4.0),
    )
    assert actual == {
        (step, day(1 + step), "A", 25 if step < 3 else 75) for step in range(1, 8)
    }


def test_threshold_tuned_on_validation_scores_is_inclusive(run):
    trades = [trade(1, day(1)), trade(2, day(3)), trade(3, day(4), amount=0.0)]
    log = [
        score(1, day(1), 0.3, fold=1),
        score(1, day(2), 0.1, fold=1),
        score(1, day(3), 0.3),
        score(1, day(4), 0.5),
    ]
    assert run(evaluation.apply_tuned_thresholds, trades=trades, score_log=log) == {
        (1, "default", 0, 0, 1, 0, 0, 0),
        (1, "tuned", 1, 1, 0, 0.5, 1, 0.666667),
    }


def test_latest_run_overwrites_all_predictions_for_date(run):
    log = [
        score(9, day(1), 0.1),
        score(9, day(1), 0.2, company="B"),
        score(2, day(1), 0.3, hour=5),
    ]
    log += [
        score(3, day(1), 0.4, fold=1, hour=9),
        score(4, day(2), 0.5),
        score(5, day(2), 0.6),
        score(5, day(2), 0.6),
    ]
    assert run(
        evaluation.write_predictions, trades=[trade(1, day(1))], score_log=log
    ) == {
        ("A", 30, day(1), "historical"),
        ("A", 60, day(2), "future"),
    }


def test_calibration_groups_scores_into_ten_equal_width_bins(run):
    trades = [trade(1, day(1)), trade(2, day(3), amount=-1.0)]
    log = [
        score(1, day(1), 0.9),
        score(1, day(2), 1.0),
        score(1, day(3), 0.2),
        score(1, day(4), 0.2),
    ]
    assert run(evaluation.score_calibration, trades=trades, score_log=log) == {
        ("A", 9, 2, 0.95, 0.5, 0.505),
        ("A", 2, 1, 0.2, 0, 0.04),
    }


def test_seller_recency_is_measured_in_market_trading_days(run):
    rows = [
        (1, 7, 6.0),
        (5, 7, 2.0),
        (5, 7, 4.0),
        (5, 8, -3.0),
        (20, None, 1.0),
        (20, 7, None),
    ]
    trades = [
        trade(i, day(day_no), "A", amount, seller_id=seller)
        for i, (day_no, seller, amount) in enumerate(rows)
    ]
    assert run(companies.seller_activity_snapshot, trades=trades) == {
        (7, day(5), 1, 1, 2, 4),
        (8, None, -1, 0, 0, -3),
    }


def test_resent_trades_counts_exact_duplicates_after_first_occurrence(run):
    trades = [
        trade(i, day(1), amount=amount)
        for i, amount in enumerate([2.0, 2.0, 2.0, 3.0, None, float("nan")])
    ]
    assert run(
        market.resent_trades, trades=[*trades, trade(9, day(2), amount=2.0)]
    ) == {(day(1), "A", 3, 4)}
