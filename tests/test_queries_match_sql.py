"""Check that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salecast.queries.catalog import QUERIES, get_query_sql
from tests.support.tables import assert_matches_sql, quote, trade, write_tables

WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
WITHOUT_DATED_TRADES = [
    "build_features",
    "build_training_set",
    "calendar_rolling_amount",
    "chronological_order",
    "company_features_wide",
    "date_bounds",
    "densify_calendar",
    "extend_to_date",
    "future_date_features",
    "lagged_features",
    "latest_fx_rate",
    "fx_convert_by_day",
    "multilabel_targets",
    "pr_curve",
    "product_mix",
    "seller_activity_snapshot",
    "stream_daily_summary",
    "temporal_split",
    "validate_forecast_requests",
    "write_predictions",
]
CASES = [
    *(("odd_dir", name) for name in WITH_SQL),
    *(("small_dir", name) for name in WITH_SQL),
    *(("undated_dir", name) for name in WITHOUT_DATED_TRADES),
]


@pytest.fixture(scope="module")
def undated_dir(tmp_path_factory):
    requests = [{"request_id": 1, "date_text": "2024-01-01"}]
    tables = {
        "trades": [trade(1, None)],
        "market_quotes": [quote(1, None)],
        "forecast_requests": requests,
    }
    return write_tables(
        tmp_path_factory.mktemp("undated"), fx_quotes=[], score_log=[], **tables
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is a series of small Spark jobs that leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data_fixture, name): pool.submit(
            assert_matches_sql, spark, request.getfixturevalue(data_fixture), name
        )
        for data_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
