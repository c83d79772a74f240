"""Tests for the scoring job, its output files and the CLI."""

import csv
from datetime import date

import pytest

from salecast import History, SavedModels, Store, predict
from salecast.cli import main
from salecast.errors import DateError, ModelNotFoundError
from salecast.operators.replay import replayed_features
from salecast.plans.forecast import parse_target_date
from salecast.queries import forecast
from salecast.queries.catalog import QUERIES, get_query_sql
from salecast.queries.shared_sql import (
    CALENDAR,
    LATEST_MODEL,
    MERGED,
    PROBABILITIES,
    SALES,
)
from salecast.sources.predictions import read_predictions, write_predictions
from tests.support.odd_tables import COMPANIES
from tests.support.tables import assert_same_rows, collect_rows, run_sql, write_tables


@pytest.mark.parametrize(
    "text",
    ["", "2024-2-3", "20240203", "2023-02-29", "03/02/2024", "2024-02-03 10:00:00"],
)
def test_rejects_malformed_date(text):
    with pytest.raises(DateError, match="YYYY-MM-DD"):
        parse_target_date(text)


def test_rejects_date_before_history_and_reports_range(spark, odd_dir):
    with pytest.raises(DateError, match="from 2024-09-01 to 2024-10-15"):
        forecast.predict_historical_date(spark, odd_dir, date_text="2024-08-31")


def test_scoring_requires_published_model(spark, tmp_path):
    (tmp_path / "stopped" / "saved_models.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(ModelNotFoundError, match="Train one first"):
        forecast.load_latest_model(spark, f"{tmp_path}/stopped")
    with pytest.raises(ModelNotFoundError, match="Train one first"):
        forecast.load_latest_model(spark, str(tmp_path))
    with pytest.raises(ModelNotFoundError, match="starts with 'model_'"):
        forecast.load_latest_model(
            spark, write_tables(tmp_path, saved_models=[{"model_name": "modelX2024"}])
        )


@pytest.mark.parametrize(
    "day",
    [date(2024, 9, 4), date(2028, 2, 29)],
    ids=["day without trades", "distant future"],
)
def test_single_date_prediction_matches_full_rebuild(spark, odd_dir, day):
    expected_sql = f"SELECT * EXCLUDE (request_id) FROM ({get_query_sql('serve_forecast_requests')}) WHERE target_date = '{day}'"
    assert_same_rows(
        predict(History.read(spark, odd_dir), SavedModels(spark, odd_dir), day),
        run_sql(odd_dir, expected_sql),
    )


@pytest.mark.parametrize(
    "query", [forecast.predict_future_date, forecast.predict_from_workbooks]
)
def test_fails_fast_on_invalid_date_or_missing_model(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, workbooks=[])
    with pytest.raises(DateError):
        query(spark, data_dir, f"{tmp_path}/out", "tomorrow")
    with pytest.raises(ModelNotFoundError):
        query(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_replayed_forecasts_match_point_in_time_rebuild(spark, odd_dir, tmp_path):
    expected_sql = f"""
        WITH RECURSIVE {MERGED}, {CALENDAR}, {SALES}, {LATEST_MODEL},
        targets AS (SELECT day_no AS scenario, trade_date FROM calendar WHERE day_no > 0),
        known AS (SELECT scenario, m.* FROM targets t JOIN merged m ON m.trade_date < t.trade_date),
        last_rows AS (
            FROM known
            QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY trade_date DESC, txn_id DESC, quote_id DESC) = 1
        ),
        history AS (
            FROM known UNION ALL
            SELECT l.* REPLACE (t.trade_date AS trade_date) FROM last_rows l JOIN targets t ON l.scenario = t.scenario
        ), {PROBABILITIES}
        SELECT p.trade_date AS target_date, p.company, l.trade_date AS last_known_date, probability,
               (s.company IS NOT NULL)::INT AS label
        FROM probabilities p JOIN last_rows l USING (scenario)
        LEFT JOIN sales s ON s.trade_date = p.trade_date AND s.company = p.company"""
    replayed_rows = collect_rows(
        forecast.replay_future_forecasts(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(replayed_rows, run_sql(odd_dir, expected_sql))
    (metrics,) = Store(spark, str(tmp_path)).newest("replay_metrics").collect()
    assert metrics.tp == sum(
        row["label"] and row["probability"] > 0.5 for row in replayed_rows
    )

    model = SavedModels(spark, odd_dir).latest
    features_sql = (
        expected_sql.partition("SELECT p.trade_date")[0]
        + "SELECT trade_date, feature, value FROM features"
    )
    features_sql += " JOIN targets USING (scenario, trade_date) WHERE value IS NOT NULL"
    companies = [
        row["company"]
        for row in collect_rows(run_sql(odd_dir, get_query_sql("company_vocabulary")))
    ]
    features = replayed_features(
        History.read(spark, odd_dir), model.products, companies
    )
    assert_same_rows(features.long().dropna(), run_sql(odd_dir, features_sql))


def test_rejected_requests_are_stored_with_reason(spark, odd_dir, tmp_path):
    forecast.serve_forecast_requests(spark, odd_dir, str(tmp_path))
    expected_sql = f"""
        SELECT request_id, status AS reason FROM ({get_query_sql("validate_forecast_requests")})
        WHERE status IN ('bad_format', 'unavailable')"""
    rejected_df = Store(spark, str(tmp_path)).newest("unanswered")
    assert_same_rows(
        rejected_df.select("request_id", "reason"), run_sql(odd_dir, expected_sql)
    )


def test_rerun_overwrites_only_its_date_partitions_and_preserves_text(spark, tmp_path):
    def write(rows):
        schema = "company string, probability_pct double, target_date date, kind string"
        write_predictions(spark.createDataFrame(rows, schema), str(tmp_path))

    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    companies = [*COMPANIES, " x ", "#1", "cr\r\nlf", '""']
    unchanged_rows = [
        (company, 100 / 3, first_date, "historical") for company in companies
    ]
    write([*unchanged_rows, ("replaced", 1.0, second_date, "future")])
    write([("new", None, second_date, "future")])
    assert sorted(
        map(tuple, read_predictions(spark, str(tmp_path)).collect())
    ) == sorted([*unchanged_rows, ("new", None, second_date, "future")])
    (csv_path,) = tmp_path.glob(f"date={first_date}/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["company"] for row in csv.DictReader(csv_file)] == sorted(companies)


def test_cli_trains_and_predicts_from_xlsx_files(spark, odd_dir, tmp_path, capsys):
    for file in collect_rows(
        run_sql(odd_dir, "FROM workbooks WHERE file_id IN (0, 8)")
    ):
        (tmp_path / f"{file['kind']}.xlsx").write_bytes(file["content"])
    common_args = [
        "--xlsx",
        f"{tmp_path}/trades.xlsx",
        f"{tmp_path}/market.xlsx",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["predict", "2024-10-20", *common_args]) == 1
    assert "Train one first" in capsys.readouterr().err
    assert main(["train", "--trees", "3", "--folds", "2", *common_args]) == 0
    assert main(["predict", "2024-10-20", "--until", "2024-10-21", *common_args]) == 0
    assert "holdout" in capsys.readouterr().out
    partitions = sorted(
        file.parent.name for file in tmp_path.glob("out/predictions/*/*.csv")
    )
    assert partitions == ["date=2024-10-20", "date=2024-10-21"]


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(["query", "product_mix", "--data", odd_dir, "--result", f"{tmp_path}/mix"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mix"),
        run_sql(odd_dir, get_query_sql("product_mix")),
    )
