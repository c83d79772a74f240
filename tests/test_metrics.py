"""Tests for threshold selection, evaluation metrics and approximate queries."""

import json
from datetime import timedelta

import numpy as np
import pytest

from salecast.learning.saved import importance_summary
from salecast.operators import metrics
from salecast.queries import daily, evaluation
from salecast.queries.shared_sql import MERGED, SCORES
from tests.support.tables import collect_rows, run_sql

CASES = {
    "plain": ([(0.1, 0), (0.35, 1), (0.4, 0), (0.8, 1)], 0.35, 0.8),
    "tied": ([(0.3, 1), (0.5, 0), (0.7, 0), (0.9, 1)], 0.3, 2 / 3),
    "no positives": ([(0.2, 0), (0.6, 0)], 0.2, 0),
    "repeated score": ([(0.2, 0), (0.6, 0), (0.6, 1)], 0.6, 2 / 3),
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (company, *pair) for company, (pairs, _, _) in CASES.items() for pair in pairs
    ]
    return spark.createDataFrame(rows, "company string, probability double, label int")


@pytest.mark.parametrize("curve", [metrics.pr_curve, metrics.pooled_pr_curve])
def test_best_f1_thresholds(scores, curve):
    best = metrics.best_f1_thresholds(curve(scores, "company"), "company").collect()
    assert {row.company: (row.threshold, row.f1) for row in best} == {
        company: pytest.approx(case[1:]) for company, case in CASES.items()
    }


def test_default_threshold_predicts_no_sale_at_exactly_one_half(scores):
    (micro_avg,) = metrics.micro_metrics(metrics.apply_thresholds(scores)).collect()
    assert tuple(micro_avg) == pytest.approx((13, 3, 3, 2, 0.5, 0.6, 6 / 11))


def test_importance_summary_uses_population_stddev(spark):
    gains = spark.createDataFrame(
        [(1, "f", gain) for gain in (0.0, 3.0, 9.0)],
        ["model_id", "feature", "importance"],
    )
    assert tuple(importance_summary(gains).first())[2:] == pytest.approx(
        (4, 3.741657, 9, 1)
    )


def test_thresholds_are_written_as_single_json_document(spark, odd_dir, tmp_path):
    thresholds = collect_rows(
        evaluation.best_f1_thresholds(spark, odd_dir, str(tmp_path))
    )
    (file,) = tmp_path.glob("thresholds/*/*.json")
    assert json.loads(file.read_text()) == {"thresholds": thresholds}


def _assert_near_best(threshold_rows, scores_pdf):
    assert {row["company"] for row in threshold_rows} == set(scores_pdf["company"])
    for row in threshold_rows:
        group = scores_pdf[scores_pdf["company"] == row["company"]]
        all_scores, positive_scores = np.sort(group["probability"]), np.sort(
            group["probability"][group["label"] == 1]
        )
        candidates = np.append(all_scores, row["threshold"])
        tp, n_predicted = (
            len(values) - values.searchsorted(candidates)
            for values in (positive_scores, all_scores)
        )
        f1 = 2 * tp / (n_predicted + len(positive_scores))
        assert (row["n_scores"], row["n_positive"]) == (
            len(all_scores),
            len(positive_scores),
        )
        assert 0 <= row["threshold"] <= 1
        assert row["f1"] == pytest.approx(f1[-1], abs=1e-6)
        assert f1[-1] >= f1.max() - 0.005


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_thresholds_are_near_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_pdf = run_sql(data_dir, f"WITH {SCORES} FROM scores").to_pandas()
    _assert_near_best(
        collect_rows(evaluation.approx_f1_thresholds(spark, data_dir)), scores_pdf
    )


def test_approx_thresholds_handle_clustered_scores_and_class_imbalance(spark):
    scores_df = spark.range(60_000).selectExpr(
        "IF(id < 30000, 'crowded', 'rare') AS company",
        "IF(id < 30000, 0.5 + id * 1e-12, id / 60000) AS probability",
        "int(IF(id < 30000, pmod(hash(id), 30000) < id, id IN (31000, 59990, 59993))) AS label",
    )
    _assert_near_best(
        collect_rows(metrics.approx_f1_thresholds(scores_df, "company")),
        scores_df.toPandas(),
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_route_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    day_routes = {}
    for row in collect_rows(
        run_sql(data_dir, f"WITH {MERGED} FROM merged WHERE trade_date IS NOT NULL")
    ):
        day_routes.setdefault(row["trade_date"], []).append(
            (row["origin_city"], row["destination_city"])
        )
    estimates = daily.approx_daily_routes(spark, data_dir).collect()
    assert {row.trade_date: row.n_rows for row in estimates} == {
        day: len(routes) for day, routes in day_routes.items()
    }
    for row in estimates:
        routes_30d = set().union(
            *(day_routes.get(row.trade_date - timedelta(lag), []) for lag in range(30))
        )
        exact_counts = len(set(day_routes[row.trade_date])), len(routes_30d)
        assert (row.n_routes, row.n_routes_30) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
