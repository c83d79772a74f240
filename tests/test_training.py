"""Test the training jobs with production settings against invariants of any well-fitted model."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from salecast import BoostSettings, History, SavedModels, Store, train
from salecast.errors import HistoryError, ModelNotFoundError
from salecast.learning.classifiers import Examples, fit_classifiers
from salecast.learning.saved import feature_importances
from salecast.plans import training as training_plan
from salecast.plans.forecast import score_history
from salecast.queries import training
from salecast.queries.catalog import get_query_sql
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    trade,
    write_tables,
)

FAST_SETTINGS = BoostSettings(n_trees=8, learning_rate=0.3)


@pytest.fixture(scope="module")
def labels(small_dir):
    """Return the label and train/test split for each class and day, computed with SQL."""
    sql = f"FROM ({get_query_sql('multilabel_targets')}) JOIN ({get_query_sql('temporal_split')}) USING (trade_date)"
    return run_sql(small_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def balanced(labels):
    """Return the classes with at least 50 positive and 50 negative training days."""
    counts = (
        labels[labels["split"] == "train"]
        .groupby("company")["label"]
        .agg(["sum", "size"])
    )
    companies = list(
        counts[(counts["sum"] >= 50) & (counts["size"] - counts["sum"] >= 50)].index
    )
    assert len(companies) > 10
    return companies


@pytest.fixture(scope="module")
def odd_run(spark, odd_dir):
    return train(History.read(spark, odd_dir), settings=FAST_SETTINGS)


def _with_true_labels(scores_df, labels):
    joined = scores_df.toPandas().merge(
        labels, on=["trade_date", "company"], suffixes=("", "_true"), validate="1:1"
    )
    assert (joined["label"] == joined["label_true"]).all()
    assert joined["probability"].between(0, 1).all()
    return joined


def _auc(scores, score_col):
    is_positive = scores["label"] == 1
    return (
        scores[score_col].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_same_day_features_leak_label(spark, small_dir, labels, balanced):
    scores = _with_true_labels(training.train_multilabel(spark, small_dir), labels)
    assert len(scores) == len(labels)
    assert (scores["split"] == scores["split_true"]).all()
    accuracy = (
        ((scores["probability"] > 0.5) == scores["label"])
        .groupby([scores["company"], scores["split"]])
        .mean()
    )
    assert accuracy[balanced].min() >= 0.9
    assert (
        scores[scores["n_trades"] == 0].groupby("company")["probability"].nunique() == 1
    ).all()


def test_training_loss_decreases_with_boosting(spark, small_dir, labels, balanced):
    curve = (
        training.boosting_loss_curve(spark, small_dir)
        .toPandas()
        .set_index(["company", "n_trees"])
        .sort_index()
    )
    priors = labels[labels["split"] == "train"].groupby("company")["label"].mean()
    assert list(curve.index) == [
        (company, n) for company in priors[priors > 0].index for n in range(1, 201)
    ]
    assert (np.isfinite(curve) & (curve >= 0)).all(axis=None)
    for company in balanced:
        baseline_loss = -priors[company] * np.log(priors[company]) - (
            1 - priors[company]
        ) * np.log(1 - priors[company])
        assert curve["train_loss"][company, 200] < min(
            curve["train_loss"][company, 1], baseline_loss / 2
        )


def test_loss_curve_ends_at_log_loss_of_final_scores(odd_run):
    log_loss = "-ln(IF(label = 1, probability, 1 - probability))"
    aggs = (
        expr(f"avg({log_loss}) FILTER (WHERE split = '{split}') AS {split}_loss")
        for split in ("train", "test")
    )
    expected_df = (
        odd_run.final_scores()
        .where("company <> 'newcomer'")
        .groupBy("company")
        .agg(*aggs)
    )
    assert_same_rows(
        odd_run.loss_curve()
        .where(f"n_trees = {FAST_SETTINGS.n_trees}")
        .drop("n_trees"),
        expected_df,
    )


def test_cross_validation(spark, small_dir, tmp_path):
    folds = training.cross_validate(spark, small_dir, str(tmp_path)).toPandas()
    expected = run_sql(small_dir, get_query_sql("fold_label_balance")).to_pandas()
    folds = folds.merge(
        expected, on=["fold", "company", "train_sale_days", "validate_sale_days"]
    )
    assert len(folds) == len(expected)
    assert (folds["tp"] + folds["fn"] == folds["validate_sale_days"]).all()
    assert (
        folds["best_f1"] >= folds.eval("2 * tp / (2 * tp + fp + fn)").fillna(0) - 1e-6
    ).all()
    assert (folds["best_f1"][folds["validate_sale_days"] == 0] == 0).all()
    learnable = folds.query(
        "train_sale_days >= 50 and train_days - train_sale_days >= 50"
    )
    validation_days = np.diff(sorted(set(folds["train_days"])))[0]
    assert learnable.eval("fp + fn").sum() <= 0.05 * len(learnable) * validation_days
    fold_metrics = Store(spark, str(tmp_path)).newest("fold_metrics").collect()
    micro_f1_by_fold = (
        folds.groupby("fold")[["tp", "fp", "fn"]]
        .sum()
        .eval("2 * tp / (2 * tp + fp + fn)")
    )
    assert {row.fold: row.f1 for row in fold_metrics} == pytest.approx(
        micro_f1_by_fold.to_dict()
    )


def test_publishes_report_and_model(spark, small_dir, labels, balanced, tmp_path):
    report = training.train_and_publish(spark, small_dir, str(tmp_path)).toPandas()
    models = SavedModels(spark, f"{tmp_path}/models")
    model = models.latest
    sale_days = labels.groupby("company")["label"].sum()
    assert model.companies == list(sale_days.index)
    assert {row.n_trees for row in models.describe_latest().collect()} == {200}

    n_classes = len(model.companies)
    row_counts = {
        "cv": 15,
        "holdout": 3,
        "target": n_classes,
        "threshold": n_classes,
        "cv_threshold": 10 * n_classes,
    }
    assert Counter(report["section"]) == {
        **row_counts,
        "importance": 3 * len(model.features),
    }
    metrics = report.pivot(
        index=["section", "subject", "fold"], columns="metric", values="value"
    )
    assert (
        metrics.loc["target"]["sale_days"].droplevel("fold").to_dict()
        == sale_days.to_dict()
    )
    assert metrics.loc["holdout"]["f1"].item() >= 0.9
    assert metrics.loc["importance"].eval("0 <= mean <= max").all()
    importances = (
        feature_importances(models.manifests, models.trees)
        .toPandas()
        .set_index("feature")
    )
    mean_importances = importances.groupby("feature")["importance"].mean().to_dict()
    assert metrics.loc["importance"]["mean"].droplevel(
        "fold"
    ).to_dict() == pytest.approx(mean_importances)
    top_features = (
        importances.eval("total = n_splits * importance")
        .groupby("company")["total"]
        .idxmax()
    )
    assert all(
        top_features[company] in (f"since_sale:{company}", f"amount:{company}")
        for company in balanced
    )

    (json_path,) = tmp_path.glob(f"thresholds/{model.model_name}/*.json")
    thresholds = {
        entry["company"]: entry["threshold"]
        for entry in json.loads(json_path.read_text())["thresholds"]
    }
    assert (
        thresholds == metrics.loc["threshold"]["threshold"].droplevel("fold").to_dict()
    )


def test_training_from_workbooks(spark, odd_dir, tmp_path):
    metrics = (
        training.train_from_workbooks(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index("company")
    )
    trades = (
        Store(spark, str(tmp_path))
        .read("trades")
        .toPandas()
        .dropna(subset="trade_date")
    )
    trades["day_no"] = [
        (day - trades["trade_date"].min()).days for day in trades["trade_date"]
    ]
    n_train = (trades["day_no"].max() + 1) * 4 // 5
    sale_days = trades[trades["amount"] > 0].groupby("company")["day_no"].unique()
    assert metrics["train_sale_days"].to_dict() == {
        name: (days < n_train).sum() for name, days in sale_days.items()
    }
    assert metrics["test_sale_days"].to_dict() == {
        name: (days >= n_train).sum() for name, days in sale_days.items()
    }
    assert metrics.eval(
        f"train_f1 >= 2 * train_sale_days / (train_sale_days + {n_train}) - 1e-6"
    ).all()
    assert SavedModels(spark, f"{tmp_path}/models").latest.companies == sorted(
        metrics.index
    )


def test_training_then_predicting(spark, small_dir, labels, balanced, tmp_path):
    predictions = training.train_then_predict(spark, small_dir, str(tmp_path)).collect()
    (latest_row,) = collect_rows(run_sql(small_dir, get_query_sql("latest_row")))
    latest_labels = labels[labels["trade_date"] == latest_row["trade_date"]]
    sellers = {
        "historical": set(latest_labels.query("label == 1")["company"]),
        "future": {latest_row["company"]},
    }
    assert Counter(row.kind for row in predictions) == {
        "historical": len(latest_labels),
        "future": len(latest_labels),
    }
    balanced_rows = [row for row in predictions if row.company in balanced]
    assert (
        np.mean(
            [
                (row.probability_pct > 50) == (row.company in sellers[row.kind])
                for row in balanced_rows
            ]
        )
        >= 0.9
    )
    assert len(list(tmp_path.glob("predictions/date=*/*.csv"))) == 2


@pytest.mark.parametrize(
    "query", [training.train_lagged_forecaster, training.walk_forward_backtest]
)
def test_lagged_models_outperform_company_base_rates(spark, small_dir, labels, query):
    scores = _with_true_labels(query(spark, small_dir), labels)
    test_days = labels[labels["split"] == "test"]["trade_date"]
    assert set(scores["trade_date"]) == set(test_days)
    if "refit_date" not in scores:
        scores["refit_date"] = test_days.min()
    for refit_date, fold_scores in scores.groupby("refit_date"):
        priors = (
            labels[labels["trade_date"] < refit_date].groupby("company")["label"].mean()
        )
        assert set(fold_scores["company"]) == set(priors[priors > 0].index)
        assert fold_scores["trade_date"].min() == refit_date
        scores.loc[fold_scores.index, "share"] = fold_scores["company"].map(priors)
    assert _auc(scores, "probability") >= _auc(scores, "share") + 0.03


def test_next_day_forecast_follows_periodic_pattern(spark, tmp_path):
    start = date(2024, 1, 1)
    trades = [trade(day, start + timedelta(day), "ABC"[day % 3]) for day in range(121)]
    trades += [
        trade(-1, None, "A"),
        trade(-2, start, None, None),
        trade(-3, start, "buyer", -1.0),
    ]
    rows = training.forecast_next_day(
        spark, write_tables(tmp_path, trades=trades, market_quotes=[])
    ).collect()
    assert {(row.target_date, row.kind) for row in rows} == {
        (start + timedelta(121), "future")
    }
    assert {row.company: row.probability_pct > 50 for row in rows} == {
        "A": False,
        "B": True,
        "C": False,
    }


def test_training_by_product(spark, small_dir):
    metrics = training.train_by_product(spark, small_dir).toArrow()
    expected_sql = f"""
        WITH days AS (
            SELECT product, company, amount > 0 AND NOT isnan(amount) AS sale,
                   trade_date - min(trade_date) OVER own AS day_no,
                   max(trade_date) OVER own - min(trade_date) OVER own + 1 AS n_days, n_days * 4 // 5 AS train_days
            FROM trades SEMI JOIN ({get_query_sql("top_products")}) USING (product) WHERE trade_date IS NOT NULL
            WINDOW own AS (PARTITION BY product)
        )
        SELECT product, company, train_days, n_days - train_days AS test_days,
               count(DISTINCT day_no) FILTER (day_no < train_days) AS train_sale_days,
               count(DISTINCT day_no) FILTER (day_no >= train_days) AS test_sale_days
        FROM days WHERE sale AND company IS NOT NULL GROUP BY ALL"""
    assert_same_rows(metrics.select(range(6)), run_sql(small_dir, expected_sql))
    learnable = metrics.to_pandas().query(
        "train_sale_days >= 50 and train_days - train_sale_days >= 50"
    )
    assert len(learnable) > 5
    assert learnable.eval("fp + fn").sum() <= 0.05 * learnable["test_days"].sum()


def test_reloaded_model_reproduces_scores(spark, odd_dir, odd_run, tmp_path):
    odd_run.save(str(tmp_path))
    reloaded_scores_df = score_history(
        History.read(spark, odd_dir), SavedModels(spark, str(tmp_path))
    )
    assert_same_rows(
        reloaded_scores_df.drop("predicted"),
        odd_run.final_scores().drop("split", "label"),
    )


def test_held_out_data_does_not_leak_into_training(odd_run):
    corrupted = {
        "label": expr("IF(is_train, label, 1 - label)"),
        "features": expr("IF(is_train, features, NULL)"),
    }
    examples = replace(
        odd_run.examples,
        rows=odd_run.examples.rows.withColumns(corrupted).repartition(3),
    )
    assert_same_rows(
        fit_classifiers(examples, FAST_SETTINGS).table, odd_run.classifiers.table
    )


def test_single_and_batch_fits_produce_same_trees(odd_run):
    classifier_filter = (col("model_id") == 0) & (col("company") == "a:b\\c")
    single_fit = fit_classifiers(
        Examples(odd_run.examples.rows.where(classifier_filter), 1), FAST_SETTINGS
    )
    assert_same_rows(
        single_fit.table, odd_run.classifiers.table.where(classifier_filter)
    )


def test_top_product_with_single_trade_date_retains_classes(spark, tmp_path):
    trades = [trade(txn_id, date(2024, 1, 1), "AB"[txn_id % 2]) for txn_id in range(9)]
    trades += [
        trade(10 + day, date(2024, 1, day), "C", float(day == 1), product="corn")
        for day in range(1, 6)
    ]
    metrics_df = training.train_by_product(
        spark, write_tables(tmp_path, trades=trades, market_quotes=[])
    )
    untrained_rows = [("soy", company, 0, 1, 0, 1, 0, 0, 1) for company in "AB"]
    assert sorted(metrics_df.collect()) == [
        ("corn", "C", 4, 1, 1, 0, 0, 0, 0),
        *untrained_rows,
    ]


def test_publish_retains_earlier_runs_and_saves_no_model_if_interrupted(
    spark, odd_run, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_plan, "write_thresholds", raise_interrupted)
        odd_run.publish(str(tmp_path))
    with pytest.raises(ModelNotFoundError):
        SavedModels(spark, f"{tmp_path}/models").all()

    first, second = (odd_run.publish(str(tmp_path)) for _ in range(2))
    models = SavedModels(spark, f"{tmp_path}/models")
    assert (len(models.all()), models.latest) == (2, second.manifest)
    assert_same_rows(first.report, second.report)


def test_rejects_insufficient_history(spark, tmp_path):
    trades = [trade(day, date(2024, 1, day)) for day in range(1, 8)]
    with pytest.raises(HistoryError, match="5 folds need more than 5 training days"):
        training.train_and_publish(
            spark, write_tables(tmp_path, trades=trades, market_quotes=[])
        )
