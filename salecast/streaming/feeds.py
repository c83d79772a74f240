"""Streaming jobs for workbooks, exchange-rate polls, forecast requests and score logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, trunc

from salecast.operators.activity import Activity
from salecast.operators.fx import daily_closes, merge_closes, with_bids
from salecast.operators.metrics import apply_thresholds, merge_metrics, micro_metrics
from salecast.operators.requests import (
    filter_valid_requests,
    filter_rejected_requests,
    validate_requests,
)
from salecast.operators.score_log import filter_evaluable_scores, with_labels
from salecast.plans.forecast import Forecaster
from salecast.plans.ingest import build_workbook_tables
from salecast.runtime import broadcast_if_small, materialize
from salecast.sources.store import Store
from salecast.streaming.job import (
    StreamJob,
    to_batch_session,
    deduplicate_with_new_flag,
    union_with_previous,
)


def trade_workbooks(workbooks: DataFrame, store: Store) -> StreamJob:
    """Load trade workbooks into the same tables as the batch ingest. Read them with :func:`read_current_trades`."""
    trade_files = workbooks.filter("kind = 'trades'")
    return StreamJob(
        "trade_workbooks",
        trade_files,
        store,
        lambda batch: build_workbook_tables(batch, store, ["trades"]),
    )


def read_current_trades(store: Store) -> DataFrame:
    """Read the valid rows of the latest accepted file for each path, by ``received_at`` rather than load order.

    Resolving versions at read time means a revised file needs only an append, not a table rewrite.
    """
    accepted = store.read("accepted_files").filter("kind = 'trades'")
    latest = accepted.groupBy("file_path").agg(
        expr("max(struct(received_at, file_id)).file_id AS file_id")
    )
    return store.read("trades").join(
        broadcast_if_small(materialize(latest.select("file_id"))),
        "file_id",
        "left_semi",
    )


def fx_rates(polls: DataFrame, store: Store) -> StreamJob:
    """Maintain ``rates``: daily poll count, failure count and closing rate. The state store retains every poll."""

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        new_closes = to_batch_session(daily_closes(batch.filter("is_new")), store)
        return {
            "rates": merge_closes(
                union_with_previous(new_closes, store.newest("rates"))
            )
        }

    return StreamJob(
        "fx_rates",
        deduplicate_with_new_flag(with_bids(polls).select("poll_id", "ts", "bid")),
        store,
        build_tables,
        "update",
    )


def score_monitor(score_log: DataFrame, activity: Activity, store: Store) -> StreamJob:
    """Maintain ``monthly``: micro-averaged metrics per company and month. The state store retains every score."""
    group_keys = "company", "month_start"

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        scores = with_labels(batch.filter("is_new"), activity).withColumn(
            "month_start", trunc("score_date", "month")
        )
        new_metrics = to_batch_session(
            micro_metrics(apply_thresholds(scores), *group_keys), store
        )
        return {
            "monthly": merge_metrics(
                union_with_previous(new_metrics, store.newest("monthly")), *group_keys
            )
        }

    return StreamJob(
        "score_monitor",
        deduplicate_with_new_flag(filter_evaluable_scores(score_log, activity)),
        store,
        build_tables,
        "update",
    )


def forecast_requests(
    requests: DataFrame, forecaster: Forecaster, store: Store
) -> StreamJob:
    """Maintain ``answers``: predictions and ``n_requests`` per date. Rejected requests are appended to ``refused``.

    Each micro-batch scores its requested dates and upserts their rows, leaving other dates unchanged.
    """

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        counts = materialize(
            filter_valid_requests(batch)
            .groupBy("target_date")
            .agg(count("*").alias("n_requests"))
        )
        predictions = forecaster.predict(counts).join(counts, "target_date")
        if (existing := store.newest("answers")) is not None:
            previous_counts = existing.selectExpr(
                "target_date", "n_requests AS n_earlier"
            ).distinct()
            updated = predictions.join(
                previous_counts, "target_date", "left"
            ).selectExpr(
                "* EXCEPT (n_requests, n_earlier)",
                "n_requests + coalesce(n_earlier, 0) AS n_requests",
            )
            predictions = updated.unionByName(
                existing.join(counts, "target_date", "left_anti")
            )
        return {"answers": predictions, "refused": filter_rejected_requests(batch)}

    return StreamJob(
        "forecast_requests",
        validate_requests(requests, forecaster.calendar),
        store,
        build_tables,
    )
