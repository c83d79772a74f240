"""Extend the history to future dates so that features can be built for them.

Uses a naive forward fill: each future date contains a single copy of the latest merged row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from salecast.errors import DateError
from salecast.functions.values import typed_literal, sale_flag
from salecast.operators.activity import Activity
from salecast.operators.calendar import Calendar
from salecast.operators.market import History, merged_name, merged_rows
from salecast.runtime import materialize


def latest_row(history: History) -> DataFrame:
    """Return the latest merged row with a non-null date, ordered by date, trade ids and quote ids."""
    latest_history = history.on_days(history.activity.calendar.observed[-1:])
    latest_trade_df = latest_history.trades.orderBy(
        *map(desc, history.trade_ids)
    ).limit(1)
    merged_df = merged_rows(
        latest_history.with_rows(latest_trade_df, latest_history.quotes)
    )
    return merged_df.orderBy(*map(desc, history.trade_ids + history.quote_ids)).limit(1)


def extend_to_dates(history: History, dates: Sequence[date]) -> History:
    """Copy the latest trade and its latest quote to each of ``dates``, yielding exactly one merged row per date.

    Existing quotes dated after the latest trade are dropped to prevent join fan-out on the copies.
    """
    last_date = history.activity.calendar.last
    dates = tuple(sorted(set(dates)))
    if dates and dates[0] <= last_date:
        raise DateError(
            f"{dates[0]} is not after the last day with trades, {last_date}."
        )
    future_df = materialize(latest_row(history)).withColumn(
        "trade_date", explode(typed_literal(dates, "array<date>"))
    )
    new_trades_df = future_df.selectExpr(*history.trades.columns)
    quotes_df = history.quotes
    base_activity = history.activity
    if quotes_df is not None:
        new_quotes_df = future_df.dropna(subset=history.quote_ids).select(
            *map(merged_name, quotes_df.columns)
        )
        quotes_df = quotes_df.filter(
            f"quote_date IS NULL OR quote_date <= DATE '{last_date}'"
        ).union(new_quotes_df)
    new_days_df = new_trades_df.select(
        "trade_date", "company", lit(1).alias("n_trades"), sale_flag().alias("sold")
    )
    activity = Activity(
        base_activity.days.unionByName(new_days_df),
        Calendar(base_activity.calendar.observed + dates),
    )
    return replace(
        history.with_rows(history.trades.unionByName(new_trades_df), quotes_df),
        known_activity=activity,
    )


def with_future_row(history: History, days_ahead: int = 1) -> DataFrame:
    """Return all merged rows plus a synthetic row for one future date, flagged by ``is_copy``."""
    calendar = history.activity.calendar
    if not calendar.observed:
        return merged_rows(history).withColumn("is_copy", lit(False))
    target_date = calendar.ahead(days_ahead)
    return merged_rows(extend_to_dates(history, [target_date])).withColumn(
        "is_copy", col("trade_date").eqNullSafe(target_date)
    )
