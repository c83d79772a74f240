"""Point-in-time replay of the features each historical day would have had when scored as a future day.

A future day consists of one synthetic row, a copy of the last merged row before it. Its features depend only on that
row and the state at the end of the last observed day, so all days are replayed in one pass without rebuilding history.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from salecast.functions.values import dominance_flag, sale_flag
from salecast.operators.calendar import dated
from salecast.operators.daily import (
    RECENT_DAYS,
    daily_features,
    aggregate_market_totals,
)
from salecast.operators.features import Companies, FeatureTable, company_filter
from salecast.operators.market import History, merged_rows, weighted_trades
from salecast.operators.panel import company_daily_totals, company_sale_recency
from salecast.operators.rolling import LONG_WINDOW, SHORT_WINDOW
from salecast.runtime import run_concurrently, materialize


def replayed_features(
    history: History, products: Sequence[str], companies: Collection[str]
) -> FeatureTable:
    """Build future-day features for each calendar day after the first, using only the history before that day."""
    activity = history.activity
    is_selected = company_filter(companies)
    recent_trades, totals = run_concurrently(
        partial(
            materialize,
            _get_last_n_per_group(
                dated(history.trades),
                LONG_WINDOW,
                ["trade_date", "company"],
                history.trade_ids,
            ),
        ),
        partial(materialize, company_daily_totals(history).filter(is_selected)),
    )
    last_trades = history.with_rows(
        _get_last_n_per_group(recent_trades, 1, ["trade_date"], history.trade_ids),
        history.quotes,
    )
    synthetic_rows = materialize(
        _get_last_n_per_group(
            merged_rows(last_trades),
            1,
            ["trade_date"],
            history.trade_ids + history.quote_ids,
        )
    )
    daily = daily_features(
        aggregate_market_totals(history.with_rows(synthetic_rows, None)), products
    )
    rolling = _rolling_with_synthetic_row(
        history.with_rows(recent_trades, history.quotes), synthetic_rows
    )
    return FeatureTable(
        market=daily.join(rolling, "trade_date", "left"),
        panel=_panel_with_synthetic_row(
            company_sale_recency(totals, activity.calendar), synthetic_rows
        ),
        sales=activity.sales().filter(is_selected),
        companies=Companies(totals.select("company").distinct()),
        products=list(products),
        activity=activity,
        sources={
            day: source_day
            for day, source_day in activity.calendar.last_known_days().items()
            if source_day
        },
    )


def _get_last_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last ``n`` rows per group, with ``age`` 1 for the latest. Tasks apply the limit before the shuffle."""
    newest_first = Window.partitionBy(*group_cols).orderBy(*map(desc, order_cols))
    return df.withColumn("age", row_number().over(newest_first)).filter(f"age <= {n}")


def _rolling_with_synthetic_row(
    recent_history: History, synthetic_rows: DataFrame
) -> DataFrame:
    """Compute rolling statistics for each day's synthetic row from the last trades of each company and day."""
    keys = ["trade_date", "company"]
    exploded = weighted_trades(recent_history).selectExpr(
        "*", f"explode(sequence(1, least(n_rows, {LONG_WINDOW})))"
    )
    lookback = (
        Window.partitionBy("company")
        .orderBy(desc("trade_date"), "age")
        .rowsBetween(0, LONG_WINDOW - 2)
    )
    frame = concat(
        array("amount"), collect_list(struct("amount")).over(lookback)["amount"]
    )
    frames = (
        _get_last_n_per_group(exploded, LONG_WINDOW, keys, recent_history.trade_ids)
        .withColumn("frame", frame)
        .filter("age = 1")
    )
    amounts = frames.join(synthetic_rows, keys, "left_semi").selectExpr(
        "trade_date", "posexplode(frame) AS (place, amount)"
    )
    return amounts.groupBy("trade_date").agg(
        expr("avg(amount) AS avg_mean_30"),
        expr("coalesce(stddev_samp(amount), 0) AS avg_std_30"),
        expr(
            f"avg(amount) FILTER (WHERE place < {SHORT_WINDOW}) - avg(amount) AS avg_trend"
        ),
        lit(0.0).alias("avg_days_to_last"),
    )


def _panel_with_synthetic_row(
    recency: DataFrame, synthetic_rows: DataFrame
) -> DataFrame:
    """Advance each company's end-of-day state by one synthetic day. Features are null before its first trade."""
    synthetic = synthetic_rows.select(
        "trade_date",
        "company",
        expr("coalesce(amount, 0) AS copied"),
        sale_flag().alias("sells"),
    )
    panel = recency.join(synthetic, ["trade_date", "company"], "left").fillna(
        {"sells": 0}
    )
    company_window = "PARTITION BY company ORDER BY day_no"
    over_recent = f"OVER ({company_window} ROWS {RECENT_DAYS - 2} PRECEDING)"
    volume = f"coalesce(sum(amount) {over_recent}, 0) + coalesce(copied, 0)"
    features = {
        "amount": col("copied"),
        "sold_prev": col("sold"),
        "since_sale": expr(
            "CASE WHEN sells = 1 THEN 0 WHEN since_sale < 0 THEN -1 ELSE since_sale + 1 END"
        ),
        "sale_freq_7": expr(f"sum(sold) {over_recent} + sells"),
        "avg_amount_7": expr(
            f"({volume}) / greatest(count(amount) {over_recent} + int(copied IS NOT NULL), 1)"
        ),
        "dominant": dominance_flag("copied", "copied"),
    }
    has_traded = expr(f"count(amount) OVER ({company_window}) > 0")
    feature_cols = (
        when(has_traded, value).alias(name) for name, value in features.items()
    )
    return panel.select("trade_date", "company", *feature_cols)
