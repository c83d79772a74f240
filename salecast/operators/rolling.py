"""Rolling statistics over each company's ordered history.

There are few companies, and the data may be heavily skewed towards one company or company-day. Windows are therefore
partitioned by company alone only when they run over one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, datediff, expr, try_divide

from salecast.functions import sliding
from salecast.functions.values import sale_flag, total
from salecast.operators.blocks import BLOCK, HOME, BlockedRows, split_into_blocks
from salecast.operators.calendar import Calendar, dated, fill_company_days
from salecast.operators.market import History, merged_rows, weighted_trades
from salecast.runtime import broadcast_if_small, materialize

LONG_WINDOW = 30
SHORT_WINDOW = 7

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sliding)


def _filter_dated_company_trades(history: History) -> History:
    return history.with_rows(
        dated(history.trades).filter("company IS NOT NULL"), history.quotes
    )


def _apply_rolling_windows(
    blocks: BlockedRows,
    order_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    long_window: int,
    short_window: int,
) -> DataFrame:
    """Sort each block, compute row-based rolling statistics over its Arrow batches and drop the overlap rows."""
    if not 1 <= short_window <= long_window:
        raise ValueError(
            f"Window lengths must satisfy 1 <= short <= long, not {short_window} and {long_window}."
        )
    keys = ["company", BLOCK]
    sorted_df = (
        blocks.rows.select(*passthrough_cols, "amount", "n_rows", BLOCK, HOME)
        .repartition(blocks.n_tasks, *keys)
        .sortWithinPartitions(*keys, *order_cols)
    )
    stat_fields = [(name, "double") for name in sliding.STATISTICS] + [
        (name, "bigint") for name in sliding.COUNTS
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in sorted_df.dtypes + stat_fields
    )
    return sorted_df.mapInArrow(
        lambda batches: sliding.append_rolling_statistics(
            batches, keys, long_window, short_window
        ),
        schema,
    ).filter(f"{BLOCK} = {HOME}")


def rolling_amounts(
    history: History, long_window: int = LONG_WINDOW, short_window: int = SHORT_WINDOW
) -> DataFrame:
    """Return the ids and per-company rolling amount statistics for each merged row with a non-null date and company.

    The statistics are ``sum_30``, ``mean_30``, ``std_30``, ``mean_7`` (named after the window lengths) and ``trend``,
    the short mean minus the long mean. Windows count rows, not days. Null amounts count towards the window length
    but are excluded from the statistics.
    """
    history = _filter_dated_company_trades(history)
    id_cols = [*history.trade_ids, *history.quote_ids]
    order_cols = ["trade_date", *history.trade_ids]
    passthrough_cols = [*id_cols, "company", "trade_date"]
    merged = merged_rows(history).selectExpr(*passthrough_cols, "amount", "1 AS n_rows")
    if not history.hot_quote_keys:
        blocks = split_into_blocks(
            merged, ["company"], order_cols, long_window - 1, history.trade_sample
        )
    else:
        # Some trades match so many quotes that a single trade's merged rows must be split across blocks.
        blocks = split_into_blocks(
            materialize(merged), ["company"], ["trade_date", *id_cols], long_window - 1
        )
    return _apply_rolling_windows(
        blocks, ["trade_date", *id_cols], passthrough_cols, long_window, short_window
    ).selectExpr(
        *passthrough_cols,
        *(f"long_{name} AS {name}_{long_window}" for name in ("sum", "mean", "std")),
        f"short_mean AS mean_{short_window}",
        "trend",
    )


def company_day_trends(history: History) -> DataFrame:
    """Aggregate ``n_rows``, ``amount``, ``sold`` and the sums and counts of rolling statistics per day and company.

    The merged rows of one trade are consecutive and share its amount, so only trades are shuffled and sorted.
    """
    history = history.dated()
    order_cols = ["trade_date", *history.trade_ids]
    trades = weighted_trades(history).selectExpr(
        "company", *order_cols, "amount", "n_rows"
    )
    blocks = split_into_blocks(
        trades, ["company"], order_cols, LONG_WINDOW - 1, history.trade_sample
    )
    rolling_stats = _apply_rolling_windows(
        blocks, order_cols, ["trade_date", "company"], LONG_WINDOW, SHORT_WINDOW
    )
    return rolling_stats.groupBy("trade_date", "company").agg(
        expr("sum(n_rows) AS n_rows"),
        total("n_rows * amount").alias("amount"),
        F.max(sale_flag()).alias("sold"),
        expr("sum(n_means * long_mean) AS mean_sum"),
        expr("sum(n_means) AS n_means"),
        expr("sum(n_rows * long_std) AS std_sum"),
        expr("sum(n_trends * trend) AS trend_sum"),
        expr("sum(n_trends) AS n_trends"),
    )


def latest_rolling_amounts(recent_history: History) -> DataFrame:
    """Compute rolling statistics at each company's last merged row, given a history of only its last 30 trades."""
    newest_first = "PARTITION BY company ORDER BY trade_date DESC, txn_id DESC"
    recent_rows = (
        weighted_trades(recent_history)
        .selectExpr(
            "*", f"explode(sequence(1, least(n_rows, {LONG_WINDOW}))) AS copy_no"
        )
        .selectExpr("*", f"row_number() OVER ({newest_first}) AS age")
        .filter(f"age <= {LONG_WINDOW}")
    )
    return recent_rows.groupBy("company").agg(
        expr("min_by(txn_id, age) AS last_txn_id"),
        expr("sum(amount) AS sum_30"),
        expr("avg(amount) AS mean_30"),
        expr("coalesce(stddev_samp(amount), 0) AS std_30"),
        expr(
            f"avg(amount) FILTER (WHERE age <= {SHORT_WINDOW}) - avg(amount) AS trend"
        ),
    )


def with_days_to_last(trends: DataFrame, as_of_date: date = date.max) -> DataFrame:
    """Add ``days_sum``: the calendar days to the company's last trade, summed over the rows of a company-day.

    Days after ``as_of_date`` are synthetic: each is treated as its company's last day and does not affect earlier days.
    """
    known_day = f"IF(trade_date <= DATE '{as_of_date}', trade_date, NULL)"
    days_to_last = f"datediff(max({known_day}) OVER (PARTITION BY company), trade_date)"
    return trends.selectExpr("*", f"n_rows * greatest({days_to_last}, 0) AS days_sum")


def rolling_means() -> list[Column]:
    """Return aggregates that convert company-day sums into means over the merged rows of non-null companies."""
    ratios = {
        "avg_mean_30": ("mean_sum", "n_means"),
        "avg_std_30": ("std_sum", "n_rows"),
        "avg_trend": ("trend_sum", "n_trends"),
        "avg_days_to_last": ("days_sum", "n_rows"),
    }
    filter_sql = "FILTER (WHERE company IS NOT NULL)"
    return [
        expr(
            f"try_divide(sum({sum_col}) {filter_sql}, sum({count_col}) {filter_sql}) AS {name}"
        )
        for name, (sum_col, count_col) in ratios.items()
    ]


def daily_rolling_summary(trends: DataFrame) -> DataFrame:
    """Average the rolling statistics and the days to the company's last trade over each day's rows."""
    return with_days_to_last(trends).groupBy("trade_date").agg(*rolling_means())


def days_to_last_activity(trades: DataFrame) -> DataFrame:
    """Add ``days_to_last``: calendar days from each trade to its company's last trade, whether or not it is a sale."""
    last_dates = materialize(
        trades.groupBy("company").agg(F.max("trade_date").alias("_final"))
    )
    joined = trades.join(broadcast_if_small(last_dates), "company", "left")
    return joined.select(
        *trades.columns, datediff("_final", "trade_date").alias("days_to_last")
    )


def calendar_rolling_amount(
    history: History, long_days: int = LONG_WINDOW, short_days: int = SHORT_WINDOW
) -> DataFrame:
    """Compute count, sum, mean and standard deviation of amounts over calendar windows, per company and calendar day.

    Amounts are pre-aggregated per day to count, sum and ``scatter`` (the sum of squared deviations from the mean), then
    merged per window. Unlike a raw sum of squares, this is numerically stable for large amounts with low variance.
    """
    partial_stats = (
        weighted_trades(_filter_dated_company_trades(history))
        .groupBy("company", "trade_date", "n_rows")
        .agg(
            expr("n_rows * count(amount) AS n"),
            expr("n_rows * sum(amount) AS amount"),
            expr("n_rows * count(amount) * var_pop(amount) AS scatter"),
        )
    )
    stats_struct = expr("IF(n > 0, struct(n, amount, scatter), NULL)")
    daily_stats = _merge_partial_stats(
        partial_stats.groupBy("company", "trade_date").agg(
            collect_list(stats_struct).alias("parts")
        )
    )
    panel = fill_company_days(daily_stats, Calendar.of(history.trades).all_days())
    company_window = Window.partitionBy("company").orderBy("trade_date")
    long_frame = company_window.rowsBetween(1 - long_days, 0)
    short_frame = company_window.rowsBetween(1 - short_days, 0)
    windowed = panel.select(
        "trade_date",
        "company",
        collect_list(stats_struct).over(long_frame).alias("parts"),
        try_divide(
            F.sum("amount").over(short_frame), F.sum("n").over(short_frame)
        ).alias("near_mean"),
    )
    return _merge_partial_stats(windowed).selectExpr(
        "trade_date",
        "company",
        f"n AS n_{long_days}d",
        f"amount AS sum_{long_days}d",
        f"try_divide(amount, n) AS mean_{long_days}d",
        f"IF(n < 2, 0, sqrt(scatter / (n - 1))) AS std_{long_days}d",
        f"near_mean AS mean_{short_days}d",
    )


def _merge_partial_stats(df: DataFrame) -> DataFrame:
    """Replace ``parts``, an array of partial aggregates, with their combined ``n``, ``amount`` and ``scatter``."""
    with_totals = df.selectExpr(
        "*",
        "aggregate(parts, 0L, (so_far, part) -> so_far + part.n) AS n",
        "aggregate(parts, CAST(NULL AS double), (so_far, part) -> coalesce(so_far, 0) + part.amount) AS amount",
    )
    between_group_ss = "part.n * pow(part.amount / part.n - amount / n, 2)"
    return with_totals.selectExpr(
        "* EXCEPT (parts)",
        f"aggregate(parts, 0D, (so_far, part) -> so_far + part.scatter + {between_group_ss}) AS scatter",
    )
