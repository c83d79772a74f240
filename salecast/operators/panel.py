"""Company-by-day panel features: volume, dominance, recency and frequency.

All windows count *observed days* (days with at least one trade), so holidays do not affect sale recency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salecast.functions.names import COMPANY_FEATURES, column_names
from salecast.functions.values import dominance_flag, total
from salecast.operators.calendar import Calendar, dated, fill_company_days
from salecast.operators.daily import RECENT_DAYS
from salecast.operators.market import History, merged_totals
from salecast.runtime import broadcast_if_small, materialize

_COMPANY_WINDOW = "PARTITION BY company ORDER BY day_no"
_RECENT_WINDOW = f"{_COMPANY_WINDOW} ROWS {RECENT_DAYS - 1} PRECEDING"


def company_daily_totals(history: History) -> DataFrame:
    """Aggregate merged rows to ``amount``, ``n_sales`` and ``sold`` per day and company, including the null company."""
    return (
        dated(merged_totals(history, by_trade=["company"]))
        .groupBy("trade_date", "company")
        .agg(total("amount").alias("amount"), F.sum("n_sales").alias("n_sales"))
        .selectExpr("*", "IF(n_sales > 0, 1, 0) AS sold")
    )


def company_sale_recency(company_days: DataFrame, calendar: Calendar) -> DataFrame:
    """Densify daily ``sold`` flags to one row per company and observed day, and add recency features.

    Adds ``sold_prev``, ``since_sale`` (0 on a sale day, -1 before the first sale) and ``sale_freq_7``.
    """
    panel = fill_company_days(company_days, calendar.observed_days()).fillna(
        {"sold": 0}
    )
    return panel.selectExpr(
        "*",
        f"lag(sold, 1, 0) OVER ({_COMPANY_WINDOW}) AS sold_prev",
        f"coalesce(day_no - max(IF(sold = 1, day_no, NULL)) OVER ({_COMPANY_WINDOW}), -1) AS since_sale",
        f"CAST(sum(sold) OVER ({_RECENT_WINDOW}) AS int) AS sale_freq_7",
    )


def with_recent_amount(panel: DataFrame) -> DataFrame:
    """Add ``active_days`` and ``avg_amount_7`` over the last seven days. Inactive days are excluded from the mean."""
    return panel.selectExpr(
        "*",
        f"CAST(count(amount) OVER ({_RECENT_WINDOW}) AS int) AS active_days",
        f"coalesce(avg(amount) OVER ({_RECENT_WINDOW}), 0) AS avg_amount_7",
    )


def with_dominance(panel: DataFrame) -> DataFrame:
    """Add the daily total ``day_amount`` and the ``dominant`` flag."""
    with_daily_total = panel.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY trade_date) AS day_amount"
    )
    return with_daily_total.withColumn("dominant", dominance_flag())


def company_day_panel(company_days: DataFrame, calendar: Calendar) -> DataFrame:
    """Build all company features for every company and observed day from daily ``amount`` and ``sold``.

    The null company is included because it contributes to the daily total. Other input columns are passed through.
    """
    return with_dominance(
        with_recent_amount(company_sale_recency(company_days, calendar))
    )


def collect_company_entries() -> Column:
    """Return an aggregate that collects the panel rows of non-null companies into ``entries``, in code point order."""
    entry = f"struct(company, {', '.join(COMPANY_FEATURES)})"
    return F.expr(
        f"sort_array(collect_list(IF(company IS NULL, NULL, {entry}))) AS entries"
    )


def company_feature_lists(panel: DataFrame) -> DataFrame:
    """Return one row per observed day, with the sorted ``companies`` and one array per feature in the same order."""
    feature_exprs = (f"entries.{name} AS {name}" for name in COMPANY_FEATURES)
    daily_entries = panel.groupBy("trade_date").agg(collect_company_entries())
    return daily_entries.selectExpr(
        "trade_date", "entries.company AS companies", *feature_exprs
    )


def company_feature_columns(
    feature_lists: DataFrame, companies: Sequence[str]
) -> DataFrame:
    """Flatten the output of :func:`company_feature_lists` into six columns per company, with sanitized names."""
    exprs = {
        f"{name}:{company}": f"{name}[{i}]"
        for i, company in enumerate(companies)
        for name in COMPANY_FEATURES
    }
    aliased_exprs = zip(exprs.values(), column_names(list(exprs)), strict=True)
    return feature_lists.selectExpr(
        "trade_date", *(f"{expr} AS {alias}" for expr, alias in aliased_exprs)
    )


def activity_snapshot(df: DataFrame, entity_col: str) -> DataFrame:
    """Compute recency and frequency for each non-null ``entity_col`` value as of the last observed day.

    ``df`` needs ``trade_date`` and ``sold`` (0 or 1); ``avg_amount_7`` is added if it also has ``amount``.
    Cardinality may be high, so the last seven observed days are encoded as a bitmask and aggregated once,
    without building a panel.
    """
    dates_desc = dated(df).selectExpr(
        "sort_array(collect_set(trade_date), false) AS days"
    )
    day_ages = materialize(
        dates_desc.selectExpr("posexplode(days) AS (age, trade_date)")
    )
    with_age = df.dropna(subset=[entity_col]).join(
        broadcast_if_small(day_ages), "trade_date"
    )
    aggregates = [
        "max(IF(sold = 1, trade_date, NULL)) AS last_sale_date",
        "coalesce(min(IF(sold = 1, age, NULL)), -1) AS since_sale",
        "max(IF(age = 1, sold, 0)) AS sold_prev",
        "bit_count(bit_or(sold * day_bit)) AS sale_freq_7",
    ]
    if "amount" in df.columns:
        mean_expr = (
            "try_divide(sum(IF(day_bit > 0, amount, NULL)), bit_count(bit_or(day_bit)))"
        )
        aggregates.append(f"coalesce({mean_expr}, 0) AS avg_amount_7")
    with_day_bit = with_age.selectExpr(
        "*", f"IF(age < {RECENT_DAYS}, shiftleft(1, age), 0) AS day_bit"
    )
    return with_day_bit.groupBy(entity_col).agg(*map(F.expr, aggregates))
