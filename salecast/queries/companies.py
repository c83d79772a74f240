"""Time-series queries per company or seller account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.functions.names import COMPANY_FEATURES
from salecast.functions.values import sale_flag
from salecast.operators import activity, ordering, panel, rolling
from salecast.operators.calendar import Calendar
from salecast.operators.market import History
from salecast.queries.outputs import get_output_store
from salecast.queries.shared_sql import (
    CALENDAR,
    CLEAN_TRADES,
    KNOWN_HISTORY,
    MERGED,
    PANEL,
    ROLLING,
)
from salecast.runtime import materialize
from salecast.sources.tables import read_table

_ROW = ("txn_id", "quote_id", "company", "trade_date")


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the merged rows chronologically, both overall and within each company."""
    return ordering.chronological_order(History.read(spark, data_dir))


CHRONOLOGICAL_ORDER_SQL = f"""
WITH {MERGED}
SELECT txn_id, quote_id, company, trade_date,
       row_number() OVER (ORDER BY trade_date NULLS LAST, txn_id, quote_id) AS overall_no,
       row_number() OVER (PARTITION BY company ORDER BY trade_date NULLS LAST, txn_id, quote_id) AS company_no
FROM merged"""


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling sum, mean and standard deviation of ``amount`` over each company's last 30 merged rows."""
    return rolling.rolling_amounts(History.read(spark, data_dir)).select(
        *_ROW, "sum_30", "mean_30", "std_30"
    )


ROLLING_AMOUNT_STATS_SQL = f"""
WITH {KNOWN_HISTORY}, {ROLLING} SELECT txn_id, quote_id, company, trade_date, sum_30, mean_30, std_30 FROM rolling"""


def amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the company's 7-row and 30-row moving averages of ``amount`` at each merged row."""
    return rolling.rolling_amounts(History.read(spark, data_dir)).select(
        *_ROW, "mean_7", "trend"
    )


AMOUNT_TREND_SQL = f"""
WITH {KNOWN_HISTORY}, {ROLLING} SELECT txn_id, quote_id, company, trade_date, mean_7, trend FROM rolling"""


def daily_rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages of the companies' rolling volume, volatility, trend and days to their last trade."""
    return rolling.daily_rolling_summary(
        rolling.company_day_trends(History.read(spark, data_dir))
    )


DAILY_ROLLING_SUMMARY_SQL = (
    f"WITH {KNOWN_HISTORY}, {ROLLING} SELECT * EXCLUDE (scenario) FROM rolling_summary"
)


def days_to_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each trade to its company's last trade."""
    trades = read_table(spark, data_dir, "trades")
    return rolling.days_to_last_activity(
        trades.select("txn_id", "company", "trade_date")
    )


DAYS_TO_LAST_ACTIVITY_SQL = """
SELECT txn_id, company, trade_date,
       (max(trade_date) FILTER (company IS NOT NULL) OVER (PARTITION BY company) - trade_date)::INT AS days_to_last
FROM trades"""


def calendar_rolling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's volume statistics over rolling windows of 30 and 7 calendar days."""
    return rolling.calendar_rolling_amount(History.read(spark, data_dir))


CALENDAR_ROLLING_AMOUNT_SQL = f"""
WITH {MERGED}, {CALENDAR},
grid AS (
    SELECT trade_date, company
    FROM calendar, (SELECT DISTINCT company FROM trades WHERE company IS NOT NULL AND trade_date IS NOT NULL)
),
reach AS (SELECT company, amount, trade_date + age::INT AS trade_date, age FROM merged, range(30) ages(age))
SELECT trade_date, company, count(amount) AS n_30d, sum(amount) AS sum_30d, avg(amount) AS mean_30d,
       coalesce(stddev_samp(amount), 0) AS std_30d, avg(amount) FILTER (age < 7) AS mean_7d
FROM grid LEFT JOIN reach USING (trade_date, company) GROUP BY trade_date, company"""


def company_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies in the feature set. Only those with a sale get a classifier, and thus a class index."""
    return activity.company_vocabulary(
        activity.company_activity(read_table(spark, data_dir, "trades"))
    )


COMPANY_VOCABULARY_SQL = f"""
WITH {CLEAN_TRADES}
SELECT company, count(*) AS n_trades, count(DISTINCT trade_date) FILTER (amount > 0) AS sale_days,
       sale_days > 0 AS is_class,
       CASE WHEN is_class THEN sum(is_class::INT) OVER (ORDER BY company) - 1 END::INT AS class_index
FROM clean_trades WHERE trade_date IS NOT NULL AND company IS NOT NULL GROUP BY company"""


def company_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and sale row counts by day and company, only for days on which the company has trades."""
    return panel.company_daily_totals(History.read(spark, data_dir))


COMPANY_DAILY_TOTALS_SQL = f"""
WITH {MERGED}
SELECT trade_date, company, coalesce(sum(amount), 0) AS amount, count(*) FILTER (amount > 0) AS n_sales,
       (n_sales > 0)::INT AS sold
FROM merged WHERE trade_date IS NOT NULL GROUP BY trade_date, company"""


def _build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    history = History.read(spark, data_dir)
    return panel.company_day_panel(
        panel.company_daily_totals(history), Calendar.of(history.trades)
    )


def company_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and the ``sold`` and ``dominant`` flags for every company on every day with trades."""
    company_panel = _build_panel(spark, data_dir).filter("company IS NOT NULL")
    return company_panel.select(
        "trade_date", "company", "amount", "sold", "day_amount", "dominant"
    )


COMPANY_DAY_PANEL_SQL = f"""
WITH {KNOWN_HISTORY}, {PANEL} SELECT trade_date, company, amount, sold, day_amount, dominant FROM panel"""


def company_rolling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's mean daily volume over the last seven days with trades."""
    company_panel = _build_panel(spark, data_dir).filter("company IS NOT NULL")
    return company_panel.select("trade_date", "company", "active_days", "avg_amount_7")


COMPANY_ROLLING_AMOUNT_SQL = f"""
WITH {KNOWN_HISTORY}, {PANEL} SELECT trade_date, company, active_days, avg_amount_7 FROM panel"""


def company_sale_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged sale flag, sale recency and sale frequency per company and day with trades."""
    trade_activity = activity.Activity.of(read_table(spark, data_dir, "trades"))
    recency = panel.company_sale_recency(
        trade_activity.days.filter("company IS NOT NULL"), trade_activity.calendar
    )
    return recency.select(
        "trade_date", "company", "sold_prev", "since_sale", "sale_freq_7"
    )


COMPANY_SALE_RECENCY_SQL = f"""
WITH {KNOWN_HISTORY}, {PANEL} SELECT trade_date, company, sold_prev, since_sale, sale_freq_7 FROM panel"""


def company_features_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the six company features as arrays, one row per day, and write the wide table ``company_features``."""
    totals = activity.Activity.from_days(company_daily_totals(spark, data_dir))
    feature_arrays = materialize(
        panel.company_feature_lists(
            panel.company_day_panel(totals.days, totals.calendar)
        )
    )
    first_row = feature_arrays.select("companies").first()
    wide_features = panel.company_feature_columns(
        feature_arrays, first_row.companies if first_row else []
    )
    get_output_store(spark, output_dir).add({"company_features": wide_features})
    return feature_arrays


COMPANY_FEATURES_WIDE_SQL = f"""
WITH {KNOWN_HISTORY}, {PANEL}
SELECT trade_date, coalesce(list(company ORDER BY company) FILTER (company IS NOT NULL), []) AS companies,
       coalesce(list(COLUMNS({list(COMPANY_FEATURES)}) ORDER BY company) FILTER (company IS NOT NULL), []) AS '\\0'
FROM (SELECT DISTINCT trade_date FROM company_days)
LEFT JOIN (SELECT trade_date, company, {", ".join(COMPANY_FEATURES)} FROM panel) USING (trade_date)
GROUP BY trade_date"""


def seller_activity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale recency and frequency for every seller account as of the last day with trades."""
    trades = read_table(spark, data_dir, "trades")
    return panel.activity_snapshot(trades.withColumn("sold", sale_flag()), "seller_id")


SELLER_ACTIVITY_SNAPSHOT_SQL = f"""
WITH {CLEAN_TRADES},
days AS (
    SELECT seller_id, trade_date, coalesce(sum(amount), 0) AS amount, coalesce(max(amount) > 0, false) AS sold,
           dense_rank() OVER (ORDER BY trade_date DESC) - 1 AS age
    FROM clean_trades WHERE trade_date IS NOT NULL GROUP BY seller_id, trade_date
)
SELECT seller_id, max(trade_date) FILTER (sold) AS last_sale_date,
       coalesce(min(age) FILTER (sold), -1)::INT AS since_sale, (count(*) FILTER (sold AND age = 1))::INT AS sold_prev,
       (count(*) FILTER (sold AND age < 7))::INT AS sale_freq_7,
       coalesce(avg(amount) FILTER (age < 7), 0) AS avg_amount_7
FROM days WHERE seller_id IS NOT NULL GROUP BY seller_id"""
