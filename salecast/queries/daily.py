"""Queries that aggregate market activity by day, product and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.functions.values import calendar_features
from salecast.operators import calendar, daily, routes
from salecast.operators.market import History, merged_totals, roll_up
from salecast.operators.panel import company_daily_totals
from salecast.queries.shared_sql import (
    CALENDAR,
    DAILY,
    KNOWN_HISTORY,
    MERGED,
    SHARES,
    TOP_PRODUCTS,
)
from salecast.runtime import materialize
from salecast.sources.tables import read_table


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, price, spread, product, state, route and calendar features for each day with trades."""
    return daily.daily_summary(History.read(spark, data_dir))


DAILY_FEATURES_SQL = (
    f"WITH {KNOWN_HISTORY}, {DAILY} SELECT * EXCLUDE (scenario) FROM daily"
)


def sellers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that sold on each day with trades."""
    return daily.sellers_per_day(company_daily_totals(History.read(spark, data_dir)))


SELLERS_PER_DAY_SQL = f"""
WITH {MERGED},
counts AS (
    SELECT trade_date, company, count(company) FILTER (amount > 0) AS n FROM merged
    WHERE trade_date IS NOT NULL GROUP BY ALL
)
SELECT trade_date, coalesce(list(company ORDER BY company) FILTER (n > 0), []) AS sellers,
       coalesce(list(n ORDER BY company) FILTER (n > 0), []) AS sale_rows
FROM counts GROUP BY trade_date"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by merged row count."""
    return daily.top_products(merged_totals(History.read(spark, data_dir)))


TOP_PRODUCTS_SQL = f"WITH {MERGED}, {TOP_PRODUCTS} SELECT product, product_rank, n_rows FROM top_products"


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top product's share of the daily row count."""
    totals_by_key = merged_totals(History.read(spark, data_dir))
    product_totals = materialize(
        roll_up(
            totals_by_key, "trade_date", "product", measures=["n_rows", "n_amounts"]
        )
    )
    return daily.product_mix(product_totals, daily.top_product_names(product_totals))


PRODUCT_MIX_SQL = f"""
WITH {KNOWN_HISTORY}, {TOP_PRODUCTS}, share_products AS (FROM top_products), {SHARES}
SELECT trade_date, product, share FROM shares"""


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume over a continuous date range, with null values for days without trades."""
    history = History.read(spark, data_dir)
    totals = (
        calendar.dated(merged_totals(history))
        .groupBy("trade_date")
        .agg(*daily.aggregate_columns("total_amount", "n_trades"))
    )
    with_weekday = totals.withColumns(calendar_features())
    dense = calendar.densify_calendar(
        with_weekday, calendar.Calendar.of(history.trades)
    )
    return dense.select("trade_date", "observed", "total_amount", "n_trades", "weekday")


DENSIFY_CALENDAR_SQL = f"""
WITH {KNOWN_HISTORY}, {DAILY}, {CALENDAR}
SELECT trade_date, scenario IS NOT NULL AS observed, total_amount, n_trades, weekday
FROM calendar LEFT JOIN daily USING (trade_date)"""


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range available for historical scoring and the number of days in it with trades."""
    return calendar.date_bounds(read_table(spark, data_dir, "trades"))


DATE_BOUNDS_SQL = """
SELECT min(trade_date) AS first_date, max(trade_date) AS last_date,
       coalesce(last_date - first_date + 1, 0) AS calendar_days, count(DISTINCT trade_date) AS observed_days,
       count(*) - count(trade_date) AS undated_trades
FROM trades"""


def state_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary for each origin state and product."""
    return daily.state_daily_features(History.read(spark, data_dir))


STATE_DAILY_FEATURES_SQL = f"""
WITH {MERGED}
SELECT trade_date, origin_state, product, coalesce(sum(amount), 0) AS total_amount, count(amount) AS n_trades,
       avg(price) AS avg_price, count(DISTINCT (origin_city, destination_city)) AS n_routes,
       count(DISTINCT company) FILTER (amount > 0) AS n_selling,
       avg(total_amount) OVER (PARTITION BY origin_state, product ORDER BY trade_date ROWS 6 PRECEDING) AS avg_total_7
FROM merged WHERE trade_date IS NOT NULL GROUP BY trade_date, origin_state, product"""


def route_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average spread between trade price and benchmark by month, product and route."""
    return routes.route_spreads(daily.route_totals(History.read(spark, data_dir)))


ROUTE_SPREADS_SQL = f"""
WITH {MERGED}
SELECT date_trunc('month', trade_date)::DATE AS month_start, product, origin_city, destination_city,
       count(*) AS n_rows, count(DISTINCT txn_id) AS n_trades, coalesce(sum(amount), 0) AS total_amount,
       avg(price - cbot) AS avg_spread
FROM merged WHERE trade_date IS NOT NULL AND quote_id IS NOT NULL GROUP BY ALL"""


def approx_daily_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per day and over the trailing 30 days."""
    return routes.approx_daily_routes(daily.route_totals(History.read(spark, data_dir)))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.15% of the merged rows."""
    return routes.busiest_routes(daily.route_totals(History.read(spark, data_dir)))


APPROX_TOP_ROUTES_SQL = f"""
WITH {MERGED}
SELECT origin_city, destination_city, count(*) AS n_rows FROM merged
WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY origin_city, destination_city QUALIFY n_rows >= sum(n_rows) OVER () * 0.0015::DOUBLE"""
