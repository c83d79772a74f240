"""Daily market-wide metrics, derived from the additive totals of the market join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)

from salecast.functions.names import ROUTE_FEATURES, VOLUME_FEATURES
from salecast.functions.values import calendar_features, is_sale, string_array_literal
from salecast.operators.calendar import dated
from salecast.operators.market import MEASURES, History, merged_totals, roll_up

TOP_PRODUCTS = 5
RECENT_DAYS = 7

_AGGREGATE_EXPRS = {
    "n_rows": "sum(n_rows)",
    "total_amount": "coalesce(sum(amount), 0)",
    "n_trades": "sum(n_amounts)",
    "avg_amount": "try_divide(sum(amount), sum(n_amounts))",
    "avg_price": "try_divide(sum(price_sum), sum(n_prices))",
    "avg_spread": "try_divide(sum(spread_sum), sum(n_spreads))",
    "n_products": "count(DISTINCT product)",
    "n_origin_states": "count(DISTINCT origin_state)",
    "n_routes": "sum(n_routes)",
}


def aggregate_columns(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named merged-row metrics from pre-aggregated totals."""
    return [expr(f"{_AGGREGATE_EXPRS[name]} AS {name}") for name in names]


def route_totals(history: History) -> DataFrame:
    """Aggregate totals by day, product, origin and destination. Unmatched trades have a null destination."""
    return merged_totals(history, by_quote=["destination_city"])


def aggregate_market_totals(history: History) -> DataFrame:
    """Aggregate totals by day, product and state into a small table from which all daily features can be derived.

    A route can serve several products in a day. It is counted for only one, so ``n_routes`` is additive within a day.
    """
    route_window = Window.partitionBy(
        "trade_date", "origin_city", "destination_city"
    ).orderBy("product", "origin_state")
    routes_df = route_totals(history).withColumn(
        "n_routes", (row_number().over(route_window) == 1).cast("int")
    )
    return roll_up(
        routes_df,
        "trade_date",
        "product",
        "origin_state",
        measures=(*MEASURES, "n_routes"),
    )


def daily_features(totals: DataFrame, products: Sequence[str] = ()) -> DataFrame:
    """Compute volume, prices, distinct counts, calendar fields and the ``shares`` of ``products`` per trading day."""
    names = (*VOLUME_FEATURES, *ROUTE_FEATURES)
    agg_exprs = aggregate_columns(*(name for name in names if name in _AGGREGATE_EXPRS))
    daily_df = (
        dated(totals).groupBy("trade_date").agg(*agg_exprs, _product_shares(products))
    )
    return daily_df.withColumns(calendar_features()).selectExpr(
        "trade_date", *names, "shares"
    )


def daily_summary(history: History) -> DataFrame:
    """Compute :func:`daily_features` for a history, without product shares."""
    return daily_features(aggregate_market_totals(history)).drop("shares")


def _product_shares(products: Sequence[str]) -> Column:
    """Compute each product's share of the group's rows with a non-null product and amount."""
    total_count = expr("sum(IF(product IS NULL, 0, n_amounts))")
    counts = (
        F.sum(when(col("product") == product, col("n_amounts")).otherwise(0))
        for product in products
    )
    return (
        array(*(try_divide(count, total_count) for count in counts))
        .cast("array<double>")
        .alias("shares")
    )


def top_products(totals: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by merged row count, ranked from 1. Ties are broken by name in code point order."""
    counts_df = roll_up(
        totals.filter("product IS NOT NULL"), "product", measures=["n_rows"]
    )
    top_df = counts_df.orderBy(desc("n_rows"), "product").limit(n)
    ranked_df = top_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(-n_rows AS key, product, n_rows))))"
    )
    return ranked_df.selectExpr("col.product", "pos + 1 AS product_rank", "col.n_rows")


def top_product_names(totals: DataFrame, n: int = TOP_PRODUCTS) -> list[str]:
    """Collect the names of :func:`top_products` in rank order."""
    return [
        row.product
        for row in sorted(
            top_products(totals, n).collect(), key=lambda row: row.product_rank
        )
    ]


def product_mix(totals: DataFrame, products: Sequence[str]) -> DataFrame:
    """Compute the ``share`` of rows for each of ``products`` per trading day."""
    daily_df = dated(totals).groupBy("trade_date").agg(_product_shares(products))
    return daily_df.select(
        "trade_date",
        inline(arrays_zip(string_array_literal(products), "shares")).alias(
            "product", "share"
        ),
    )


def sellers_per_day(company_days: DataFrame) -> DataFrame:
    """Return the sorted ``sellers`` per trading day, with their sale counts in the parallel array ``sale_rows``."""
    seller_expr = (
        "IF(n_sales > 0 AND company IS NOT NULL, struct(company, n_sales), NULL)"
    )
    daily_df = company_days.groupBy("trade_date").agg(
        expr(f"sort_array(collect_list({seller_expr})) AS sold")
    )
    return daily_df.selectExpr(
        "trade_date", "sold.company AS sellers", "sold.n_sales AS sale_rows"
    )


def state_daily_features(history: History) -> DataFrame:
    """Compute daily metrics by origin state and product, with mean volume over each group's last seven trading days."""
    grain = ["trade_date", "origin_state", "product"]
    routes_df = route_totals(history).withColumn("n_routes", lit(1))
    sellers_df = history.trades.filter(is_sale()).select(*grain, "company").distinct()
    daily_df = (
        dated(routes_df.unionByName(sellers_df, allowMissingColumns=True))
        .groupBy(*grain)
        .agg(
            *aggregate_columns("total_amount", "n_trades", "avg_price", "n_routes"),
            F.count("company").alias("n_selling"),
        )
    )
    window = (
        Window.partitionBy("origin_state", "product")
        .orderBy("trade_date")
        .rowsBetween(1 - RECENT_DAYS, 0)
    )
    return daily_df.withColumn("avg_total_7", avg("total_amount").over(window))
