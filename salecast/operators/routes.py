"""Metrics per route (an origin and destination city pair). Route cardinality grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, trunc

from salecast.operators.calendar import dated
from salecast.operators.daily import aggregate_columns
from salecast.operators.market import roll_up
from salecast.runtime import materialize

ROUTE = ("origin_city", "destination_city")
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
BUSY_ROUTE_SHARE = 0.0015


def route_spreads(route_totals: DataFrame) -> DataFrame:
    """Aggregate row count, trade count, volume and mean spread of quoted trades per month, product and route.

    A trade has one join key, so it occurs in one total per destination and needs no distinct count.
    """
    return (
        dated(route_totals)
        .filter("n_quotes > 0")
        .groupBy(trunc("trade_date", "month").alias("month_start"), "product", *ROUTE)
        .agg(
            *aggregate_columns("n_rows"),
            F.sum("n_trades").alias("n_trades"),
            *aggregate_columns("total_amount", "avg_spread"),
        )
    )


def approx_daily_routes(route_totals: DataFrame, n_days: int = 30) -> DataFrame:
    """Estimate the distinct route count for each day and for its trailing window of ``n_days`` calendar days.

    Each day is reduced to one HyperLogLog sketch. The trailing count merges sketches, which avoids shuffling a route
    once for every window that contains it.
    """
    # xxhash64 skips nulls, so the flag distinguishes a null origin from a null destination.
    route_hash = "xxhash64(origin_city IS NULL, origin_city, destination_city)"
    sketch = expr(f"hll_sketch_agg({route_hash}, {SKETCH_BITS}) AS routes")
    daily_sketches = (
        dated(route_totals)
        .groupBy("trade_date")
        .agg(*aggregate_columns("n_rows"), sketch)
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {n_days - 1})) AS age"
    )
    windowed = exploded.groupBy(date_add("trade_date", "age").alias("trade_date")).agg(
        expr("max(IF(age = 0, n_rows, NULL)) AS n_rows"),
        expr("max(IF(age = 0, hll_sketch_estimate(routes), NULL)) AS n_routes"),
        expr(f"hll_sketch_estimate(hll_union_agg(routes)) AS n_routes_{n_days}"),
    )
    return windowed.filter("n_rows IS NOT NULL")


def busiest_routes(
    route_totals: DataFrame, min_share: float = BUSY_ROUTE_SHARE
) -> DataFrame:
    """Return the routes with at least ``min_share`` of the merged rows where both cities are non-null.

    Counts are exact: map-side aggregation already reduces the shuffle, so a frequency sketch would save nothing.
    """
    counts = materialize(
        roll_up(route_totals.dropna(subset=ROUTE), *ROUTE, measures=["n_rows"])
    )
    return counts.filter(
        col("n_rows") >= counts.agg(F.sum("n_rows") * min_share).scalar()
    )
