"""Data quality checks for the training inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from salecast.functions.values import total
from salecast.operators.market import History, merged_totals
from salecast.sources.schemas import TRADE_SHEET

NAME_COLUMNS = ("company", "product", "origin_city")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and the exact ``n_distinct`` for every column in a single scan.

    Values are unpivoted into one column per data type, which avoids casting to string and keeps shuffled rows narrow.
    """
    slots = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(sorted({dtype for _, dtype in df.dtypes}))
    }
    stack_args = (
        ", ".join(
            [
                str(i),
                *(
                    f"`{name}`" if dtype == slot_type else f"CAST(NULL AS {slot_type})"
                    for slot_type in slots
                ),
            ]
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    stacked = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (at, {', '.join(slots.values())})"
    )
    is_missing = " AND ".join(f"{slot} IS NULL" for slot in slots.values())
    profile = (
        stacked.groupBy(stacked.columns)
        .agg(count("*").alias("n"))
        .groupBy("at")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"sum(IF({is_missing}, n, 0)) AS n_missing"),
            expr(f"count_if(NOT ({is_missing})) AS n_distinct"),
        )
    )
    column_lookup = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "at", "column_name"
    )
    return column_lookup.join(profile, "at", "left").drop("at").fillna(0)


def join_fanout_audit(history: History) -> DataFrame:
    """Count trades matching zero or multiple quotes, with pre- and post-join totals, per day (including null dates)."""
    return (
        merged_totals(history)
        .groupBy("trade_date")
        .agg(
            expr("sum(n_trades) AS n_trades"),
            expr("sum(IF(n_quotes = 0, n_trades, 0)) AS n_unmatched"),
            expr("sum(IF(n_quotes > 1, n_trades, 0)) AS n_multiplied"),
            expr("max(n_quotes) AS max_quotes"),
            expr("sum(n_rows) AS n_merged"),
            total("trade_amount").alias("amount_before"),
            total("amount").alias("amount_after"),
        )
    )


def count_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Count duplicate trades (equal in every sheet column) and the volume they add, per day and company.

    No job deduplicates trades, as identical rows can be separate deals. This shows how much they could inflate features.
    """
    duplicates = (
        trades.groupBy(*TRADE_SHEET)
        .agg(expr("count(*) - 1 AS n_extra"))
        .filter("n_extra > 0")
    )
    grouped = duplicates.groupBy("trade_date", "company")
    return grouped.agg(
        F.sum("n_extra").alias("n_resent"),
        total("n_extra * amount").alias("resent_amount"),
    )


def find_name_collisions(
    trades: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Find values in each of ``columns`` that differ only in case or leading and trailing spaces."""
    spellings = (
        trades.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(expr("lower(trim(spelling)) AS folded"), count("*").alias("n_trades"))
    )
    n_spellings = count("*").over(Window.partitionBy("column_name", "folded"))
    return spellings.withColumn("n_spellings", n_spellings).filter("n_spellings > 1")
