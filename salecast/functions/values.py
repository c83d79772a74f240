"""Business rules and column helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, isnull, lit, month, quarter, weekday


def is_sale(amount_col: str = "amount") -> Column:
    """Return true for positive amounts. Cancellations (zero), reversals (negative) and nulls are not sales."""
    return expr(f"coalesce({amount_col} > 0, false)")


def sale_flag(amount_col: str = "amount") -> Column:
    """Return :func:`is_sale` as 0 or 1."""
    return is_sale(amount_col).cast("int")


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null when all values in the group are null."""
    return expr(f"coalesce(sum({column}), 0)")


def calendar_features(date_col: str = "trade_date") -> dict[str, Column]:
    """Extract the weekday (Monday is 0), month and quarter from a date column."""
    return {
        "weekday": weekday(date_col),
        "month": month(date_col),
        "quarter": quarter(date_col),
    }


def dominance_flag(
    amount_col: str = "amount", daily_total_col: str = "day_amount"
) -> Column:
    """Return 1 if the amount's share of the daily total exceeds 50%, or it is positive and the total is 0; else 0."""
    return expr(
        f"IF(IF({daily_total_col} = 0, {amount_col} > 0, try_divide({amount_col}, {daily_total_col}) > 0.5), 1, 0)"
    )


def date_in(column: str, dates: Collection[date | None]) -> Column:
    """Build an IN filter that supports Parquet predicate pushdown. A None in ``dates`` matches null dates."""
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(day for day in dates if day is not None)
    )
    predicate = expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
    return predicate | isnull(column) if None in dates else predicate


def typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from nested lists and dicts, sent as one JSON string (``lit`` sends each element)."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def string_array_literal(values: Collection[str]) -> Column:
    """A constant ``array<string>``."""
    return typed_literal(list(values), "array<string>")
