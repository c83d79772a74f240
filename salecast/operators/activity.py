"""Daily trade and sale activity per company.

Joining quotes can fan out a trade but never adds or removes a (company, date) pair, so labels, classes and the
calendar are all derived from one column-pruned scan of the trades, without the market join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, row_number, when

from salecast.functions.values import sale_flag
from salecast.operators.calendar import (
    N_FOLDS,
    TEST_FRACTION,
    Calendar,
    dated,
    explode_folds,
    fill_company_days,
)
from salecast.runtime import materialize


def company_activity(trades: DataFrame) -> DataFrame:
    """Aggregate ``n_trades`` and ``sold`` (0 or 1) by date and company, keeping null companies. Supports streaming."""
    by_day = dated(trades).groupBy("trade_date", "company")
    return by_day.agg(count("*").alias("n_trades"), F.max(sale_flag()).alias("sold"))


@dataclass(frozen=True)
class Activity:
    """A materialized :func:`company_activity` table and the small driver-side lists used to plan jobs."""

    days: DataFrame
    calendar: Calendar

    @staticmethod
    def of(trades: DataFrame) -> Activity:
        """Aggregate the trades in a single scan and materialize the result."""
        return Activity.from_days(company_activity(trades))

    @staticmethod
    def from_days(company_days: DataFrame) -> Activity:
        """Build an ``Activity`` by materializing any table with a ``sold`` flag per date and company."""
        days = materialize(company_days)
        return Activity(days, Calendar.of(days))

    def classes(self, before: date | None = None) -> list[str]:
        """Return the companies to model, in code point order: those with a sale, optionally before a cutoff date."""
        return [
            company
            for company, first_sale in self._first_sales
            if before is None or first_sale < before
        ]

    def spine(self) -> DataFrame:
        """Return a date spine with one row per calendar day in the history."""
        return self.calendar.spine(self.days.sparkSession)

    def sales(self) -> DataFrame:
        """Return one row per date and non-null company with a sale."""
        return self.days.filter("sold = 1 AND company IS NOT NULL").select(
            "trade_date", "company"
        )

    @cached_property
    def _first_sales(self) -> list[Row]:
        return sorted(
            self.sales().groupBy("company").agg(F.min("trade_date")).collect()
        )


def company_vocabulary(daily_activity: DataFrame) -> DataFrame:
    """Count trades and sale days per non-null company, and assign a zero-based class index to those with a sale."""
    by_company = daily_activity.filter("company IS NOT NULL").groupBy("company")
    companies = by_company.agg(
        F.sum("n_trades").alias("n_trades"), F.sum("sold").alias("sale_days")
    )
    class_index = (
        row_number().over(Window.partitionBy("is_class").orderBy("company")) - 1
    )
    return companies.selectExpr("*", "sale_days > 0 AS is_class").withColumn(
        "class_index", when(col("is_class"), class_index)
    )


def multilabel_targets(activity: Activity) -> DataFrame:
    """Return a binary ``label`` for every class on every calendar day."""
    grid = fill_company_days(
        activity.sales().withColumn("label", lit(1)), activity.calendar.all_days()
    )
    return grid.selectExpr("trade_date", "company", "coalesce(label, 0) AS label")


def temporal_split(
    activity: Activity, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return every calendar day with its index, train/test assignment and trade count."""
    days = activity.spine().withColumn(
        "split", activity.calendar.split_side(test_fraction)
    )
    counts = activity.days.groupBy("trade_date").agg(
        F.sum("n_trades").alias("n_trades")
    )
    return days.join(counts, "trade_date", "left").fillna({"n_trades": 0})


def expanding_folds(
    activity: Activity, n_folds: int = N_FOLDS, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return the training and validation dates of each expanding-window fold."""
    days = activity.spine().select(
        "trade_date", explode_folds(activity.calendar.folds(n_folds, test_fraction))
    )
    return days.filter("trade_date < fold_end").selectExpr(
        "fold",
        "trade_date",
        "IF(trade_date < train_end, 'train', 'validate') AS fold_role",
    )


def fold_label_balance(
    activity: Activity, n_folds: int = N_FOLDS, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Count training and validation sale days per fold and class, and flag constant training labels."""
    calendar = activity.calendar
    counts = (
        activity.sales()
        .select("*", explode_folds(calendar.folds(n_folds, test_fraction)))
        .groupBy(
            "fold",
            "company",
            datediff("train_end", lit(calendar.first))
            .cast("bigint")
            .alias("train_days"),
        )
        .agg(
            expr("count_if(trade_date < train_end) AS train_sale_days"),
            expr(
                "count_if(trade_date >= train_end AND trade_date < fold_end) AS validate_sale_days"
            ),
        )
    )
    return counts.selectExpr(
        "*", "train_sale_days IN (0, train_days) AS constant_label"
    )
