"""Trading calendar: observed trade dates and time-based training, validation and hold-out splits."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, sequence, when

from salecast.errors import HistoryError
from salecast.functions.values import typed_literal

TEST_FRACTION = 0.2
N_FOLDS = 5


class Fold(NamedTuple):
    """A time-based split that trains on dates before ``train_end`` and evaluates on ``[train_end, end)``."""

    number: int
    train_end: date
    end: date


@dataclass(frozen=True)
class Calendar:
    """The dates with at least one trade, in ascending order. Splits also count the gap days between them."""

    observed: tuple[date, ...]

    @staticmethod
    def of(df: DataFrame) -> Calendar:
        """Build a calendar from any DataFrame with a ``trade_date`` column."""
        return Calendar(tuple(sorted(distinct_days(dated(df)))))

    @property
    def first(self) -> date:
        """The earliest trade date."""
        return self._require_days()[0]

    @property
    def last(self) -> date:
        """The latest trade date."""
        return self._require_days()[-1]

    def ahead(self, n_days: int = 1) -> date:
        """Return the date ``n_days`` after the latest trade date."""
        return self.last + timedelta(n_days)

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return all dates in the history, with or without trades, optionally limited to an inclusive range."""
        if not self.observed:
            return []
        first, last = max(first, self.first), min(last, self.last)
        return [first + timedelta(offset) for offset in range((last - first).days + 1)]

    def last_known_days(self, days_ahead: int = 0) -> dict[date, date | None]:
        """Map each date in the history, plus ``days_ahead`` future dates, to its previous trade date, if any."""
        days = self.days() + [self.ahead(step + 1) for step in range(days_ahead)]
        prev_days = (None, *self.observed)
        return {day: prev_days[bisect_left(self.observed, day)] for day in days}

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last dates as literal columns. Both are null if the calendar is empty."""
        first = min(self.observed, default=None)
        last = max(self.observed, default=None)
        return lit(first).cast("date"), lit(last).cast("date")

    def observed_days(self) -> Column:
        """Return the dates with trades as an array column."""
        return typed_literal(self.observed, "array<date>")

    def all_days(self) -> Column:
        """Return every date from the first to the last as an array column."""
        return sequence(*self.bounds()) if self.observed else self.observed_days()

    def spine(self, spark: SparkSession) -> DataFrame:
        """Return a date spine covering the history, with ``trade_date`` and a zero-based ``day_no``."""
        first, n_days = (
            (self.first, (self.ahead() - self.first).days)
            if self.observed
            else (date.max, 0)
        )
        return spark.range(n_days).selectExpr(
            f"DATE '{first}' + int(id) AS trade_date", "int(id) AS day_no"
        )

    def holdout(self, test_fraction: float = TEST_FRACTION) -> Fold:
        """Return fold 0, which holds out the last ``test_fraction`` of the days."""
        if not 0 <= test_fraction < 1:
            raise ValueError(
                f"The hold-out share must be at least 0 and below 1, not {test_fraction}."
            )
        n_days = (self.ahead() - self.first).days
        return Fold(
            0, self.first + timedelta(int(n_days * (1 - test_fraction))), self.ahead()
        )

    def folds(
        self, n_folds: int = N_FOLDS, test_fraction: float = TEST_FRACTION
    ) -> list[Fold]:
        """Return expanding-window folds with contiguous, equal-length validation periods that end at the hold-out."""
        end = self.holdout(test_fraction).train_end
        n_days = (end - self.first).days
        if n_days <= n_folds:
            raise HistoryError(
                f"{n_folds} folds need more than {n_folds} training days, but there are {n_days}."
            )
        fold_length = timedelta(n_days // (n_folds + 1))
        start = end - n_folds * fold_length
        return [
            Fold(i + 1, start + i * fold_length, start + (i + 1) * fold_length)
            for i in range(n_folds)
        ]

    def split_side(self, test_fraction: float = TEST_FRACTION) -> Column:
        """Return a column that assigns each row to 'train' or 'test' by ``trade_date``."""
        test_start = self.holdout(test_fraction).train_end if self.observed else None
        return when(col("trade_date") < lit(test_start), "train").otherwise("test")

    def _require_days(self) -> tuple[date, ...]:
        if not self.observed:
            raise HistoryError("The history has no dated trades.")
        return self.observed


def dated(df: DataFrame) -> DataFrame:
    """Filter out rows with a null ``trade_date``."""
    return df.filter("trade_date IS NOT NULL")


def distinct_days(df: DataFrame, column: str = "trade_date") -> set[date | None]:
    """Collect the distinct values of a date column. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def explode_folds(folds: list[Fold]) -> Column:
    """Return a generator column that repeats each row per fold, adding ``fold``, ``train_end`` and ``fold_end``."""
    structs = (
        f"struct({fold.number} AS fold, DATE '{fold.train_end}' AS train_end, DATE '{fold.end}' AS fold_end)"
        for fold in folds
    )
    return expr(f"inline(array({', '.join(structs)}))")


def densify_calendar(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Fill in missing calendar days in a daily table. Added rows have null values and ``observed`` set to false."""
    days = calendar.spine(daily.sparkSession).select("trade_date")
    return days.join(
        daily.withColumn("observed", lit(True)), "trade_date", "left"
    ).fillna({"observed": False})


def fill_company_days(company_days: DataFrame, days: Column) -> DataFrame:
    """Add null-filled rows for each company's missing dates in ``days``, along with a zero-based ``day_no``.

    Each company's rows are collected into an array to find the gaps; there is at most one row per company and date.
    """
    fields = [
        (name, data_type)
        for name, data_type in company_days.dtypes
        if name not in ("trade_date", "company")
    ]
    row_sql = ", ".join(["trade_date", *(name for name, _ in fields)])
    null_sql = ", ".join(
        [
            "day AS trade_date",
            *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in fields),
        ]
    )
    by_company = company_days.groupBy("company").agg(
        expr(f"collect_list(struct({row_sql})) AS known")
    )
    gaps = f"transform(array_except(days, known.trade_date), day -> struct({null_sql}))"
    filled = by_company.withColumn("days", days).selectExpr(
        "company", f"posexplode(sort_array(concat(known, {gaps})))"
    )
    return filled.selectExpr("company", "pos AS day_no", "col.*")


def date_bounds(trades: DataFrame) -> DataFrame:
    """Return one row with the first and last dates, the calendar and observed day counts, and the null-date count."""
    return (
        trades.groupBy("trade_date")
        .agg(count("*").alias("n_trades"))
        .selectExpr(
            "min(trade_date) AS first_date",
            "max(trade_date) AS last_date",
            "coalesce(datediff(max(trade_date), min(trade_date)) + 1L, 0) AS calendar_days",
            "count(trade_date) AS observed_days",
            "coalesce(sum(IF(trade_date IS NULL, n_trades, 0)), 0) AS undated_trades",
        )
    )
