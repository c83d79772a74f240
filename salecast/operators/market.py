"""The market join: left join trades to quotes on date, product and origin.

The join key is not unique among quotes, so a trade with three quotes becomes three *merged rows* and counts three
times in every metric; an unmatched trade yields one row. Keys use null-safe equality and exact string comparison.

Only :func:`merged_rows` incurs that fan-out. :func:`weighted_trades` and :func:`merged_totals` derive the same
metrics from per-key counts, so their cost is linear in the input size even when both sides are skewed on one key.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from salecast.functions.values import date_in
from salecast.operators.activity import Activity
from salecast.operators.sampling import Sample, sample_rows
from salecast.operators.skew import (
    KEY,
    JoinSide,
    salted_join,
    find_hot_keys,
    estimate_join_partitions,
    may_be_skewed,
)
from salecast.runtime import broadcast_if_small, run_concurrently, materialize
from salecast.sources import schemas
from salecast.sources.schemas import conform_to_schema, conform_sheet
from salecast.sources.tables import read_table

MARKET_KEY = ("trade_date", "product", "origin_city", "origin_state")
# Quote columns that are renamed in merged rows.
QUOTE_NAMES = {
    "quote_date": "trade_date",
    "company": "market_company",
    "price": "market_price",
    "loaded_at": "quote_loaded_at",
}
# Additive measures of merged_totals, mapped to the equivalent aggregates over merged rows.
_MEASURES = {
    "n_rows": "count(*)",
    "n_sales": "count_if(amount > 0)",
    "n_amounts": "count(amount)",
    "amount": "sum(amount)",
    "n_prices": "count(price)",
    "price_sum": "sum(price)",
    "n_spreads": "count(price - cbot)",
    "spread_sum": "sum(price - cbot)",
}
MEASURES = tuple(_MEASURES)


@dataclass(frozen=True)
class History:
    """Trades and quotes before the join.

    The id columns identify a row and order rows within a day. ``also_on`` lists additional join key columns.
    If ``quotes`` is None, ``trades`` already holds merged rows, and each counts once.
    """

    trades: DataFrame
    quotes: DataFrame | None
    trade_ids: tuple[str, ...] = ("txn_id",)
    quote_ids: tuple[str, ...] = ("quote_id",)
    also_on: tuple[str, ...] = ()
    known_activity: Activity | None = None
    quote_counts: DataFrame | None = None

    @staticmethod
    def of(trades: DataFrame, quotes: DataFrame) -> History:
        """Validate and clean trade and quote DataFrames from any source."""
        return History(
            conform_to_schema(trades, "trades"),
            conform_to_schema(quotes, "market_quotes"),
        )

    @staticmethod
    def of_sheets(trade_sheet: DataFrame, market_sheet: DataFrame) -> History:
        """Validate two tables with spreadsheet headers (case-insensitive) and materialize them with ids in row order."""
        trades = conform_sheet(trade_sheet, "The trade sheet", schemas.TRADE_SHEET)
        quotes = conform_sheet(market_sheet, "The market sheet", schemas.MARKET_SHEET)
        row_id = monotonically_increasing_id()
        return History(
            *_materialize_inputs(
                trades.withColumn("txn_id", row_id),
                quotes.withColumn("quote_id", row_id),
            )
        )

    @staticmethod
    def of_merged(rows: DataFrame) -> History:
        """Validate and clean merged rows identified by trade and quote ids or by workbook line ids."""
        columns = set(schemas.normalize_columns(rows).columns)
        id_cols = max(
            schemas.MERGED_IDS,
            key=lambda ids: (columns.issuperset(ids), len(columns.intersection(ids))),
        )
        schema = {**dict.fromkeys(id_cols, "bigint"), **schemas.MERGED_ROW}
        return History(
            conform_to_schema(rows, "The merged table", schema),
            None,
            trade_ids=id_cols,
            quote_ids=(),
        )

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> History:
        """Read the trade and quote tables from a data directory."""
        return History(
            read_table(spark, data_dir, "trades"),
            read_table(spark, data_dir, "market_quotes"),
        )

    @cached_property
    def activity(self) -> Activity:
        """Trade and sale activity per company and day, computed on first access."""
        return self.known_activity or Activity.of(self.trades)

    @cached_property
    def trade_sample(self) -> Sample:
        """A materialized sample for both hot key detection and block boundaries. Small tables are used in full."""
        sample_df, fraction = sample_rows(self.trades)
        if fraction == 1 and not may_be_skewed(self.trades):
            return Sample(self.trades, fraction)
        required_cols = {*MARKET_KEY, *self.also_on, *self.trade_ids, "company"}
        return Sample(
            materialize(
                sample_df.select(
                    [name for name in sample_df.columns if name in required_cols]
                )
            ),
            fraction,
        )

    @cached_property
    def hot_trade_keys(self) -> dict[Row, int]:
        """Join keys with too many trades for one task, detected on first access."""
        return (
            find_hot_keys(_with_join_key(self.trade_sample.rows, self.also_on))
            if may_be_skewed(self.trades)
            else {}
        )

    @cached_property
    def hot_quote_keys(self) -> dict[Row, int]:
        """Join keys with too many quotes for one task, detected on first access."""
        if self.quote_counts is not None:
            return find_hot_keys(self.quote_counts, "n_rows")
        return (
            find_hot_keys(sample_rows(_keyed_quotes(self)).rows)
            if self._has_many_quotes()
            else {}
        )

    def with_rows(self, trades: DataFrame, quotes: DataFrame | None) -> History:
        """Return a copy with the given trades and quotes, keeping the same id and join key columns."""
        counts_df = self.quote_counts if quotes is self.quotes else None
        return replace(
            self,
            trades=trades,
            quotes=quotes,
            known_activity=None,
            quote_counts=counts_df,
        )

    def with_quote_counts(self) -> History:
        """Precompute quote counts per key, so jobs that need both the counts and the hot keys can skip sampling."""
        counts_df = (
            materialize(_count_quotes(self)) if self._has_many_quotes() else None
        )
        return replace(self, known_activity=self.activity, quote_counts=counts_df)

    def dated(self) -> History:
        """Drop trades with a null date."""
        return self.with_rows(self.trades.filter("trade_date IS NOT NULL"), self.quotes)

    def on_days(self, days: Collection[date | None]) -> History:
        """Filter the history to ``days``. No matches are lost because the date is part of the join key."""
        return self._where(date_in("trade_date", days), date_in("quote_date", days))

    def of_product(self, product: str) -> History:
        """Filter the history to one product."""
        product_filter = col("product") == product
        return self._where(product_filter, product_filter)

    def excerpt(self, days: Collection[date]) -> History:
        """Materialize the feature input columns for ``days``. The result keeps the full history's activity."""
        subset = self.on_days(days)
        required_cols = {
            *schemas.MERGED_ROW,
            *self.trade_ids,
            *self.quote_ids,
            *self.also_on,
        }
        trades, quotes = (
            subset.trades.select(
                [name for name in subset.trades.columns if name in required_cols]
            ),
            subset.quotes,
        )
        if quotes is not None:
            quotes = quotes.select(
                [name for name in quotes.columns if merged_name(name) in required_cols]
            )
        return replace(
            self.with_rows(*_materialize_inputs(trades, quotes)),
            known_activity=self.activity,
        )

    def without_idle_quotes(self) -> History:
        """Drop quotes with no matching trade, which avoids shuffling them when there are few trades."""
        trade_keys_df = broadcast_if_small(
            materialize(_keyed_trades(self).select(KEY).distinct())
        )
        quote_key = struct(
            col("quote_date").alias("trade_date"), *MARKET_KEY[1:], *self.also_on
        )
        return self.with_rows(
            self.trades,
            self.quotes.join(trade_keys_df, quote_key == col(KEY), "left_semi"),
        )

    def _where(self, trades: Column, quotes: Column) -> History:
        return self.with_rows(
            self.trades.filter(trades),
            None if self.quotes is None else self.quotes.filter(quotes),
        )

    def _has_many_quotes(self) -> bool:
        return self.quotes is not None and may_be_skewed(self.quotes)


def merged_name(quote_column: str) -> str:
    """Return the name of a quote column in merged rows."""
    return QUOTE_NAMES.get(quote_column, quote_column)


def _materialize_inputs(
    trades: DataFrame, quotes: DataFrame | None
) -> list[DataFrame | None]:
    return run_concurrently(
        lambda: materialize(trades),
        lambda: None if quotes is None else materialize(quotes),
    )


def _with_join_key(rows: DataFrame, also_on: Sequence[str]) -> DataFrame:
    """Pack the join key into a struct, so null fields compare equal and the join can reuse a groupBy's shuffle."""
    key_cols = (*MARKET_KEY, *also_on)
    return rows.selectExpr(
        f"struct({', '.join(key_cols)}) AS {KEY}",
        *(name for name in rows.columns if name not in key_cols),
    )


def _keyed_trades(history: History) -> DataFrame:
    return _with_join_key(history.trades, history.also_on)


def _keyed_quotes(history: History) -> DataFrame:
    return _with_join_key(
        history.quotes.withColumnsRenamed(QUOTE_NAMES), history.also_on
    )


def _count_quotes(history: History) -> DataFrame:
    if history.quote_counts is not None:
        return history.quote_counts
    return _keyed_quotes(history).groupBy(KEY).agg(count("*").alias("n_rows"))


def _expand_join_key(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(f"{KEY}.*", f"* EXCEPT ({KEY})")


def merged_rows(history: History, how: str = "left") -> DataFrame:
    """Return one row per trade and matching quote. With ``how='inner'``, unmatched trades are dropped."""
    if history.quotes is None:
        return history.trades
    trade_side = JoinSide(
        _keyed_trades(history), history.hot_trade_keys, history.trade_ids
    )
    quote_side = JoinSide(
        _keyed_quotes(history), history.hot_quote_keys, history.quote_ids
    )
    return _expand_join_key(salted_join(trade_side, quote_side, how))


def weighted_trades(history: History) -> DataFrame:
    """Return one row per trade, with its merged row count in ``n_rows``."""
    if history.quotes is None:
        return history.trades.withColumn("n_rows", lit(1).cast("bigint"))
    trade_side = JoinSide(
        _keyed_trades(history), history.hot_trade_keys, history.trade_ids
    )
    return _expand_join_key(
        salted_join(trade_side, JoinSide(_count_quotes(history)), "left")
    ).fillna({"n_rows": 1})


def merged_totals(
    history: History, by_trade: Sequence[str] = (), by_quote: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``MEASURES`` of merged rows per join key, optionally grouped by extra columns from either side.

    Both sides are aggregated before the join. ``n_trades``, ``trade_amount`` and ``n_quotes`` describe the
    pre-join inputs, so they are absent if the history is already merged.
    """
    if history.quotes is None:
        agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in _MEASURES.items())
        return history.trades.groupBy(*MARKET_KEY, *by_trade, *by_quote).agg(*agg_exprs)
    trade_totals_df = (
        _keyed_trades(history)
        .groupBy(KEY, *by_trade)
        .agg(
            F.expr("count(*) AS n_trades"),
            F.expr("count_if(amount > 0) AS sales"),
            F.expr("count(amount) AS amounts"),
            F.expr("sum(amount) AS trade_amount"),
            F.expr("count(price) AS prices"),
            F.expr("sum(price) AS trade_price"),
        )
    )
    quotes_df = _keyed_quotes(history)
    hot_keys = history.hot_quote_keys if by_quote else {}
    n_partitions = estimate_join_partitions(history.trades, history.quotes)
    if (by_quote or (n_partitions and not by_trade)) and not history.hot_quote_keys:
        # Routes rarely repeat within a key, so partial aggregation would save little and cost a second shuffle.
        # With no extra grouping columns, this repartition stops Spark from coalescing the partitions of a large join.
        quotes_df = (
            quotes_df.repartition(n_partitions, KEY)
            if n_partitions
            else quotes_df.repartition(KEY)
        )
    quote_totals_df = quotes_df.groupBy(KEY, *by_quote).agg(
        F.expr("count(*) AS quotes"),
        F.expr("count(cbot) AS cbots"),
        F.expr("sum(cbot) AS quote_cbot"),
    )
    joined_df = salted_join(
        JoinSide(trade_totals_df),
        JoinSide(quote_totals_df, hot_keys, [KEY, *by_quote]),
        "left",
        n_partitions,
    )
    return joined_df.selectExpr("*", "coalesce(quotes, 1) AS copies").selectExpr(
        f"{KEY}.*",
        *by_trade,
        *by_quote,
        "n_trades",
        "trade_amount",
        "coalesce(quotes, 0) AS n_quotes",
        "copies * n_trades AS n_rows",
        "copies * sales AS n_sales",
        "copies * amounts AS n_amounts",
        "copies * trade_amount AS amount",
        "copies * prices AS n_prices",
        "copies * trade_price AS price_sum",
        "coalesce(cbots, 0) * prices AS n_spreads",
        "cbots * trade_price - prices * quote_cbot AS spread_sum",
    )


def roll_up(
    totals: DataFrame, *by: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum additive measures to a coarser grain."""
    return totals.groupBy(*by).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )
