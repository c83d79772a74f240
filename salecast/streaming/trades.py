"""Streaming jobs for trades.

Jobs that need quotes join per micro-batch, which lets them read only the quotes for that batch's days and reuse
the skew handling of the batch jobs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from salecast.operators.activity import company_activity
from salecast.operators.calendar import dated, distinct_days
from salecast.operators.daily import aggregate_columns
from salecast.operators.market import History, merged_rows, merged_totals, roll_up
from salecast.operators.panel import activity_snapshot
from salecast.operators.rolling import LONG_WINDOW, latest_rolling_amounts
from salecast.runtime import materialize
from salecast.sources.store import DayPartitionedRows, Store
from salecast.streaming.job import StreamJob, to_batch_session, union_with_previous
from salecast.streaming.quotes import QuoteLookup

MAX_QUOTE_DELAY = timedelta(days=7)
_ORIGIN = ("product", "origin_city", "origin_state")


def enrich_trades(trades: DataFrame, quotes: DataFrame, store: Store) -> StreamJob:
    """Join incoming trades with quotes and append the result to the ``merged`` table."""
    lookup = QuoteLookup(quotes, store, "enrich_trades")

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        return {"merged": merged_rows(lookup.history(batch))}

    return StreamJob(lookup.job, trades, store, build_tables)


def daily_summary(trades: DataFrame, quotes: DataFrame, store: Store) -> StreamJob:
    """Maintain ``daily``: volume, price, spread and product count per day.

    State is stored in ``totals`` as additive sums per day and product, so it does not grow with the number of trades.
    """
    lookup = QuoteLookup(
        quotes.select("quote_date", *_ORIGIN, "cbot"), store, "daily_summary"
    )

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        new_totals = roll_up(
            merged_totals(lookup.history(batch)), "trade_date", "product"
        )
        totals = materialize(
            roll_up(
                union_with_previous(new_totals, store.newest("totals")),
                "trade_date",
                "product",
            )
        )
        aggregates = aggregate_columns(
            "total_amount", "n_trades", "n_products", "avg_price", "avg_spread"
        )
        return {
            "totals": totals,
            "daily": totals.groupBy("trade_date").agg(*aggregates),
        }

    projected = dated(trades).select("trade_date", *_ORIGIN, "price", "amount")
    return StreamJob(lookup.job, projected, store, build_tables)


def company_state(trades: DataFrame, store: Store) -> StreamJob:
    """Maintain ``companies``: sale days, last sale, recency and frequency per company.

    A late trade can add an observed day in the middle of the history, so the state store retains every company-day.
    """

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        company_days = to_batch_session(batch, store)
        counts = company_days.groupBy("company").agg(F.sum("sold").alias("sale_days"))
        return {
            "companies": counts.join(
                activity_snapshot(company_days, "company"), "company"
            )
        }

    return StreamJob(
        "company_state", company_activity(trades), store, build_tables, "complete"
    )


def rolling_amount(trades: DataFrame, quotes: DataFrame, store: Store) -> StreamJob:
    """Maintain ``rolling``: statistics over each company's last 30 merged rows, by trade date rather than arrival.

    State is stored in ``tails`` as each company's last 30 trades. Each task applies that limit before the shuffle.
    """
    lookup = QuoteLookup(quotes.select("quote_date", *_ORIGIN), store, "rolling_amount")

    def build_tables(batch: DataFrame) -> dict[str, DataFrame]:
        newest_first = Window.partitionBy("company").orderBy(
            desc("trade_date"), desc("txn_id")
        )
        ranked = union_with_previous(batch, store.newest("tails")).withColumn(
            "age", row_number().over(newest_first)
        )
        latest_trades = materialize(ranked.filter(f"age <= {LONG_WINDOW}").drop("age"))
        return {
            "tails": latest_trades,
            "rolling": latest_rolling_amounts(lookup.history(latest_trades)),
        }

    valid_trades = dated(trades).filter("company IS NOT NULL")
    projected = valid_trades.select(
        "txn_id", "trade_date", "company", *_ORIGIN, "amount"
    )
    return StreamJob(lookup.job, projected, store, build_tables)


def _bucket_by_load_time(
    trades: DataFrame, quotes: DataFrame, max_delay: timedelta
) -> History:
    """Add a load-time bucket to the join key so rows with null dates only match rows loaded around the same time.

    A bucket is as wide as a quote's full join window, so each trade falls in one bucket and each quote in at most two.
    """
    tolerance = f"INTERVAL {int(max_delay.total_seconds()) + 1} SECONDS"

    def bucket_expr(date_col: str, ts_expr: str) -> str:
        return f"IF({date_col} IS NULL, ({ts_expr} - TIMESTAMP_NTZ '0001-01-01') div (2 * {tolerance}), 0)"

    bucket_bounds = ", ".join(
        bucket_expr("quote_date", f"loaded_at {sign} {tolerance}") for sign in "-+"
    )
    return History(
        trades.selectExpr("*", f"{bucket_expr('trade_date', 'loaded_at')} AS slot"),
        quotes.selectExpr("*", f"explode(sequence({bucket_bounds})) AS slot"),
        also_on=("slot",),
    )


def pair_with_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    store: Store,
    max_delay: timedelta = MAX_QUOTE_DELAY,
) -> StreamJob:
    """Append to ``pairs`` every trade-quote pair that shares a join key and was loaded at most ``max_delay`` apart.

    Spark's built-in stream-stream join drops rows behind the watermark and sends all rows of a hot key to one task.
    Instead, each batch is written to ``trade_arrivals`` and ``quote_arrivals``, partitioned by day, and its load-time
    range to ``arrival_spans``. However long the stream has run, a batch reads only the matching day partitions of
    earlier batches within ``max_delay`` of its range. Each pair is emitted when its second row arrives.
    """
    tolerance = lit(max_delay)

    def join_within_delay(trades_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
        history = _bucket_by_load_time(trades_df, quotes_df, max_delay)
        matched = merged_rows(history, "inner").selectExpr(
            "*", "quote_loaded_at - loaded_at AS delay"
        )
        return matched.filter(F.abs("delay") <= tolerance).selectExpr(
            "txn_id",
            "quote_id",
            "trade_date",
            "company",
            "bigint(delay) AS quote_delay_s",
            "price - cbot AS spread",
        )

    def build_tables(batch: DataFrame) -> dict[str, DataFrame | DayPartitionedRows]:
        new_rows = materialize(batch)
        load_index = len(store.loads("arrival_spans"))
        new_trades = new_rows.filter("trade.txn_id IS NOT NULL").select(
            "trade.*", "loaded_at"
        )
        new_quotes = new_rows.filter("quote.quote_id IS NOT NULL").select(
            "quote.*", "loaded_at"
        )
        span = new_rows.selectExpr(
            f"{load_index} AS position",
            "min(loaded_at) AS first",
            "max(loaded_at) AS last",
        )
        if (spans := store.newest("arrival_spans")) is None:
            pairs = join_within_delay(new_trades, new_quotes)
        else:
            min_ts = span.select("first").scalar()
            max_ts = span.select("last").scalar()
            overlapping = spans.filter(
                (col("last") >= min_ts - tolerance)
                & (col("first") <= max_ts + tolerance)
            )
            load_indices = [row.position for row in overlapping.collect()]
            trade_days = distinct_days(new_trades)
            quote_days = distinct_days(new_quotes, "quote_date")
            old_trades = store.read_days(
                "trade_arrivals",
                dict.fromkeys(load_indices, quote_days),
                new_trades.schema,
            )
            old_quotes = store.read_days(
                "quote_arrivals",
                dict.fromkeys(load_indices, trade_days),
                new_quotes.schema,
            )
            pairs = join_within_delay(
                new_trades, new_quotes.unionByName(old_quotes)
            ).unionByName(join_within_delay(old_trades, new_quotes))
        return {
            "trade_arrivals": DayPartitionedRows(new_trades),
            "quote_arrivals": DayPartitionedRows(new_quotes, "quote_date"),
            "arrival_spans": union_with_previous(span, spans).hint("rebalance"),
            "pairs": pairs,
        }

    origin_cols = ", ".join(_ORIGIN)
    trade_rows = trades.selectExpr(
        f"struct(txn_id, trade_date, {origin_cols}, company, price) AS trade",
        "loaded_at",
    )
    quote_rows = quotes.selectExpr(
        f"struct(quote_id, quote_date, {origin_cols}, cbot) AS quote", "loaded_at"
    )
    return StreamJob(
        "pair_with_quotes",
        trade_rows.unionByName(quote_rows, allowMissingColumns=True),
        store,
        build_tables,
    )
