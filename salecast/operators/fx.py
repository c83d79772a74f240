"""Parse USD exchange rates from stored API responses and convert the benchmark price to local currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    schema_of_variant,
    sha2,
    to_date,
    when,
)

from salecast.functions.parsing import parse_decimal
from salecast.runtime import broadcast_if_small, materialize

# JSON path to the rate in a response, and the fallback rate used when there is no valid response.
PAIR, SIDE = "USDBRL", "bid"
FALLBACK_RATE = 5.0

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_bids(polls: DataFrame) -> DataFrame:
    """Add ``bid``, which is null unless the request succeeded and its JSON holds a number or plain decimal string."""
    # The parser ignores content after the first value, so wrap the payload in an array with a sentinel it cannot
    # contain: its own hash. The payload is one complete JSON value if and only if the second element is the sentinel.
    payload = expr("IF(http_status < 400, payload, NULL)")
    sentinel = sha2("payload", 256)
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    responses = from_json(
        wrapped,
        f"array<struct<{PAIR}:struct<{SIDE}:variant>,seal:string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = get("_answers", 1)["seal"] == sentinel
    bids_df = polls.withColumn("_answers", responses).withColumn(
        "bid", when(is_valid, get("_answers", 0)[PAIR][SIDE])
    )
    bid_type = schema_of_variant("bid")
    bid = col("bid")
    parsed_bid = when(bid_type == "STRING", parse_decimal(bid.cast("string"))).when(
        bid_type != "BOOLEAN", bid.try_cast("double")
    )
    return bids_df.withColumn("bid", parsed_bid).drop("_answers")


def latest_fx_rate(polls: DataFrame, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Return one row with the latest poll's rate, or the fallback if that poll failed. Older polls are never used."""
    latest_df = with_bids(polls.orderBy(desc("ts"), desc("poll_id")).limit(1))
    return latest_df.agg(
        F.max("poll_id").alias("poll_id"),
        coalesce(F.max("bid"), lit(fallback_rate)).alias("rate"),
        F.max("bid").isNull().alias("fallback"),
    )


def current_rate(polls: DataFrame) -> Column:
    """Return the rate from :func:`latest_fx_rate` as a scalar subquery."""
    return latest_fx_rate(polls).select("rate").scalar()


def fx_convert(df: DataFrame, rate: Column | float = FALLBACK_RATE) -> DataFrame:
    """Add ``rate`` and ``cbot_local``, the benchmark price in local currency."""
    return df.withColumn("rate", lit(rate)).selectExpr("*", "cbot * rate AS cbot_local")


def fx_convert_by_day(
    quotes: DataFrame, polls: DataFrame, fallback_rate: float = FALLBACK_RATE
) -> DataFrame:
    """Convert each quote using the latest valid poll on or before its date, recording that poll in ``poll_id``.

    Polls are reduced to one closing rate per calendar day first, which turns the as-of lookup into an equi-join.
    """
    latest_valid = expr("max(IF(bid IS NULL, NULL, struct(ts, poll_id, bid))) AS poll")
    closes_df = (
        with_bids(polls)
        .groupBy(to_date("ts").alias("day"))
        .agg(latest_valid)
        .filter("poll IS NOT NULL")
    )
    intervals_df = (
        closes_df.selectExpr("sort_array(collect_list(struct(day, poll))) AS closes")
        .selectExpr(
            "inline(zip_with(closes, slice(closes.day, 2, size(closes)), (this, next) -> struct(this, next)))"
        )
        .selectExpr(
            "this.poll.*",
            "sequence(this.day, coalesce(date_sub(next, 1), this.day)) AS days",
        )
    )
    rates_df = materialize(
        intervals_df.selectExpr("explode(days) AS _rate_day", "poll_id", "bid")
    )
    last_day = rates_df.agg(F.max("_rate_day")).scalar()
    rate_day = when(isnotnull("quote_date"), least("quote_date", last_day))
    joined_df = quotes.withColumn("_rate_day", rate_day).join(
        broadcast_if_small(rates_df), "_rate_day", "left"
    )
    return fx_convert(joined_df, coalesce("bid", lit(fallback_rate))).drop(
        "_rate_day", "bid"
    )


def daily_closes(
    distinct_polls: DataFrame, fallback_rate: float = FALLBACK_RATE
) -> DataFrame:
    """Aggregate parsed polls by ``poll_date`` into ``n_polls``, ``n_failed``, the ``last_poll`` and its ``rate``."""
    per_poll_df = distinct_polls.selectExpr(
        "date(ts) AS poll_date",
        "1 AS n_polls",
        "int(bid IS NULL) AS n_failed",
        "(ts, poll_id, bid) AS last_poll",
    )
    return merge_closes(per_poll_df, fallback_rate)


def merge_closes(closes: DataFrame, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Merge partial :func:`daily_closes` aggregates computed from disjoint sets of polls."""
    return closes.groupBy("poll_date").agg(
        F.sum("n_polls").alias("n_polls"),
        F.sum("n_failed").alias("n_failed"),
        F.max("last_poll").alias("last_poll"),
        coalesce(F.max("last_poll")["bid"], lit(fallback_rate)).alias("rate"),
    )
