"""Assign chronological row numbers to the merged history without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, struct

from salecast.operators.blocks import BLOCK, split_into_blocks
from salecast.operators.market import History, merged_rows
from salecast.runtime import broadcast_if_small, materialize


def chronological_order(history: History) -> DataFrame:
    """Number merged rows chronologically, null dates last: globally (``overall_no``) and per company (``company_no``).

    Each day is split into blocks. Rows are numbered within a block, then offset by the row counts of preceding blocks.
    """
    id_cols = [*history.trade_ids, *history.quote_ids]
    merged_df = materialize(
        merged_rows(history).select(*id_cols, "company", "trade_date")
    )
    blocks = split_into_blocks(merged_df, ["trade_date"], id_cols)
    key_cols = ("trade_date", BLOCK, "company")
    offsets_df = _compute_block_offsets(
        materialize(blocks.rows.groupBy(*key_cols).agg(count("*").alias("n")))
    )
    lookup_df = materialize(
        offsets_df.select(struct(*key_cols).alias("cell"), "overall", "in_company")
    )
    joined_df = blocks.rows.withColumn("cell", struct(*key_cols)).join(
        broadcast_if_small(lookup_df), "cell"
    )
    order_clause = f"ORDER BY {', '.join(id_cols)}"
    return joined_df.repartition(blocks.n_tasks, "trade_date", BLOCK).selectExpr(
        *merged_df.columns,
        f"overall + row_number() OVER (PARTITION BY trade_date, {BLOCK} {order_clause}) AS overall_no",
        f"in_company + row_number() OVER (PARTITION BY trade_date, {BLOCK}, company {order_clause}) AS company_no",
    )


def _compute_block_offsets(row_counts: DataFrame) -> DataFrame:
    """Count the rows in preceding blocks, overall and per company, from the count ``n`` per day, block and company."""
    grouped_by_day = row_counts.groupBy(
        struct(isnull("trade_date").alias("undated"), "trade_date").alias("day")
    )
    prefix_sums = "aggregate(days, array(0L), (starts, day) -> array_append(starts, element_at(starts, -1) + day.n))"
    day_offsets_df = (
        grouped_by_day.agg(F.sum("n").alias("n"))
        .selectExpr("sort_array(collect_list(struct(day, n))) AS days")
        .selectExpr(
            f"inline(arrays_zip(days.day.trade_date, slice({prefix_sums}, 1, size(days)))) AS (day, day_start)"
        )
    )
    preceding_window = f"PARTITION BY trade_date ORDER BY {BLOCK} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return row_counts.join(day_offsets_df, expr("trade_date <=> day")).selectExpr(
        *row_counts.columns,
        f"day_start + coalesce(sum(n) OVER ({preceding_window}), 0) AS overall",
        f"sum(n) OVER (PARTITION BY company ORDER BY trade_date NULLS LAST, {BLOCK}) - n AS in_company",
    )
