"""Split ordered groups into evenly sized blocks to parallelize window functions over very large groups.

Block boundaries are sampled, as in a range partitioner, and materialized before use so that retried tasks see the
same boundaries. They affect only the partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from salecast.operators.sampling import Sample
from salecast.runtime import broadcast_if_small, materialize, get_shuffle_partitions

BLOCK = "_block"
HOME = "_home"
RANK = "_rank"

# Blocks are sized so that each task gets several, subject to these row limits.
MIN_BLOCK_ROWS = 8_000
MAX_BLOCK_ROWS = 2_000_000
BLOCKS_PER_TASK = 4
TASKS_PER_PARTITION = 2
MIN_TASKS = 4
SAMPLES_PER_BLOCK = 256
# Page size for boundary lookups. Paging lets the number of blocks scale with the data.
MARKS_PER_PAGE = 4_096


class BlockedRows(NamedTuple):
    """Rows with ``BLOCK`` and ``HOME`` columns, and the recommended task count for the number of blocks."""

    rows: DataFrame
    n_tasks: int


def split_into_blocks(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    lead_in: int = 0,
    sample: Sample | None = None,
) -> BlockedRows:
    """Add a ``BLOCK`` column that numbers contiguous ranges of each group, sorted ascending by ``order_by``.

    With ``lead_in``, each block also gets an overlap: copies of at least that many preceding rows. Sliding windows
    are then exact for rows where ``HOME`` equals ``BLOCK``; drop the other rows afterwards. The overlap starts
    ``lead_in`` sampled rows before the boundary. Sampled rows are actual input rows, so no row count is needed.

    A materialized ``sample`` saves two scans of ``rows``. Each sampled row must correspond to at least one input
    row, and ``order_by`` must be unique within each group of the sample.
    """
    n_rows = int(sample.rows.count() / sample.fraction) if sample else rows.count()
    target_blocks = (
        BLOCKS_PER_TASK
        * TASKS_PER_PARTITION
        * get_shuffle_partitions(rows.sparkSession)
    )
    n_blocks = min(
        max(target_blocks, n_rows // MAX_BLOCK_ROWS), n_rows // MIN_BLOCK_ROWS
    )
    n_tasks = max(n_blocks // BLOCKS_PER_TASK, MIN_TASKS)
    if n_blocks < 2:
        return BlockedRows(rows.withColumns({HOME: lit(0), BLOCK: lit(0)}), n_tasks)

    stride = max(
        SAMPLES_PER_BLOCK,
        8 * lead_in,
        int(n_rows * sample.fraction / n_blocks) if sample else 0,
    )
    sampled = (
        sample.rows
        if sample
        else rows.sample(min(1.0, n_blocks * stride / n_rows), seed=0)
    )
    key_columns = {"_group": struct(*group), "_at": struct(*order_by)}
    pages = materialize(
        _build_boundary_pages(sampled.withColumns(key_columns), stride, lead_in)
    )
    # Boundaries alternate between overlap start and block start, so an odd rank means the row is in an overlap.
    ranked = _with_boundary_rank(
        rows.withColumns(key_columns), pages, 3 * n_blocks
    ).withColumn(HOME, shiftright(RANK, 1))
    block = (
        explode(sequence(HOME, shiftright(col(RANK) + 1, 1))) if lead_in else col(HOME)
    )
    return BlockedRows(ranked.select(*rows.columns, HOME, block.alias(BLOCK)), n_tasks)


def _build_boundary_pages(sample: DataFrame, stride: int, lead_in: int) -> DataFrame:
    """Build pages of sorted boundaries (overlap starts and block starts) for each group that needs splitting."""
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_at"))
    boundaries = sample.withColumn("_no", row_number).filter(
        f"pmod(_no, {stride}) IN (0, {stride - max(lead_in, 1)})"
    )
    paged = boundaries.withColumn(
        "_page", floor((row_number - 1) / MARKS_PER_PAGE).cast("int")
    )
    return paged.groupBy("_group", "_page").agg(
        sort_array(collect_list("_at")).alias("_marks")
    )


def _with_boundary_rank(
    rows: DataFrame, pages: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add ``RANK``, the number of boundaries in the row's group at or before its sort key.

    If the boundaries can span multiple pages, the row's page is looked up first.
    """
    if max_boundaries > MARKS_PER_PAGE:
        later_pages = pages.filter("_page > 0").groupBy("_group")
        page_starts = later_pages.agg(
            expr("sort_array(collect_list(_marks[0])) AS _starts")
        )
        joined = rows.join(
            broadcast_if_small(materialize(page_starts)), "_group", "left"
        )
        rows = with_rank(
            joined, "_at", "_starts", max_boundaries // MARKS_PER_PAGE
        ).withColumnRenamed(RANK, "_page")
    else:
        rows = rows.withColumn("_page", lit(0))
    joined = rows.drop("_starts").join(
        broadcast_if_small(pages), ["_group", "_page"], "left"
    )
    ranked = with_rank(joined, "_at", "_marks", min(max_boundaries, MARKS_PER_PAGE))
    return ranked.withColumn(RANK, col("_page") * MARKS_PER_PAGE + col(RANK))


def with_rank(rows: DataFrame, value: str, array: str, max_size: int) -> DataFrame:
    """Add ``RANK``, the number of elements in a sorted array that are <= ``value``. Null arrays are treated as empty.

    The binary search is unrolled into projections so that it runs in generated code.
    """
    rows = rows.withColumn(RANK, lit(0))
    for step in (1 << bit for bit in reversed(range(max_size.bit_length()))):
        rows = rows.withColumn(
            RANK,
            expr(
                f"{RANK} | IF(get({array}, {RANK} | {step - 1}) <= {value}, {step}, 0)"
            ),
        )
    return rows
