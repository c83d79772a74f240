"""A salted equi-join that handles key skew on either side.

Adaptive query execution splits only the left side of a left join. Here hot keys are salted on both sides: each row
gets one salt for its own side and is replicated across the other side's salts, so every pair is joined exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc, expr

from salecast.functions.values import typed_literal
from salecast.runtime import (
    UNKNOWN_BYTES,
    estimate_size_bytes,
    get_shuffle_partitions,
    source_bytes,
)

KEY = "_key"

# Below this storage size, no task is slow enough to justify hot key detection.
SKEW_SEARCH_BYTES = 8 << 20
# Maximum storage size of the build side for a broadcast join.
BROADCAST_BUILD_BYTES = 512 << 10
# Target storage size of both inputs per join task. Grouped and sorted in memory, the data is roughly 20x larger.
JOIN_TASK_BYTES = 8 << 20
# Exceeding the shuffle partition count reshuffles a grouped side, in tasks that use about this multiple of that memory.
MIN_WIDENING = 4

SHARES_PER_PARTITION = 4
MIN_SAMPLED_ROWS = 32


@dataclass(frozen=True)
class JoinSide:
    """A join input: rows with a struct ``KEY``, the salt bucket count per hot key, and the id columns to salt by."""

    rows: DataFrame
    hot_keys: Mapping[Row, int] = field(default_factory=dict)
    ids: Sequence[str] = (KEY,)


def may_be_skewed(rows: DataFrame) -> bool:
    """Return whether a table is large enough to check for hot keys."""
    return estimate_size_bytes(rows) >= SKEW_SEARCH_BYTES


def find_hot_keys(rows: DataFrame, weight: str = "1") -> dict[Row, int]:
    """Map each key that exceeds the target bucket size to the number of salt buckets it needs.

    ``rows`` is either a sample or pre-aggregated, with each row representing ``weight`` rows. There cannot be more
    hot keys than buckets, which bounds the number of rows collected.
    """
    n_buckets = SHARES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    with_total = rows.rollup(KEY).agg(expr(f"sum({weight}) AS count"))
    counts = dict(with_total.orderBy(desc("count")).take(n_buckets + 1))
    bucket_size = max(counts.pop(None, 0) / n_buckets, MIN_SAMPLED_ROWS)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }


def estimate_join_partitions(left: DataFrame, right: DataFrame) -> int | None:
    """Estimate a partition count that bounds the input size per join task, or return None to let Spark decide.

    Spark coalesces partitions by compressed size, down to one per core, and never exceeds the shuffle partition count.
    The estimate exceeds that count only if doing so shrinks the largest task. Tables of unknown size are ignored.
    """
    spark = left.sparkSession
    known_bytes = sum(
        size for size in map(source_bytes, (left, right)) if size < UNKNOWN_BYTES
    )
    required_partitions = math.ceil(known_bytes / JOIN_TASK_BYTES)
    shuffle_partitions = get_shuffle_partitions(spark)
    if required_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return (
        required_partitions
        if required_partitions >= MIN_WIDENING * shuffle_partitions
        else shuffle_partitions
    )


def salted_join(
    left: JoinSide, right: JoinSide, how: str, n_partitions: int | None = None
) -> DataFrame:
    """Inner or left join on ``KEY``, salting hot keys. Uses ``n_partitions`` if set, unless the right side is broadcast.

    Salts are a hash of the row ids, so partitioning is deterministic across task retries. Inputs just grouped by
    ``KEY`` with the same partition count are not reshuffled; Spark then sizes the tasks.
    """
    if not left.hot_keys and not right.hot_keys:
        if estimate_size_bytes(right.rows) <= BROADCAST_BUILD_BYTES:
            return left.rows.join(broadcast(right.rows), KEY, how)
        return _join(left.rows, right.rows, [KEY], how, n_partitions)

    salt_counts = [
        {
            KEY: key.asDict(),
            "_left_ways": left.hot_keys.get(key, 1),
            "_right_ways": right.hot_keys.get(key, 1),
        }
        for key in {**left.hot_keys, **right.hot_keys}
    ]
    salt_schema = f"struct<{KEY}:{left.rows.schema[KEY].dataType.simpleString()},_left_ways:int,_right_ways:int>"
    salt_lookup = broadcast(
        left.rows.sparkSession.tvf.inline(
            typed_literal(salt_counts, f"array<{salt_schema}>")
        )
    )
    salted_left = _add_salt_columns(left, salt_lookup, "_left", "_right")
    salted_right = _add_salt_columns(right, salt_lookup, "_right", "_left").selectExpr(
        "* EXCEPT (_left_ways, _right_ways)", "true AS _met"
    )
    joined = _join(
        salted_left, salted_right, [KEY, "_left_cell", "_right_cell"], how, n_partitions
    )
    # A key that is hot on the right always has a match, so drop the null-padded rows produced by empty salt buckets.
    filtered = joined.filter("_met OR _right_ways = 1")
    return filtered.drop(
        "_met", "_left_ways", "_right_ways", "_left_cell", "_right_cell"
    )


def _join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, n_partitions: int | None
) -> DataFrame:
    if n_partitions:
        left = left.repartition(n_partitions, *on)
        right = right.repartition(n_partitions, *on)
    return left.join(right, on, how)


def _add_salt_columns(
    side: JoinSide, salt_lookup: DataFrame, prefix: str, other_prefix: str
) -> DataFrame:
    with_salt_counts = side.rows.join(salt_lookup, KEY, "left").fillna(
        1, ["_left_ways", "_right_ways"]
    )
    return with_salt_counts.selectExpr(
        "*",
        f"int(pmod(xxhash64({', '.join(side.ids)}), {prefix}_ways)) AS {prefix}_cell",
        f"explode(sequence(0, {other_prefix}_ways - 1)) AS {other_prefix}_cell",
    )
