"""A lookup join that handles skewed join keys by broadcasting or salting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from salecast.runtime import (
    BROADCAST_BYTES,
    estimate_size_bytes,
    get_shuffle_partitions,
)

ROWS_PER_SALT = 20_000


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup ``table`` that has one row per join key.

    A small table is broadcast. Otherwise, rows with a hot key are salted by a hash of ``salt_col``, and the matching
    lookup row is replicated for each salt. The number of hot keys is capped at the shuffle partition count, since any
    further key has fewer rows than an average partition.
    """
    if estimate_size_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), keys, how)
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    n_partitions = get_shuffle_partitions(spark)
    counts = rows.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SALT)
    hot_keys = [
        (key, min(n_partitions, n // ROWS_PER_SALT + 1))
        for key, n in counts.orderBy(desc("count")).take(n_partitions)
    ]
    if not hot_keys:
        return rows.join(table, keys, how)
    salts = broadcast(spark.createDataFrame(hot_keys, "_key long, _salts int"))
    rows, table = (
        df.withColumn("_key", key_hash).join(salts, "_key", "left")
        for df in (rows, table)
    )
    n_salts = coalesce("_salts", lit(1))
    rows = rows.withColumn("_salt", pmod(F.hash(salt_col), n_salts)).drop(
        "_key", "_salts"
    )
    table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_key", "_salts"
    )
    return rows.join(table, [*keys, "_salt"], how).drop("_salt")
