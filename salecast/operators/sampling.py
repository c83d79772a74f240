"""Sampling for partition planning. Samples affect how rows are distributed, never the results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from salecast.runtime import estimate_size_bytes, get_shuffle_partitions

SAMPLE_BYTES_PER_PARTITION = 64 << 10
# Maximum number of input rows that one sampled row represents, regardless of table size.
MAX_ROWS_PER_SAMPLE = 7_500


class Sample(NamedTuple):
    """A Bernoulli sample of a table's ``rows``, each included with probability ``fraction``."""

    rows: DataFrame
    fraction: float


def sample_rows(df: DataFrame) -> Sample:
    """Sample a few thousand rows per shuffle partition, using the estimated storage size to avoid a count."""
    target_bytes = SAMPLE_BYTES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0,
        max(target_bytes / max(estimate_size_bytes(df), 1), 1 / MAX_ROWS_PER_SAMPLE),
    )
    return Sample(df.sample(fraction, seed=0), fraction)
