"""Append-only output tables, written in numbered loads so that jobs can safely be interrupted or rerun.

A load writes one new Parquet directory per table, ``TABLE/load=NUMBER/attempt=ID-LABEL``, then the commit marker
``_loads/LABEL/ID``. Readers see only committed attempts. A table's load numbers are contiguous, so the latest is
found by binary search, however many there are. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from salecast.errors import SetupError
from salecast.runtime import run_concurrently
from salecast.sources import files

UNDATED = "none"


class DayPartitionedRows(NamedTuple):
    """Rows to write partitioned by a date column, for use with :meth:`Store.read_days`."""

    rows: DataFrame
    column: str = "trade_date"


@dataclass(frozen=True)
class Store:
    """A directory of output tables. Several jobs may share it, but each table allows only one writer at a time."""

    spark: SparkSession
    folder: str

    def add(
        self, tables: Mapping[str, DataFrame | DayPartitionedRows], label: str = "job"
    ) -> None:
        """Write the next load and commit all its tables atomically."""
        attempt_id = uuid.uuid4().hex
        paths = [
            f"{self._slot(table, len(self.loads(table)))}/attempt={attempt_id}-{label}"
            for table in tables
        ]
        run_concurrently(
            *(
                partial(_write, rows, path)
                for rows, path in zip(tables.values(), paths, strict=True)
            )
        )
        files.create_marker(self.spark, f"{self.folder}/_loads/{label}/{attempt_id}")

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(files.list_names(self.spark, f"{self.folder}/_loads/{label}"))

    def loads(self, table: str) -> range:
        """Return the committed load numbers for a table."""

        def is_unused(load_no: int) -> bool:
            return not files.exists(self.spark, self._slot(table, load_no))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if n_started := bisect_left(range(upper_bound), True, key=is_unused):
            return range(
                n_started if self._finished(table, n_started - 1) else n_started - 1
            )
        if files.list_names(self.spark, f"{self.folder}/{table}"):
            raise SetupError(
                f"{self.folder}/{table} holds files in another layout. Use a new output folder."
            )
        return range(0)

    def read(
        self, table: str, loads: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the given loads of a table (default: all committed loads). Return None if there are none."""
        paths = [
            self._finished(table, load_no)
            for load_no in (self.loads(table) if loads is None else loads)
        ]
        return (
            self.spark.read.parquet(*paths, recursiveFileLookup=True) if paths else None
        )

    def newest(self, table: str) -> DataFrame | None:
        """Read the latest load of a table written as full snapshots. Return None if no load has been committed."""
        return self.read(table, self.loads(table)[-1:])

    def read_days(
        self,
        table: str,
        days_by_load: Mapping[int, Collection[date | None]],
        schema: StructType,
    ) -> DataFrame:
        """Read only the requested day partitions of each load, for a table written as :class:`DayPartitionedRows`."""
        paths = []
        for load_no, days in days_by_load.items():
            load_path = self._finished(table, load_no)
            partitions = {f"day={day or UNDATED}" for day in days}
            paths += [
                f"{load_path}/{name}"
                for name in files.list_names(self.spark, load_path)
                if name in partitions
            ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _slot(self, table: str, load_no: int) -> str:
        return f"{self.folder}/{table}/load={load_no:010d}"

    def _finished(self, table: str, load_no: int) -> str | None:
        """Return the directory of a load's committed attempt, or None if there is none."""
        for name in files.list_names(self.spark, self._slot(table, load_no)):
            attempt_id, _, label = name.removeprefix("attempt=").partition("-")
            if files.exists(self.spark, f"{self.folder}/_loads/{label}/{attempt_id}"):
                return f"{self._slot(table, load_no)}/{name}"
        return None


def _write(table: DataFrame | DayPartitionedRows, path: str) -> None:
    if isinstance(table, DayPartitionedRows):
        day = coalesce(col(table.column).cast("string"), lit(UNDATED))
        table.rows.withColumn("day", day).hint("rebalance", "day").write.partitionBy(
            "day"
        ).parquet(path)
    else:
        table.write.parquet(path)
