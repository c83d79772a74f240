"""Incrementally refresh derived tables, recomputing only the days affected by new or late-arriving rows.

The date is part of the market join key, so a new trade or quote can only affect rows with the same date.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from salecast.functions.values import date_in, typed_literal
from salecast.operators.market import History, merged_rows
from salecast.sources.store import DayPartitionedRows, Store

_TABLE_VERSION_SCHEMA = """struct<number:int, base:int, cutoff:timestamp_ntz, loaded_before:timestamp_ntz,
    days:array<date>, holders:array<int>, schema:string>"""


def loaded_before(history: History, timestamp: datetime) -> History:
    """Filter the history to rows loaded strictly before a UTC timestamp."""
    predicate = f"loaded_at < TIMESTAMP_NTZ '{timestamp}'"
    return history.with_rows(
        history.trades.filter(predicate), history.quotes.filter(predicate)
    )


def _get_latest_load_times(
    history: History, since: datetime | None
) -> dict[date | None, datetime]:
    """Return the latest trade or quote load time per day, limited to rows loaded at or after ``since`` if given."""
    loads = history.trades.select("trade_date", "loaded_at").union(
        history.quotes.select("quote_date", "loaded_at")
    )
    new_loads = (
        loads.filter(f"loaded_at >= TIMESTAMP_NTZ '{since}'") if since else loads
    )
    return dict(new_loads.groupBy("trade_date").agg(F.max("loaded_at")).collect())


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version, covering all rows up to the exclusive watermark ``loaded_before``.

    ``holders`` lists the version that wrote each partition in ``days``. This version was derived from version
    ``base`` by applying the rows loaded since ``cutoff``.
    """

    number: int
    base: int
    cutoff: datetime | None
    loaded_before: datetime | None
    days: list[date | None]
    holders: list[int]
    schema: str

    def days_by_holder(self) -> dict[int, list[date | None]]:
        """Group the active day partitions by the version that wrote them."""
        days_by_version = defaultdict(list)
        for day, version_no in zip(self.days, self.holders, strict=True):
            days_by_version[version_no].append(day)
        return days_by_version

    @property
    def touched(self) -> list[date | None]:
        """The day partitions that this version replaced."""
        return self.days_by_holder()[self.number]


@dataclass
class DayPartitionedTable:
    """A versioned table that ``derive`` computes from a history, refreshed by replacing day partitions.

    Each version appends its recomputed rows to ``NAME`` and its metadata to ``NAME_editions``. Both are committed
    atomically, so an interrupted refresh changes nothing. Set ``folder_per_day`` for tables with many rows per day,
    so that reads skip the files of superseded partitions.
    """

    store: Store
    name: str
    derive: Callable[[History], DataFrame]
    folder_per_day: bool = False

    @cached_property
    def newest(self) -> TableVersion | None:
        """The current version, or ``None`` if the table has not been created."""
        version_numbers = self.store.loads(f"{self.name}_editions")
        return self.edition(version_numbers[-1]) if version_numbers else None

    def edition(self, version_no: int) -> TableVersion:
        """Read the metadata of the given version."""
        return TableVersion(
            **self.store.read(f"{self.name}_editions", [version_no]).first().asDict()
        )

    def create(self, history: History) -> None:
        """Write the full table as version 0, unless it already exists."""
        if not self.newest:
            self._add(
                history, _get_latest_load_times(history, None), base=0, cutoff=None
            )

    def refresh(self, history: History, cutoff: datetime | None = None) -> TableVersion:
        """Replace the day partitions that have a trade or quote loaded since the table's watermark.

        An earlier ``cutoff`` (UTC) also reprocesses the rows loaded since then. With no cutoff and no new rows, the
        latest version stays current. A reapplied update keeps its base version, so it reports the same changes.
        """
        latest = self.newest
        since = cutoff or latest.loaded_before
        load_times = _get_latest_load_times(
            history, latest.loaded_before and min(since, latest.loaded_before)
        )
        if load_times or cutoff or not latest.number:
            self._add(
                history.on_days(load_times),
                load_times,
                latest.base if since == latest.cutoff else latest.number,
                since,
            )
        return self.newest

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Column ``edition`` is the version that wrote each row."""
        version = version or self.newest
        partitions = version.days_by_holder() or {version.number: []}
        if self.folder_per_day:
            return self.store.read_days(
                self.name, partitions, StructType.fromJson(json.loads(version.schema))
            )
        filters = (
            when(col("edition") == number, date_in("trade_date", days))
            for number, days in partitions.items()
        )
        return self.store.read(self.name, partitions).filter(coalesce(*filters))

    def _add(
        self,
        history: History,
        load_times: dict[date | None, datetime],
        base: int,
        cutoff: datetime | None,
    ) -> None:
        previous = self.newest or TableVersion(-1, 0, None, None, [], [], "")
        version_no = previous.number + 1
        version_by_day = dict(
            zip(previous.days, previous.holders, strict=True)
        ) | dict.fromkeys(load_times, version_no)
        day_watermarks = [
            loaded_at + timedelta(microseconds=1) for loaded_at in load_times.values()
        ]
        watermark = max(
            filter(None, [*day_watermarks, previous.loaded_before]), default=None
        )
        df = self.derive(history).withColumn("edition", lit(version_no))
        version = TableVersion(
            version_no,
            base,
            cutoff,
            watermark,
            list(version_by_day),
            list(version_by_day.values()),
            df.schema.json(),
        )
        metadata = self.store.spark.tvf.inline(
            typed_literal([vars(version)], f"array<{_TABLE_VERSION_SCHEMA}>")
        )
        self.store.add(
            {
                self.name: DayPartitionedRows(df) if self.folder_per_day else df,
                f"{self.name}_editions": metadata,
            }
        )
        self.newest = version


def merged_day_table(store: Store) -> DayPartitionedTable:
    """Return the store's day-partitioned table of merged rows, ``merged_history``."""
    return DayPartitionedTable(
        store, "merged_history", merged_rows, folder_per_day=True
    )


def classify_row_changes(
    before: DataFrame,
    after: DataFrame,
    affected_days: Collection[date | None],
    key_columns: Collection[str],
) -> DataFrame:
    """Diff a table before and after a refresh, setting each row's ``outcome`` to 'kept', 'inserted' or 'deleted'.

    Only the affected days are compared; the rest of the table passes through without a shuffle.
    """
    is_affected = date_in("trade_date", affected_days)
    old, new = (
        df.filter(is_affected).select(
            struct(*key_columns).alias("id"), struct(*after.columns).alias(side)
        )
        for side, df in (("old", before), ("new", after))
    )
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'kept' END AS outcome"
    diff = (
        old.join(new, "id", "full")
        .selectExpr("coalesce(new, old) AS row", outcome_expr)
        .select("row.*", "outcome")
    )
    return (
        after.filter(~is_affected.eqNullSafe(True))
        .withColumn("outcome", lit("kept"))
        .unionByName(diff)
    )
