"""Quote lookup for a trade stream, partitioned by day so each micro-batch reads only the days it needs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from salecast.operators.calendar import distinct_days
from salecast.operators.market import History
from salecast.sources import files
from salecast.sources.store import DayPartitionedRows, Store


@dataclass(frozen=True)
class QuoteLookup:
    """Looks up quotes for each micro-batch of the stream named ``job``.

    The first batch processes the backlog and scans the source quotes directly. Later batches read a day-partitioned
    copy that is written to the store once and reused across restarts as long as the source files are unchanged.
    Quotes that are not file-backed are always filtered by day directly.
    """

    quotes: DataFrame
    store: Store
    job: str

    def history(self, trades: DataFrame) -> History:
        """Return a ``History`` of the trades and their candidate quotes."""
        days = distinct_days(trades)
        if not self.store.has(f"{self.job}-0") or self._copy is None:
            return History(trades, self.quotes).on_days(days)
        return History(
            trades, self._copy.read_days("quotes", {0: days}, self.quotes.schema)
        ).without_idle_quotes()

    @cached_property
    def _copy(self) -> Store | None:
        if not (paths := self.quotes.inputFiles()):
            return None
        spark = self.store.spark
        cache = Store(
            spark,
            f"{self.store.folder}/_quotes/{self.job}-{files.fingerprint_files(spark, paths)}",
        )
        if not cache.loads("quotes"):
            cache.add({"quotes": DayPartitionedRows(self.quotes, "quote_date")})
        return cache
