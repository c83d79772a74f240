"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from salecast.errors import SetupError
from salecast.runtime import materialize, scratch_scope
from salecast.sources import files
from salecast.sources.store import DayPartitionedRows, Store

SUMMARY_FILES = 4


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that transforms each micro-batch into tables and commits them to a store as one load.

    Spark replays an unfinished batch from the checkpoint with the same ID and rows, and loads are atomic.
    Labeling each load with its batch ID therefore prevents lost or duplicated rows across restarts.
    """

    name: str
    stream: DataFrame
    store: Store
    tables_of: Callable[[DataFrame], Mapping[str, DataFrame | DayPartitionedRows]]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, such as '1 minute'. If omitted, process available data and stop."""
        checkpoint = f"{self.store.folder}/_checkpoints/{self.name}"
        if self.store.has(f"{self.name}-0") and not files.exists(
            self.store.spark, checkpoint
        ):
            raise SetupError(
                f"{checkpoint} is gone, so the stream cannot resume. Give it a new output folder."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self) -> Store:
        """Process all available data and return the store. Write empty tables if no data has arrived yet."""
        self.start().awaitTermination()
        if not self.store.has(f"{self.name}-0"):
            self._write(
                self.store.spark.createDataFrame([], self.stream.schema).limit(0),
                "empty",
            )
        return self.store

    def _write(self, batch: DataFrame, batch_id: int | str) -> None:
        label = f"{self.name}-{batch_id}"
        if self.store.has(label):
            # The output is already committed, but Spark only saves a batch's state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession):
            self.store.add(self.tables_of(batch), label)


def deduplicate_with_new_flag(stream: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch, setting ``is_new`` on rows not seen in earlier batches. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines them before the shuffle.
    In a stream, ``current_timestamp`` is the batch timestamp, which stays the same on replay.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(stream.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )


def to_batch_session(summary: DataFrame, store: Store) -> DataFrame:
    """Move a small result out of a stateful stream's session, where shuffle partitions and files are not coalesced."""
    return materialize(summary.repartition(SUMMARY_FILES), store.spark)


def union_with_previous(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Union a batch with the previously stored rows, if any."""
    return batch if previous is None else batch.unionByName(previous)
