"""Streaming writers that persist to tables with exactly-once semantics.

Meter records can arrive days late and none may be dropped, so no job sets a watermark. Only
aggregations are stateful, and their state grows with the number of calendar periods, not trips.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.runtime.session import temporary_settings
from curbline.sinks.batch_tables import KeyedTable
from curbline.sinks.outputs import OutputFolder

# State keyed by calendar period is small, so users may give it fewer partitions than a shuffle.
# Spark uses the session's shuffle partition count, so that is overridden while the query starts.
STATE_PARTITIONS_SETTING = "spark.curbline.statePartitions"
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that store their tables and checkpoints in one output folder.

    With a trigger ``interval`` such as ``"1 minute"``, a query runs indefinitely. Without one, it
    processes the available data and stops, which suits scheduled jobs.
    """

    output: OutputFolder
    interval: str | None = None

    def append(self, name: str, df: DataFrame) -> StreamJob:
        """Append a stream to a Parquet table."""
        path = self.output.claim(name)
        query = self._start(name, df.writeStream.format("parquet").option("path", path))
        return StreamJob(
            query, lambda: self.output.spark.read.schema(df.schema).parquet(path)
        )

    def upsert(self, name: str, agg_df: DataFrame, keys: Sequence[str]) -> StreamJob:
        """Upsert the changed rows of a calendar-period aggregation into a table."""
        table = KeyedTable(
            self.output.spark, self.output.claim(name), agg_df.schema, keys
        )
        writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        partitions = self.output.spark.conf.get(STATE_PARTITIONS_SETTING, None)
        settings = {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        return StreamJob(self._start(name, writer, settings), table.read)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. A restart may replay a batch."""
        return self._start(
            name, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.output.claim(f"{name}_checkpoint")
        with _START_LOCK, temporary_settings(self.output.spark, settings or {}):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
