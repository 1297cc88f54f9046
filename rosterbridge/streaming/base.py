"""Base classes for streaming jobs with exactly-once upserts into stored tables.

Registrar rows can arrive weeks late and must still be processed, so no watermark could evict
state, and a state store would duplicate the result. The stored tables serve as the state
instead. Each micro-batch is reduced to an increment and appended, and a table's ``fold`` merges
the increments by key on read. Merge functions are commutative and associative, so the result
is independent of arrival order and batch boundaries.

The first batch processes the entire backlog; later batches are small. The tables they look up
are sorted by lookup key, and each batch reads only the relevant key ranges, so scan and shuffle
sizes do not grow with the history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterbridge.actions import cached
from rosterbridge.campus import Campus
from rosterbridge.operators.reshape import empty_table
from rosterbridge.sinks.table_store import TableTransaction, TableStore
from rosterbridge.workspace import Workspace

# Spark local property holding the query ID, which identifies a micro-batch's checkpoint.
_QUERY_ID = "sql.streaming.queryId"


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and compaction settings for a stream.

    Attributes:
        files_per_batch: maximum number of files per micro-batch. Defaults to all available files.
        interval: trigger interval, such as ``"1 minute"``. If unset, the stream processes
            the available files and stops.
        compact_after: number of table increments to merge in each compaction.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    compact_after: int = 64


@dataclass(frozen=True)
class StoredTable:
    """A table maintained by a stream. It is append-only unless ``fold`` gives a merge function.

    If micro-batches look up rows in the table, set ``sorted_by`` to the lookup key.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    sorted_by: str | None = None

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.sorted_by) if self.sorted_by else df

    def compacted(self, increments: DataFrame) -> DataFrame:
        return self.in_order(self.fold(increments))


class StreamJob(ABC):
    """Base class for a streaming job that maintains a set of tables."""

    name: ClassVar[str]
    tables: ClassVar[Mapping[str, StoredTable]]

    def __init__(self, campus: Campus, workspace: Workspace, pace: Pace = Pace()):
        self.campus = campus
        self.workspace = workspace
        self.pace = pace
        self._store = self.open_store()

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming input with all stateless transformations applied."""

    @abstractmethod
    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        """Append a micro-batch's pre-aggregated increment to each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. Safe to read while the stream is running."""

    def lookups(self) -> list[DataFrame]:
        """Return the static DataFrames to cache across micro-batches."""
        return []

    def open_store(self) -> TableStore:
        return TableStore(self.workspace.stream(self.name) / "tables")

    def stream(self, table: str) -> DataFrame:
        return self.campus.tables.stream(table, self.pace.files_per_batch)

    def read(self, name: str) -> DataFrame:
        """Read one of the stream's tables, which is empty until a micro-batch is committed."""
        store = self.open_store()
        table = self.tables[name]
        if name not in store.names():
            return empty_table(self.campus.spark, table.schema)
        df = store.read(name)
        return table.fold(df) if len(store.folders(name)) > 1 else df

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        interval = self.pace.interval
        return (
            self.source()
            .writeStream.foreachBatch(self.store_batch)
            .option(
                "checkpointLocation",
                (self.workspace.stream(self.name) / "checkpoint").uri,
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def run(self) -> DataFrame:
        """Run the stream until it terminates and return its result."""
        is_multi_batch = self.pace.files_per_batch or self.pace.interval
        with cached(*(self.lookups() if is_multi_batch else [])):
            query = self.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's increments and its batch ID atomically.

        On restart, Spark replays the last batch unless it was checkpointed as complete.
        Recording the batch ID makes the replay idempotent.
        """
        store = self._store.refreshed()
        query_id = self.campus.spark.sparkContext.getLocalProperty(_QUERY_ID)
        last_batch_ids = store.notes.get("batches", {})
        if last_batch_ids.get(query_id, -1) >= batch_id:
            return
        with store.changing() as txn:
            self.ingest(batch, txn)
            for name, table in self.tables.items():
                txn.compact(name, self.pace.compact_after, table.compacted)
            txn.notes["batches"] = {**last_batch_ids, query_id: batch_id}
