"""Streaming jobs that process files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rosterbridge.actions import cached
from rosterbridge.plans import polls, section_dates
from rosterbridge.sinks.table_store import TableTransaction
from rosterbridge.streaming.base import StoredTable, StreamJob


def _merge_poll_summaries(imports: DataFrame) -> DataFrame:
    # Each increment contributes one array of at most MAX_POLLS IDs.
    poll_ids = sort_array(flatten(collect_list("awaited")))
    return imports.groupBy("import_id").agg(
        F.min("ending").alias("ending"),
        F.sum("polls_seen").alias("polls_seen"),
        F.sum("unreadable_polls").alias("unreadable_polls"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.slice(poll_ids, 1, polls.MAX_POLLS).alias("awaited"),
    )


class ImportMonitor(StreamJob):
    """Tracks the outcome of each import as its status polls arrive.

    Stores each import's earliest terminal poll and the IDs of the polls within the polling limit.
    This is enough to detect when late-arriving polls push the terminal poll past the limit.
    """

    name = "import_monitor"
    tables = {
        "imports": StoredTable(
            "import_id string, ending struct<file_id: bigint, final_state: string>, "
            "polls_seen bigint, unreadable_polls bigint, last_seen_at timestamp, "
            "awaited array<bigint>",
            _merge_poll_summaries,
        )
    }

    def source(self) -> DataFrame:
        return polls.read_polls(self.stream("landed_files")).drop("body", "term_code")

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        terminal_poll = when(
            col("final_state").isNotNull(), struct("file_id", "final_state")
        )
        summaries = batch.groupBy("import_id").agg(
            F.min(terminal_poll).alias("ending"),
            count("*").alias("polls_seen"),
            count_if(~col("readable")).alias("unreadable_polls"),
            F.max("landed_at").alias("last_seen_at"),
        )
        polls_within_limit = (
            polls.get_polls_within_limit(batch)
            .groupBy("import_id")
            .agg(collect_list("file_id").alias("awaited"))
        )
        with cached(batch):
            txn.append("imports", summaries.join(polls_within_limit, "import_id"))

    def result(self) -> DataFrame:
        is_within_limit = col("ending.file_id") <= array_max("awaited")
        state = when(is_within_limit, col("ending.final_state"))
        return self.read("imports").select(
            "import_id",
            polls.outcome(state, size("awaited")).alias("outcome"),
            state.alias("workflow_state"),
            "polls_seen",
            "unreadable_polls",
            "last_seen_at",
        )


def _merge_latest_requests(sections: DataFrame) -> DataFrame:
    return sections.groupBy("section_id").agg(
        F.max("change").alias("change"), F.sum("requests").alias("requests")
    )


class DateSheets(StreamJob):
    """Tracks the latest requested dates per section. Invalid input goes to the ``issues`` table."""

    name = "date_sheets"
    tables = {
        "changes": StoredTable(
            "section_id string, change struct<landed_at: timestamp, file_id: bigint, "
            "row_no: bigint, start_at: string, end_at: string>, requests bigint",
            _merge_latest_requests,
        ),
        "issues": StoredTable(
            "file_id bigint, sheet_name string, row_no bigint, reason string, detail string"
        ),
    }

    def source(self) -> DataFrame:
        headings = self.campus.settings.sheet_headings
        return section_dates.sheet_records(self.stream("landed_files"), headings)

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        requests = section_dates.changes(batch).select(
            "section_id",
            struct(*section_dates.CHANGE_ORDER, "start_at", "end_at").alias("change"),
            lit(1).alias("requests"),
        )
        increments = {
            "changes": _merge_latest_requests(requests),
            "issues": section_dates.issues(batch),
        }
        with cached(batch):
            txn.write(append=increments)

    def result(self) -> DataFrame:
        return self.read("changes").select(
            "section_id",
            "change.start_at",
            "change.end_at",
            "change.file_id",
            "change.row_no",
            "requests",
        )
