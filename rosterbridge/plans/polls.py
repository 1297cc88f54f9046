"""Derive import outcomes from LMS status poll replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
)

from rosterbridge.functions.columns import ColumnOrName, column, fill_null
from rosterbridge.functions.json_text import (
    get_tagged_field,
    untag_value,
    json_value_type,
)
from rosterbridge.operators.ranking import top_n_per_key, keep_last
from rosterbridge.plans.landed import IMPORT_POLL, filter_by_kind, parse_reply_json

# Terminal import states.
SUCCESS_STATES = ("imported", "imported_with_messages")
FAILURE_STATES = ("failed", "failed_with_messages", "aborted")

# An import times out after one hour, at one poll every ten seconds.
MAX_POLLS = 360
MESSAGES_SHOWN = 20
MESSAGE_ARRAYS = {"error": "processing_errors", "warning": "processing_warnings"}


def read_polls(landed_files: DataFrame) -> DataFrame:
    """Parse the polls, adding a ``readable`` flag and the reported ``final_state``.

    To reduce shuffle size, ``body`` is kept only for polls that report a terminal state.
    """
    state = col("reply.workflow_state")
    is_terminal = state.isin(*SUCCESS_STATES, *FAILURE_STATES)
    return (
        filter_by_kind(landed_files, IMPORT_POLL)
        .withColumn("reply", parse_reply_json("struct<workflow_state:string>"))
        .select(
            col("subject").alias("import_id"),
            "file_id",
            "term_code",
            "landed_at",
            when(is_terminal, col("body")).alias("body"),
            col("reply").isNotNull().alias("readable"),
            when(is_terminal, state).alias("final_state"),
        )
    )


def get_polls_within_limit(polls: DataFrame) -> DataFrame:
    """Return the first ``MAX_POLLS`` polls of each import, numbered by ``poll_no``."""
    return top_n_per_key(polls, ["import_id"], ["file_id"], MAX_POLLS, "poll_no")


def outcome(final_state: ColumnOrName, poll_count: ColumnOrName) -> Column:
    """Classify an import as ``succeeded``, ``failed``, ``timeout`` or ``running``."""
    state = column(final_state)
    return (
        when(state.isin(*SUCCESS_STATES), "succeeded")
        .when(state.isNotNull(), "failed")
        .when(column(poll_count) >= MAX_POLLS, "timeout")
        .otherwise("running")
    )


def get_import_results(landed_files: DataFrame) -> DataFrame:
    """Return each import's outcome, with the body of its first terminal poll as ``result``."""
    terminal_poll_no = when(col("final_state").isNotNull(), col("poll_no"))
    return (
        get_polls_within_limit(read_polls(landed_files))
        .groupBy("import_id")
        .agg(
            min_by("term_code", "poll_no").alias("term_code"),
            min_by("landed_at", "poll_no").alias("started_at"),
            outcome(min_by("final_state", terminal_poll_no), count("*")).alias(
                "outcome"
            ),
            min_by("final_state", terminal_poll_no).alias("workflow_state"),
            min_by("file_id", terminal_poll_no).alias("result_file_id"),
            coalesce(F.min(terminal_poll_no), count("*")).alias("polls"),
            min_by("body", terminal_poll_no).alias("result"),
        )
    )


def get_latest_per_term(import_results: DataFrame) -> DataFrame:
    """Return ``(term_code, import_id, outcome, started_at)`` for each term's latest import."""
    term_imports = import_results.filter(col("term_code").isNotNull()).select(
        "term_code", "import_id", "outcome", "started_at"
    )
    return keep_last(term_imports, ["term_code"], ["started_at", "import_id"])


def get_reported_counts(import_results: DataFrame) -> DataFrame:
    """Return the integer row counts reported by each successful import, by entity."""
    counts = get_tagged_field("result", ["data", "counts"], "map<string,string>")
    return (
        import_results.filter(col("outcome") == "succeeded")
        .select(
            "import_id", "term_code", posexplode(counts).alias("place", "name", "value")
        )
        .groupBy("import_id", "term_code", untag_value("name").alias("entity"))
        .agg(max_by(col("value").try_cast("bigint"), "place").alias("row_count"))
        .filter(col("row_count").isNotNull())
    )


def get_entity_counts(import_results: DataFrame) -> DataFrame:
    """Return the non-zero integer row counts of each successful import, by entity."""
    return get_reported_counts(import_results).filter(col("row_count") != 0)


def message_lists() -> Column:
    """Return a result's errors and warnings as ``array<struct<severity, entries>>`` of tagged values."""
    return array(
        *[
            struct(
                lit(severity).alias("severity"),
                get_tagged_field("result", [name], "array<string>").alias("entries"),
            )
            for severity, name in MESSAGE_ARRAYS.items()
        ]
    )


def extract_messages(
    import_results: DataFrame, limit: int | None = None, *passthrough_cols: str
) -> DataFrame:
    """Explode each finished import's errors and warnings, up to ``limit`` per severity if given.

    ``passthrough_cols`` are preserved from ``import_results``.
    """
    entries = col("entries") if limit is None else F.slice("entries", 1, limit)
    parts = when(
        json_value_type("entry") == "array", from_json("entry", "array<string>")
    )
    return (
        import_results.select("import_id", *passthrough_cols, inline(message_lists()))
        .withColumn("total_messages", size("entries").cast("bigint"))
        .select("*", posexplode(entries).alias("place", "entry"))
        .withColumn("parts", parts)
        .select(
            "import_id",
            "severity",
            (col("place") + 1).alias("message_no"),
            untag_value(get("parts", 0)).alias("file_name"),
            untag_value(get("parts", 1)).alias("message"),
            "total_messages",
            *passthrough_cols,
        )
    )


def group_message_patterns(messages: DataFrame) -> DataFrame:
    """Group messages by text pattern, masking numeric ids and other numbers."""
    return (
        messages.filter(col("message").isNotNull())
        .groupBy(
            "severity",
            fill_null("file_name", "").alias("file_name"),
            regexp_replace("message", "[0-9]+", "#").alias("pattern"),
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("import_id").alias("imports"),
            F.min("message").alias("example"),
        )
    )
