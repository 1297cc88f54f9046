"""Parse and apply the section date changes that staff submit as CSV sheets."""

from __future__ import annotations

from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    isnull,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.csv_text import cell_value, csv_cells, split_csv_records
from rosterbridge.functions.text import clean_text, empty_as_null
from rosterbridge.operators.joins import anti_join, lookup
from rosterbridge.operators.ranking import keep_last
from rosterbridge.plans import landed
from rosterbridge.settings import SHEET_HEADINGS

CHANGE_COLUMNS = ["file_id", "row_no", *SHEET_HEADINGS]
CHANGE_ORDER = ["landed_at", "file_id", "row_no"]


def _header_index(heading: str) -> Column:
    """Return the index of the last column named ``heading``, or null if there is none."""
    return array_max(
        transform("header", lambda name, index: when(name == heading, index))
    )


def sheet_records(
    landed_files: DataFrame, headings: Mapping[str, str] = SHEET_HEADINGS
) -> DataFrame:
    """Parse the sheets into one row per data record, with a skip ``reason`` on invalid records.

    A rejected sheet yields one row for its header, and a valid but empty sheet yields one row with
    a null ``row_no``. This lets changes, issues and summaries all be derived from a single parse.
    """
    index_cols = {name: f"{name}_place" for name in headings}
    missing_headings = concat_ws(
        ",",
        *[
            when(isnull(index_cols[name]), heading)
            for name, heading in headings.items()
        ],
    )
    sheets = (
        landed.filter_by_kind(landed_files, landed.DATE_SHEET)
        .withColumn("records", split_csv_records("body"))
        .withColumn("header", transform(csv_cells(get("records", 0)), cell_value))
        .withColumns(
            {
                index_cols[name]: _header_index(heading)
                for name, heading in headings.items()
            }
        )
        .withColumn("missing_columns", empty_as_null(missing_headings))
    )

    is_rejected = col("missing_columns").isNotNull()
    data_rows = when(
        ~is_rejected, transform(F.slice("records", 2, size("records")), csv_cells)
    )
    records = sheets.select(
        "*", posexplode_outer(data_rows).alias("place", "cells")
    ).select(
        "file_id",
        col("subject").alias("sheet_name"),
        "landed_at",
        "missing_columns",
        when(is_rejected, 1).otherwise(col("place") + 2).cast("bigint").alias("row_no"),
        *[
            clean_text(cell_value(get("cells", col(index_col)))).alias(name)
            for name, index_col in index_cols.items()
        ],
    )
    reason = (
        when(is_rejected, "missing_columns")
        .when(isnull("row_no"), None)
        .when(col("section_id") == "", "missing_id")
        .when((col("start_at") == "") & (col("end_at") == ""), "no_dates")
    )
    return records.withColumn("reason", reason)


def _is_change() -> Column:
    return col("row_no").isNotNull() & isnull("reason")


def changes(records: DataFrame) -> DataFrame:
    """Return the valid records with their sheet's ``landed_at``. Dates remain unvalidated strings."""
    return records.filter(_is_change()).select(*CHANGE_COLUMNS, "landed_at")


def issues(records: DataFrame) -> DataFrame:
    """Return the rejected sheets and skipped records for manual correction."""
    detail = coalesce("missing_columns", empty_as_null("section_id"))
    return records.filter(col("reason").isNotNull()).select(
        "file_id", "sheet_name", "row_no", "reason", detail.alias("detail")
    )


def with_update_states(records: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Join each record to its section's latest reply and set ``update_state`` on valid changes."""
    replies = landed.get_latest_replies(landed_files, landed.SECTION_REPLY)
    has_reply = fill_null(col("replied_at") >= col("landed_at"), False)
    state = (
        when(~has_reply, "pending")
        .when(col("http_status") < HTTPStatus.BAD_REQUEST.value, "succeeded")
        .otherwise("failed")
    )
    return lookup(
        records,
        replies.withColumnRenamed("subject", "section_id"),
        ["section_id"],
        "left",
    ).withColumn("update_state", when(_is_change(), state))


def update_summary(states: DataFrame) -> DataFrame:
    """Summarize updates per sheet, with exit code 1 if the sheet was rejected or an update failed."""
    is_rejected = col("missing_columns").isNotNull()
    return (
        states.groupBy("file_id")
        .agg(
            F.max(is_rejected).alias("rejected"),
            *[
                count_if(col("update_state") == state).alias(state)
                for state in ("succeeded", "failed", "pending")
            ],
            count_if(col("reason").isNotNull() & ~is_rejected).alias("skipped"),
        )
        .withColumn("exit_code", (col("rejected") | (col("failed") > 0)).cast("int"))
    )


def still_to_send(states: DataFrame) -> DataFrame:
    """Return each section's latest change if it has failed or is pending.

    Earlier changes are excluded because resending one would overwrite the latest.
    """
    error = when(col("update_state") == "failed", landed.error_text())
    requested_changes = states.filter(_is_change()).select(
        *CHANGE_COLUMNS, "landed_at", "update_state", error.alias("error_text")
    )
    latest_changes = keep_last(requested_changes, ["section_id"], CHANGE_ORDER)
    return latest_changes.filter(col("update_state") != "succeeded").drop("landed_at")


def _section_id_text() -> Column:
    return col("id").cast("string").alias("section_id")


def apply_changes(sections: DataFrame, all_changes: DataFrame) -> DataFrame:
    """Apply the latest change to each section, recording its source ``file_id`` and ``row_no``.

    A change overwrites both dates, and a blank date sets the stored value to null.
    """
    date_cols = ("start_at", "end_at")
    latest_changes = keep_last(all_changes, ["section_id"], CHANGE_ORDER).select(
        "section_id",
        "file_id",
        "row_no",
        struct(*[empty_as_null(name).alias(name) for name in date_cols]).alias("new"),
    )
    current_sections = sections.drop("file_id", "row_no")
    return (
        lookup(
            current_sections.select("*", _section_id_text()),
            latest_changes,
            ["section_id"],
            "left",
        )
        .withColumns(
            {name: coalesce("new", struct(*date_cols))[name] for name in date_cols}
        )
        .select(*current_sections.columns, "file_id", "row_no")
    )


def unmatched_changes(sections: DataFrame, all_changes: DataFrame) -> DataFrame:
    """Return changes whose ``section_id`` has no exact match in ``sections``."""
    return anti_join(
        all_changes.select(*CHANGE_COLUMNS), sections.select(_section_id_text())
    )
