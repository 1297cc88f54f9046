"""Helpers for reading raw files and LMS replies from ``landed_files``."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    max_by,
    struct,
    when,
)

from rosterbridge.functions.json_text import parse_json_strict

USERS_PAGE = "users_page"
IMPORT_POLL = "import_poll"
GUARD_STATS = "guard_stats"
DATE_SHEET = "date_sheet"
COURSE_REPLY = "course_reply"
SECTION_REPLY = "section_reply"


def filter_by_kind(landed_files: DataFrame, kind: str) -> DataFrame:
    return landed_files.filter(col("kind") == kind)


def is_ok() -> Column:
    """Return whether the HTTP status is 200, or false if the request got no reply."""
    return col("http_status").eqNullSafe(HTTPStatus.OK.value)


def parse_reply_json(data_type: str) -> Column:
    """Parse the reply body as ``data_type``, returning null for failed requests or malformed JSON."""
    return when(is_ok(), parse_json_strict("body", data_type))


def get_latest_replies(landed_files: DataFrame, kind: str) -> DataFrame:
    """Return the latest reply for each ``subject``, with the number of ``attempts``."""
    sort_key = struct("landed_at", "file_id")
    return (
        filter_by_kind(landed_files, kind)
        .groupBy("subject")
        .agg(
            count("*").alias("attempts"),
            F.max("landed_at").alias("replied_at"),
            max_by("http_status", sort_key).alias("http_status"),
            max_by("body", sort_key).alias("body"),
        )
    )


def error_text() -> Column:
    """Format the error message for a failed request."""
    status_prefix = format_string("Status: %d, Response: ", "http_status")
    prefix = when(isnull("http_status"), "Request failed: ").otherwise(status_prefix)
    return concat_ws("", prefix, "body")
