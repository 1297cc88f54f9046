"""Determine each term's upload mode and check that the upload is safe.

A batch upload removes all of the term's enrollments that it does not include. This keeps the LMS
in sync with the registrar, but a truncated extract would unenroll students in bulk.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    isnull,
    json_object_keys,
    lit,
    when,
)

from rosterbridge.actions import collect_per_term
from rosterbridge.functions.columns import ColumnOrName, column
from rosterbridge.functions.json_text import parse_json_strict
from rosterbridge.operators.ranking import keep_last
from rosterbridge.plans.landed import GUARD_STATS, filter_by_kind

FAILING_VERDICTS = ("no_enrollments", "bad_stats", "shrunk")


def upload_mode(new_courses: ColumnOrName, new_sections: ColumnOrName) -> Column:
    """Return ``batch`` if the new course and section counts are both zero, else ``standard``."""
    return when(
        (column(new_courses) == 0) & (column(new_sections) == 0), "batch"
    ).otherwise("standard")


def upload_modes(terms: DataFrame, new_offerings: DataFrame) -> DataFrame:
    """Count each term's new courses and sections and derive its upload mode."""
    counts = new_offerings.groupBy(col("term_id").alias("term_code")).agg(
        count_distinct("course_id").alias("new_courses"),
        count("*").alias("new_sections"),
    )
    mode = upload_mode("new_courses", "new_sections")
    return (
        terms.join(counts, "term_code", "left")
        .fillna(0, ["new_courses", "new_sections"])
        .select(
            "term_code",
            "new_courses",
            "new_sections",
            mode.alias("upload_mode"),
            when(mode == "batch", col("lms_term_id")).alias("batch_term_id"),
        )
    )


def get_batch_terms(terms: Iterable[str], new_offerings: DataFrame) -> list[str]:
    """Return the terms with no new offerings, which are uploaded in batch mode."""
    standard_terms = {
        row.term_id
        for row in collect_per_term(new_offerings.select("term_id").distinct())
    }
    return [term for term in terms if term not in standard_terms]


def read_latest_statistics(landed_files: DataFrame) -> DataFrame:
    """Read ``(term_code, previous_rows)`` from each term's latest statistics file.

    The count is 0 if the file omits it, and null if the file or the count cannot be parsed.
    """
    files = filter_by_kind(landed_files, GUARD_STATS).select(
        "term_code", "landed_at", "file_id", "body"
    )
    parsed = parse_json_strict("body", "struct<enrollment_rows:bigint>")
    has_row_count = array_contains(json_object_keys("body"), "enrollment_rows")
    row_count = when(parsed.isNotNull() & ~has_row_count, 0).otherwise(
        parsed["enrollment_rows"]
    )
    return keep_last(files, ["term_code"], ["landed_at", "file_id"]).select(
        "term_code", row_count.alias("previous_rows")
    )


def check_upload_shrinkage(
    uploads: DataFrame,
    statistics: DataFrame,
    max_shrink_pct: float,
    force: bool = False,
) -> DataFrame:
    """Add a shrinkage verdict to ``uploads`` from each term's ``upload_mode`` and ``current_rows``.

    A forced upload always passes but keeps its original verdict.
    """
    previous_rows = col("previous_rows")
    current_rows = col("current_rows")
    shrink_pct = when(
        previous_rows > 0, (previous_rows - current_rows) / previous_rows * 100
    )
    verdict = (
        when(col("upload_mode") != "batch", "not_batch")
        .when(current_rows == 0, "no_enrollments")
        .when(isnull("has_statistics"), "first_run")
        .when(previous_rows.isNull(), "bad_stats")
        .when(shrink_pct > max_shrink_pct, "shrunk")
        .otherwise("ok")
    )
    previous_stats = statistics.withColumn("has_statistics", lit(True))
    return uploads.join(previous_stats, "term_code", "left").select(
        *uploads.columns,
        "previous_rows",
        shrink_pct.alias("shrink_pct"),
        verdict.alias("verdict"),
        (lit(force) | ~verdict.isin(*FAILING_VERDICTS)).alias("passed"),
    )
