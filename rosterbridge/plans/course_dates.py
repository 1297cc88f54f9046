"""Set a common end date for a term's courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.ranking import number_rows
from rosterbridge.plans import landed

RESTRICTED = "restrict_enrollments_to_course_dates"
UPDATED_COLUMNS = ("end_at", RESTRICTED)
UPDATE_STATES = ("succeeded", "failed", "pending")

BATCH_SIZE = 100
# The LMS bulk update requires an event; this one leaves the courses published.
BATCH_EVENT = "offer"


def build_end_date_changes(
    term_courses: DataFrame, term: str, end_at: str
) -> DataFrame:
    """Build end date changes for the term's imported courses, excluding manually created ones."""
    is_imported = (col("term_code") == term) & col("sis_course_id").startswith(term)
    return term_courses.filter(is_imported).select(
        col("id").alias("course_id"),
        "name",
        "course_code",
        "sis_course_id",
        "workflow_state",
        lit(end_at).alias("end_at"),
        lit(True).alias(RESTRICTED),
    )


def number_changes(changes: DataFrame) -> DataFrame:
    """Add a row number and total count for reporting progress while changes are sent."""
    return number_rows(changes, [], ["course_id"], "change_no", "total_changes")


def batch_changes(changes: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Group changes into bulk requests of up to ``batch_size`` courses, ordered by course id."""
    if batch_size < 1:
        raise ValueError("A batch must hold at least one course")
    return (
        number_changes(changes.select("course_id", *UPDATED_COLUMNS))
        .groupBy(
            ceil(col("change_no") / batch_size).alias("batch_no"), *UPDATED_COLUMNS
        )
        .agg(sort_array(collect_list("course_id")).alias("course_ids"))
        .select(
            "batch_no",
            "course_ids",
            size("course_ids").alias("course_count"),
            lit(BATCH_EVENT).alias("event"),
            *UPDATED_COLUMNS,
        )
    )


def with_update_states(changes: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Derive each change's ``update_state`` and any error from the latest LMS response."""
    replies = landed.get_latest_replies(landed_files, landed.COURSE_REPLY)
    state = (
        when(isnull("attempts"), "pending")
        .when(landed.is_ok(), "succeeded")
        .otherwise("failed")
    )
    return (
        changes.withColumn("subject", col("course_id").cast("string"))
        .join(replies, "subject", "left")
        .select(
            "course_id",
            "course_code",
            "end_at",
            state.alias("update_state"),
            fill_null("attempts", 0).alias("attempts"),
            when(state == "failed", landed.error_text()).alias("error_text"),
        )
    )


def summarize_updates(states: DataFrame) -> DataFrame:
    return states.agg(
        count("*").alias("total"),
        *[
            count_if(col("update_state") == state).alias(state)
            for state in UPDATE_STATES
        ],
    )


def get_outstanding_changes(states: DataFrame) -> DataFrame:
    return states.filter(col("update_state") != "succeeded")


def apply_changes(courses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the course table and flag modified rows in ``changed``."""
    updates = changes.select("course_id", struct(*UPDATED_COLUMNS)).toDF("id", "new")
    new_values = col("new")
    old_values = struct(*UPDATED_COLUMNS)
    return (
        courses.join(updates, "id", "left")
        .withColumns(
            {
                "changed": new_values.isNotNull() & (new_values != old_values),
                **{
                    name: coalesce(new_values, old_values)[name]
                    for name in UPDATED_COLUMNS
                },
            }
        )
        .drop("new")
    )
