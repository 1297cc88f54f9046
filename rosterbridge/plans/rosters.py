"""Build course and section rosters from LMS enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, greatest, lit, when
from pyspark.sql.types import IntegralType

from rosterbridge.functions.text import parse_integer_id
from rosterbridge.operators.joins import semi_join
from rosterbridge.operators.ranking import top_n_per_key
from rosterbridge.operators.reshape import flatten

PREVIEW_ROWS = 10
PREVIEW_COLUMNS = (
    "enrollment_id",
    "user_id",
    "course_section_id",
    "type",
    "enrollment_state",
    "invitation_accepted",
    "user_name",
)


def _as_numeric(df: DataFrame, name: str) -> Column:
    """Cast an id column to a number, leaving integer columns uncast to allow predicate pushdown."""
    is_integer = isinstance(df.schema[name].dataType, IntegralType)
    return col(name) if is_integer else col(name).try_cast("decimal(38,10)")


def listing(
    lms_enrollments: DataFrame,
    course_id: int | None = None,
    section_id: int | None = None,
) -> DataFrame:
    """Return enrollments with nested fields flattened to dotted names, optionally filtered by
    course or section."""
    df = lms_enrollments
    for name, filter_value in (
        ("course_id", course_id),
        ("course_section_id", section_id),
    ):
        if filter_value is not None:
            df = df.filter(_as_numeric(df, name) == filter_value)
    return flatten(df).withColumnsRenamed(
        {"id": "enrollment_id", "user.name": "user_name"}
    )


def preview(roster: DataFrame, shown: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``shown`` roster rows per course, with the number of rows omitted."""
    columns = [name for name in PREVIEW_COLUMNS if name in roster.columns]
    order_by = [asc_nulls_last(name) for name in ["course_id", *columns]]
    top_rows = top_n_per_key(
        roster.select("course_id", *columns), ["course_id"], order_by, shown, "line_no"
    )
    omitted_counts = roster.groupBy("course_id").agg(
        greatest(count("*") - shown, lit(0)).alias("more_rows")
    )
    return top_rows.join(omitted_counts, "course_id").select(
        "course_id", "line_no", *columns, "more_rows"
    )


def get_section_members(
    lms_enrollments: DataFrame, section_changes: DataFrame
) -> DataFrame:
    """Return the members of the sections matching manually entered ``section_id`` values."""
    section_ids = section_changes.select(
        parse_integer_id("section_id").alias("course_section_id")
    )
    members = listing(lms_enrollments).select(
        "course_id",
        "course_section_id",
        "enrollment_id",
        "user_id",
        "type",
        "enrollment_state",
        "user_name",
    )
    return semi_join(members, section_ids)


def pending_invitations(lms_enrollments: DataFrame) -> DataFrame:
    """Return enrollments whose latest records are all in the ``invited`` state."""
    is_invited = col("enrollment_state").eqNullSafe("invited")
    last_invited = col("last_invited")
    last_other = col("last_other")
    return (
        lms_enrollments.groupBy(
            "course_id", col("id").alias("enrollment_id"), "user_id"
        )
        .agg(
            F.min("created_at").alias("invited_at"),
            F.max(when(is_invited, col("updated_at"))).alias("last_invited"),
            F.max(when(~is_invited, col("updated_at"))).alias("last_other"),
        )
        .filter(last_other.isNull() | (last_invited > last_other))
        .drop("last_invited", "last_other")
    )
