"""Map LMS sections and enrollments to registrar keys to backfill the tracking tables.

Downstream event handling only processes sections and enrollments present in the tracking tables,
which bulk imports do not populate. The backfill loads them from the LMS after the import.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnull, substring, when

from rosterbridge.functions.codes import parse_section_id
from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.text import empty_as_null, has_text
from rosterbridge.operators.grouping import (
    preaggregate_hot_keys,
    profile_keys,
    estimate_task_count,
)
from rosterbridge.operators.joins import lookup
from rosterbridge.operators.merge import get_rows_to_insert
from rosterbridge.operators.ranking import keep_first, keep_last

# Tracked LMS enrollment types, mapped to their import roles.
STUDENT = "StudentEnrollment"
TEACHER = "TeacherEnrollment"
ROLES = {STUDENT: "student", TEACHER: "teacher"}

# Tracking table names and schemas.
SECTIONS_TABLE = "tracked_sections"
ENROLLMENTS_TABLE = "tracked_enrollments"
URL_LENGTH = 128
TRACKED_SECTION_KEY = ["term", "crn", "course_id", "section_id"]
# The enrollment table is sorted by this column on write so micro-batches can look up their ids.
ENROLLMENT_ORDER = "enrollment_id"
TRACKED_ENROLLMENT_KEY = [ENROLLMENT_ORDER, *TRACKED_SECTION_KEY]
SIS_COLUMNS = ["sis_course_id", "sis_section_id"]
TRACKED_COLUMNS = {
    "section": [*TRACKED_SECTION_KEY, *SIS_COLUMNS],
    "enrollment": [
        "term",
        "crn",
        "type",
        "pidm",
        "user_id",
        "enrollment_id",
        "course_id",
        "section_id",
        "url",
    ],
}
# Join key identifying a member's section in the LMS.
_LMS_SECTION_KEY = ["course_id", "section_id"]


def tracked(tracking_rows: DataFrame, kind: str) -> DataFrame:
    """Select the ``section`` or ``enrollment`` table from a combined tracking export."""
    return tracking_rows.filter(col("kind") == kind).select(*TRACKED_COLUMNS[kind])


def parse_sections(lms_sections: DataFrame) -> DataFrame:
    """Add ``id_form``, ``term`` and ``crn``, parsed from each LMS section's import id."""
    # A generator blocks predicate pushdown, which would otherwise re-parse the id for each filter.
    parsed_fields = inline(array(parse_section_id("sis_section_id")))
    return lms_sections.withColumnRenamed("id", "section_id").select("*", parsed_fields)


def _get_course_terms(term_courses: DataFrame) -> DataFrame:
    return term_courses.select(
        col("id").alias("course_id"), col("term_code").alias("term")
    )


def own_sections(lms_sections: DataFrame, term_courses: DataFrame) -> DataFrame:
    """Return sections whose import id matches their course's term, deduplicated per term.

    A section that moved between courses is assigned to the newest course.
    """
    parsed = parse_sections(lms_sections).select(*TRACKED_SECTION_KEY, "sis_section_id")
    matched = lookup(
        parsed, _get_course_terms(term_courses), ["course_id", "term"], "left_semi"
    )
    return keep_last(matched, ["section_id", "term"], ["course_id", "sis_section_id"])


def skipped_sections(lms_sections: DataFrame, term_courses: DataFrame) -> DataFrame:
    """Return sections whose import id is unparsable or from another term, with the skip reason."""
    parsed = parse_sections(lms_sections).withColumnRenamed("term", "parsed_term")
    reason = when(isnull("parsed_term"), "unparsable").otherwise("foreign_term")
    return (
        lookup(parsed, _get_course_terms(term_courses), ["course_id"])
        .filter(~col("parsed_term").eqNullSafe(col("term")))
        .withColumn("reason", reason)
        .select(
            "term", "course_id", "section_id", "sis_section_id", "parsed_term", "reason"
        )
    )


def gathered_sections(sections: DataFrame, term_courses: DataFrame) -> DataFrame:
    """Add the course import id to ``own_sections`` output and select the section table columns."""
    import_ids = term_courses.select(col("id").alias("course_id"), "sis_course_id")
    return lookup(sections, import_ids, ["course_id"]).select(
        *TRACKED_COLUMNS["section"]
    )


def member_campus_id() -> Column:
    """Return an LMS enrollment's campus id, which some records only have in the ``user`` struct."""
    return coalesce(empty_as_null("sis_user_id"), col("user.sis_user_id"))


def get_active_members(lms_enrollments: DataFrame) -> DataFrame:
    """Return active LMS student and teacher enrollments, including duplicates."""
    return lms_enrollments.filter(
        col("type").isin(*ROLES) & (col("enrollment_state") == "active")
    ).select(
        "type",
        member_campus_id().alias("sis_user_id"),
        "user_id",
        col("id").alias("enrollment_id"),
        "course_id",
        col("course_section_id").alias("section_id"),
        fill_null(substring("html_url", 1, URL_LENGTH), "").alias("url"),
        "updated_at",
    )


def _join_term_sections(
    df: DataFrame, term_courses: DataFrame, sections: DataFrame
) -> DataFrame:
    """Keep rows that match ``sections`` in their course's term, adding ``term`` and ``crn``."""
    with_term = lookup(df, _get_course_terms(term_courses), ["course_id"])
    return lookup(
        with_term, sections.select("term", "section_id", "crn"), ["term", "section_id"]
    ).select("term", "crn", *df.columns)


def gathered_enrollments(
    lms_enrollments: DataFrame, term_courses: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return active students and teachers in each term's ``own_sections``, including duplicates."""
    return _join_term_sections(
        get_active_members(lms_enrollments), term_courses, sections
    )


def get_member_section_keys(
    members: DataFrame, term_courses: DataFrame, sections: DataFrame
) -> DataFrame:
    """Map the members' distinct in-scope course and section ids to ``term`` and ``crn``."""
    return _join_term_sections(
        members.select(*_LMS_SECTION_KEY).distinct(), term_courses, sections
    )


def join_member_sections(members: DataFrame, places: DataFrame) -> DataFrame:
    """Reproduce ``gathered_enrollments`` with one join to ``get_member_section_keys`` output."""
    return lookup(members, places, _LMS_SECTION_KEY).select(
        "term", "crn", *members.columns
    )


def resolve_people(enrollments: DataFrame, person_numbers: DataFrame) -> DataFrame:
    """Look up each enrollment's ``pidm`` by campus id, leaving it null if unmatched."""
    columns = list(enrollments.columns)
    columns.insert(columns.index("sis_user_id") + 1, "pidm")
    return lookup(enrollments, person_numbers, ["sis_user_id"], "left").select(*columns)


def unresolved_users(resolved: DataFrame) -> DataFrame:
    """Return enrollments that cannot be tracked because their campus id is missing or unmatched."""
    reason = when(has_text("sis_user_id"), "no_match").otherwise("no_id")
    return resolved.filter(isnull("pidm")).select(
        "term", "crn", "enrollment_id", "user_id", "sis_user_id", reason.alias("reason")
    )


def get_sections_to_track(sections: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows to insert into the section table, whose two import id columns are optional.

    Target columns that the backfill does not populate are left null.
    """
    if not set(SIS_COLUMNS) <= {name.lower() for name in target.columns}:
        sections = sections.drop(*SIS_COLUMNS)
    return get_rows_to_insert(sections, target, TRACKED_SECTION_KEY)


def enrollments_to_track(
    resolved: DataFrame, target: DataFrame, places: DataFrame | None = None
) -> DataFrame:
    """Return rows to insert into the enrollment table, keeping the earliest record per key.

    For a full load, prefer passing materialized members, with ``places`` supplying term and crn.
    Only hot enrollment keys are then shuffled before the sort.
    """
    order_by = ["updated_at", "type", "pidm", "user_id", "url"]
    trackable = resolved.filter(col("pidm").isNotNull())
    if places is None:
        source = trackable.select(*TRACKED_ENROLLMENT_KEY, *order_by)
        return get_rows_to_insert(
            source, target, TRACKED_ENROLLMENT_KEY, order_by, sorted_by=ENROLLMENT_ORDER
        )

    dedup_key = [ENROLLMENT_ORDER, *_LMS_SECTION_KEY]
    keep_earliest = partial(keep_first, keys=dedup_key, order=order_by)
    members = trackable.select(*dedup_key, *order_by)
    profile = profile_keys(resolved, [ENROLLMENT_ORDER])
    preaggregated = preaggregate_hot_keys(
        members, [ENROLLMENT_ORDER], keep_earliest, profile=profile
    )
    source = join_member_sections(preaggregated, places)
    num_partitions = estimate_task_count(
        resolved.sparkSession, profile.row_count + target.count()
    )
    return get_rows_to_insert(
        source, target, TRACKED_ENROLLMENT_KEY, order_by, num_partitions
    )
