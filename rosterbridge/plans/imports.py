"""Build the four LMS import tables from the extracts.

Users, courses and sections are sent only if they are missing from the LMS, so an import never
overwrites edits made there by staff. Enrollments are always sent in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rosterbridge.functions.codes import is_active, lms_status
from rosterbridge.functions.people import full_name, login_id, sortable_name
from rosterbridge.functions.text import clean_text, has_text
from rosterbridge.operators.joins import anti_join, flag_present
from rosterbridge.operators.ranking import keep_first, nulls_last
from rosterbridge.plans.extracts import ENROLLMENT_KEY

_USER_DETAILS = ("first_name", "last_name", "email")


def known_user_ids(lms_users: DataFrame) -> DataFrame:
    """Return the ``user_id`` of existing LMS accounts."""
    return lms_users.filter(has_text("sis_user_id")).select(
        col("sis_user_id").alias("user_id")
    )


def known_course_ids(term_courses: DataFrame) -> DataFrame:
    """Return the ``(term_id, course_id)`` of existing LMS courses."""
    return term_courses.filter(has_text("sis_course_id")).select(
        col("term_code").alias("term_id"), col("sis_course_id").alias("course_id")
    )


def get_user_candidates(students: DataFrame) -> DataFrame:
    """Clean the text columns and drop students with a blank id."""
    return students.select(
        "term_code",
        clean_text("student_id").alias("user_id"),
        "integration_id",
        *[clean_text(name).alias(name) for name in _USER_DETAILS],
    ).filter(has_text("user_id"))


def users(
    students: DataFrame, known_ids: DataFrame, auth_provider_id: str
) -> DataFrame:
    """Build each term's user import from the students who have no LMS account.

    Rows are deduplicated by user id and term, keeping the lowest person number and breaking ties
    by name. Most students already have an account, so the anti join runs before deduplication.
    """
    new_users = anti_join(get_user_candidates(students), known_ids)
    return keep_first(
        new_users, ["user_id", "term_code"], ["integration_id", *_USER_DETAILS]
    ).select(
        "term_code",
        "user_id",
        login_id("email", "user_id").alias("login_id"),
        lit(auth_provider_id).alias("authentication_provider_id"),
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        sortable_name("first_name", "last_name").alias("sortable_name"),
        "email",
        lit("active").alias("status"),
        col("integration_id").cast("string"),
    )


def get_course_candidates(offerings: DataFrame) -> DataFrame:
    """Deduplicate by course id and term, keeping the first section if concatenated codes collide."""
    return keep_first(
        offerings, ["course_id", "term_id"], ["section_id", *nulls_last("long_name")]
    )


def courses(new_offerings: DataFrame) -> DataFrame:
    """Build the course import from the offerings missing from the LMS."""
    return get_course_candidates(
        new_offerings.drop("start_date", "end_date").withColumnRenamed(
            "format", "course_format"
        )
    ).select(
        "course_id",
        "short_name",
        "long_name",
        "account_id",
        "term_id",
        "status",
        "integration_id",
        "course_format",
    )


def sections(new_offerings: DataFrame) -> DataFrame:
    """Build the section import from the offerings missing from the LMS."""
    return new_offerings.select(
        col("term_id").alias("term_code"),
        "section_id",
        "course_id",
        col("short_name").alias("name"),
        "status",
        "start_date",
        "end_date",
        "integration_id",
    )


def enrollments(extract: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the deduplicated enrollment import. Status conflicts resolve to active to avoid lockouts.

    ``passthrough_cols`` are preserved and must be constant within each enrollment key.
    """
    status = lms_status(F.max(is_active())).alias("status")
    deduplicated = extract.groupBy(*ENROLLMENT_KEY, *passthrough_cols).agg(status)
    return deduplicated.select(*ENROLLMENT_KEY, "status", *passthrough_cols)


def count_by_role(weighted_extract: DataFrame) -> DataFrame:
    """Count each term's enrollments by role, along with resolved duplicates and status conflicts."""
    enrollment_stats = weighted_extract.groupBy(*ENROLLMENT_KEY).agg(
        F.sum("copies").alias("extract_rows"),
        F.max(is_active()).alias("any_active"),
        F.min(is_active()).alias("all_active"),
    )
    return enrollment_stats.groupBy("term_code").agg(
        count("*").alias("total"),
        count_if(col("role") == "student").alias("students"),
        count_if(col("role") == "teacher").alias("teachers"),
        F.sum(col("extract_rows") - 1).alias("duplicates_dropped"),
        count_if(col("any_active") & ~col("all_active")).alias("status_conflicts"),
    )


def count_new_and_existing(
    students: DataFrame,
    user_ids: DataFrame,
    offerings: DataFrame,
    course_ids: DataFrame,
) -> DataFrame:
    """Count each term's users and courses, split by whether they already exist in the LMS."""

    def count_candidates(
        entity: str, candidates: DataFrame, term_col: str, known_ids: DataFrame
    ) -> DataFrame:
        return (
            flag_present(candidates, known_ids, "known")
            .groupBy(col(term_col).alias("term_code"), lit(entity).alias("entity"))
            .agg(
                count("*").alias("candidates"),
                count_if("known").alias("skipped"),
                count_if(~col("known")).alias("remaining"),
            )
        )

    course_candidates = offerings.select("term_id", "course_id").distinct()
    user_candidates = (
        get_user_candidates(students).select("term_code", "user_id").distinct()
    )
    return count_candidates(
        "users", user_candidates, "term_code", user_ids
    ).unionByName(count_candidates("courses", course_candidates, "term_id", course_ids))
