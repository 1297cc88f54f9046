"""Report on unpublished courses, which stay hidden from students even after sections start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.dates import parse_local_date
from rosterbridge.operators.joins import lookup
from rosterbridge.operators.ranking import number_rows
from rosterbridge.plans.backfill import STUDENT, TEACHER

MAX_SUMMARY_ITEMS = 10


def get_unpublished_courses(term_courses: DataFrame, target_date: date) -> DataFrame:
    """Return each term's unpublished courses, with the sections ``starting`` on the target date."""
    starting_sections = transform(
        F.filter(
            "sections",
            lambda section: parse_local_date(section["start_at"]) == lit(target_date),
        ),
        lambda section: section.withField(
            "name", fill_null(section["name"], "Unnamed")
        ),
    )
    return term_courses.filter(col("workflow_state") == "unpublished").select(
        "term_code",
        lit(target_date).alias("target_date"),
        "id",
        "name",
        fill_null("course_code", "N/A").alias("course_code"),
        "account_id",
        fill_null(col("account_id").cast("string"), "Unknown").alias("department"),
        "workflow_state",
        "sis_course_id",
        coalesce(starting_sections, array()).alias("starting"),
    )


def is_critical() -> Column:
    """Check whether an unpublished course has a section that starts on the target date."""
    return size("starting") > 0


def course_summary() -> Column:
    """Build the course struct used in a briefing's department lists."""
    return struct("id", "name", "course_code", "workflow_state")


def compute_term_totals(unpublished: DataFrame) -> DataFrame:
    """Count unpublished courses, critical courses and starting sections per term."""
    return unpublished.groupBy("term_code", "target_date").agg(
        count("*").alias("unpublished_courses"),
        count_if(is_critical()).alias("matching_courses"),
        F.sum(size("starting")).alias("matching_sections"),
    )


def group_by_department(unpublished: DataFrame) -> DataFrame:
    """Collect unpublished courses into one array per term and department, sorted by id.

    Row size grows with the department. The written briefing must scale to any size, so it
    paginates these arrays instead.
    """
    return unpublished.groupBy("term_code", "department").agg(
        count("*").alias("course_count"),
        sort_array(collect_list(course_summary())).alias("courses"),
    )


def critical_items(unpublished: DataFrame) -> DataFrame:
    """Return critical courses numbered by id per term, flagging the first ten for the summary."""
    items = unpublished.filter(is_critical()).select(
        "term_code",
        col("id").alias("course_id"),
        col("name").alias("course_name"),
        size("starting").cast("bigint").alias("matching_sections"),
        col("starting.name").alias("section_names"),
    )
    return number_rows(items, ["term_code"], ["course_id"], "item_no", "items").select(
        *items.columns,
        "item_no",
        (col("item_no") <= MAX_SUMMARY_ITEMS).alias("in_summary"),
    )


def compute_impact(unpublished: DataFrame, lms_enrollments: DataFrame) -> DataFrame:
    """Count affected students and list the teachers to notify for each unpublished course."""
    courses = unpublished.select(
        "term_code", col("id").alias("course_id"), is_critical().alias("critical")
    )
    members = lms_enrollments.filter(
        col("enrollment_state").isin("active", "invited")
        & col("type").isin(STUDENT, TEACHER)
    ).select(
        "course_id",
        when(col("type") == STUDENT, col("user_id")).alias("student"),
        when(col("type") == TEACHER, col("user.login_id")).alias("teacher_login"),
    )
    # Students are only counted. Teacher logins are collected after deduplication.
    impact_by_course = (
        lookup(members, courses.select("course_id"), ["course_id"], "left_semi")
        .distinct()
        .groupBy("course_id")
        .agg(
            count("student").alias("students"),
            sort_array(collect_list("teacher_login")).alias("logins"),
        )
    )
    return courses.join(impact_by_course, "course_id", "left").select(
        *courses.columns,
        fill_null("students", 0).alias("waiting_students"),
        coalesce("logins", array()).alias("teacher_logins"),
    )
