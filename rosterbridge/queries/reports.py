"""Reporting queries: unpublished course briefings and enrollment listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.functions.codes import is_offered
from rosterbridge.functions.dates import calendar_term, parse_local_date
from rosterbridge.jobs import reports
from rosterbridge.plans import briefing, documents, extracts, replies, rosters, sizing
from rosterbridge.queries.defaults import BRIEFING_DATE
from rosterbridge.workspace import Workspace


def unpublished_briefing(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    target_date: date = BRIEFING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each term's briefing on unpublished courses; return the summary totals."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    pages = reports.write_briefings(campus, workspace, target_date)
    return pages.filter(col("page") == 1).select(
        "term_code", "target_date", "summary.*"
    )


def unpublished_detailed_report(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    target_date: date = BRIEFING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each term's report on unpublished courses starting soon; return one row per section."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    return documents.flatten_report_pages(
        reports.write_detailed_reports(campus, workspace, target_date)
    )


def briefing_by_department(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Group each term's unpublished courses by department."""
    courses = Campus.open(spark, source, terms).term_courses
    return briefing.group_by_department(
        briefing.get_unpublished_courses(courses, BRIEFING_DATE)
    )


def critical_items(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    target_date: date = BRIEFING_DATE,
) -> DataFrame:
    """Return unpublished courses with sections that start on the target date."""
    courses = Campus.open(spark, source, terms).term_courses
    return briefing.critical_items(
        briefing.get_unpublished_courses(courses, target_date)
    )


def unpublished_course_impact(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    target_date: date = BRIEFING_DATE,
) -> DataFrame:
    """Return the affected student count and the teachers to remind for each unpublished course."""
    campus = Campus.open(spark, source, terms)
    unpublished = briefing.get_unpublished_courses(campus.term_courses, target_date)
    return briefing.compute_impact(unpublished, campus["lms_enrollments"])


def section_start_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each LMS section's local start date and the calendar term it falls in."""
    return (
        Campus.open(spark, source)["lms_sections"]
        .select(col("id").alias("section_id"), "course_id", "start_at")
        .withColumn("start_day", parse_local_date("start_at"))
        .withColumn("calendar_term", calendar_term("start_day"))
    )


def enrollment_listing(
    spark: SparkSession,
    source: Source,
    course_id: int | None = None,
    section_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write LMS enrollments as flat JSON; return them with dots in column names as underscores."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    enrollments = reports.write_listing(campus, workspace, course_id, section_id)
    return enrollments.toDF(*[name.replace(".", "_") for name in enrollments.columns])


def enrollment_preview(
    spark: SparkSession, source: Source, shown: int = rosters.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``shown`` enrollments of each course and a count of the rest."""
    return rosters.preview(
        rosters.listing(Campus.open(spark, source)["lms_enrollments"]), shown
    )


def department_load(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Total sections, seats, students and credit hours by term, account and format, with subtotals."""
    campus = Campus.open(spark, source, terms)
    offered_sections = campus["class_sections"].filter(is_offered())
    accounts = extracts.section_accounts(offered_sections, campus.settings)
    return sizing.compute_department_load(campus["registrations"], accounts)


def flatten_lms_replies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save landed LMS responses as flat JSON; return every discovered field with its types."""
    files = Campus.open(spark, source)["landed_files"]
    lms_responses = files.filter(files["kind"].isin(*replies.REPLY_KINDS))
    fields, _ = reports.write_flat_replies(
        lms_responses, Workspace.at(spark, output_dir)
    )
    return fields
