"""Reporting jobs for course administrators."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from rosterbridge.actions import run_concurrently
from rosterbridge.campus import Campus
from rosterbridge.functions.dates import calendar_term
from rosterbridge.functions.json_text import members_to_json
from rosterbridge.plans import briefing, documents, replies, rosters
from rosterbridge.sinks.json_files import (
    publish_json,
    publish_json_by_term,
    publish_lines,
    read_json,
)
from rosterbridge.sinks.location import Location
from rosterbridge.sinks.scratch import materialize
from rosterbridge.sinks.versions import TermFolders, VersionedFolder
from rosterbridge.workspace import Workspace


def get_term_for_date(spark: SparkSession, target_date: date) -> str:
    """Return the code of the term that contains ``target_date``."""
    return spark.range(1).select(calendar_term(lit(target_date))).first()[0]


def write_briefings(
    campus: Campus, workspace: Workspace, target_date: date
) -> DataFrame:
    """Publish a briefing for each term with unpublished courses and return the pages."""
    campus.require_known_terms()
    unpublished_courses = briefing.get_unpublished_courses(
        campus.term_courses, target_date
    )
    pages = documents.build_briefing_pages(unpublished_courses, datetime.now(UTC))
    return _publish_pages(pages, workspace.reports("unpublished_briefing"))


def get_summary_items(briefing_pages: DataFrame) -> DataFrame:
    """Return the critical items in each term's briefing summary."""
    items = briefing_pages.select("term_code", inline("critical_items"))
    return items.filter("in_summary").orderBy("term_code", "item_no")


def write_detailed_reports(
    campus: Campus, workspace: Workspace, target_date: date
) -> DataFrame:
    """Publish a detailed report for each term with unpublished courses and return the pages."""
    campus.require_known_terms()
    unpublished_courses = briefing.get_unpublished_courses(
        campus.term_courses, target_date
    )
    pages = documents.build_report_pages(unpublished_courses, datetime.now(UTC))
    return _publish_pages(pages, workspace.reports("unpublished_details"))


def _publish_pages(pages: DataFrame, output: TermFolders) -> DataFrame:
    published = publish_json_by_term(pages, output)
    schema = pages.withColumnRenamed("term_code", "term").schema
    return read_json(pages.sparkSession, published.values(), schema).toDF(
        *pages.columns
    )


def write_listing(
    campus: Campus,
    workspace: Workspace,
    course_id: int | None = None,
    section_id: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Publish and return flattened enrollments, optionally filtered by course or section.

    The listing is written to ``path`` if given, and otherwise to the workspace under a name
    derived from the filters.
    """
    filters = {"course": course_id, "section": section_id}
    prefix = "".join(
        f"{key}_{value}_" for key, value in filters.items() if value is not None
    )
    if path:
        output = VersionedFolder(Location(campus.spark, path))
    else:
        output = workspace.listing(f"{prefix}enrollments")
    enrollments = campus.tables.read_whole("lms_enrollments")
    return publish_json(rosters.listing(enrollments, course_id, section_id), output)


def write_flat_replies(
    landed_files: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Publish flattened records from the landed files, by kind, and a list of unreadable files.

    Returns a profile of the fields found and the list of unreadable files.
    """
    records = materialize(replies.parse_records(landed_files))
    lines = records.filter(col("fields").isNotNull()).select(
        "kind", members_to_json(col("fields"))
    )
    _, unreadable_files = run_concurrently(
        landed_files.sparkSession,
        [
            lambda: publish_lines(lines, workspace.listing("flat_replies")),
            lambda: publish_json(
                replies.find_unreadable_files(records),
                workspace.listing("unread_replies"),
            ),
        ],
    )
    return replies.profile_fields(records), unreadable_files
