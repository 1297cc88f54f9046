"""Compute bulk LMS changes, track their status and apply them to stored copies of LMS tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source
from rosterbridge.jobs import changes, snapshots
from rosterbridge.plans import course_dates, rosters, section_dates
from rosterbridge.queries.defaults import CLOSING_AT, CLOSING_TERM
from rosterbridge.settings import Settings
from rosterbridge.sources.snapshots import Snapshots
from rosterbridge.workspace import Workspace


def course_end_date_changes(
    spark: SparkSession,
    source: Source,
    term: str = CLOSING_TERM,
    end_at: str = CLOSING_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot a term's courses and write the changes that set their end date to ``end_at``."""
    campus = Campus.open(spark, source, [term])
    workspace = Workspace.at(spark, output_dir)
    snapshots.save_courses(campus, workspace, skip_unknown=True)
    campus = campus.with_snapshots(Snapshots(workspace))
    return changes.write_end_date_changes(campus, workspace, term, end_at)


def course_change_batches(
    spark: SparkSession,
    source: Source,
    term: str = CLOSING_TERM,
    end_at: str = CLOSING_AT,
    batch_size: int = course_dates.BATCH_SIZE,
) -> DataFrame:
    """Batch a term's end-date changes into LMS bulk update requests."""
    courses = Campus.open(spark, source, [term]).term_courses
    return course_dates.batch_changes(
        course_dates.build_end_date_changes(courses, term, end_at), batch_size
    )


def course_update_summary(
    spark: SparkSession,
    source: Source,
    term: str = CLOSING_TERM,
    end_at: str = CLOSING_AT,
) -> DataFrame:
    """Count a term's successful, failed and pending end-date changes."""
    states = changes.get_end_date_states(Campus.open(spark, source), term, end_at)
    return course_dates.summarize_updates(states)


def course_update_resume(
    spark: SparkSession,
    source: Source,
    term: str = CLOSING_TERM,
    end_at: str = CLOSING_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the remaining end-date changes, including the errors from failed attempts."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return changes.write_remaining_end_dates(campus, workspace, term, end_at)


def apply_course_end_dates(
    spark: SparkSession,
    source: Source,
    term: str = CLOSING_TERM,
    end_at: str = CLOSING_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a term's end date to the stored course table; return its dates and a change flag."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return changes.apply_end_dates(campus, workspace, term, end_at).select(
        "id",
        "sis_course_id",
        "workflow_state",
        *course_dates.UPDATED_COLUMNS,
        "changed",
    )


def section_date_changes(
    spark: SparkSession,
    source: Source,
    dry_run: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the landed date sheets and write the requested section date changes."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return changes.write_section_date_changes(campus, workspace, dry_run).changes


def section_date_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid date sheets and records, with the row number and reason."""
    return section_dates.issues(Campus.open(spark, source).sheet_records)


def section_update_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count successful, failed, pending and skipped records per date sheet."""
    return section_dates.update_summary(
        changes.get_section_date_states(Campus.open(spark, source))
    )


def section_update_resume(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each section's latest requested dates if the LMS has not yet confirmed them."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return changes.write_remaining_section_dates(campus, workspace)


def unmatched_section_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return date changes that will fail because their id matches no LMS section."""
    campus = Campus.open(spark, source)
    return section_dates.unmatched_changes(
        campus["lms_sections"], campus.section_changes
    )


def apply_section_dates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the date sheets to the stored section table; return dates with source file and row."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    sections = changes.apply_section_dates(campus, workspace).sections
    return sections.select("id", "course_id", "start_at", "end_at", "file_id", "row_no")


def changed_section_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members of sections listed in a date sheet, who may need to be notified."""
    campus = Campus.open(spark, source)
    return rosters.get_section_members(
        campus["lms_enrollments"], campus.section_changes
    )


def pending_invitations(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the course invitations that have not yet been accepted."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return changes.write_pending_invitations(campus, workspace)


def assign_free_logins(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign a unique login to each new user and write renumbered logins as changes."""
    campus = Campus.open(spark, source, settings=settings)
    return changes.write_login_changes(campus, Workspace.at(spark, output_dir))
