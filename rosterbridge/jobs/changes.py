"""Jobs that build change sets: updates computed in bulk for a client to send to the LMS."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterbridge.actions import SPARK_FAILURES, run_concurrently
from rosterbridge.campus import Campus
from rosterbridge.plans import course_dates, logins, rosters, section_dates
from rosterbridge.sinks.json_files import publish_json
from rosterbridge.sinks.scratch import materialize
from rosterbridge.sinks.table_store import TableStore
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)

UNMATCHED_CHANGES = "unmatched_changes"
# Spark error conditions for corrupt or missing input.
_UNREADABLE_INPUT_ERRORS = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


@dataclass(frozen=True)
class SheetReport:
    """The changes requested in the date sheets, and validation issues for skipped input."""

    changes: DataFrame
    issues: DataFrame


@dataclass(frozen=True)
class AppliedSheets:
    """The section table with the date sheets applied, and the changes that match no section."""

    sections: DataFrame
    unmatched: DataFrame


def write_end_date_changes(
    campus: Campus, workspace: Workspace, term: str, end_at: str
) -> DataFrame:
    """Publish and return the changes that set a term's course end dates to ``end_at``.

    An unreadable course snapshot produces an empty change set rather than a partial one.
    """
    output = workspace.term_change_sets("course_end_dates").of(term)

    def publish_changes(courses: DataFrame) -> DataFrame:
        changes = course_dates.build_end_date_changes(courses, term, end_at)
        return publish_json(course_dates.number_changes(changes), output)

    try:
        return publish_changes(campus.for_terms([term]).course_snapshot)
    except SPARK_FAILURES as error:
        if not any(condition in str(error) for condition in _UNREADABLE_INPUT_ERRORS):
            raise
        log.error(
            "The course snapshot of term %s cannot be read, so nothing is changed", term
        )
        return publish_changes(campus.for_terms([]).course_snapshot)


def write_end_date_batches(
    changes: DataFrame,
    workspace: Workspace,
    term: str,
    batch_size: int = course_dates.BATCH_SIZE,
) -> DataFrame:
    """Publish and return a term's end-date changes as bulk requests of ``batch_size`` courses."""
    batches = course_dates.batch_changes(changes, batch_size)
    return publish_json(
        batches, workspace.term_change_sets("course_end_date_batches").of(term)
    )


def get_end_date_states(campus: Campus, term: str, end_at: str) -> DataFrame:
    """Return the update state of each course's end-date change for a term."""
    courses = campus.for_terms([term]).course_snapshot
    changes = course_dates.build_end_date_changes(courses, term, end_at)
    return course_dates.with_update_states(changes, campus["landed_files"])


def write_remaining_end_dates(
    campus: Campus, workspace: Workspace, term: str, end_at: str
) -> DataFrame:
    """Publish and return the failed or unsent end-date changes."""
    remaining = course_dates.get_outstanding_changes(
        get_end_date_states(campus, term, end_at)
    )
    return publish_json(
        remaining, workspace.term_change_sets("remaining_end_dates").of(term)
    )


def apply_end_dates(
    campus: Campus, workspace: Workspace, term: str, end_at: str
) -> DataFrame:
    """Apply a term's end date to the stored course listing and return the updated table."""
    store = workspace.lms_copy("lms_courses")
    changes = course_dates.build_end_date_changes(
        campus.for_terms([term]).course_snapshot, term, end_at
    )
    updated = course_dates.apply_changes(
        _load_stored_listing(campus, store, "lms_courses"), changes
    )
    store.write(replace={"lms_courses": updated})
    return store.read("lms_courses")


def write_section_date_changes(
    campus: Campus, workspace: Workspace, dry_run: bool = False
) -> SheetReport:
    """Validate the date sheets and, unless this is a dry run, publish their changes and issues."""
    records = materialize(campus.sheet_records)
    changes = section_dates.changes(records).select(*section_dates.CHANGE_COLUMNS)
    issues = section_dates.issues(records)
    if dry_run:
        return SheetReport(changes, issues)
    published = run_concurrently(
        campus.spark,
        [
            lambda: publish_json(changes, workspace.change_set("section_dates")),
            lambda: publish_json(issues, workspace.listing("section_date_issues")),
        ],
    )
    return SheetReport(*published)


def get_section_date_states(campus: Campus) -> DataFrame:
    """Return the update state of each date sheet record."""
    return section_dates.with_update_states(
        campus.sheet_records, campus["landed_files"]
    )


def write_remaining_section_dates(campus: Campus, workspace: Workspace) -> DataFrame:
    """Publish and return the failed or unsent section date changes."""
    remaining = section_dates.still_to_send(get_section_date_states(campus))
    return publish_json(remaining, workspace.change_set("remaining_section_dates"))


def apply_section_dates(campus: Campus, workspace: Workspace) -> AppliedSheets:
    """Apply all date sheets to the stored copy of the section listing."""
    store = workspace.lms_copy("lms_sections")
    sections = _load_stored_listing(campus, store, "lms_sections")
    changes = materialize(campus.section_changes)
    store.write(
        replace={
            "lms_sections": section_dates.apply_changes(sections, changes),
            UNMATCHED_CHANGES: section_dates.unmatched_changes(sections, changes),
        }
    )
    return AppliedSheets(store.read("lms_sections"), store.read(UNMATCHED_CHANGES))


def write_pending_invitations(campus: Campus, workspace: Workspace) -> DataFrame:
    """Publish and return the invitations that have not been accepted yet."""
    pending = rosters.pending_invitations(campus["lms_enrollments"])
    return publish_json(pending, workspace.change_set("pending_invitations"))


def write_login_changes(campus: Campus, workspace: Workspace) -> DataFrame:
    """Publish the logins that need renumbering and return the logins of all new users."""
    domain = campus.settings.email_domain
    assigned_logins = materialize(
        logins.assign_unique_logins(campus.users_import, campus.user_snapshot, domain)
    )
    publish_json(
        assigned_logins.filter("renumbered").drop("renumbered"),
        workspace.change_set("logins"),
    )
    return assigned_logins


def _load_stored_listing(
    campus: Campus, store: TableStore, table_name: str
) -> DataFrame:
    """Read the stored copy of a listing, falling back to the source table if none exists yet."""
    return store.read(table_name) if table_name in store.names() else campus[table_name]
