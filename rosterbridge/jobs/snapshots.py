"""Jobs that snapshot LMS data so that imports can exclude existing records.

Snapshots keep every field that the LMS returned, including fields not declared in a schema.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    unix_micros,
    when,
)

from rosterbridge.actions import run_concurrently
from rosterbridge.campus import Campus
from rosterbridge.plans import terms, user_fetches
from rosterbridge.sinks.json_files import (
    json_line,
    publish_json,
    publish_json_by_term,
    publish_lines,
)
from rosterbridge.sources.snapshots import Snapshots
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)

_EPOCH = datetime.fromtimestamp(0, UTC)


def save_terms(campus: Campus, workspace: Workspace) -> None:
    """Snapshot the active LMS terms, which all subsequent term lookups use."""
    active_terms = terms.active_terms(campus.tables.read_whole("lms_terms"))
    publish_json(active_terms, workspace.terms_snapshot())


def save_courses(
    campus: Campus, workspace: Workspace, skip_unknown: bool = False
) -> list[str]:
    """Snapshot the courses in each of the campus's terms and return the term codes.

    Raises an error if a term does not exist in the LMS, unless ``skip_unknown`` is set.
    """
    if not skip_unknown:
        campus.require_known_terms()
    known_terms = list(campus.known_terms)
    # The snapshot reserves these two column names for the registrar's term.
    column_renames = {name: f"lms_{name}" for name in ("term", "term_code")}
    lms_courses = campus.tables.read_whole("lms_courses").withColumnsRenamed(
        column_renames
    )
    courses = terms.term_courses(lms_courses, campus.known_terms)
    publish_json_by_term(
        courses, workspace.course_snapshots(), even_if_empty=known_terms
    )
    return known_terms


def save_users(
    campus: Campus,
    workspace: Workspace,
    force: bool = False,
    max_age_days: float = user_fetches.MAX_AGE_DAYS,
    now: datetime | None = None,
) -> bool:
    """Snapshot the users from the latest complete fetch; return whether a snapshot was written.

    No input is read while the existing snapshot is fresh, unless ``force`` is set. Age is measured
    from the fetch time, so saving an old fetch again does not reset it.
    """
    snapshot = workspace.users_snapshot()
    if snapshot.current and not force:
        fetched_at = datetime.fromisoformat(snapshot.current.notes["fetched_at"])
        age_days = ((now or datetime.now(UTC)) - fetched_at) / timedelta(days=1)
        if age_days < max_age_days:
            log.info("The user snapshot is %.1f days old and is kept", age_days)
            return False

    pages = campus["landed_files"]
    is_incomplete = col("bad_pages") > 0
    fetch_key = struct(unix_micros("saved_at").alias("micros"), "fetch_name")
    (summary,) = (
        user_fetches.summarize_fetches(pages)
        .agg(
            F.sum("bad_pages").alias("bad_pages"),
            F.max(when(is_incomplete, fetch_key)).alias("last_incomplete"),
            F.max(when(~is_incomplete, fetch_key)).alias("last_complete"),
        )
        .collect()
    )
    if summary.bad_pages:
        log.warning(
            "%d bad user pages, the latest in %s; their fetches are not used",
            summary.bad_pages,
            summary.last_incomplete.fetch_name,
        )
    if summary.last_complete is None:
        log.warning("No user fetch is complete; the user snapshot is left as it is")
        return False

    users = user_fetches.get_fetch_users_with_extra_fields(
        pages, summary.last_complete.fetch_name
    )
    declared_json = json_line(*users.drop("undeclared").columns)
    merged_json = concat(
        regexp_replace(declared_json, r"\}\z", ","), substr("undeclared", lit(2))
    )
    lines = users.select(
        when(isnull("undeclared"), declared_json).otherwise(merged_json)
    )
    fetched_at = _EPOCH + timedelta(microseconds=summary.last_complete.micros)
    publish_lines(lines, snapshot, fetched_at=fetched_at.isoformat())
    return True


def save_all(campus: Campus, workspace: Workspace) -> Campus:
    """Save the user, course and term snapshots and return a ``Campus`` that reads from them."""
    run_concurrently(
        campus.spark,
        [
            lambda: save_users(campus, workspace),
            lambda: save_courses(campus, workspace, skip_unknown=True),
            lambda: save_terms(campus, workspace),
        ],
    )
    return campus.with_snapshots(Snapshots(workspace))
