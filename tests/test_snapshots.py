"""Tests for saving LMS snapshots. The truncated pages are synthetic."""

from __future__ import annotations

import pytest

from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.errors import SnapshotError, UnknownTermError
from rosterbridge.jobs import snapshots
from rosterbridge.queries.snapshots import resolve_terms
from rosterbridge.sources.snapshots import Snapshots
from tests.support import (
    TERM,
    at,
    fail_on_read,
    make_landed_file,
    make_lms_course,
    lms_term,
    rows,
    values,
)

TERMS = [lms_term(1), lms_term(2, "202630"), lms_term(3, "202640", "deleted")]


def make_users_page(file_id, fetch_id, body, day=0, status=200) -> dict:
    return make_landed_file(file_id, "users_page", fetch_id, body, status, at(days=day))


def test_errors_identify_unknown_term_and_missing_terms_snapshot(
    spark, campus_of, workspace
):
    campus = campus_of(lms_terms=TERMS)
    with pytest.raises(UnknownTermError, match="202640"):
        snapshots.save_courses(campus.for_terms([TERM, "202640"]), workspace)
    assert workspace.course_snapshots().current() == {}
    with pytest.raises(UnknownTermError, match="209910"):
        resolve_terms(spark, campus.tables.data_dir, ["209910"])
    with pytest.raises(SnapshotError, match="snapshots/terms"):
        snapshots.save_courses(campus.with_snapshots(Snapshots(workspace)), workspace)


def test_refreshing_one_term_preserves_other_terms(campus_of, workspace):
    courses = [make_lms_course(10), make_lms_course(20, term_id=2)]
    snapshots.save_courses(campus_of(lms_terms=TERMS, lms_courses=courses), workspace)
    updated_campus = campus_of(
        lms_terms=TERMS, lms_courses=[make_lms_course(11, sections=[{"id": 5}])]
    )

    snapshots.save_courses(updated_campus.for_terms([TERM]), workspace)
    saved_rows = rows(Snapshots(workspace).courses(), "term_code", "sections.id")
    assert saved_rows == [(TERM, (5,)), ("202630", None)]

    snapshots.save_courses(updated_campus.for_terms(["202630"]), workspace)
    assert values(Snapshots(workspace).courses(), "id") == [11]


def test_failed_refresh_keeps_previous_snapshots(campus_of, workspace):
    campus = campus_of(lms_terms=TERMS, lms_courses=[make_lms_course(10)])
    snapshots.save_all(campus, workspace)
    with pytest.raises(SPARK_FAILURES):
        snapshots.save_terms(
            campus.with_tables(lms_terms=fail_on_read(campus["lms_terms"])), workspace
        )
    with pytest.raises(SPARK_FAILURES):
        failing_campus = campus.with_tables(
            lms_courses=fail_on_read(campus["lms_courses"])
        )
        snapshots.save_courses(failing_campus, workspace)
    assert values(Snapshots(workspace).terms(), "id") == [1, 2]
    assert values(Snapshots(workspace).courses(), "id") == [10]


@pytest.mark.parametrize(
    ("options", "saved_id"),
    [
        ({"now": at(days=6.9)}, 1),
        ({"now": at(days=7)}, 2),
        ({"now": at(days=2), "max_age_days": 1}, 2),
        ({"now": at(days=2), "force": True}, 2),
    ],
)
def test_user_snapshot_refreshes_only_when_stale_or_forced(
    campus_of, workspace, options, saved_id
):
    old_page = make_users_page(1, "a", [{"id": 1}])
    new_page = make_users_page(2, "b", [{"id": 2}], day=1)
    assert snapshots.save_users(campus_of(landed_files=[old_page]), workspace)
    refreshed = snapshots.save_users(
        campus_of(landed_files=[old_page, new_page]), workspace, **options
    )
    assert refreshed == (saved_id == 2)
    assert values(Snapshots(workspace).users(), "id") == [saved_id]


def test_incomplete_fetch_is_logged_and_keeps_previous_snapshot(
    campus_of, workspace, caplog
):
    snapshots.save_users(
        campus_of(landed_files=[make_users_page(1, "a", [{"id": 1}])]), workspace
    )
    pages = [
        make_users_page(2, "b", [{"id": 2}]),
        make_users_page(3, "b", '[{"id": 3'),
        make_users_page(4, "b", [], status=503),
    ]
    assert not snapshots.save_users(
        campus_of(landed_files=pages), workspace, force=True
    )
    assert values(Snapshots(workspace).users(), "id") == [1]
    assert "2 bad user pages, the latest in b" in caplog.text
