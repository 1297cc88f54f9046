"""Tests for the backfill job, which is insert-only, atomic and a dry run by default."""

from __future__ import annotations

from dataclasses import replace

import pytest

from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.errors import MissingTableError, UnknownTermError
from rosterbridge.jobs import tracking
from rosterbridge.plans import backfill
from rosterbridge.plans.backfill import ENROLLMENTS_TABLE, SECTIONS_TABLE
from rosterbridge.settings import Settings
from tests.support import (
    TERM,
    at,
    fail_on_read,
    make_identity,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    rows,
    values,
)


@pytest.fixture
def campus(campus_of):
    tracking_row = {
        "kind": "enrollment",
        "term": TERM,
        "crn": "1",
        "course_id": 10,
        "section_id": 100,
    }
    return campus_of(
        identities=[
            make_identity(7, "U1"),
            make_identity(5, "U1"),
            make_identity(8, "OLD", change_ind="I"),
        ],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10, "C10")],
        lms_sections=[
            make_lms_section(100, 10, "2026201"),
            make_lms_section(101, 10, "202620:2:lab"),
            make_lms_section(102, 10, "2025101"),
        ],
        lms_enrollments=[
            make_lms_enrollment(1, 10, 100, "U1", html_url="/new"),
            make_lms_enrollment(
                2, 10, 101, "U1", html_url="/a-later", updated_at=at(days=1)
            ),
            make_lms_enrollment(
                2, 10, 101, "", html_url="/earlier", user={"sis_user_id": "U1"}
            ),
            make_lms_enrollment(3, 10, 101, "OLD"),
            make_lms_enrollment(4, 10, 102, "U1"),
        ],
        tracking_rows=[tracking_row | {"enrollment_id": 1, "pidm": 99, "url": "/old"}],
    )


def count_tracking_rows(workspace) -> list[int]:
    return [
        workspace.tracking().read(name).count() for name in tracking.TRACKING_TABLES
    ]


def test_dry_run_requires_no_identities_or_tracking_tables_and_writes_nothing(
    campus, workspace
):
    campus = campus.with_tables(identities=fail_on_read(campus["identities"]))
    assert rows(tracking.run_backfill(campus, workspace).counts) == [(TERM, 2, 4, 1, 0)]
    assert not workspace.root.exists()


@pytest.mark.parametrize(
    ("configured", "flag", "live"),
    [(True, None, True), (True, False, False), (False, True, True)],
)
def test_live_flag_overrides_settings(campus, workspace, configured, flag, live):
    campus = replace(campus, settings=Settings(backfill_live=configured))
    tracking.create_tables(campus, workspace)
    assert tracking.run_backfill(campus, workspace, flag).live == live
    assert count_tracking_rows(workspace) == ([2, 2] if live else [0, 1])


def test_backfill_is_idempotent_and_insert_only(campus, workspace):
    tracking.create_tables(campus, workspace)
    first_run = tracking.run_backfill(campus, workspace, live=True)
    tracking.create_tables(campus, workspace)
    second_run = tracking.run_backfill(campus, workspace, live=True)

    assert rows(first_run.counts) == [(TERM, 2, 1, 1, 1)]
    assert rows(second_run.counts) == [(TERM, 0, 0, 1, 1)]
    assert values(first_run.skipped_sections, "reason") == ["foreign_term"]
    assert values(first_run.unresolved_users, "sis_user_id") == ["OLD"]
    stored_df = workspace.tracking().read(ENROLLMENTS_TABLE)
    assert rows(stored_df, "enrollment_id", "pidm", "url") == [
        (1, 99, "/old"),
        (2, 5, "/earlier"),
    ]


def test_failed_merge_commits_neither_table(campus, workspace, monkeypatch):
    tracking.create_tables(campus, workspace)
    original_fn = backfill.enrollments_to_track
    with monkeypatch.context() as patch, pytest.raises(SPARK_FAILURES):
        patch.setattr(
            backfill,
            "enrollments_to_track",
            lambda *args: fail_on_read(original_fn(*args)),
        )
        tracking.run_backfill(campus, workspace, live=True)
    assert count_tracking_rows(workspace) == [0, 1]

    tracking.run_backfill(campus, workspace, live=True)
    assert count_tracking_rows(workspace) == [2, 2]


@pytest.mark.parametrize("live", [False, True])
def test_unknown_term_raises_error(campus, workspace, live):
    tracking.create_tables(campus, workspace)
    with pytest.raises(UnknownTermError, match="209910"):
        tracking.run_backfill(campus.for_terms([TERM, "209910"]), workspace, live)


def test_missing_table_error_suggests_similar_names(spark, campus, workspace):
    workspace.tracking().write(
        replace={"TRACKED_SECTION": spark.range(1), "x": spark.range(1)}
    )
    with pytest.raises(
        MissingTableError, match="lacks tracked_sections.*names: TRACKED_SECTION$"
    ):
        tracking.run_backfill(campus, workspace, live=True)


@pytest.mark.parametrize(
    ("dropped", "filled"),
    [
        ([], ("C10", "2026201")),
        (["sis_course_id"], (None,)),
        (["sis_course_id", "sis_section_id"], ()),
    ],
)
def test_sis_ids_are_stored_only_if_schema_has_both_columns(
    campus, workspace, dropped, filled
):
    store = workspace.tracking()
    existing_df = backfill.tracked(campus["tracking_rows"], "section").drop(*dropped)
    store.write(replace={SECTIONS_TABLE: existing_df})
    assert rows(tracking.merge_sections(campus, store))[0] == (
        TERM,
        "1",
        10,
        100,
        *filled,
        True,
    )
    assert values(tracking.merge_sections(campus, store), "inserted") == [False, False]
