"""Tests for parsing LMS pages, import polls and API responses. All payloads are synthetic."""

from __future__ import annotations

import pytest

from rosterbridge.queries import changes, provisioning, reports, snapshots
from tests.support import (
    at,
    make_landed_file,
    make_lms_course,
    make_lms_enrollment,
    lms_term,
    rows,
)

SHEET_HEADER = "lms_section_id,sectionStartDate,sectionEndDate\n"


@pytest.fixture
def run(spark, campus_of):
    return lambda query, *files, **tables: query(
        spark, campus_of(landed_files=files, **tables)
    )


def result(import_id: int, json_fields: str, **kwargs) -> dict:
    body = f'{{"workflow_state": "imported", {json_fields}}}'
    return make_landed_file(import_id, "import_poll", str(import_id), body, **kwargs)


def test_users_snapshot_diff(run):
    old_users = [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}, {"id": 3, "name": "C"}]
    new_users = [
        {"id": 1, "name": "x"},
        {"id": 1, "name": "A", "sortable_name": "A,"},
        {"id": 2},
    ]
    result_df = run(
        snapshots.users_snapshot_diff,
        make_landed_file(1, "users_page", "old", old_users),
        make_landed_file(
            2,
            "users_page",
            "new",
            [*new_users, {"id": 4, "name": "D"}, {}],
            when=at(days=1),
        ),
        make_landed_file(3, "users_page", "broken", "[", when=at(days=2)),
    )
    assert rows(result_df, "id", "change_type", "old_name", "new_name") == [
        (2, "changed", "B", None),
        (3, "removed", "C", None),
        (4, "added", None, "D"),
    ]


def test_snapshot_is_not_fresh_when_expired_or_pages_are_invalid(run):
    files = [
        make_landed_file(1, "users_page", "a week old", [], when=at(days=-2)),
        make_landed_file(2, "users_page", "fresh", [], when=at(days=-3)),
        make_landed_file(3, "users_page", "fresh", [{"id": 1}], when=at(hours=-36)),
        make_landed_file(4, "users_page", "spoilt", [], status=None),
        make_landed_file(5, "users_page", "spoilt", [], status=503),
        make_landed_file(6, "users_page", "spoilt", '[{"id": 1}'),
    ]
    assert rows(run(snapshots.snapshot_freshness, *files).drop("saved_at")) == [
        ("a week old", 1, 0, 7.0, False),
        ("fresh", 2, 0, 6.5, True),
        ("spoilt", 3, 3, 5.0, False),
    ]
    assert rows(run(snapshots.bad_user_pages, *files), "file_id", "reason") == [
        (4, "no_reply"),
        (5, "error_status"),
        (6, "damaged_body"),
    ]


def test_malformed_count_does_not_affect_other_counts(run):
    counts = r'{"b":{"k":1,"k":2},"c":5,"d":"3","e":3.0,"f":0,"g":1,"g":-2,"h":1e2,"\"i\\":7}'
    result_df = run(
        provisioning.import_counts, result(1, f'"data": {{"counts": {counts}}}')
    )
    assert rows(result_df, "entity", "row_count") == [('"i\\', 7), ("c", 5), ("g", -2)]


def test_malformed_message_does_not_affect_other_messages(run):
    errors = r'[{"k":1,"k":2}, ["a.csv", "Row 12 \"x\""], "[\"b\", \"c\"]", [null, "Row 7"], null]'
    polls = result(1, f'"processing_errors": {errors}'), result(
        2, f'"processing_errors": {errors}'
    )
    assert rows(
        run(provisioning.import_messages, polls[0]).drop("import_id", "severity")
    ) == [
        (1, None, None, 5),
        (2, "a.csv", 'Row 12 "x"', 5),
        (3, None, None, 5),
        (4, None, "Row 7", 5),
        (5, None, None, 5),
    ]
    repeated_errors_poll = result(
        3, '"processing_errors": [' + ",".join(['[null, "Row 100"]'] * 25) + "]"
    )
    assert rows(
        run(provisioning.import_message_patterns, *polls, repeated_errors_poll)
    ) == [
        ("error", "", "Row #", 27, 3, "Row 100"),
        ("error", "a.csv", 'Row # "x"', 2, 2, 'Row 12 "x"'),
    ]


def test_poll_with_trailing_text_is_unparseable(run):
    poll = make_landed_file(
        1, "import_poll", "1", '{"workflow_state":"imported"}],"end":[]} junk'
    )
    assert rows(run(provisioning.import_outcomes, poll), "outcome") == [("running",)]


def test_unpublished_course_impact(run):
    def make_teacher_enrollment(
        enrollment_id: int, login: str, state: str = "active"
    ) -> dict:
        overrides = {"type": "TeacherEnrollment", "enrollment_state": state}
        return make_lms_enrollment(
            enrollment_id, 1, 100, user={"login_id": login}, **overrides
        )

    result_df = run(
        reports.unpublished_course_impact,
        lms_terms=[lms_term()],
        lms_courses=[
            make_lms_course(
                1, workflow_state="unpublished", sections=[{"start_at": "2026-07-07"}]
            ),
            make_lms_course(2, workflow_state="unpublished"),
            make_lms_course(3, workflow_state="available"),
        ],
        lms_enrollments=[
            *[make_lms_enrollment(1, 1, section) for section in (100, 101)],
            make_lms_enrollment(2, 1, 100, enrollment_state="invited"),
            make_lms_enrollment(3, 1, 100, enrollment_state="deleted"),
            *[
                make_teacher_enrollment(4, "b"),
                make_teacher_enrollment(5, "a"),
                make_teacher_enrollment(6, "c", "completed"),
            ],
        ],
    )
    assert rows(result_df.drop("term_code")) == [
        (1, True, 2, ("a", "b")),
        (2, False, 0, ()),
    ]


def test_changed_section_rosters_parses_ids_as_numbers(run):
    sheet = SHEET_HEADER + "".join(
        f"{section_id},a,b\n" for section_id in ("012", "12.0", "13.5", "x", "14")
    )
    result_df = run(
        changes.changed_section_rosters,
        make_landed_file(1, "date_sheet", "dates.csv", sheet),
        lms_enrollments=[
            make_lms_enrollment(n, 10, section_id)
            for n, section_id in enumerate((12, 13, 14, None))
        ],
    )
    assert rows(result_df, "enrollment_id", "course_section_id") == [(0, 12), (2, 14)]


def test_pending_invitations_uses_latest_enrollment_record(run):
    def make_record(enrollment_id: int, state: str | None, day: int) -> dict:
        timestamps = {"created_at": at(days=day), "updated_at": at(days=day)}
        return make_lms_enrollment(
            enrollment_id, 10, 100, enrollment_state=state, **timestamps
        )

    history = [
        *[make_record(1, "active", 0), make_record(1, "invited", 1)],
        *[make_record(2, "invited", 0), make_record(2, "active", 1)],
        *[make_record(3, "invited", 1), make_record(3, None, 1)],
    ]
    assert rows(run(changes.pending_invitations, lms_enrollments=history)) == [
        (10, 1, 9001, at())
    ]


def test_course_update_resume(run):
    result_df = run(
        changes.course_update_resume,
        make_landed_file(1, "course_reply", "1", "busy", 503, term="202630"),
        make_landed_file(
            2, "course_reply", "1", {"id": 1}, 200, at(hours=1), term="202630"
        ),
        make_landed_file(3, "course_reply", "2", "gone", 404, term="202630"),
        make_landed_file(4, "course_reply", "3", None, None, term="202630"),
        lms_terms=[lms_term(code="202630")],
        lms_courses=[
            make_lms_course(course_id, f"202630-{course_id}")
            for course_id in (1, 2, 3, 4)
        ],
    )
    assert rows(result_df.drop("course_code", "end_at")) == [
        (2, "failed", 1, "Status: 404, Response: gone"),
        (3, "failed", 1, "Request failed: "),
        (4, "pending", 0, None),
    ]


def test_section_update_resume_uses_only_latest_change_per_section(run):
    result_df = run(
        changes.section_update_resume,
        make_landed_file(
            1, "date_sheet", "first", SHEET_HEADER + "7,a,a\n8,a,a\n9,a,a"
        ),
        make_landed_file(2, "section_reply", "7", {}, 200, at(hours=1)),
        make_landed_file(3, "section_reply", "8", "busy", 503, at(hours=1)),
        make_landed_file(4, "section_reply", "9", {}, 200, at(hours=1)),
        make_landed_file(
            5, "date_sheet", "second", SHEET_HEADER + "9,b,b", when=at(hours=2)
        ),
    )
    assert rows(result_df, "section_id", "end_at", "update_state", "error_text") == [
        ("8", "a", "failed", "Status: 503, Response: busy"),
        ("9", "b", "pending", None),
    ]
