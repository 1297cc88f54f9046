"""Audit query tests with one synthetic row per finding and hand-written expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from rosterbridge.queries import audits, extracts
from tests.support import (
    STATUS_CODES,
    TERM,
    at,
    make_catalog_version,
    class_section,
    make_identity,
    make_landed_file,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
    rows,
)

COURSE_ID = "202620MA1010110001"
SECTION_ID = "20262010001"


@pytest.fixture
def run(spark, campus_of):
    """Return a query runner for a campus with one section in the LMS; tables can be overridden."""
    default_tables = {
        "status_codes": STATUS_CODES,
        "identities": [make_identity(pidm, f"U{pidm}") for pidm in range(1, 6)],
        "class_sections": [class_section()],
        "catalog_versions": [make_catalog_version()],
        "lms_terms": [lms_term()],
        "lms_courses": [make_lms_course(10, COURSE_ID)],
        "lms_sections": [make_lms_section(100, 10, SECTION_ID)],
    }
    return lambda query, **overrides: query(
        spark, campus_of(**default_tables | overrides)
    )


def make_user_pages(*users: dict) -> list[dict]:
    users_with_ids = [{"id": user_id} | user for user_id, user in enumerate(users, 1)]
    return [make_landed_file(1, "users_page", "fetch", users_with_ids)]


def make_enrollments(*campus_ids: str | None) -> list[dict]:
    return [
        make_lms_enrollment(n, 10, 100, campus_id)
        for n, campus_id in enumerate(campus_ids, 1)
    ]


def test_enrollment_drift(run):
    status_by_pidm = {1: "RE", 2: "RE", 3: "WC", 4: "WC"}
    result_df = run(
        audits.enrollment_drift,
        registrations=[
            registration(pidm, code=code) for pidm, code in status_by_pidm.items()
        ],
        lms_enrollments=make_enrollments("U1", "U3", "U5", "U5", "", None),
    )
    assert rows(result_df, "user_id", "finding") == [
        ("U2", "missing_in_lms"),
        ("U3", "not_removed"),
        ("U5", "not_in_registrar"),
    ]


def test_course_drift(run):
    courses = [
        make_lms_course(1, COURSE_ID, name="Algebra", course_code="MA 101 01"),
        make_lms_course(2, COURSE_ID, name="algebra"),
        make_lms_course(3, "cancelled"),
        make_lms_course(4, ""),
    ]
    assert rows(run(audits.course_drift, lms_courses=courses).drop("term_code")) == [
        (2, "code", None, "MA 101 01"),
        (2, "name", "algebra", "Algebra"),
        (3, "not_offered", "cancelled", None),
    ]


def test_section_date_drift(run):
    start_date = date(2026, 1, 12)
    end_date = date(2026, 5, 1)
    dates = {
        "ptrm_start_date": datetime(2026, 1, 12, 9),
        "ptrm_end_date": datetime(2026, 5, 1),
    }
    result_df = run(
        audits.section_date_drift,
        class_sections=[
            class_section(**dates),
            class_section("10002", ssts_code="C", **dates),
        ],
        lms_sections=[
            make_lms_section(
                1,
                10,
                SECTION_ID,
                start_at="2026-01-12T23:30:00-06:00",
                end_at=str(end_date),
            ),
            make_lms_section(
                2, 10, SECTION_ID, start_at="2026-01-13T00:00:00Z", end_at=str(end_date)
            ),
            make_lms_section(
                3, 10, "202620:10001", start_at=str(start_date), end_at="soon"
            ),
            make_lms_section(4, 10, "20262010002"),
        ],
    )
    assert rows(result_df.drop("term_code", "crn")) == [
        (2, start_date, date(2026, 1, 13), end_date, end_date),
        (3, start_date, start_date, end_date, None),
    ]


def test_user_name_drift(run):
    result_df = run(
        audits.user_name_drift,
        identities=[
            make_identity(1, "U1", " Ada "),
            make_identity(1, "U1", last="Byron", activity_date=at(days=1)),
            make_identity(
                1, "U1", last="Milbanke", change_ind="N", activity_date=at(days=2)
            ),
        ],
        landed_files=make_user_pages(
            *[
                {"sis_user_id": "U1", "name": name}
                for name in ("Ada King", "Ada Milbanke", None)
            ],
            {"sis_user_id": "U9", "name": "Nobody"},
        ),
    )
    assert rows(result_df) == [
        (2, "U1", "Ada Milbanke", 1, "Ada Byron"),
        (3, "U1", None, 1, "Ada Byron"),
    ]


def test_outdated_accounts_are_checked_against_trimmed_campus_ids(run):
    result_df = run(
        audits.outdated_lms_accounts,
        identities=[
            make_identity(1, " U1\t"),
            make_identity(2, "OLD ", change_ind="I"),
            make_identity(2, " U2"),
            *[make_identity(pidm, "SHARED", change_ind="I") for pidm in (1, 2)],
        ],
        landed_files=make_user_pages(
            *[
                {"sis_user_id": sis_id}
                for sis_id in ("U1", "OLD", "SHARED", "NEVER", " U2", "")
            ]
        ),
    )
    assert rows(result_df) == [
        (2, "OLD", 2, "U2"),
        (3, "SHARED", None, None),
        (4, "NEVER", None, None),
        (5, " U2", 2, "U2"),
    ]


def test_stale_tracking_rows(run):
    section = {
        "kind": "section",
        "term": TERM,
        "crn": "10001",
        "course_id": 10,
        "section_id": 100,
    }
    enrollment = section | {"kind": "enrollment", "enrollment_id": 1, "pidm": 1}
    tracking_rows = [
        section,
        section | {"crn": None},
        section | {"course_id": 11},
        enrollment,
        enrollment | {"pidm": 2},
        enrollment | {"enrollment_id": 2},
        enrollment | {"enrollment_id": 3},
    ]
    enrollments = make_enrollments("U1", "unknown")
    result_df = run(
        audits.stale_tracking_rows,
        tracking_rows=tracking_rows,
        lms_enrollments=enrollments,
    )
    assert rows(result_df, "kind", "course_id", "enrollment_id", "reason") == [
        ("enrollment", 10, 1, "wrong_pidm"),
        ("enrollment", 10, 3, "not_gathered"),
        ("section", 10, None, "null_key"),
        ("section", 11, None, "not_gathered"),
    ]


def test_former_id_recovery(run):
    former_ids = [(1, "old1"), (1, "BOTH"), (2, "BOTH")]
    result_df = run(
        audits.former_id_recovery,
        identities=[
            make_identity(1, "U1"),
            *[make_identity(*pair, change_ind="I") for pair in former_ids],
        ],
        lms_enrollments=make_enrollments("U1", " OLD1", " OLD1", "BOTH", "NEVER", ""),
    )
    assert rows(result_df) == [
        (" OLD1", 2, 1, 1, "U1"),
        ("BOTH", 1, 2, None, None),
        ("NEVER", 1, 0, None, None),
    ]


def test_registration_rejects(run):
    result_df = run(
        audits.registration_rejects,
        identities=[
            make_identity(1, "U1"),
            make_identity(2, "U2", change_ind="I"),
            make_identity(3, "U3", first=""),
            make_identity(4, "U4", last="Do Not Use"),
        ],
        registrations=[
            *[registration(1, code=code) for code in ("RE", "", "re", "NS")],
            *map(registration, (2, 3, 4)),
        ],
    )
    assert rows(result_df, "pidm", "rsts_code", "reason") == [
        (1, None, "no_status"),
        (1, "NS", "not_counted"),
        (1, "re", "unknown_status"),
        (2, "RE", "no_identity"),
        (3, "RE", "missing_name"),
        (4, "RE", "placeholder"),
    ]


def test_import_reference_check_flags_missing_users_and_sections(run):
    result_df = run(
        audits.import_reference_check,
        identities=[
            make_identity(1, "U1"),
            make_identity(2, " U2"),
            make_identity(3, "U3", first=None),
        ],
        registrations=[
            *map(registration, (1, 2, 3)),
            registration(1, "9"),
            registration(2, "9"),
        ],
        landed_files=make_user_pages({"sis_user_id": "U3"}),
    )
    assert rows(
        result_df, "section_id", "user_id", "missing_user", "missing_section"
    ) == [
        (SECTION_ID, " U2", True, False),
        ("2026209", " U2", True, True),
        ("2026209", "U1", False, True),
    ]


def test_login_collisions(run):
    names = {1: ("Ada", "King"), 2: ("Al", "King"), 3: ("Bo", "Lee"), 4: ("Cy", "Ng")}
    result_df = run(
        audits.login_collisions,
        identities=[
            make_identity(pidm, f"U{pidm}", *name) for pidm, name in names.items()
        ],
        registrations=[*map(registration, names), registration(4, term="202630")],
        landed_files=make_user_pages({"login_id": "BLee1@students.example"}),
    )
    assert rows(result_df.drop("login_id")) == [
        ("U1", 2, 0),
        ("U2", 2, 0),
        ("U3", 1, 1),
    ]


def test_shared_campus_ids(run):
    identities = [
        make_identity(1, "A"),
        make_identity(2, " A"),
        make_identity(3, "A", change_ind="I"),
    ]
    identities += [
        make_identity(4, "B"),
        make_identity(4, "B"),
        make_identity(5, " "),
        make_identity(6, " "),
    ]
    result_df = run(audits.shared_campus_ids, identities=identities)
    assert rows(result_df) == [("A", 1, 2, 1), ("A", 2, 2, 1)]


def test_sections_without_teacher(run):
    teachers = {"1": (1, None), "2": (1, "N"), "3": (99, "Y")}
    result_df = run(
        audits.sections_without_teacher,
        class_sections=[*map(class_section, "1234"), class_section("5", ssts_code="C")],
        teaching_assignments=[
            {"term_code": TERM, "crn": crn, "pidm": pidm, "primary_ind": primary}
            for crn, (pidm, primary) in teachers.items()
        ],
        registrations=[
            registration(2, "2"),
            registration(2, "2"),
            registration(3, "2", "WC"),
        ],
    )
    assert rows(result_df, "section_id", "students") == [
        ("2026202", 1),
        ("2026203", 0),
        ("2026204", 0),
    ]


def test_omitted_records_are_deleted_only_in_batch_mode(run):
    tables = {
        "registrations": [registration(1), registration(2, code="WC")],
        "lms_sections": [
            make_lms_section(100, 10, SECTION_ID),
            make_lms_section(101, 10, "2026209"),
        ],
        "lms_enrollments": [
            *make_enrollments("U1", "U2", "U3", None),
            make_lms_enrollment(9, 10, 101, "U1"),
        ],
    }
    assert rows(run(audits.batch_mode_deletions, **tables).drop("term")) == [
        (100, "10001", 4, 2, False),
        (101, "9", 1, 1, True),
    ]
    assert run(
        audits.batch_mode_deletions, class_sections=[class_section("7")], **tables
    ).isEmpty()


def test_input_checks_include_duplicates_in_extract_counts(run):
    tables = {
        "identities": [make_identity(1, "U1"), make_identity(1, "U1")],
        "registrations": [registration(1)] * 3,
        "class_sections": [class_section(), class_section(term="202630")],
    }
    assert run(extracts.enrollments_extract, **tables).count() == 6
    assert rows(run(extracts.input_checks, **tables)) == [
        (TERM, 1, 1, 6, True),
        ("202630", 0, 1, 0, False),
    ]


def test_new_only_counts(run):
    result_df = run(
        extracts.new_only_counts,
        identities=[
            make_identity(1, " U1"),
            make_identity(2, "U2"),
            make_identity(3, "U3"),
            make_identity(4, " "),
        ],
        registrations=map(registration, (1, 2, 3, 4)),
        class_sections=[class_section(), class_section("10002")],
        landed_files=make_user_pages({"sis_user_id": "U1"}, {"sis_user_id": "U1"}),
    )
    assert rows(result_df) == [(TERM, "courses", 2, 1, 1), (TERM, "users", 3, 1, 2)]
