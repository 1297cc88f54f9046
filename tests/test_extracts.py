"""Test the extracts and import tables on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from rosterbridge.queries import extracts
from rosterbridge.settings import Settings
from tests.support import (
    STATUS_CODES,
    TERM,
    make_catalog_version,
    class_section,
    make_identity,
    make_landed_file,
    make_lms_course,
    lms_term,
    registration,
    rows,
    values,
)


def test_credits_are_summed_before_deduplication(campus_of):
    six_credits = Decimal(6)
    campus = campus_of(
        status_codes=STATUS_CODES,
        identities=[make_identity(pidm, f"U{pidm}") for pidm in (1, 2, 2, 3, 4)],
        registrations=[
            registration(1, credit_hr=six_credits),
            registration(1, credit_hr=six_credits),
            registration(2, credit_hr=six_credits),
            registration(3, credit_hr=Decimal("11.999")),
            registration(3, code="DD", credit_hr=six_credits),
            registration(4),
        ],
    )
    statuses = rows(campus.students_extract, "integration_id", "ft_pt_status")
    assert statuses == [(1, "F"), (2, "F"), (3, "P"), (4, "P")]


def test_placeholder_and_empty_names_are_excluded_from_users_but_not_enrollments(
    campus_of,
):
    campus = campus_of(
        status_codes=STATUS_CODES,
        identities=[
            make_identity(1, "U1"),
            make_identity(1, "OLD", change_ind="I"),
            make_identity(2, "U2", last="Do Not Use"),
            make_identity(3, "U3", first=""),
            make_identity(4, "U4", change_ind=""),
        ],
        registrations=[registration(pidm) for pidm in (1, 2, 3, 4, 5)],
    )
    assert values(campus.users_import, "user_id") == ["U1", "U4"]
    assert values(campus.enrollments_import, "user_id") == ["U1", "U2", "U3", "U4"]


def test_users_import_applies_term_filter_and_settings(spark, data_of):
    data = data_of(
        status_codes=STATUS_CODES,
        identities=[make_identity(1, "U1")],
        registrations=[registration(1), registration(1, term="202630")],
    )
    settings = Settings(email_domain="mail.example", auth_provider_id="7")
    users_df = extracts.users_import(spark, data, ["202630"], settings)
    assert rows(users_df, "term_code", "login_id", "authentication_provider_id") == [
        ("202630", "aking1@mail.example", "7")
    ]


def test_course_with_null_fields_keeps_separators_and_time_suffixes(campus_of):
    start = datetime(2026, 1, 12, 23, 30)
    campus = campus_of(
        class_sections=[class_section(seq_numb=None, ptrm_start_date=start)] * 2,
        catalog_versions=[
            make_catalog_version("Old"),
            make_catalog_version(None, since=TERM),
        ],
    )
    columns = (
        "course_id",
        "short_name",
        "long_name",
        "account_id",
        "start_date",
        "end_date",
    )
    assert rows(campus.courses_extract, *columns) == [
        (
            "202620MA10110001",
            "MA 101 ",
            None,
            "MCIS",
            "2026-01-12T08:00:00Z",
            "T23:59:00Z",
        )
    ]


def test_users_are_deduplicated_by_cleaned_id_and_then_filtered(campus_of):
    page = [{"id": 1, "sis_user_id": "U2"}, {"id": 2, "sis_user_id": " U3"}, {"id": 3}]
    campus_ids = {9: "U1", 8: "\tU1\xa0", 2: " U2", 3: "U3", 4: " "}
    campus = campus_of(
        status_codes=STATUS_CODES,
        identities=[
            make_identity(pidm, campus_id) for pidm, campus_id in campus_ids.items()
        ],
        registrations=[registration(pidm) for pidm in campus_ids],
        landed_files=[make_landed_file(1, "users_page", "fetch", page)],
    )
    assert rows(campus.users_import, "user_id", "integration_id") == [
        ("U1", "8"),
        ("U3", "3"),
    ]


def test_existing_courses_match_only_within_the_same_term(campus_of):
    campus = campus_of(
        class_sections=[class_section("1"), class_section("2")],
        catalog_versions=[
            make_catalog_version("B"),
            make_catalog_version(None),
            make_catalog_version("A"),
        ],
        lms_terms=[lms_term(1), lms_term(2, "202630")],
        lms_courses=[
            make_lms_course(1, "202620MA101011"),
            make_lms_course(2, "202620MA101012", term_id=2),
        ],
    )
    assert rows(campus.courses_import, "course_id", "long_name") == [
        ("202620MA101012", "A")
    ]
    assert values(campus.sections_import, "section_id") == ["2026202"]


def test_status_conflict_resolves_to_active_and_is_counted(spark, data_of):
    assignment = {"pidm": 1, "term_code": TERM, "crn": "10001"}
    data = data_of(
        status_codes=STATUS_CODES,
        identities=[make_identity(1, "U1")],
        registrations=[registration(1, code="WC"), registration(1, code="RW")],
        class_sections=[class_section(ssts_code="C")] * 2,
        teaching_assignments=[assignment, assignment | {"primary_ind": "N"}],
    )
    assert rows(extracts.enrollments_import(spark, data), "role", "status") == [
        ("student", "active"),
        ("teacher", "deleted"),
    ]
    assert rows(extracts.enrollment_role_counts(spark, data)) == [(TERM, 2, 1, 1, 2, 1)]
