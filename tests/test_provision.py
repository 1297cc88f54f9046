"""Tests for provisioning output files, guards and failure recovery."""

from __future__ import annotations

import csv
import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.jobs import completion, provision, snapshots, statistics, tracking
from rosterbridge.jobs.provision import ProvisionOptions
from rosterbridge.queries import provisioning
from rosterbridge.settings import Settings
from rosterbridge.sinks.location import Location
from rosterbridge.sources.snapshots import Snapshots
from tests.support import (
    STATUS_CODES,
    TERM,
    at,
    make_catalog_version,
    class_section,
    fail_on_read,
    make_identity,
    make_landed_file,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
    rows,
)

IMPORTED_COURSE = make_lms_course(10, "202620MA1010110001")


@pytest.fixture
def college(campus_of):
    """Return a factory for a single-section campus with students and optional table overrides."""

    def build(students: int = 4, **overrides):
        defaults = {
            "status_codes": STATUS_CODES,
            "identities": [
                make_identity(pidm, f"U{pidm:03d}") for pidm in range(students)
            ],
            "registrations": [registration(pidm) for pidm in range(students)],
            "class_sections": [class_section()],
            "catalog_versions": [make_catalog_version()],
            "lms_terms": [lms_term()],
        }
        return campus_of(**defaults | overrides)

    return build


def get_import_dir(workspace, term: str = TERM) -> Path:
    return Path(workspace.imports().of(term).current.folder.uri)


def list_import_files(workspace, term: str = TERM) -> list[str]:
    return sorted(path.name for path in get_import_dir(workspace, term).glob("[a-z]*"))


def make_guard_stats(enrollment_rows) -> dict:
    return make_landed_file(
        1, "guard_stats", "guard.json", {"enrollment_rows": enrollment_rows}, term=TERM
    )


def make_import_poll(
    import_id: int, state: str, landed_at: datetime | None = None
) -> dict:
    body = {"workflow_state": state}
    landed_at = landed_at or at(days=import_id)
    return make_landed_file(
        import_id, "import_poll", str(import_id), body, when=landed_at, term=TERM
    )


def test_writes_files_and_upload_request_for_ready_term(college, workspace):
    (status,) = provision.provision(college(), workspace)
    files = ["users.csv", "courses.csv", "sections.csv", "enrollments.csv"]
    assert (status.run_status, status.users, status.courses, status.files) == (
        "ready",
        4,
        1,
        files,
    )
    assert json.loads(
        (get_import_dir(workspace) / "upload_request.json").read_text()
    ) == {
        "term_code": TERM,
        "files": files,
        "upload_mode": "standard",
        "lms_term_id": 1,
    }


def test_csv_fields_use_minimal_quoting(college, workspace):
    campus = college(
        1, identities=[make_identity(0, "#U0", 'Al "Ace"', "O\r\nHara, Jr")]
    )
    provision.provision(campus, workspace)
    (part,) = (get_import_dir(workspace) / "users.csv").glob("*.csv")
    email = '"ao\r\nhara, jr1@students.example"'
    assert part.read_bytes().decode() == (
        "user_id,login_id,authentication_provider_id,first_name,last_name,full_name,"
        "sortable_name,email,status,integration_id\n"
        f'#U0,{email},108,"Al ""Ace""","O\r\nHara, Jr","Al ""Ace"" O\r\nHara, Jr",'
        f'"O\r\nHara, Jr, Al ""Ace""",{email},active,0\n'
    )


def test_large_section_is_split_into_ordered_part_files(college, workspace, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (status,) = provision.provision(college(200), workspace)
    parts = sorted((get_import_dir(workspace) / "enrollments.csv").glob("*.csv"))
    user_ids = [
        row["user_id"]
        for part in parts
        for row in csv.DictReader(part.read_text().split())
    ]
    assert len(parts) > 1
    assert user_ids == [f"U{pidm:03d}" for pidm in range(200)]
    assert status.enrollments == 200


def test_filters_only_by_saved_snapshots_and_rerun_drops_stale_files(
    college, workspace
):
    users = [{"id": pidm, "sis_user_id": f"U{pidm:03d}"} for pidm in range(4)]
    page = make_landed_file(1, "users_page", "f", users)
    campus = college(lms_courses=[IMPORTED_COURSE], landed_files=[page])
    snapshots.save_terms(campus, workspace)
    provision.provision(campus.with_snapshots(Snapshots(workspace)), workspace)
    assert len(list_import_files(workspace)) == 5

    (status,) = provision.provision(snapshots.save_all(campus, workspace), workspace)
    assert status.upload_mode == "batch"
    assert list_import_files(workspace) == ["enrollments.csv", "upload_request.json"]


def test_term_without_students_has_no_files_or_stale_upload_request(college, workspace):
    provision.provision(college(), workspace)
    (status,) = provision.provision(college(0), workspace)
    assert (status.run_status, status.upload_mode, status.courses) == (
        "no_students",
        None,
        0,
    )
    assert list_import_files(workspace) == []


@pytest.mark.parametrize(
    ("options", "lms_terms", "run_status"),
    [
        (ProvisionOptions(dry_run=True), [lms_term()], "ready"),
        (ProvisionOptions(dry_run=True), [], "unknown_term"),
        (ProvisionOptions(skip_upload=True), [], "ready"),
        (ProvisionOptions(), [], "unknown_term"),
    ],
)
def test_writes_files_without_upload_request(
    college, workspace, options, lms_terms, run_status
):
    (status,) = provision.provision(college(lms_terms=lms_terms), workspace, options)
    assert status.run_status == run_status
    assert list_import_files(workspace) == sorted(status.files) != []


@pytest.mark.parametrize(
    ("previous", "limit", "options", "run_status"),
    [
        (5, 20, ProvisionOptions(), "ready"),
        (5, 19, ProvisionOptions(), "blocked"),
        ("many", 20, ProvisionOptions(), "blocked"),
        (9, 20, ProvisionOptions(force=True), "ready"),
        (9, 20, ProvisionOptions(dry_run=True), "ready"),
    ],
)
def test_shrink_guard(college, workspace, previous, limit, options, run_status):
    campus = college(
        lms_courses=[IMPORTED_COURSE], landed_files=[make_guard_stats(previous)]
    )
    campus = replace(campus, settings=Settings(max_shrink_pct=limit))
    (status,) = provision.provision(campus, workspace, options)
    assert status.run_status == run_status
    upload_requested = "upload_request.json" in list_import_files(workspace)
    assert upload_requested == (run_status == "ready" and not options.dry_run)
    if limit == 19:
        reason = "has 4 enrollments, the last import had 5, and it may shrink by 19%"
        assert reason in status.message


def test_failed_run_keeps_previous_version_current(college, workspace):
    campus = college()
    provision.provision(campus, workspace)
    previous_dir = get_import_dir(workspace)
    with pytest.raises(SPARK_FAILURES):
        failing_campus = campus.with_tables(
            catalog_versions=fail_on_read(campus["catalog_versions"])
        )
        provision.provision(failing_campus, workspace)
    assert get_import_dir(workspace) == previous_dir
    assert workspace.imports().root.names() == [f"term_code={TERM}"]


@pytest.mark.parametrize("run_id", ["nightly", None])
def test_restart_publishes_only_remaining_terms(
    college, workspace, monkeypatch, run_id
):
    terms = [TERM, "202630", "202640"]
    campus = college(registrations=[registration(1, term=term) for term in terms])
    options = ProvisionOptions(run_id=run_id)
    original_create_file = Location.create_file

    def interrupt_at_second_term(folder, name, text):
        if folder.name == "term_code=202630":
            raise KeyboardInterrupt
        original_create_file(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "create_file", interrupt_at_second_term)
        provision.provision(campus, workspace, options)
    assert list(workspace.imports().current()) == [TERM]

    restart_statuses = provision.provision(campus, workspace, options)
    records = rows(provision.read_published_records(workspace))
    assert [version.number for version in workspace.imports().current().values()] == [
        1,
        1,
        1,
    ]
    assert [status.run_status for status in restart_statuses] == [
        "ready",
        "unknown_term",
        "unknown_term",
    ]
    assert restart_statuses == provision.provision(campus, workspace)
    assert records == rows(provision.read_published_records(workspace))
    assert [version.number for version in workspace.imports().current().values()] == [
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("previous", "first", "second"),
    [(4, {"dry_run": True}, {}), (9, {}, {"force": True})],
)
def test_same_run_id_reruns_when_options_change(
    college, workspace, previous, first, second
):
    campus = college(
        lms_courses=[IMPORTED_COURSE], landed_files=[make_guard_stats(previous)]
    )
    for options, upload_requested in [(first, False), (second, True)]:
        provision.provision(
            campus, workspace, ProvisionOptions(run_id="nightly", **options)
        )
        assert (
            "upload_request.json" in list_import_files(workspace)
        ) == upload_requested


def get_outcome(campus, workspace, **options) -> tuple:
    completion_df = completion.complete_imports(campus, workspace, **options)
    columns = (
        "stats_saved",
        "guard_rows",
        "gathered_enrollments",
        "exit_code",
        "failed_step",
    )
    (row,) = rows(completion_df, *columns)
    return row


@pytest.fixture
def imported(college):
    """Return a factory for a post-import campus with the given import polls."""
    return lambda *polls, students=4: college(
        students,
        lms_courses=[IMPORTED_COURSE],
        lms_sections=[make_lms_section(100, 10, "20262010001")],
        lms_enrollments=[make_lms_enrollment(1, 10, 100, "U001")],
        landed_files=[make_guard_stats(3), *polls],
    )


def test_statistics_are_saved_only_on_success_and_set_guard_baseline(
    imported, workspace
):
    assert get_outcome(imported(make_import_poll(2, "importing")), workspace) == (
        False,
        3,
        None,
        None,
        None,
    )
    success = imported(make_import_poll(2, "imported"), students=9)
    assert get_outcome(success, workspace) == (True, 9, 1, 0, None)
    failure = imported(make_import_poll(2, "imported"), make_import_poll(3, "aborted"))
    assert get_outcome(failure, workspace) == (False, 9, None, 1, "import")
    assert provision.provision(failure, workspace)[0].run_status == "blocked"


def test_repeated_import_completion_preserves_statistics(imported, workspace):
    get_outcome(
        imported(make_import_poll(2, "imported"), students=9),
        workspace,
        skip_backfill=True,
    )
    truncated = imported(make_import_poll(2, "imported"), students=2)
    assert get_outcome(truncated, workspace, skip_backfill=True) == (
        True,
        9,
        None,
        0,
        None,
    )
    next_import = imported(make_import_poll(3, "imported"), students=8)
    assert get_outcome(next_import, workspace, skip_backfill=True) == (
        True,
        8,
        None,
        0,
        None,
    )


def test_statistics_reflect_uploaded_files(imported, workspace):
    provision.provision(imported(students=9), workspace)
    truncated = imported(make_import_poll(2, "imported", datetime.now(UTC)), students=2)
    assert provision.provision(truncated, workspace)[0].run_status == "blocked"
    assert get_outcome(truncated, workspace, skip_backfill=True) == (
        True,
        9,
        None,
        0,
        None,
    )


def test_later_upload_does_not_affect_earlier_import_row_count(imported, workspace):
    provision.provision(imported(students=9), workspace)
    started_at = datetime.now(UTC)
    provision.provision(imported(students=2), workspace, ProvisionOptions(force=True))
    first_import = imported(make_import_poll(2, "imported", started_at), students=5)
    assert get_outcome(first_import, workspace, skip_backfill=True) == (
        True,
        9,
        None,
        0,
        None,
    )
    external_import = imported(
        make_import_poll(3, "imported", datetime(2020, 1, 1, tzinfo=UTC)), students=5
    )
    assert get_outcome(external_import, workspace, skip_backfill=True) == (
        True,
        5,
        None,
        0,
        None,
    )


def test_shrink_guard_query_matches_provisioning(spark, imported, workspace):
    get_outcome(
        imported(make_import_poll(2, "imported"), students=10),
        workspace,
        skip_backfill=True,
    )
    strict_campus = replace(imported(students=9), settings=Settings(max_shrink_pct=5))
    guard_df = provisioning.shrink_guard(
        spark, strict_campus, output_dir=workspace.root.uri
    )
    assert rows(guard_df, "previous_rows", "verdict") == [(10, "shrunk")]
    assert provision.provision(strict_campus, workspace)[0].run_status == "blocked"


def test_backfill_failure_reports_failed_step_and_preserves_statistics(
    imported, workspace
):
    campus = imported(make_import_poll(2, "imported"))
    assert get_outcome(campus, workspace, live_backfill=True) == (
        True,
        4,
        None,
        1,
        "backfill",
    )
    assert rows(statistics.get_previous_row_counts(campus, workspace)) == [(TERM, 4)]

    tracking.create_tables(campus, workspace)
    assert get_outcome(campus, workspace, live_backfill=True) == (True, 4, 1, 0, None)
    assert workspace.tracking().read("tracked_enrollments").count() == 1
