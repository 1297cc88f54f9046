"""Tests for report and change set output. The corrupt snapshot and sheets are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.campus import Campus
from rosterbridge.errors import UnknownTermError
from rosterbridge.jobs import changes, reports, snapshots
from rosterbridge.plans import briefing, course_dates, documents, rosters
from rosterbridge.settings import Settings
from rosterbridge.sinks.versions import Version
from rosterbridge.sources.snapshots import Snapshots
from tests.support import (
    TERM,
    at,
    fail_on_read,
    create_df,
    make_landed_file,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    rows,
    values,
)

DAY = date(2026, 7, 7)
END = "2026-08-07T17:00:00Z"
HEADER = "lms_section_id,sectionStartDate,sectionEndDate\n"


def read_saved_records(version: Version) -> list[dict]:
    parts = sorted(Path(version.folder.uri).rglob("part-*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def make_unpublished_course(course_id, *start_dates, **overrides) -> dict:
    sections = [
        {"id": index, "start_at": start_at}
        for index, start_at in enumerate(start_dates)
    ]
    return make_lms_course(
        course_id, workflow_state="unpublished", sections=sections, **overrides
    )


@pytest.fixture
def summer(campus_of):
    return campus_of(
        lms_terms=[lms_term(1), lms_term(2, "202630"), lms_term(3, "202610")],
        lms_courses=[
            make_unpublished_course(
                1, "2026-07-08T01:00Z", "2026-07-07T23:30-06:00", name="b", account_id=4
            ),
            make_unpublished_course(2, "2026-07-07", name="Z"),
            make_unpublished_course(3, name="c", account_id=4),
            make_unpublished_course(4, "2026-09-01", term_id=2),
            make_lms_course(5, term_id=3, workflow_state="available"),
        ],
    )


def test_writes_one_nested_briefing_per_term_with_unpublished_courses(
    summer, workspace
):
    started_at = datetime.now(UTC)
    reports.write_briefings(summer, workspace, DAY)
    versions = workspace.reports("unpublished_briefing").current()
    assert sorted(versions) == [TERM, "202630"]

    (document,) = read_saved_records(versions[TERM])
    assert (
        started_at
        <= datetime.fromisoformat(document["generated_at"])
        <= datetime.now(UTC)
    )
    assert list(document["summary"].values()) == [3, 2, 2]
    departments = document["courses_by_department"]
    assert {
        name: (
            department["course_count"],
            [course["id"] for course in department["courses"]],
        )
        for name, department in departments.items()
    } == {"4": (2, [1, 3]), "Unknown": (1, [2])}
    assert document["critical_items"][0] == {
        "course_id": 1,
        "course_name": "b",
        "matching_sections": 1,
        "section_names": ["Unnamed"],
        "item_no": 1,
        "in_summary": True,
    }


def test_detailed_report_is_sorted_by_name_and_may_be_empty(summer, workspace):
    reports.write_detailed_reports(summer, workspace, DAY)
    versions = workspace.reports("unpublished_details").current()
    assert sorted(versions) == [TERM, "202630"]
    (report,), (empty_report,) = read_saved_records(versions[TERM]), read_saved_records(
        versions["202630"]
    )
    assert (report["target_date"], report["total_courses"]) == ("2026-07-07", 2)
    section_counts = [
        (course["name"], len(course["sections"])) for course in report["courses"]
    ]
    assert section_counts == [("Z", 1), ("b", 1)]
    assert (empty_report["total_courses"], empty_report["courses"]) == (0, [])


def test_reports_reject_unknown_term(summer, workspace):
    with pytest.raises(UnknownTermError):
        reports.write_briefings(summer.for_terms(["209910"]), workspace, DAY)


def test_long_documents_are_paginated_without_data_loss(summer):
    courses_df = briefing.get_unpublished_courses(
        summer.for_terms([TERM]).term_courses, DAY
    )
    pages_df = documents.build_briefing_pages(courses_df, at(), page_size=2)
    assert rows(pages_df, "page", "pages", "critical_items.course_id") == [
        (1, 2, (1, 2)),
        (2, 2, ()),
    ]
    pages_df = documents.build_report_pages(courses_df, at(), page_size=1)
    assert rows(pages_df, "page", "pages", "courses.id") == [(1, 2, (2,)), (2, 2, (1,))]


def test_counts_and_item_numbers_span_briefing_pages(campus_of):
    starting_sections = [{"id": 1, "start_at": DAY.isoformat()}]
    courses = [
        make_lms_course(
            n,
            workflow_state="unpublished",
            account_id=4,
            sections=starting_sections * (n != 3),
        )
        for n in range(1, 13)
    ]
    courses_df = campus_of(lms_terms=[lms_term()], lms_courses=courses).term_courses
    pages_df = documents.build_briefing_pages(
        briefing.get_unpublished_courses(courses_df, DAY), at(), page_size=5
    )
    item_columns = "critical_items.item_no", "critical_items.in_summary"
    assert rows(
        pages_df, "page", "courses_by_department.4.course_count", *item_columns
    ) == [
        (1, 12, (1, 2, 3, 4), (True,) * 4),
        (2, 12, (5, 6, 7, 8, 9), (True,) * 5),
        (3, 12, (10, 11), (True, False)),
    ]


def test_section_listing_preserves_dotted_column_names_and_nulls(campus_of, workspace):
    enrollments = [
        make_lms_enrollment(1, 10, 100),
        make_lms_enrollment(2, 10, 101),
        make_lms_enrollment(3, 11, 100),
    ]
    reports.write_listing(campus_of(lms_enrollments=enrollments), workspace, 10, 100)
    (record,) = read_saved_records(
        workspace.listing("course_10_section_100_enrollments").current
    )
    assert (
        record.items()
        >= {"enrollment_id": 1, "user_name": None, "user.login_id": None}.items()
    )


def test_string_section_ids_are_compared_numerically(spark):
    section_ids = ["12", "12.0", "012", "12.5", "twelve", "", None]
    enrollments_df = create_df(
        spark, "course_section_id string", [(section_id,) for section_id in section_ids]
    )
    assert rows(rosters.listing(enrollments_df, section_id=12)) == [
        ("012",),
        ("12",),
        ("12.0",),
    ]


def test_preview_selects_only_available_columns(spark):
    enrollments = [(1, None, 0), (1, 8, 0), (1, 7, 0)]
    listing_df = create_df(spark, "course_id int, user_id int, x int", enrollments)
    preview_df = rosters.preview(listing_df, shown=2)
    assert preview_df.columns == ["course_id", "line_no", "user_id", "more_rows"]
    assert rows(preview_df) == [(1, 1, 7, 1), (1, 2, 8, 1)]


@pytest.fixture
def spring(campus_of):
    courses = [
        make_lms_course(course_id, f"{TERM}X{course_id}", syllabus_body="<p>")
        for course_id in range(5)
    ]
    return campus_of(
        lms_terms=[lms_term()], lms_courses=[*courses, make_lms_course(9, None)]
    )


def test_missing_or_corrupt_snapshot_produces_no_changes(spring, workspace, caplog):
    campus = spring.with_snapshots(Snapshots(workspace))
    assert changes.write_end_date_changes(campus, workspace, TERM, END).isEmpty()
    assert "no course snapshot" in caplog.text

    snapshots.save_courses(spring, workspace)
    assert changes.write_end_date_changes(campus, workspace, TERM, END).count() == 5

    snapshot_dir = Path(workspace.course_snapshots().of(TERM).current.folder.uri)
    (snapshot_dir / "records" / "part-9.json").write_text('{"id": 7, "sis_cour')
    assert changes.write_end_date_changes(campus, workspace, TERM, END).isEmpty()
    assert "cannot be read" in caplog.text
    assert (
        read_saved_records(
            workspace.term_change_sets("course_end_dates").of(TERM).current
        )
        == []
    )


def test_only_last_batch_is_partial(spring):
    batches_df = course_dates.batch_changes(
        course_dates.build_end_date_changes(spring.term_courses, TERM, END), 2
    )
    assert rows(batches_df, "batch_no", "course_ids") == [
        (1, (0, 1)),
        (2, (2, 3)),
        (3, (4,)),
    ]


def test_apply_end_dates_is_idempotent(spring, workspace):
    first_df = changes.apply_end_dates(spring, workspace, TERM, END)
    second_df = changes.apply_end_dates(spring, workspace, TERM, END)
    assert (
        first_df.columns
        == second_df.columns
        == [*spring["lms_courses"].columns, "changed"]
    )
    assert (sum(values(first_df, "changed")), sum(values(second_df, "changed"))) == (
        5,
        0,
    )
    assert rows(first_df.drop("changed")) == rows(second_df.drop("changed"))


@pytest.fixture
def sheets(campus_of):
    return campus_of(
        lms_sections=[
            make_lms_section(section_id, 10, name="S", end_at="old")
            for section_id in (1, 1, 2)
        ],
        landed_files=[
            make_landed_file(
                1,
                "date_sheet",
                "new.csv",
                HEADER + "1,a,b\n\n1,c,\n,x,y",
                when=at(days=1),
            ),
            make_landed_file(
                2,
                "date_sheet",
                "old.csv",
                "\ufeff" + HEADER + "1,d,e\r\n2.0,f,g\r\n3, ",
            ),
            make_landed_file(3, "date_sheet", "bad.csv", "sectionStartDate\n2"),
        ],
    )


def test_sheets_are_validated_and_dry_run_publishes_nothing(sheets, workspace):
    report = changes.write_section_date_changes(sheets, workspace, dry_run=True)
    assert rows(report.issues, "sheet_name", "row_no", "reason", "detail") == [
        ("bad.csv", 1, "missing_columns", "lms_section_id,sectionEndDate"),
        ("new.csv", 4, "missing_id", None),
        ("old.csv", 4, "no_dates", "3"),
    ]
    assert not workspace.root.exists()
    changes.write_section_date_changes(sheets, workspace)
    assert len(read_saved_records(workspace.change_set("section_dates").current)) == 4


def test_sheets_support_custom_column_headers(spark, data_of):
    settings = Settings(
        sheet_headings={"end_at": "To", "start_at": "From", "section_id": "No"}
    )
    data = data_of(
        landed_files=[make_landed_file(1, "date_sheet", "own.csv", "From,No,To\na,7,b")]
    )
    changes_df = Campus.open(spark, data, settings=settings).section_changes
    assert rows(changes_df.drop("landed_at")) == [(1, 2, "7", "a", "b")]


def test_latest_change_is_applied_and_failed_run_leaves_table_unchanged(
    sheets, workspace
):
    result = changes.apply_section_dates(sheets, workspace)
    expected = [(1, "S", "c", None, 3)] * 2 + [(2, "S", None, "old", None)]
    columns = "id", "name", "start_at", "end_at", "row_no"
    assert rows(result.sections, *columns) == expected
    assert values(result.unmatched, "section_id") == ["2.0"]

    with pytest.raises(SPARK_FAILURES):
        failing_campus = sheets.with_tables(
            landed_files=fail_on_read(sheets["landed_files"])
        )
        changes.apply_section_dates(failing_campus, workspace)
    assert (
        rows(workspace.lms_copy("lms_sections").read("lms_sections"), *columns)
        == expected
    )
    assert (
        rows(changes.apply_section_dates(sheets, workspace).sections, *columns)
        == expected
    )
