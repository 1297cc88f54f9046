"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
import os
from datetime import date
from pathlib import Path

import pytest

from rosterbridge import cli
from rosterbridge.jobs import reports
from rosterbridge.sources.schemas import REGISTRAR_TABLES
from rosterbridge.sources.snapshots import Snapshots
from tests.support import (
    STATUS_CODES,
    add_file,
    at,
    make_identity,
    make_landed_file,
    make_lms_course,
    make_lms_section,
    lms_term,
    registration,
    values,
)


@pytest.fixture
def run(spark, data_root, workspace):
    def run_cli(*arguments: object, data_dir: str = str(data_root / "sf0.001")) -> int:
        path_args = ["--data", data_dir, "--output", workspace.root.uri]
        return cli.main([*path_args, *map(str, arguments)], spark)

    return run_cli


def test_snapshot_provision_and_backfill_workflow(run, workspace, capsys, caplog):
    assert run("provision", "202620") == 2
    assert "no terms snapshot" in caplog.text
    assert (
        run("snapshot-terms")
        == run("snapshot-courses", "202620")
        == run("snapshot-users")
        == 0
    )
    assert run("snapshot-courses", "209910") == 2

    assert run("provision", "202620", "--force") == 0
    assert "/enrollments.csv" in capsys.readouterr().out
    assert workspace.imports().of("202620").current.notes["upload_requested"]
    assert run("provision", "209910") == 2

    assert run("backfill", "202620") == 0
    assert run("backfill", "202620", "--live") == 2
    assert run("create-tracking") == run("backfill", "202620", "--live") == 0
    assert set(
        values(workspace.tracking().last_added("tracked_enrollments"), "term")
    ) == {"202620"}


def test_complete_exits_nonzero_on_failed_import(run, data_of):
    for state, exit_code in [("imported", 0), ("importing", 0), ("failed", 1)]:
        poll = make_landed_file(
            1, "import_poll", "1", {"workflow_state": state}, term="202620"
        )
        assert (
            run("complete", "--skip-backfill", data_dir=data_of(landed_files=[poll]))
            == exit_code
        )


def test_complete_prints_import_counts_and_warnings(run, data_of, capsys):
    response = {
        "workflow_state": "imported_with_messages",
        "data": {"counts": {"logins": 4711}},
        "processing_warnings": [["users.csv", "Made-up warning"]],
    }
    data_dir = data_of(
        landed_files=[make_landed_file(1, "import_poll", "1", response, term="202620")]
    )
    assert run("complete", "--skip-backfill", data_dir=data_dir) == 0
    stdout = capsys.readouterr().out
    assert "4711" in stdout and "Made-up warning" in stdout


def test_provision_requires_only_registrar_tables_and_json_pages(
    run, workspace, tmp_path
):
    data_dir = tmp_path / "registrar"
    pages_dir = tmp_path / "users"
    terms_path = tmp_path / "terms.json"
    tables = {
        "status_codes": STATUS_CODES,
        "identities": [make_identity(1, "U1"), make_identity(2, "U2")],
        "registrations": [registration(1), registration(2)],
    }
    data_dir.mkdir()
    for name in REGISTRAR_TABLES:
        add_file(data_dir, name, tables.get(name, []))
    pages_dir.mkdir()
    terms_path.write_text(json.dumps([lms_term()]))
    assert (
        run(
            "--pages",
            f"lms_terms={terms_path}",
            "snapshot-terms",
            data_dir=str(data_dir),
        )
        == 0
    )

    # Load a deliberately truncated page, then the complete version.
    for page, exit_code in [
        ('[{"sis_user_id": "U1"', 2),
        ('[{"sis_user_id": "U1"}]', 0),
    ]:
        (pages_dir / "1.json").write_text(page)
        assert run("snapshot-users", pages_dir, data_dir=str(data_dir)) == exit_code
    assert run("provision", data_dir=str(data_dir)) == 0
    assert workspace.imports().of("202620").current.notes["users"] == 1


def test_query_applies_settings_and_term_filter(spark, run, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_path = tmp_path / "students"
    settings_path.write_text('email_domain = "college.example"')
    query_args = ["query", "students_extract", "--term", "202630", "--to", output_path]
    assert run("--settings", settings_path, *query_args) == 0
    students_df = spark.read.parquet(str(output_path))
    assert set(values(students_df, "term_code")) == {"202630"}
    assert all(
        email.endswith("@college.example") for email in values(students_df, "email")
    )


def test_resume_section_dates_exits_nonzero_on_failed_update(run, data_of, workspace):
    sheet = make_landed_file(
        1, "date_sheet", "a", "lms_section_id,sectionStartDate,sectionEndDate\n7,a,b"
    )
    for status, exit_code in [(200, 0), (503, 1)]:
        data_dir = data_of(
            landed_files=[sheet, make_landed_file(2, "section_reply", "7", "", status)]
        )
        assert run("resume-section-dates", data_dir=data_dir) == exit_code
    assert workspace.change_set("remaining_section_dates").current.number == 2


@pytest.mark.parametrize(
    "arguments", [["next Friday"], ["2026-08-07", "--batch-size", "0"]]
)
def test_invalid_arguments_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run("course-end-dates", "202630", *arguments)


def test_cli_flag_overrides_settings_file(run, workspace, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("backfill_live = true")
    run("snapshot-terms")
    assert run("--settings", settings_path, "backfill", "--dry-run") == 0
    assert run("--settings", settings_path, "backfill") == 2


def test_snapshot_terms_reads_json_pages(run, workspace, tmp_path):
    page_path = tmp_path / "page.json"
    page_path.write_text(
        json.dumps({"enrollment_terms": [lms_term(7), lms_term(8, state="deleted")]})
    )
    assert run("--pages", f"lms_terms={page_path}", "snapshot-terms") == 0
    assert values(Snapshots(workspace).terms(), "id") == [7]


def test_briefing_defaults_to_current_term(spark, run, data_of, workspace):
    term = reports.get_term_for_date(spark, date.today())
    courses = [
        make_lms_course(i, term_id=i, workflow_state="unpublished") for i in (1, 2)
    ]
    data_dir = data_of(
        lms_terms=[lms_term(1, term), lms_term(2, "199910")], lms_courses=courses
    )
    assert (
        run("snapshot-terms", data_dir=data_dir)
        == run("briefing", data_dir=data_dir)
        == 0
    )
    assert list(workspace.reports("unpublished_briefing").current()) == [term]
    assert (
        run("briefing", "209910", "--target-date", "2026-07-07", data_dir=data_dir) == 2
    )


def test_section_dates_reads_csv_files(run, workspace, tmp_path, capsys):
    valid_path = tmp_path / "new dates+1.csv"
    empty_path = tmp_path / "empty.csv"
    valid_path.write_text(
        "lms_section_id,sectionStartDate,sectionEndDate\n1,a,b\n", encoding="utf-8-sig"
    )
    empty_path.touch()
    assert run("section-dates", valid_path, empty_path, "--dry-run") == 1
    assert "lms_section_id,sectionStartDate,sectionEndDate" in capsys.readouterr().out
    assert workspace.change_set("section_dates").current is None
    assert run("section-dates", valid_path, "--apply") == 0
    assert values(
        workspace.lms_copy("lms_sections").read("unmatched_changes"), "end_at"
    ) == ["b"]
    assert run("section-dates", tmp_path / "absent.csv") == 2


def test_dry_runs_report_all_skipped_rows_and_totals(run, data_of, tmp_path, capsys):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "lms_section_id,sectionStartDate,sectionEndDate\n7,a,b\n" + ",a,b\n" * 50
    )
    assert run("section-dates", sheet_path, "--dry-run") == 0
    stdout = capsys.readouterr().out
    assert stdout.count("missing_id") == 50
    assert (
        "Changes: 1\n" in stdout
        and "Skipped records and rejected sheets: 50\n" in stdout
    )

    sections = [make_lms_section(section_id, 10, "by hand") for section_id in range(30)]
    data_dir = data_of(
        lms_terms=[lms_term()], lms_courses=[make_lms_course(10)], lms_sections=sections
    )
    assert (
        run("snapshot-terms", data_dir=data_dir)
        == run("backfill", data_dir=data_dir)
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("unparsable") == 30 and "Skipped sections: 30\n" in stdout


def read_saved_records(version) -> list[dict]:
    part_files = Path(version.folder.uri).glob("records/part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_resume_section_dates_prints_summary_and_saves_remaining_updates(
    run, data_of, workspace, tmp_path, capsys
):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "lms_section_id,sectionStartDate,sectionEndDate\n7,a,b\n8,a,b\n9,a,b\n,a,b\n"
    )
    os.utime(sheet_path, (at(days=-1).timestamp(),) * 2)
    responses = [
        make_landed_file(1, "section_reply", "7", "{}"),
        make_landed_file(2, "section_reply", "8", "", 503),
    ]
    assert (
        run(
            "resume-section-dates", sheet_path, data_dir=data_of(landed_files=responses)
        )
        == 1
    )
    assert '"succeeded":1,"failed":1,"pending":1,"skipped":1' in capsys.readouterr().out
    remaining = read_saved_records(
        workspace.change_set("remaining_section_dates").current
    )
    assert sorted(record["section_id"] for record in remaining) == ["8", "9"]


def test_listings_and_snapshots_preserve_fields_not_in_schema(run, workspace, tmp_path):
    common_fields = {"id": 1, "extra": {"deep": {"note": 'say "hi"'}, "list": [1, 2]}}
    listings = {
        "lms_terms": {"enrollment_terms": [lms_term() | common_fields]},
        "lms_courses": [
            make_lms_course(1) | common_fields | {"term": {"name": "Spring"}}
        ],
        "lms_enrollments": [
            common_fields | {"user": {"name": "Ada", "pronouns": "they/them"}}
        ],
        "users": [common_fields | {"name": "Ada"}, {"id": 2}],
    }
    page_args = []
    for name, page in listings.items():
        (tmp_path / name).write_text(json.dumps(page))
        page_args += ["--pages", f"{name}={tmp_path / name}"] * (name != "users")
    for job in ("snapshot-terms", "snapshot-courses", "enrollments"):
        assert run(*page_args, job) == 0
    assert run("snapshot-users", tmp_path / "users") == 0

    (enrollment,) = read_saved_records(workspace.listing("enrollments").current)
    assert (enrollment["user.pronouns"], enrollment["extra.deep.note"]) == (
        "they/them",
        'say "hi"',
    )
    (term,) = read_saved_records(workspace.terms_snapshot().current)
    (course,) = read_saved_records(workspace.course_snapshots().of("202620").current)
    user, minimal_user = read_saved_records(workspace.users_snapshot().current)
    assert term["extra"] == course["extra"] == user["extra"] == common_fields["extra"]
    assert (course["term"], course["lms_term"]) == ("202620", {"name": "Spring"})
    assert user["name"] == "Ada" and "extra" not in minimal_user


def test_miscellaneous_jobs_publish_outputs(spark, run, workspace, tmp_path):
    run("snapshot-terms")
    run("snapshot-courses")
    end_date_args = ["course-end-dates", "202630", "2026-08-07T17:00:00Z"]
    assert (
        run(*end_date_args, "--apply")
        == run(*end_date_args, "--resume")
        == run("invitations")
        == 0
    )
    assert run(*end_date_args, "--batch-size", 10) == 0
    assert (workspace.root / "change_sets").names() == [
        "course_end_date_batches",
        "course_end_dates",
        "pending_invitations",
        "remaining_end_dates",
    ]
    assert run("enrollments", "--path", tmp_path / "listing") == 0
    assert (tmp_path / "listing" / "version-000001.json").exists()
    assert (
        run("stream", "import_monitor")
        == run("estimate", "section-demand", "202610")
        == 0
    )
    assert "estimates" in workspace.model("section_demand").names()
    assert run("query", "upload_mode", "--to", tmp_path / "modes") == 0
    assert "upload_mode" in spark.read.parquet(str(tmp_path / "modes")).columns
