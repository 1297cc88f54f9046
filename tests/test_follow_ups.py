"""Test login assignment, the problem worklist, event replay and reply flattening on synthetic data."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from rosterbridge import cli
from rosterbridge.plans.replies import REPLY_KINDS
from rosterbridge.queries import backfill, changes, provisioning, reports
from rosterbridge.settings import Settings
from tests.support import (
    STATUS_CODES,
    TERM,
    at,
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

JSON_TYPES = {str: "string", bool: "boolean", list: "array", type(None): "null"}


def read_published_records(output) -> list[dict]:
    part_files = sorted(Path(output.current.folder.uri).rglob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def test_login_collisions_get_the_lowest_available_suffix(spark, campus_of, workspace):
    last_names = {1: "King", 2: "King", 3: "King", 4: "Lee", 5: "Ng"}
    existing_users = [
        {"login_id": login}
        for login in ("AKing2@x.example", "alee1@x.example", "aking3@y")
    ]
    campus = campus_of(
        status_codes=STATUS_CODES,
        identities=[
            make_identity(pidm, f"U{pidm}", last=last)
            for pidm, last in last_names.items()
        ],
        registrations=[*map(registration, last_names), registration(5, term="202630")],
        landed_files=[make_landed_file(1, "users_page", "fetch", existing_users)],
    )
    settings = Settings(email_domain="x.example")
    logins_df = changes.assign_free_logins(spark, campus, settings, workspace.root.uri)
    assert rows(logins_df.drop("requested_login")) == [
        ("U1", "aking1@x.example", False),
        ("U2", "aking3@x.example", True),
        ("U3", "aking4@x.example", True),
        ("U4", "alee2@x.example", True),
        ("U5", "ang1@x.example", False),
    ]
    published_records = read_published_records(workspace.change_set("logins"))
    assert sorted(record["user_id"] for record in published_records) == [
        "U2",
        "U3",
        "U4",
    ]


def test_import_errors_are_matched_to_users_and_sections(spark, campus_of):
    def make_failed_import(import_id: int, *messages: str | None) -> dict:
        body = {
            "workflow_state": "failed",
            "processing_errors": [["a", message] for message in messages],
        }
        return make_landed_file(
            import_id, "import_poll", str(import_id), body, when=at(days=import_id)
        )

    campus = campus_of(
        identities=[
            make_identity(1, " U1"),
            make_identity(2, "OLD", change_ind="I"),
            make_identity(3, "U3"),
        ],
        class_sections=[class_section()],
        lms_sections=[make_lms_section(100, 10, "202620:10001")],
        landed_files=[
            make_failed_import(1, "a U1, U1", "u3 U3x", None),
            make_failed_import(2, "c U1", "b U1", "OLD-20262010001"),
            make_landed_file(3, "users_page", "fetch", [{"sis_user_id": "U1"}]),
        ],
    )
    assert rows(provisioning.import_problem_worklist(spark, campus)) == [
        ("section", "20262010001", 1, 1, at(days=2), "OLD-20262010001", False),
        ("user", "OLD", 1, 1, at(days=2), "OLD-20262010001", False),
        ("user", "U1", 3, 2, at(days=2), "b U1", True),
    ]


def test_replaying_discarded_events_creates_requests_idempotently(
    spark, data_of, workspace
):
    data = data_of(
        identities=[make_identity(pidm, f"U{pidm}") for pidm in (1, 2, 3, 4)],
        registrations=[
            *map(registration, (1, 1, 2, 3, 5)),
            *[registration(pidm, code="DD", when=at(days=1)) for pidm in (2, 4)],
            *[registration(1, "elsewhere"), registration(1, "tracked")],
        ],
        tracking_rows=[{"kind": "section", "term": TERM, "crn": "tracked"}],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[
            make_lms_section(section, 10, "20262010001") for section in (101, 100)
        ],
        lms_enrollments=[
            make_lms_enrollment(7, 10, 101, "U2"),
            make_lms_enrollment(8, 10, 100, "U3"),
        ],
    )
    replayed_df = backfill.replay_discarded_events(
        spark, data, output_dir=workspace.root.uri
    )
    assert rows(
        replayed_df, "pidm", "event_count", "section_id", "enrollment_ids", "action"
    ) == [
        (1, 1, None, (), "still_untracked"),
        (1, 2, 100, (), "enroll"),
        (2, 2, 100, (7,), "drop"),
        (3, 1, 100, (8,), "none"),
        (4, 1, 100, (), "none"),
        (5, 1, 100, (), "no_user"),
    ]
    backfill.replay_discarded_events(spark, data, output_dir=workspace.root.uri)
    requests = read_published_records(workspace.change_set("replayed_events"))
    assert sorted(request["action"] for request in requests) == ["drop", "enroll"]
    unsendable_events = read_published_records(workspace.listing("unsendable_events"))
    assert sorted((event["pidm"], event["crn"]) for event in unsendable_events) == [
        (1, "elsewhere"),
        (5, "10001"),
    ]


def flatten_record(record: dict, prefix: str = "") -> dict:
    fields = {}
    for name, value in record.items():
        is_nested = isinstance(value, dict)
        fields |= (
            flatten_record(value, f"{prefix}{name}.")
            if is_nested
            else {prefix + name: value}
        )
    return fields


def test_flattened_replies_match_stdlib_json_parsing(
    spark, data_root, campus_of, workspace
):
    edge_cases = [
        r'{"a":{"b":{"c":{"d":"1"}},"e":{}},"a":{"b":{"x":1,"x":[{"k":1}]}},"A\"":null,"":{"":1}}',
        r'[{"s":"s{\"\\","t":true,"n":-1.5e3,"u":"[x]"}, 1, "{}", [{"no":1}], {}, null]',
        *['{"cut":', '{"a":1} junk', '"text"', "[]", None],
    ]
    files = pq.read_table(data_root / "sf0.001" / "landed_files.parquet").to_pylist()
    files += [
        make_landed_file(-n, "course_reply", "1", body, 500)
        for n, body in enumerate(edge_cases, 1)
    ]
    records, unparsable_ids = [], []
    for file in (candidate for candidate in files if candidate["kind"] in REPLY_KINDS):
        try:
            body = json.loads(file["body"] or "")
        except ValueError:
            body = None
        unparsable_ids += [file["file_id"]] * (not isinstance(body, list | dict))
        items = body if isinstance(body, list) else [body]
        records += [
            (file["kind"], flatten_record(item))
            for item in items
            if isinstance(item, dict)
        ]
    kind_counts = Counter(kind for kind, _ in records)
    field_counts = Counter(
        (kind, name, JSON_TYPES.get(type(value), "number"))
        for kind, record in records
        for name, value in record.items()
    )

    field_stats_df = reports.flatten_lms_replies(
        spark, campus_of(landed_files=files), workspace.root.uri
    )
    assert rows(field_stats_df.drop("first_seen_at", "last_seen_at")) == sorted(
        (*field, count, kind_counts[field[0]]) for field, count in field_counts.items()
    )
    flat_replies = read_published_records(workspace.listing("flat_replies"))
    assert Counter(map(json.dumps, flat_replies)) == Counter(
        json.dumps(record) for _, record in records
    )
    unparsable_replies = read_published_records(workspace.listing("unread_replies"))
    assert sorted(reply["file_id"] for reply in unparsable_replies) == sorted(
        unparsable_ids
    )


def test_follow_up_jobs_run_from_the_cli(spark, data_of, workspace, tmp_path, capsys):
    page_path = tmp_path / "page.json"
    page_path.write_text('[{"id": 1, "user": {"pronouns": null}}]')
    common_args = [
        "--data",
        data_of(registrations=[registration(1)]),
        "--output",
        workspace.root.uri,
    ]
    jobs = [
        ["flatten", str(page_path), "--kind", "enrollments"],
        ["logins"],
        ["stream", "untracked_registrations"],
        ["create-tracking"],
        ["replay-events"],
    ]
    assert [cli.main([*common_args, *job], spark) for job in jobs] == [0] * len(jobs)
    assert read_published_records(workspace.listing("flat_replies")) == [
        {"id": 1, "user.pronouns": None}
    ]
    assert '{"action":"still_untracked","count":1}' in capsys.readouterr().out
