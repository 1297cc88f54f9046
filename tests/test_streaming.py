"""Tests for streaming jobs: out-of-order input, crash recovery and parity with batch SQL."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterbridge.campus import Campus
from rosterbridge.errors import MissingTableError
from rosterbridge.jobs import tracking
from rosterbridge.queries.sql import get_sql
from rosterbridge.sinks.location import Location
from rosterbridge.streaming import STREAMS, Pace
from rosterbridge.streaming.enrollments import ProvisioningLag, TrackingMerge
from rosterbridge.streaming.landed import ImportMonitor
from rosterbridge.streaming.registrations import (
    EnrollmentFeed,
    NewUsers,
    UntrackedRegistrations,
)
from tests.messy import generate_messy_tables
from tests.support import (
    STATUS_CODES,
    add_file,
    assert_same,
    at,
    make_identity,
    make_landed_file,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
    rows,
    run_sql,
    values,
)

STREAMED_TABLES = {
    "tracking_merge": ["lms_enrollments"],
    "provisioning_lag": ["registrations", "lms_enrollments"],
    "import_monitor": ["landed_files"],
    "date_sheets": ["landed_files"],
}
# These streams take non-key values from the first row to arrive, so only keys are deterministic.
FIXED_COLUMNS = {
    "new_users": ["user_id"],
    "tracking_merge": ["term", "crn", "enrollment_id", "course_id", "section_id"],
}
# Quarantine tables by stream, with the SQL that produces their expected rows.
QUARANTINE_OUTPUTS = {
    "date_sheets": ("issues", get_sql("section_date_issues")),
    "tracking_merge": (
        "streamed_unresolved",
        f"SELECT DISTINCT * FROM ({get_sql('unresolved_users')})",
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql_after_crashes_and_compaction(
    spark, data_of, workspace, monkeypatch, name
):
    tables = generate_messy_tables(seed=3)
    streamed_tables = STREAMED_TABLES.get(name, ["registrations"])
    data_dir = data_of(
        **tables | {table: tables[table][::4] for table in streamed_tables}
    )

    def add_chunk(chunk_index: int) -> None:
        for table in streamed_tables:
            add_file(data_dir, table, tables[table][chunk_index::4])

    def create_job():
        stream_config = Pace(files_per_batch=1, compact_after=2)
        return STREAMS[name](Campus.open(spark, data_dir), workspace, stream_config)

    def simulate_crash(after_publishing: bool) -> None:
        original_create_file = Location.create_file

        def failing_create_file(*args):
            if after_publishing:
                original_create_file(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Location, "create_file", failing_create_file)
            create_job().run()

    tracking.create_tables(Campus.open(spark, data_dir), workspace)
    initial_df = create_job().result()
    create_job().run()
    add_chunk(1)
    simulate_crash(after_publishing=False)
    simulate_crash(after_publishing=True)
    add_chunk(2)
    add_chunk(3)
    result_df = create_job().run()

    assert initial_df.isEmpty() and initial_df.dtypes == result_df.dtypes
    expected = run_sql(data_dir, get_sql(f"stream_{name}"))
    columns = FIXED_COLUMNS.get(name, expected.column_names)
    assert_same(result_df.select(*columns), expected.select(columns))
    if name in QUARANTINE_OUTPUTS:
        table, reference_sql = QUARANTINE_OUTPUTS[name]
        assert_same(create_job().read(table), run_sql(data_dir, reference_sql))


def test_running_stream_processes_new_files_and_ignores_stale_row(campus_of, workspace):
    campus = campus_of(registrations=[registration(1, code="DD", when=at(days=2))])
    feed = EnrollmentFeed(campus, workspace, Pace(interval="100 milliseconds"))
    query = feed.start()
    try:
        for day, status in [(-45, "deleted"), (2, "active")]:
            add_file(
                campus.tables.data_dir,
                "registrations",
                [registration(1, when=at(days=day))],
            )
            query.processAllAvailable()
            assert rows(feed.result(), "status", "changed_at") == [(status, at(days=2))]
    finally:
        query.stop()
    appended_df = feed.open_store().last_added("seats")
    assert rows(appended_df, "section_id", "status") == [("20262010001", "active")]


def test_late_polls_can_change_outcome_to_timeout(campus_of, workspace):
    final_poll = make_landed_file(
        500, "import_poll", "7", {"workflow_state": "imported"}
    )
    campus = campus_of(landed_files=[final_poll])
    monitor = ImportMonitor(campus, workspace)
    unreadable_polls = [
        make_landed_file(i, "import_poll", "7", None, status=None) for i in range(360)
    ]

    add_file(campus.tables.data_dir, "landed_files", unreadable_polls[1:])
    assert rows(monitor.run(), "outcome", "polls_seen") == [("succeeded", 360)]
    add_file(campus.tables.data_dir, "landed_files", unreadable_polls[:1])
    assert rows(monitor.run(), "outcome", "unreadable_polls") == [("timeout", 360)]


def test_enrollment_can_arrive_before_registration(campus_of, workspace):
    campus = campus_of(
        identities=[make_identity(1, "U1")],
        lms_sections=[make_lms_section(100, 10, "202620:10001")],
        lms_enrollments=[
            make_lms_enrollment(1, 10, 100, "U1", created_at=at(hours=168))
        ],
    )
    job = ProvisioningLag(campus, workspace)
    assert job.run().isEmpty()
    timestamps = [
        at(microseconds=-1),
        at(),
        at(hours=168, milliseconds=-1500),
        at(hours=169),
    ]
    registrations = [registration(1, when=ts) for ts in timestamps]
    add_file(campus.tables.data_dir, "registrations", registrations)
    lag_seconds = [lag for _, lag in rows(job.run(), "registered_at", "lag_seconds")]
    assert lag_seconds == [None, 168 * 3600, 1, None]

    # Only new rows and rows that now have an earlier match are appended.
    earlier_enrollment = make_lms_enrollment(2, 10, 100, "U1", created_at=at(hours=1))
    add_file(campus.tables.data_dir, "lms_enrollments", [earlier_enrollment])
    job.run()
    assert values(job.open_store().last_added("timeline"), "at") == [
        *timestamps[:2],
        at(hours=1),
    ]


def test_new_users_are_deduplicated_across_terms_and_restarts(campus_of, workspace):
    campus = campus_of(
        status_codes=STATUS_CODES,
        identities=[make_identity(2, "U1"), make_identity(1, " U1", first="Bo")],
        registrations=[registration(2)],
    )
    NewUsers(campus, workspace).run()
    add_file(campus.tables.data_dir, "registrations", [registration(1, term="202630")])
    new_users_df = NewUsers(campus, workspace).run()
    assert rows(new_users_df, "login_id", "integration_id") == [
        ("aking1@students.example", "2")
    ]


@pytest.fixture
def one_course(campus_of):
    return campus_of(
        identities=[make_identity(1, "U1")],
        registrations=[registration(1), registration(1), registration(1, crn="10002")],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[make_lms_section(100, 10, "20262010001")],
        lms_enrollments=[make_lms_enrollment(1, 10, 100, "U1")],
    )


def test_stream_and_backfill_share_tracking_table(one_course, workspace, tmp_path):
    with pytest.raises(MissingTableError):
        TrackingMerge(one_course, workspace).run()
    tracking.create_tables(one_course, workspace)
    assert TrackingMerge(one_course, workspace).run().count() == 1
    assert values(
        tracking.run_backfill(one_course, workspace, True).counts, "enrollments"
    ) == [0]

    # Without its checkpoint, the stream replays all input and still ingests new rows.
    Path(workspace.stream("tracking_merge").uri).rename(tmp_path / "old_checkpoint")
    add_file(
        one_course.tables.data_dir,
        "lms_enrollments",
        [make_lms_enrollment(2, 10, 100, "U1")],
    )
    TrackingMerge(one_course, workspace).run()
    assert values(
        workspace.tracking().read("tracked_enrollments"), "enrollment_id"
    ) == [1, 2]


def test_untracked_events_can_be_replayed_after_backfill(one_course, workspace):
    job = UntrackedRegistrations(one_course, workspace)
    assert rows(job.run(), "crn", "event_count") == [("10001", 2), ("10002", 1)]
    assert job.replayable_events().isEmpty()

    tracking.create_tables(one_course, workspace)
    tracking.run_backfill(one_course, workspace, live=True)
    assert values(job.replayable_events(), "crn") == ["10001", "10001"]

    new_registrations = [registration(1), registration(1, "10002")]
    add_file(one_course.tables.data_dir, "registrations", new_registrations)
    assert rows(job.run(), "crn", "event_count") == [("10001", 2), ("10002", 2)]
