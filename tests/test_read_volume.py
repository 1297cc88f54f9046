"""Tests for large-table scan counts and edge-case row handling. All data is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, substring_index, when

from rosterbridge.jobs.provision import read_term_statuses
from rosterbridge.jobs.tracking import create_tables
from rosterbridge.operators.grouping import profile_keys
from rosterbridge.queries import backfill, provisioning, streams
from rosterbridge.sinks.json_files import read_json
from rosterbridge.sinks.scratch import materialize, materialize_by
from rosterbridge.sources.schemas import SCHEMAS
from rosterbridge.streaming.enrollments import TrackingMerge
from tests.support import (
    STATUS_CODES,
    TERM,
    at,
    make_catalog_version,
    class_section,
    create_df,
    make_identity,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
    rows,
    values,
)

PEOPLE, SECTIONS = range(100), range(100, 200)
ENROLLMENT_PAIRS = [(pidm, section) for pidm in PEOPLE for section in SECTIONS]


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each stage it executes."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def test_replay_reads_per_enrollment_are_bounded_without_broadcasts(
    spark, data_of, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = data_of(
        identities=[make_identity(pidm, f"U{pidm}") for pidm in PEOPLE[1:]],
        registrations=[
            registration(pidm, str(section)) for pidm, section in ENROLLMENT_PAIRS
        ],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[
            make_lms_section(section, 10, f"{TERM}{section}")
            for section in SECTIONS[1:]
        ],
        lms_enrollments=[
            make_lms_enrollment(enrollment_id, 10, section, f"U{pidm}")
            for enrollment_id, (pidm, section) in enumerate(ENROLLMENT_PAIRS[:-50])
        ],
    )
    stages = collect_stage_metrics(
        spark, lambda: backfill.replay_discarded_events(spark, data)
    )
    assert (
        2
        <= sum(stage.inputRecords() for stage in stages) / len(ENROLLMENT_PAIRS)
        < 11.5
    )


@pytest.mark.parametrize("terms", [None, [TERM]])
def test_replay_reports_unsendable_events_with_nulls_and_duplicates(
    spark, data_of, workspace, terms
):
    data = data_of(
        identities=[make_identity(1, "U1")],
        registrations=[
            *map(registration, (1, 2, 2, None)),
            *[registration(1, crn) for crn in ("elsewhere", "elsewhere", "", None)],
        ],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[make_lms_section(100, 10, "20262010001")],
        lms_enrollments=[
            make_lms_enrollment(7, 10, 100, user) for user in ("U9", "U9", None)
        ],
    )
    result_df = backfill.replay_discarded_events(spark, data, terms, workspace.root.uri)
    assert rows(result_df, "pidm", "crn", "event_count", "action") == [
        (None, "10001", 1, "no_user"),
        (1, None, 1, "still_untracked"),
        (1, "", 1, "still_untracked"),
        (1, "10001", 1, "enroll"),
        (1, "elsewhere", 2, "still_untracked"),
        (2, "10001", 2, "no_user"),
    ]
    listing = workspace.listing("unsendable_events").current
    unsendable_df = read_json(spark, [listing], SCHEMAS["registrations"])
    assert rows(unsendable_df, "pidm", "crn") == [
        (1, ""),
        *[(1, "elsewhere")] * 2,
        *[(2, "10001")] * 2,
    ]
    assert spark.read.json(unsendable_df.inputFiles()).columns == sorted(
        unsendable_df.columns
    )
    unresolved_df = workspace.tracking().read("unresolved_users")
    assert values(unresolved_df, "reason") == ["no_id", "no_match", "no_match"]


def test_profile_keys_counts_all_rows_and_detects_null_hot_key(spark):
    skewed_df = spark.range(100_000).select(
        when(col("id") % 5 > 0, col("id")).alias("k")
    )
    for df, row_count, hot_keys in [
        (skewed_df, 100_000, [None]),
        (skewed_df.dropna(), 80_000, []),
        (skewed_df.filter("k < 0"), 0, []),
        (skewed_df.limit(0), 0, []),
    ]:
        profile = profile_keys(df, ["k"])
        assert (profile.row_count, values(profile.hot, "k")) == (row_count, hot_keys)


def test_materialize_by_writes_without_sorting_and_prunes_partitions(spark):
    df = create_df(spark, "id bigint, rare boolean", [(n, n == 7) for n in range(99)])
    materialized = []
    (write_stage,) = collect_stage_metrics(
        spark, lambda: materialized.append(materialize_by(df, "rare"))
    )
    assert write_stage.peakExecutionMemory() == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert rows(materialized[0]) == rows(df)
    (read_stage,) = collect_stage_metrics(spark, materialized[0].filter("rare").collect)
    assert read_stage.inputRecords() == 1
    assert materialize_by(df.limit(0), "rare").filter("rare").isEmpty()


@pytest.mark.parametrize("terms", [None, [TERM]])
def test_export_scans_registrations_twice(spark, data_of, terms):
    data = data_of(
        status_codes=STATUS_CODES,
        identities=[make_identity(pidm, f"U{pidm}") for pidm in PEOPLE],
        registrations=[
            registration(pidm, str(section)) for pidm, section in ENROLLMENT_PAIRS
        ],
    )
    stages = collect_stage_metrics(
        spark, lambda: provisioning.export_import_files(spark, data, terms)
    )
    # The third scan counts the records in the output enrollment file.
    assert (
        2 <= sum(stage.inputRecords() for stage in stages) / len(ENROLLMENT_PAIRS) < 3.5
    )


@pytest.fixture
def odd_registrar(campus_of):
    return campus_of(
        status_codes=STATUS_CODES * 2,
        identities=[
            make_identity(1, "U1"),
            make_identity(1, "U1"),
            make_identity(2, "U2"),
        ],
        catalog_versions=[make_catalog_version()],
        class_sections=[class_section(term=term) for term in ("dropped", "planned")],
        registrations=[
            *[registration(1, code=code, credit_hr=3) for code in ("RE", "RE", "DD")],
            *[registration(2, code=code) for code in ("DD", "", None)],
            registration(1, code="DD", term="dropped"),
            registration(1, code=None, term="uncoded"),
            *[registration(pidm, term="strangers") for pidm in (9, None)],
        ],
    )


def test_export_reports_terms_without_eligible_students(
    spark, odd_registrar, workspace
):
    exported_df = provisioning.export_import_files(
        spark, odd_registrar, None, workspace.root.uri
    )
    first_field = substring_index("csv_record", ",", 1)
    assert rows(exported_df.withColumn("csv_record", first_field)) == [
        (TERM, "enrollments.csv", "20262010001"),
        (TERM, "users.csv", "U1"),
    ]
    assert rows(read_term_statuses(workspace), "term_code", "run_status") == [
        (TERM, "ready"),
        *[
            (term, "no_students")
            for term in ("dropped", "planned", "strangers", "uncoded")
        ],
    ]


def test_materialized_registrants_produce_same_students_extract(odd_registrar):
    materialized = odd_registrar.with_registrants(
        materialize(odd_registrar.term_registrants)
    )
    assert rows(materialized.students_extract) == rows(odd_registrar.students_extract)
    assert values(materialized.students_extract, "ft_pt_status") == ["F"]
    assert materialized.for_terms(["dropped"]).students_extract.isEmpty()


@pytest.fixture
def one_section(campus_of):
    """Return a factory for a single-section campus with the given LMS enrollments and tracked IDs."""
    base_row = {
        "kind": "enrollment",
        "term": TERM,
        "crn": "10001",
        "course_id": 10,
        "section_id": 100,
    }
    return lambda enrollments, tracked_ids: campus_of(
        identities=[make_identity(1, "U1"), make_identity(2, "U2")],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[make_lms_section(100, 10, "20262010001")],
        lms_enrollments=enrollments,
        tracking_rows=[
            {**base_row, "enrollment_id": enrollment_id}
            for enrollment_id in tracked_ids
        ],
    )


def test_batch_is_cached_once_and_read_three_times(
    spark, one_section, workspace, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Stage metrics count cache reads in columnar batches, so store one row per batch.
    set_conf({"spark.sql.inMemoryColumnarStorage.batchSize": "1"})
    campus = one_section(
        [make_lms_enrollment(n, 10, 100, "U1") for n in range(1000)], range(900)
    )
    batch_df = materialize(campus.resolved_enrollments)
    with create_tables(campus, workspace).changing() as transaction:
        stages = collect_stage_metrics(
            spark,
            lambda: TrackingMerge(campus, workspace).ingest(batch_df, transaction),
        )
    input_counts = sorted(
        stage.inputRecords() for stage in stages if stage.inputRecords()
    )
    # Tracked keys are read once; the batch is read for caching, unresolved rows, the merge and null keys.
    assert input_counts == [900, 1000, 1000, 1000, 1000]


def test_stream_deduplicates_non_null_ids_and_inserts_all_null_ids(
    spark, one_section, workspace
):
    enrollments = [
        make_lms_enrollment(1, 10, 100, "U1"),
        make_lms_enrollment(2, 10, 100, "U1", updated_at=at(days=1)),
        make_lms_enrollment(2, 10, 100, "U2"),
        make_lms_enrollment(3, 10, 100, "U1", id=None),
        make_lms_enrollment(4, 10, 100, None),
    ]
    campus = one_section(enrollments * 2, [1, 1, None])
    inserted_df = streams.stream_tracking_merge(spark, campus, workspace.root.uri)
    assert rows(inserted_df, "enrollment_id", "pidm") == [(None, 1), (None, 1), (2, 2)]
    unresolved_df = workspace.tracking().read("streamed_unresolved")
    assert rows(unresolved_df, "enrollment_id", "reason") == [(4, "no_id")]
