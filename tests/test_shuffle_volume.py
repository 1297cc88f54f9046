"""Tests for large-table shuffle volume in backfill and replay. All data is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from rosterbridge.operators.grouping import group_and_lookup
from rosterbridge.queries import backfill
from tests.support import (
    make_identity,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
)

PEOPLE, SECTIONS = range(150), range(100, 250)
ENROLLMENT_PAIRS = [(pidm, section) for pidm in PEOPLE for section in SECTIONS]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records from its stage metrics."""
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
    # Spark evicts skipped stages from the status store first; they wrote no shuffle records.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_ids
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (backfill.merge_tracked_enrollments, 3),
        (backfill.backfill_tracking, 3),
        (backfill.replay_discarded_events, 6),
    ],
)
def test_shuffles_per_enrollment_are_bounded_without_broadcasts(
    spark, data_of, set_conf, query, shuffles
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = data_of(
        identities=[make_identity(pidm, f"U{pidm}") for pidm in PEOPLE],
        registrations=[
            registration(pidm, str(section)) for pidm, section in ENROLLMENT_PAIRS
        ],
        lms_terms=[lms_term()],
        lms_courses=[make_lms_course(10)],
        lms_sections=[
            make_lms_section(section, 10, f"202620{section}") for section in SECTIONS
        ],
        lms_enrollments=[
            make_lms_enrollment(enrollment_id, 10, section, f"U{pidm}")
            for enrollment_id, (pidm, section) in enumerate(ENROLLMENT_PAIRS)
        ],
    )
    shuffles_per_enrollment = count_shuffled_rows(
        spark, lambda: query(spark, data).count()
    ) / len(ENROLLMENT_PAIRS)
    assert 1 <= shuffles_per_enrollment < shuffles + 0.5


def test_group_and_lookup_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    facts_df = spark.range(90_000).select(join_key, "id")
    lookup_df = spark.range(500).toDF("k")
    joined_df = group_and_lookup(
        facts_df, lambda df: df.distinct(), lookup_df, ["k"], "left"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("k") == 0)
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 6_000
