"""Tests for how many historical rows a micro-batch reads, measured by Spark scan metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterbridge.jobs import tracking
from rosterbridge.operators.joins import in_key_ranges
from rosterbridge.streaming import STREAMS, enrollments, registrations
from rosterbridge.workspace import Workspace
from tests.support import (
    STATUS_CODES,
    add_file,
    at,
    make_identity,
    make_lms_course,
    make_lms_enrollment,
    make_lms_section,
    lms_term,
    registration,
    values,
)


def rows_scanned(table: DataFrame) -> int:
    table.collect()
    scan = table._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_source_rows(student_numbers) -> dict[str, list[dict]]:
    """Build one registration and one enrollment per student, spaced at 200 students per day."""
    timestamps = {number: at(seconds=432 * number) for number in student_numbers}
    return {
        "registrations": [
            registration(number, when=ts) for number, ts in timestamps.items()
        ],
        "lms_enrollments": [
            make_lms_enrollment(number, 10, 100, f"U{number:06d}", created_at=ts)
            for number, ts in timestamps.items()
        ],
    }


@pytest.mark.parametrize(
    "name", ["registration_activity", "provisioning_lag", "tracking_merge", "new_users"]
)
def test_batch_scan_stays_bounded_as_history_grows(
    spark, campus_of, tmp_path, monkeypatch, name
):
    filtered_dfs = []

    def spy_filter_by_key_ranges(*args) -> DataFrame:
        filtered_dfs.append(in_key_ranges(*args))
        return filtered_dfs[-1]

    for module in (enrollments, registrations):
        monkeypatch.setattr(module, "in_key_ranges", spy_filter_by_key_ranges)

    for history_size in (10_000, 100_000):
        campus = campus_of(
            status_codes=STATUS_CODES,
            identities=[make_identity(i, f"U{i:06d}") for i in range(history_size + 3)],
            lms_terms=[lms_term()],
            lms_courses=[make_lms_course(10)],
            lms_sections=[make_lms_section(100, 10, "20262010001")],
            **make_source_rows(i * 7919 % history_size for i in range(history_size)),
        )
        workspace = Workspace.at(spark, str(tmp_path / str(history_size)))
        tracking.create_tables(campus, workspace)
        STREAMS[name](campus, workspace).run()
        # Add recent rows and one late-arriving row from the very start of the history.
        for table, records in make_source_rows(
            [0, *range(history_size - 1, history_size + 3)]
        ).items():
            add_file(campus.tables.data_dir, table, records)
        STREAMS[name](campus, workspace).run()

    small_history_scan, large_history_scan = map(rows_scanned, filtered_dfs)
    assert (
        0 < large_history_scan <= small_history_scan + 4000
        and large_history_scan < 10_000
    )


def test_filter_by_key_ranges_retains_all_keys_when_limit_is_exceeded(spark):
    df = spark.range(1000)
    keys_df = df.filter(col("id") % 50 == 7).union(spark.range(1).select(lit(None)))
    assert values(in_key_ranges(df, keys_df), "id") == list(range(7, 1000, 50))
    merged_range_ids = set(values(in_key_ranges(df, keys_df, limit=4), "id"))
    assert set(range(7, 1000, 50)) < merged_range_ids < set(range(7, 958))
    assert in_key_ranges(df, keys_df.limit(0)).isEmpty()
