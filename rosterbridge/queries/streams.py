"""Streaming queries that process all available input and then stop.

When rerun with the same ``output_dir``, a stream processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source
from rosterbridge.jobs import tracking
from rosterbridge.plans.backfill import ENROLLMENTS_TABLE
from rosterbridge.streaming.enrollments import ProvisioningLag, TrackingMerge
from rosterbridge.streaming.landed import DateSheets, ImportMonitor
from rosterbridge.streaming.registrations import (
    EnrollmentFeed,
    NewUsers,
    RegistrationActivity,
    UntrackedRegistrations,
)
from rosterbridge.workspace import Workspace


def stream_enrollment_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain each student's current status per section from the registration stream."""
    return EnrollmentFeed(
        Campus.open(spark, source), Workspace.at(spark, output_dir)
    ).run()


def stream_new_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Emit each student who needs an account once, as their registrations arrive."""
    users = NewUsers(Campus.open(spark, source), Workspace.at(spark, output_dir)).run()
    return users.select("user_id", "login_id", "integration_id")


def stream_registration_activity(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count adds and drops by term and day to surface mass drops before a batch upload."""
    return RegistrationActivity(
        Campus.open(spark, source), Workspace.at(spark, output_dir)
    ).run()


def stream_untracked_registrations(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return untracked sections that receive registration events, and retain those events."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return UntrackedRegistrations(campus, workspace).run()


def stream_tracking_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the LMS enrollment stream into its tracking table and return the inserted rows."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    tracking.create_tables(campus, workspace, [ENROLLMENTS_TABLE])
    inserted = TrackingMerge(campus, workspace).run()
    return inserted.select(
        "term",
        "crn",
        "enrollment_id",
        "course_id",
        "section_id",
        "type",
        "pidm",
        "user_id",
        "url",
    )


def stream_provisioning_lag(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute the lag between each registration and its LMS enrollment from both streams."""
    return ProvisioningLag(
        Campus.open(spark, source), Workspace.at(spark, output_dir)
    ).run()


def stream_import_monitor(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Track the outcome of each import from the stream of status polls."""
    return ImportMonitor(
        Campus.open(spark, source), Workspace.at(spark, output_dir)
    ).run()


def stream_date_sheets(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest requested dates for each section from the stream of date sheets."""
    return DateSheets(Campus.open(spark, source), Workspace.at(spark, output_dir)).run()
