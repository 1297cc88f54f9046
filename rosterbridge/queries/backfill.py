"""Queries for the tracking table backfill, covering individual steps and end-to-end runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.jobs import replay, tracking
from rosterbridge.operators.joins import anti_join
from rosterbridge.plans import backfill
from rosterbridge.plans.extracts import SECTION_KEY
from rosterbridge.workspace import Workspace


def parse_section_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the registrar term and section number (CRN) from each LMS section's import id."""
    parsed = backfill.parse_sections(Campus.open(spark, source)["lms_sections"])
    return parsed.select(
        "section_id", "course_id", "sis_section_id", "id_form", "term", "crn"
    )


def backfill_sections(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return each term's LMS sections with their registrar keys."""
    return Campus.open(spark, source, terms).gathered_sections


def skipped_sections(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return LMS sections skipped by the backfill, with the reason."""
    return Campus.open(spark, source, terms).skipped_sections


def backfill_enrollments(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return active students and teachers in the backfill sections, with registrar person ids."""
    return Campus.open(spark, source, terms).resolved_enrollments


def unresolved_users(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return enrollments that cannot be tracked because no current identity has their campus id."""
    return backfill.unresolved_users(
        Campus.open(spark, source, terms).resolved_enrollments
    )


def backfill_dry_run(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return per-term backfill counts without writing anything."""
    return tracking.dry_run(Campus.open(spark, source, terms)).counts


def backfill_tracking(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a live backfill of both tracking tables; return inserted and skipped row counts."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    tracking.create_tables(campus, workspace)
    return tracking.run_backfill(campus, workspace, live=True).counts


def merge_tracked_sections(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert untracked sections; return the full section table with new rows flagged."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    store = tracking.create_tables(campus, workspace, [backfill.SECTIONS_TABLE])
    return tracking.merge_sections(campus, store)


def merge_tracked_enrollments(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert untracked enrollments; return the full enrollment table with new rows flagged."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    store = tracking.create_tables(campus, workspace, [backfill.ENROLLMENTS_TABLE])
    return tracking.merge_enrollments(campus, store)


def replay_discarded_events(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a live backfill, then replay events for previously untracked sections as requests."""
    campus = Campus.open(spark, source, terms)
    workspace = Workspace.at(spark, output_dir)
    tracking.create_tables(campus, workspace)
    tracking.run_backfill(campus, workspace, live=True)
    previously_tracked = backfill.tracked(campus["tracking_rows"], "section").select(
        "term", "crn"
    )
    events = campus["registrations"]
    sections = events.select(*SECTION_KEY).distinct()
    untracked_sections = anti_join(sections, previously_tracked.toDF(*SECTION_KEY))
    return replay.replay_events(campus, workspace, events, untracked_sections)
