"""Snapshot queries for LMS terms, courses and users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.jobs import snapshots
from rosterbridge.plans import course_dates, user_fetches
from rosterbridge.queries.defaults import DEFAULT_NOW
from rosterbridge.sources.files import read_listing_pages
from rosterbridge.sources.snapshots import Snapshots
from rosterbridge.workspace import Workspace


def resolve_terms(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Map each term code to its LMS term. Raise if an explicitly requested term is unknown."""
    campus = Campus.open(spark, source, terms)
    campus.require_known_terms()
    return campus.resolved_terms


def terms_snapshot(
    spark: SparkSession,
    source: Source,
    pages: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save active LMS terms as JSON and return the saved snapshot.

    Terms are read from the term listing's JSON ``pages`` if given, otherwise from the source table.
    """
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    if pages:
        campus = campus.with_tables(
            lms_terms=read_listing_pages(spark, "lms_terms", pages)
        )
    snapshots.save_terms(campus, workspace)
    return Snapshots(workspace).terms()


def courses_snapshot(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each term's LMS courses as JSON and return the main columns of the saved snapshot."""
    workspace = Workspace.at(spark, output_dir)
    saved_terms = snapshots.save_courses(Campus.open(spark, source, terms), workspace)
    return (
        Snapshots(workspace)
        .courses(saved_terms)
        .drop(course_dates.RESTRICTED, "sections")
    )


def users_snapshot(
    spark: SparkSession,
    source: Source,
    force: bool = False,
    max_age_days: float = user_fetches.MAX_AGE_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the latest complete LMS user fetch unless a fresh snapshot exists; return its users."""
    workspace = Workspace.at(spark, output_dir)
    snapshots.save_users(Campus.open(spark, source), workspace, force, max_age_days)
    return Snapshots(workspace).users()


def snapshot_freshness(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    max_age_days: float = user_fetches.MAX_AGE_DAYS,
) -> DataFrame:
    """Return each user fetch's age and invalid page count. A new fetch is due if none is fresh."""
    fetches = user_fetches.summarize_fetches(Campus.open(spark, source)["landed_files"])
    return user_fetches.with_freshness(fetches, now, max_age_days)


def bad_user_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invalid pages that make an LMS user fetch incomplete, with the failure reason."""
    return user_fetches.bad_pages(Campus.open(spark, source)["landed_files"])


def users_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return LMS users added, removed or changed between the last two complete fetches."""
    return user_fetches.diff_latest_fetches(Campus.open(spark, source)["landed_files"])
