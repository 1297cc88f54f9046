"""Audit queries: pre-upload validation and detection of drift since previous uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.plans import backfill, drift, guards, linkage, preflight


def registration_rejects(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return registrations excluded from the student extract, with the rejection reason."""
    campus = Campus.open(spark, source, terms)
    return preflight.find_rejected_registrations(
        campus["registrations"], campus["identities"], campus["status_codes"]
    )


def import_reference_check(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return enrollments the LMS would reject for referencing a missing user or section."""
    campus = Campus.open(spark, source, terms)
    return preflight.find_orphaned_enrollments(
        campus.weighted_enrollments,
        campus.students_extract,
        campus.known_user_ids,
        campus.sections_import,
        campus["lms_sections"],
    )


def login_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return new users whose generated login collides with another user's."""
    campus = Campus.open(spark, source)
    return preflight.find_login_collisions(campus.users_import, campus.user_snapshot)


def shared_campus_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return people who share a campus id and would therefore map to the same LMS account."""
    return preflight.find_shared_campus_ids(Campus.open(spark, source)["identities"])


def sections_without_teacher(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return offered sections that would have no teacher to publish them."""
    campus = Campus.open(spark, source, terms)
    return preflight.find_sections_without_teacher(
        campus.offerings, campus.weighted_enrollments
    )


def batch_mode_deletions(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Count the LMS enrollments that a batch upload would delete, per section."""
    campus = Campus.open(spark, source, terms)
    batch_campus = campus.for_terms(
        guards.get_batch_terms(campus.known_terms, campus.new_offerings)
    )
    return preflight.find_batch_deletions(
        batch_campus.gathered_enrollments, batch_campus.weighted_enrollments
    )


def enrollment_drift(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return enrollments that are active in the registrar data or the LMS, but not both."""
    campus = Campus.open(spark, source, terms)
    return drift.enrollments(campus.weighted_enrollments, campus.gathered_enrollments)


def course_drift(spark: SparkSession, source: Source, terms: Terms = None) -> DataFrame:
    """Return LMS courses that are no longer offered or whose name differs from the registrar's."""
    campus = Campus.open(spark, source, terms)
    return drift.courses(campus.term_courses, campus.offerings)


def section_date_drift(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return LMS sections whose start or end date differs from the registrar's."""
    campus = Campus.open(spark, source, terms)
    return drift.section_dates(campus["class_sections"], campus["lms_sections"])


def user_name_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return LMS users whose name is out of date."""
    campus = Campus.open(spark, source)
    return drift.find_user_name_mismatches(campus.user_snapshot, campus["identities"])


def outdated_lms_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return LMS accounts whose campus id is no longer in use, with the replacement id."""
    campus = Campus.open(spark, source)
    return drift.find_outdated_accounts(campus.user_snapshot, campus["identities"])


def stale_tracking_rows(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return tracking rows that no longer match the LMS."""
    campus = Campus.open(spark, source, terms)
    tracking_rows = campus.in_terms(campus["tracking_rows"], "term")
    return drift.find_stale_tracking_rows(
        tracking_rows, campus.own_sections, campus.resolved_enrollments
    )


def former_id_recovery(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Match the backfill's unresolved campus ids by checking for former and mistyped ids."""
    campus = Campus.open(spark, source, terms)
    unresolved = backfill.unresolved_users(campus.resolved_enrollments)
    return drift.resolve_former_ids(unresolved, campus["identities"])


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster registrar identities that are transitively linked by shared campus ids."""
    return linkage.cluster_identities(Campus.open(spark, source)["identities"])


def linked_course_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group courses linked by moved sections, whose tracking rows must be repaired together."""
    campus = Campus.open(spark, source)
    return linkage.group_linked_courses(campus["lms_sections"], campus["tracking_rows"])
