"""Detect drift between the LMS, the registrar and the tracking tables.

Imports send only new records and the tracking tables are append-only, so discrepancies persist
unless they are explicitly reconciled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    translate,
    unix_micros,
    when,
)

from rosterbridge.functions.codes import is_active, is_offered, section_import_id
from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.dates import parse_local_date
from rosterbridge.functions.people import full_name
from rosterbridge.functions.text import has_text, strip
from rosterbridge.operators.joins import anti_join, lookup, semi_join
from rosterbridge.operators.ranking import keep_first
from rosterbridge.operators.reshape import union_by_name
from rosterbridge.plans import backfill
from rosterbridge.plans.extracts import ENROLLMENT_KEY, SECTION_KEY
from rosterbridge.plans.identities import (
    get_current_campus_ids,
    get_all_campus_ids,
    is_current,
)
from rosterbridge.plans.imports import get_course_candidates
from rosterbridge.sinks.scratch import materialize


def with_import_keys(gathered_enrollments: DataFrame) -> DataFrame:
    """Derive the enrollment import's key columns for gathered LMS enrollments."""
    roles = [
        when(col("type") == lms_type, role) for lms_type, role in backfill.ROLES.items()
    ]
    return gathered_enrollments.withColumns(
        {
            "term_code": col("term"),
            "section_id": section_import_id("term"),
            "user_id": col("sis_user_id"),
            "role": coalesce(*roles),
        }
    )


def enrollments(extract: DataFrame, gathered_enrollments: DataFrame) -> DataFrame:
    """Find enrollments active only in the registrar or only in the LMS, using one aggregation."""
    registrar = extract.select(*ENROLLMENT_KEY, is_active().alias("wanted"))
    lms = with_import_keys(gathered_enrollments).select(
        *ENROLLMENT_KEY, lit(True).alias("in_lms")
    )
    finding = (
        when(isnull("wanted"), "not_in_registrar")
        .when(col("wanted") & isnull("in_lms"), "missing_in_lms")
        .when(~col("wanted") & col("in_lms"), "not_removed")
    )
    return (
        union_by_name([registrar, lms])
        .filter(has_text("user_id"))
        .groupBy(*ENROLLMENT_KEY)
        .agg(F.max("wanted").alias("wanted"), F.max("in_lms").alias("in_lms"))
        .select(*ENROLLMENT_KEY, finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def courses(term_courses: DataFrame, offerings: DataFrame) -> DataFrame:
    """Find imported LMS courses that are no longer offered or have a mismatched name or code."""
    offered = get_course_candidates(
        offerings.select(
            "term_id", "course_id", "section_id", "long_name", "short_name"
        )
    ).withColumnsRenamed({"term_id": "term_code", "course_id": "sis_course_id"})
    has_offering = col("section_id").isNotNull()

    def build_finding(
        name: str, condition: Column, lms_col: str, registrar_value: Column
    ) -> Column:
        finding = struct(
            lit(name).alias("finding"),
            col(lms_col).alias("lms_value"),
            registrar_value.alias("registrar_value"),
        )
        return when(condition & ~col(lms_col).eqNullSafe(registrar_value), finding)

    findings = array(
        build_finding(
            "not_offered", ~has_offering, "sis_course_id", lit(None).cast("string")
        ),
        build_finding("name", has_offering, "name", col("long_name")),
        build_finding("code", has_offering, "course_code", col("short_name")),
    )
    imported = term_courses.filter(has_text("sis_course_id"))
    return (
        lookup(imported, offered, ["term_code", "sis_course_id"], "left")
        .select("term_code", col("id").alias("course_id"), inline(findings))
        .filter(col("finding").isNotNull())
    )


def section_dates(class_sections: DataFrame, lms_sections: DataFrame) -> DataFrame:
    """Find LMS sections whose start or end date differs from the registrar's."""
    registrar = class_sections.filter(is_offered()).select(
        *SECTION_KEY,
        col("ptrm_start_date").cast("date").alias("registrar_start"),
        col("ptrm_end_date").cast("date").alias("registrar_end"),
    )
    lms = backfill.parse_sections(lms_sections).select(
        col("term").alias("term_code"),
        "crn",
        "section_id",
        parse_local_date("start_at").alias("lms_start"),
        parse_local_date("end_at").alias("lms_end"),
    )
    same_start = col("registrar_start").eqNullSafe(col("lms_start"))
    same_end = col("registrar_end").eqNullSafe(col("lms_end"))
    return (
        lookup(lms, registrar.distinct(), SECTION_KEY)
        .filter(~(same_start & same_end))
        .select(
            *SECTION_KEY,
            "section_id",
            "registrar_start",
            "lms_start",
            "registrar_end",
            "lms_end",
        )
        .distinct()
    )


def find_user_name_mismatches(lms_users: DataFrame, identities: DataFrame) -> DataFrame:
    """Find LMS accounts whose name matches no current registrar name for their campus id."""
    names = identities.filter(is_current() & has_text("campus_id")).select(
        col("campus_id").alias("sis_user_id"),
        "pidm",
        full_name("first_name", "last_name").alias("registrar_name"),
        "activity_date",
    )
    latest_names = keep_first(
        names,
        ["sis_user_id"],
        [-unix_micros("activity_date"), "pidm", "registrar_name"],
    )
    accounts = lms_users.select(
        col("id").alias("lms_user_id"), "sis_user_id", col("name").alias("lms_name")
    )
    valid_names = names.select("sis_user_id", col("registrar_name").alias("lms_name"))
    mismatched = anti_join(accounts, valid_names).distinct()
    return lookup(mismatched, latest_names, ["sis_user_id"]).select(
        *accounts.columns, "pidm", "registrar_name"
    )


def find_outdated_accounts(lms_users: DataFrame, identities: DataFrame) -> DataFrame:
    """Find LMS accounts whose campus id matches none of the trimmed, current ids that imports send.

    If the id has only ever belonged to one person, include their ``pidm`` and current import id.
    The next import creates a duplicate account for them unless this account's id is fixed first.
    """
    accounts = lms_users.filter(has_text("sis_user_id")).select(
        col("id").alias("lms_user_id"), "sis_user_id"
    )
    id_history = get_all_campus_ids(identities, "change_ind")
    id_owners = id_history.groupBy("campus_id").agg(
        F.max(is_current()).alias("in_use"),
        when(F.min("pidm") == F.max("pidm"), F.min("pidm")).alias("pidm"),
    )
    trimmed = accounts.distinct().withColumn("campus_id", strip("sis_user_id"))
    has_current_id = fill_null("in_use", False) & (
        col("sis_user_id") == col("campus_id")
    )
    outdated = (
        lookup(trimmed, id_owners, ["campus_id"], "left")
        .filter(~has_current_id)
        .drop("campus_id")
    )
    return lookup(
        outdated, get_current_campus_ids(id_history), ["pidm"], "left"
    ).select(*accounts.columns, "pidm", col("campus_id").alias("current_id"))


def find_stale_tracking_rows(
    tracking_rows: DataFrame, sections: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Find tracking rows that a backfill would no longer write, with the first matching reason."""
    is_enrollment = col("kind") == "enrollment"
    # Section rows use a constant in place of an enrollment id so both kinds share one join key.
    member_id = when(is_enrollment, col("enrollment_id")).otherwise(0).alias("member")
    join_key = ["kind", *backfill.TRACKED_SECTION_KEY, "member"]
    expected = union_by_name(
        [
            sections.withColumn("kind", lit("section")),
            resolved.withColumn("kind", lit("enrollment")),
        ]
    )
    # Materialize because this is used twice below and is far cheaper to read than to recompute.
    expected = materialize(expected.select("*", member_id).select(*join_key, "pidm"))
    actual = tracking_rows.filter(col("kind").isin(*backfill.TRACKED_COLUMNS)).select(
        "kind", *backfill.TRACKED_SECTION_KEY, "enrollment_id", "pidm"
    )
    # Most rows match on both the join key and pidm, so only the rest need to be classified.
    unmatched = materialize(anti_join(actual.select("*", member_id), expected))
    expected_keys = (
        semi_join(expected, unmatched.select(*join_key))
        .groupBy(*join_key)
        .agg(F.max(col("pidm").isNotNull()).alias("resolves"))
    )
    reason = (
        when(greatest(*map(isnull, join_key)), "null_key")
        .when(isnull("resolves"), "not_gathered")
        .when(col("resolves"), "wrong_pidm")
    )
    return (
        lookup(unmatched, expected_keys, join_key, "left")
        .select(*actual.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def resolve_former_ids(unresolved: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each unresolved campus id with its former owner, if exactly one person matches."""

    def normalize_id(id_col: str) -> Column:
        return translate(strip(id_col), ascii_lowercase, ascii_uppercase).alias(
            "normal_id"
        )

    id_owners = (
        identities.select(normalize_id("campus_id"), "pidm")
        .filter(has_text("normal_id"))
        .groupBy("normal_id")
        .agg(count_distinct("pidm").alias("candidates"), F.min("pidm").alias("lowest"))
    )
    unresolved_ids = (
        unresolved.filter(has_text("sis_user_id"))
        .groupBy("sis_user_id")
        .agg(count("*").alias("enrollments"))
        .select("*", normalize_id("sis_user_id"))
    )
    with_owner = lookup(unresolved_ids, id_owners, ["normal_id"], "left").select(
        "sis_user_id",
        "enrollments",
        fill_null("candidates", 0).alias("candidates"),
        when(col("candidates") == 1, col("lowest")).alias("pidm"),
    )
    return lookup(
        with_owner, get_current_campus_ids(identities), ["pidm"], "left"
    ).select(*with_owner.columns, col("campus_id").alias("current_id"))
