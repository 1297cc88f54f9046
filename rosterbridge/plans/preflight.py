"""Pre-upload data quality checks for records that an upload would omit, break or delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lower,
    when,
)

from rosterbridge.functions.codes import is_active
from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.text import empty_as_null
from rosterbridge.operators.joins import anti_join, flag_present, lookup
from rosterbridge.operators.reshape import union_by_name
from rosterbridge.plans import imports
from rosterbridge.plans.drift import with_import_keys
from rosterbridge.plans.extracts import ENROLLMENT_KEY
from rosterbridge.plans.identities import (
    has_both_names,
    has_usable_name,
    get_all_campus_ids,
    is_current,
)
from rosterbridge.sinks.scratch import materialize, materialize_all


def find_rejected_registrations(
    registrations: DataFrame, identities: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Return registrations excluded from the student extract, with the first matching reason."""
    statuses = status_codes.select(
        col("code").alias("rsts_code"),
        col("incl_sect_enrl").eqNullSafe("Y").alias("counted"),
    )
    name_flags = (
        identities.filter(is_current())
        .groupBy("pidm")
        .agg(
            F.max(has_both_names()).alias("named"),
            F.max(has_usable_name()).alias("usable"),
        )
    )
    reason = (
        when(isnull("rsts_code"), "no_status")
        .when(isnull("counted"), "unknown_status")
        .when(~col("counted"), "not_counted")
        .when(isnull("named"), "no_identity")
        .when(~col("named"), "missing_name")
        .when(~col("usable"), "placeholder")
    )
    normalized = registrations.withColumn("rsts_code", empty_as_null("rsts_code"))
    return (
        lookup(
            normalized.join(statuses, "rsts_code", "left"), name_flags, ["pidm"], "left"
        )
        .select(
            "pidm",
            "term_code",
            "crn",
            "rsts_code",
            "activity_date",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def find_orphaned_enrollments(
    extract: DataFrame,
    students: DataFrame,
    known_user_ids: DataFrame,
    new_sections: DataFrame,
    lms_sections: DataFrame,
) -> DataFrame:
    """Return import enrollments whose user or section is in neither the import nor the LMS.

    The extract is checked before deduplication, so only the few failing rows are aggregated.
    """
    known_section_ids = lms_sections.select(col("sis_section_id").alias("section_id"))
    users, sections = materialize_all(
        _get_existing_ids(
            "user_id", imports.get_user_candidates(students), known_user_ids
        ),
        _get_existing_ids("section_id", new_sections, known_section_ids),
    )
    flagged = _flag_missing(extract, users, "user_id", "missing_user")
    flagged = _flag_missing(flagged, sections, "section_id", "missing_section")
    orphaned = flagged.filter(col("missing_user") | col("missing_section"))
    return imports.enrollments(orphaned, "missing_user", "missing_section")


def _get_existing_ids(
    key: str, import_rows: DataFrame, lms_ids: DataFrame
) -> DataFrame:
    """Return one row per id, with an ``in_lms`` flag and the ``terms`` whose import includes it."""
    ids = union_by_name([import_rows.select(key, "term_code"), lms_ids])
    return ids.groupBy(key).agg(
        F.max(isnull("term_code")).alias("in_lms"),
        collect_set("term_code").alias("terms"),
    )


def _flag_missing(
    df: DataFrame, existing_ids: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    exists = col("in_lms") | array_contains("terms", col("term_code"))
    return lookup(df, existing_ids, [join_key], "left").select(
        *df.columns, (~fill_null(exists, False)).alias(flag_col)
    )


def find_login_collisions(new_users: DataFrame, lms_users: DataFrame) -> DataFrame:
    """Return new users whose login collides with that of another new user or an existing account."""
    requested_logins = new_users.select("login_id", "user_id").distinct()
    existing_logins = (
        lms_users.select(lower("login_id").alias("login_id"), "id").dropna().distinct()
    )
    collisions = (
        union_by_name([requested_logins, existing_logins])
        .groupBy("login_id")
        .agg(count("user_id").alias("new_users"), count("id").alias("lms_users"))
        .filter((col("new_users") > 0) & (col("new_users") + col("lms_users") > 1))
    )
    return lookup(requested_logins, collisions, ["login_id"])


def find_shared_campus_ids(identities: DataFrame) -> DataFrame:
    """Return people whose current campus id, after trimming, is shared with someone else.

    The LMS has one account per id. It is assigned to the lowest person number among those who
    register, and the enrollments of all the others are attached to that account.
    """
    current_ids = get_all_campus_ids(identities.filter(is_current())).distinct()
    shared_ids = (
        current_ids.groupBy("campus_id")
        .agg(count("*").alias("holders"), F.min("pidm").alias("lowest_pidm"))
        .filter(col("holders") > 1)
    )
    return lookup(current_ids, shared_ids, ["campus_id"])


def find_sections_without_teacher(
    offerings: DataFrame, extract: DataFrame
) -> DataFrame:
    """Return offered sections with no active teacher in the import, with active student counts.

    Sections are identified from teacher rows alone, so students are counted only for those sections.
    """
    join_keys = ["term_code", "section_id"]
    active_enrollments = extract.filter(is_active())
    with_teacher = active_enrollments.filter(
        (col("role") == "teacher") & col("user_id").isNotNull()
    ).select(*join_keys)
    offered_sections = offerings.withColumnRenamed("term_id", "term_code")
    without_teacher = materialize(
        anti_join(
            offered_sections.select(*join_keys, "course_id", "short_name"), with_teacher
        )
    )
    student_counts = (
        lookup(
            active_enrollments.filter(col("role") == "student"),
            without_teacher,
            join_keys,
            "left_semi",
        )
        .select(*join_keys, "user_id")
        .distinct()
        .groupBy(*join_keys)
        .agg(count("*").alias("students"))
    )
    return without_teacher.join(student_counts, join_keys, "left").fillna(
        0, ["students"]
    )


def find_batch_deletions(
    current_enrollments: DataFrame, extract: DataFrame
) -> DataFrame:
    """Count, per LMS section, the enrollments that a batch upload would delete by omitting them."""
    keyed_enrollments = with_import_keys(
        current_enrollments.withColumnRenamed("section_id", "lms_section_id")
    )
    section_keys = ["term", "lms_section_id", "crn"]
    return (
        flag_present(keyed_enrollments, extract.select(*ENROLLMENT_KEY), "listed")
        .groupBy(*section_keys, "enrollment_id")
        .agg(F.max("listed").alias("listed"))
        .groupBy(*section_keys)
        .agg(count("*").alias("enrolled"), count_if(~col("listed")).alias("omitted"))
        .filter(col("omitted") > 0)
        .withColumn("emptied", col("omitted") == col("enrolled"))
        .withColumnRenamed("lms_section_id", "section_id")
    )
