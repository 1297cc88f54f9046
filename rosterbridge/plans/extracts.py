"""Extract students, courses and enrollments from the registrar's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rosterbridge.functions.codes import (
    delivery_format,
    is_offered,
    is_registered,
    lms_status,
    section_import_id,
    sub_account,
)
from rosterbridge.functions.columns import ColumnOrName
from rosterbridge.functions.dates import format_date_with_time
from rosterbridge.functions.people import student_email
from rosterbridge.functions.text import empty_as_null, has_text, concat_skip_nulls
from rosterbridge.operators.asof import join_as_of
from rosterbridge.operators.joins import lookup, semi_join
from rosterbridge.plans.identities import has_usable_name, is_current
from rosterbridge.settings import Settings

FULL_TIME_CREDITS = 12
# Times of day appended to a section's start and end dates.
OPENING_TIME = "T08:00:00Z"
CLOSING_TIME = "T23:59:00Z"

SECTION_KEY = ["term_code", "crn"]
SEAT_KEY = [*SECTION_KEY, "pidm"]
COURSE_KEY = ["subj_code", "crse_numb"]
ENROLLMENT_KEY = ["term_code", "section_id", "user_id", "role"]


def _get_counted_status_codes(status_codes: DataFrame) -> DataFrame:
    counted_codes = status_codes.filter(
        (col("incl_sect_enrl") == "Y") & has_text("code")
    )
    return counted_codes.select(col("code").alias("rsts_code"))


def filter_counted_registrations(
    registrations: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Keep registrations whose status counts towards a section's enrollment."""
    return registrations.join(
        _get_counted_status_codes(status_codes), "rsts_code", "left_semi"
    )


def term_registrants(registrations: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return distinct ``(pidm, term_code)`` pairs for counted registrations.

    Other registrations get a null ``pidm``, which never matches in a join but preserves every term.
    """
    codes = _get_counted_status_codes(status_codes).withColumn("counted", lit(True))
    pidm = when(col("counted"), col("pidm")).alias("pidm")
    return (
        registrations.join(codes, "rsts_code", "left")
        .select(pidm, "term_code")
        .distinct()
    )


def terms_with_students(
    registrations: DataFrame,
    identities: DataFrame,
    status_codes: DataFrame,
    registrants: DataFrame | None = None,
) -> DataFrame:
    """Return the ``term_code`` values in ``students`` without the full extract's cost."""
    people = identities.filter(is_current() & has_usable_name()).select("pidm")
    if registrants is None:
        registrants = filter_counted_registrations(registrations, status_codes)
    return semi_join(registrants, people).select("term_code").distinct()


def students(
    registrations: DataFrame,
    identities: DataFrame,
    status_codes: DataFrame,
    email_domain: str,
    registrants: DataFrame | None = None,
) -> DataFrame:
    """Return registered students, one row per term and distinct current identity.

    The registrar's full-time rule counts a student's credits once per current identity row.
    Pre-aggregating credits per person and multiplying by the row count gives the same total,
    and only the sums are shuffled.

    If materialized ``term_registrants`` are passed, registrations are read only for that rule.
    """
    credit_totals = (
        filter_counted_registrations(registrations, status_codes)
        .groupBy("pidm", "term_code")
        .agg(F.sum("credit_hr").alias("credits"))
    )
    if registrants is not None:
        # Spark prunes this outer join and the registrations scan unless ft_pt_status is selected.
        credit_totals = registrants.join(credit_totals, ["pidm", "term_code"], "left")
    valid_identities = identities.filter(is_current() & has_usable_name()).select(
        "pidm",
        empty_as_null("campus_id").alias("student_id"),
        "first_name",
        empty_as_null("mi").alias("middle_name"),
        "last_name",
    )
    people = valid_identities.distinct().withColumn(
        "email", student_email("first_name", "last_name", email_domain)
    )
    identity_counts = valid_identities.groupBy("pidm").agg(
        count("*").alias("identity_rows")
    )
    # Use an outer join so Spark can prune it when the caller does not select ft_pt_status.
    people = lookup(people, identity_counts, ["pidm"], "left")
    is_full_time = col("credits") * col("identity_rows") >= FULL_TIME_CREDITS
    return lookup(credit_totals, people, ["pidm"]).select(
        col("pidm").alias("integration_id"),
        "term_code",
        "student_id",
        "first_name",
        "middle_name",
        "last_name",
        "email",
        when(is_full_time, "F").otherwise("P").alias("ft_pt_status"),
    )


def with_catalog_titles(sections: DataFrame, catalog_versions: DataFrame) -> DataFrame:
    """Deduplicate sections and join the catalog ``eff_term`` and ``title`` as of their term.

    Titles tied on their effective term all match. Sections with no catalog version are dropped.
    """
    titles = (
        catalog_versions.filter(has_text("subj_code") & has_text("crse_numb"))
        .select(*COURSE_KEY, "eff_term", empty_as_null("title").alias("title"))
        .distinct()
    )
    return join_as_of(sections.distinct(), titles, COURSE_KEY, "term_code", "eff_term")


def deduplicate_catalog_titles(catalog_versions: DataFrame) -> DataFrame:
    """Keep the minimum title per course and effective term to prevent join fan-out on ties."""
    versions = catalog_versions.groupBy(*COURSE_KEY, "eff_term")
    return versions.agg(F.min(empty_as_null("title")).alias("title"))


def with_account_and_format(class_sections: DataFrame, settings: Settings) -> DataFrame:
    """Add each section's LMS sub-account and delivery format."""
    return class_sections.withColumns(
        {
            "account_id": sub_account("subj_code", settings.account_subjects),
            "course_format": delivery_format("seq_numb", settings.format_sequences),
        }
    )


def section_accounts(class_sections: DataFrame, settings: Settings) -> DataFrame:
    """Return distinct sections with their sub-account and delivery format."""
    enriched = with_account_and_format(class_sections, settings)
    return enriched.select(*SECTION_KEY, "account_id", "course_format").distinct()


def courses(
    class_sections: DataFrame, catalog_versions: DataFrame, settings: Settings
) -> DataFrame:
    """Return offered sections with their LMS ids. Each section becomes a separate LMS course."""
    offered = class_sections.filter(is_offered()).drop("ssts_code")
    enriched = with_account_and_format(
        with_catalog_titles(offered, catalog_versions), settings
    )
    space = lit(" ")
    return enriched.select(
        concat_skip_nulls("term_code", *COURSE_KEY, "seq_numb", "crn").alias(
            "course_id"
        ),
        section_import_id().alias("section_id"),
        concat_skip_nulls("subj_code", space, "crse_numb", space, "seq_numb").alias(
            "short_name"
        ),
        col("title").alias("long_name"),
        col("term_code").alias("term_id"),
        "account_id",
        lit("active").alias("status"),
        section_import_id().alias("integration_id"),
        col("course_format").alias("format"),
        format_date_with_time("ptrm_start_date", OPENING_TIME).alias("start_date"),
        format_date_with_time("ptrm_end_date", CLOSING_TIME).alias("end_date"),
    )


def _get_current_user_ids(identities: DataFrame) -> DataFrame:
    current = identities.filter(is_current())
    return current.select("pidm", empty_as_null("campus_id").alias("user_id"))


def _get_student_enrollments(
    registrations: DataFrame, status_codes: DataFrame
) -> DataFrame:
    return filter_counted_registrations(registrations, status_codes).select(
        *SECTION_KEY,
        "pidm",
        lit("student").alias("role"),
        is_registered().alias("active"),
    )


def _get_teacher_enrollments(
    teaching_assignments: DataFrame, sections: DataFrame
) -> DataFrame:
    is_primary = ~has_text("primary_ind") | (col("primary_ind") == "Y")
    teachers = teaching_assignments.filter(is_primary).select(
        *SECTION_KEY, "pidm", lit("teacher").alias("role")
    )
    return lookup(teachers, sections, SECTION_KEY)


def _get_section_states(class_sections: DataFrame) -> DataFrame:
    return class_sections.select(*SECTION_KEY, is_offered().alias("active"))


def _enrollment_columns() -> list[ColumnOrName]:
    section_id = section_import_id()
    status = lms_status("active")
    return [
        "term_code",
        section_id.alias("section_id"),
        "user_id",
        "role",
        status.alias("status"),
    ]


def enrollments(
    registrations: DataFrame,
    identities: DataFrame,
    status_codes: DataFrame,
    class_sections: DataFrame,
    teaching_assignments: DataFrame,
) -> DataFrame:
    """Return student and primary teacher enrollments by section, including source duplicates."""
    members = _get_student_enrollments(registrations, status_codes).unionByName(
        _get_teacher_enrollments(
            teaching_assignments, _get_section_states(class_sections)
        )
    )
    return lookup(members, _get_current_user_ids(identities), ["pidm"]).select(
        *_enrollment_columns()
    )


def weighted_enrollments(
    registrations: DataFrame,
    identities: DataFrame,
    status_codes: DataFrame,
    class_sections: DataFrame,
    teaching_assignments: DataFrame,
) -> DataFrame:
    """Return ``enrollments`` for downstream aggregation, with each row weighted by ``copies``.

    Duplicate people and sections are pre-aggregated into counts, so duplicates on both sides
    of a join multiply the weights instead of causing row fan-out.
    """
    user_counts = (
        _get_current_user_ids(identities)
        .groupBy("pidm", "user_id")
        .agg(count("*").alias("people"))
    )
    section_counts = (
        _get_section_states(class_sections)
        .groupBy(*SECTION_KEY, "active")
        .agg(count("*").alias("places"))
    )
    members = (
        _get_student_enrollments(registrations, status_codes)
        .withColumn("places", lit(1))
        .unionByName(_get_teacher_enrollments(teaching_assignments, section_counts))
    )
    weight = col("places") * col("people")
    return lookup(members, user_counts, ["pidm"]).select(
        *_enrollment_columns(), weight.alias("copies")
    )
