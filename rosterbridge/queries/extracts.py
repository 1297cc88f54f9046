"""Registrar extracts and the import tables derived from them, optionally filtered by term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.operators.reshape import with_counts
from rosterbridge.plans import extracts, imports
from rosterbridge.settings import Settings


def students_extract(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return registered students with a generated email address and full-time status."""
    return Campus.open(spark, source, terms, settings).students_extract


def courses_extract(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return offered sections with LMS ids, catalog title, sub-account, format and dates."""
    return Campus.open(spark, source, terms, settings).courses_extract


def enrollments_extract(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return students and primary teachers by section, with their target LMS status."""
    return Campus.open(spark, source, terms).enrollments_extract


def input_checks(spark: SparkSession, source: Source, terms: Terms = None) -> DataFrame:
    """Count rows in each term's three extracts; terms without students cannot be provisioned."""
    campus = Campus.open(spark, source, terms)
    row_counts = with_counts(
        campus.registrar_terms,
        "term_code",
        student_rows=campus.students_extract,
        course_rows=campus.courses_extract.withColumnRenamed("term_id", "term_code"),
    )
    enrollment_count_expr = F.sum("copies").alias("enrollment_rows")
    enrollment_counts = campus.weighted_enrollments.groupBy("term_code").agg(
        enrollment_count_expr
    )
    row_counts = row_counts.join(enrollment_counts, "term_code", "left").fillna(
        0, ["enrollment_rows"]
    )
    return row_counts.withColumn("can_provision", col("student_rows") > 0)


def catalog_as_of(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return each section's effective catalog title as of its term."""
    campus = Campus.open(spark, source, terms)
    sections = campus["class_sections"].select(
        *extracts.SECTION_KEY, *extracts.COURSE_KEY
    )
    sections_with_titles = extracts.with_catalog_titles(
        sections, campus["catalog_versions"]
    )
    return sections_with_titles.select(*sections.columns, "eff_term", "title")


def section_accounts(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Look up each section's sub-account and delivery format in the configured code mappings."""
    campus = Campus.open(spark, source, terms, settings)
    return extracts.section_accounts(campus["class_sections"], campus.settings)


def users_import(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return students who need an LMS account, cleaned and deduplicated per term."""
    return Campus.open(spark, source, terms, settings).users_import


def courses_import(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return courses that do not yet exist in the LMS for their term."""
    return Campus.open(spark, source, terms, settings).courses_import


def sections_import(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return the sections of courses that do not yet exist in the LMS."""
    return Campus.open(spark, source, terms).sections_import


def enrollments_import(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Return all enrollments, deduplicated by section, person and role."""
    return Campus.open(spark, source, terms).enrollments_import


def new_only_counts(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Count the users and courses excluded from an import because they already exist in the LMS."""
    campus = Campus.open(spark, source, terms)
    return imports.count_new_and_existing(
        campus.students_extract,
        campus.known_user_ids,
        campus.offerings,
        campus.known_course_ids,
    )


def enrollment_role_counts(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Count enrollment import rows by role, along with the duplicates and conflicts resolved."""
    return imports.count_by_role(Campus.open(spark, source, terms).weighted_enrollments)
