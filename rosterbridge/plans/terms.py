"""Map registrar term codes to LMS terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by

from rosterbridge.actions import collect_per_term
from rosterbridge.functions.columns import map_lookup
from rosterbridge.operators.reshape import union_by_name


def active_terms(lms_terms: DataFrame) -> DataFrame:
    return lms_terms.filter(col("workflow_state") == "active")


def _coded(active_lms_terms: DataFrame) -> DataFrame:
    return active_lms_terms.filter(col("sis_term_id").isNotNull()).select(
        col("sis_term_id").alias("term_code"), "id", "name"
    )


def get_term_ids(active_lms_terms: DataFrame) -> dict[str, int]:
    """Map each term code to its LMS id, using the oldest term (lowest id) for duplicate codes."""
    term_ids: dict[str, int] = {}
    for code, term_id in sorted(
        collect_per_term(_coded(active_lms_terms).select("term_code", "id"))
    ):
        term_ids.setdefault(code, term_id)
    return term_ids


def registrar_terms(registrations: DataFrame, class_sections: DataFrame) -> DataFrame:
    """Return the distinct ``term_code`` values across registrations and class sections."""
    return (
        registrations.select("term_code")
        .union(class_sections.select("term_code"))
        .distinct()
    )


def resolve(registrar_term_codes: DataFrame, active_lms_terms: DataFrame) -> DataFrame:
    """Return every term code from either system with its LMS term and candidate count."""
    return (
        union_by_name([_coded(active_lms_terms), registrar_term_codes])
        .groupBy("term_code")
        .agg(
            F.min("id").alias("lms_term_id"),
            min_by("name", "id").alias("term_name"),
            count("id").alias("candidates"),
            F.max(isnull("id")).alias("in_registrar"),
        )
    )


def term_courses(lms_courses: DataFrame, term_ids: Mapping[str, int]) -> DataFrame:
    """Filter LMS courses to the given term ids and add the matching ``term_code``.

    The ids are passed as literals instead of joined so the filter is pushed down to the scan.
    """
    term_id = col("enrollment_term_id")
    term_code = map_lookup(
        term_id, {lms_id: code for code, lms_id in term_ids.items()}, "string"
    )
    return lms_courses.filter(term_id.isin(list(term_ids.values()))).select(
        term_code.alias("term_code"), "*"
    )
