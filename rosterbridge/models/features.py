"""Section features that are available before registration opens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, rint, substring

from rosterbridge.functions.codes import delivery_format
from rosterbridge.functions.columns import fill_null
from rosterbridge.plans.extracts import SECTION_KEY
from rosterbridge.settings import Settings

# A power of two, so the resulting sums can be re-aggregated as doubles without rounding error.
_FIXED_POINT_SCALE = 2**20


def deterministic_sum(value: Column) -> Column:
    """Sum values using fixed-point arithmetic, so the result is independent of row order."""
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def get_section_attributes(class_sections: DataFrame, settings: Settings) -> DataFrame:
    """Return distinct sections with string attributes. Missing codes form their own category."""
    subject = fill_null("subj_code", "")
    course_number = fill_null("crse_numb", "")
    return class_sections.select(
        *SECTION_KEY,
        subject.alias("subject"),
        concat_ws(" ", subject, course_number).alias("course"),
        # The hundreds digit of a course number is its year of study.
        substring(course_number, 1, 1).alias("level"),
        delivery_format("seq_numb", settings.format_sequences).alias("format"),
        fill_null("ssts_code", "").alias("status"),
    ).distinct()
