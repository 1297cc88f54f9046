"""Map between registrar person numbers (``pidm``) and the campus ids used by the LMS."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterbridge.functions.people import is_placeholder
from rosterbridge.functions.text import has_text, strip


def is_current() -> Column:
    """Check whether an identity row is current rather than a historical id or name."""
    return ~has_text("change_ind")


def has_both_names() -> Column:
    return has_text("first_name") & has_text("last_name")


def has_usable_name() -> Column:
    """Check whether an identity has the non-placeholder first and last names an account needs."""
    return (
        has_both_names() & ~is_placeholder("first_name") & ~is_placeholder("last_name")
    )


def get_all_campus_ids(identities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(pidm, campus_id, *extra_cols)`` with ids trimmed, dropping rows with a blank id."""
    campus_ids = identities.select(
        "pidm", strip("campus_id").alias("campus_id"), *extra_cols
    )
    return campus_ids.filter(has_text("campus_id"))


def person_numbers(identities: DataFrame) -> DataFrame:
    """Return ``(sis_user_id, pidm)`` with the minimum ``pidm`` for each current campus id."""
    return (
        identities.filter(is_current() & has_text("campus_id"))
        .groupBy(col("campus_id").alias("sis_user_id"))
        .agg(F.min("pidm").alias("pidm"))
    )


def get_current_campus_ids(identities: DataFrame) -> DataFrame:
    """Return ``(pidm, campus_id)`` with the minimum current campus id for each person."""
    return (
        identities.filter(is_current() & has_text("campus_id"))
        .groupBy("pidm")
        .agg(F.min("campus_id").alias("campus_id"))
    )
