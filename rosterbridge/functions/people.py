"""Column expressions for person names, email addresses and logins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, lit, lower, replace, substring, when

from rosterbridge.functions.columns import ColumnOrName, column
from rosterbridge.functions.text import clean_text, has_text, concat_skip_nulls, strip

# Matches the marker that registrar staff put on records that must not get an account.
PLACEHOLDER_PATTERN = "%do%not%use%"


def is_placeholder(name: ColumnOrName) -> Column:
    """Return whether a name is a "do not use" placeholder, ignoring case and spacing."""
    lowercase_name = lower(name)
    # The substring check short-circuits the much slower LIKE match for nearly all names.
    return lowercase_name.contains("use") & lowercase_name.like(PLACEHOLDER_PATTERN)


def student_email(
    first_name: ColumnOrName, last_name: ColumnOrName, domain: str
) -> Column:
    """Build a student's email address, e.g. ``akingnoel1@domain`` for Ada King-Noel."""
    initial = lower(substring(first_name, 1, 1))
    surname = lower(replace(last_name, lit("-")))
    return concat_skip_nulls(initial, surname, lit(f"1@{domain}"))


def login_id(email: ColumnOrName, user_id: ColumnOrName) -> Column:
    """Return the lowercased email address, falling back to the user id if there is none."""
    return when(has_text(email), lower(email)).otherwise(column(user_id))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Format a name as ``First Last``, omitting the space if either part is missing."""
    return strip(concat_ws(" ", clean_text(first_name), clean_text(last_name)))


def sortable_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Format a name as ``Last, First``, trimming leading and trailing commas and spaces."""
    return btrim(concat_skip_nulls(last_name, lit(", "), first_name), lit(", "))
