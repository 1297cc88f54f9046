"""Date and academic term expressions. No result depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    unix_micros,
    when,
    year,
)

from rosterbridge.functions.columns import ColumnOrName, column
from rosterbridge.functions.text import concat_skip_nulls

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO 8601 extended format: a date, optionally followed by a time and an offset.
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_TIME = rf"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.[0-9]{{1,6}})?)?)?"
_OFFSET = rf"(?:Z|[+-]{_HOUR}:?{_MINUTE_OR_SECOND})"
ISO_TIMESTAMP = (
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME}{_OFFSET}?)?\z"
)

# Term code suffixes by season.
FALL, SPRING, SUMMER = "10", "20", "30"


def parse_local_date(iso_text: ColumnOrName) -> Column:
    """Parse the local date from an ISO timestamp; null if invalid.

    A class at ``2026-07-07T23:30-06:00`` starts on the 7th in local time, so the
    value is never converted to UTC.
    """
    text = column(iso_text)
    return when(text.rlike(ISO_TIMESTAMP), substring(text, 1, 10).try_cast("date"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))


def format_date_with_time(local_ts: ColumnOrName, time_suffix: str) -> Column:
    """Format the date as ``yyyy-MM-dd`` plus ``time_suffix``; null yields only the suffix."""
    return concat_skip_nulls(
        column(local_ts).cast("date").cast("string"), lit(time_suffix)
    )


def calendar_term(date_col: ColumnOrName) -> Column:
    """Return the term code for a date: spring starts in January, summer in May and fall
    in August."""
    month = F.month(date_col)
    season = when(month <= 4, SPRING).when(month <= 7, SUMMER).otherwise(FALL)
    return concat(year(date_col).cast("string"), season)
