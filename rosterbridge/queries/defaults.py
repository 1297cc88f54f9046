"""Default terms and dates for queries, as of 6 July 2026.

The values are fixed so query results are reproducible regardless of the run date. Jobs and the
CLI take their terms and dates as arguments.
"""

from datetime import UTC, date, datetime

DEFAULT_NOW = datetime(2026, 7, 6, tzinfo=UTC)
BRIEFING_DATE = date(2026, 7, 7)

PROVISIONED_TERM = "202620"
CLOSING_TERM = "202630"
CLOSING_AT = "2026-08-07T17:00:00Z"
COMING_TERM = "202610"
