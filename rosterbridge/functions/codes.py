"""Map registrar codes and section ids to their LMS equivalents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split, struct, substr, substring, when

from rosterbridge.functions.columns import ColumnOrName, column, map_lookup, fill_null
from rosterbridge.functions.text import concat_skip_nulls
from rosterbridge.settings import (
    ACCOUNT_SUBJECTS,
    DEFAULT_FORMAT,
    FORMAT_SEQUENCES,
    ROOT_ACCOUNT,
    CodeMap,
)

# Status codes for active registrations and for offered sections.
REGISTERED_CODES = ("RE", "RW")
OFFERED_CODE = "A"

# Section import ids: term code and CRN concatenated, or the legacy "term:crn[:suffix]" format.
TERM_CODE_LENGTH = 6
CANONICAL_SECTION_ID = r"\A\p{Nd}{6}[\p{L}\p{Nd}_]++\z"
LEGACY_SECTION_ID = r"\A[^:]*+(?::[^:]*+){1,2}\z"


def is_registered(rsts_code: ColumnOrName = "rsts_code") -> Column:
    """Return whether a registration status counts as registered; false for null."""
    code = column(rsts_code)
    return code.isNotNull() & code.isin(*REGISTERED_CODES)


def is_offered(ssts_code: ColumnOrName = "ssts_code") -> Column:
    """Return whether a section status is active; false for null."""
    return column(ssts_code).eqNullSafe(OFFERED_CODE)


def lms_status(active: ColumnOrName) -> Column:
    """Map a boolean to an import row's status: ``active`` or ``deleted``."""
    return when(column(active), "active").otherwise("deleted")


def is_active(status: ColumnOrName = "status") -> Column:
    """Return whether an import row's status is ``active``."""
    return column(status) == "active"


def _map_code_to_group(code: ColumnOrName, groups: CodeMap, default: str) -> Column:
    """Return the name of the first group that contains the exact code, or ``default``."""
    group_by_code = {
        key: name for name, codes in reversed(groups.items()) for key in codes
    }
    return fill_null(map_lookup(code, group_by_code, "string"), default)


def sub_account(
    subj_code: ColumnOrName, accounts: CodeMap = ACCOUNT_SUBJECTS
) -> Column:
    """Map a subject code to its LMS sub-account, defaulting to the root account."""
    return _map_code_to_group(subj_code, accounts, ROOT_ACCOUNT)


def delivery_format(
    seq_numb: ColumnOrName, formats: CodeMap = FORMAT_SEQUENCES
) -> Column:
    """Map a sequence code to its delivery format, defaulting to on campus."""
    return _map_code_to_group(seq_numb, formats, DEFAULT_FORMAT)


def section_import_id(
    term: ColumnOrName = "term_code", crn: ColumnOrName = "crn"
) -> Column:
    """Build a section's import id from its term code and CRN."""
    return concat_skip_nulls(term, crn)


def parse_section_id(sis_section_id: ColumnOrName) -> Column:
    """Parse a section import id into ``struct<id_form, term, crn>``.

    ``id_form`` is ``canonical``, ``legacy`` or ``unparsable``; the last has a null term and crn.
    """
    text = column(sis_section_id)
    parts = split(text, ":")
    null_string = lit(None).cast("string")

    def to_struct(id_form: str, term: Column, crn: Column) -> Column:
        return struct(
            lit(id_form).alias("id_form"), term.alias("term"), crn.alias("crn")
        )

    prefix = substring(text, 1, TERM_CODE_LENGTH)
    suffix = substr(text, lit(TERM_CODE_LENGTH + 1))
    return (
        when(text.rlike(CANONICAL_SECTION_ID), to_struct("canonical", prefix, suffix))
        .when(
            text.rlike(LEGACY_SECTION_ID),
            to_struct("legacy", get(parts, 0), get(parts, 1)),
        )
        .otherwise(to_struct("unparsable", null_string, null_string))
    )
