"""Column functions for cleaning and comparing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, lit, nullif, regexp_extract

from rosterbridge.functions.columns import ColumnOrName, column, fill_null

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace and replace null with an empty string."""
    return fill_null(strip(text), "")


def has_text(text: ColumnOrName) -> Column:
    """Test for a non-null, non-empty string. Never null; supports Parquet predicate pushdown."""
    text = column(text)
    return text.isNotNull() & (text != "")


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, matching how the registrar's database stores them."""
    return nullif(column(text), lit(""))


def concat_skip_nulls(*cols: ColumnOrName) -> Column:
    """Concatenate columns, skipping nulls; ``concat`` returns null if any input is null."""
    return concat_ws("", *cols)


def parse_integer_id(value: ColumnOrName) -> Column:
    """Parse an id as a bigint, so that ``12``, ``012`` and a spreadsheet's ``12.0`` are equal.

    Returns null for any other text and for numbers that overflow 64 bits.
    """
    digits = regexp_extract(column(value).cast("string"), r"\A([0-9]++)(?:\.0++)?\z", 1)
    return digits.try_cast("bigint")
