"""Parse CSV stored as one string per file. Spark's CSV reader takes paths, not columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from rosterbridge.functions.columns import ColumnOrName

# A cell is quoted only if it starts with a quote; an unclosed quote runs to the end of the text.
# Every quantifier is possessive, so matching takes linear time and long cells cannot overflow
# the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into raw records, dropping the BOM, line endings and empty lines."""
    return regexp_extract_all(regexp_replace(text, "\\A\ufeff", ""), lit(_RECORD), 0)


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def cell_value(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    quoted_text = regexp_extract(cell, rf'\A"({_QUOTED_TEXT})', 1)
    trailing_text = regexp_replace(cell, rf'\A"{_QUOTED_TEXT}"?', "")
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return when(cell.startswith('"'), unquoted).otherwise(cell)
