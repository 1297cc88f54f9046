"""Parse JSON from string columns whose content may be truncated or not JSON at all."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    sha2,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from rosterbridge.functions.columns import ColumnOrName, column, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TAG = "s"
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless it is a single well-formed JSON value
    matching that schema. A type mismatch in a struct field nulls only that field.

    ``from_json`` alone ignores content after the first value and accepts an object as a
    single-element array. Wrapping the text in an envelope that must parse intact rejects both.
    The envelope's last key is a hash of the text, so the input cannot forge its ending.
    """
    checksum = sha2(text, 256)
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"'), checksum, lit('":[]}')),
        f"map<string,array<{data_type}>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["values"]
        is_intact = map_keys(parsed) == array(lit("values"), checksum)
        return when(is_intact & (size(values) == 1), get(values, 0))

    return evaluate_once(envelope, extract_single_value)


def tag_json_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string and key with a tag, so that value types survive parsing.

    Parsing as ``string`` accepts any value, even among mixed types, but makes 3 and "3"
    indistinguishable. The tag distinguishes them. The variant type would too, but it rejects
    objects with duplicate keys.
    """
    return regexp_replace(text, f'"{_STRING_CONTENT}"', f'"{_TAG}$1"')


def get_tagged_field(text: ColumnOrName, path: list[str], data_type: str) -> Column:
    """Extract the field at ``path``, with its strings and keys tagged by ``tag_json_strings``."""
    for name in reversed(path):
        data_type = f"struct<{_TAG}{name}:{data_type}>"
    value = from_json(tag_json_strings(text), data_type)
    for name in path:
        value = value[_TAG + name]
    return value


def json_value_type(value: ColumnOrName) -> Column:
    """Return a tagged value's JSON type: ``string``, ``object``, ``array``, ``boolean``, ``null``
    or ``number``."""
    first_char = left(value, lit(1))
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def untag_value(value: ColumnOrName) -> Column:
    """Remove tags, returning plain text for a string or key and JSON for any other value."""
    as_json = regexp_replace(value, f'"{_TAG}{_STRING_CONTENT}"', '"$1"')
    return when(column(value).startswith(_TAG), substr(value, lit(2))).otherwise(
        as_json
    )


def parse_object_members(tagged_object: Column) -> Column:
    """Parse an object into ``array<struct<name, value>>``, leaving the values tagged.

    For duplicate keys, the last occurrence is kept.
    """

    def deduplicate_keys(entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(entries, index + 2, size(entries)).key, entry.key
            )

        has_duplicates = size(array_distinct(entries.key)) < size(entries)
        return when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)

    return transform(
        evaluate_once(
            map_entries(from_json(tagged_object, "map<string,string>")),
            deduplicate_keys,
        ),
        lambda entry: struct(
            untag_value(entry.key).alias("name"), entry.value.alias("value")
        ),
    )


def members_to_json(fields: Column) -> Column:
    """Serialize fields from ``parse_object_members`` as a JSON object."""

    def to_json_literal(text: Column) -> Column:
        return btrim(to_json(array(text)), lit("[]"))

    def serialize_member(field: Column) -> Column:
        untagged = untag_value(field["value"])
        value = when(
            json_value_type(field["value"]).isin("string", "null"),
            to_json_literal(untagged),
        )
        return concat(
            to_json_literal(field["name"]), lit(":"), value.otherwise(untagged)
        )

    return concat(
        lit("{"), array_join(transform(fields, serialize_member), ","), lit("}")
    )
