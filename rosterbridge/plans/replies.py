"""Flatten and profile LMS replies without a predefined schema, so that new fields are detected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    isnull,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from rosterbridge.functions.columns import evaluate_once
from rosterbridge.functions.json_text import (
    parse_json_strict,
    parse_object_members,
    tag_json_strings,
    json_value_type,
)
from rosterbridge.operators.joins import lookup
from rosterbridge.plans import landed

REPLY_KINDS = (
    landed.USERS_PAGE,
    landed.IMPORT_POLL,
    landed.COURSE_REPLY,
    landed.SECTION_REPLY,
)


def _is_object(value: Column) -> Column:
    return json_value_type(value) == "object"


def _extract_objects(body: Column) -> Column:
    array_objects = F.filter(from_json(body, "array<string>"), _is_object)
    return when(_is_object(body), array(body)).when(
        json_value_type(body) == "array", array_objects
    )


def _flatten_object(record: Column) -> Column:
    """Flatten a JSON object into name/value structs, using dotted paths for nested fields."""

    def expand_field(field: Column) -> Column:
        nested_fields = transform(
            parse_object_members(field["value"]),
            lambda child: child.withField(
                "name", concat_ws(".", field["name"], child["name"])
            ),
        )
        return when(_is_object(field["value"]), nested_fields).otherwise(array(field))

    def flatten_one_level(fields: Column, _: Column) -> Column:
        is_nested = exists(fields, lambda field: _is_object(field["value"]))
        return when(is_nested, flatten(transform(fields, expand_field))).otherwise(
            fields
        )

    root = array(struct(lit(None), record)).cast(
        "array<struct<name:string,value:string>>"
    )
    # The number of opening braces is an upper bound on the nesting depth.
    levels = sequence(lit(1), regexp_count(record, lit(r"\{")))
    return aggregate(levels, root, flatten_one_level)


def parse_records(files: DataFrame) -> DataFrame:
    """Return one row per record with flattened ``fields``, and one with null for each unreadable file.

    A JSON object body yields one record. A JSON array body yields one record per object element.
    """
    objects = evaluate_once(
        parse_json_strict(tag_json_strings("body"), "string"), _extract_objects
    )
    record = explode(coalesce(objects, array(lit(None))))
    return (
        files.withColumn("record", record)
        .withColumn("fields", _flatten_object(col("record")))
        .drop("body", "record")
    )


def find_unreadable_files(records: DataFrame) -> DataFrame:
    """Return files whose body is not a well-formed JSON object or array."""
    return records.filter(isnull("fields")).drop("fields")


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records by reply kind, field and value type, with first and last seen timestamps."""
    valid_records = records.filter(col("fields").isNotNull())
    field_types = transform(
        "fields", lambda field: struct(field["name"], json_value_type(field["value"]))
    )
    seen_at_aggs = [
        F.min("landed_at").alias("first_seen_at"),
        F.max("landed_at").alias("last_seen_at"),
    ]
    field_stats = (
        valid_records.select(
            "*", inline(array_distinct(field_types)).alias("field", "value_type")
        )
        .groupBy("kind", "field", "value_type")
        .agg(count("*").alias("records"), *seen_at_aggs)
    )
    totals = valid_records.groupBy("kind").agg(count("*").alias("kind_records"))
    return lookup(field_stats, totals, ["kind"]).select(
        "kind",
        "field",
        "value_type",
        "records",
        "kind_records",
        "first_seen_at",
        "last_seen_at",
    )
