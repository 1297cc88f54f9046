"""Readers for raw landed files: LMS listing pages and sheets submitted by staff."""

from __future__ import annotations

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.ranking import number_rows
from rosterbridge.operators.reshape import quoted
from rosterbridge.plans.landed import USERS_PAGE
from rosterbridge.sources.schemas import LMS_TABLES, widen_schema

# The term listing is the only one that wraps each page's array in an object, under this key.
TERMS_ENVELOPE = "enrollment_terms"


def read_listing_pages(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the JSON pages of an LMS listing, one per file under ``path``, as table ``name``.

    Each page is an array of objects; a listing saved as a single array counts as one page.
    A malformed page fails the job, so that an incomplete listing is not mistaken for a full one.
    Fields outside the declared schema are discovered by a schema inference pass and preserved.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST")
    declared = StructType.fromDDL(LMS_TABLES[name])
    inferred = reader.json(path).schema
    if name != "lms_terms":
        return reader.schema(widen_schema(declared, inferred)).json(path)
    schema = widen_schema(
        declared, StructType([f for f in inferred if f.name != TERMS_ENVELOPE])
    )
    envelope = widen_schema(
        StructType().add(TERMS_ENVELOPE, ArrayType(schema)), inferred
    )[TERMS_ENVELOPE]
    schema = envelope.dataType.elementType
    raw_df = reader.schema(StructType([*schema, envelope])).json(path)
    top_level_term = when(
        col("id").isNotNull(), array(struct(*map(quoted, schema.names)))
    )
    missing_terms_error = raise_error(
        lit(f"A page of terms has no {TERMS_ENVELOPE} array")
    )
    return raw_df.select(
        inline(coalesce(TERMS_ENVELOPE, top_level_term, missing_terms_error))
    )


def read_as_user_fetch(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON pages under ``path`` as ``landed_files`` rows for one user listing fetch."""
    pages = read_as_landed(spark, [path], USERS_PAGE)
    return pages.withColumns(
        {"subject": lit(path), "http_status": lit(HTTPStatus.OK.value)}
    )


def read_as_landed(spark: SparkSession, paths: Sequence[str], kind: str) -> DataFrame:
    """Read UTF-8 files as ``landed_files`` rows, numbered by modification time and then path."""

    def normalize_uri(uri_col: str) -> Column:
        return regexp_replace(uri_col, ":/+", ":/").alias("location")

    scan = spark.read.format("binaryFile").load(list(paths))
    contents = scan.select(
        normalize_uri("_metadata.file_path"), "modificationTime", "content"
    )
    # The scan skips empty files, but they still need to be reported.
    all_paths = spark.createDataFrame(scan.inputFiles(), "string").select(
        normalize_uri("value")
    )
    file_name = replace(substring_index("location", "/", -1), lit("+"), lit("%2B"))
    files = all_paths.join(contents, "location", "left").select(
        lit(kind).alias("kind"),
        lit(None).cast("string").alias("term_code"),
        url_decode(file_name).alias("subject"),
        coalesce("modificationTime", current_timestamp()).alias("landed_at"),
        lit(None).cast("int").alias("http_status"),
        fill_null(make_valid_utf8(col("content").cast("string")), "").alias("body"),
        "location",
    )
    numbered_files = number_rows(
        files, [], ["landed_at", "location"], "file_id", "files"
    )
    return numbered_files.drop("location", "files")
