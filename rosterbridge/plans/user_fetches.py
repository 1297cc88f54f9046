"""Validate, parse and compare paginated fetches of the LMS user listing.

Fetches with an invalid page are never used: that page's users would be treated as new and resent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    forall,
    from_json,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.dates import MICROS_PER_DAY
from rosterbridge.functions.json_text import (
    parse_object_members,
    members_to_json,
    tag_json_strings,
)
from rosterbridge.plans.landed import (
    USERS_PAGE,
    is_ok,
    filter_by_kind,
    parse_reply_json,
)
from rosterbridge.sources.schemas import USER_FIELDS

MAX_AGE_DAYS = 7.0
COMPARED_FIELDS = ("name", "sis_user_id", "login_id")


def _pages(landed_files: DataFrame) -> DataFrame:
    return filter_by_kind(landed_files, USERS_PAGE).withColumnRenamed(
        "subject", "fetch_name"
    )


def _is_bad_page() -> Column:
    """Return true unless the page is a successful response containing a JSON array of objects."""
    is_valid = forall(
        parse_reply_json("array<struct<>>"), lambda entry: entry.isNotNull()
    )
    return ~fill_null(is_valid, False)


def bad_pages(landed_files: DataFrame) -> DataFrame:
    """Return the invalid pages that make a fetch incomplete and need to be requested again."""
    reason = (
        when(isnull("http_status"), "no_reply")
        .when(~is_ok(), "error_status")
        .otherwise("damaged_body")
    )
    invalid_pages = _pages(landed_files).filter(_is_bad_page())
    return invalid_pages.select(
        "fetch_name", "file_id", "landed_at", "http_status", reason.alias("reason")
    )


def summarize_fetches(landed_files: DataFrame) -> DataFrame:
    """Return the page count, invalid page count and end time of each fetch."""
    return (
        _pages(landed_files)
        .groupBy("fetch_name")
        .agg(
            count("*").alias("pages"),
            count_if(_is_bad_page()).alias("bad_pages"),
            F.max("landed_at").alias("saved_at"),
        )
    )


def with_freshness(
    fetches: DataFrame, now: datetime, max_age_days: float = MAX_AGE_DAYS
) -> DataFrame:
    """Add ``age_days`` and a ``fresh`` flag for complete fetches newer than ``max_age_days``."""
    age_days = (unix_micros(lit(now)) - unix_micros("saved_at")) / MICROS_PER_DAY
    return fetches.withColumns(
        {
            "age_days": age_days,
            "fresh": (col("bad_pages") == 0) & (age_days < max_age_days),
        }
    )


def _get_latest_complete_fetches(landed_files: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` fetches that have no invalid pages.

    Callers match pages to these with a subquery, as a join could shuffle a whole fetch to one task.
    """
    complete_fetches = summarize_fetches(landed_files).filter(col("bad_pages") == 0)
    return complete_fetches.orderBy(desc("saved_at"), desc("fetch_name")).limit(limit)


def _parse_users_page() -> Column:
    return from_json("body", f"array<struct<{USER_FIELDS}>>")


def _explode_page_entries(
    pages: DataFrame, entries: Column, *extra_cols: str
) -> DataFrame:
    """Explode valid pages into one row per entry with its file id, position and ``extra_cols``."""
    exploded = pages.select(
        *extra_cols, "file_id", posexplode(entries).alias("place", "entry")
    )
    return exploded.select(
        *extra_cols, "file_id", (col("place") + 1).alias("entry_no"), "entry.*"
    )


def get_fetch_users(landed_files: DataFrame, fetch_name: str | Column) -> DataFrame:
    """Return the users from one complete fetch, including duplicates."""
    return _explode_page_entries(
        _pages(landed_files).filter(col("fetch_name") == fetch_name),
        _parse_users_page(),
    )


def get_fetch_users_with_extra_fields(
    landed_files: DataFrame, fetch_name: str
) -> DataFrame:
    """Extend ``get_fetch_users`` with ``undeclared``: JSON of fields not in the schema, or null."""
    schema_fields = StructType.fromDDL(USER_FIELDS).names

    def add_extra_fields(user: Column, raw_json: Column) -> Column:
        extra_fields = F.filter(
            parse_object_members(tag_json_strings(raw_json)),
            lambda field: ~field["name"].isin(schema_fields),
        )
        has_extra_fields = exists(
            json_object_keys(raw_json), lambda name: ~name.isin(schema_fields)
        )
        return user.withField(
            "undeclared", when(has_extra_fields, members_to_json(extra_fields))
        )

    entries = zip_with(
        _parse_users_page(), from_json("body", "array<string>"), add_extra_fields
    )
    return _explode_page_entries(
        _pages(landed_files).filter(col("fetch_name") == fetch_name), entries
    )


def get_latest_users(landed_files: DataFrame) -> DataFrame:
    """Return the users from the latest complete fetch, if there is one, including duplicates."""
    latest_fetch = _get_latest_complete_fetches(landed_files, 1).select("fetch_name")
    return get_fetch_users(landed_files, latest_fetch.scalar())


def diff_latest_fetches(landed_files: DataFrame) -> DataFrame:
    """Return the users added, removed or changed between the last two complete fetches."""
    newest_first = sort_array(collect_list(struct("saved_at", "fetch_name")), asc=False)
    latest_fetch_names = (
        _get_latest_complete_fetches(landed_files, 2)
        .agg(newest_first["fetch_name"])
        .scalar()
    )
    recency = array_position(latest_fetch_names, col("fetch_name"))
    pages = (
        _pages(landed_files).withColumn("recency", recency).filter(col("recency") > 0)
    )

    def get_last_record(fetch_rank: int) -> Column:
        entry = struct("file_id", "entry_no", struct(*COMPARED_FIELDS).alias("user"))
        return F.max(when(col("recency") == fetch_rank, entry))["user"]

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
    )
    return (
        _explode_page_entries(pages, _parse_users_page(), "recency")
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(get_last_record(1).alias("new"), get_last_record(2).alias("old"))
        .filter(change_type.isNotNull())
        .select(
            "id",
            change_type.alias("change_type"),
            *[
                col(version)[name].alias(f"{version}_{name}")
                for name in COMPARED_FIELDS
                for version in ("old", "new")
            ],
        )
    )
