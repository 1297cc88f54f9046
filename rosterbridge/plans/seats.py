"""Derive the status and LMS action of each seat (student-section pair) from registration events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from rosterbridge.functions.codes import (
    is_active,
    is_registered,
    lms_status,
    section_import_id,
)
from rosterbridge.operators.grouping import group_and_lookup
from rosterbridge.operators.joins import lookup, prefilter_by_keys, semi_join
from rosterbridge.operators.ranking import keep_first, nulls_last
from rosterbridge.operators.reshape import union_by_name
from rosterbridge.plans.backfill import STUDENT
from rosterbridge.plans.extracts import SEAT_KEY, SECTION_KEY

REQUESTS = ("enroll", "drop")
# Flag column set by ``join_tracked_sections`` on events whose section is still untracked.
NO_SECTION = "no_section"


def _final_status(active_condition: Column, timestamp_col: str) -> list[Column]:
    """Build the ``status`` and ``changed_at`` aggregates. A seat is active if any latest row is."""
    status = lms_status(
        F.max(when(active_condition, col(timestamp_col))) == F.max(timestamp_col)
    )
    return [status.alias("status"), F.max(timestamp_col).alias("changed_at")]


def get_seat_statuses(events: DataFrame, campus_ids: DataFrame) -> DataFrame:
    """Return each seat's final ``status``, with the user and section ids that the LMS uses."""
    status_aggs = _final_status(is_registered(), "activity_date")
    seats = events.groupBy(*SEAT_KEY).agg(*status_aggs, count("*").alias("event_count"))
    return lookup(seats, campus_ids, ["pidm"], "left").select(
        *SEAT_KEY,
        section_import_id().alias("section_id"),
        col("campus_id").alias("user_id"),
        "status",
        "changed_at",
        "event_count",
    )


def latest(seats: DataFrame) -> DataFrame:
    """Merge ``get_seat_statuses`` results from several event batches into the latest status per seat."""
    return seats.groupBy(*SEAT_KEY, "section_id").agg(
        F.min("user_id").alias("user_id"), *_final_status(is_active(), "changed_at")
    )


def join_tracked_sections(
    events: DataFrame, sections: DataFrame, untracked: DataFrame | None = None
) -> DataFrame:
    """Add the tracked ``course_id`` and ``section_id`` of each event's section.

    If the previously ``untracked`` sections are given, the same join filters to their events.
    Events with a null section key were never tracked either, so they are also kept.
    """
    sections = sections.withColumnRenamed("term", "term_code")
    sections = keep_first(
        sections.select(*SECTION_KEY, "course_id", "section_id"),
        SECTION_KEY,
        [*nulls_last("section_id"), *nulls_last("course_id")],
    )
    if untracked is None:
        enriched_events = lookup(events, sections, SECTION_KEY, "left")
    else:
        target_sections = (
            untracked.select(*SECTION_KEY)
            .distinct()
            .join(sections, SECTION_KEY, "left")
        )
        enriched_events = lookup(
            events,
            target_sections.withColumn("_wanted", lit(True)),
            SECTION_KEY,
            "left",
        )
        enriched_events = enriched_events.filter(
            col("_wanted") | isnull("term_code") | isnull("crn")
        )
    no_section = isnull("section_id").alias(NO_SECTION)
    return enriched_events.select(
        *events.columns, "course_id", "section_id", no_section
    )


def _aggregate_seat_states(entries: DataFrame) -> DataFrame:
    """Aggregate events and tracked enrollments to one row per seat, dropping seats without events."""
    states = entries.groupBy("pidm", *SECTION_KEY).agg(
        count("registered").alias("event_count"),
        *_final_status(col("registered"), "activity_date"),
        F.max("course_id").alias("course_id"),
        F.max("section_id").alias("section_id"),
        sort_array(collect_set("enrollment_id")).alias("enrollment_ids"),
    )
    return states.filter(col("event_count") > 0)


def build_replay_actions(
    enriched_events: DataFrame, enrollments: DataFrame, campus_ids: DataFrame
) -> DataFrame:
    """Derive the ``action`` that syncs each seat to the LMS from stored ``join_tracked_sections`` output."""
    events = enriched_events.select(
        *SEAT_KEY,
        is_registered().alias("registered"),
        "activity_date",
        "course_id",
        "section_id",
    )
    students = enrollments.filter(col("type") == STUDENT).withColumnRenamed(
        "term", "term_code"
    )
    existing_enrollments = students.select(*SEAT_KEY, "enrollment_id").dropna()
    users = campus_ids.withColumnRenamed("campus_id", "user_id")

    is_enrolled = size("enrollment_ids") > 0
    action = (
        when(isnull("section_id"), "still_untracked")
        .when(~is_active() & is_enrolled, "drop")
        .when(~is_active() | is_enrolled, "none")
        .when(isnull("user_id"), "no_user")
        .otherwise("enroll")
    )
    return group_and_lookup(
        union_by_name([events, existing_enrollments]),
        _aggregate_seat_states,
        users,
        ["pidm"],
        "left",
    ).select(
        *SEAT_KEY,
        "event_count",
        "status",
        "user_id",
        "course_id",
        "section_id",
        "enrollment_ids",
        action.alias("action"),
    )


def unsendable_events(enriched_events: DataFrame, actions: DataFrame) -> DataFrame:
    """Return events that cannot be sent yet because their seat has no tracked section or no user.

    Events for untracked sections are already flagged, so only the few seats without a user need
    to be joined back to their events. Events with a null in the seat key are excluded.
    """
    is_untracked = col(NO_SECTION)
    no_user_keys = actions.filter(col("action") == "no_user").select(*SEAT_KEY)
    without_section = enriched_events.filter(is_untracked).dropna(subset=SEAT_KEY)
    without_user = semi_join(
        prefilter_by_keys(enriched_events.filter(~is_untracked), no_user_keys),
        no_user_keys,
    )
    return without_section.unionByName(without_user).drop(
        "course_id", "section_id", NO_SECTION
    )
