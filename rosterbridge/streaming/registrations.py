"""Streaming jobs for registration change events from the registrar."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterbridge.actions import cached
from rosterbridge.functions.codes import is_registered
from rosterbridge.functions.dates import to_utc_date
from rosterbridge.functions.text import has_text
from rosterbridge.operators.joins import (
    anti_join,
    in_key_ranges,
    prefilter_by_keys,
    semi_join,
)
from rosterbridge.operators.ranking import keep_first
from rosterbridge.plans import backfill, identities, seats
from rosterbridge.plans.extracts import SEAT_KEY, SECTION_KEY
from rosterbridge.sinks.table_store import TableTransaction, TableStore
from rosterbridge.sources.schemas import SCHEMAS
from rosterbridge.streaming.base import StoredTable, StreamJob


class EnrollmentFeed(StreamJob):
    """Tracks the latest status per student and section. Stale late arrivals never overwrite it."""

    name = "enrollment_feed"
    tables = {
        "seats": StoredTable(
            "term_code string, crn string, pidm bigint, section_id string, user_id string, "
            "status string, changed_at timestamp",
            seats.latest,
        )
    }

    @cached_property
    def _campus_ids(self) -> DataFrame:
        return identities.get_current_campus_ids(self.campus["identities"])

    def lookups(self) -> list[DataFrame]:
        return [self._campus_ids]

    def source(self) -> DataFrame:
        return self.campus.in_terms(self.stream("registrations")).drop("credit_hr")

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        txn.append(
            "seats",
            seats.get_seat_statuses(batch, self._campus_ids).drop("event_count"),
        )

    def result(self) -> DataFrame:
        return self.read("seats")


class NewUsers(StreamJob):
    """Emits each student who needs an account once, on their first registration."""

    name = "new_users"
    tables = {
        "users": StoredTable(
            "user_id string, login_id string, authentication_provider_id string, "
            "first_name string, last_name string, full_name string, sortable_name string, "
            "email string, status string, integration_id string",
            sorted_by="user_id",
        )
    }

    def source(self) -> DataFrame:
        return self.stream("registrations").select(
            "pidm", "term_code", "rsts_code", "credit_hr"
        )

    def lookups(self) -> list[DataFrame]:
        return [self.campus.known_user_ids]

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        identities_df = self.campus["identities"]
        sort_by_id = self.tables["users"].in_order
        if "users" not in txn.names():
            txn.append("users", sort_by_id(self._needed(batch, identities_df)))
            return
        missing_users = self._needed(
            batch, prefilter_by_keys(identities_df, batch.select("pidm"))
        )
        with cached(missing_users):
            ids = missing_users.select("user_id")
            emitted = prefilter_by_keys(in_key_ranges(txn.read("users"), ids), ids)
            txn.append(
                "users", sort_by_id(missing_users.join(emitted, "user_id", "left_anti"))
            )

    def _needed(self, batch: DataFrame, identities_df: DataFrame) -> DataFrame:
        """Return the batch's students who are missing from the LMS, deduplicated across terms."""
        users = self.campus.with_tables(
            registrations=batch, identities=identities_df
        ).users_import
        pidm_order = [col("integration_id").cast("bigint")]
        return keep_first(users.drop("term_code"), ["user_id"], pidm_order)

    def result(self) -> DataFrame:
        return self.read("users")


def _sum_daily_activity(days: DataFrame) -> DataFrame:
    return days.groupBy("term_code", "activity_day").agg(
        F.sum("adds").alias("adds"), F.sum("drops").alias("drops")
    )


class RegistrationActivity(StreamJob):
    """Counts deduplicated adds and drops by term and event date, including late arrivals."""

    name = "registration_activity"
    tables = {
        "events": StoredTable(
            "term_code string, crn string, pidm bigint, rsts_code string, activity_date timestamp, "
            "activity_day date",
            sorted_by="activity_day",
        ),
        "days": StoredTable(
            "term_code string, activity_day date, adds bigint, drops bigint",
            _sum_daily_activity,
        ),
    }

    def source(self) -> DataFrame:
        registrations = self.campus.in_terms(self.stream("registrations"))
        return registrations.filter(has_text("rsts_code")).select(
            *SEAT_KEY,
            "rsts_code",
            "activity_date",
            to_utc_date("activity_date").alias("activity_day"),
        )

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        events = batch.distinct()
        if "events" in txn.names():
            stored = in_key_ranges(txn.read("events"), batch.select("activity_day"))
            events = events.join(
                prefilter_by_keys(stored, batch), events.columns, "left_anti"
            )
        activity = txn.append("events", self.tables["events"].in_order(events)).select(
            "term_code",
            "activity_day",
            is_registered().cast("bigint").alias("adds"),
            (~is_registered()).cast("bigint").alias("drops"),
        )
        txn.append("days", _sum_daily_activity(activity))

    def result(self) -> DataFrame:
        return self.read("days").withColumn("net_change", col("adds") - col("drops"))


def _aggregate_section_events(sections: DataFrame) -> DataFrame:
    return sections.groupBy(*SECTION_KEY).agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


class UntrackedRegistrations(StreamJob):
    """Captures registration events for sections missing from the tracking table.

    Event handling would discard them, so the full records are saved in the ``events`` table for
    replay after a backfill. Each micro-batch reads the latest version of the tracking table.
    """

    name = "untracked_registrations"
    tables = {
        "events": StoredTable(SCHEMAS["registrations"]),
        "sections": StoredTable(
            "term_code string, crn string, event_count bigint, first_at timestamp, "
            "last_at timestamp",
            _aggregate_section_events,
        ),
    }

    @cached_property
    def _tracking(self) -> TableStore:
        return self.workspace.tracking()

    def tracked_sections(self) -> DataFrame:
        """Return the keys in the workspace's section table, or in the export if it is missing."""
        store = self._tracking.refreshed()
        if backfill.SECTIONS_TABLE in store.names():
            sections = store.read(backfill.SECTIONS_TABLE)
        else:
            sections = backfill.tracked(self.campus["tracking_rows"], "section")
        return sections.select("term", "crn").toDF(*SECTION_KEY)

    def source(self) -> DataFrame:
        return self.campus.in_terms(self.stream("registrations"))

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        untracked = txn.append("events", anti_join(batch, self.tracked_sections()))
        sections = untracked.select(
            *SECTION_KEY,
            lit(1).alias("event_count"),
            col("activity_date").alias("first_at"),
            col("activity_date").alias("last_at"),
        )
        txn.append("sections", _aggregate_section_events(sections))

    def result(self) -> DataFrame:
        return self.read("sections")

    def replayable_events(self) -> DataFrame:
        """Return the stored events whose sections are now tracked."""
        return semi_join(self.read("events"), self.tracked_sections())
