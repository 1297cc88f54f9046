"""Streaming jobs for LMS enrollments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from rosterbridge.actions import cached
from rosterbridge.functions.codes import is_registered
from rosterbridge.functions.dates import MICROS_PER_SECOND, to_utc_date
from rosterbridge.jobs.tracking import require_tables
from rosterbridge.operators.asof import with_next_event
from rosterbridge.operators.joins import (
    in_key_ranges,
    lookup,
    prefilter_by_keys,
    semi_join,
)
from rosterbridge.plans import backfill
from rosterbridge.plans.backfill import ENROLLMENT_ORDER, ENROLLMENTS_TABLE
from rosterbridge.plans.extracts import SEAT_KEY
from rosterbridge.sinks.table_store import TableTransaction, TableStore
from rosterbridge.streaming.base import StoredTable, StreamJob

# Maximum delay for an enrollment to be attributed to a registration.
MAX_LAG = timedelta(hours=168)
# LMS enrollment IDs are sequential, so a batch spans only a few ID buckets of this bit width.
_ID_ZONE_BITS = 10

_TRACKED_SCHEMA = (
    "term string, crn string, type string, pidm bigint, user_id bigint, enrollment_id bigint, "
    "course_id bigint, section_id bigint, url string"
)


class TrackingMerge(StreamJob):
    """Runs the enrollment backfill incrementally as enrollments arrive.

    Inserts into the same table as the batch backfill. Inserted rows and unresolved
    enrollments are also recorded in separate tables.
    """

    name = "tracking_merge"
    tables = {
        ENROLLMENTS_TABLE: StoredTable(_TRACKED_SCHEMA, sorted_by=ENROLLMENT_ORDER),
        "streamed_inserts": StoredTable(_TRACKED_SCHEMA),
        "streamed_unresolved": StoredTable(
            "term string, crn string, enrollment_id bigint, user_id bigint, sis_user_id string, "
            "reason string",
            lambda df: df.distinct(),
        ),
    }

    def open_store(self) -> TableStore:
        return self.workspace.tracking()

    def start(self) -> StreamingQuery:
        require_tables(self.open_store(), (ENROLLMENTS_TABLE,))
        return super().start()

    def source(self) -> DataFrame:
        streaming_campus = self.campus.with_tables(
            lms_enrollments=self.stream("lms_enrollments")
        )
        return streaming_campus.resolved_enrollments

    def lookups(self) -> list[DataFrame]:
        return [self.campus.own_sections, self.campus.person_numbers]

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        with cached(batch):
            # Write this first, or the merge's two reads would each start a job to fill the cache.
            txn.append(
                "streamed_unresolved", backfill.unresolved_users(batch).distinct()
            )
            tracked = txn.read(ENROLLMENTS_TABLE)
            if "streamed_inserts" in txn.names():
                ids = batch.select(ENROLLMENT_ORDER)
                id_bucket = shiftright(ENROLLMENT_ORDER, _ID_ZONE_BITS)
                tracked = prefilter_by_keys(in_key_ranges(tracked, ids, id_bucket), ids)
            new_enrollments = backfill.enrollments_to_track(batch, tracked)
            txn.append(ENROLLMENTS_TABLE, new_enrollments, also_to="streamed_inserts")

    def result(self) -> DataFrame:
        return self.read("streamed_inserts")


_EVENT_KEY = [*SEAT_KEY, "at", "in_lms", "day"]


def _keep_earliest_match(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy(*_EVENT_KEY).agg(
        F.min("provisioned_at").alias("provisioned_at")
    )


class ProvisioningLag(StreamJob):
    """Measures the lag between each registration and its LMS enrollment.

    Either event may arrive first, so both are stored in one timeline table. Each batch is
    combined with the stored events for the affected seats and days before the as-of join.
    """

    name = "provisioning_lag"
    tables = {
        "timeline": StoredTable(
            "term_code string, crn string, pidm bigint, at timestamp, in_lms boolean, "
            "day date, provisioned_at timestamp",
            _keep_earliest_match,
            sorted_by="day",
        )
    }

    def section_keys(self) -> DataFrame:
        """Return the mapping from LMS section IDs to registrar section keys."""
        sections = backfill.parse_sections(self.campus["lms_sections"])
        return (
            sections.filter(col("term").isNotNull())
            .select(col("section_id"), col("term").alias("term_code"), "crn")
            .distinct()
        )

    def lookups(self) -> list[DataFrame]:
        return [self.section_keys(), self.campus.person_numbers]

    def source(self) -> DataFrame:
        registered = self.stream("registrations").filter(is_registered())
        students = (
            self.stream("lms_enrollments")
            .filter(col("type") == backfill.STUDENT)
            .select(
                col("course_section_id").alias("section_id"),
                backfill.member_campus_id().alias("sis_user_id"),
                "created_at",
            )
        )
        with_section_keys = lookup(students, self.section_keys(), ["section_id"])
        enrolled = lookup(
            with_section_keys, self.campus.person_numbers, ["sis_user_id"]
        )

        def to_events(df: DataFrame, time_col: str, in_lms: bool) -> DataFrame:
            return df.select(
                *SEAT_KEY, col(time_col).alias("at"), lit(in_lms).alias("in_lms")
            )

        events = to_events(registered, "activity_date", False).union(
            to_events(enrolled, "created_at", True)
        )
        return self.campus.in_terms(events).withColumn("day", to_utc_date("at"))

    def ingest(self, batch: DataFrame, txn: TableTransaction) -> None:
        def match_events(events: DataFrame) -> DataFrame:
            join_keys = ["pidm", "crn", "term_code"]
            return with_next_event(
                events, join_keys, "at", "in_lms", MAX_LAG, "provisioned_at"
            )

        sort_by_day = self.tables["timeline"].in_order
        if "timeline" not in txn.names():
            txn.append("timeline", sort_by_day(match_events(batch)))
            return
        with cached(batch):
            stored = self._within_reach(txn.read("timeline"), batch)
            with cached(stored):
                timeline = match_events(batch.unionByName(stored.select(*_EVENT_KEY)))
                before = stored.select(
                    *_EVENT_KEY, struct("provisioned_at").alias("before")
                )
                new_match = col("provisioned_at")
                old_match = col("before.provisioned_at")
                is_changed = isnull("before") | ~least(new_match, old_match).eqNullSafe(
                    old_match
                )
                upserts = (
                    timeline.join(before, _EVENT_KEY, "left")
                    .filter(is_changed)
                    .drop("before")
                )
                txn.append("timeline", sort_by_day(upserts))

    @staticmethod
    def _within_reach(timeline: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored events that could match a batch event in either direction."""
        date_range = sequence(
            date_sub("day", MAX_LAG.days), date_add("day", MAX_LAG.days)
        )
        days = batch.select("day").distinct().select(explode(date_range).alias("day"))
        seats = batch.select(*SEAT_KEY)
        return _keep_earliest_match(
            semi_join(prefilter_by_keys(in_key_ranges(timeline, days), seats), seats)
        )

    def result(self) -> DataFrame:
        lag_micros = unix_micros("provisioned_at") - unix_micros("at")
        return (
            self.read("timeline")
            .filter(~col("in_lms"))
            .select(
                *SEAT_KEY,
                col("at").alias("registered_at"),
                "provisioned_at",
                floor(lag_micros / MICROS_PER_SECOND).alias("lag_seconds"),
            )
        )
