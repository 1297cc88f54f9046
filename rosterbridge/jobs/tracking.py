"""Jobs that backfill the section and enrollment tracking tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import get_close_matches

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from rosterbridge.actions import create_term_df
from rosterbridge.campus import Campus
from rosterbridge.errors import MissingTableError
from rosterbridge.operators.joins import prefilter_by_keys
from rosterbridge.operators.reshape import with_counts
from rosterbridge.plans import backfill
from rosterbridge.plans.backfill import (
    ENROLLMENT_ORDER,
    ENROLLMENTS_TABLE,
    SECTIONS_TABLE,
)
from rosterbridge.sinks.scratch import materialize, materialize_by, release
from rosterbridge.sinks.table_store import TableStore
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)

TRACKING_TABLES = (SECTIONS_TABLE, ENROLLMENTS_TABLE)
# Tables holding the records that the last live backfill could not track.
SKIPPED = "skipped_sections"
UNRESOLVED = "unresolved_users"
# Members are partitioned by this flag, so listing unresolved users scans only their partition.
_NO_PERSON = "no_person"


@dataclass(frozen=True)
class BackfillReport:
    """The result of a backfill run.

    Attributes:
        live: whether the run wrote to the tracking tables.
        counts: per-term counts of inserted rows (candidate rows in a dry run) and skipped rows.
        skipped_sections: sections whose import id is unparsable or belongs to another term.
        unresolved_users: enrollments with no matching registrar identity; None in a dry run.
    """

    live: bool
    counts: DataFrame
    skipped_sections: DataFrame
    unresolved_users: DataFrame | None = None


def create_tables(
    campus: Campus, workspace: Workspace, table_names: Sequence[str] = TRACKING_TABLES
) -> TableStore:
    """Create the tracking tables from the ``tracking_rows`` export if they do not exist."""
    store = workspace.tracking()
    missing_tables = [name for name in table_names if name not in store.names()]
    if missing_tables:
        tracking_rows = campus["tracking_rows"]
        exported_tables = {
            SECTIONS_TABLE: backfill.tracked(tracking_rows, "section"),
            ENROLLMENTS_TABLE: backfill.tracked(tracking_rows, "enrollment").orderBy(
                ENROLLMENT_ORDER
            ),
        }
        store.write(replace={name: exported_tables[name] for name in missing_tables})
    return store


def require_tables(
    store: TableStore, table_names: Sequence[str] = TRACKING_TABLES
) -> None:
    """Fail fast if a tracking table is missing, listing similar names to help spot typos."""
    missing_tables = [name for name in table_names if name not in store.names()]
    if missing_tables:
        other_tables = [name for name in store.names() if name not in table_names]
        similar_names = [
            name
            for name in other_tables
            if get_close_matches(name.lower(), missing_tables)
        ]
        raise MissingTableError(
            f"{store.root.uri} lacks {', '.join(missing_tables)}. "
            f"Tables with similar names: {', '.join(similar_names) or 'none'}"
        )


def dry_run(campus: Campus) -> BackfillReport:
    """Count the candidate rows for a backfill, using only the LMS listings."""
    campus.require_known_terms()
    skipped = campus.skipped_sections
    counts = _count_by_term(
        campus,
        sections=campus.own_sections,
        enrollments=campus.gathered_enrollments,
        skipped_sections=skipped,
    )
    return BackfillReport(
        False, counts.withColumn(UNRESOLVED, lit(0).cast("bigint")), skipped
    )


def run_backfill(
    campus: Campus, workspace: Workspace, live: bool | None = None
) -> BackfillReport:
    """Atomically backfill the section and enrollment tracking tables for the campus's terms.

    This is a dry run unless ``live`` is true; ``live`` defaults to the ``backfill_live`` setting.
    The backfill is insert-only and idempotent, so a rerun adds no rows.
    """
    if not (campus.settings.backfill_live if live is None else live):
        log.info("The backfill is a dry run and writes nothing")
        return dry_run(campus)

    store = workspace.tracking()
    require_tables(store)
    campus.require_known_terms()
    # The merge and the unresolved user list must be derived from the same materialized rows.
    members, section_keys = _load_members_and_sections(campus)
    sections = _find_new_sections(campus, store)
    enrollments = _find_new_enrollments(campus, store, members, section_keys)
    unresolved_members = backfill.unresolved_users(
        backfill.join_member_sections(members.filter(_NO_PERSON), section_keys)
    )
    store.write(
        append={SECTIONS_TABLE: sections, ENROLLMENTS_TABLE: enrollments},
        replace={SKIPPED: campus.skipped_sections, UNRESOLVED: unresolved_members},
    )
    release(members, section_keys)
    skipped = store.read(SKIPPED)
    unresolved = store.read(UNRESOLVED)
    counts = _count_by_term(
        campus,
        sections=store.last_added(SECTIONS_TABLE),
        enrollments=store.last_added(ENROLLMENTS_TABLE),
        skipped_sections=skipped,
        unresolved_users=unresolved,
    )
    return BackfillReport(True, counts, skipped, unresolved)


def merge_sections(campus: Campus, store: TableStore) -> DataFrame:
    """Backfill only the section table and return it with an ``inserted`` flag column."""
    return _insert_and_flag_rows(
        store, SECTIONS_TABLE, _find_new_sections(campus, store)
    )


def merge_enrollments(campus: Campus, store: TableStore) -> DataFrame:
    """Backfill only the enrollment table and return it with an ``inserted`` flag column."""
    members, section_keys = _load_members_and_sections(campus)
    merged = _insert_and_flag_rows(
        store,
        ENROLLMENTS_TABLE,
        _find_new_enrollments(campus, store, members, section_keys),
    )
    release(members, section_keys)
    return merged


def _load_members_and_sections(campus: Campus) -> tuple[DataFrame, DataFrame]:
    """Materialize LMS members with person numbers, and their section keys in the campus's terms.

    Section keys are resolved separately to avoid shuffling the much larger members DataFrame.
    """
    members = backfill.get_active_members(campus["lms_enrollments"])
    section_keys = materialize(
        backfill.get_member_section_keys(
            members, campus.term_courses, campus.own_sections
        )
    )
    if campus.terms is not None:
        members = prefilter_by_keys(members, section_keys.select("section_id"))
    resolved = backfill.resolve_people(members, campus.person_numbers)
    return (
        materialize_by(resolved.withColumn(_NO_PERSON, isnull("pidm")), _NO_PERSON),
        section_keys,
    )


def _find_new_sections(campus: Campus, store: TableStore) -> DataFrame:
    tracked_sections = campus.in_terms(store.read(SECTIONS_TABLE), "term")
    return backfill.get_sections_to_track(campus.gathered_sections, tracked_sections)


def _find_new_enrollments(
    campus: Campus, store: TableStore, members: DataFrame, section_keys: DataFrame
) -> DataFrame:
    tracked_enrollments = campus.in_terms(store.read(ENROLLMENTS_TABLE), "term")
    return backfill.enrollments_to_track(members, tracked_enrollments, section_keys)


def _insert_and_flag_rows(
    store: TableStore, table_name: str, new_rows: DataFrame
) -> DataFrame:
    existing_rows = store.read(table_name).withColumn("inserted", lit(False))
    store.write(append={table_name: new_rows})
    return existing_rows.unionByName(
        store.last_added(table_name).withColumn("inserted", lit(True))
    )


def _count_by_term(campus: Campus, **dfs: DataFrame) -> DataFrame:
    return with_counts(
        create_term_df(campus.spark, campus.known_terms).toDF("term"), "term", **dfs
    )
