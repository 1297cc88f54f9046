"""Provisioning: build import files and a validated upload request from the registrar's tables.

All terms are extracted and written in a single pass over the sources, then published
individually, so an aborted term does not block the others.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rosterbridge.actions import collect_per_term, run_concurrently, create_term_df
from rosterbridge.campus import Campus
from rosterbridge.jobs import statistics
from rosterbridge.plans import guards, imports
from rosterbridge.sinks import import_files
from rosterbridge.sinks.location import Location
from rosterbridge.sinks.scratch import materialize, release
from rosterbridge.sinks.versions import Version, VersionedFolder, list_term_partitions
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)

UPLOAD_REQUEST = "upload_request.json"

# The sort keys of each import table. Users do not need sorting.
TABLE_SORT_KEYS = {
    "users": [],
    "courses": ["integration_id"],
    "sections": ["section_id"],
    "enrollments": ["section_id", "role", "user_id"],
}

# Staged output folders, keyed by table and then by term.
StagedLocations = Mapping[str, Mapping[str, Location]]


@dataclass(frozen=True)
class ProvisionOptions:
    """Options for a provisioning run.

    Attributes:
        dry_run: write the files and resolve the term, but skip the guard and the upload request.
        skip_upload: only write the files; the term does not need to exist in the LMS.
        force: request a batch upload even if the shrink guard fails.
        run_id: identifies the run. A rerun with the same id and options skips completed terms.
            If omitted, the last run with the same terms and options is resumed if it was
            interrupted; otherwise a new run starts.
    """

    dry_run: bool = False
    skip_upload: bool = False
    force: bool = False
    run_id: str | None = None

    @property
    def uploads(self) -> bool:
        return not (self.dry_run or self.skip_upload)


@dataclass(frozen=True)
class _RunMetadata:
    """Metadata shared by all manifests that a run publishes. Timestamps are in microseconds."""

    run_id: str
    flags: list[bool]
    terms_digest: str
    started_at: int


@dataclass(frozen=True)
class TermStatus:
    """The result of provisioning a term, as recorded in its manifest."""

    term_code: str
    users: int
    courses: int
    sections: int
    enrollments: int
    lms_term_id: int | None
    upload_mode: str | None
    run_status: str
    message: str

    @property
    def files(self) -> list[str]:
        """The names of the written files; empty tables produce no file."""
        return [f"{table}.csv" for table in TABLE_SORT_KEYS if getattr(self, table)]

    @property
    def aborted(self) -> bool:
        return self.run_status != "ready"


STATUS_SCHEMA = """
    term_code string, users bigint, courses bigint, sections bigint, enrollments bigint,
    lms_term_id bigint, upload_mode string, run_status string"""


def provision(
    campus: Campus, workspace: Workspace, options: ProvisionOptions = ProvisionOptions()
) -> list[TermStatus]:
    """Provision the campus's terms, defaulting to all registrar terms if none are specified."""
    output = workspace.imports()
    terms, registrants = campus.terms, None
    if terms is None:
        registrants = materialize(campus.term_registrants)
        terms = _collect_term_codes(
            campus.with_registrants(registrants).registrar_terms
        )
    current_versions = output.current(terms)
    run = _resolve_run(options, terms, current_versions)
    completed = _get_completed_terms(run, current_versions)
    pending_campus = campus.for_terms(term for term in terms if term not in completed)
    if pending_campus.terms:
        if registrants is None:
            registrants = materialize(pending_campus.term_registrants)
        pending_campus = pending_campus.with_registrants(registrants)
        terms_with_students = _collect_term_codes(pending_campus.terms_with_students)
        with output.staging() as staging:
            staged_locations = _write_tables(
                pending_campus.for_terms(terms_with_students), staging
            )
            uploads = _summarize_uploads(
                pending_campus, terms_with_students, staging, staged_locations
            )
            for status in _evaluate_term_statuses(
                uploads, pending_campus, workspace, options
            ):
                _publish_term(
                    status, staged_locations, output.of(status.term_code), options, run
                )
                completed[status.term_code] = status
                log.log(
                    logging.ERROR if status.aborted else logging.INFO,
                    "%s",
                    status.message,
                )
    if registrants is not None:
        release(registrants)
    return [completed[term] for term in sorted(completed)]


def read_term_statuses(
    workspace: Workspace, terms: Iterable[str] | None = None
) -> DataFrame:
    """Read each term's status from its current manifest."""
    manifests = [
        version.manifest.uri for version in workspace.imports().current(terms).values()
    ]
    return workspace.spark.read.schema(STATUS_SCHEMA).json(manifests)


def get_requested_enrollment_count(
    workspace: Workspace, term: str, cutoff_micros: int
) -> int | None:
    """Return the enrollment count of the term's last upload request before the cutoff, if any."""
    for version in workspace.imports().of(term).history():
        requested_at = version.notes.get("requested_at")
        if requested_at is not None and requested_at < cutoff_micros:
            return version.notes["enrollments"]
    return None


def read_published_records(
    workspace: Workspace, terms: Iterable[str] | None = None
) -> DataFrame:
    """Read the raw data records from each term's current import files."""
    output = workspace.imports()
    versions = output.current(terms).values()
    locations = [
        version.folder / name for version in versions for name in version.notes["files"]
    ]
    return import_files.read_records(output.root, locations)


def _collect_term_codes(terms: DataFrame) -> list[str]:
    return [row.term_code for row in collect_per_term(terms)]


def _now_micros() -> int:
    return time.time_ns() // 1000


def _read_run_metadata(
    current_versions: Mapping[str, Version],
) -> dict[str, _RunMetadata]:
    runs_by_term = {
        term: version.notes.get("run") for term, version in current_versions.items()
    }
    return {term: _RunMetadata(**run) for term, run in runs_by_term.items() if run}


def _resolve_run(
    options: ProvisionOptions,
    terms: Sequence[str],
    current_versions: Mapping[str, Version],
) -> _RunMetadata:
    """Use the given run id, else resume the last matching run if incomplete, else start a run."""
    flags = [options.dry_run, options.skip_upload, options.force]
    digest = sha256(json.dumps(sorted(terms)).encode()).hexdigest()
    new_run = _RunMetadata(uuid.uuid4().hex, flags, digest, _now_micros())
    if options.run_id is not None:
        return replace(new_run, run_id=options.run_id)
    runs = _read_run_metadata(current_versions).values()
    matching_runs = [
        run for run in runs if (run.flags, run.terms_digest) == (flags, digest)
    ]
    last_run = max(matching_runs, key=lambda run: run.started_at, default=new_run)
    completed_count = sum(
        run.run_id == last_run.run_id or run.started_at > last_run.started_at
        for run in runs
    )
    return last_run if completed_count < len(terms) else new_run


def _get_completed_terms(
    run: _RunMetadata, current_versions: Mapping[str, Version]
) -> dict[str, TermStatus]:
    """Return the status of each term last published by this run with the same options."""
    return {
        term: TermStatus(
            *(current_versions[term].notes[field.name] for field in fields(TermStatus))
        )
        for term, manifest_run in _read_run_metadata(current_versions).items()
        if (manifest_run.run_id, manifest_run.flags) == (run.run_id, run.flags)
    }


def _write_tables(campus: Campus, staging: Location) -> StagedLocations:
    """Write the four import tables for all of the campus's terms, partitioned by term."""
    folders = {
        table: import_files.get_staging_location(staging, table)
        for table in TABLE_SORT_KEYS
    }

    def write_table(table: str, df: DataFrame) -> None:
        import_files.write_by_term(df, TABLE_SORT_KEYS[table], folders[table])

    def write_courses_and_sections() -> None:
        offerings = materialize(campus.new_offerings)
        courses = imports.courses(offerings).withColumn("term_code", col("term_id"))
        sections = imports.sections(offerings)
        run_concurrently(
            campus.spark,
            [
                lambda: write_table("courses", courses),
                lambda: write_table("sections", sections),
            ],
        )
        release(offerings)

    if campus.terms:
        run_concurrently(
            campus.spark,
            [
                write_courses_and_sections,
                lambda: write_table("users", campus.users_import),
                lambda: write_table("enrollments", campus.enrollments_import),
            ],
        )
    return {table: list_term_partitions(folder) for table, folder in folders.items()}


def _summarize_uploads(
    campus: Campus,
    terms_with_students: list[str],
    staging: Location,
    staged_locations: StagedLocations,
) -> DataFrame:
    """Return each term's record counts and upload mode.

    Records are counted in the staged files, because those are what gets uploaded.
    """
    folders = [
        folder for by_term in staged_locations.values() for folder in by_term.values()
    ]
    count_exprs = [
        F.sum(when(col("file_name") == f"{table}.csv", col("records"))).alias(table)
        for table in TABLE_SORT_KEYS
    ]
    record_counts = (
        import_files.count_records(staging, folders)
        .groupBy("term_code")
        .agg(*count_exprs)
    )
    mode = when(
        col("term_code").isin(terms_with_students),
        guards.upload_mode("courses", "sections"),
    )
    return (
        create_term_df(campus.spark, campus.terms)
        .join(record_counts, "term_code", "left")
        .fillna(0, list(TABLE_SORT_KEYS))
        .withColumns({"upload_mode": mode, "current_rows": col("enrollments")})
    )


def _evaluate_term_statuses(
    uploads: DataFrame, campus: Campus, workspace: Workspace, options: ProvisionOptions
) -> list[TermStatus]:
    """Return each term's status: ready, or the first check that it failed."""
    max_shrink_pct = campus.settings.max_shrink_pct
    guard_results = guards.check_upload_shrinkage(
        uploads,
        statistics.get_previous_row_counts(campus, workspace),
        max_shrink_pct,
        options.force,
    )

    term_ids = {} if options.skip_upload else campus.known_terms
    statuses = []
    for row in collect_per_term(guard_results):
        if row.upload_mode is None:
            run_status = "no_students"
            detail = "has no students, so nothing was written"
        elif row.term_code not in term_ids and not options.skip_upload:
            run_status = "unknown_term"
            detail = "is not an active term of the LMS"
        elif options.uploads and not row.passed:
            run_status = "blocked"
            detail = (
                f"is blocked ({row.verdict}): the batch upload has {row.current_rows} enrollments, "
                f"the last import had {row.previous_rows}, and it may shrink by "
                f"{max_shrink_pct:g}%. Check the extract, and force the run if it is right"
            )
        else:
            run_status = "ready"
            detail = "is ready with " + ", ".join(
                f"{row[table]} {table}" for table in TABLE_SORT_KEYS
            )
        statuses.append(
            TermStatus(
                row.term_code,
                *(row[table] for table in TABLE_SORT_KEYS),
                term_ids.get(row.term_code),
                row.upload_mode,
                run_status,
                f"Term {row.term_code} {detail}",
            )
        )
    return statuses


def _publish_term(
    status: TermStatus,
    staged_locations: StagedLocations,
    output: VersionedFolder,
    options: ProvisionOptions,
    run: _RunMetadata,
) -> None:
    """Replace a term's files. Aborted terms are also published, to invalidate older requests."""
    with output.publishing() as draft:
        for table, folders in staged_locations.items():
            if status.term_code in folders:
                folders[status.term_code].move_to(draft.folder / f"{table}.csv")
        upload_requested = options.uploads and not status.aborted
        if upload_requested:
            request = {
                "term_code": status.term_code,
                "files": status.files,
                "upload_mode": status.upload_mode,
                "lms_term_id": status.lms_term_id,
            }
            draft.folder.create_file(UPLOAD_REQUEST, json.dumps(request))
        draft.notes.update(
            asdict(status),
            files=status.files,
            upload_requested=upload_requested,
            requested_at=_now_micros() if upload_requested else None,
            run=asdict(run),
        )
