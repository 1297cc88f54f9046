"""Queries for provisioning runs, upload safety checks and LMS import results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.jobs import completion, provision, snapshots, statistics
from rosterbridge.jobs.provision import ProvisionOptions
from rosterbridge.operators.reshape import with_counts
from rosterbridge.plans import guards, polls, worklist
from rosterbridge.queries.defaults import PROVISIONED_TERM
from rosterbridge.workspace import Workspace


def _snapshot_and_provision(
    campus: Campus, output_dir: str | None, options: ProvisionOptions
) -> Workspace:
    workspace = Workspace.at(campus.spark, output_dir)
    provision.provision(snapshots.save_all(campus, workspace), workspace, options)
    return workspace


def provision_term(
    spark: SparkSession,
    source: Source,
    term: str = PROVISIONED_TERM,
    output_dir: str | None = None,
    options: ProvisionOptions = ProvisionOptions(),
) -> DataFrame:
    """Snapshot the LMS and provision one term; return row counts and status for its four files."""
    workspace = _snapshot_and_provision(
        Campus.open(spark, source, [term]), output_dir, options
    )
    status_cols = ["lms_term_id", "upload_mode", "run_status"]
    return (
        provision.read_term_statuses(workspace, [term])
        .unpivot(
            ["term_code", *status_cols],
            list(provision.TABLE_SORT_KEYS),
            "table",
            "row_count",
        )
        .select(
            "term_code",
            concat("table", lit(".csv")).alias("file_name"),
            "row_count",
            (col("row_count") > 0).alias("written"),
            *status_cols,
        )
    )


def provision_all_terms(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: ProvisionOptions = ProvisionOptions(),
) -> DataFrame:
    """Snapshot the LMS and provision every registrar term; return each term's status.

    Pass the ``output_dir`` and ``options`` of an interrupted run to resume its remaining terms.
    """
    workspace = _snapshot_and_provision(Campus.open(spark, source), output_dir, options)
    return provision.read_term_statuses(workspace)


def export_import_files(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the import files without requesting an upload; return the written records."""
    campus = Campus.open(spark, source, terms)
    workspace = _snapshot_and_provision(
        campus, output_dir, ProvisionOptions(skip_upload=True)
    )
    return provision.read_published_records(workspace, campus.terms)


def upload_mode(spark: SparkSession, source: Source, terms: Terms = None) -> DataFrame:
    """Return each term's upload mode: standard, or batch (deletes records not in the upload)."""
    return Campus.open(spark, source, terms).upload_modes


def shrink_guard(
    spark: SparkSession,
    source: Source,
    terms: Terms = None,
    max_shrink_pct: float | None = None,
    force: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Check each term's upload for an unsafe drop in row count since its last successful import.

    As in provisioning, the threshold defaults to the configured value, and statistics saved in
    ``output_dir`` take precedence over landed ones. Nothing is written.
    """
    campus = Campus.open(spark, source, terms)
    if max_shrink_pct is None:
        max_shrink_pct = campus.settings.max_shrink_pct
    modes = campus.upload_modes.select("term_code", "upload_mode")
    uploads = with_counts(modes, "term_code", current_rows=campus.enrollments_import)
    previous_counts = statistics.get_previous_row_counts(
        campus, Workspace.at(spark, output_dir)
    )
    return guards.check_upload_shrinkage(
        uploads, previous_counts, max_shrink_pct, force
    ).drop("upload_mode")


def complete_import_run(
    spark: SparkSession,
    source: Source,
    skip_backfill: bool = False,
    live_backfill: bool | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the row count and run the backfill for each term whose latest import succeeded."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    completed = completion.complete_imports(
        campus, workspace, skip_backfill, live_backfill
    )
    return completed.drop("failed_step")


def import_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each import's status: succeeded, failed, timed out or still running."""
    return Campus.open(spark, source).import_results.drop("result")


def import_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of records loaded by each successful import, per entity."""
    return polls.get_entity_counts(Campus.open(spark, source).import_results)


def import_messages(
    spark: SparkSession, source: Source, shown: int = polls.MESSAGES_SHOWN
) -> DataFrame:
    """Return the first errors and warnings of each finished import, with total counts."""
    return polls.extract_messages(Campus.open(spark, source).import_results, shown)


def import_message_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Group all import errors and warnings by message pattern to identify recurring problems."""
    return polls.group_message_patterns(
        polls.extract_messages(Campus.open(spark, source).import_results)
    )


def import_problem_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return users and sections cited in import errors or warnings, flagging those in the LMS."""
    campus = Campus.open(spark, source)
    return worklist.find_problem_entities(
        polls.extract_messages(campus.import_results, None, "started_at"),
        campus["identities"],
        campus["class_sections"],
        campus.user_snapshot,
        campus["lms_sections"],
    )
