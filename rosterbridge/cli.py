"""Command-line interface with one subcommand per job.

Exit codes: 0 on success; 1 if an import, a post-import backfill, or a date sheet failed; 2 if the
job was aborted, for example by an unknown term, a missing table or the shrink guard.
"""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterbridge import queries
from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.campus import Campus
from rosterbridge.errors import JobError
from rosterbridge.jobs import (
    changes,
    completion,
    estimates,
    provision,
    replay,
    reports,
    snapshots,
    tracking,
)
from rosterbridge.plans import (
    course_dates,
    landed,
    polls,
    replies,
    rosters,
    section_dates,
    user_fetches,
)
from rosterbridge.session import build_session
from rosterbridge.settings import Settings
from rosterbridge.sinks.json_files import json_line
from rosterbridge.sources.database import read_registrar
from rosterbridge.sources.files import (
    read_as_landed,
    read_as_user_fetch,
    read_listing_pages,
)
from rosterbridge.sources.schemas import LMS_TABLES
from rosterbridge.sources.snapshots import Snapshots
from rosterbridge.streaming import STREAMS, Pace
from rosterbridge.streaming.registrations import UntrackedRegistrations
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, ABORTED = 0, 1, 2
# Preview row limit for results that are also available as files. Other results print in full.
MAX_DISPLAY_ROWS = 20

MODELS = {
    "drop-risk": estimates.score_drop_risk,
    "section-demand": estimates.forecast_demand,
}
# Queries that read job results from the output folder.
QUERIES_ON_OUTPUT = ("shrink_guard",)

Command = Callable[[Campus, Workspace, Namespace], int]


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_all(df: DataFrame, label: str) -> None:
    """Print every row as JSON, fetching one partition at a time, followed by the row count."""
    row_count = 0
    for row_count, (line,) in enumerate(df.select(json_line("*")).toLocalIterator(), 1):
        print(line)
    print(f"{label}: {row_count}")


def _aggregate_exit_code(results_df: DataFrame) -> int:
    return (
        SUCCEEDED if results_df.filter(col("exit_code") == FAILED).isEmpty() else FAILED
    )


def _with_snapshots(campus: Campus, workspace: Workspace) -> Campus:
    return campus.with_snapshots(Snapshots(workspace))


def snapshot_terms(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Snapshot the active LMS terms."""
    snapshots.save_terms(campus, workspace)
    _print_all(Snapshots(workspace).terms().orderBy("id"), "Active terms")
    return SUCCEEDED


def snapshot_courses(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Snapshot the LMS courses for the given terms, or for all terms."""
    saved_terms = snapshots.save_courses(_with_snapshots(campus, workspace), workspace)
    log.info("Saved the courses of %s", ", ".join(saved_terms) or "no term")
    return SUCCEEDED


def snapshot_users(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Snapshot the LMS users, unless the existing snapshot is still fresh."""
    if args.fetch:
        read_pages = partial(read_as_user_fetch, campus.spark, args.fetch)
        campus = campus.with_tables(landed_files=read_pages)
    snapshots.save_users(campus, workspace, args.force, args.max_age_days)
    return SUCCEEDED if workspace.users_snapshot().current else ABORTED


def provision_terms(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write the import files and upload requests for the given terms, or for all terms."""
    options = provision.ProvisionOptions(
        args.dry_run, args.skip_upload, args.force, args.run_id
    )
    statuses = provision.provision(
        _with_snapshots(campus, workspace), workspace, options
    )
    versions = workspace.imports().current(status.term_code for status in statuses)
    for status in statuses:
        for name in status.files:
            print((versions[status.term_code].folder / name).uri)
    return ABORTED if any(status.aborted for status in statuses) else SUCCEEDED


def logins(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write the changes that assign a unique login to every new user."""
    logins_df = changes.write_login_changes(
        _with_snapshots(campus, workspace), workspace
    )
    _show(logins_df.filter("renumbered"))
    return SUCCEEDED


def complete(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Save the guard statistics and run the backfill once the LMS has returned import results."""
    completed_df = completion.complete_imports(
        _with_snapshots(campus, workspace),
        workspace,
        args.skip_backfill,
        args.live_backfill,
    )
    latest_df = campus.import_results.join(
        completed_df.select("import_id"), "import_id"
    )
    _print_all(
        polls.get_entity_counts(latest_df).orderBy("term_code", "entity"), "Counts"
    )
    messages_df = polls.extract_messages(latest_df, polls.MESSAGES_SHOWN)
    _print_all(
        messages_df.orderBy("import_id", "severity", "message_no"), "Leading messages"
    )
    _print_all(completed_df.orderBy("term_code"), "Terms")
    return _aggregate_exit_code(completed_df)


def create_tracking(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Create the two tracking tables from the tracking_rows export."""
    tracking.create_tables(campus, workspace)
    return SUCCEEDED


def backfill(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Backfill the tracking tables with LMS sections and enrollments; a dry run by default."""
    report = tracking.run_backfill(
        _with_snapshots(campus, workspace), workspace, args.live
    )
    _print_all(report.skipped_sections, "Skipped sections")
    if report.live:
        _print_all(report.unresolved_users, "Unresolved users")
    _print_all(report.counts.orderBy("term"), "Terms")
    return SUCCEEDED


def replay_events(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """After a backfill, write requests for the events stored by untracked_registrations."""
    untracked_df = UntrackedRegistrations(campus, workspace).read("events")
    actions_df = replay.replay_events(campus, workspace, untracked_df)
    _print_all(
        actions_df.groupBy("action").count().orderBy("action"), "Kinds of action"
    )
    return SUCCEEDED


def flatten(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write JSON pages or landed LMS responses as flat records, and list the fields found."""
    if args.files:
        files_df = read_as_landed(campus.spark, args.files, args.kind)
    else:
        files_df = campus["landed_files"].filter(col("kind").isin(*replies.REPLY_KINDS))
    fields_df, malformed_df = reports.write_flat_replies(files_df, workspace)
    _print_all(fields_df.orderBy("kind", "field", "value_type"), "Fields")
    _print_all(malformed_df, "Unreadable files")
    return SUCCEEDED


def briefing(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write the briefing and the detailed report on unpublished courses."""
    terms = campus.terms or [reports.get_term_for_date(campus.spark, date.today())]
    campus = _with_snapshots(campus, workspace).for_terms(terms)
    pages_df = reports.write_briefings(campus, workspace, args.target_date)
    reports.write_detailed_reports(campus, workspace, args.target_date)
    _print_all(
        pages_df.filter(col("page") == 1).select("term_code", "summary.*"), "Terms"
    )
    _print_all(reports.get_summary_items(pages_df), "Leading critical items")
    return SUCCEEDED


def enrollments(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write enrollments as flat JSON, optionally filtered by course or section."""
    listing_df = reports.write_listing(
        campus, workspace, args.course, args.section, args.path
    )
    _show(rosters.preview(listing_df).orderBy("course_id", "line_no"))
    return SUCCEEDED


def invitations(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write the pending course invitations."""
    _show(changes.write_pending_invitations(campus, workspace))
    return SUCCEEDED


def course_end_dates(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Write the changes that set the same end date on every course in a term."""
    campus = _with_snapshots(campus, workspace)
    if args.resume:
        _show(
            course_dates.summarize_updates(
                changes.get_end_date_states(campus, args.term, args.end_at)
            )
        )
        _show(
            changes.write_remaining_end_dates(campus, workspace, args.term, args.end_at)
        )
    else:
        changes_df = changes.write_end_date_changes(
            campus, workspace, args.term, args.end_at
        )
        _show(changes_df.orderBy("change_no"))
        if args.batch_size:
            changes.write_end_date_batches(
                changes_df, workspace, args.term, args.batch_size
            )
    if args.apply:
        changes.apply_end_dates(campus, workspace, args.term, args.end_at)
    return SUCCEEDED


def _with_date_sheets(campus: Campus, paths: Sequence[str]) -> Campus:
    """Return the campus with its landed date sheets overridden by the given files, if any."""
    if not paths:
        return campus
    files_df = read_as_landed(campus.spark, paths, landed.DATE_SHEET)
    if campus.tables.has("landed_files"):
        files_df = files_df.unionByName(
            landed.filter_by_kind(campus["landed_files"], landed.SECTION_REPLY)
        )
    return campus.with_tables(landed_files=files_df)


def date_sheets(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Validate CSV sheets of new section dates, and write the requested changes."""
    campus = _with_date_sheets(campus, args.sheets)
    report = changes.write_section_date_changes(campus, workspace, args.dry_run)
    _print_all(report.changes.orderBy("file_id", "row_no"), "Changes")
    _print_all(
        report.issues.orderBy("file_id", "row_no"),
        "Skipped records and rejected sheets",
    )
    if args.apply:
        unmatched_df = changes.apply_section_dates(campus, workspace).unmatched
        _print_all(unmatched_df, "Changes that name no section")
    rejected_df = report.issues.filter(col("reason") == "missing_columns")
    return SUCCEEDED if rejected_df.isEmpty() else FAILED


def resume_date_sheets(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Report each date sheet's status from the LMS responses, and write the remaining changes."""
    campus = _with_date_sheets(campus, args.sheets)
    summary_df = section_dates.update_summary(changes.get_section_date_states(campus))
    _print_all(summary_df.orderBy("exit_code", "file_id"), "Sheets")
    _show(changes.write_remaining_section_dates(campus, workspace))
    return _aggregate_exit_code(summary_df)


def estimate(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Train a model on all other terms, save it, and write its predictions for the given term."""
    _show(MODELS[args.model](campus, workspace, args.term).rows)
    return SUCCEEDED


def stream(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Run a stream over the files landed since its last run, or indefinitely with --interval."""
    trigger_config = Pace(args.files_per_batch, args.interval)
    _show(STREAMS[args.name](campus, workspace, trigger_config).run())
    return SUCCEEDED


def query(campus: Campus, workspace: Workspace, args: Namespace) -> int:
    """Run a query, and show or save its result. Nothing is published to the output folder."""
    query_fn = queries.catalog()[args.name]
    if args.name in QUERIES_ON_OUTPUT:
        query_fn = partial(query_fn, output_dir=args.output)
    if args.term and "term" in inspect.signature(query_fn).parameters:
        result_df = query_fn(campus.spark, campus, term=args.term)
    else:
        result_df = query_fn(
            campus.spark, campus.for_terms([args.term]) if args.term else campus
        )
    if args.to:
        result_df.write.parquet(args.to)
    else:
        _show(result_df)
    return SUCCEEDED


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("expected a whole number above 0")
    return int(text)


def _validate_iso_timestamp(text: str) -> str:
    """Check that the text is an ISO 8601 timestamp, as the LMS expects, and return it unchanged."""
    try:
        datetime.fromisoformat(text)
    except ValueError as error:
        raise ArgumentTypeError(
            "expected a time such as 2026-08-07T17:00:00Z"
        ) from error
    return text


def _parse_listing_arg(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in LMS_TABLES or not path:
        raise ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(LMS_TABLES)}"
        )
    return name, path


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterbridge", description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the source tables")
    parser.add_argument(
        "--output", default="output", help="folder that jobs publish to"
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file of the institution's settings"
    )
    parser.add_argument(
        "--database", type=Path, help="TOML file of registrar tables in a database"
    )
    parser.add_argument(
        "--pages",
        type=_parse_listing_arg,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="read an LMS table from a folder of JSON pages",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, command: Command, default_terms_help: str | None = None
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job.set_defaults(command=command, terms=[])
        if default_terms_help:
            job.add_argument(
                "terms",
                nargs="*",
                type=str.strip,
                help=f"term codes; {default_terms_help} if none",
            )
        return job

    add_job("snapshot-terms", snapshot_terms)
    add_job("snapshot-courses", snapshot_courses, "all")
    job = add_job("snapshot-users", snapshot_users)
    job.add_argument(
        "fetch", nargs="?", help="folder of JSON pages; the landed fetches if none"
    )
    job.add_argument(
        "--force", action="store_true", help="save even if the snapshot is fresh"
    )
    job.add_argument("--max-age-days", type=float, default=user_fetches.MAX_AGE_DAYS)

    job = add_job("provision", provision_terms, "all")
    job.add_argument("--dry-run", action="store_true", help="request no upload")
    job.add_argument("--skip-upload", action="store_true", help="only write the files")
    job.add_argument("--force", action="store_true", help="override the shrink guard")
    job.add_argument(
        "--run-id", help="skip the terms that a run of this name has finished"
    )
    add_job("logins", logins)

    job = add_job("complete", complete, "all")
    job.add_argument("--skip-backfill", action="store_true")
    job.add_argument(
        "--live-backfill", action=BooleanOptionalAction, help="overrides the settings"
    )

    add_job("create-tracking", create_tracking)
    mode = add_job("backfill", backfill, "all").add_mutually_exclusive_group()
    mode.add_argument(
        "--live", action="store_const", const=True, help="overrides the settings"
    )
    mode.add_argument(
        "--dry-run", dest="live", action="store_const", const=False, help="likewise"
    )
    add_job("replay-events", replay_events, "all")

    job = add_job("briefing", briefing, "today's")
    job.add_argument(
        "--target-date",
        type=date.fromisoformat,
        default=date.today() + timedelta(days=1),
        help="the day whose starting sections are critical; tomorrow by default",
    )

    job = add_job("enrollments", enrollments)
    job.add_argument("--course", type=int)
    job.add_argument("--section", type=int)
    job.add_argument(
        "--path", help="where to publish the listing, if not in the output folder"
    )
    add_job("invitations", invitations)
    job = add_job("flatten", flatten)
    job.add_argument("files", nargs="*", help="JSON pages; the landed replies if none")
    job.add_argument(
        "--kind", default="page", help="what the pages list, such as enrollments"
    )

    job = add_job("course-end-dates", course_end_dates)
    job.add_argument("term", type=str.strip)
    job.add_argument("end_at", type=_validate_iso_timestamp, help="ISO 8601 timestamp")
    mode = job.add_mutually_exclusive_group()
    mode.add_argument(
        "--resume", action="store_true", help="only those failed or not yet sent"
    )
    mode.add_argument(
        "--batch-size",
        type=_parse_positive_int,
        help="pack them into bulk requests as well",
    )
    job.add_argument(
        "--apply", action="store_true", help="update the stored course table too"
    )

    job = add_job("section-dates", date_sheets)
    job.add_argument(
        "sheets", nargs="*", help="CSV files; the landed date sheets if none"
    )
    mode = job.add_mutually_exclusive_group()
    mode.add_argument("--dry-run", action="store_true", help="only check the sheets")
    mode.add_argument(
        "--apply", action="store_true", help="update the stored section table too"
    )
    job = add_job("resume-section-dates", resume_date_sheets)
    job.add_argument(
        "sheets", nargs="*", help="CSV files; the landed date sheets if none"
    )

    job = add_job("estimate", estimate)
    job.add_argument("model", choices=MODELS)
    job.add_argument("term", type=str.strip)

    job = add_job("stream", stream)
    job.add_argument("name", choices=STREAMS)
    job.add_argument(
        "--interval", help='how often to look for new files, such as "1 minute"'
    )
    job.add_argument("--files-per-batch", type=_parse_positive_int)

    job = add_job("query", query)
    job.formatter_class = RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.catalog().items()
    )
    job.add_argument(
        "name", choices=queries.catalog(), metavar="NAME", help="one of those below"
    )
    job.add_argument(
        "--term", type=str.strip, help="the one term to cover, if it goes by term"
    )
    job.add_argument("--to", help="a new folder to save the rows in, as Parquet")
    return parser


def _open_campus(spark: SparkSession, args: Namespace) -> Campus:
    settings = Settings.from_toml(args.settings.read_text()) if args.settings else None
    terms = args.terms or None
    tables = (
        read_registrar(spark, args.database.read_text(), terms) if args.database else {}
    )
    tables |= {name: read_listing_pages(spark, name, path) for name, path in args.pages}
    return Campus.open(spark, args.data, terms, settings).with_tables(**tables)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterbridge").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        return args.command(
            _open_campus(spark, args), Workspace.at(spark, args.output), args
        )
    except (JobError, OSError) as error:
        log.error("%s", error)
    except SPARK_FAILURES:
        log.exception("The job failed in Spark")
    return ABORTED
