"""Replay registration events that were discarded while their section was untracked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterbridge.actions import run_concurrently
from rosterbridge.campus import Campus
from rosterbridge.jobs.tracking import TRACKING_TABLES, require_tables
from rosterbridge.plans import identities, seats
from rosterbridge.sinks.json_files import publish_json
from rosterbridge.sinks.scratch import materialize_by, release
from rosterbridge.workspace import Workspace


def replay_events(
    campus: Campus,
    workspace: Workspace,
    discarded_events: DataFrame,
    untracked_sections: DataFrame | None = None,
) -> DataFrame:
    """Publish replay requests and events that cannot be sent yet; return each seat's action.

    The job is idempotent: both outputs are fully rebuilt from the events and the current tracking
    tables, so a rerun or restart never loses or duplicates a request.

    If the discarded events were not stored separately, pass all events along with
    ``untracked_sections`` (``term_code`` and ``crn``). Only those sections' events are replayed.
    """
    store = workspace.tracking()
    require_tables(store)
    sections, enrollments = (
        campus.in_terms(store.read(name), "term") for name in TRACKING_TABLES
    )
    joined_events = seats.join_tracked_sections(
        campus.in_terms(discarded_events), sections, untracked_sections
    )
    # Partition events and actions by the outputs' filter columns to enable partition pruning.
    events = materialize_by(joined_events, seats.NO_SECTION)
    campus_ids = identities.get_current_campus_ids(campus["identities"])
    actions = materialize_by(
        seats.build_replay_actions(events, enrollments, campus_ids), "action"
    )

    requests = actions.filter(col("action").isin(*seats.REQUESTS))
    unsendable_events = seats.unsendable_events(events, actions)
    run_concurrently(
        campus.spark,
        [
            lambda: publish_json(requests, workspace.change_set("replayed_events")),
            lambda: publish_json(
                unsendable_events, workspace.listing("unsendable_events")
            ),
        ],
    )
    release(events)
    return actions
