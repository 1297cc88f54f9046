"""Read saved JSON snapshots of LMS data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterbridge.errors import SnapshotError
from rosterbridge.sinks.json_files import read_json
from rosterbridge.sources.schemas import LMS_TABLES, USERS_SNAPSHOT
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshots:
    """Reads the current snapshots of a workspace."""

    workspace: Workspace

    def terms(self) -> DataFrame:
        """Return the active terms. Raise if there is no snapshot, since term lookups require it."""
        snapshot = self.workspace.terms_snapshot()
        if snapshot.current is None:
            raise SnapshotError(
                f"There is no terms snapshot in {snapshot.root.uri}; save one first"
            )
        return read_json(
            self.workspace.spark, [snapshot.current], LMS_TABLES["lms_terms"]
        )

    def courses(self, terms: Sequence[str] | None = None) -> DataFrame:
        """Return courses for the given terms (default: all), skipping terms with no snapshot."""
        folders = self.workspace.course_snapshots()
        versions = folders.current(terms)
        for term in sorted(set(terms or ()) - set(versions)):
            log.warning(
                "Term %s has no course snapshot; taking the LMS to have no courses",
                term,
            )
        schema = f"term string, {LMS_TABLES['lms_courses']}"
        courses = read_json(self.workspace.spark, versions.values(), schema)
        return courses.withColumnRenamed("term", "term_code")

    def users(self) -> DataFrame:
        """Return the users, or an empty DataFrame if there is no snapshot."""
        version = self.workspace.users_snapshot().current
        if version is None:
            log.warning("There is no user snapshot; taking the LMS to have no users")
        return read_json(
            self.workspace.spark, [version] if version else [], USERS_SNAPSHOT
        )
