"""The output directory where jobs publish results for downstream jobs to read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rosterbridge.sinks.location import Location
from rosterbridge.sinks.scratch import create_scratch_folder
from rosterbridge.sinks.table_store import TableStore
from rosterbridge.sinks.versions import TermFolders, VersionedFolder


@dataclass(frozen=True)
class Workspace:
    """The layout of an output directory. Each accessor call opens a new handle to its output."""

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None = None) -> Workspace:
        """Open the workspace at ``output_dir``, or create a session-scoped one if it is unset."""
        return cls(
            Location(spark, output_dir) if output_dir else create_scratch_folder(spark)
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def terms_snapshot(self) -> VersionedFolder:
        return VersionedFolder(self.root / "snapshots" / "terms")

    def course_snapshots(self) -> TermFolders:
        return TermFolders(self.root / "snapshots" / "courses")

    def users_snapshot(self) -> VersionedFolder:
        return VersionedFolder(self.root / "snapshots" / "users")

    def imports(self) -> TermFolders:
        """Return the folders holding each term's import files, status and upload request."""
        return TermFolders(self.root / "imports")

    def guard_statistics(self) -> TableStore:
        """Return the store that records the size of each term's last successful import."""
        return TableStore(self.root / "guard_statistics")

    def tracking(self) -> TableStore:
        """Return the store for the two tracking tables."""
        return TableStore(self.root / "tracking")

    def lms_copy(self, name: str) -> TableStore:
        """Return the replica of an LMS listing, kept in sync by applying change sets."""
        return TableStore(self.root / "lms_copies" / name)

    def change_set(self, name: str) -> VersionedFolder:
        """Return the folder of pending updates to send to the LMS."""
        return VersionedFolder(self.root / "change_sets" / name)

    def term_change_sets(self, name: str) -> TermFolders:
        return TermFolders(self.root / "change_sets" / name)

    def listing(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.root / "listings" / name)

    def reports(self, name: str) -> TermFolders:
        return TermFolders(self.root / "reports" / name)

    def model(self, name: str) -> TableStore:
        """Return the store for a fitted model and its evaluation metrics."""
        return TableStore(self.root / "models" / name)

    def stream(self, name: str) -> Location:
        """Return the location of a stream's checkpoint and tables. Keep or delete them together."""
        return self.root / "streams" / name
