"""Parquet tables with atomic multi-table transactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rosterbridge.actions import run_concurrently
from rosterbridge.errors import MissingTableError
from rosterbridge.sinks.location import Location
from rosterbridge.sinks.versions import Version, VersionedFolder

Frames = Mapping[str, DataFrame]

# Scans skip whole Parquet pages, so small pages speed up key lookups in a sorted table.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": 2000}


class StoredTables:
    """Named tables tracked by a single manifest that lists each table's data folders.

    A DataFrame returned by ``read`` stays pinned to the version it was read from.

    Attributes:
        root: the folder that holds the tables.
        notes: the manifest contents, including any additional metadata recorded by writers.
    """

    root: Location
    notes: dict[str, Any]

    def names(self) -> list[str]:
        return sorted(self.notes.get("tables", {}))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        return [(self.root / part["folder"]).uri for part in self._entry(name)["parts"]]

    def read(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def last_added(self, name: str) -> DataFrame:
        """Return the rows added to a table by its latest write."""
        return self._read(name, self.folders(name)[-1:])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(name)["schema"])
        return self.root.spark.read.schema(schema).parquet(*folders)

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self.names():
            raise MissingTableError(f"There is no table {name} in {self.root.uri}")
        return self.notes["tables"][name]


class TableTransaction(StoredTables):
    """An open transaction, whose writes are invisible to other readers until it commits.

    ``append`` and ``replace`` return their rows read back from storage, so that deriving another
    table from them does not recompute them.
    """

    def __init__(self, root: Location, draft: Version):
        self.root = root
        self.notes = draft.notes
        self._draft = draft

    def append(self, name: str, df: DataFrame, also_to: str | None = None) -> DataFrame:
        """Append to a table, and to ``also_to`` if given, at a cost independent of table size."""
        part = self._write(name, df)
        for table in filter(None, (name, also_to)):
            new_entry = {"schema": df.schema.jsonValue(), "parts": []}
            self.notes["tables"].setdefault(table, new_entry)["parts"].append(part)
        return self.last_added(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df``."""
        self.notes["tables"].pop(name, None)
        return self.append(name, df)

    def write(
        self, append: Frames | None = None, replace: Frames | None = None
    ) -> None:
        """Append to some tables and replace others concurrently."""
        writes = [partial(self.append, *table) for table in (append or {}).items()]
        writes += [partial(self.replace, *table) for table in (replace or {}).items()]
        run_concurrently(self.root.spark, writes)

    def compact(
        self, name: str, min_parts: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a table's newest folders once ``min_parts`` of them share a compaction level.

        Larger, older folders are skipped, so each row is rewritten a logarithmic number of times.
        """
        parts = self._entry(name)["parts"]
        while True:
            level = parts[-1]["folds"]
            num_parts = len(
                list(takewhile(lambda part: part["folds"] == level, reversed(parts)))
            )
            if num_parts < max(min_parts, 2):
                return
            recent_df = self._read(name, self.folders(name)[-num_parts:])
            parts[-num_parts:] = [self._write(name, merge(recent_df), level + 1)]

    def _write(self, name: str, df: DataFrame, level: int = 0) -> dict[str, Any]:
        folder = f"{self._draft.folder.name}/{name}" + (
            f"-fold-{level}" if level else ""
        )
        df.write.options(**_PARQUET_OPTIONS).parquet((self.root / folder).uri)
        return {"folder": folder, "folds": level}


class TableStore(StoredTables):
    """The published tables in a folder. Writing to a new name creates that table."""

    def __init__(self, root: Location):
        self.root = root
        self._versions = VersionedFolder(root)

    @property
    def notes(self) -> dict[str, Any]:
        current = self._versions.current
        return current.notes if current else {}

    def refreshed(self) -> TableStore:
        """Refresh this store to the latest published version and return it."""
        self._versions.refresh()
        return self

    @contextmanager
    def changing(self) -> Iterator[TableTransaction]:
        """Open a transaction that commits atomically if the block succeeds."""
        with self._versions.publishing() as draft:
            draft.notes.update({"tables": {}, **deepcopy(self.notes)})
            yield TableTransaction(self.root, draft)

    def write(
        self, append: Frames | None = None, replace: Frames | None = None
    ) -> None:
        """Append to some tables and replace others in a single transaction."""
        with self.changing() as transaction:
            transaction.write(append, replace)
