"""Versioned outputs that are replaced atomically::

    users/
        run-20260701T040000-5f0c.../    data written by one run
        version-000001.json             the manifest that published it

The highest-numbered manifest points to the current folder. If a run stops before creating its
manifest, the previous version remains current.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from rosterbridge.errors import ConcurrentRunError
from rosterbridge.sinks.location import Location

_MANIFEST_NAME = re.compile(r"version-(\d+)\.json")
_TERM_PREFIX = "term_code="
# Spark's partition name for null or empty values.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A run's output folder and its manifest metadata."""

    number: int
    folder: Location
    manifest: Location
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A versioned output. The current version is resolved on first access and cached."""

    def __init__(self, root: Location):
        self.root = root

    @cached_property
    def current(self) -> Version | None:
        matches = filter(None, map(_MANIFEST_NAME.fullmatch, self.root.names()))
        number = max((int(match[1]) for match in matches), default=None)
        return None if number is None else self._version(number)

    def history(self) -> Iterator[Version]:
        """Yield versions from newest to oldest, stopping at the first missing manifest."""
        number = self._next_number - 1
        while self._manifest(number).exists():
            yield self._version(number)
            number -= 1

    def refresh(self) -> None:
        """Advance to the latest published version without listing every version again."""
        while self._manifest(self._next_number).exists():
            self.current = self._version(self._next_number)

    @contextmanager
    def publishing(self) -> Iterator[Version]:
        """Yield a draft version and publish it if the block succeeds.

        Uses optimistic concurrency control: the draft follows the cached current version, so if
        two runs start from the same version, only the first to publish succeeds.
        """
        number = self._next_number
        with self.root.new_folder(f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}") as folder:
            draft = Version(number, folder, self._manifest(number))
            yield draft
        manifest = json.dumps({"folder": folder.name, **draft.notes})
        try:
            self.root.create_file(draft.manifest.name, manifest)
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"Another run published to {self.root.uri} first"
            ) from error
        self.current = draft

    @property
    def _next_number(self) -> int:
        return self.current.number + 1 if self.current else 1

    def _version(self, number: int) -> Version:
        manifest = self._manifest(number)
        metadata = json.loads(manifest.read_text())
        return Version(number, self.root / metadata.pop("folder"), manifest, metadata)

    def _manifest(self, number: int) -> Location:
        return self.root / f"version-{number:06d}.json"


def _parse_partition_term(folder_name: str) -> str:
    value = folder_name.removeprefix(_TERM_PREFIX)
    return "" if value == _EMPTY_PARTITION else unquote(value)


def list_term_partitions(table: Location) -> dict[str, Location]:
    """Map each term to its folder in a table written with ``partitionBy("term_code")``."""
    return {
        _parse_partition_term(name): table / name
        for name in table.names()
        if name.startswith(_TERM_PREFIX)
    }


class TermFolders:
    """An output with one ``VersionedFolder`` per term, so that terms are replaced independently.

    One Spark job writes all terms to ``staging()``, and each term's partition is then moved into
    that term's draft version.
    """

    def __init__(self, root: Location):
        self.root = root

    def of(self, term: str) -> VersionedFolder:
        name = _TERM_PREFIX + (quote(term, safe="") or _EMPTY_PARTITION)
        return VersionedFolder(self.root / name)

    def current(self, terms: Iterable[str] | None = None) -> dict[str, Version]:
        """Return the current version of each published term, optionally limited to ``terms``."""
        selected_terms = list_term_partitions(self.root) if terms is None else terms
        versions = {term: self.of(term).current for term in selected_terms}
        return {term: version for term, version in versions.items() if version}

    def staging(self) -> AbstractContextManager[Location]:
        """Return a context manager for a staging folder that is deleted on exit."""
        return self.root.new_folder("staging", keep=False)
