"""Institution-specific configuration."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any

from rosterbridge.errors import JobError

CodeMap = Mapping[str, Sequence[str]]

# Subject codes by LMS sub-account.
ACCOUNT_SUBJECTS: CodeMap = {
    "UC": ("FY", "SK"),
    "ED": ("ED", "SE", "RD", "EC"),
    "MC": ("MJ", "SP", "MC"),
    "SS": ("HI", "SO", "SS", "PS", "PA", "RP", "PL"),
    "EN": ("EN", "RU", "AB", "HD", "SA", "FR"),
    "NSEH": ("EH", "BF", "BI", "PH", "CH", "SC"),
    "MCIS": ("MA", "CS"),
    "HPER": ("RE", "PE", "HL", "PED"),
    "BA": ("OMP", "AC", "BA"),
    "FA": ("AR", "TH", "MU"),
    "ROTC": ("MS",),
    "CJ": ("CJ",),
    "ET": ("ET",),
    "SW": ("SW",),
}
ROOT_ACCOUNT = "ROOT"

# Section sequence codes by delivery format.
FORMAT_SEQUENCES: CodeMap = {
    "online": ("E01", "E02", "E03", "E04"),
    "blended": (
        "HE1",
        "HE2",
        "HE3",
        "DE1",
        "DE2",
        "DE3",
        "DE4",
        "DE5",
        "DE6",
        "DE7",
        "DE8",
        "DE9",
        "DE10",
    ),
}
DEFAULT_FORMAT = "on_campus"

# Required date sheet headers, keyed by the corresponding column name in a change record.
SHEET_HEADINGS: Mapping[str, str] = {
    "section_id": "lms_section_id",
    "start_at": "sectionStartDate",
    "end_at": "sectionEndDate",
}


def parse_toml(text: str) -> dict[str, Any]:
    try:
        return tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise JobError(f"The configuration is not valid TOML: {error}") from error


@dataclass(frozen=True)
class Settings:
    """An institution's conventions and safety limits.

    Attributes:
        email_domain: domain of generated student email addresses.
        auth_provider_id: the LMS authentication provider that new users sign in through.
        account_subjects: subject codes by LMS sub-account.
        format_sequences: section sequence codes by delivery format.
        sheet_headings: date sheet headers for ``section_id``, ``start_at`` and ``end_at``.
        max_shrink_pct: maximum percentage a batch upload may shrink from the previous one.
        backfill_live: whether the backfill writes by default, unless the caller overrides it.
    """

    email_domain: str = "students.example"
    auth_provider_id: str = "108"
    account_subjects: CodeMap = field(default_factory=lambda: ACCOUNT_SUBJECTS)
    format_sequences: CodeMap = field(default_factory=lambda: FORMAT_SEQUENCES)
    sheet_headings: Mapping[str, str] = field(default_factory=lambda: SHEET_HEADINGS)
    max_shrink_pct: float = 20.0
    backfill_live: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.backfill_live, bool):
            raise JobError("backfill_live must be true or false, without quotes")
        if (
            not isinstance(self.max_shrink_pct, int | float)
            or not 0 <= self.max_shrink_pct <= 100
        ):
            raise JobError("max_shrink_pct must be a number from 0 to 100")
        for name, codes in [
            *self.account_subjects.items(),
            *self.format_sequences.items(),
        ]:
            if isinstance(codes, str):
                raise JobError(f"The codes of {name} must be a list")
        if set(self.sheet_headings) != set(SHEET_HEADINGS):
            raise JobError(
                f"sheet_headings must give exactly {', '.join(SHEET_HEADINGS)}"
            )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML settings. Unknown keys raise so that typos don't fall back to defaults."""
        values = parse_toml(text)
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise JobError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(**values)
