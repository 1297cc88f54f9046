"""Datasets shared by jobs and queries, and their lineage."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterbridge.errors import UnknownTermError
from rosterbridge.operators.joins import anti_join
from rosterbridge.plans import (
    backfill,
    extracts,
    guards,
    identities,
    imports,
    polls,
    section_dates,
    terms,
    user_fetches,
)
from rosterbridge.settings import Settings
from rosterbridge.sources.snapshots import Snapshots
from rosterbridge.sources.tables import Override, Tables

# Selected term codes, or None for all terms.
Terms = Iterable[str] | None

_TABLES_BY_TERM = ("registrations", "class_sections", "teaching_assignments")
_ENROLLMENT_SOURCES = (
    "registrations",
    "identities",
    "status_codes",
    "class_sections",
    "teaching_assignments",
)


@dataclass(frozen=True)
class Campus:
    """One institution's datasets. All are lazy plans; only the term list is collected eagerly.

    Attributes:
        tables: the source tables.
        settings: the institution's configuration.
        terms: the term codes to include, or None for all. The filter is pushed down to the scans.
        snapshots: saved snapshots of the LMS's terms, courses and users.
            If None, these are derived from the source tables.
        registrants: the materialized ``term_registrants`` of these tables, covering at least these
            terms. If set, term resolution and the user import need not scan the registrations.
    """

    tables: Tables
    settings: Settings = field(default_factory=Settings)
    terms: tuple[str, ...] | None = None
    snapshots: Snapshots | None = None
    registrants: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        terms: Terms = None,
        settings: Settings | None = None,
    ) -> Campus:
        """Open a campus from a folder or reuse the given one, applying any terms and settings."""
        campus = source if isinstance(source, Campus) else cls(Tables(spark, source))
        if settings:
            campus = replace(campus, settings=settings)
        return campus if terms is None else campus.for_terms(terms)

    def for_terms(self, codes: Iterable[str]) -> Campus:
        if isinstance(codes, str):
            raise TypeError("Give a list of term codes, not one string")
        return replace(self, terms=tuple(dict.fromkeys(codes)))

    def with_snapshots(self, snapshots: Snapshots) -> Campus:
        return replace(self, snapshots=snapshots)

    def with_registrants(self, registrants: DataFrame) -> Campus:
        return replace(self, registrants=registrants)

    def with_tables(self, **tables: Override) -> Campus:
        return replace(self, tables=self.tables.using(**tables))

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def __getitem__(self, name: str) -> DataFrame:
        """Read a source table, filtering term-scoped registrar tables to this campus's terms."""
        df = self.tables.read(name)
        return self.in_terms(df) if name in _TABLES_BY_TERM else df

    def in_terms(self, df: DataFrame, term_col: str = "term_code") -> DataFrame:
        return (
            df
            if self.terms is None
            else df.filter(col(term_col).isin(list(self.terms)))
        )

    def require_known_terms(self) -> None:
        """Raise ``UnknownTermError`` if an explicitly requested term is not active in the LMS."""
        unknown_terms = (
            sorted(set(self.terms) - set(self.known_terms)) if self.terms else []
        )
        if unknown_terms:
            raise UnknownTermError(
                f"The LMS has no active term with code {', '.join(unknown_terms)}"
            )

    # LMS state

    @cached_property
    def active_terms(self) -> DataFrame:
        return (
            self.snapshots.terms()
            if self.snapshots
            else terms.active_terms(self["lms_terms"])
        )

    @cached_property
    def known_terms(self) -> dict[str, int]:
        """LMS ids by term code, for this campus's terms in the LMS. Triggers a small Spark job."""
        return terms.get_term_ids(self.in_terms(self.active_terms, "sis_term_id"))

    @cached_property
    def registrar_terms(self) -> DataFrame:
        registered_df = (
            self["registrations"] if self.registrants is None else self._own_registrants
        )
        return terms.registrar_terms(registered_df, self["class_sections"])

    @cached_property
    def resolved_terms(self) -> DataFrame:
        return self.in_terms(terms.resolve(self.registrar_terms, self.active_terms))

    @cached_property
    def term_courses(self) -> DataFrame:
        """The current LMS course listing, which is ahead of the snapshot right after an import."""
        return terms.term_courses(self["lms_courses"], self.known_terms)

    @cached_property
    def course_snapshot(self) -> DataFrame:
        return (
            self.snapshots.courses(self.terms) if self.snapshots else self.term_courses
        )

    @cached_property
    def user_snapshot(self) -> DataFrame:
        if self.snapshots:
            return self.snapshots.users()
        return user_fetches.get_latest_users(self["landed_files"])

    @cached_property
    def known_course_ids(self) -> DataFrame:
        return imports.known_course_ids(self.course_snapshot)

    @cached_property
    def known_user_ids(self) -> DataFrame:
        return imports.known_user_ids(self.user_snapshot)

    # Registrar extracts and LMS imports

    @cached_property
    def term_registrants(self) -> DataFrame:
        return extracts.term_registrants(self["registrations"], self["status_codes"])

    @cached_property
    def _own_registrants(self) -> DataFrame | None:
        return None if self.registrants is None else self.in_terms(self.registrants)

    @cached_property
    def terms_with_students(self) -> DataFrame:
        return extracts.terms_with_students(
            self["registrations"],
            self["identities"],
            self["status_codes"],
            self._own_registrants,
        )

    @cached_property
    def students_extract(self) -> DataFrame:
        return extracts.students(
            self["registrations"],
            self["identities"],
            self["status_codes"],
            self.settings.email_domain,
            self._own_registrants,
        )

    @cached_property
    def courses_extract(self) -> DataFrame:
        return extracts.courses(
            self["class_sections"], self["catalog_versions"], self.settings
        )

    @cached_property
    def enrollments_extract(self) -> DataFrame:
        return extracts.enrollments(
            **{name: self[name] for name in _ENROLLMENT_SOURCES}
        )

    @cached_property
    def weighted_enrollments(self) -> DataFrame:
        return extracts.weighted_enrollments(
            **{name: self[name] for name in _ENROLLMENT_SOURCES}
        )

    @cached_property
    def offerings(self) -> DataFrame:
        """The course extract with one row per section, using the title selected for import."""
        titles_df = extracts.deduplicate_catalog_titles(self["catalog_versions"])
        return extracts.courses(self["class_sections"], titles_df, self.settings)

    @cached_property
    def new_offerings(self) -> DataFrame:
        """The offerings, excluding courses that already exist in the LMS for the same term."""
        return anti_join(self.offerings, self.known_course_ids)

    @cached_property
    def users_import(self) -> DataFrame:
        return imports.users(
            self.students_extract, self.known_user_ids, self.settings.auth_provider_id
        )

    @cached_property
    def courses_import(self) -> DataFrame:
        return imports.courses(self.new_offerings)

    @cached_property
    def sections_import(self) -> DataFrame:
        return imports.sections(self.new_offerings)

    @cached_property
    def enrollments_import(self) -> DataFrame:
        return imports.enrollments(self.weighted_enrollments)

    @cached_property
    def upload_modes(self) -> DataFrame:
        return guards.upload_modes(self.resolved_terms, self.new_offerings)

    # Backfill from the LMS to the registrar

    @cached_property
    def own_sections(self) -> DataFrame:
        return backfill.own_sections(self["lms_sections"], self.term_courses)

    @cached_property
    def skipped_sections(self) -> DataFrame:
        return backfill.skipped_sections(self["lms_sections"], self.term_courses)

    @cached_property
    def gathered_sections(self) -> DataFrame:
        return backfill.gathered_sections(self.own_sections, self.term_courses)

    @cached_property
    def gathered_enrollments(self) -> DataFrame:
        return backfill.gathered_enrollments(
            self["lms_enrollments"], self.term_courses, self.own_sections
        )

    @cached_property
    def person_numbers(self) -> DataFrame:
        return identities.person_numbers(self["identities"])

    @cached_property
    def resolved_enrollments(self) -> DataFrame:
        return backfill.resolve_people(self.gathered_enrollments, self.person_numbers)

    # Landed files

    @cached_property
    def import_results(self) -> DataFrame:
        return self.in_terms(polls.get_import_results(self["landed_files"]))

    @cached_property
    def sheet_records(self) -> DataFrame:
        return section_dates.sheet_records(
            self["landed_files"], self.settings.sheet_headings
        )

    @cached_property
    def section_changes(self) -> DataFrame:
        return section_dates.changes(self.sheet_records)


# A query's data source: a folder of source tables, or a configured campus.
Source = str | Campus
