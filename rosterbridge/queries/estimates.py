"""Estimation queries based on bounded-error sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.campus import Campus, Source, Terms
from rosterbridge.jobs import estimates
from rosterbridge.models import anomalies, duplicates
from rosterbridge.plans import extracts, sizing
from rosterbridge.queries.defaults import COMING_TERM
from rosterbridge.workspace import Workspace


def approx_headcounts(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Estimate distinct student counts by term and sub-account, for sizing LMS accounts."""
    campus = Campus.open(spark, source, terms)
    accounts = extracts.section_accounts(campus["class_sections"], campus.settings)
    return sizing.estimate_headcounts(campus["registrations"], accounts)


def approx_section_size_quantiles(
    spark: SparkSession, source: Source, terms: Terms = None
) -> DataFrame:
    """Estimate median and upper quantiles of section size per term to sanity-check an extract."""
    return sizing.estimate_size_quantiles(
        Campus.open(spark, source, terms)["registrations"]
    )


def approx_large_sections(
    spark: SparkSession, source: Source, share: float = sizing.LARGE_SECTION_SHARE
) -> DataFrame:
    """Return sections that account for a large share of their term's registrations."""
    return sizing.find_large_sections(
        Campus.open(spark, source)["registrations"], share
    )


def drop_risk_scores(
    spark: SparkSession,
    source: Source,
    term: str = COMING_TERM,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the drop risk of each registration in a term with a model trained on other terms."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    scores = estimates.score_drop_risk(campus, workspace, term).rows
    return scores.select("crn", "pidm", "dropped", "risk")


def section_demand_forecast(
    spark: SparkSession,
    source: Source,
    term: str = COMING_TERM,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast a term's student count per section with a model trained on other terms."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    forecasts = estimates.forecast_demand(campus, workspace, term).rows
    return forecasts.select("crn", "students", "forecast")


def account_suggestions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Suggest a sub-account for each course from its titles, for use with unmapped subjects."""
    campus = Campus.open(spark, source)
    workspace = Workspace.at(spark, output_dir)
    return estimates.suggest_accounts(campus, workspace).rows


def duplicate_person_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return likely duplicate pairs of registrar person records, highest confidence first."""
    campus = Campus.open(spark, source)
    return duplicates.find_duplicate_candidates(
        campus["identities"], campus["registrations"]
    )


def abnormal_import_detection(
    spark: SparkSession, source: Source, threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Score successful imports against their term's baseline load, deletion and message counts."""
    return anomalies.flag_abnormal_imports(
        Campus.open(spark, source).import_results, threshold
    )
