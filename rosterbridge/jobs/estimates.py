"""Jobs that train and save models and evaluate them on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterbridge.campus import Campus
from rosterbridge.functions.codes import is_offered
from rosterbridge.models import accounts, demand, drop_risk
from rosterbridge.models.features import get_section_attributes
from rosterbridge.sinks.scratch import materialize
from rosterbridge.sinks.table_store import TableTransaction
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Estimates:
    """A model's predictions and evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, Any]


def score_drop_risk(
    campus: Campus,
    workspace: Workspace,
    term: str,
    feature_step: float | None = drop_risk.FEATURE_BIN_WIDTH,
) -> Estimates:
    """Train a drop risk model on all other terms, save it, and score the seats in ``term``."""
    sections = materialize(
        get_section_attributes(campus["class_sections"], campus.settings)
    )
    seats = drop_risk.label_dropped_seats(campus["registrations"])
    is_holdout = col("term_code") == term
    with workspace.model("drop_risk").changing() as transaction:
        training_data = seats.filter(~is_holdout), sections.filter(~is_holdout)
        drop_risk.DropRiskModel.fit(*training_data, feature_step).save(transaction)
        saved_model = drop_risk.DropRiskModel.load(transaction)
        predictions = saved_model.score(
            seats.filter(is_holdout), sections.filter(is_holdout)
        )
        return _save_estimates(predictions, drop_risk.quality, transaction)


def forecast_demand(campus: Campus, workspace: Workspace, term: str) -> Estimates:
    """Train a demand model on all other terms, save it, and forecast section sizes for ``term``."""
    offered_sections = get_section_attributes(
        campus["class_sections"].filter(is_offered()), campus.settings
    )
    sections = demand.add_student_counts(offered_sections, campus["registrations"])
    is_holdout = col("term_code") == term
    with workspace.model("section_demand").changing() as transaction:
        demand.DemandModel.fit(sections.filter(~is_holdout)).save(transaction)
        forecasts = demand.DemandModel.load(transaction).forecast(
            sections.filter(is_holdout)
        )
        return _save_estimates(forecasts, demand.quality, transaction)


def suggest_accounts(campus: Campus, workspace: Workspace) -> Estimates:
    """Suggest a sub-account for each course from all other courses' titles (leave-one-out)."""
    suggestions = accounts.compute_account_suggestions(
        campus["catalog_versions"], campus.settings.account_subjects
    )
    with workspace.model("account_suggestions").changing() as transaction:
        return _save_estimates(suggestions, accounts.quality, transaction)


def _save_estimates(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    transaction: TableTransaction,
) -> Estimates:
    """Save the predictions and their evaluation metrics in the same transaction as the model."""
    saved_predictions = transaction.replace("estimates", predictions)
    transaction.notes["quality"] = metrics = (
        evaluate(saved_predictions).first().asDict()
    )
    log.info("Held-out quality of %s: %s", transaction.root.name, metrics)
    return Estimates(saved_predictions, metrics)
