"""Forecast the number of students in a section.

Log section size is modelled as a global mean plus one effect per feature group. Effects are fitted
from the most general to the most specific, each on the residuals of the previous ones, so an unseen
course still gets a forecast from its level, format and subject.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expm1, greatest, lit, log1p

from rosterbridge.actions import collect_per_term
from rosterbridge.functions.columns import map_lookup, fill_null
from rosterbridge.models.features import deterministic_sum
from rosterbridge.operators.joins import lookup
from rosterbridge.plans.extracts import SECTION_KEY
from rosterbridge.plans.sizing import compute_section_sizes
from rosterbridge.sinks.scratch import materialize
from rosterbridge.sinks.table_store import StoredTables, TableTransaction

EFFECT_FEATURES = {
    "kind": ["level", "format"],
    "subject": ["subject"],
    "course": ["course"],
}
# Pseudo-count, in sections, for shrinking each effect toward zero.
PRIOR_SECTIONS = 1


def add_student_counts(sections: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add a ``students`` count to each section, defaulting to 0."""
    return sections.join(
        compute_section_sizes(registrations), SECTION_KEY, "left"
    ).fillna(0, ["students"])


@dataclass(frozen=True)
class DemandModel:
    """Additive model of ``log(1 + students)``: a mean plus one effects table per feature group."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, training_df: DataFrame) -> DemandModel:
        """Fit on the output of ``add_student_counts``. With no training data, every forecast is 0.

        A term whose sections are nearly all empty has been truncated or has not opened, and says
        little about demand. Each term is therefore weighted by the square of its fraction of
        non-empty sections.
        """
        df = materialize(training_df).withColumn("rest", log1p("students"))
        terms = collect_per_term(
            df.groupBy("term_code").agg(
                ((count_if(col("students") > 0) / count("*")) ** 2).alias("weight"),
                count("*").alias("sections"),
                deterministic_sum(col("rest")).alias("total"),
            )
        )
        total_weight = math.fsum(term.weight * term.sections for term in terms)
        mean = (
            math.fsum(term.weight * term.total for term in terms) / total_weight
            if total_weight
            else 0.0
        )

        weights = map_lookup(
            "term_code", {term.term_code: term.weight for term in terms}, "double"
        )
        df = df.withColumns({"weight": weights, "rest": col("rest") - mean})
        residual_sum = deterministic_sum(col("weight") * col("rest"))
        weight_sum = deterministic_sum(col("weight"))
        effects = {}
        for name, features in EFFECT_FEATURES.items():
            effect = (residual_sum / (weight_sum + PRIOR_SECTIONS)).alias(
                name + "_effect"
            )
            effects[name] = materialize(df.groupBy(*features).agg(effect))
            df = lookup(df, effects[name], features)
            df = df.withColumn("rest", col("rest") - col(name + "_effect"))
        return cls(mean, effects)

    def forecast(self, sections: DataFrame) -> DataFrame:
        """Add a ``forecast`` to each section, using only its feature columns."""
        df, log_size = sections, lit(self.mean)
        for name, features in EFFECT_FEATURES.items():
            df = lookup(df, self.effects[name], features, "left")
            log_size += fill_null(name + "_effect", 0.0)
        size = greatest(expm1(log_size), lit(0.0))
        return df.select(*sections.columns, size.alias("forecast"))

    def save(self, transaction: TableTransaction) -> None:
        transaction.write(replace=self.effects)
        transaction.notes["mean"] = self.mean

    @classmethod
    def load(cls, store: StoredTables) -> DemandModel:
        effects = {name: store.read(name) for name in EFFECT_FEATURES}
        return cls(store.notes["mean"], effects)


def quality(forecasts: DataFrame) -> DataFrame:
    """Summarize a term's forecasts in one row: section count, mean size and mean absolute error."""
    return forecasts.agg(
        count("*").alias("sections"),
        avg("students").alias("mean_size"),
        avg(F.abs(col("forecast") - col("students"))).alias("mean_absolute_error"),
    )
