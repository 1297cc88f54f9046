"""Predict the probability that each seat is dropped.

Each categorical attribute of a seat, such as its subject or student, is target-encoded with its
drop rate in other terms, and a logistic regression is fitted to the encoded features. Training
uses leave-one-term-out encoding, which matches how seats in a new term are scored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from rosterbridge.functions.codes import is_registered
from rosterbridge.functions.columns import fill_null
from rosterbridge.models.features import deterministic_sum
from rosterbridge.operators.joins import lookup, semi_join
from rosterbridge.plans.extracts import SEAT_KEY, SECTION_KEY
from rosterbridge.sinks.scratch import materialize, materialize_all, release
from rosterbridge.sinks.table_store import StoredTables, TableTransaction

SECTION_ATTRIBUTES = ("subject", "course", "level", "format", "status")
FEATURES = (*SECTION_ATTRIBUTES, "student")

# Pseudo-count, in seats, used to smooth each drop rate towards the overall rate.
SMOOTHING_PRIOR_COUNT = 20
# Outcomes within a section are correlated, so a section's weight saturates at this many seats.
# Otherwise one campus-wide section would dominate the rate for its subject and format.
SECTION_WEIGHT = 100
# Training features are rounded to multiples of this, then aggregated into weighted examples.
FEATURE_BIN_WIDTH = 0.1
# Number of equal-width risk bins used to compute the area under the ROC curve.
AUC_BINS = 10_000


def label_dropped_seats(registrations: DataFrame) -> DataFrame:
    """Return one row per seat, labelled ``dropped`` unless its latest status is registered."""
    last_registered = F.max(when(is_registered(), col("activity_date")))
    return registrations.groupBy(*SEAT_KEY).agg(
        (~last_registered.eqNullSafe(F.max("activity_date"))).alias("dropped")
    )


@dataclass(frozen=True)
class DropRiskModel:
    """Logistic regression over the log-odds ``lift`` of each section attribute and student."""

    fact_lifts: DataFrame
    student_lifts: DataFrame
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        sections: DataFrame,
        bin_width: float | None = FEATURE_BIN_WIDTH,
    ) -> DropRiskModel:
        """Fit the model to labelled seats in known sections. With no such seats, every risk is 0.5.

        If ``bin_width`` is None, the weights are fitted to the unrounded features.
        """
        training_df = materialize(semi_join(training_df, sections.select(*SECTION_KEY)))
        attribute_history, student_history = materialize_all(
            _aggregate_attribute_history(training_df, sections),
            _count_seats_and_drops(training_df, "pidm"),
        )
        totals = [fill_null(F.sum(name), 0) for name in ("seats", "drops")]
        seat_count, drop_count = student_history.agg(*totals).first()
        base_rate = (drop_count + 1) / (seat_count + 2)

        intercept = math.log(base_rate / (1 - base_rate))
        weights = [0.0] * len(FEATURES)
        if 0 < drop_count < seat_count:
            student_lifts = _compute_leave_one_term_out_lifts(
                student_history, ["pidm"], base_rate
            )
            attribute_lifts = _compute_leave_one_term_out_lifts(
                attribute_history, ["fact", "value"], base_rate
            )
            examples = _with_features(
                training_df, sections, attribute_lifts, student_lifts
            )
            intercept, weights = _fit_regression(examples, bin_width)
        release(training_df)
        return cls(
            _compute_lifts(attribute_history, ["fact", "value"], base_rate),
            _compute_lifts(student_history, ["pidm"], base_rate),
            intercept,
            dict(zip(FEATURES, weights)),
        )

    def score(self, new_seats: DataFrame, sections: DataFrame) -> DataFrame:
        """Return seats in known sections with their predicted ``risk``, using only the seat keys."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return _with_features(
            new_seats, sections, self.fact_lifts, self.student_lifts
        ).select(*new_seats.columns, (1 / (1 + exp(-log_odds))).alias("risk"))

    def save(self, transaction: TableTransaction) -> None:
        transaction.write(
            replace={"fact_lifts": self.fact_lifts, "student_lifts": self.student_lifts}
        )
        transaction.notes.update(intercept=self.intercept, weights=dict(self.weights))

    @classmethod
    def load(cls, store: StoredTables) -> DropRiskModel:
        tables = store.read("fact_lifts"), store.read("student_lifts")
        return cls(*tables, store.notes["intercept"], store.notes["weights"])


def quality(scored: DataFrame, auc_steps: int = AUC_BINS) -> DataFrame:
    """Return one row of metrics for a term's scored seats: actual drops, expected drops and
    ROC AUC. The AUC is null unless both classes are present."""
    bins = scored.groupBy(
        "term_code", floor(col("risk") * auc_steps).alias("step")
    ).agg(
        count_if("dropped").alias("drops"),
        count_if(~col("dropped")).alias("stays"),
        F.sum("risk").alias("risk"),
    )
    cumulative_stays = F.sum("stays").over(
        Window.partitionBy("term_code").orderBy("step")
    )
    concordant_pairs = col("drops") * (cumulative_stays - col("stays") / 2)
    total_pairs = F.sum("drops").cast("double") * F.sum("stays")
    return bins.withColumn("outranked", concordant_pairs).agg(
        fill_null(F.sum(col("drops") + col("stays")), 0).alias("seats"),
        fill_null(F.sum("drops"), 0).alias("drops"),
        F.sum("risk").alias("expected_drops"),
        try_divide(F.sum("outranked"), total_pairs).alias("auc"),
    )


def _count_seats_and_drops(training_df: DataFrame, key: str) -> DataFrame:
    return training_df.groupBy("term_code", key).agg(
        count("*").alias("seats"), count_if("dropped").alias("drops")
    )


def _unpivot_section_attributes(sections: DataFrame) -> DataFrame:
    id_cols = [name for name in sections.columns if name not in SECTION_ATTRIBUTES]
    return sections.unpivot(id_cols, list(SECTION_ATTRIBUTES), "fact", "value")


def _aggregate_attribute_history(
    training_df: DataFrame, sections: DataFrame
) -> DataFrame:
    """Sum weighted seat and drop counts by term, section attribute and value."""
    weight = 1 / (1 + col("seats") / SECTION_WEIGHT)
    weighted_sums = [
        deterministic_sum(col(name) * weight).alias(name) for name in ("seats", "drops")
    ]
    section_counts = _count_seats_and_drops(training_df, "crn").join(
        sections, SECTION_KEY
    )
    return (
        _unpivot_section_attributes(section_counts)
        .groupBy("term_code", "fact", "value")
        .agg(*weighted_sums)
    )


def _log_odds_lift(seat_count: Column, drop_count: Column, base_rate: float) -> Column:
    """Return the log-odds of the smoothed drop rate minus that of the base rate; 0 with no data."""
    log_drop_ratio = log1p(drop_count / (SMOOTHING_PRIOR_COUNT * base_rate))
    log_stay_ratio = log1p(
        (seat_count - drop_count) / (SMOOTHING_PRIOR_COUNT * (1 - base_rate))
    )
    return (log_drop_ratio - log_stay_ratio).alias("lift")


def _compute_lifts(history: DataFrame, keys: list[str], base_rate: float) -> DataFrame:
    return history.groupBy(*keys).agg(
        _log_odds_lift(F.sum("seats"), F.sum("drops"), base_rate)
    )


def _compute_leave_one_term_out_lifts(
    history: DataFrame, keys: list[str], base_rate: float
) -> DataFrame:
    """Compute each term's lifts from all other terms. A window partition has one row per term."""

    def sum_other_terms(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys)) - col(name)

    return history.select(
        "term_code",
        *keys,
        _log_odds_lift(sum_other_terms("seats"), sum_other_terms("drops"), base_rate),
    )


def _with_features(
    seats: DataFrame,
    sections: DataFrame,
    attribute_lifts: DataFrame,
    student_lifts: DataFrame,
) -> DataFrame:
    """Add a column for each feature. Attribute lifts are joined once per section, not per seat."""

    def with_lift(df: DataFrame, lifts: DataFrame) -> DataFrame:
        return lookup(df, lifts, lifts.drop("lift").columns, "left")

    section_features = (
        with_lift(_unpivot_section_attributes(sections), attribute_lifts)
        .groupBy(*SECTION_KEY)
        .agg(
            *[
                F.max(when(col("fact") == attribute, col("lift"))).alias(attribute)
                for attribute in SECTION_ATTRIBUTES
            ]
        )
    )
    seat_features = with_lift(seats, student_lifts).withColumnRenamed("lift", "student")
    return lookup(seat_features, section_features, SECTION_KEY).fillna(
        0.0, list(FEATURES)
    )


def _fit_regression(
    examples: DataFrame, bin_width: float | None
) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights, rounded so summation order cannot affect them.

    Seats in the same feature bins are aggregated into weighted examples, so the optimiser
    iterates over a grid of bounded size rather than over all seats.
    """
    if bin_width:
        examples = examples.withColumns(
            {name: rint(col(name) / bin_width) * bin_width for name in FEATURES}
        )
    label = col("dropped").cast("double").alias("label")
    weighted_examples = materialize(examples.groupBy(*FEATURES, label).count())
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    model = regression.fit(assembler.transform(weighted_examples))
    release(weighted_examples)
    return round(model.intercept, 4), [
        round(float(coef), 4) for coef in model.coefficients
    ]
