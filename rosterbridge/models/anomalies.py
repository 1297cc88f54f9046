"""Detect successful imports that are outliers within their term.

The shrink guard checks a single number before an upload. This module checks what the LMS reports
afterwards: loaded rows, deletions and warnings. Each measure is compared on a log scale with the
quartiles for its term, which are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expm1,
    greatest,
    hypot,
    lit,
    log1p,
    map_from_entries,
    percentile,
    struct,
    try_sum,
    when,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.joins import lookup
from rosterbridge.plans import polls
from rosterbridge.sinks.scratch import materialize

LOAD_MEASURES = ("users", "courses", "sections", "enrollments")
MEASURES = (*LOAD_MEASURES, "deletions", "warnings", "errors")

# Robust z-score (distance from the median in units of spread) above which an import is abnormal.
ANOMALY_THRESHOLD = 3.0
# Pseudo-counts, in imports, for shrinking a term's quartiles and spread toward the median term's.
# Spread takes far more imports to estimate, and one outlier in a small sample would inflate it.
PRIOR_IMPORTS, PRIOR_IMPORTS_FOR_SPREAD = 10, 200
# A term with fewer imports reporting deletions has no deletion history, so missing values count
# as 0. In other terms, a missing value indicates a standard upload, which cannot delete.
MIN_DELETION_REPORTS = 10
# Floor on the spread, so that a count of 1 does not flag an otherwise constant measure.
MIN_SPREAD = 0.5
# The standard normal distribution's upper quartile and 90th percentile.
NORMAL_P75, NORMAL_P90 = 0.674, 1.282


def extract_import_measures(import_results: DataFrame) -> DataFrame:
    """Return the measures for each successful import. ``deletions`` is null if not reported."""
    successful_imports = import_results.filter(col("outcome") == "succeeded")
    entity = col("entity")
    count = col("row_count")
    load_counts = (
        polls.get_reported_counts(successful_imports)
        .groupBy("import_id")
        .agg(
            *[F.max(when(entity == name, count)).alias(name) for name in LOAD_MEASURES],
            try_sum(when(entity.endswith("_deleted"), count)).alias("deletions"),
        )
    )
    messages_by_severity = map_from_entries(polls.message_lists())
    message_counts = successful_imports.select(
        "import_id",
        "term_code",
        *[
            array_size(messages_by_severity[severity])
            .cast("bigint")
            .alias(f"{severity}s")
            for severity in polls.MESSAGE_ARRAYS
        ],
    )
    return (
        message_counts.join(load_counts, "import_id", "left")
        .fillna(0, [*LOAD_MEASURES, "warnings", "errors"])
        .select("import_id", "term_code", *MEASURES)
    )


def _compute_baselines(observations: DataFrame) -> DataFrame:
    """Compute quartiles (``lower``, ``usual``, ``upper``) and ``spread`` per measure and term."""
    # Log values are rounded to two decimals, so an exact percentile buffers at most a few thousand
    # distinct values.
    quantiles = percentile("level", [0.25, 0.5, 0.75, 0.9])
    p25, p50, p75, p90 = (quantiles[i] for i in range(4))
    # A measure that is mostly 0, such as warnings, shows its spread only in its upper tail.
    spread = greatest(
        (p75 - p25) / (2 * NORMAL_P75),
        (p90 - p75) / (NORMAL_P90 - NORMAL_P75),
        lit(MIN_SPREAD),
    )
    quartiles = {"lower": p25, "usual": p50, "upper": p75}
    term_stats = observations.groupBy("measure", "term").agg(
        F.count("*").alias("imports"),
        spread.alias("spread"),
        *[quartile.alias(name) for name, quartile in quartiles.items()],
    )

    def cross_term_quantile(name: str, q: float) -> Column:
        return percentile(name, q, col("imports")).over(Window.partitionBy("measure"))

    def prior_weight(prior: int) -> Column:
        return prior / (col("imports") + prior)

    def shrink_to_median(name: str, prior: int = PRIOR_IMPORTS) -> Column:
        return col(name) + prior_weight(prior) * (
            cross_term_quantile(name, 0.5) - col(name)
        )

    # Shrinking toward other terms adds uncertainty proportional to the between-term spread.
    between_term_spread = (
        cross_term_quantile("usual", 0.75) - cross_term_quantile("usual", 0.25)
    ) / (2 * NORMAL_P75)
    uncertainty = prior_weight(PRIOR_IMPORTS) * between_term_spread
    return term_stats.select(
        "measure",
        "term",
        *[shrink_to_median(name).alias(name) for name in quartiles],
        hypot(shrink_to_median("spread", PRIOR_IMPORTS_FOR_SPREAD), uncertainty).alias(
            "spread"
        ),
    )


def flag_abnormal_imports(
    import_results: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each successful import with its most anomalous measure and an ``abnormal`` flag.

    High values are anomalous for every measure, and low values only for enrollments. Deletions are
    scored, and reported in ``observed`` and ``usual``, as a percentage of the affected enrollments.
    """
    measures = materialize(extract_import_measures(import_results))
    term_measures = measures.withColumn("term", fill_null("term_code", ""))
    report_counts = term_measures.groupBy("term").agg(
        F.count("deletions").alias("reports")
    )
    default_deletions = when(col("reports") < MIN_DELETION_REPORTS, 0)
    deleted_count = coalesce("deletions", default_deletions).cast("double")
    affected_count = greatest(deleted_count + col("enrollments"), lit(1))
    observations = (
        lookup(term_measures, report_counts, ["term"])
        .withColumn("deletions", F.round(100 * deleted_count / affected_count, 1))
        .unpivot(["import_id", "term"], list(MEASURES), "measure", "value")
        .filter(col("value") >= 0)
        .withColumn("level", F.round(log1p("value"), 2))
    )
    shortfall = when(col("measure") == "enrollments", col("lower") - col("level"))
    score = NORMAL_P75 + greatest(col("level") - col("upper"), shortfall) / col(
        "spread"
    )
    scored_measure = struct(
        F.round(score, 3).alias("score"),
        "measure",
        col("value").alias("observed"),
        F.round(expm1("usual"), 1).alias("usual"),
    )
    max_scores = (
        lookup(observations, _compute_baselines(observations), ["measure", "term"])
        .groupBy("import_id")
        .agg(F.max(scored_measure).alias("worst"))
    )
    return measures.join(max_scores, "import_id").select(
        *measures.columns, "worst.*", (col("worst.score") > threshold).alias("abnormal")
    )
