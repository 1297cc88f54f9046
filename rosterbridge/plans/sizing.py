"""Size metrics for terms, accounts and sections: exact, or fast approximations with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from rosterbridge.functions.codes import is_registered
from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.joins import lookup
from rosterbridge.plans.extracts import SEAT_KEY, SECTION_KEY

ALL = "ALL"

# A theta sketch of 2**14 entries is exact up to that size and has a standard error of 0.8% beyond.
HEADCOUNT_SKETCH_BITS = 14
# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch of this size has a count error below 0.04% of the total row count.
SKETCH_MAX_ITEMS_TRACKED = 10_000
LARGE_SECTION_SHARE = 0.01


def compute_department_load(
    registrations: DataFrame, offerings: DataFrame
) -> DataFrame:
    """Aggregate sections, seats, students and credits by term, account and format, with subtotals."""
    dimensions = ["term_code", "account_id", "course_format"]

    def roll_up(
        df: DataFrame, *measures: Column, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        grouping_sets = [[*dimensions[:depth], *extra_keys] for depth in (3, 2, 1)]
        return (
            df.groupingSets(grouping_sets, *dimensions, *extra_keys)
            .agg(*measures)
            .fillna(ALL, dimensions[1:])
        )

    # All measures except distinct students are additive, so pre-aggregate them per section.
    active_registrations = registrations.filter(is_registered())
    section_totals = (
        active_registrations.groupBy(*SEAT_KEY)
        .agg(fill_null(F.max("credit_hr"), 0).alias("credits"))
        .groupBy(*SECTION_KEY)
        .agg(count("*").alias("seats"), F.sum("credits").alias("credits"))
    )
    additive_totals = roll_up(
        section_totals.join(offerings, SECTION_KEY),
        count("*").alias("sections"),
        F.sum("seats").alias("seats"),
        F.sum("credits").cast("decimal(20,3)").alias("credit_hours"),
    )
    # Count distinct students with a bitmap of 64 consecutive person numbers per word. This is
    # exact, and shuffles one row per word where a distinct count would shuffle one per student.
    bucketed = lookup(active_registrations, offerings, SECTION_KEY).withColumn(
        "word", shiftright("pidm", 6)
    )
    bitmap = bit_or(expr("shiftleft(1L, int(pidm & 63))")).alias("bits")
    student_counts = (
        roll_up(bucketed, bitmap, extra_keys=["word"])
        .groupBy(*dimensions)
        .agg(F.sum(bit_count("bits")).alias("students"))
    )
    return additive_totals.join(student_counts, dimensions).select(
        *dimensions, "sections", "seats", "students", "credit_hours"
    )


def estimate_headcounts(registrations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate distinct students per term and account, per term, per account and overall.

    Sketches are built once at the finest grain and merged for the coarser grains.
    """
    sketches = (
        lookup(registrations.filter(is_registered()), accounts, SECTION_KEY)
        .groupBy("term_code", "account_id")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("pidm", HEADCOUNT_SKETCH_BITS).alias("people"),
        )
    )
    grains = lit(["term_account", "term", "account", "total"])
    merged_sketch = theta_union_agg("people", HEADCOUNT_SKETCH_BITS)
    return (
        sketches.cube("term_code", "account_id")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("rows").alias("registration_rows"),
            theta_sketch_estimate(merged_sketch).alias("students"),
        )
        .select("grain", "term_code", "account_id", "registration_rows", "students")
        .fillna(ALL, ["term_code", "account_id"])
    )


def compute_section_sizes(registrations: DataFrame) -> DataFrame:
    """Count the distinct registered ``students`` in each non-empty section."""
    return (
        registrations.filter(is_registered())
        .groupBy(*SECTION_KEY)
        .agg(count_distinct("pidm").alias("students"))
    )


def estimate_size_quantiles(registrations: DataFrame) -> DataFrame:
    """Return each term's section count, maximum section size and approximate size quantiles."""
    estimates = percentile_approx(
        "students", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_section_sizes(registrations)
        .groupBy("term_code")
        .agg(
            count("*").alias("sections"),
            F.max("students").alias("max_size"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_large_sections(
    registrations: DataFrame, share: float = LARGE_SECTION_SHARE
) -> DataFrame:
    """Return every section with at least ``share`` of its term's rows, and none below ``share / 2``.

    Tasks shuffle one fixed-size sketch per term instead of a count per section. The threshold is
    midway between the two bounds, so the margin on each side exceeds the sketch's maximum error.
    """
    # At most 2 / share sections can each have share / 2 of the rows.
    max_candidates = int(2 / share) + 1
    frequent_items = call_function(
        "approx_top_k",
        col("crn"),
        lit(max_candidates),
        lit(max(SKETCH_MAX_ITEMS_TRACKED, 10 * max_candidates)),
    )
    return (
        registrations.groupBy("term_code")
        .agg(count("*").alias("term_rows"), frequent_items.alias("frequent"))
        .select(
            "term_code", "term_rows", inline("frequent").alias("crn", "estimated_rows")
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("term_rows"))
        .select("term_code", "crn", "term_rows", "estimated_rows")
    )
