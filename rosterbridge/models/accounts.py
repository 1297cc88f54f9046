"""Predict a course's sub-account from the words in its titles.

The classifier is naive Bayes. The model is just a table of counts, so a course can be held out by
subtracting its own words. This gives leave-one-out predictions for all courses in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    explode_outer,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    nullif,
    regexp_extract_all,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rosterbridge.functions.codes import sub_account
from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.text import has_text
from rosterbridge.models.features import deterministic_sum
from rosterbridge.operators.joins import lookup
from rosterbridge.plans.extracts import COURSE_KEY
from rosterbridge.settings import ROOT_ACCOUNT, CodeMap

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudo-count, in courses, for smoothing each word's account distribution toward the class priors.
PRIOR_COURSES = 10


def compute_account_suggestions(
    catalog_versions: DataFrame, account_subjects: CodeMap
) -> DataFrame:
    """Return each titled course's subject-based ``account_id`` and title-based suggestion."""
    course_columns = [*COURSE_KEY, "account_id"]
    titled_courses = catalog_versions.filter(has_text("title")).withColumn(
        "account_id", sub_account("subj_code", account_subjects)
    )
    is_labelled = col("account_id") != ROOT_ACCOUNT
    word = explode_outer(regexp_extract_all(lower("title"), lit(WORD_PATTERN), 0))
    course_words = titled_courses.select(*course_columns, word.alias("word")).distinct()

    # Both the collected counts and each word's map have at most one entry per configured account.
    labelled_courses = (
        titled_courses.filter(is_labelled).select(*course_columns).distinct()
    )
    course_counts = dict(labelled_courses.groupBy("account_id").count().collect())
    word_counts = (
        course_words.filter(is_labelled)
        .groupBy("word", "account_id")
        .count()
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("account_id", "count"))).alias("uses")
        )
    )

    def leave_one_out(count: Column | int, account: str) -> Column:
        return count - (col("account_id") == account).cast("int")

    def compute_prior(account: str) -> Column:
        """Return the account's fraction of the other labelled courses, or null if it has none."""
        other_count = nullif(leave_one_out(course_counts[account], account), lit(0))
        return try_divide(
            other_count, sum(course_counts.values()) - is_labelled.cast("int")
        )

    def score_account(account: str) -> Column:
        prior = compute_prior(account)
        word_count = leave_one_out(try_element_at("uses", lit(account)), account)
        log_likelihood = deterministic_sum(log1p(word_count / (PRIOR_COURSES * prior)))
        score = log(prior) + fill_null(log_likelihood, 0)
        return struct(score.alias("score"), lit(account).alias("account"))

    null_score = lit(None).cast("struct<score:double,account:string>")
    return (
        lookup(course_words, word_counts, ["word"], "left")
        .groupBy(*course_columns)
        .agg(
            array_max(
                array(null_score, *map(score_account, sorted(course_counts)))
            ).alias("best")
        )
        .select(
            *course_columns,
            when(col("best.score").isNotNull(), col("best.account")).alias(
                "suggested_account"
            ),
        )
    )


def quality(suggested: DataFrame) -> DataFrame:
    """Return one row with the number of labelled courses and the accuracy of their suggestions."""
    is_correct = col("suggested_account").eqNullSafe(col("account_id"))
    return suggested.filter(col("account_id") != ROOT_ACCOUNT).agg(
        F.count("*").alias("labelled_courses"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
