"""Helpers for running Spark actions in jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, lit

from rosterbridge.errors import JobError

Result = TypeVar("Result")

# Exceptions raised by a failed Spark action.
SPARK_FAILURES = (PySparkException, Py4JJavaError)

# Far more terms than any calendar has. Exceeding it means that the term column is corrupt.
MAX_TERMS = 10_000


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for every action before returning or raising. Actions inherit the caller's job group.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse within the context. Lost cache blocks are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def collect_per_term(df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per term. Jobs collect nothing larger to the driver."""
    rows = df.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise JobError(
            f"The data names more than {MAX_TERMS} terms; check its term codes"
        )
    return rows


def create_term_df(spark: SparkSession, terms: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``term_code``."""
    codes = array(*map(lit, sorted(set(terms)))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(codes).alias("term_code"))
