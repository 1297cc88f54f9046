"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rosterbridge.actions import run_concurrently
from rosterbridge.errors import JobError
from rosterbridge.sinks.location import Location, SessionFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 8

_folders: WeakKeyDictionary[DataFrame, SessionFolder] = WeakKeyDictionary()


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="rosterbridge-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise JobError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _create_local_folder()


def create_scratch_folder(spark: SparkSession) -> SessionFolder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return Location(spark, get_checkpoint_folder(spark)).session_folder("rosterbridge")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of on garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers in the block to avoid sorting by the partition column."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Unlike ``checkpoint()``, this gives downstream plans column pruning and an actual size instead
    of an inherited estimate, which iterative self-joins would square on every iteration.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    with shuffles_removed(spark):
        rows.write.parquet((folder / "rows").uri, compression="zstd")
    table = spark.read.schema(rows.schema).parquet((folder / "rows").uri)
    _folders[table] = folder
    return table


def materialize_by(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize a DataFrame partitioned by ``partition_col`` to enable partition pruning.

    The column must hold booleans or low-cardinality, non-empty labels. It is last in the result.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    with shuffles_removed(spark), _concurrent_partition_writers(spark):
        rows.write.parquet(
            (folder / "rows").uri, partitionBy=partition_col, compression="zstd"
        )
    table = spark.read.schema(rows.schema).parquet((folder / "rows").uri)
    _folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _folders.pop(table).remove()


def materialize_all(first: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        first.sparkSession, [partial(materialize, df) for df in (first, *others)]
    )
