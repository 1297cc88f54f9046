"""Run this package's Arrow and NumPy kernels in Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from rosterbridge.sinks.scratch import create_scratch_folder

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Kernels use tens of bytes of memory per byte of text, and run fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(files(package), package):
            archive.writestr(path, source)
    folder = create_scratch_folder(spark)
    folder.create_file(name := f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).qualified)
    _shipped_contexts.add(spark.sparkContext)


def iter_slices(
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield non-empty slices in row order, each at most ``max_bytes`` unless it is a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from iter_slices(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def _iter_releasing_memory(results: Iterable[Rows]) -> Iterator[Rows]:
    """Yield ``results``, then release unused Arrow memory.

    Arrow's allocator retains freed memory, and worker processes are reused across tasks.
    """
    yield from results
    pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship the library to the executors and run ``kernel`` per partition with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_releasing_memory(kernel(batches)), schema
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``."""
    return map_partitions(
        df, lambda batches: map(kernel, iter_slices(batches, max_bytes)), schema
    )


def apply_arrow_udf(
    spark: SparkSession,
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    data_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of ``column`` as an Arrow UDF, returning one result per row."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_releasing_memory(map(kernel, iter_slices(arrays, max_bytes)))

    ship_library(spark)
    return arrow_udf(apply_to_slices, data_type)(column)


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path for use within a task."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
