"""JSON Lines outputs, which tasks can write and read in parallel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from rosterbridge.operators.reshape import empty_table
from rosterbridge.sinks.versions import (
    TermFolders,
    Version,
    VersionedFolder,
    list_term_partitions,
)

_RECORDS = "records"
# Preserve null fields and microseconds, both of which Spark drops by default.
_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_OPTIONS)


def json_line(*columns: str) -> Column:
    """Serialize the columns to a JSON object in the same format as ``publish_json``."""
    return to_json(struct(*columns), _OPTIONS)


def publish_lines(
    lines: DataFrame, output: VersionedFolder, **notes: object
) -> Version:
    """Publish pre-serialized JSON objects, which do not need to share a schema.

    The last column holds the JSON text. Any other columns are used as partition columns.
    """
    with output.publishing() as draft:
        lines.write.partitionBy(lines.columns[:-1]).text((draft.folder / _RECORDS).uri)
        draft.notes.update(notes)
    return draft


def publish_json(df: DataFrame, output: VersionedFolder, **notes: object) -> DataFrame:
    """Publish ``df`` as the output's current version and read it back."""
    with output.publishing() as draft:
        _writer(df).json((draft.folder / _RECORDS).uri)
        draft.notes.update(notes)
    return read_json(df.sparkSession, [draft], df.schema)


def publish_json_by_term(
    df: DataFrame, output: TermFolders, even_if_empty: Iterable[str] = ()
) -> dict[str, Version]:
    """Publish a new version of only the terms in ``df.term_code`` or ``even_if_empty``."""
    published = {}
    with output.staging() as staging:
        # Spark omits partition columns from the data files, so keep a copy in each record.
        _writer(df.withColumn("term", df["term_code"])).partitionBy("term_code").json(
            staging.uri
        )
        partitions = list_term_partitions(staging)
        for term in sorted({*partitions, *even_if_empty}):
            with output.of(term).publishing() as published[term]:
                if term in partitions:
                    partitions[term].move_to(published[term].folder / _RECORDS)
                else:
                    published[term].notes["empty"] = True
    return published


def read_json(
    spark: SparkSession, versions: Iterable[Version], schema: StructType | str
) -> DataFrame:
    """Read published versions, failing on a corrupt file instead of silently losing rows."""
    paths = [(v.folder / _RECORDS).uri for v in versions if not v.notes.get("empty")]
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)
