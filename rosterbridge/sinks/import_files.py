"""Read and write the CSV files that the LMS imports.

Each of a term's four tables is a folder, such as ``users.csv/``, of part files that each include
the header. Reading the part files in name order yields the rows in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name, posexplode, regexp_extract

from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.csv_text import split_csv_records
from rosterbridge.operators.reshape import empty_table
from rosterbridge.sinks.location import Location

# Limits part files to tens of megabytes, small enough to upload and to read as whole files.
RECORDS_PER_PART = 250_000

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes the first field if it starts with the comment character ("#" by default).
    # Use a comma instead, since a field that starts with one must be quoted anyway.
    "comment": ",",
    "maxRecordsPerFile": RECORDS_PER_PART,
}


def get_staging_location(staging: Location, table: str) -> Location:
    """Return a table's staging path, named so all staged tables form one partitioned dataset."""
    return staging / f"file={table}.csv"


def write_by_term(df: DataFrame, order: Sequence[str], folder: Location) -> None:
    """Write one import table for all of its terms, partitioned by ``term_code``.

    Sorting range-partitions the rows, which spreads a large term or section across many tasks.
    """
    sorted_df = df.orderBy("term_code", *order) if order else df
    sorted_df.write.options(**_CSV_OPTIONS).partitionBy("term_code").csv(folder.uri)


def count_records(staging: Location, tables: Iterable[Location]) -> DataFrame:
    """Count the parsed CSV records in staged tables as ``(term_code, file_name, records)``."""
    paths = [table.uri for table in tables]
    if not paths:
        return empty_table(
            staging.spark, "term_code string, file_name string, records bigint"
        )
    records = (
        staging.spark.read.schema("first_field string, file string, term_code string")
        .options(
            basePath=staging.uri, header=True, multiLine=True, lineSep="\n", escape='"'
        )
        .csv(paths)
    )
    counts = records.groupBy(fill_null("term_code", ""), "file").count()
    return counts.toDF("term_code", "file_name", "records")


def read_records(base: Location, tables: Iterable[Location]) -> DataFrame:
    """Read raw CSV records, excluding headers, as ``(term_code, file_name, csv_record)``.

    The path from ``base`` to each table's part files must include a ``term_code`` partition.
    """
    paths = [table.uri for table in tables]
    if not paths:
        return empty_table(
            base.spark, "term_code string, file_name string, csv_record string"
        )
    part_files = (
        base.spark.read.schema("value string, term_code string")
        .option("basePath", base.uri)
        .text(paths, wholetext=True)
    )
    return (
        part_files.select(
            fill_null("term_code", "").alias("term_code"),
            regexp_extract(input_file_name(), r".*[/=](\w+\.csv)/", 1).alias(
                "file_name"
            ),
            "value",
        )
        .select(
            "*", posexplode(split_csv_records("value")).alias("place", "csv_record")
        )
        .filter(col("place") > 0)
        .select("term_code", "file_name", "csv_record")
    )
