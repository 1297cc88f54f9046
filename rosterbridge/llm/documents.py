"""Input contract and shared helpers for operators on document tables.

A table must have ``doc_id`` (an integer) and ``text`` columns, and may be empty.

- Null text is treated as empty. Texts are not split, so each must fit in a task's memory.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
- Rows with the same id and text are duplicates of one document. Each row receives the result.
- Other columns pass through regardless of their names, except that a result column overwrites an
  input column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from rosterbridge.functions.columns import ColumnOrName, column, fill_null

DOCUMENT_KEY = ("doc", "variant")
_NULL_ID_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    return fill_null("text", "")


def digest_of(text: Column) -> Column:
    """Return the text's SHA-256 digest, used as the key for results that depend only on text."""
    # Spark infers the digest as nullable and would recompute it for a join key's null check.
    return fill_null(unhex(sha2(text, 256)), b"")


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long that sorts null ids last."""
    return fill_null(col("doc_id").cast("long"), _NULL_ID_ORDER)


def document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents."""
    return dict(zip(DOCUMENT_KEY, [doc_id_sort_key(), xxhash64(text_or_empty())]))


def select_aliased(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, aliased to their keyword names."""
    return rows.select(*columns.values()).toDF(*columns)


def internal_column_names(docs: DataFrame, but: str | None = None) -> list[str]:
    """Return the aliases ``add_working_columns`` gives the ``docs`` columns, excluding ``but``."""
    return [
        f"_own_{index}"
        for index, name in enumerate(docs.columns)
        if name.lower() != but
    ]


def add_working_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, giving the input columns internal aliases to avoid name collisions."""
    return docs.select("*", *columns.values()).toDF(
        *internal_column_names(docs), *columns
    )


def restore_columns(
    working_df: DataFrame, docs: DataFrame, **results: ColumnOrName | None
) -> DataFrame:
    """Undo ``add_working_columns`` and add the result columns. A None result drops that column."""
    columns = [
        (
            (name.lower(), results.pop(name.lower()))
            if name.lower() in results
            else (name, alias)
        )
        for name, alias in zip(docs.columns, internal_column_names(docs))
    ]
    columns += results.items()
    return working_df.select(
        [column(value).alias(name) for name, value in columns if value is not None]
    )


def deduplicate_by_key(
    working_df: DataFrame, docs: DataFrame, key: str, is_candidate: Column
) -> DataFrame:
    """Keep one row per key among rows matching ``is_candidate``, then apply ``restore_columns``.

    Other rows pass through without a shuffle. Which duplicate is kept depends only on row content.
    """
    row = struct(*internal_column_names(docs))
    deduplicated = (
        working_df.filter(is_candidate)
        .groupBy(key)
        .agg(min_by(row, xxhash64(to_json(row))))
    )
    deduplicated = deduplicated.toDF(key, "row").select("row.*")
    return restore_columns(
        working_df.filter(~is_candidate)
        .select(internal_column_names(docs))
        .union(deduplicated),
        docs,
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` ranges into a sorted ``spans`` array per key.

    Each key identifies one text, so its number of distinct ranges is bounded by the text length.
    """
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "end")
        .distinct()
        .withColumn("opens", fill_null(col("start") > prev_max_end, True))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def spans_or_empty() -> Column:
    """Return ``spans`` after a left join with ``merge_spans``, or an empty array if unmatched."""
    return coalesce("spans", array().cast("array<struct<start:long,end:long>>"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
