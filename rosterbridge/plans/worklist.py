"""Identify the users and sections referenced in LMS import errors and warnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    struct,
    unix_micros,
)

from rosterbridge.functions.codes import section_import_id
from rosterbridge.functions.text import strip
from rosterbridge.operators.joins import flag_present, lookup


def _select_entity_ids(df: DataFrame, entity: str, sis_id: Column) -> DataFrame:
    return df.select(lit(entity).alias("entity"), sis_id.alias("sis_id"))


def find_problem_entities(
    messages: DataFrame,
    identities: DataFrame,
    class_sections: DataFrame,
    lms_users: DataFrame,
    lms_sections: DataFrame,
) -> DataFrame:
    """Match message tokens to registrar user and section ids, flagging those found in the LMS.

    ``messages`` must include each import's ``started_at``.
    """
    registrar_user_ids = _select_entity_ids(identities, "user", strip("campus_id"))
    registrar_ids = registrar_user_ids.union(
        _select_entity_ids(class_sections, "section", section_import_id())
    ).distinct()
    lms_user_ids = _select_entity_ids(lms_users, "user", col("sis_user_id"))
    lms_ids = lms_user_ids.union(
        _select_entity_ids(lms_sections, "section", col("sis_section_id"))
    )

    tokens = array_distinct(regexp_extract_all("message", lit("[A-Za-z0-9]+"), 0))
    referenced_entities = (
        lookup(
            messages.withColumn("sis_id", explode(tokens)), registrar_ids, ["sis_id"]
        )
        .groupBy("entity", "sis_id")
        .agg(
            count("*").alias("messages"),
            count_distinct("import_id").alias("imports"),
            F.max("started_at").alias("last_seen_at"),
            F.min(struct(-unix_micros("started_at"), "message")).message.alias(
                "last_message"
            ),
        )
    )
    return flag_present(referenced_entities, lms_ids, "in_lms")
