"""Cluster records that are linked by shared ids and must therefore be repaired together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct

from rosterbridge.functions.columns import fill_null
from rosterbridge.operators.components import connected_components, link_to_min_node
from rosterbridge.operators.joins import lookup
from rosterbridge.plans.identities import get_all_campus_ids


def cluster_identities(identities: DataFrame) -> DataFrame:
    """Assign each person to a cluster of people transitively linked by shared campus ids."""
    edges = link_to_min_node(get_all_campus_ids(identities), "pidm", "campus_id")
    components = connected_components(edges).toDF("pidm", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return (
        identities.select("pidm")
        .distinct()
        .join(lookup(components, sizes, ["cluster_id"]), "pidm", "left")
        .select(
            "pidm",
            coalesce("cluster_id", "pidm").alias("cluster_id"),
            fill_null("cluster_size", 1).alias("cluster_size"),
        )
    )


def group_linked_courses(
    lms_sections: DataFrame, tracking_rows: DataFrame
) -> DataFrame:
    """Group courses that are transitively linked by sharing a current or former section."""
    course_sections = (
        lms_sections.select("course_id", col("id").alias("section_id"))
        .unionByName(tracking_rows.select("course_id", "section_id"))
        .filter(col("course_id").isNotNull() & col("section_id").isNotNull())
        .distinct()
    )
    edges = link_to_min_node(course_sections, "course_id", "section_id")
    components = connected_components(edges).toDF("course_id", "group_id")
    sizes = (
        lookup(course_sections, components, ["course_id"])
        .groupBy("group_id")
        .agg(
            count_distinct("course_id").alias("group_courses"),
            count_distinct("section_id").alias("group_sections"),
        )
    )
    return lookup(components, sizes, ["group_id"]).select("course_id", *sizes.columns)
