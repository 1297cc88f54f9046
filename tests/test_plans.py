"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rosterbridge.campus import Campus
from rosterbridge.operators.joins import lookup, prefilter_by_keys
from rosterbridge.queries import catalog
from tests.support import make_catalog_version, class_section, values


@pytest.fixture
def data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_scans(plan: str, table: str) -> list[str]:
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    assert scans
    return scans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_splits_skewed_partitions(spark, set_conf, plan_of, how):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    facts_df = spark.range(90_000, numPartitions=8).select(skewed_key, "id")
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("k")).count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("k").agg(F.max(F.hash(*joined_df.columns)))
        aggregated_df.collect()
        return "skew=true" in plan_of(aggregated_df)

    assert uses_skew_join(lookup(facts_df, lookup_df, ["k"], how))
    assert not uses_skew_join(facts_df.join(lookup_df, "k", how))


def test_prefilter_broadcasts_small_key_set_to_avoid_a_shuffle(
    spark, set_conf, plan_of
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(prefilter_by_keys(spark.range(10**12), spark.range(10)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_tied_catalog_versions_do_not_fan_out_offerings(campus_of):
    campus = campus_of(
        class_sections=[class_section(str(crn)) for crn in range(50)],
        catalog_versions=[
            make_catalog_version(title) for title in ["b", "a", "", None]
        ],
    )
    assert campus.courses_extract.count() == 150
    assert values(campus.offerings, "long_name") == ["a"] * 50


def test_term_filter_is_pushed_down_to_scans(spark, data, plan_of):
    campus = Campus.open(spark, data, ["202620"])
    plan = plan_of(campus.enrollments_import) + plan_of(campus.users_import)
    plan += plan_of(campus.courses_import)
    for table in ("registrations", "class_sections", "teaching_assignments"):
        assert all(
            "EqualTo(term_code,202620)" in scan for scan in find_scans(plan, table)
        )
    assert all(
        "EqualTo(enrollment_term_id," in scan
        for scan in find_scans(plan, "lms_courses")
    )
    assert all(
        "EqualTo(kind,users_page)" in scan for scan in find_scans(plan, "landed_files")
    )


def test_unused_wide_columns_are_pruned(spark, data, plan_of):
    plan = plan_of(Campus.open(spark, data).resolved_enrollments)
    assert "syllabus_body" not in plan and "grades" not in plan
    (scan,) = find_scans(plan, "lms_enrollments")
    assert (
        "user:struct<sis_user_id:string>" in scan
        and "EqualTo(enrollment_state,active)" in scan
    )


@pytest.mark.parametrize("name", ["enrollment_preview", "import_outcomes"])
def test_window_group_limit_is_applied_before_the_shuffle(spark, data, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(catalog()[name](spark, data))
    )


def test_queries_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, data, set_conf, plan_of
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, query in catalog().items():
        if "output_dir" not in query.__annotations__:
            plan = plan_of(query(spark, data))
            assert not re.search(
                "Broadcast|CartesianProduct|EvalPython|InPandas", plan
            ), name
