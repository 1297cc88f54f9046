"""Compare each exact query with its reference SQL, executed by another engine."""

from __future__ import annotations

import pytest

from rosterbridge.queries import catalog
from rosterbridge.queries.sql import has_sql, get_sql
from tests.messy import generate_messy_tables
from tests.support import assert_same, run_sql, write_tables

EXACT_QUERIES = [name for name in catalog() if has_sql(name)]


@pytest.fixture(scope="module", params=["generated", "messy", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "generated":
        return str(data_root / "sf0.01")
    tables = generate_messy_tables(seed=1) if request.param == "messy" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same(catalog()[name](spark, data_dir), run_sql(data_dir, get_sql(name)))


@pytest.mark.parametrize("name", sorted(set(catalog()) - set(EXACT_QUERIES)))
def test_approximate_query_is_deterministic_across_partition_counts(
    spark, data_dir, name, set_conf
):
    baseline = catalog()[name](spark, data_dir).toArrow()
    set_conf(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same(catalog()[name](spark, data_dir), baseline)
