"""Test the generic operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc

from rosterbridge.operators.asof import join_as_of, with_next_event
from rosterbridge.operators.components import connected_components, link_to_min_node
from rosterbridge.operators.grouping import group_and_lookup, preaggregate_hot_keys
from rosterbridge.operators.joins import (
    anti_join,
    flag_present,
    lookup,
    prefilter_by_keys,
    semi_join,
)
from rosterbridge.operators.merge import get_rows_to_insert
from rosterbridge.operators.ranking import (
    keep_first,
    keep_last,
    nulls_last,
    number_rows,
)
from rosterbridge.operators.reshape import flatten, with_counts
from tests.support import at, create_df, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    left_df = create_df(
        spark, "k bigint, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    right_df = create_df(
        spark, "k int, b string", [(1, "p"), (1, "q"), (3, "r"), (None, "s")]
    )
    assert rows(lookup(left_df, right_df, ["k"], how)) == rows(
        left_df.join(right_df, "k", how)
    )


def test_membership_joins_ignore_duplicate_keys_and_never_match_null(spark):
    left_df = create_df(
        spark, "a string, k int", [("x", 1), ("x", 1), ("y", 2), ("z", None)]
    )
    keys_df = create_df(spark, "k int", [(1,), (1,), (None,)])
    assert rows(semi_join(left_df, keys_df)) == [("x", 1), ("x", 1)]
    assert rows(anti_join(left_df, keys_df)) == [("y", 2), ("z", None)]
    assert [row[2] for row in rows(flag_present(left_df, keys_df, "f"))] == [
        True,
        True,
        False,
        False,
    ]


def test_prefilter_applies_only_within_the_key_limit(spark):
    df = create_df(
        spark, "k bigint, a string", [(1, "x"), (1, "y"), (2, "z"), (None, "n")]
    )
    keys_df = create_df(spark, "k int", [(1,), (1,), (3,)])
    assert rows(prefilter_by_keys(df, keys_df, limit=3)) == [(1, "x"), (1, "y")]
    assert prefilter_by_keys(df, keys_df, limit=2) is df


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_does_not_depend_on_partitioning(spark, partitions):
    records = [(1, None, "a"), (1, 5, "c"), (1, 5, "b"), (1, 9, "d")]
    records += [(None, 2, "e"), (None, 1, "f")]
    df = create_df(spark, "k int, n int, tag string", records).repartition(partitions)
    assert rows(keep_first(df, ["k"], ["n"])) == [(None, 1, "f"), (1, None, "a")]
    assert rows(keep_first(df, ["k"], nulls_last("n"))) == [(None, 1, "f"), (1, 5, "b")]
    assert rows(keep_last(df, ["k"], ["n"])) == [(None, 2, "e"), (1, 9, "d")]


@pytest.mark.parametrize("keys", [["k"], []])
def test_row_numbers_are_contiguous_across_range_partitions(spark, set_conf, keys):
    set_conf(NO_COALESCE_CONF)
    rng = random.Random(1)
    records = [
        (rng.choice("aaaabc"), number) for number in rng.sample(range(10**6), 2000)
    ]
    df = create_df(spark, "k string, n int", records).repartition(5)

    get_group_key = (lambda record: record[0]) if keys else (lambda record: None)
    totals = Counter(map(get_group_key, records))
    running_counts = Counter()
    expected = []
    for record in sorted(records, key=lambda record: -record[1]):
        running_counts[get_group_key(record)] += 1
        expected.append(
            (
                *record,
                running_counts[get_group_key(record)],
                totals[get_group_key(record)],
            )
        )
    assert rows(number_rows(df, keys, [desc("n")], "no", "of")) == sorted(expected)


def test_insert_only_merge(spark):
    source_df = create_df(
        spark,
        "k int, v string, seen int",
        [(1, "old", 1), (2, "late", 9), (2, "soon", 3), (None, "n", 1), (None, "n", 1)],
    )
    target_df = create_df(
        spark, "K bigint, V string, note string", [(1, "kept", "x"), (None, "n", "x")]
    )
    inserts_df = get_rows_to_insert(source_df, target_df, ["k"], ["seen"])
    assert inserts_df.dtypes == target_df.dtypes
    assert rows(inserts_df) == [(None, "n", None), (None, "n", None), (2, "soon", None)]
    assert get_rows_to_insert(
        source_df.dropna(), target_df.union(inserts_df), ["k"]
    ).isEmpty()


def test_range_partitioned_merge_inserts_the_same_rows_in_key_order(spark):
    rng = random.Random(5)
    source_rows = [
        (rng.choice([None, *range(60)]), f"v{n}", rng.randrange(3)) for n in range(300)
    ]
    source_df = create_df(
        spark, "k int, v string, seen int", [*source_rows, (70, None, None)]
    )
    target_rows = [(k, "kept", "x") for k in (None, 3, 3, 40, 99)]
    target_df = create_df(spark, "K bigint, V string, note string", target_rows)
    inserts_df = get_rows_to_insert(source_df, target_df, ["k"], ["seen"], ranges=4)
    assert inserts_df.dtypes == target_df.dtypes
    assert rows(inserts_df) == rows(
        get_rows_to_insert(source_df, target_df, ["k"], ["seen"])
    )
    keys = [row.K for row in inserts_df.collect() if row.K is not None]
    assert keys == sorted({k for k, _, _ in source_rows} - {None, 3, 40} | {70})


def test_only_hot_keys_are_preaggregated(spark):
    df = create_df(spark, "k int", [(1,)] * 5 + [(None,)] * 5 + [(2,)] * 2)
    preaggregated_df = preaggregate_hot_keys(
        df, ["k"], lambda hot_df: hot_df.distinct(), hot_rows=3
    )
    assert rows(preaggregated_df) == [(None,), (1,), (2,), (2,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_and_lookup_matches_plain_aggregation_and_join_on_skewed_data(spark, how):
    keys = [1] * 6 + [None] * 6 + [4] * 6 + [2, 2, 3]
    left_df = create_df(
        spark, "k bigint, a int", [(k, n % 2) for n, k in enumerate(keys)]
    )
    right_df = create_df(
        spark, "k int, b string", [(1, "p"), (1, "q"), (2, "r"), (None, "s")]
    )

    def count_by_group(df):
        return df.groupBy("k", "a").count()

    result_df = group_and_lookup(
        left_df, count_by_group, right_df, ["k"], how, hot_rows=3
    )
    assert rows(result_df) == rows(count_by_group(left_df).join(right_df, "k", how))


def test_as_of_join_keeps_ties_and_ignores_future_versions(spark):
    left_df = create_df(
        spark, "k int, term string", [(1, "05"), (1, "20"), (1, "30"), (2, "30")]
    )
    versions = [(1, "10", "a"), (1, "30", "b"), (1, "30", "c"), (1, "40", "d")]
    joined_df = join_as_of(
        left_df,
        create_df(spark, "k int, since string, title string", versions),
        ["k"],
        "term",
        "since",
    )
    assert rows(joined_df, "term", "title") == [("20", "a"), ("30", "b"), ("30", "c")]


def test_next_event_matches_brute_force_search(spark):
    rng = random.Random(2)
    non_events, events = (
        [
            (rng.randrange(4), at(hours=rng.randrange(-90, 90)), is_event)
            for _ in range(count)
        ]
        for count, is_event in ((300, False), (60, True))
    )
    max_gap = timedelta(hours=7)

    def find_next_event_time(key, start):
        times = (
            time
            for event_key, time, _ in events
            if event_key == key and start <= time <= start + max_gap
        )
        return min(times, default=None)

    expected = {(*row, find_next_event_time(*row[:2])) for row in non_events + events}
    timeline_df = create_df(
        spark, "k int, at timestamp, is_event boolean", non_events + events
    )
    result_df = with_next_event(
        timeline_df, ["k"], "at", "is_event", max_gap, "next_at"
    )
    assert Counter(rows(result_df)) == Counter(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += list(pairwise(range(400, 470)))
    edges += [(550, leaf) for leaf in range(500, 600)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]

    labels = {node: node for src, dst in edges if src != dst for node in (src, dst)}
    while pending_edges := [(a, b) for a, b in edges if labels.get(a) != labels.get(b)]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, *edges[:9], (900, 900), (901, None)]
    )
    assert rows(connected_components(edges_df)) == sorted(labels.items())


def test_nodes_sharing_a_token_link_to_the_min_node(spark):
    node_tokens_df = create_df(
        spark, "n int, t string", [(3, "a"), (1, "a"), (2, "a"), (4, "b")]
    )
    assert rows(link_to_min_node(node_tokens_df, "n", "t")) == [(2, 1), (3, 1)]


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "id int, u struct<`a.b`: int, deep: struct<x: int>, tags: array<struct<y: int>>>"
    user = {"a.b": 2, "deep": {"x": 3}, "tags": [{"y": 4}]}
    flat_df = flatten(create_df(spark, schema, [(1, user), (2, None)]))
    assert flat_df.columns == ["id", "u.a.b", "u.deep.x", "u.tags"]
    assert rows(flat_df) == [(1, 2, 3, ((4,),)), (2, None, None, None)]


def test_counts_are_zero_for_keys_without_rows(spark):
    keys_df = create_df(spark, "k int", [(1,), (2,)])
    facts_df = create_df(spark, "k int", [(1,), (1,), (3,)])
    assert rows(with_counts(keys_df, "k", some=facts_df, none=facts_df.limit(0))) == [
        (1, 2, 0),
        (2, 0, 0),
    ]
