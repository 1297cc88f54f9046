"""Tests for atomic publishing and lossless write/read round trips."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from rosterbridge.actions import MAX_TERMS, SPARK_FAILURES, collect_per_term
from rosterbridge.errors import ConcurrentRunError, JobError, MissingTableError
from rosterbridge.sinks.json_files import publish_json, publish_json_by_term, read_json
from rosterbridge.sinks.location import Location
from rosterbridge.sinks.scratch import materialize, release, get_checkpoint_folder
from rosterbridge.sinks.table_store import TableStore
from rosterbridge.sinks.versions import TermFolders, VersionedFolder
from tests.support import at, fail_on_read, create_df, rows


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


def test_json_round_trip_preserves_nulls_empty_strings_and_microseconds(spark, root):
    records = [(None, at(microseconds=7)), ("", None), ('é\n"\\\u2028😀', at())]
    saved_df = publish_json(
        create_df(spark, "a string, t timestamp", records), VersionedFolder(root)
    )
    assert rows(saved_df) == records
    raw_json = "".join(
        part_file.read_text() for part_file in Path(root.uri).rglob("part-*.json")
    )
    assert '"a":null' in raw_json


def test_failed_write_keeps_previous_version_and_cleans_up(spark, root):
    publish_json(spark.range(3), VersionedFolder(root), source="first")
    names_before = root.names()
    with pytest.raises(SPARK_FAILURES):
        publish_json(fail_on_read(spark.range(5)), VersionedFolder(root))
    current = VersionedFolder(root).current
    assert (current.number, current.notes) == (1, {"source": "first"})
    assert read_json(spark, [current], "id bigint").count() == 3
    assert root.names() == names_before


def test_only_first_concurrent_writer_commits(spark, root):
    TableStore(root).write(append={"t": spark.range(1)})
    first_writer = TableStore(root)
    second_writer = TableStore(root)
    assert first_writer.names() == second_writer.names()
    first_writer.write(append={"t": spark.range(1, 2)})
    with pytest.raises(ConcurrentRunError):
        second_writer.write(append={"t": spark.range(1, 2)})
    assert rows(TableStore(root).read("t")) == [(0,), (1,)]


def test_multi_table_write_is_atomic(spark, root):
    store = TableStore(root)
    store.write(append={"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(SPARK_FAILURES):
        store.write(append={"a": spark.range(5), "b": fail_on_read(spark.range(5))})
    previous_df = store.read("b")
    store.write(append={"a": spark.range(1, 2)}, replace={"b": spark.range(7, 8)})

    store = TableStore(root)
    assert (rows(store.read("a")), rows(store.last_added("a"))) == (
        [(0,), (1,)],
        [(1,)],
    )
    assert (rows(store.read("b")), rows(previous_df)) == ([(7,)], [(0,)])
    with pytest.raises(MissingTableError, match="no table c"):
        store.read("c")


def test_uncommitted_writes_are_visible_only_within_transaction(spark, root):
    TableStore(root).write(append={"a": spark.range(1)})
    with TableStore(root).changing() as transaction:
        appended_df = transaction.append("a", spark.range(1, 3), also_to="log")
        transaction.replace("total", appended_df.groupBy().sum().toDF("id"))
        assert transaction.read("a").count() == 3
        assert (
            TableStore(root).names() == ["a"]
            and TableStore(root).read("a").count() == 1
        )
    store = TableStore(root)
    assert (rows(store.read("log")), rows(store.read("total"))) == (
        [(1,), (2,)],
        [(3,)],
    )


def test_compaction_skips_large_old_folders(spark, root):
    store, folder_history = TableStore(root), []
    for i in range(10):
        with store.changing() as transaction:
            transaction.append("t", spark.range(i, i + 2, numPartitions=1))
            transaction.compact("t", 3, lambda df: df.distinct())
        folder_history.append(store.folders("t"))
    assert list(map(len, folder_history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert len({folders[0] for folders in folder_history[2:8]}) == 1
    assert rows(store.read("t")) == [(i,) for i in [*range(10), 9, 10]]


def test_publish_by_term_handles_arbitrary_term_codes(spark, root):
    terms = ["202620", "007", "", "../up", "a/b", "100%", "a b+c", "*", "é=ü"]
    df = create_df(spark, "term_code string", [(term,) for term in terms])
    publish_json_by_term(df, TermFolders(root))
    current = TermFolders(root).current()
    assert sorted(current) == sorted(terms)
    assert len(root.names()) == len(terms)
    for term, version in current.items():
        assert rows(read_json(spark, [version], "term string")) == [(term,)]


def test_materialize_writes_to_checkpoint_folder(spark):
    (part_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in part_file


def test_release_deletes_only_materialized_data(spark, tmp_path):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    (part_file,) = materialized_df.inputFiles()
    release(materialized_df)
    assert not Location(spark, part_file).exists()

    spark.range(1).write.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "given")))
    assert (tmp_path / "given").exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_folder(cluster_session) == "hdfs:///shared"


def test_collect_per_term_raises_instead_of_truncating(spark):
    with pytest.raises(JobError, match="term codes"):
        collect_per_term(
            spark.range(MAX_TERMS + 1).select(col("id").alias("term_code"))
        )
