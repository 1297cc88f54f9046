"""Tests for reading tables, API pages, sheets and configuration. All data is synthetic."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterbridge.actions import SPARK_FAILURES
from rosterbridge.campus import Campus
from rosterbridge.errors import JobError
from rosterbridge.settings import Settings
from rosterbridge.sources.database import (
    DatabaseTable,
    parse_database_tables,
    read_registrar,
)
from rosterbridge.sources.files import read_as_landed, read_listing_pages
from rosterbridge.sources.tables import Tables
from rosterbridge.streaming.registrations import RegistrationActivity
from tests.support import TERM, create_df, registration, rows, values


def test_column_names_are_normalized_to_lowercase(spark, tmp_path):
    source_table = pa.table({"CODE": ["RE"], "Incl_Sect_Enrl": ["Y"], "EXTRA": [1]})
    pq.write_table(source_table, tmp_path / "status_codes.parquet")
    codes_df = Tables(spark, str(tmp_path)).read("status_codes")
    assert codes_df.columns == ["code", "incl_sect_enrl", "description"]
    assert rows(codes_df) == [("RE", "Y", None)]
    assert rows(Tables(spark, str(tmp_path)).read_whole("status_codes")) == [
        ("RE", "Y", None, 1)
    ]


def test_term_pages_are_unwrapped_and_numeric_codes_cast_to_string(spark, tmp_path):
    pages = [
        [{"id": 1, "sis_term_id": 202620}, {"id": 2, "sis_term_id": "STAFF"}],
        [{"id": 3}],
        [],
    ]
    for i, page in enumerate(pages):
        (tmp_path / f"{i}.json").write_text(
            json.dumps({"enrollment_terms": page}, indent=2)
        )
    terms_df = read_listing_pages(spark, "lms_terms", str(tmp_path))
    assert rows(terms_df, "id", "sis_term_id") == [
        (1, "202620"),
        (2, "STAFF"),
        (3, None),
    ]

    (tmp_path / "error.json").write_text('{"errors": "try again"}')
    with pytest.raises(SPARK_FAILURES, match="no enrollment_terms"):
        read_listing_pages(spark, "lms_terms", str(tmp_path)).collect()


def test_reads_terms_from_top_level_json_array(spark, tmp_path):
    (tmp_path / "terms.json").write_text(
        '[{"id": 1, "sis_term_id": "202620"}, {"id": 2}]'
    )
    terms_df = read_listing_pages(spark, "lms_terms", str(tmp_path / "terms.json"))
    assert rows(terms_df, "id", "sis_term_id") == [(1, "202620"), (2, None)]


def test_listing_pages_preserve_nested_fields_and_fail_on_truncated_json(
    spark, tmp_path
):
    (tmp_path / "1.json").write_text('[{"id": 1, "user": {"name": "Ada"}}, {"id": 2}]')
    enrollments_df = read_listing_pages(spark, "lms_enrollments", str(tmp_path))
    assert rows(enrollments_df, "id", "user.name") == [(1, "Ada"), (2, None)]

    (tmp_path / "2.json").write_text('[{"id": 3}, {"id"')
    with pytest.raises(SPARK_FAILURES):
        read_listing_pages(spark, "lms_enrollments", str(tmp_path)).collect()


def test_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    sheets = [("a.csv", "é\r\n", 200), ("b.csv", "x", 100), ("c.csv", "", 300)]
    for name, content, mtime in sheets:
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = read_as_landed(
        spark, [str(path) for path in tmp_path.iterdir()], "date_sheet"
    )
    assert rows(files_df, "file_id", "subject", "body") == [
        (1, "b.csv", "x"),
        (2, "a.csv", "é\r\n"),
        (3, "c.csv", ""),
    ]


def test_database_rows_conform_to_declared_schema(spark):
    schema = (
        "T_PIDM decimal(38,10), T_TERM_CODE string, T_CRN string, MAIN_TEACHER string"
    )
    source_df = create_df(spark, schema, [(Decimal(123), "202620", "10001", "Y")])
    table = DatabaseTable({}, prefix="t_", columns={"primary_ind": "MAIN_TEACHER"})
    conformed_df = table.conform(source_df, "teaching_assignments")
    assert conformed_df.dtypes[0] == ("pidm", "bigint")
    assert rows(conformed_df, "pidm", "primary_ind") == [(123, "Y")]
    with pytest.raises(JobError, match="t_crn"):
        table.conform(source_df.drop("T_CRN"), "teaching_assignments")


def test_database_tables_inherit_shared_options():
    config = """
        options = { url = "jdbc:made-up://host/db", numPartitions = 1 }
        [tables.registrations]
        prefix = "r_"
        options = { dbtable = "regs", numPartitions = 64 }
    """
    options = {"url": "jdbc:made-up://host/db", "dbtable": "regs", "numPartitions": 64}
    assert parse_database_tables(config) == {
        "registrations": DatabaseTable(options, "r_")
    }
    with pytest.raises(JobError, match="grades"):
        parse_database_tables("[tables.grades]")


def test_password_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    config = 'password_variable = "REGISTRAR_PASSWORD"\n[tables.identities]'
    monkeypatch.delenv("REGISTRAR_PASSWORD", raising=False)
    with pytest.raises(JobError, match="REGISTRAR_PASSWORD"):
        parse_database_tables(config)
    # Dummy password for this test.
    monkeypatch.setenv("REGISTRAR_PASSWORD", "made-up")
    table = parse_database_tables(config)["identities"]
    assert table.options == {"password": "made-up"} and "made-up" not in repr(table)


def test_database_table_is_read_lazily_and_only_once(spark, campus_of, monkeypatch):
    database = campus_of(
        registrations=[registration(1), registration(2, term="202630")]
    )
    tables_read = []

    def fake_read(table, session, name):
        tables_read.append(name)
        return database[name]

    monkeypatch.setattr(DatabaseTable, "read", fake_read)
    tables = read_registrar(
        spark, "[tables.registrations]\n[tables.identities]", [TERM]
    )
    campus = campus_of().with_tables(**tables)
    assert values(campus["registrations"].union(campus["registrations"]), "pidm") == [
        1,
        1,
    ]
    assert tables_read == ["registrations"]
    with pytest.raises(JobError, match="Only files"):
        campus.tables.stream("registrations")


def test_reads_table_partitioned_by_term(spark, campus_of, tmp_path, workspace):
    source = campus_of(registrations=[registration(1, term="000123"), registration(2)])
    folder = tmp_path / "partitioned"
    source["registrations"].write.partitionBy("term_code").parquet(
        f"{folder}/registrations.parquet"
    )
    campus = Campus.open(spark, str(folder), ["000123"])
    assert rows(campus["registrations"], "term_code", "pidm") == [("000123", 1)]
    activity_df = RegistrationActivity(campus, workspace).run()
    assert rows(activity_df, "term_code", "adds") == [("000123", 1)]


def test_parses_settings_from_toml():
    settings = Settings.from_toml(
        'max_shrink_pct = 5\n[account_subjects]\nLAW = ["LW"]'
    )
    assert (settings.max_shrink_pct, settings.account_subjects) == (5, {"LAW": ["LW"]})


@pytest.mark.parametrize(
    "text",
    [
        "max_shrink = 5",
        "max_shrink_pct = 120",
        'backfill_live = "false"',
        'account_subjects = { LAW = "LW" }',
        'sheet_headings = { section_id = "No" }',
        "not toml",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(JobError):
        Settings.from_toml(text)
