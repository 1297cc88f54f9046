"""Helpers for building small source tables and comparing results. All test data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterbridge.sources.schemas import SCHEMAS

START = datetime(2026, 7, 1, tzinfo=UTC)
TERM = "202620"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2026-07-01 00:00 UTC."""
    return START + timedelta(**offset)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    schema = _arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(ddl))


def fail_on_read(df: DataFrame) -> DataFrame:
    """Wrap a DataFrame so that any task that reads one of its rows fails."""
    return df.where(assert_true(rand() < 0, "made-up failure").isNull())


def add_file(data_dir: Path | str, table_name: str, records: Iterable[Mapping]) -> None:
    """Append a Parquet file to a source table. Columns missing from a record are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(list(records), _arrow_schema(SCHEMAS[table_name]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "nan" if value != value else round(value, 9)
    return value


def to_multiset(table: pa.Table) -> Counter:
    """Convert a table's rows to a multiset of tuples."""
    return Counter(map(_normalize_value, table.to_pylist()))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        to_multiset(table).elements(),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of source tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns match in order and rows match in any order, including duplicates."""
    assert actual_df.columns == expected.column_names
    actual_rows = to_multiset(actual_df.toArrow())
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"


STATUS_CODES = [
    {"code": code, "incl_sect_enrl": flag}
    for code, flag in {
        "RE": "Y",
        "RW": "Y",
        "WC": "Y",
        "DD": "N",
        "NS": None,
        "RX": "y",
    }.items()
]


def make_identity(pidm, campus_id, first="Ada", last="King", **more) -> dict:
    names = {"first_name": first, "last_name": last}
    return {
        "pidm": pidm,
        "campus_id": campus_id,
        **names,
        "activity_date": START,
        **more,
    }


def registration(pidm, crn="10001", code="RE", term=TERM, when=START, **more) -> dict:
    registration_key = {"pidm": pidm, "term_code": term, "crn": crn}
    return {**registration_key, "rsts_code": code, "activity_date": when, **more}


def class_section(crn="10001", term=TERM, subject="MA", number="101", **more) -> dict:
    course = {"subj_code": subject, "crse_numb": number, "seq_numb": "01"}
    return {"term_code": term, "crn": crn, **course, "ssts_code": "A", **more}


def make_catalog_version(
    title="Algebra", since="000000", subject="MA", number="101"
) -> dict:
    return {
        "subj_code": subject,
        "crse_numb": number,
        "eff_term": since,
        "title": title,
    }


def lms_term(term_id=1, code=TERM, state="active", **more) -> dict:
    return {"id": term_id, "sis_term_id": code, "workflow_state": state, **more}


def make_lms_course(course_id, sis_id=None, term_id=1, **more) -> dict:
    return {
        "id": course_id,
        "sis_course_id": sis_id,
        "enrollment_term_id": term_id,
        **more,
    }


def make_lms_section(section_id, course_id, sis_id=None, **more) -> dict:
    return {"id": section_id, "course_id": course_id, "sis_section_id": sis_id, **more}


def make_lms_enrollment(
    enrollment_id, course_id, section_id, campus_id=None, **more
) -> dict:
    return {
        "id": enrollment_id,
        "course_id": course_id,
        "course_section_id": section_id,
        "user_id": 9000 + enrollment_id,
        "type": "StudentEnrollment",
        "enrollment_state": "active",
        "sis_user_id": campus_id,
        "created_at": START,
        "updated_at": START,
        **more,
    }


def make_landed_file(
    file_id, kind, subject, body, status=200, when=START, term=None
) -> dict:
    """Build a landed_files record, serializing a list or dict body as JSON."""
    return {
        "file_id": file_id,
        "kind": kind,
        "term_code": term,
        "subject": subject,
        "landed_at": when,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
    }
