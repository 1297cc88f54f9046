"""Test column expressions on edge cases. The malformed JSON and CSV inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import transform

from rosterbridge.functions import codes, csv_text, dates, people, text
from rosterbridge.functions.json_text import parse_json_strict
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over columns ``a`` and ``b`` against expected values."""

    def assert_results(expression, cases: dict, schema: str = "a string") -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = [
            row[0]
            for row in create_df(spark, schema, inputs).select(expression).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_strip_removes_only_unicode_whitespace(check):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
    cases = {
        f"{char}a{char}b{char}": f"a{char}b"
        for char in whitespace
        if char not in separators
    }
    check(
        text.strip("a"), cases | {"\u200ba": "\u200ba", "à": "à", " \t": "", None: None}
    )


def test_parse_integer_id_accepts_spreadsheet_formats(check):
    valid_cases = {
        "12": 12,
        "012": 12,
        "12.00": 12,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        "12.",
        "12.5",
        "-1",
        "1e2",
        " 12",
        "12\n",
        "１２",
        str(2**63),
        "",
        None,
    ]
    check(text.parse_integer_id("a"), valid_cases | dict.fromkeys(invalid_inputs))


def test_student_email(check):
    cases = {
        ("Ada", "King-Noel"): "akingnoel1@x.example",
        ("Éva", "de la O'Cruz"): "éde la o'cruz1@x.example",
        ("𐐀ee", "ΟΔΟΣ"): "𐐨οδος1@x.example",
        (" Bo", "-"): " 1@x.example",
    }
    check(people.student_email("a", "b", "x.example"), cases, "a string, b string")


def test_login_falls_back_to_the_id(check):
    cases = {("A@X", "U1"): "a@x", ("", "U1"): "U1", (None, "U1"): "U1"}
    check(people.login_id("a", "b"), cases, "a string, b string")


def test_full_and_sortable_names(check):
    schema = "a string, b string"
    full_names = {
        ("Ada\t", "\xa0King"): "Ada King",
        (None, "King"): "King",
        (" ", None): "",
    }
    check(people.full_name("a", "b"), full_names, schema)
    sortable_names = {
        ("Ada", "King"): "King, Ada",
        ("", "King,"): "King",
        ("Ada", ""): "Ada",
    }
    check(people.sortable_name("a", "b"), sortable_names, schema)


def test_is_placeholder_matches_ordered_substrings(check):
    cases = {
        "DO NOT USE": True,
        "donotuse": True,
        "Do\nnot\nuse": True,
        "use not do": False,
    }
    check(people.is_placeholder("a"), cases)


def test_code_mappings_match_exactly_and_can_be_overridden(check):
    check(
        codes.sub_account("a"),
        {"MA": "MCIS", "PED": "HPER", "ma": "ROOT", None: "ROOT"},
    )
    check(
        codes.sub_account("a", {"LAW": ["LW"], "EMPTY": []}),
        {"LW": "LAW", "MA": "ROOT"},
    )
    mapped_cases = {"E04": "online", "DE10": "blended", "HE3": "blended"}
    default_cases = dict.fromkeys(["E05", "e01", "DE01", "E01 ", None], "on_campus")
    check(codes.delivery_format("a"), mapped_cases | default_cases)


def test_parse_section_id(check):
    valid_cases = {
        "20262012345": ("canonical", "202620", "12345"),
        "202620a_é": ("canonical", "202620", "a_é"),
        "２０２６２０１": ("canonical", "２０２６２０", "１"),
        "202620:123": ("legacy", "202620", "123"),
        "202620::x": ("legacy", "202620", ""),
        ":": ("legacy", "", ""),
    }
    invalid_inputs = [
        "202620",
        "20262012345\n",
        "202620 1",
        "202620-1",
        "a:b:c:d",
        "x2026201",
        "",
        None,
    ]
    check(
        codes.parse_section_id("a"),
        valid_cases | dict.fromkeys(invalid_inputs, ("unparsable", None, None)),
    )


def test_parse_local_date_does_not_convert_time_zones(check):
    valid_inputs = [
        "2026-07-07",
        "2026-07-07T23:30:00-06:00",
        "2026-07-07T00:10+1400",
        "2026-07-07 08Z",
        "2026-07-07T08:00:59.123456",
    ]
    invalid_inputs = [
        "2026-07-07T08:00:00-6:00",
        "2026-02-30",
        "2026-07-07T24:00",
        "2026-07-07T08:00:60",
        "2026-07-07T08:00:00.1234567",
        "2026-07-07Z",
        "2026-07-07\n",
        "20260707",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.parse_local_date("a"),
        dict.fromkeys(valid_inputs, date(2026, 7, 7)) | dict.fromkeys(invalid_inputs),
    )


def test_calendar_term_changes_in_may_and_august(check):
    term_suffixes = {
        (1, 1): "20",
        (4, 30): "20",
        (5, 1): "30",
        (7, 31): "30",
        (8, 1): "10",
        (12, 31): "10",
    }
    cases = {
        date(2026, *month_day): "2026" + suffix
        for month_day, suffix in term_suffixes.items()
    }
    check(dates.calendar_term("a"), cases | {None: None}, "a date")


def test_dates_do_not_depend_on_the_session_time_zone(check, set_conf):
    set_conf({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime(2026, 7, 7, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(dates.to_utc_date("a"), {ts: ts.date() for ts in timestamps}, "a timestamp")
    format_cases = {datetime(2026, 7, 7, 23, 30): "2026-07-07T08", None: "T08"}
    check(dates.format_date_with_time("a", "T08"), format_cases, "a timestamp_ntz")


def test_parse_json_strict_requires_one_complete_value_of_the_expected_type(check):
    valid_cases = {
        '{"n": 1}': (1,),
        ' {"n": "x"}\n': (None,),
        '{"n": 1, "n": 2}': (2,),
        "{}": (None,),
    }
    invalid_inputs = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]',
        "{'n': 1}",
        '{"n": 1}],"more":[',
        '{"n": NaN}',
        '[{"n": 1}]',
        "null",
        "1",
        "",
        None,
        '{"n": 1}],"end":[]} junk',
    ]
    check(
        parse_json_strict("a", "struct<n:bigint>"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    check(
        parse_json_strict("a", "array<struct<n:bigint>>"),
        {"[]": [], '{"n": 1}': None, "[1]": None},
    )


def test_csv_parsing_matches_stdlib(check):
    rng = random.Random(5)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\r"]
    samples = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(3000)]
    samples.append('"' + 'long "" cell\n' * 5_000 + '",b')
    cases = {
        sample: list(filter(None, csv.reader(io.StringIO(sample, newline=""))))
        for sample in samples
    }
    parsed = transform(
        csv_text.split_csv_records("a"),
        lambda record: transform(csv_text.csv_cells(record), csv_text.cell_value),
    )
    check(parsed, cases | {'\ufeff"a",\ufeffb': [["a", "\ufeffb"]], None: None})
