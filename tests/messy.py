"""Generate small random source tables in which nearly every row is an edge case.

Values are sampled from small pools, so duplicate keys, tied timestamps and ID collisions are
common. All data is synthetic, including the deliberately malformed JSON and CSV.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import STATUS_CODES, at, make_landed_file

TERMS = ["202620", "202630", "202610", "202510", "000123", "20 2/6%x"]
CRNS = ["10001", "10002", "1001", "7", "A_1", "", "１２"]
CAMPUS_IDS = [f"U{number}" for number in range(14)] + [
    " U1",
    "U2\xa0",
    "u3",
    "#U4",
    " ",
    "",
    None,
]
NAMES = [
    "Ada",
    "Bo",
    "King-Noel",
    " Li\t",
    "\xa0Ng",
    "O'Hara, Jr",
    'Al "Ace"',
    "Zoë",
    "𐐀ee",
    "李",
    "Two\nLines",
    "Re\rturn",
    "-",
    ",",
    " ",
    "",
    None,
    "DO NOT USE",
    "Dorothy Knothouse",
]
TIMESTAMP_STRINGS = [
    "2026-07-07",
    "2026-07-07T23:30:00-06:00",
    "2026-07-07 08",
    "2026-07-07T08:15Z",
    "2026-07-07T00:30:00.123456+0530",
    "2026-07-08T01:00:00Z",
    "2026-01-12T08:00:00Z",
    "2026-07-07T08:00:00-6:00",
    "2026-02-30",
    "2026-07-07T24:00:00",
    "2026-07-07Z",
    "0000-07-07",
    "2026-07-07\n",
    " 2026-07-07",
    "２０２６-07-07",
    "2026-08-01",
    "soon",
    "",
    None,
]
TIMESTAMPS = [
    at(),
    at(microseconds=1),
    at(hours=23.5),
    at(hours=168),
    at(hours=168, seconds=1),
    at(days=-9),
]
IMPORT_STATES = [
    "imported",
    "imported_with_messages",
    "failed",
    "aborted",
    "Imported",
    "importing",
    None,
]
MALFORMED_JSON = [
    '{"id": 1, "workfl',
    "<html>Bad gateway</html>",
    "",
    None,
    "null",
    "7",
    "{} x",
    "[] x",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    tables = _generate_registrar_tables(rng)
    tables |= _generate_lms_tables(rng, tables["class_sections"])
    tables["tracking_rows"] = _generate_tracking_rows(rng, tables)
    tables["landed_files"] = _generate_landed_files(rng)
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _sample_records(rng: random.Random, count: int, **pools) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 5)


def _generate_registrar_tables(rng: random.Random) -> dict[str, list[dict]]:
    pidms = range(1, 41)
    dates = [datetime(2026, 7, 7), datetime(2026, 1, 12, 23, 30), None]
    sections = [
        {"term_code": term, "crn": crn} | details
        for term in TERMS + ["202720"]
        for crn in rng.sample(CRNS, 5)
        for details in _sample_records(
            rng,
            1,
            subj_code=["MA", "MA", "CS", "ZZ", "ma", "", None],
            crse_numb=["101", "101", "202", "", None],
            seq_numb=["01", "010", "E01", "DE10", "e01", "", None],
            ssts_code=(
                ["C"] if term in TERMS[2:4] else ["A", "A", "A", "C", "a", "", None]
            ),
            ptrm_start_date=dates,
            ptrm_end_date=dates,
        )
    ]
    tables = {
        "identities": _sample_records(
            rng,
            70,
            pidm=pidms,
            campus_id=CAMPUS_IDS,
            first_name=NAMES,
            mi=["B", "", None],
            last_name=NAMES,
            change_ind=[None, None, None, "", "I", "N"],
            activity_date=TIMESTAMPS,
        ),
        "catalog_versions": _sample_records(
            rng,
            40,
            subj_code=["MA", "CS", "ZZ", ""],
            crse_numb=["101", "202", ""],
            eff_term=["000000", "202610", "202620", "202710"],
            title=NAMES,
        ),
        "class_sections": sections,
        "registrations": _sample_records(
            rng,
            900,
            pidm=pidms,
            term_code=TERMS + ["202640"],
            crn=CRNS,
            rsts_code=["RE", "RE", "RW", "WC", "DD", "NS", "RX", "re", "??", "", None],
            credit_hr=[Decimal("3"), Decimal("5.999"), Decimal("6"), None],
            activity_date=TIMESTAMPS,
        ),
        "teaching_assignments": _sample_records(
            rng,
            40,
            pidm=pidms,
            term_code=TERMS,
            crn=CRNS,
            primary_ind=["Y", "N", "y", "", None],
        ),
    }
    tables_with_duplicates = {
        name: _with_duplicates(rng, records) for name, records in tables.items()
    }
    return tables_with_duplicates | {
        "status_codes": STATUS_CODES + [{"code": "", "incl_sect_enrl": "Y"}]
    }


def _generate_lms_tables(
    rng: random.Random, class_sections: list[dict]
) -> dict[str, list[dict]]:
    term_codes = [*TERMS, "202620", None, "STAFF", ""]
    terms = [
        {
            "id": term_id,
            "sis_term_id": code,
            "name": rng.choice(NAMES),
            "workflow_state": "active",
        }
        for term_id, code in enumerate(term_codes, 1)
    ] + [{"id": 0, "sis_term_id": "202640", "workflow_state": "deleted"}]

    courses, sections = [], []
    for course_id, registrar_section in enumerate(
        rng.choices(class_sections, k=45), 100
    ):
        term = registrar_section["term_code"]
        crn = registrar_section["crn"]
        id_columns = ("term_code", "subj_code", "crse_numb", "seq_numb", "crn")
        sis_id = "".join(registrar_section[column] or "" for column in id_columns)
        nested_sections = _sample_records(
            rng,
            4,
            id=[1, 2, None],
            name=NAMES,
            start_at=TIMESTAMP_STRINGS,
            end_at=TIMESTAMP_STRINGS,
            sis_section_id=[term + crn, None],
        )
        courses += _sample_records(
            rng,
            1,
            id=[course_id],
            sis_course_id=[sis_id] * 4 + [f" {sis_id}", term, "", None],
            name=NAMES,
            course_code=["MA 101 01", "", None],
            account_id=[1, 20, None],
            enrollment_term_id=[term_codes.index(term) + 1 if term in term_codes else 0]
            * 8
            + [1, 7, None],
            workflow_state=["unpublished", "unpublished", "available", None],
            end_at=["2026-08-07T17:00:00Z", "", None],
            restrict_enrollments_to_course_dates=[True, False, None],
            syllabus_body=["<p>\u2028\\\x00</p>", "", None],
            sections=[
                nested_sections,
                nested_sections,
                nested_sections + [None],
                [],
                None,
            ],
        )
        sections += _sample_records(
            rng,
            2,
            id=range(500, 570),
            course_id=[course_id],
            name=NAMES,
            sis_section_id=[term + crn] * 6
            + [
                f"{term}:{crn}",
                f"{term}:{crn}:x",
                f"{term}:{crn}::",
                "20251010001",
                f"{term}{crn}\n",
                f"{term}-1",
                ":",
                "",
                None,
            ],
            start_at=TIMESTAMP_STRINGS,
            end_at=TIMESTAMP_STRINGS,
        )

    users = _sample_records(
        rng, 12, name=NAMES, sis_user_id=CAMPUS_IDS, login_id=["a", "B", "é", "", None]
    )
    grades = _sample_records(
        rng, 5, current_score=[0.1, 88.5, float("nan"), None], current_grade=["A", None]
    )
    enrollments = [
        enrollment
        for section in rng.choices(sections, k=120)
        for enrollment in _sample_records(
            rng,
            7,
            id=range(1, 6),
            course_id=[section["course_id"]] * 9 + [100],
            course_section_id=[section["id"]] * 9 + [None],
            user_id=[1, 2],
            type=["StudentEnrollment"] * 3
            + ["TeacherEnrollment", "ObserverEnrollment"],
            enrollment_state=["active"] * 4 + ["invited", "invited", "completed", None],
            invitation_accepted=[True, False, None],
            sis_user_id=CAMPUS_IDS + ["u5", "X9"],
            html_url=["/a", "/b", "😀" * 130, "", None],
            created_at=TIMESTAMPS,
            updated_at=TIMESTAMPS[:3],
            user=users + [None],
            grades=grades + [None],
        )
    ]
    return {
        "lms_terms": terms,
        "lms_courses": courses,
        "lms_sections": _with_duplicates(rng, sections),
        "lms_enrollments": _with_duplicates(rng, enrollments),
    }


def _generate_tracking_rows(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    sis_ids = {
        section["id"]: section["sis_section_id"] for section in tables["lms_sections"]
    }
    tracking_rows = []
    for enrollment in rng.choices(tables["lms_enrollments"], k=250):
        sis_id = sis_ids.get(enrollment["course_section_id"]) or ""
        tracking_rows += _sample_records(
            rng,
            1,
            kind=["section"] + ["enrollment"] * 8 + ["other"],
            term=[sis_id[:6]] * 9 + [None],
            crn=[sis_id[6:]] * 9 + [None],
            course_id=[enrollment["course_id"]] * 20 + [999, None],
            section_id=[enrollment["course_section_id"]],
            enrollment_id=[enrollment["id"]] * 9 + [0, None],
            pidm=[1, 2, 3, 4, 5, None],
            url=["/old", None],
        )
    return _with_duplicates(rng, tracking_rows)


def _generate_users_page(rng: random.Random) -> str:
    users = _sample_records(
        rng,
        rng.choice([0, 4, 6]),
        id=[*range(1, 9), "7", 2.5, None],
        name=["Ada Bo", "Ada", "Bo", "", 12, None],
        sortable_name=NAMES,
        sis_user_id=CAMPUS_IDS,
        login_id=["AAda1@students.example", "bbo1@students.example", None],
        other=[{"id": 1}],
    )
    return json.dumps(
        [{key: user[key] for key in user if rng.random() < 0.9} for user in users]
    )


def _generate_poll_response(rng: random.Random) -> str:
    messages = [["a.csv", "Row 12 of 345"], ["a.csv", "Row 7 of 8"], [None, "No ３"]]
    messages += [["b.csv"], [], "x", None]
    counts = _sample_records(
        rng, 3, users=[0, 4, -1], courses=[2.5, "3", 3], enrollments=[9, None, True]
    )
    (response,) = _sample_records(
        rng,
        1,
        workflow_state=IMPORT_STATES,
        data=[{"counts": sample} for sample in counts]
        + [{}, {"counts": None}, {"counts": [1]}, None],
        processing_errors=[rng.choices(messages, k=3), [], None],
        processing_warnings=[rng.choices(messages, k=25), "none", None],
    )
    return json.dumps(response)


def _generate_date_sheet(rng: random.Random) -> str | None:
    header = ["lms_section_id", "sectionStartDate", '"sectionEndDate"']
    header += rng.sample(["note", "sectionStartDate", ""], rng.randint(0, 2))
    header = rng.sample(header, len(header) - (rng.random() < 0.2))
    cells = [str(section_id) for section_id in range(500, 512)] + [
        "0501",
        "502.0",
        "503.5",
        " 504\xa0",
        '"505"',
        "9" * 20,
        "",
        "",
        " ",
        '""',
        '"a,b"',
        '"two\r\n\r\nlines"',
        '"say ""hi"""',
        'in"side',
        '"then"more',
    ]
    lines = [
        ",".join(rng.choices(cells, k=rng.randint(0, 6)))
        for _ in range(rng.choice([0, 9]))
    ]
    text = rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])
    return (
        rng.choice(["", "\ufeff", "\n"])
        + text
        + rng.choice(["", "\n", '\n506,"open\n507,x'])
    )


def _generate_landed_files(rng: random.Random) -> list[dict]:
    statuses = [200] * 5 + [204, 302, 400, 503, None]
    guard_stats = [
        '{"enrollment_rows": 500}',
        '{"enrollment_rows": 10}',
        '{"enrollment_rows": -4}',
        "{}",
        '{"enrollment_rows": null}',
        '{"enrollment_rows": "9"}',
        '{"enrollment_rows": 9.0}',
        '[{"enrollment_rows": 9}]',
    ]
    pages = [_generate_users_page(rng) for _ in range(20)]
    files = [
        *_sample_records(
            rng,
            9,
            kind=["users_page"],
            subject=["f1", "f2", "f3"],
            body=pages,
            status=[200],
        ),
        *[
            {"kind": "users_page", "subject": f"g{index}", "body": body, "status": 200}
            for index, body in enumerate(
                [*MALFORMED_JSON, "{}", "[{}, null]", "[{}, 1]", "[[]]"]
            )
        ],
        *_sample_records(
            rng,
            90,
            kind=["import_poll"],
            subject=list(map(str, range(25))),
            status=statuses,
            body=[_generate_poll_response(rng) for _ in range(40)]
            + MALFORMED_JSON
            + ['[{"workflow_state": "failed"}]'],
        ),
        *_sample_records(
            rng, 365, kind=["import_poll"], subject=["slow"], body=["{}"], status=[200]
        ),
        *_sample_records(
            rng,
            12,
            kind=["guard_stats"],
            subject=["guard.json"],
            status=[None],
            body=guard_stats * 2 + MALFORMED_JSON,
        ),
        *_sample_records(
            rng,
            30,
            kind=["date_sheet"],
            subject=["dates.csv"],
            status=[None],
            body=[_generate_date_sheet(rng) for _ in range(30)] + ["", None],
        ),
        *_sample_records(
            rng,
            70,
            kind=["course_reply"],
            subject=list(map(str, range(100, 145))),
            body=["{}", "Timed out", None],
            status=statuses,
        ),
        *_sample_records(
            rng,
            25,
            kind=["section_reply"],
            subject=[*map(str, range(500, 510)), "502.0", ""],
            body=["{}", "Timed out", None],
            status=statuses,
        ),
    ]
    rng.shuffle(files)
    return [
        make_landed_file(
            file_id,
            **file,
            when=rng.choice(TIMESTAMPS),
            term=rng.choice([*TERMS, "202640", None]),
        )
        for file_id, file in enumerate(files, 1)
    ]
