"""Test sketch estimates against exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from rosterbridge.campus import Campus
from rosterbridge.jobs import estimates
from rosterbridge.models import accounts, anomalies, duplicates
from rosterbridge.models.demand import DemandModel
from rosterbridge.models.drop_risk import DropRiskModel
from rosterbridge.models.features import get_section_attributes
from rosterbridge.plans import sizing
from rosterbridge.queries import estimates as queries
from rosterbridge.queries import reports
from rosterbridge.queries.sql import get_sql
from rosterbridge.settings import ACCOUNT_SUBJECTS
from tests.support import (
    assert_same,
    to_multiset,
    make_catalog_version,
    class_section,
    create_df,
    make_identity,
    make_landed_file,
    registration,
    rows,
    run_sql,
    values,
)

UPCOMING_TERM = "202610"


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_distinct_student_count_is_exact_for_boundary_ids(campus_of):
    pidms = [0, 1, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63)]
    campus = campus_of(
        class_sections=[class_section("1"), class_section("2", subject="AR")],
        registrations=[registration(pidm, crn) for pidm in pidms for crn in "112"],
    )
    load_df = reports.department_load(campus.spark, campus)
    assert set(rows(load_df, "seats", "students")) == {(10, 10), (20, 10)}


def test_headcounts_are_within_five_percent(spark, large):
    exact_sql = """
        SELECT coalesce(term_code, 'ALL') AS term, coalesce(account_id, 'ALL') AS account,
               count(*) AS registrations, count(DISTINCT pidm) AS students
        FROM registrations JOIN ({accounts}) USING (term_code, crn)
        WHERE rsts_code IN ('RE', 'RW')
        GROUP BY CUBE (term_code, account_id)"""
    expected = sorted(
        to_multiset(
            run_sql(large, exact_sql.format(accounts=get_sql("section_accounts")))
        )
    )
    estimated_df = queries.approx_headcounts(spark, large)
    for actual_row, expected_row in zip(
        rows(estimated_df.drop("grain")), expected, strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=0.05, abs=2)
    groups = rows(estimated_df, "grain", "term_code", "account_id")
    assert {
        (grain, term == "ALL", account == "ALL") for grain, term, account in groups
    } == {
        ("term_account", False, False),
        ("term", False, True),
        ("account", True, False),
        ("total", True, True),
    }


def test_headcounts_above_sketch_capacity_ignore_duplicates_and_order(spark):
    section_df = create_df(
        spark, "term_code string, crn string, account_id string", [("T", "1", "A")]
    )
    unique_df = spark.range(300_000).selectExpr(
        "id pidm", "'T' term_code", "'1' crn", "'RE' rsts_code"
    )
    estimate = values(sizing.estimate_headcounts(unique_df, section_df), "students")
    assert estimate == pytest.approx([300_000] * 4, rel=0.05)
    duplicated_df = unique_df.union(unique_df).repartition(3)
    assert (
        values(sizing.estimate_headcounts(duplicated_df, section_df), "students")
        == estimate
    )


def test_quantiles_are_observed_sizes_within_one_percent_rank_error(spark, large):
    exact_sql = """
        SELECT term_code, list(size ORDER BY size) AS sizes
        FROM (SELECT term_code, crn, count(DISTINCT pidm) AS size FROM registrations
              WHERE rsts_code IN ('RE', 'RW') GROUP BY ALL)
        GROUP BY ALL"""
    estimated = rows(queries.approx_section_size_quantiles(spark, large))
    for actual_row, (term, sizes) in zip(
        estimated, sorted(to_multiset(run_sql(large, exact_sql))), strict=True
    ):
        count = len(sizes)
        assert actual_row[:3] == (term, count, sizes[-1])
        for estimate, quantile in zip(actual_row[3:], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            assert (
                estimate in sizes[min_rank - 1 : math.ceil((quantile + 0.01) * count)]
            )


def test_large_sections_agree_with_exact_counts(spark, large):
    exact_sql = """
        SELECT term_code, crn, count(*) AS size,
               (sum(count(*)) OVER (PARTITION BY term_code))::BIGINT AS total
        FROM registrations GROUP BY term_code, crn"""
    large_sections = {
        row[:2]: row[2:] for row in rows(queries.approx_large_sections(spark, large))
    }
    for term, crn, size, total in to_multiset(run_sql(large, exact_sql)):
        if (term, crn) in large_sections:
            assert large_sections.pop((term, crn)) == (
                total,
                pytest.approx(size, abs=0.005 * total),
            )
            assert size >= 0.005 * total
        else:
            assert size < 0.01 * total
    assert not large_sections


def test_finds_large_sections_when_cardinality_exceeds_sketch_capacity(spark):
    sizes = {"third": 130_000, "at_limit": 4_000, "below_half": 1_999}
    crn, offset = col("id").cast("string"), 0
    for name, size in sizes.items():
        crn = when(col("id").between(offset, offset + size - 1), name).otherwise(crn)
        offset += size
    shuffled_df = spark.range(400_000).orderBy(xxhash64("id"))
    large_sections = rows(
        sizing.find_large_sections(
            shuffled_df.select(lit("T"), crn).toDF("term_code", "crn")
        )
    )
    assert [row[1] for row in large_sections] == ["at_limit", "third"]
    for _, name, term_rows, estimate in large_sections:
        assert term_rows == 400_000 and abs(estimate - sizes[name]) <= 2_000


def with_upcoming_term_dropped(campus: Campus) -> Campus:
    is_upcoming = col("term_code") == UPCOMING_TERM
    overrides = {"rsts_code": "DD", "activity_date": timestamp_seconds("pidm")}
    columns = {
        name: when(is_upcoming, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return campus.with_tables(
        registrations=campus["registrations"].withColumns(columns)
    )


def test_drop_risk_ranks_held_out_term_without_leakage(spark, large, workspace):
    campus = Campus.open(spark, large)
    scored = estimates.score_drop_risk(campus, workspace, UPCOMING_TERM)
    labels_sql = f"""
        SELECT crn, pidm, status = 'deleted' AS dropped FROM ({get_sql("stream_enrollment_feed")})
        SEMI JOIN class_sections USING (term_code, crn) WHERE term_code = '{UPCOMING_TERM}'"""
    assert_same(
        scored.rows.select("crn", "pidm", "dropped"), run_sql(large, labels_sql)
    )

    predictions = rows(scored.rows, "risk", "dropped")
    retained_risks = [risk for risk, dropped in predictions if not dropped]
    dropped_risks = [risk for risk, dropped in predictions if dropped]
    ranks = [
        (bisect_left(retained_risks, risk) + bisect_right(retained_risks, risk)) / 2
        for risk in dropped_risks
    ]
    auc = mean(ranks) / len(retained_risks)
    assert auc >= 0.6 and 0 <= predictions[0][0] <= predictions[-1][0] <= 1
    assert scored.quality["auc"] == pytest.approx(auc, abs=1e-3)
    assert workspace.model("drop_risk").notes["quality"] == scored.quality

    perturbed = estimates.score_drop_risk(
        with_upcoming_term_dropped(campus), workspace, UPCOMING_TERM
    )
    assert rows(perturbed.rows, "crn", "pidm", "risk") == rows(
        scored.rows, "crn", "pidm", "risk"
    )


def test_demand_forecast_beats_median_baseline_without_leakage(spark, large, workspace):
    campus = Campus.open(spark, large)
    forecast = estimates.forecast_demand(campus, workspace, UPCOMING_TERM)
    exact_sql = """
        SELECT term_code, crn, count(DISTINCT pidm) FILTER (rsts_code IN ('RE', 'RW')) AS size
        FROM class_sections LEFT JOIN registrations USING (term_code, crn)
        WHERE ssts_code = 'A' GROUP BY ALL"""
    sizes = sorted(to_multiset(run_sql(large, exact_sql)))
    upcoming_sizes = [(crn, size) for term, crn, size in sizes if term == UPCOMING_TERM]
    assert rows(forecast.rows, "crn", "students") == upcoming_sizes

    baseline = median(size for term, _, size in sizes if term != UPCOMING_TERM)
    mae = mean(
        abs(size - prediction)
        for size, prediction in rows(forecast.rows, "students", "forecast")
    )
    assert mae < 0.75 * mean(abs(size - baseline) for _, size in upcoming_sizes)
    assert forecast.quality["mean_absolute_error"] == pytest.approx(mae)

    perturbed = estimates.forecast_demand(
        with_upcoming_term_dropped(campus), workspace, UPCOMING_TERM
    )
    assert rows(perturbed.rows, "crn", "forecast") == rows(
        forecast.rows, "crn", "forecast"
    )


def test_models_return_defaults_without_training_data(campus_of, workspace):
    campus = campus_of(
        class_sections=[
            class_section(term=UPCOMING_TERM, subject=None, number=None, seq_numb=None)
        ],
        registrations=[
            registration(1, term=UPCOMING_TERM),
            registration(1, "unknown", term=UPCOMING_TERM),
        ],
    )
    assert values(
        estimates.score_drop_risk(campus, workspace, UPCOMING_TERM).rows, "risk"
    ) == [0.5]
    assert values(
        estimates.forecast_demand(campus, workspace, UPCOMING_TERM).rows, "forecast"
    ) == [0.0]


def test_saved_models_score_a_later_term(campus_of, workspace):
    high_drop_rows = [
        registration(pidm, "1", "RE" if pidm < 10 else "DD") for pidm in range(60)
    ]
    no_drop_rows = [registration(pidm, "2") for pidm in range(60, 120)]
    training_terms = ["202520", "202620"]
    campus = campus_of(
        class_sections=[
            class_section(crn, term, subject)
            for term in [*training_terms, "202720"]
            for crn, subject in [("1", "MA"), ("2", "AR")]
        ],
        registrations=[
            row | {"term_code": term}
            for term in training_terms
            for row in high_drop_rows + no_drop_rows
        ],
    )
    estimates.score_drop_risk(campus, workspace, UPCOMING_TERM)
    estimates.forecast_demand(campus, workspace, UPCOMING_TERM)

    later_sections_df = get_section_attributes(
        campus.for_terms(["202720"])["class_sections"], campus.settings
    )
    seats_df = later_sections_df.select("term_code", "crn", lit(999).alias("pidm"))
    drop_risk_model = DropRiskModel.load(workspace.model("drop_risk"))
    demand_model = DemandModel.load(workspace.model("section_demand"))
    risks = dict(
        rows(drop_risk_model.score(seats_df, later_sections_df), "crn", "risk")
    )
    sizes = dict(rows(demand_model.forecast(later_sections_df), "crn", "forecast"))
    assert risks["2"] < 0.2 and risks["1"] > 0.6
    assert sizes == pytest.approx({"1": 10, "2": 60}, rel=0.15)


def get_suggested_accounts(campus_of, *courses: tuple) -> dict:
    versions = [
        make_catalog_version(title, "000000", *course_key)
        for *course_key, title in courses
    ]
    catalog_df = campus_of(catalog_versions=versions)["catalog_versions"]
    suggestions_df = accounts.compute_account_suggestions(catalog_df, ACCOUNT_SUBJECTS)
    return dict(rows(suggestions_df, "crse_numb", "suggested_account"))


def test_course_is_excluded_from_its_own_training_data(campus_of):
    assert get_suggested_accounts(
        campus_of,
        ("MA", "1", "Linear Algebra"),
        ("MA", "2", "ALGEBRA II"),
        ("MA", "3", "Oil Painting"),
        ("AR", "4", "Painting in Oil"),
        ("AR", "5", "Studio Drawing"),
        ("ZZ", "6", "drawing"),
        ("ZZ", "7", "???"),
        ("ZZ", "8", ""),
        ("ZZ", "9", "drawing studio"),
    ) == dict.fromkeys("124567", "MCIS") | dict.fromkeys("39", "FA")


def test_account_suggestions_match_leave_one_out_retraining(campus_of):
    rng = random.Random(8)
    subjects = rng.choices(["CJ", "ET", "SW", "ZZ"], [5, 3, 1, 2], k=60)
    courses = [(subject, set(rng.sample("abcdefghijkl", 3))) for subject in subjects]
    suggestions = get_suggested_accounts(
        campus_of,
        *[
            (subject, str(n), " ".join(words))
            for n, (subject, words) in enumerate(courses)
        ],
    )
    for index, (_, words) in enumerate(courses):
        training_courses = [
            course
            for n, course in enumerate(courses)
            if n != index and course[0] != "ZZ"
        ]
        scores = {}
        for account in {subject for subject, _ in training_courses}:
            titles = [
                title for subject, title in training_courses if subject == account
            ]
            prior = len(titles) / len(training_courses)
            scores[account] = prior * math.prod(
                sum(word in title for title in titles) / prior + accounts.PRIOR_COURSES
                for word in words
            )
        assert scores[suggestions[str(index)]] == pytest.approx(
            max(scores.values()), rel=1e-5
        )


def test_suggestion_is_null_without_another_labelled_course(campus_of):
    assert get_suggested_accounts(
        campus_of, ("MA", "1", "Sets"), ("ZZ", "2", "Art")
    ) == {"1": None, "2": "MCIS"}
    assert get_suggested_accounts(campus_of, ("ZZ", "2", "Art")) == {"2": None}


def test_detects_injected_duplicates_without_false_positives(campus_of):
    rng = random.Random(4)

    def make_random_name() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)).title()

    identities = [
        make_identity(pidm, f"U{pidm}", make_random_name(), make_random_name())
        for pidm in range(2000)
    ]
    true_duplicates = [
        identities[1] | {"pidm": 3001, "campus_id": " u1", "change_ind": "I"},
        identities[2] | {"pidm": 3002, "last_name": identities[2]["last_name"][1:]},
        identities[3] | {"pidm": 3003, "campus_id": None},
        identities[5]
        | {
            "pidm": 3005,
            "campus_id": "NEW",
            "last_name": identities[5]["last_name"] + "e",
        },
    ]
    non_duplicates = [
        make_identity(4000, "U4", make_random_name(), make_random_name()),
        *[
            person | {"campus_id": "STAND-IN", "change_ind": "I"}
            for person in identities[100:800]
        ],
        *[
            make_identity(pidm, f"U{pidm}", "Do Not", "Do Not Use")
            for pidm in (4001, 4002)
        ],
        *[make_identity(pidm, f"U{pidm}", "Sam", "Lee") for pidm in range(4100, 4140)],
    ]
    registrations = [
        registration(person["pidm"], "all")
        for person in identities + true_duplicates + non_duplicates
    ]
    campus = campus_of(
        identities=identities + true_duplicates + non_duplicates,
        registrations=[
            *registrations,
            registration(3, "seminar"),
            registration(3003, "seminar"),
        ],
    )
    candidates_df = duplicates.find_duplicate_candidates(
        campus["identities"], campus["registrations"]
    )
    evidence_columns = "shared_id", "last_name_match", "shared_sections"
    assert rows(candidates_df, "pidm", "duplicate_pidm", *evidence_columns) == [
        (1, 3001, True, "same", 1),
        (2, 3002, True, "similar", 1),
        (3, 3003, False, "same", 2),
        (5, 3005, False, "similar", 1),
    ]
    scores = [score for _, score in rows(candidates_df, "rank", "score")]
    assert values(candidates_df, "rank") == [1, 2, 3, 4] and scores == sorted(
        scores, reverse=True
    )


def test_placeholder_name_is_not_treated_as_a_mismatch(campus_of):
    identities = [
        make_identity(pidm, f"U{pidm}", f"First{pidm}", f"Last{pidm}")
        for pidm in range(500)
    ]
    campus = campus_of(
        identities=[
            *identities,
            identities[7] | {"pidm": 900, "last_name": "DO NOT USE"},
        ]
    )
    candidates_df = duplicates.find_duplicate_candidates(
        campus["identities"], campus["registrations"]
    )
    assert rows(candidates_df, "pidm", "duplicate_pidm", "last_name_match") == [
        (7, 900, "unknown")
    ]


@pytest.mark.parametrize("namesakes", [1, 12, 60])
def test_detects_duplicates_despite_name_collisions_and_accents(campus_of, namesakes):
    rng = random.Random(2)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2001)
    ]
    identities = [
        make_identity(pidm, f"U{pidm}", *names[pidm : pidm + 2]) for pidm in range(2000)
    ]
    identities += [
        make_identity(3000 + n, f"N{n}", "Zelda", "Quimby", mi="B")
        for n in range(namesakes)
    ]
    identities += [
        make_identity(4001, "A", "Zelda", "Quimby", mi="R"),
        make_identity(4002, "B", "Zelda", "Quimbey", mi="R"),
        make_identity(4003, "C", "José", "Quimby", mi="R"),
        make_identity(4004, "D", "Jose", "Quimby", mi="R"),
        make_identity(4005, "E", "Zelda", "Quimby"),
        make_identity(4006, "F", "Zelda", "Quimby"),
    ]
    registrations = [
        registration(pidm, f"seminar {(pidm + 1) // 2}") for pidm in range(4003, 4007)
    ]
    campus = campus_of(identities=identities, registrations=registrations)
    candidates_df = duplicates.find_duplicate_candidates(
        campus["identities"], campus["registrations"]
    )
    assert {(4001, 4002), (4003, 4004), (4005, 4006)} <= set(
        rows(candidates_df, "pidm", "duplicate_pidm")
    )


def test_identical_records_are_paired_only_with_the_oldest(campus_of):
    identities = [
        make_identity(pidm, f"U{pidm}", f"F{pidm}", "Lee")
        for pidm in range(100, 30_000)
    ]
    copies = [
        make_identity(pidm, "SAME", "Zelda", "Quimby", mi="R") for pidm in range(50)
    ]
    campus = campus_of(identities=identities + copies)
    candidates_df = duplicates.find_duplicate_candidates(
        campus["identities"], campus["registrations"]
    )
    assert rows(candidates_df, "pidm", "duplicate_pidm") == [
        (0, pidm) for pidm in range(1, 50)
    ]


@pytest.mark.parametrize("usual", [{"batch_enrollments_deleted": 0}, {}])
def test_flags_mass_deletion_when_baseline_has_no_deletions(campus_of, usual):
    def make_import_result(import_id: int, counts: dict) -> dict:
        body = {
            "workflow_state": "imported",
            "data": {"counts": {"enrollments": 5000} | counts},
        }
        return make_landed_file(
            import_id, "import_poll", str(import_id), body, term="202620"
        )

    files = [make_import_result(import_id, usual) for import_id in range(80)]
    files.append(make_import_result(80, {"batch_enrollments_deleted": 4000}))
    scored_df = anomalies.flag_abnormal_imports(
        campus_of(landed_files=files).import_results
    )
    assert rows(scored_df.filter("abnormal"), "import_id", "measure") == [
        ("80", "deletions")
    ]


def test_import_anomalies_use_per_term_baselines(campus_of):
    rng = random.Random(6)

    def make_import_result(
        import_id: str, term: str | None, size: int, deleted: int = 2, warnings: int = 1
    ) -> dict:
        enrollment_count = int(size * rng.uniform(0.7, 1.4))
        counts = {"enrollments": enrollment_count, "batch_enrollments_deleted": deleted}
        body = {
            "workflow_state": "imported",
            "data": {"counts": counts},
            "processing_warnings": [["a.csv", "Made-up warning"]] * warnings,
        }
        return make_landed_file(
            rng.getrandbits(60), "import_poll", import_id, body, term=term
        )

    baseline_sizes = {"big": 5000, "small": 40}
    files = [
        make_import_result(f"{term}{n}", term, size)
        for term, size in baseline_sizes.items()
        for n in range(80)
    ]
    files += [
        make_import_result("truncated", "big", 40),
        make_import_result("mass drop", "big", 5000, deleted=900),
        make_import_result("noisy", "small", 40, warnings=120),
        make_import_result("only one", None, 300),
    ]
    scored_df = anomalies.flag_abnormal_imports(
        campus_of(landed_files=files).import_results
    )
    assert scored_df.count() == len(files)
    assert rows(scored_df.filter("abnormal"), "import_id", "measure") == [
        ("mass drop", "deletions"),
        ("noisy", "warnings"),
        ("truncated", "enrollments"),
    ]
