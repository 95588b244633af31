"""The studies beside the report, on small made-up tables with rows worked out by hand."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from cohort_rates.plans import studies
from cohort_rates.sources.tables import read_outcomes
from tests.test_hand_computed import P, TEST_DAY, outcome, rows, tables


def test_code_reclassifications(spark, tables):
    outcomes = [outcome("2011-12", 1, 1, code="LD"), outcome(P, 1, 2, code="SL"), outcome(P, 1, 2, code="SL")]
    outcomes += [outcome("2011-12", 2, 1, code=None), outcome(P, 2, 1, code="SL"), outcome(P, 2, 1, code=None)]
    outcomes += [outcome("2011-12", 3, 1, code="LD"), outcome("2013-14", 3, 1), outcome(P, 3, 1, code="SL", status="DSK")]
    assert set(map(tuple, studies.code_reclassifications(spark, tables(outcomes)).collect())) == {
        (P, "LD", "SL", 1),
        (P, None, "SL", 1),
        (P, None, None, 1),
    }


def test_rate_change_is_mix_plus_performance(spark, tables):
    outcomes = [outcome("2011-12", i, 1, code="LD", math=3 if i < 2 else 1) for i in range(4)]  # LD: 2 of 4
    outcomes += [outcome(P, i, 1, code="LD", math=3) for i in range(2)]  # LD: 2 of 2
    outcomes += [outcome(P, i, 1, code="A", math=1) for i in range(2, 4)]  # A: 0 of 2
    [r] = studies.rate_change_drivers(spark, tables(outcomes)).collect()
    # LD: share 1 -> 0.5, rate 0.5 -> 1; A: share 0 -> 0.5, rate 0 in both
    assert (r.district_key, r.school_year) == (1, P)
    assert (r.math_change, r.math_mix, r.math_performance) == (0.0, -0.375, 0.375)


def test_enrolment_cap(spark, tables, scratch):
    folder = tables([outcome(P, i, 1) for i in range(3)] + [outcome(P, 9, 2)])
    facts = [(1, 1, 5, P, 120), (2, 1, 5, P, 200), (3, 1, None, P, None), (4, 3, 1, P, 50), (5, 2, 1, "2011-12", 9)]
    schema = "fact_id long, district_key long, school_key long, school_year string, enrolled_count int"
    spark.createDataFrame(facts, schema).write.mode("overwrite").parquet(f"{folder}/facts.parquet")
    found = {r.district_key: tuple(r)[1:6] for r in studies.enrolment_cap_check(spark, folder).collect()}
    assert found == {1: (200, 3, 0.015, True, 1), 2: (None, 1, None, None, None), 3: (50, 0, 0.0, False, 0)}


def test_restatement_counts_late_rows_only_now(spark, tables):
    outcomes = [outcome(P, 1, 1, math=1), outcome(P, 2, 1, late=400), outcome(P, 3, 2, late=400), outcome(P, 4, None)]
    folder = tables(outcomes, [(1, "One", TEST_DAY), (2, "Two", TEST_DAY)], [1, 2])
    found = {r.district_key: r for r in studies.report_restatement(spark, folder).collect()}
    assert (found[1].total_then, found[1].total_now, found[1].math_rate_then, found[1].math_rate_now) == (1, 2, 0.0, 0.5)
    assert found[1].math_expected_then == 0.5 and found[1].math_expected_now == 0.75
    assert (found[2].total_then, found[2].math_rate_then, found[2].math_expected_then) == (0, None, None)
    later = datetime(2099, 1, 1)
    assert all(r[3] == r[4] for r in studies.report_restatement(spark, folder, published=later).collect())


def test_public_release_hides_small_counts_with_the_next(spark, tables):
    outcomes = [outcome(P, i, 1, code="LD") for i in range(20)] + [outcome(P, 30 + i, 1, code="A") for i in range(12)]
    outcomes += [outcome(P, 50, 1, code="V"), outcome(P, 60, 2, code=None)]
    folder = tables(outcomes, [(1, "One", TEST_DAY), (2, "Two", TEST_DAY)], [1, 2])
    found = {(r.district_key, r.category): tuple(r)[2:4] + (r.hidden,) for r in studies.report_public_release(spark, folder).collect()}
    assert len(found) == 18
    assert found[1, "MISC"] == found[1, "A"] == (33, None, True)
    assert found[1, "LD"] == (33, 20, False) and found[1, "N"] == (33, 0, False)
    assert found[2, "OTHER"] == (None, None, True) and found[2, "LD"] == (None, 0, False)


def test_names_in_force_when_tested(spark, tables):
    days = [TEST_DAY + timedelta(days=d) for d in (-10, 0, 10)]
    names = [(1, "old", days[0]), (1, "new", days[1]), (1, "also new", days[1]), (1, None, days[2])]
    dates = [days[0] - timedelta(days=99), days[0], days[1], days[2], None]
    outcomes = [outcome(P, i, 1, school=7, tested=d) for i, d in enumerate(dates)] + [outcome(P, 9, None)]
    found = studies.outcomes_names_as_of_test(spark, tables(outcomes, names))
    assert {r.student_key: r.district_name for r in found.collect()} == {0: "old", 1: "old", 2: "new", 3: None, 4: None, 9: None}
    assert found.where("school_name is not null").count() == 0


def test_curated_rows_and_rejects_add_up(spark, tables, odd_dir):
    outcomes = [outcome(" 2012-2013\n", 1, 1, code=" ld\t", math=9, status=""), outcome(P, 1, 1, math=None), outcome("2012-14", 2, 1)]
    [kept] = studies.outcomes_curate(spark, tables(outcomes)).collect()
    assert (kept.school_year, kept.disability_code, kept.math_level, kept.status_code, kept.copies) == (P, "LD", None, None, 2)
    clean = studies.outcomes_curate(spark, odd_dir)
    again = studies.curated(clean.drop("copies"))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, clean.drop("copies").collect()))
    assert clean.agg({"copies": "sum"}).first()[0] <= read_outcomes(spark, odd_dir).count()


def test_labels_are_judged_as_delivered_and_as_cleaned_alike(spark):
    labels = [None, "", " ", "\t\n", P, f" {P}\r\n", f"\u00a0{P}", "2012-2013", " 2012-2013\t", "2012-2014", "2012-14", "1999-00", "1999-2000"]
    labels += ["9999-00", "9999-0000", "0000-01", "0000-0001", "12-13", "2012_13", "2012-13x", "2012 -13", "x2012-2013", "\u0662012-13", "2012-13\n2013-14"]
    frame = spark.createDataFrame([(x, x, None, None, None, None) for x in labels], "delivered string, school_year string, disability_code string, status_code string, math_level int, reading_level int")
    cleaned = studies.curated(frame).select("delivered", studies.period_label_problem("school_year").isNull().alias("good"))
    judged = frame.select("delivered", studies.usable_label("delivered").alias("good"))
    assert dict(judged.collect()) == dict(cleaned.collect())
    assert sum(r.good for r in judged.collect()) == 9
    plan = frame.where(studies.usable_label("delivered"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") < 10


def test_rejected_rows_are_kept_as_delivered(spark, tables, scratch):
    outcomes = [outcome(x, i, 1, code=" ld") for i, x in enumerate([None, " ", "2012-14 ", "2012-14 ", P, "2012-2013"])]
    target, quarantine = f"{scratch}/curated", f"{scratch}/rejected"
    kept = studies.outcomes_curate(spark, tables(outcomes), target, quarantine).collect()
    assert {(r.school_year, r.student_key, r.disability_code, r.copies) for r in kept} == {(P, 4, "LD", 1), (P, 5, "LD", 1)}
    found = {r.student_key: (r.school_year, r.disability_code, r.reason) for r in spark.read.parquet(quarantine).collect()}
    missing, malformed = "missing period label", "second year does not follow the first"
    assert found == {0: (None, " ld", missing), 1: (" ", " ld", missing), 2: ("2012-14 ", " ld", malformed), 3: ("2012-14 ", " ld", malformed)}


@pytest.mark.parametrize("name", ["code_reclassifications", "rate_change_drivers", "report_public_release", "report_restatement"])
def test_studies_run_on_odd_tables(spark, odd_dir, name):
    found = rows(getattr(studies, name)(spark, odd_dir))
    assert found and len(found) == len(set(found))
