"""Jobs on small made-up tables whose expected rows are worked out by hand."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

import pytest

from cohort_rates.plans import jobs
from cohort_rates.sources.ingest import OUTCOME_SCHEMA, ingest_outcomes

TEST_DAY = datetime(2013, 4, 1)


def outcome(period, student, district, reading=3, code="LD", math=3, status=None, late=1, school=None, tested=TEST_DAY):
    loaded = (tested or TEST_DAY) + timedelta(days=late)
    return (period, student, district, school, reading, code, math, status, tested, loaded)


@pytest.fixture
def tables(spark, scratch):
    """Writes the three tables and returns their folder."""

    def write(outcomes, agencies=(), facts=()):
        folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
        spark.createDataFrame(outcomes, OUTCOME_SCHEMA).write.parquet(f"{folder}/outcomes.parquet")
        agency = "agency_key long, agency_name string, agency_type string, parent_key long, updated_at timestamp_ntz"
        full = [(key, name, "district", None, at) for key, name, at in agencies]
        spark.createDataFrame(full, agency).write.parquet(f"{folder}/agencies.parquet")
        fact = "fact_id long, district_key long, school_key long, school_year string, enrolled_count int"
        listed = [(i, key, None, "2012-13", 1) for i, key in enumerate(facts)]
        spark.createDataFrame(listed, fact).write.parquet(f"{folder}/facts.parquet")
        return folder

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


P = "2012-13"


def test_unmatched_districts(spark, tables):
    outcomes = [outcome(P, 1, 10), outcome(P, 2, 20), outcome(P, 3, 20), outcome(P, 4, None), outcome("2011-12", 5, 30)]
    names = [(10, "Ten", TEST_DAY), (10, "Ten again", TEST_DAY), (30, "Thirty", TEST_DAY), (40, "No fact", TEST_DAY)]
    folder = tables(outcomes, names, [10, 30, 30, None])
    found = jobs.unmatched_districts(spark, folder, period=P)
    assert rows(found) == [(20, "cohort_only", 2), (30, "directory_only", 0), (None, "null_district", 1)]


def test_rates_with_missing_levels(spark, tables):
    folder = tables(
        [outcome(P, 1, 10, math=4), outcome(P, 2, 10, math=None), outcome(P, 3, 10, math=1), outcome(P, 4, 20, reading=None)]
    )
    tested = {r["district_key"]: r for r in jobs.rates_tested_only(spark, folder, period=P).collect()}
    assert tested[10]["math_rate"] == 0.5 and tested[10]["reading_rate"] == 1.0
    assert tested[20]["math_rate"] == 1.0 and tested[20]["reading_rate"] is None
    # district, math and reading skipping missing levels, then strict
    assert rows(jobs.strict_null_rates(spark, folder, period=P)) == [(10, 0.5, 1.0, None, 1.0), (20, 1.0, None, 1.0, None)]


def test_available_periods(spark, tables):
    outcomes = [outcome(P, 1, 1), outcome(P, 2, 1, status="DSK"), outcome(P + "\n", 3, 1), outcome(None, 4, 1)]
    found = jobs.available_periods(spark, tables(outcomes)).collect()
    assert {tuple(r) for r in found} == {(P, 2, 1, True), (P + "\n", 1, 1, False), (None, 1, 1, None)}


def test_late_arrivals_are_later_than_the_lag(spark, tables):
    outcomes = [outcome(P, 1, 1, late=180), outcome(P, 2, 1, late=181), outcome(P, 3, 1, tested=None, late=900)]
    assert rows(jobs.late_arrivals(spark, tables(outcomes), lag_days=180)) == [(P, 1, 3, 1, 1)]


def test_rate_trend_compares_with_the_year_before_only(spark, tables):
    outcomes = [outcome("2010-11", 1, 1, math=1), outcome("2011-12", 1, 1), outcome("2011-12", 2, 1, math=2, reading=1)]
    outcomes += [outcome("2013-14", 1, 1), outcome("2012-2013", 1, 1), outcome("2013-14", 3, None)]
    assert rows(jobs.district_rate_trend(spark, tables(outcomes))) == [
        (1, "2010-11", 0.0, None, None, 1.0, None, None),
        (1, "2011-12", 0.5, 0.0, 0.5, 0.5, 1.0, -0.5),
        (1, "2013-14", 1.0, None, None, 1.0, None, None),
    ]


def test_agency_name_changes_order_ties_by_name(spark, tables):
    later = TEST_DAY + timedelta(days=1)
    names = [(1, "B", TEST_DAY), (1, "A", TEST_DAY), (1, None, later), (2, "once", TEST_DAY)]
    found = jobs.agency_name_changes(spark, tables([], names))
    assert set(map(tuple, found.collect())) == {(1, TEST_DAY, "B", "A"), (1, later, None, "B")}


def test_level_value_profile(spark, tables):
    outcomes = [outcome(P, 1, 1, reading=4, math=None), outcome(P, 2, 1, reading=4, math=9, status="DSK")]
    assert {tuple(r) for r in jobs.level_value_profile(spark, tables(outcomes)).collect()} == {
        (P, "math", None, 1, False),
        (P, "math", 9, 1, False),
        (P, "reading", 4, 2, True),
    }


def test_top_districts_break_ties_by_key(spark, tables):
    outcomes = [outcome(P, 10 * d + i, d, math=4 if i < 2 or d == 3 else 1) for d in (1, 2, 3) for i in range(4)]
    folder = tables(outcomes, [(d, f"District {d}", TEST_DAY) for d in (1, 2, 3)], [1, 2, 3])
    found = jobs.top_districts_by_lower_bound(spark, folder, period=P, k=2).collect()
    assert [r["district_key"] for r in found] == [3, 1]


def test_approximate_students_are_exact_for_small_and_close_for_large_groups(spark, scratch):
    from cohort_rates.operators.estimates import approx_distinct_students

    large = spark.range(240_000).selectExpr("1L AS district_key", "id % 120000 AS student_key")
    small = spark.range(150).selectExpr("2L AS district_key", "id % 99 AS student_key")
    found = {r[0]: (r[1], r[2]) for r in approx_distinct_students(large.union(small)).collect()}
    assert found[2] == (150, 99)
    assert found[1][0] == 240_000 and abs(found[1][1] - 120_000) < 6_000


def test_bootstrap_keeps_large_keys_beside_a_null(spark):
    from cohort_rates.operators.estimates import bootstrap_rate_intervals

    cohort = spark.createDataFrame([(2**53 + 1, 3, 3), (None, 1, 4)], "district_key long, math_level int, reading_level int")
    found = bootstrap_rate_intervals(cohort.coalesce(1), replicates=20)
    assert {r["district_key"] for r in found.collect()} == {2**53 + 1, None}


def test_ingest_keeps_every_load_once(spark, tables, scratch):
    first = tables([outcome(P, 1, 1), outcome("bad", 2, 1), outcome("2011-12", 3, 1)])
    second = tables([outcome(P, 4, 1), outcome(None, 5, 1), outcome(P + "\n", 6, 1)])
    target, aside = (os.path.join(scratch, f"{x}-{uuid.uuid4().hex[:8]}") for x in ("loads", "aside"))
    for source in (first, second, first):
        loaded = ingest_outcomes(spark, f"{source}/outcomes.parquet", target, aside)
    assert sorted(r["student_key"] for r in loaded.accepted.collect()) == [1, 3, 4]
    assert sorted(r["student_key"] for r in loaded.quarantined.collect()) == [2, 5, 6]


def test_history_replaces_a_period_that_became_empty_and_keeps_an_empty_label(spark, tables, scratch):
    names, path = [(1, "One", TEST_DAY)], os.path.join(scratch, f"history-{uuid.uuid4().hex[:8]}")
    before = tables([outcome(P, 1, 1), outcome("", 2, 1), outcome("2011-12", 3, 1)], names, [1])
    after = tables([outcome(P, 1, 1, status="DSK"), outcome("", 2, 1)], names, [1])
    stored = jobs.report_history_merge(spark, before, history_path=path)
    assert sorted(r["school_year"] for r in stored.collect()) == ["", "2011-12", P]
    stored = jobs.report_history_merge(spark, after, history_path=path, periods=[P])
    assert sorted(r["school_year"] for r in stored.collect()) == ["", "2011-12"]
    resumed = jobs.report_resume_after_stop(spark, before)
    assert sorted(r["school_year"] for r in resumed.collect()) == ["", "2011-12", P]
    whole = jobs.district_report_all_periods(spark, before, out_path=f"{path}-all")
    assert sorted(r["school_year"] for r in whole.collect()) == ["", "2011-12", P]
    with pytest.raises(TypeError):
        jobs.report_history_merge(spark, after, history_path=path, periods=P)
