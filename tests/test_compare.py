"""Period comparison and the named school report on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohort_rates.plans.compare import COMPARED_MEASURES, compare_periods, named_school_report
from tests.test_golden import OUTCOME_SCHEMA

A, B = "2011-12", "2012-13"
OUTCOMES = [
    (A, 1, 10, 101, 3, "CD", 3, None),
    (A, 2, 10, 101, 1, "CD", 1, "OK"),
    (A, 3, 20, 201, 4, "CD", None, "OK"),
    (A, 4, 10, 101, 4, "CD", 4, "DSK"),
    (B, 5, 10, 101, 3, "CD", 4, None),
    (B, 6, 10, 101, 3, "CD", 4, None),
    (B, 7, 10, 102, 1, "N", 2, "OK"),
    (B, 8, 30, 301, None, "N", 3, "OK"),
    (B, 9, None, None, 4, "CD", 4, "OK"),
    ("2010-11", 10, 10, 101, 4, "CD", 4, "OK"),
]
T1, T2 = dt.datetime(2012, 1, 1), dt.datetime(2013, 6, 1)
AGENCIES = [
    (10, "Alder", "district", None, T1),
    (10, "Alder Two", "district", None, T1),
    (20, "Birch", "district", None, T1),
    (30, "Cedar", "district", None, T1),
    (40, "Dogwood", "district", None, T1),
    (101, "North School", "school", 10, T1),
    (101, "North School Renamed", "school", 10, T2),
    (102, "South School", "school", 10, T1),
    (301, "Gamma Services", "service_agency", None, T1),
]
FACTS = [(10,), (20,), (30,), (40,), (None,)]


def wilson(p: float, n: float, z: float = 1.115) -> float:
    return n / (n + z * z) * (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n)))


@pytest.fixture(scope="module")
def tables(spark):
    outcomes = spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA)
    agencies = spark.createDataFrame(
        AGENCIES, "agency_key bigint, agency_name string, agency_type string, parent_key bigint, updated_at timestamp"
    )
    facts = spark.createDataFrame(FACTS, "district_key bigint")
    return outcomes, agencies, facts


def test_compare_periods_side_by_side(tables):
    outcomes, agencies, facts = tables
    rows = compare_periods(outcomes, agencies, facts, A, B).collect()
    # sorted by district key; a repeated agency key repeats the row
    assert [r.district_key for r in rows] == [10, 10, 20, 30]
    assert sorted(r.agency_name for r in rows) == ["Alder", "Alder Two", "Birch", "Cedar"]
    by_key = {r.district_key: r for r in rows}
    d10 = by_key[10]
    assert (d10.from_period, d10.to_period) == (A, B)
    assert (d10.total_from, d10.total_to, d10.total_change) == (2, 3, 1)
    assert (d10.math_count_from, d10.math_count_to) == (1, 2)
    assert d10.math_rate_from == pytest.approx(0.5) and d10.math_rate_to == pytest.approx(2 / 3)
    assert d10.math_rate_change == pytest.approx(2 / 3 - 0.5)
    # CD passes math at 1/3 in the earlier cohort; CD at 1.0 and N at 0.5 in the later one
    # (the row without a district counts in the code rates).
    assert d10.math_expected_from == pytest.approx(1 / 3)
    assert d10.math_expected_to == pytest.approx(2.5 / 3)
    assert d10.reading_expected_to == pytest.approx(2 / 3)
    assert d10.math_lower_from == pytest.approx(wilson(0.5, 2))
    assert d10.math_lower_change == pytest.approx(wilson(2 / 3, 3) - wilson(0.5, 2))


def test_compare_periods_keeps_one_sided_districts_with_nulls(tables):
    outcomes, agencies, facts = tables
    by_key = {r.district_key: r for r in compare_periods(outcomes, agencies, facts, A, B).collect()}
    only_before, only_after = by_key[20], by_key[30]
    assert (only_before.total_from, only_before.total_to, only_before.total_change) == (1, None, None)
    assert (only_after.total_from, only_after.total_to, only_after.total_change) == (None, 1, None)
    assert only_after.math_expected_to == pytest.approx(0.5)
    assert 40 not in by_key


def test_compare_periods_columns_and_guard(tables):
    outcomes, agencies, facts = tables
    df = compare_periods(outcomes, agencies, facts, A, B)
    expected = ["district_key", "agency_name", "from_period", "to_period"]
    for m in COMPARED_MEASURES:
        expected += [f"{m}_from", f"{m}_to", f"{m}_change"]
    assert df.columns == expected
    with pytest.raises(ValueError):
        compare_periods(outcomes, agencies, facts, B, B)


def test_named_school_report_uses_current_register(tables):
    outcomes, agencies, _ = tables
    rows = named_school_report(outcomes, agencies, B).collect()
    got = [(r.school_key, r.school_name, r.district_key, r.district_name, r.total, r.math_count) for r in rows]
    assert got == [
        (101, "North School Renamed", 10, "Alder Two", 2, 2),
        (102, "South School", 10, "Alder Two", 1, 0),
        (301, None, None, None, 1, 1),
    ]


def test_school_gap_scores_use_whole_cohort_code_rates(tables):
    from cohort_rates.plans.compare import school_gap_scores

    outcomes, agencies, _ = tables
    rows = {r.school_key: r for r in school_gap_scores(outcomes, agencies, B).collect()}
    assert sorted(rows) == [101, 102, 301]
    # In the later period CD passes math at 1.0 (the row without a school included) and N at 0.5.
    assert (rows[101].school_name, rows[101].math_count, rows[101].math_expected_count) == ("North School Renamed", 2, 2.0)
    assert rows[101].math_gap_z is None
    assert rows[102].math_gap_z == pytest.approx(-1.0)
    assert rows[301].math_gap_z == pytest.approx(1.0) and rows[301].school_name is None
    assert rows[102].reading_expected_count == pytest.approx(0.0) and rows[102].reading_gap_z is None
