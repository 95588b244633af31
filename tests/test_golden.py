"""The district report on a hand-made cohort whose every number is worked out by hand.

All rows are made up for the test. Each row exercises one rule: a null status is kept,
an untested row stays in the denominator, a null code is a stratum of its own, a
repeated row counts twice, pooled codes keep their own stratum rates, null and unknown
districts still feed the stratum rates, and an agency absent from the facts is not a
district.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cohort_rates.plans.report import build_report

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("school_year", T.StringType()),
        T.StructField("student_key", T.LongType()),
        T.StructField("district_key", T.LongType()),
        T.StructField("school_key", T.LongType()),
        T.StructField("reading_level", T.IntegerType()),
        T.StructField("disability_code", T.StringType()),
        T.StructField("math_level", T.IntegerType()),
        T.StructField("status_code", T.StringType()),
    ]
)

Y = "2012-13"
OUTCOMES = [
    (Y, 1, 10, 101, 3, "CD", 4, None),
    (Y, 2, 10, 101, 2, "CD", 3, "OK"),
    (Y, 3, 10, 102, None, "N", None, None),
    (Y, 4, 10, 102, 4, "A", 1, "OK"),
    (Y, 5, 10, 102, 3, None, None, "OK"),
    (Y, 6, 10, 101, 4, "CD", 4, "DSK"),
    ("2011-12", 7, 10, 101, 4, "CD", 4, "OK"),
    (Y, 8, 20, 201, 1, "CD", 5, "OK"),
    (Y, 9, 20, 201, 3, "H", 2, "OK"),
    (Y, 10, 20, 201, None, "TBI", None, "OK"),
    (Y, 10, 20, 201, None, "TBI", None, "OK"),
    (Y, 11, 20, 202, 4, "ZZ", None, "OK"),
    (Y, 12, 20, 202, None, None, None, "OK"),
    (Y, 13, 30, 301, 3, "OHI", 3, "OK"),
    (Y, 14, 30, 301, 1, "EBD", 4, "OK"),
    (Y, 15, 30, 301, 4, "LD", 2, "OK"),
    (Y, 16, 30, 301, None, "SL", None, "OK"),
    (Y, 17, 30, 301, 2, "V", 3, "OK"),
    (Y, 18, 30, 301, None, "OI", None, "OK"),
    (Y, 19, 30, 301, 1, "Y", 1, "OK"),
    (Y, 20, None, None, 4, "CD", 4, "OK"),
    (Y, 21, 99, 991, 1, "A", 1, "OK"),
    (Y, 22, 50, 501, None, "N", None, "OK"),
]
AGENCIES = [(10, "Alder"), (20, "Birch"), (30, None), (40, "Dogwood"), (50, "Elm")]
FACTS = [(10,), (10,), (20,), (30,), (40,), (99,), (None,)]

CATEGORIES = ["a", "ohi", "ebd", "ld", "sl", "cd", "n", "misc"]
EXPECTED = {
    10: dict(agency_name="Alder", total=5, math_count=2, reading_count=3, math_rate=0.4, reading_rate=0.6,
             math_expected=0.3, reading_expected=0.4, math_lower=0.200395120, reading_lower=0.360568749,
             cats={"a": (1, 0, 1), "cd": (2, 2, 1), "n": (1, 0, 0)}),
    20: dict(agency_name="Birch", total=6, math_count=0, reading_count=2, math_rate=0.0, reading_rate=1 / 3,
             math_expected=0.125, reading_expected=0.5, math_lower=0.0, reading_lower=0.164555820,
             cats={"cd": (1, 0, 0), "misc": (3, 0, 1)}),
    30: dict(agency_name=None, total=7, math_count=3, reading_count=2, math_rate=3 / 7, reading_rate=2 / 7,
             math_expected=3 / 7, reading_expected=2 / 7, math_lower=0.246857711, reading_lower=0.139640678,
             cats={"ohi": (1, 1, 1), "ebd": (1, 1, 0), "ld": (1, 0, 1), "sl": (1, 0, 0), "misc": (3, 1, 0)}),
}


@pytest.fixture(scope="module")
def inputs(spark):
    outcomes = spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA)
    agencies = spark.createDataFrame(AGENCIES, "agency_key bigint, agency_name string")
    facts = spark.createDataFrame(FACTS, "district_key bigint")
    return outcomes, agencies, facts


def test_report_matches_hand_computed_values(inputs):
    result = build_report(*inputs, period=Y)
    rows = result.report.collect()
    assert [r.district_key for r in rows] == [10, 20, 30]
    assert len(result.report.columns) == 35
    for row in rows:
        want = EXPECTED[row.district_key]
        assert row.agency_name == want["agency_name"]
        for col in ("total", "math_count", "reading_count"):
            assert row[col] == want[col], col
        for col in ("math_rate", "reading_rate", "math_expected", "reading_expected", "math_lower", "reading_lower"):
            assert row[col] == pytest.approx(want[col], abs=1e-9), col
        for c in CATEGORIES:
            got = (row[f"{c}_total"], row[f"{c}_math_count"], row[f"{c}_reading_count"])
            assert got == want["cats"].get(c, (0, 0, 0)), c


def test_directory_is_sorted_and_ignores_year_and_status(inputs):
    result = build_report(*inputs, period=Y)
    assert [tuple(r) for r in result.directory.collect()] == [(10, "Alder"), (20, "Birch"), (30, None), (40, "Dogwood")]


@pytest.mark.parametrize("period", ["1999-00", "x' OR '1'='1"])
def test_period_without_rows_gives_empty_report_with_all_columns(inputs, period):
    result = build_report(*inputs, period=period)
    assert result.report.count() == 0
    assert len(result.report.columns) == 35
    assert result.directory.count() == 4


def test_repeated_agency_key_repeats_report_row(spark, inputs):
    outcomes, agencies, facts = inputs
    doubled = agencies.unionByName(spark.createDataFrame([(10, "Alder again")], agencies.schema))
    rows = build_report(outcomes, doubled, facts, period=Y).report.where("district_key = 10").collect()
    assert len(rows) == 2
    assert {r.total for r in rows} == {5}


def test_expected_counts_add_up_to_passes_before_the_directory(spark, inputs):
    from cohort_rates.operators.cohort import select_cohort
    from cohort_rates.plans.report import group_measures

    cohort = select_cohort(inputs[0], Y)
    m = group_measures(cohort).collect()
    for measure in ("math", "reading"):
        expected_passes = sum(r.total * r[f"{measure}_expected"] for r in m)
        assert expected_passes == pytest.approx(sum(r[f"{measure}_count"] for r in m), abs=1e-9)
