"""Year-over-year pass transitions on hand-built rows with repeats, gaps and bad labels."""

from __future__ import annotations

import pytest

from cohort_rates.operators.profiles import pass_transitions
from tests.test_golden import OUTCOME_SCHEMA

ROWS = [
    # student 1: fails math in 2011-12 (one of two sittings passes reading), passes both in 2012-13
    ("2011-12", 1, 10, 101, 3, "CD", 2, None),
    ("2011-12", 1, 10, 101, 1, "CD", 1, "OK"),
    ("2012-13", 1, 10, 101, 4, "CD", 3, "OK"),
    ("2012-13", 1, 10, 101, 4, "CD", 3, "OK"),
    # student 2: passes math both years; reading fails then fails
    ("2011-12", 2, 10, 101, None, "A", 4, "OK"),
    ("2012-13", 2, 20, 201, 2, "A", 3, None),
    # student 3: a gap year gives no pair
    ("2010-11", 3, 10, 101, 4, "N", 4, "OK"),
    ("2012-13", 3, 10, 101, 4, "N", 4, "OK"),
    # student 4: the later row is excluded, the label of the other is malformed
    ("2011-12", 4, 10, 101, 4, "N", 4, "OK"),
    ("2012-13", 4, 10, 101, 4, "N", 4, "DSK"),
    ("2012-2013", 4, 10, 101, 4, "N", 4, "OK"),
    # student 5: passes math in 2012-13, fails in 2013-14
    ("2012-13", 5, 30, 301, 1, "SL", 3, "OK"),
    ("2013-14", 5, 30, 301, 1, "SL", 0, "OK"),
]


def test_transitions_count_students_once_per_period_pair(spark):
    got = {(r.from_period, r.measure): r for r in pass_transitions(spark.createDataFrame(ROWS, OUTCOME_SCHEMA)).collect()}
    assert set(got) == {("2011-12", "math"), ("2011-12", "reading"), ("2012-13", "math"), ("2012-13", "reading")}
    m = got[("2011-12", "math")]
    assert (m.to_period, m.students, m.fail_fail, m.fail_pass, m.pass_fail, m.pass_pass) == ("2012-13", 2, 0, 1, 0, 1)
    assert m.keep_rate == pytest.approx(1.0) and m.rise_rate == pytest.approx(1.0)
    r = got[("2011-12", "reading")]
    assert (r.students, r.fail_fail, r.fail_pass, r.pass_fail, r.pass_pass) == (2, 1, 0, 0, 1)
    assert r.rise_rate == pytest.approx(0.0)
    later = got[("2012-13", "math")]
    assert (later.to_period, later.students, later.pass_fail, later.pass_pass) == ("2013-14", 1, 1, 0)
    assert later.keep_rate == pytest.approx(0.0) and later.rise_rate is None
