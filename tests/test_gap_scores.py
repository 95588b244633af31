"""Gap scores against a row-by-row computation in plain Python on the hand-built rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.standardize import expected_gap_scores
from tests.test_golden import OUTCOME_SCHEMA, OUTCOMES, Y


def _brute_force():
    rows = [r for r in OUTCOMES if r[0] == Y and r[7] != "DSK"]
    passes = {"math": lambda r: r[6] in (3, 4), "reading": lambda r: r[4] in (3, 4)}
    out = {}
    for name, passed in passes.items():
        by_code = defaultdict(list)
        for r in rows:
            by_code[r[5]].append(passed(r))
        rate = {code: sum(v) / len(v) for code, v in by_code.items()}
        groups = defaultdict(list)
        for r in rows:
            groups[r[2]].append(r)
        for district, members in groups.items():
            k = sum(passed(r) for r in members)
            e = sum(rate[r[5]] for r in members)
            v = sum(rate[r[5]] * (1 - rate[r[5]]) for r in members)
            out[(district, name)] = (len(members), k, e, (k - e) / math.sqrt(v) if v > 0 else None)
    return out


def test_gap_scores_match_row_by_row_sums(spark):
    cohort = select_cohort(spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA), Y)
    got = {r.district_key: r for r in expected_gap_scores(cohort).collect()}
    want = _brute_force()
    assert set(got) == {d for d, _ in want}
    for (district, name), (total, k, e, z) in want.items():
        row = got[district]
        assert row.total == total
        assert row[f"{name}_count"] == k
        assert row[f"{name}_expected_count"] == pytest.approx(e)
        if z is None:
            assert row[f"{name}_gap_z"] is None
        else:
            assert row[f"{name}_gap_z"] == pytest.approx(z)


def test_category_gaps_against_cohort_wide_category_rates(spark):
    from cohort_rates.operators.breakdown import category_gaps

    cohort = select_cohort(spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA), Y)
    got = {(r.district_key, r.category): r for r in category_gaps(cohort).collect()}
    # CD passes math in 3 of 4 cohort rows (the row without a district included); MISC
    # (H, V, OI, Y, TBI) in 1 of 6.
    cd = got[(10, "CD")]
    assert (cd.rows, cd.math_rate, cd.statewide_math_rate) == (2, 1.0, 0.75)
    assert cd.math_gap == pytest.approx(0.25)
    assert got[(30, "MISC")].math_gap == pytest.approx(1 / 3 - 1 / 6)
    assert got[(20, "MISC")].math_gap == pytest.approx(-1 / 6)
    assert got[(20, "MISC")].math_lower == 0.0
    assert (None, "CD") in got and (20, "ZZ") not in got
