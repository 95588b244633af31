"""Forecasts by hand, their independence of later rows, and their accuracy on the sample tables."""

from __future__ import annotations

import pytest

from cohort_rates.plans.forecast import pass_rate_forecast
from tests.test_hand_computed import P, outcome, tables


def _found(spark, folder) -> dict:
    return {(r.district_key, r.school_year): r for r in pass_rate_forecast(spark, folder).collect()}


def test_forecast_by_hand_and_without_later_rows(spark, tables):
    early = [outcome("2010-11", i, 1, math=3 if i < 2 else 1) for i in range(8)]  # 2 of 8
    early += [outcome("2011-12", i, 1, math=3 if i < 3 else None) for i in range(4)]  # 3 of 4
    early += [outcome("2011-12", 20 + i, None, math=4) for i in range(6)]  # state: 9 of 10
    late = [outcome(P, 1, 1, math=1), outcome(P, 2, 2), outcome("2012-14", 3, 1), outcome(P, 4, 1, status="DSK")]
    found, before = _found(spark, tables(early + late)), _found(spark, tables(early))
    assert found.keys() == {(1, "2011-12"), (1, P), (1, "2013-14"), (2, "2013-14")}
    state = (9 + 0.75 * 2) / (10 + 0.75 * 8)
    assert found[1, P].math_forecast == pytest.approx((3 + 0.75 * 2 + 30 * state) / (4 + 0.75 * 8 + 30))
    assert (found[1, P].math_rate, found[1, "2013-14"].math_rate) == (0.0, None)
    assert before.keys() == {(1, "2011-12"), (1, P)}
    assert all(before[k].math_forecast == found[k].math_forecast for k in before)


@pytest.mark.parametrize("measure", ["math", "reading"])
def test_better_than_repeating_the_last_rate(spark, mid_dir, measure):
    found = _found(spark, mid_dir)
    error = repeated = 0.0
    for (district, period), r in found.items():
        year = int(period[:4])
        last = found.get((district, f"{year - 1}-{year % 100:02}"))
        if r[f"{measure}_rate"] is not None and last is not None:
            error += (r[f"{measure}_forecast"] - r[f"{measure}_rate"]) ** 2
            repeated += (last[f"{measure}_rate"] - r[f"{measure}_rate"]) ** 2
    assert 0 < error <= 0.9 * repeated, (error, repeated)
