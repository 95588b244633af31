"""The release with totals, attacked by trying all changes that its sums allow."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cohort_rates.plans import release
from tests.test_hand_computed import P, TEST_DAY, outcome, tables


def _gives_away(rows: dict, hidden: set) -> bool:
    """Whether some hidden count of `rows` has one possible value only.

    If a count can change at all, it can in a table whose counts all differ by at most 1.
    Districts are tried one after another; for each sum of their changes, all cells that can
    have changed on the way to it are kept.
    """
    keys = sorted({d for d, _ in rows if d is not None})
    for measure, least in zip(range(3), (1, 0, 0)):

        def changes(district, measure=measure, least=least):
            options = [
                (0,) if (district, c) not in hidden else (-1, 0, 1) if rows[district, c][measure] > least else (0, 1)
                for c in release.CATEGORIES
            ]
            return [x for x in itertools.product(*options) if sum(x[:-1]) == x[-1]]

        reached: dict = {(0,) * 10: set()}
        for district in keys:
            following: dict = {}
            for total, moved in reached.items():
                for change in changes(district):
                    cells = {(district, c) for c, x in zip(release.CATEGORIES, change) if x}
                    at = tuple(map(sum, zip(total, change)))
                    following.setdefault(at, set()).update(moved | cells)
            reached = following
        varied = set()
        for change in changes(None):
            if change in reached:
                varied |= reached[change] | {(None, c) for c, x in zip(release.CATEGORIES, change) if x}
        if not hidden <= varied:
            return True
    return False


def _release(spark, folder, smallest):
    found = release.public_release_with_totals(spark, folder, smallest=smallest).collect()
    shown = {(r.district_key, r.category): tuple(r)[2:5] for r in found}
    assert len(shown) == len(found)
    hidden = {(r.district_key, r.category) for r in found if r.hidden}
    assert all((shown[k] == (None,) * 3) == (k in hidden) for k in shown)
    return shown, hidden


def _counts(outcomes, districts) -> dict:
    rows = {(d, c): [0, 0, 0] for d in (None, *districts) for c in release.CATEGORIES}
    for r in outcomes:
        for key in itertools.product((None, r[2]), (r[5] or "OTHER", "ALL")):
            for i, one in enumerate((1, r[6] in (3, 4), r[4] in (3, 4))):
                rows[key][i] += one
    return {k: tuple(v) for k, v in rows.items()}


@pytest.mark.parametrize("seed", range(6))
def test_no_hidden_count_follows_and_none_is_hidden_in_vain(spark, tables, seed):
    chance, outcomes, districts = random.Random(seed), [], range(1, 3 + seed % 3)
    for district, code in itertools.product(districts, ("LD", "A", None)[: 2 + seed % 2]):
        for _ in range(chance.choice((0, 1, 1, 2, 3, 5, 6))):
            made = outcome(P, len(outcomes), district, code=code, math=chance.choice((1, 3)), reading=chance.choice((1, 1, 4)))
            outcomes.append(made)
    names = [(d, f"District {d}", TEST_DAY) for d in districts]
    present = sorted({r[2] for r in outcomes})
    rows = _counts(outcomes, present)
    shown, hidden = _release(spark, tables(outcomes, names, list(districts)), 3)
    assert shown.keys() == rows.keys()
    assert all(shown[k] == rows[k] for k in rows if k not in hidden)
    assert {k for k, v in rows.items() if 0 < v[0] < 3} <= hidden <= {k for k, v in rows.items() if v[0]}
    assert not _gives_away(rows, hidden)
    assert all(_gives_away(rows, hidden - {k}) for k in hidden if rows[k][0] >= 3)


def test_release_of_the_odd_tables_and_of_none(spark, tables, odd_dir):
    shown, hidden = _release(spark, odd_dir, 10)
    assert hidden and len(hidden) < len(shown) / 2
    shown, hidden = _release(spark, tables([]), 10)
    assert not hidden and shown == {(None, c): (0, 0, 0) for c in release.CATEGORIES}


def test_a_count_at_its_least_value_cannot_go_down():
    states = np.zeros((2, 10), int)
    states[:, :2] = release.FREE
    copies, nowhere = np.ones(2, int), np.zeros(2, bool)
    assert release.all_vary(states, copies, nowhere)
    states[0, 0] = states[1, 1] = release.FIXED  # the four counts can still turn one way
    assert release.all_vary(states, copies, nowhere)
    states[0, 1] = release.FIXED
    assert not release.all_vary(states, copies, nowhere)
