"""Student records, the effect of new codes, and the cube, against plain loops over the odd tables."""

from __future__ import annotations

import os
import re
import time
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cohort_rates.functions.stats import wilson_lower
from cohort_rates.plans import students, studies
from cohort_rates.sources.tables import read_outcomes
from cohort_rates.spec import DISTRICT_SPEC
from tests.test_hand_computed import P, TEST_DAY, outcome, tables

EARLIEST = datetime(1900, 1, 1)


def _cohort(spark, folder) -> list:
    return [r for r in read_outcomes(spark, folder).collect() if r.status_code != "DSK"]


def _records(cohort: list) -> dict:
    """The record of each (period, student), by reading the rows from the latest to the earliest."""
    groups = defaultdict(list)
    for r in cohort:
        if re.fullmatch(r"\d{4}-\d\d", r.school_year or "") and (int(r.school_year[:4]) + 1) % 100 == int(r.school_year[5:]):
            groups[r.school_year, r.student_key].append(r)
    found = {}
    for key, rows in groups.items():

        def latest(value, filled, rows=rows):
            some = [((r.test_date or EARLIEST, r.loaded_at), value(r)) for r in rows if filled(r)]
            last = max((at for at, _ in some), default=None)
            return max((v for at, v in some if at == last), default=None)

        place = latest(lambda r: (r.district_key, -1 if r.school_key is None else r.school_key), lambda r: r.district_key is not None)
        found[key] = (
            place and place[0],
            place and (None if place[1] == -1 else place[1]),
            latest(lambda r: r.disability_code, lambda r: r.disability_code is not None),
            latest(lambda r: r.math_level, lambda r: r.math_level in (1, 2, 3, 4)),
            latest(lambda r: r.reading_level, lambda r: r.reading_level in (1, 2, 3, 4)),
            len(rows),
            len({r.district_key for r in rows} - {None}),
            len({r.disability_code for r in rows} - {None}),
        )
    return found


def test_student_records(spark, odd_dir):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in students.student_period_records(spark, odd_dir).collect()}
    assert found == _records(_cohort(spark, odd_dir))


def test_latest_value_of_each_field(spark, tables):
    later = TEST_DAY + timedelta(days=9)
    rows = [outcome(P, 1, 5, school=9, code="LD", math=2), outcome(P, 1, None, school=7, code=None, math=9, tested=later)]
    rows += [outcome(P, 1, 6, code="SL", math=1, reading=None, tested=None, late=500), outcome(P, 1, 5, code="A", math=4)]
    [r] = students.student_period_records(spark, tables(rows)).collect()
    assert tuple(r) == (P, 1, 5, 9, "LD", 4, 3, 4, 2, 3)


def test_reclassification_effect(spark, odd_dir):
    records, alike = _records(_cohort(spark, odd_dir)), defaultdict(list)
    for (period, student), (_, _, code, math, reading, *_) in records.items():
        year = int(period[:4])
        if before := records.get((f"{year - 1}-{year % 100:02d}", student)):
            alike[period, *before[2:5]].append((code != before[2], math in (3, 4), reading in (3, 4)))
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for (period, code, *_), pairs in alike.items():
        kept, changed = ([p for p in pairs if p[0] == side] for side in (False, True))
        total = want[period, code]
        total[0] += len(changed)
        if kept:
            total[1] += len(changed)
            for m in (1, 2):
                total[2 * m] += sum(p[m] for p in changed)
                total[2 * m + 1] += len(changed) * sum(p[m] for p in kept) / len(kept)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in students.reclassification_effect(spark, odd_dir).collect()}
    assert set(found) == {key for key, total in want.items() if total[0]} and len(found) > 5
    for key, (changed, matched, *rates) in found.items():
        assert [changed, matched] == want[key][:2]
        if matched:
            a, b, c, d = (x / matched for x in want[key][2:])
            assert rates == pytest.approx([a, b, a - b, c, d, c - d], abs=2e-9)
        else:
            assert rates == [None] * 6


def test_cube(spark, odd_dir):
    categories = {code: name for name, codes in DISTRICT_SPEC.categories for code in codes}
    want = defaultdict(lambda: [0, set(), 0, 0])
    for r in _cohort(spark, odd_dir):
        places = [("state", None, None), ("district", r.district_key, None), ("school", r.district_key, r.school_key)]
        for level, district, school in places if r.school_year is not None else []:
            for category in ("ALL", categories.get(r.disability_code, "NONE")):
                cell = want[level, r.school_year, district, school, category]
                cell[0] += 1
                cell[1].add(r.student_key)
                cell[2] += r.math_level in (3, 4)
                cell[3] += r.reading_level in (3, 4)
    cube = students.outcomes_cube(spark, odd_dir)
    found = {tuple(r)[:5]: r for r in cube.collect()}
    assert len(found) == cube.count() == len(want)
    for key, (n, known, math, reading) in want.items():
        r = found[key]
        assert (r["rows"], r.students, r.math_rate, r.reading_rate) == (n, len(known), math / n, reading / n)
    again = cube.where(~wilson_lower("math_rate", "rows").eqNullSafe(cube["math_lower"]))
    assert again.count() == 0


def test_cube_keeps_no_students_of_a_group_in_memory(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(students, "ROWS_PER_TASK", 10)
    tasks = read_outcomes(spark, odd_dir).count() // 10
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = students.outcomes_cube(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    grouped = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert ["student_key" in keys for keys in grouped] == [False, False, True, True]
    assert re.search(rf"hashpartitioning\(school_year#\d+, student_key#\d+L, {tasks}\)", plan)
    assert len(re.findall(r"\bSort \[", plan)) == 2


def test_cube_counts_a_student_once_in_each_group(spark, tables):
    rows = [outcome(P, 1, 5, school=9, code="LD"), outcome(P, 1, 5, school=9, code="SL"), outcome(P, 1, 5, school=8, code="LD")]
    rows += [outcome(P, 1, 6, school=9, code="LD"), outcome(P, 1, None, school=None, code="LD"), outcome(P, 2, 5, school=9, code="LD")]
    found = {tuple(r)[:1] + tuple(r)[2:5]: tuple(r)[5:7] for r in students.outcomes_cube(spark, tables(rows)).collect()}
    state = {("state", None, None, "ALL"): (6, 2), ("state", None, None, "LD"): (5, 2), ("state", None, None, "SL"): (1, 1)}
    assert {k: v for k, v in found.items() if k[0] == "state"} == state
    assert (found["district", 5, None, "ALL"], found["district", 5, None, "LD"]) == ((4, 2), (3, 2))
    assert (found["district", None, None, "ALL"], found["school", None, None, "ALL"]) == ((1, 1), (1, 1))
    assert (found["school", 5, 9, "ALL"], found["school", 5, 9, "LD"], found["school", 5, 9, "SL"]) == ((3, 2), (2, 2), (1, 1))


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_restatement_reads_its_time_alike_in_every_machine_zone(spark, tables, monkeypatch, zone):
    published = TEST_DAY + timedelta(days=30)
    rows = [outcome(P, 1, 1, late=30 - 1 / 24), outcome(P, 2, 1, late=30), outcome(P, 3, 1, late=30 + 1 / 24)]
    folder = tables(rows, [(1, "One", TEST_DAY)], [1])
    monkeypatch.setitem(os.environ, "TZ", zone)
    time.tzset()
    try:
        [r] = studies.report_restatement(spark, folder, published=published).collect()
        assert (r.total_then, r.total_now) == (1, 3)
    finally:
        monkeypatch.undo()
        time.tzset()
