"""The integrity check against its rules applied row by row."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from cohort_rates.operators import busy_keys
from cohort_rates.plans import integrity
from cohort_rates.sources.tables import read_table
from cohort_rates.spec import OUTCOME_ALL_COLUMNS


def _expected(spark, folder) -> Counter:
    """Each delivered row that breaks a rule, with those rules."""
    outcomes = read_table(spark, folder, "outcomes").select(*OUTCOME_ALL_COLUMNS).collect()
    agencies = read_table(spark, folder, "agencies").collect()
    codes = {r.code for r in read_table(spark, folder, "category_codes").collect()} - {None}
    keys = {r.agency_key for r in agencies} - {None}
    pairs = {(r.agency_key, r.parent_key) for r in agencies}
    copies, districts = Counter(outcomes), defaultdict(set)
    for r in outcomes:
        districts[r.school_year, r.student_key].add(r.district_key)
    found = Counter()
    for r in outcomes:
        label = re.fullmatch("([0-9]{4})-([0-9]{2})", r.school_year or "")
        good = label is not None and (int(label[1]) + 1) % 100 == int(label[2])
        broken = {
            "period": not good,
            "date": good and r.test_date is not None and r.test_date.year != int(label[1]) + 1,
            "district": r.district_key not in keys,
            "school": r.school_key not in keys,
            "parent": None not in (r.district_key, r.school_key) and (r.school_key, r.district_key) not in pairs,
            "code": r.disability_code not in codes,
            "level": not {r.math_level, r.reading_level} <= {None, 1, 2, 3, 4},
            "moved": len(districts[r.school_year, r.student_key] - {None}) > 1,
            "repeat": copies[r] > 1,
        }
        if any(broken.values()):
            found[tuple(r), tuple(name for name, is_broken in broken.items() if is_broken)] += 1
    return found


@pytest.mark.parametrize("most", [busy_keys.MAX_ROWS_PER_KEY, 1])
def test_every_rule_and_every_failing_row(spark, odd_dir, scratch, monkeypatch, most):
    monkeypatch.setattr(integrity, "COPIES_AT_A_TIME", 2)
    monkeypatch.setattr(busy_keys, "MAX_ROWS_PER_KEY", most)  # 1: students with two rows or more go the way of busy ones
    path = os.path.join(scratch, f"failures-{most}")
    counts = integrity.outcomes_integrity_check(spark, odd_dir, path).collect()
    want = _expected(spark, odd_dir)
    assert Counter((tuple(r)[:-1], tuple(r.rules)) for r in spark.read.parquet(path).collect()) == want
    failed, delivered = Counter(), Counter(r.school_year for r in read_table(spark, odd_dir, "outcomes").collect())
    for (row, rules), n in want.items():
        for rule in rules:
            failed[row[OUTCOME_ALL_COLUMNS.index("school_year")], rule] += n
    assert {rule for _, rule in failed} == set(integrity.RULES)
    assert sorted(map(str, counts)) == sorted(
        f"Row(school_year={year!r}, rule={rule!r}, rows={n}, failed={failed[year, rule]})"
        for year, n in delivered.items()
        for rule in integrity.RULES
    )


def test_rows_are_shuffled_once(spark, small_dir):
    outcomes, agencies, codes = (read_table(spark, small_dir, name) for name in ("outcomes", "agencies", "category_codes"))
    plan = integrity.broken_rules(outcomes, agencies, codes)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\w+)#", plan) == [("student_key", "school_year")]
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_a_student_with_very_many_rows_is_found(spark, monkeypatch):
    monkeypatch.setattr(busy_keys, "MAX_ROWS_PER_KEY", 10)
    rows = spark.range(30).selectExpr("if(id < 11, 7, if(id < 15, 0, if(id < 25, null, id))) as student_key")
    busy = busy_keys.has_busy_key(rows, "student_key")
    assert {r.student_key for r in rows.where(busy).collect()} == {7, 0, None}
    assert {r.student_key for r in rows.where(~busy).collect()} == set(range(25, 30))
    assert busy_keys.has_busy_key(rows.where("id > 10 and id < 20"), "student_key") is None
    assert busy_keys.has_busy_key(rows.where("id < 0"), "student_key") is None
