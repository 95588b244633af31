"""Peers of a district and the extract for researchers, against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from cohort_rates.plans import jobs, peers


def test_peers_equal_brute_force(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 7)  # several blocks
    found = peers.peer_districts(spark, odd_dir, k=3).collect()
    totals = {r["district_key"]: r for r in jobs.district_report(spark, odd_dir).collect()}
    names = [c for c in next(iter(totals.values())).asDict() if c.endswith("_total")]
    mix = {k: np.array([r[c] / r["total"] for c in names]) for k, r in totals.items()}
    want = set()
    for a in mix:
        near = sorted((round(float(np.sqrt(((mix[a] - mix[b]) ** 2).sum())), 6), b) for b in mix if b != a)
        want |= {(a, i, b) for i, (_, b) in enumerate(near[:3], 1)}
    assert {(r["district_key"], r["rank"], r["peer_key"]) for r in found} == want
    assert all(r["math_rate"] == totals[r["district_key"]]["math_rate"] for r in found)


def test_every_group_of_the_extract_is_large_and_pseudonyms_last(spark, odd_dir):
    found = peers.research_extract(spark, odd_dir, secret="made up for this test", fewest=4)
    groups, rows = defaultdict(set), found.collect()
    for r in rows:
        groups[r["school_year"], r["district_key"], r["category"]].add(r["pseudonym"])
    assert rows and min(map(len, groups.values())) >= 4
    again = peers.research_extract(spark, odd_dir, secret="made up for this test", fewest=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert "made up" not in again._jdf.queryExecution().toString()
    other = peers.research_extract(spark, odd_dir, fewest=4).select("pseudonym").distinct().collect()
    assert not {r[0] for r in other} & {r["pseudonym"] for r in rows}
