"""Estimates checked against exact or brute-force versions on the sample tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_rates.operators.estimates import bootstrap_rate_intervals, fit_beta_priors
from cohort_rates.plans import jobs


def test_approx_students_within_five_percent_and_exact_when_small(spark, mid_dir):
    est = {r.district_key: r for r in jobs.approx_distinct_students(spark, mid_dir).collect()}
    exact = {r.district_key: r for r in jobs.district_student_counts(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    for key, row in exact.items():
        got = est[key]
        assert got.rows == row.rows
        assert got.students_estimate <= got.rows
        if row.students < 100:
            assert got.students_estimate == row.students
        else:
            assert abs(got.students_estimate - row.students) <= 0.05 * row.students


def test_full_sample_gives_exact_rates(spark, small_dir):
    sampled = {r.district_key: r for r in jobs.sampled_district_rates(spark, small_dir, fraction=1.0).collect()}
    exact = {r.district_key: r for r in jobs.district_rates(spark, small_dir).collect()}
    assert sampled.keys() == exact.keys()
    for key, row in exact.items():
        assert sampled[key].math_rate == pytest.approx(row.math_rate)
        assert sampled[key].reading_rate == pytest.approx(row.reading_rate)


def test_bootstrap_matches_brute_force_resampling(spark):
    # made-up cohort: one group of 60 rows with 21 passes, one of 5 with none
    rows = [(1, 4 if i < 21 else 1, 3 if i < 30 else 2) for i in range(60)] + [(2, 1, 1)] * 5
    cohort = spark.createDataFrame(rows, "district_key bigint, math_level int, reading_level int")
    got = {r.district_key: r for r in bootstrap_rate_intervals(cohort, replicates=4000, seed=3).collect()}
    flags = np.array([1.0] * 21 + [0.0] * 39)
    rng = np.random.default_rng(11)
    means = rng.choice(flags, size=(4000, flags.size), replace=True).mean(axis=1)
    low, high = np.quantile(means, [0.025, 0.975])
    assert got[1].math_low == pytest.approx(low, abs=0.03)
    assert got[1].math_high == pytest.approx(high, abs=0.03)
    assert got[1].math_low <= got[1].math_rate <= got[1].math_high
    assert (got[2].math_low, got[2].math_high) == (0.0, 0.0)
    again = {r.district_key: r for r in bootstrap_rate_intervals(cohort.repartition(3), replicates=4000, seed=3).collect()}
    assert again[1].math_low == got[1].math_low and again[1].math_high == got[1].math_high


def test_beta_prior_matches_moment_equations(spark, small_dir):
    counts = (
        jobs.district_pass_counts(spark, small_dir)
        .join(jobs.district_totals(spark, small_dir), "district_key")
        .where(F.col("district_key").isNotNull())
    )
    [(a, b)] = fit_beta_priors(counts, ["math_count"])
    pdf = counts.toPandas()
    n, k = pdf.total.to_numpy(float), pdf.math_count.to_numpy(float)
    mu = k.sum() / n.sum()
    s2 = (n * (k / n - mu) ** 2).sum() / n.sum()
    d, big_n = len(n), n.sum()
    inv = (s2 / (mu * (1 - mu)) - d / big_n) / (1 - d / big_n)
    inv = min(max(inv, 1e-9), 1 - 1e-9)
    m = 1 / inv - 1
    assert a == pytest.approx(mu * m, rel=1e-6)
    assert b == pytest.approx((1 - mu) * m, rel=1e-6)
    shrunk = jobs.district_rate_shrinkage(spark, small_dir).collect()
    for r in shrunk:
        lo, hi = sorted([r.math_rate, mu])
        assert lo - 1e-12 <= r.math_shrunk <= hi + 1e-12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_quantiles_are_report_rates_at_the_stated_rank(spark, data_dir, folder):
    import math
    import os

    path = os.path.join(data_dir, folder)
    report = jobs.district_report(spark, path).collect()
    n = len(report)
    quantiles = jobs.approx_district_rate_quantiles(spark, path).collect()
    assert [r.q for r in quantiles] == [0.1, 0.25, 0.5, 0.75, 0.9]
    for measure in ("math", "reading"):
        rates = sorted(getattr(r, f"{measure}_rate") for r in report)
        for row in quantiles:
            assert row.districts == n
            value = getattr(row, f"{measure}_quantile")
            ranks = [i + 1 for i, v in enumerate(rates) if v == value]
            assert ranks, (measure, row.q, value)
            target = math.ceil(row.q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (measure, row.q, value, ranks, target)


def test_approx_students_on_odd_tables(spark, odd_dir):
    est = {r.district_key: r for r in jobs.approx_distinct_students(spark, odd_dir).collect()}
    exact = {r.district_key: r for r in jobs.district_student_counts(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for key, row in exact.items():
        got = est[key]
        assert got.rows == row.rows and got.students_estimate <= got.rows
        if row.students < 100:
            assert got.students_estimate == row.students
        else:
            assert abs(got.students_estimate - row.students) <= 0.05 * row.students
