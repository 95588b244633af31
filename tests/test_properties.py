"""Properties of the scalar statistics and of the agency register merge."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohort_rates.functions.stats import equal_bin_of_counts, wilson_lower
from cohort_rates.operators.agencies import upsert_agencies
from cohort_rates.plans.derived import share_histogram


def _wilson(p, n, z):
    z2 = z * z
    return n / (n + z2) * (p + z2 / (2 * n) - z * math.sqrt(p * (1 - p) / n + z2 / (4 * n * n)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50000), st.floats(0, 1)), min_size=1, max_size=30))
def test_wilson_lower_bound_lies_between_zero_and_rate(spark, cases):
    rows = [(n, int(round(f * n))) for n, f in cases]
    df = spark.createDataFrame(rows, "n bigint, k bigint").withColumn("p", F.col("k") / F.col("n"))
    out = df.select("n", "k", "p", wilson_lower("p", "n", 1.115).alias("lo"), wilson_lower("p", "n", 0.0).alias("lo0"))
    for r in out.collect():
        assert 0.0 <= r.lo <= r.p + 1e-12
        assert r.lo0 == pytest.approx(r.p, abs=1e-12)
        if r.k == 0:
            assert r.lo == 0.0
        else:
            assert r.lo == pytest.approx(_wilson(r.p, r.n, 1.115), rel=1e-9, abs=1e-12)


def test_wilson_lower_bound_is_null_without_rows(spark):
    df = spark.createDataFrame([(0, None)], "n bigint, p double")
    assert df.select(wilson_lower("p", "n").alias("lo")).first().lo is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 1000), st.floats(0, 1)), min_size=1, max_size=40), st.integers(1, 20))
def test_bins_are_closed_on_the_right_with_zero_in_the_first(spark, cases, bins):
    rows = [(int(round(f * n)), n) for n, f in cases]
    df = spark.createDataFrame(rows, "k bigint, total bigint")
    for r in df.select("k", "total", equal_bin_of_counts("k", "total", bins).alias("b")).collect():
        share = r.k / r.total
        want = max(1, math.ceil(r.k * bins / r.total))
        assert r.b == want
        assert (r.b - 1) / bins < share or (r.b == 1 and share == 0) or share == 0
        assert r.k * bins <= r.b * r.total


def test_histogram_lists_every_bin_and_counts_every_row(spark):
    # made-up report rows: shares 0, 0.1, 0.3, 0.3, 1
    df = spark.createDataFrame([(0, 10), (1, 10), (3, 10), (6, 20), (10, 10)], "sl_total bigint, total bigint")
    hist = {r.bin: r for r in share_histogram(df, "sl_total", "total", 10).collect()}
    assert sorted(hist) == list(range(1, 11))
    assert hist[1].districts == 2 and hist[3].districts == 2 and hist[10].districts == 1
    assert sum(r.districts for r in hist.values()) == 5
    assert hist[3].lower == pytest.approx(0.2) and hist[3].upper == pytest.approx(0.3)


def test_agency_register_merge_is_order_free_and_idempotent(spark):
    # made-up agency versions: a rename, a tie on time broken by name, a null name
    schema = "agency_key bigint, agency_name string, agency_type string, parent_key bigint, updated_at timestamp_ntz"
    v = spark.createDataFrame(
        [
            (1, "Old", "district", None, "2010-01-01 00:00:00"),
            (1, "New", "district", None, "2012-01-01 00:00:00"),
            (2, None, "school", 1, "2011-01-01 00:00:00"),
            (2, "Named", "school", 1, "2011-01-01 00:00:00"),
            (3, None, "service_agency", None, "2011-05-05 00:00:00"),
        ],
        "agency_key bigint, agency_name string, agency_type string, parent_key bigint, updated_at string",
    ).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    v = spark.createDataFrame(v.rdd, schema)
    once = sorted(map(tuple, upsert_agencies(None, v).collect()))
    names = {r[0]: r[1] for r in once}
    assert names == {1: "New", 2: "Named", 3: None}
    newer_first = upsert_agencies(upsert_agencies(None, v.where("agency_name = 'New'")), v)
    twice = upsert_agencies(upsert_agencies(None, v), v)
    assert sorted(map(tuple, newer_first.collect())) == once
    assert sorted(map(tuple, twice.collect())) == once
