"""The previous row within a key, checked against a plain sort when one key dominates."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohort_rates.operators.sequence import with_previous


def _brute_force(rows):
    out = {}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2]))
    for i, r in enumerate(ordered):
        prev = ordered[i - 1] if i > 0 else None
        out[r[2]] = prev[3] if prev is not None and prev[0] == r[0] else None
    return out


def test_previous_row_with_one_key_holding_most_rows(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):  # the hot key
        rows.append((7, rnd.randrange(500), i, f"v{i}"))
    for i in range(2000, 2200):
        rows.append((rnd.choice([1, 2, 3, None]), rnd.choice([None, rnd.randrange(50)]), i, f"v{i}"))
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, v string").repartition(8)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_previous(df, "k", [F.col("t").asc_nulls_first(), F.col("id").asc()], ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    want = _brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.previous_v == want[r.id], r
        assert r._has_previous == (want[r.id] is not None)


def test_hot_key_is_spread_over_several_tasks(spark):
    df = spark.createDataFrame([(7, i) for i in range(5000)], "k bigint, t bigint")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = df.orderBy("k", "t").select(F.spark_partition_id().alias("p")).distinct().count()
        got = with_previous(df, "k", [F.col("t").asc()], ["t"])
        rows = {r.t: r.previous_t for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert tasks > 1
    assert rows == {t: (t - 1 if t > 0 else None) for t in range(5000)}


def test_empty_input_gives_empty_output_with_all_columns(spark):
    df = spark.createDataFrame([], "k bigint, t bigint, v string")
    got = with_previous(df, "k", [F.col("t").asc()], ["v"])
    assert got.columns == ["k", "t", "v", "previous_v", "_has_previous"]
    assert got.count() == 0
