"""Hard negatives against a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohort_rates.llm.hard_negatives import bit_planes, hard_negatives, scores

SCHEMA = "score string, vec_id long, embedding array<float>, label int, anchor long"


def _vectors() -> list[tuple]:
    """Made-up vectors: close groups, ties, repeated rows, and rows that take no part."""
    chance, rows = random.Random(5), []
    for i in range(160):
        centre = random.Random(i % 4)
        rows.append((i, [float(np.float32(centre.gauss(0, 0.2) + chance.gauss(0, 0.1))) for _ in range(12)], i % 3))
    rows += [(1000 + i, rows[i][1], (i + 1) % 3) for i in range(0, 40, 3)] + rows[20:24]
    rows += [(None, rows[0][1], 0), (200, None, 1), (210, rows[1][1], None), (220, [1.0, None], 0)]
    rows += [(230, [math.inf] * 12, 0), (240, [math.nan] * 12, 1), (250, [], 2), (260, [0.5, -1.0, 3.0], 2)]
    return rows


def _expected(rows: list[tuple]) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, a, label in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in usable)
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            fit = [r for r in ranked if r[2] != label and -30 * p <= -100 * r[0] <= -90 * p]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fit[:10], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    rows = _vectors()
    table = spark.createDataFrame([("x", i, v, label, 7) for i, v, label in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert found == _expected(rows) and len(found) > 200


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([("x", 1, [1.0], 1, 7)], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []


def test_table_scores_are_inner_products():
    chance = np.random.default_rng(3)
    for width, largest in [(8, 2), (64, 300), (72, 1 << 23)]:
        anchors, rows = (chance.integers(-largest, largest, (n, width)) for n in (9, 50))
        assert np.array_equal(scores(anchors, bit_planes(rows)), anchors @ rows.T)
    anchors = np.array([[1, -2, 3, 0, 0, 0, 0, 5]])
    assert scores(np.pad(anchors, ((0, 0), (0, 8))), bit_planes(anchors)).tolist() == [[39]]
    assert scores(anchors, bit_planes(np.pad(anchors, ((0, 0), (0, 8)), constant_values=9))).tolist() == [[39]]
