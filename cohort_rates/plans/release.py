"""District counts by category published beside their totals, with no hidden count to be worked out.

Every count belongs to two sums: the categories of a district add up to the district, and
the districts to the state. So the table is a network with a node for each district, for
the state, for each category and for the column of all rows, and every row of the release
is an edge between two of them. A hidden count has a second possible value exactly when its
edge lies on a cycle of hidden edges along which counts can go up and down by one without
falling below their least value.

There are only ten columns, so what all districts together allow is a small table of steps
from column to column. Given that any column can be reached from any other, each district
settles by itself which count to hide beside its small ones. A backbone of at most eighteen
districts and the state guarantees these steps: it starts all hidden, and then shows every
row that no hidden count needs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.operators.cohort import category_of, select_cohort
from cohort_rates.operators.small_side import materialize
from cohort_rates.plans.studies import LEVELS, _report_keys
from cohort_rates.sources.tables import read_outcomes
from cohort_rates.spec import DEFAULT_PERIOD, DISTRICT_SPEC

ALL = "ALL"
CATEGORIES = (*(name for name, _ in DISTRICT_SPEC.categories), "OTHER", ALL)
LEAST = {"total": 1, "math_count": 0, "reading_count": 0}  # what a reader knows of hidden counts
SHOWN, FIXED, FREE = 0, 1, 2  # states of a count: shown, hidden at its least value, hidden above it


def _reachable(steps: np.ndarray) -> np.ndarray:
    """Which columns lead to which over any number of `steps`; matrices lie along the last two axes."""
    found = steps | np.eye(steps.shape[-1], dtype=bool)
    for _ in range(4):  # 2^4 steps pass more than all columns
        found = found @ found
    return found


def all_vary(states: np.ndarray, copies: np.ndarray, statewide: np.ndarray) -> bool:
    """Whether every hidden count has a second possible value.

    One row of `states` per kind of district, with how many `copies` of it there are, or for
    the state, which `statewide` marks. A step from a column into a row raises the count where
    the two meet or lowers it, depending on which side of a sum it stands.
    """
    raised_in = (np.arange(states.shape[1]) == len(CATEGORIES) - 1) == statewide[:, None]
    into = np.where(raised_in, states != SHOWN, states == FREE)
    out = np.where(raised_in, states == FREE, states != SHOWN)
    steps = into[:, :, None] & out[:, None, :]
    total = np.tensordot(copies, steps.astype(np.int64), 1)
    reach = np.broadcast_to(_reachable(total > 0), steps.shape).copy()
    needed = (copies == 1) & (steps & (total == 1)).any((1, 2))  # a cycle passes its own row once only
    reach[needed] = _reachable(total - steps[needed] > 0)
    other = ~np.eye(states.shape[1], dtype=bool)
    up = into & (out[:, None, :] & other & reach.transpose(0, 2, 1)).any(2)
    down = out & (into[:, None, :] & other & reach).any(2)
    return bool((up | down | (states == SHOWN)).all())


def states_of(counts: np.ndarray, hidden: np.ndarray, least: int) -> np.ndarray:
    return np.where(hidden, np.where(counts > least, FREE, FIXED), SHOWN)


def backbone_hidden(
    counts: dict[str, np.ndarray], others: dict[str, tuple[np.ndarray, np.ndarray]], smallest: int
) -> np.ndarray:
    """What stays hidden of the state (the first row of `counts`) and the backbone's districts.

    `others` holds the states of all other districts and their numbers, by measure. The state's
    counts are tried first, then whole districts, pairs of them and single counts, until none
    can be shown any more.
    """
    total = counts["total"]
    hidden, statewide = total > 0, np.zeros(len(total), bool)
    statewide[0] = True

    def safe() -> bool:
        for measure, (states, copies) in others.items():
            own = states_of(counts[measure], hidden, LEAST[measure])
            marks = np.concatenate((statewide, np.zeros(len(states), bool)))
            if not all_vary(np.vstack((own, states)), np.concatenate((np.ones(len(own), np.int64), copies)), marks):
                return False
        return True

    large = sorted((i > 0, -total[i, j], i, j) for i, j in np.argwhere(total >= smallest).tolist())
    by_row = [[(i, j) for *_, i, j in large if i == row] for row in range(len(total))]
    together = [a + b for a, b in combinations(by_row, 2)]  # counts that are hidden for each other's sake only
    changed = True
    while changed:
        changed = False
        for group in [*by_row, *together, *([(i, j)] for *_, i, j in large)]:
            before = hidden.copy()
            for cell in group:
                hidden[cell] = False
            if (hidden != before).any():
                if safe():
                    changed = True
                else:
                    hidden[:] = before
    return hidden


def _district_cells(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    """(district_key, cells): a report district's counts in the order of CATEGORIES."""
    passes = [count_passes(level).alias(f"{m}_count") for m, level in LEVELS.items()]
    cohort = select_cohort(read_outcomes(spark, tables_dir), period).withColumn("category", category_of(other="OTHER"))
    counts = cohort.groupBy("district_key", "category").agg(F.count("*").alias("total"), *passes)
    counts = counts.join(_report_keys(spark, tables_dir), "district_key")
    cells = []
    for name in CATEGORIES:
        mine = F.lit(name == ALL) | (F.col("category") == name)
        cells.append(F.struct(*[F.sum(F.when(mine, F.col(c)).otherwise(0)).cast("long").alias(c) for c in LEAST]))
    return counts.groupBy("district_key").agg(F.array(*cells).alias("cells"))


def _with_hidden(districts: DataFrame, smallest: int) -> DataFrame:
    """`districts` with `hidden`: small counts, and one more where they would not be safe alone.

    Safe are two or more hidden counts if, for each measure, one of them can go down. The
    smallest category that makes it so is hidden too, or else the district's own total.
    """
    last = len(CATEGORIES) - 1
    small = f"filter(cells, x -> x.total BETWEEN 1 AND {smallest - 1})"
    helps = " AND ".join(
        f"(x.{c} > {least} OR exists(small, y -> y.{c} > {least}))" for c, least in LEAST.items()
    )
    fitting = (
        f"filter(transform(slice(cells, 1, {last}), (x, i) -> "
        f"if(x.total >= {smallest} AND {helps}, struct(x.total AS total, i AS place), null)), x -> x IS NOT NULL)"
    )
    safe = " AND ".join(["size(small) > 1", *(f"exists(small, x -> x.{c} > {least})" for c, least in LEAST.items())])
    no_need = f"size(small) = 0 OR cells[{last}].total < {smallest} OR ({safe})"
    return (
        districts.withColumn("small", F.expr(small))
        .withColumn("extra", F.expr(f"if({no_need}, -1, coalesce(array_min({fitting}).place, {last}))"))
        .withColumn("hidden", F.expr(f"transform(cells, (x, i) -> x.total BETWEEN 1 AND {smallest - 1} OR i = extra)"))
        .select("district_key", "cells", "hidden")
    )


def _least_missed(place: int) -> Column:
    """The district for the backbone that has a category: the smallest whose counts can all go down."""
    cell = F.col("cells")[place]
    stuck = F.greatest(*[(cell[c] <= least).cast("int") for c, least in LEAST.items()])
    return F.min(F.when(cell["total"] > 0, F.struct(stuck, cell["total"], "district_key")))


def _kinds(districts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The distinct states of districts and their numbers, by measure.

    However many districts there are, ten counts have at most 3^10 states.
    """
    found = {}
    for measure, least in LEAST.items():
        state = f"transform(cells, (x, i) -> if(hidden[i], if(x.{measure} > {least}, {FREE}, {FIXED}), {SHOWN}))"
        kinds = districts.groupBy(F.expr(state).alias("states")).count().collect()
        states = np.array([r["states"] for r in kinds], np.int64).reshape(-1, len(CATEGORIES))
        found[measure] = states, np.array([r["count"] for r in kinds], np.int64)
    return found


def public_release_with_totals(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, smallest: int = 10
) -> DataFrame:
    """Counts by district and category with district and statewide totals, safe against subtraction.

    Rows of 1 to `smallest` - 1 students are hidden, and as many others as it takes for every
    hidden count to keep at least two possible values. Each of those is needed: showing it
    would give a hidden count away. Category ALL holds a district's total, and the rows
    without a district_key hold the sums over all districts; without districts they are 0.
    """
    districts = materialize(_district_cells(spark, tables_dir, period))
    sums = [F.sum(F.col("cells")[i][c]).alias(f"{c}{i}") for c in LEAST for i in range(len(CATEGORIES))]
    state, keys = districts.agg(*sums).first(), []
    for _ in range(2):  # with two districts a category, one of them can be hidden in place of the state
        rest = districts.where(~F.col("district_key").isin(keys))
        found = rest.agg(*[_least_missed(place).alias(str(place)) for place in range(len(CATEGORIES) - 1)]).first()
        keys += sorted({holder["district_key"] for holder in found if holder})

    in_backbone = F.col("district_key").isin(keys)
    settled = _with_hidden(districts.where(~in_backbone), smallest)
    backbone = {r["district_key"]: r["cells"] for r in districts.where(in_backbone).collect()}
    counts = {
        c: np.array([[state[f"{c}{i}"] or 0 for i in range(len(CATEGORIES))], *([x[c] for x in backbone[k]] for k in keys)])
        for c in LEAST
    }
    hidden = backbone_hidden(counts, _kinds(settled), smallest)
    rows = [
        (key, [tuple(int(counts[c][i, j]) for c in LEAST) for j in range(len(CATEGORIES))], hidden[i].tolist())
        for i, key in enumerate([None, *keys])
    ]
    cell = ", ".join(f"{c}: bigint" for c in LEAST)
    first = spark.createDataFrame(rows, f"district_key: bigint, cells: array<struct<{cell}>>, hidden: array<boolean>")
    every = first.unionByName(settled).select("district_key", F.posexplode("cells").alias("place", "cell"), "hidden")
    is_hidden = F.col("hidden")[F.col("place")]
    return every.select(
        "district_key",
        F.array(*map(F.lit, CATEGORIES))[F.col("place")].alias("category"),
        *[F.when(~is_hidden, F.col("cell")[c]).alias(c) for c in LEAST],
        is_hidden.alias("hidden"),
    )
