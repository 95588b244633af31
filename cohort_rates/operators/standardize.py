"""Stratum rates and indirect standardisation (expected rates).

The expected rate of a group is the rate it would have if each of its rows passed at
the cohort-wide rate of the row's stratum:

    expected_g = sum_c n_gc * r_c / sum_c n_gc,    r_c = sum_g k_gc / sum_g n_gc.

Both sums run over cells, never over raw rows. The per-stratum table holds one row per
distinct code (per period), so the join that hands the rates back to the cells is small;
Spark's adaptive execution broadcasts it when its measured size is small and keeps a
shuffle join otherwise. A null code is a stratum of its own: the join is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.functions.stats import exact_sum, safe_ratio
from cohort_rates.operators.rates import stratum_cells
from cohort_rates.operators.small_side import broadcast_if_small, materialize
from cohort_rates.spec import DISTRICT_SPEC, ReportSpec


def stratum_rates_from_cells(
    cells: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """rows and <m>_rate per (by..., stratum) over all groups, null groups included."""
    agg = cells.groupBy(*by, spec.stratum_col).agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"{m.name}_passes").alias(f"_{m.name}_k") for m in spec.measures],
    )
    return agg.select(
        *by,
        spec.stratum_col,
        "rows",
        *[safe_ratio(f"_{m.name}_k", "rows").alias(f"{m.name}_rate") for m in spec.measures],
    )


def stratum_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Cohort-wide rows and pass rates per stratum (per `by` too)."""
    agg = cohort.groupBy(*by, spec.stratum_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k")
            for m in spec.measures
        ],
    )
    return agg.select(
        *by,
        spec.stratum_col,
        "rows",
        *[safe_ratio(f"_{m.name}_k", "rows").alias(f"{m.name}_rate") for m in spec.measures],
    )


def stratum_counts(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Cohort rows per stratum."""
    return cohort.groupBy(spec.stratum_col).agg(F.count(F.lit(1)).alias("rows"))


def stratum_grand_total(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Each stratum with the size of the whole cohort beside it (the same on every row).

    The window spans the per-stratum table only: one row per distinct code, so it is
    small whatever the cohort size.
    """
    from pyspark.sql import Window

    counts = stratum_counts(cohort, spec)
    return counts.select(
        spec.stratum_col,
        F.sum("rows").over(Window.partitionBy()).cast("long").alias("cohort_rows"),
    )


def join_stratum_rates(
    left: DataFrame,
    strata: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Attach stratum_<m>_rate from `strata` to `left`, matching null codes to null codes."""
    s = spec.stratum_col
    renamed = strata.select(
        *[F.col(b).alias(f"_r_{b}") for b in by],
        F.col(s).alias("_r_stratum"),
        *[F.col(f"{m.name}_rate").alias(f"stratum_{m.name}_rate") for m in spec.measures],
    )
    cond = [left[s].eqNullSafe(renamed["_r_stratum"])] + [left[b].eqNullSafe(renamed[f"_r_{b}"]) for b in by]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop("_r_stratum", *[f"_r_{b}" for b in by])


def cells_with_stratum_rates(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """Cells with the cohort-wide rates of their stratum attached."""
    cells = stratum_cells(cohort, spec, by)
    strata = stratum_rates_from_cells(cells, spec, by)
    return join_stratum_rates(cells, strata, spec, by)


def cohort_with_stratum_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Every cohort row with the cohort-wide pass rates of its code.

    The rates come from a per-code aggregate (one row per code) joined back to the
    rows; the row-level join is the output itself, so it cannot be avoided. The
    per-code table is materialized first and broadcast when its row count is within
    bound, so the cohort rows are never shuffled by code (one code may hold a large
    share of them).
    """
    strata = broadcast_if_small(materialize(stratum_rates(cohort, spec)))
    rows = cohort.select("student_key", spec.group_col, spec.stratum_col)
    return join_stratum_rates(rows, strata, spec).select(
        "student_key",
        spec.group_col,
        spec.stratum_col,
        *[f"stratum_{m.name}_rate" for m in spec.measures],
    )


def expected_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """<m>_expected per group: mean over its rows of their stratum's cohort-wide rate.

    The per-group side reads only the row counts of the cells, so Spark prunes the pass
    counts from it and it no longer matches the per-stratum side; the cells are
    therefore materialized once, and both sides read them instead of the outcomes.
    """
    cells = materialize(stratum_cells(cohort, spec, by))
    cells = join_stratum_rates(cells, stratum_rates_from_cells(cells, spec, by), spec, by)
    agg = cells.groupBy(*by, spec.group_col).agg(
        F.sum("rows").alias("_n"),
        *[
            exact_sum(F.col("rows") * F.col(f"stratum_{m.name}_rate")).alias(f"_{m.name}_e")
            for m in spec.measures
        ],
    )
    return agg.select(
        *by,
        spec.group_col,
        *[safe_ratio(f"_{m.name}_e", "_n").alias(f"{m.name}_expected") for m in spec.measures],
    )


def expected_rates_from_base(
    cohort: DataFrame, period: str, base_period: str, spec: ReportSpec = DISTRICT_SPEC
) -> DataFrame:
    """Expected rates of the groups of `period` using the stratum rates of `base_period`.

    `cohort` holds the rows of both periods; it is read once, for the cells of both.

    Rows whose code has no base rows count in neither numerator nor denominator;
    `covered` counts the rows used and the expected rate is null when none remain.
    """
    p = spec.period_col
    both = materialize(stratum_cells(cohort, spec, (p,)))
    base_rates = stratum_rates_from_cells(both.where(F.col(p) == base_period).drop(p), spec)
    cells = both.where(F.col(p) == period).drop(p)
    joined = join_stratum_rates(cells, base_rates, spec, how="left")
    covered = F.when(F.col(f"stratum_{spec.measures[0].name}_rate").isNotNull(), F.col("rows")).otherwise(0)
    agg = joined.groupBy(spec.group_col).agg(
        F.sum(covered).cast("long").alias("covered"),
        *[
            exact_sum(F.col("rows") * F.col(f"stratum_{m.name}_rate")).alias(f"_{m.name}_e")
            for m in spec.measures
        ],
    )
    return agg.select(
        spec.group_col,
        "covered",
        *[safe_ratio(f"_{m.name}_e", "covered").alias(f"{m.name}_expected") for m in spec.measures],
    )


def expected_gap_scores(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, drop_null_group: bool = False
) -> DataFrame:
    """Per group and measure: passes, passes expected from the code mix, and the gap in
    standard deviations.

    If every row passed independently at its code's cohort-wide rate r_c, a group's pass
    count would have mean E = sum_c n_gc r_c and variance V = sum_c n_gc r_c (1 - r_c).
    The score (passes - E) / sqrt(V) says how far the group lies from what its mix of
    codes predicts; it is null when V is 0 (every code of the group passes always or
    never). E and V are sums over (group, code) cells, taken in exact decimal arithmetic.

    Columns: group, total, then per measure <m>_count, <m>_expected_count, <m>_gap_z.
    With `drop_null_group` the null group is left out after aggregation (by a filter
    on the count of the key, which Spark cannot push into one branch of the plan only);
    its rows still count in the code rates.
    """
    cells = cells_with_stratum_rates(cohort, spec)
    aggs = [F.sum("rows").cast("long").alias("total")]
    for m in spec.measures:
        r = F.col(f"stratum_{m.name}_rate")
        aggs += [
            F.sum(f"{m.name}_passes").cast("long").alias(f"{m.name}_count"),
            exact_sum(F.col("rows") * r).alias(f"_{m.name}_e"),
            exact_sum(F.col("rows") * r * (F.lit(1.0) - r)).alias(f"_{m.name}_v"),
        ]
    aggs.append(F.count(spec.group_col).alias("_keyed"))
    per_group = cells.groupBy(spec.group_col).agg(*aggs)
    if drop_null_group:
        per_group = per_group.where(F.col("_keyed") > 0)
    cols = [spec.group_col, "total"]
    for m in spec.measures:
        e = F.col(f"_{m.name}_e").cast("double")
        v = F.col(f"_{m.name}_v").cast("double")
        cols += [
            f"{m.name}_count",
            e.alias(f"{m.name}_expected_count"),
            F.when(v > 0, (F.col(f"{m.name}_count") - e) / F.sqrt(v)).alias(f"{m.name}_gap_z"),
        ]
    return per_group.select(*cols)
