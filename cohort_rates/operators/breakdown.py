"""Category breakdowns: rows and passes per group in each report category.

A category is a named set of stratum codes. Because the category is a function of the
code, every breakdown column is a conditional sum over cells; the wide form is one
aggregation with 3 x |categories| conditional sums (never a pivot, whose absent cells
would be null), and the long forms aggregate on the category expression directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.sqltext import ident, in_list
from cohort_rates.functions.stats import safe_ratio
from cohort_rates.operators.cohort import category_of
from cohort_rates.operators.rates import stratum_cells
from cohort_rates.spec import DISTRICT_SPEC, ReportSpec


def breakdown_columns(spec: ReportSpec = DISTRICT_SPEC) -> list[str]:
    """Wide column names in report order: <c>_total, <c>_<m>_count per category."""
    cols = []
    for name in spec.category_names:
        c = name.lower()
        cols.append(f"{c}_total")
        cols += [f"{c}_{m.name}_count" for m in spec.measures]
    return cols


def breakdown_aggs_sql(spec: ReportSpec = DISTRICT_SPEC) -> list[str]:
    """SQL text of the wide breakdown's aggregates over cells (rows, <m>_passes), each
    with its output name."""
    aggs = []
    code = ident(spec.stratum_col)
    for name, codes in spec.categories:
        c = name.lower()
        member = f"coalesce({code} IN ({in_list(codes)}), false)"
        sources = [("total", "rows")] + [(f"{m.name}_count", f"{m.name}_passes") for m in spec.measures]
        for out, src in sources:
            aggs.append(f"CAST(sum(CASE WHEN {member} THEN {ident(src)} ELSE 0 END) AS BIGINT) AS {ident(f'{c}_{out}')}")
    return aggs


def breakdown_aggs(spec: ReportSpec = DISTRICT_SPEC) -> list[Column]:
    """Aggregate expressions over cells (rows, <m>_passes) for the wide breakdown."""
    return [F.expr(text) for text in breakdown_aggs_sql(spec)]


def category_breakdown(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Wide, zero-filled cross-tab: one row per group, 3 columns per category."""
    cells = stratum_cells(cohort, spec, by)
    return cells.groupBy(*by, spec.group_col).agg(*breakdown_aggs(spec))


def _categorised(cohort: DataFrame, spec: ReportSpec) -> DataFrame:
    return cohort.withColumn("category", category_of(spec)).where(F.col("category").isNotNull())


def category_counts(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Long form: rows per (group, category) present."""
    return _categorised(cohort, spec).groupBy(spec.group_col, "category").agg(F.count(F.lit(1)).alias("rows"))


def category_pass_counts(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Long form: passing rows per (group, category) present, per measure."""
    from cohort_rates.functions.flags import count_passes

    return (
        _categorised(cohort, spec)
        .groupBy(spec.group_col, "category")
        .agg(*[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_count") for m in spec.measures])
    )


def category_rates(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, keys: Sequence[str] | None = None, other: str | None = None
) -> DataFrame:
    """rows and <m>_rate per (keys..., category).

    `keys` defaults to the group column. With `other`, rows in no category are kept
    under that label instead of dropped.
    """
    from cohort_rates.functions.flags import count_passes

    keys = [spec.group_col] if keys is None else list(keys)
    cat = category_of(spec)
    if other is not None:
        df = cohort.withColumn("category", F.coalesce(cat, F.lit(other)))
    else:
        df = _categorised(cohort, spec)
    agg = df.groupBy(*keys, "category").agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k") for m in spec.measures],
    )
    return agg.select(
        *keys,
        "category",
        "rows",
        *[safe_ratio(f"_{m.name}_k", "rows").alias(f"{m.name}_rate") for m in spec.measures],
    )


def category_gaps(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, z: float | None = None) -> DataFrame:
    """Per (group, category): rows, pass rates, the category's rates over the whole
    cohort, the gaps between them and Wilson lower bounds on the group's rates.

    Both sides come from the same (group, code) cells. The cohort-wide table has one
    row per category of the spec, a size fixed by the spec, so it is broadcast to the
    per-group rows. Rows in no category are left out; null groups are kept.
    """
    from cohort_rates.functions.stats import wilson_lower

    zz = spec.z if z is None else z
    ms = [m.name for m in spec.measures]
    cells = stratum_cells(cohort, spec).withColumn("category", category_of(spec)).where(F.col("category").isNotNull())
    per_group = cells.groupBy(spec.group_col, "category").agg(
        F.sum("rows").cast("long").alias("rows"), *[F.sum(f"{m}_passes").alias(f"_{m}_k") for m in ms]
    )
    overall = cells.groupBy("category").agg(
        F.sum("rows").alias("_all_rows"), *[F.sum(f"{m}_passes").alias(f"_all_{m}_k") for m in ms]
    )
    overall_rates = overall.select(
        "category", *[safe_ratio(f"_all_{m}_k", "_all_rows").alias(f"statewide_{m}_rate") for m in ms]
    )
    rated = per_group.join(F.broadcast(overall_rates), on="category").select(
        spec.group_col,
        "category",
        "rows",
        *[safe_ratio(f"_{m}_k", "rows").alias(f"{m}_rate") for m in ms],
        *[f"statewide_{m}_rate" for m in ms],
    )
    return rated.select(
        spec.group_col,
        "category",
        "rows",
        *[f"{m}_rate" for m in ms],
        *[f"statewide_{m}_rate" for m in ms],
        *[(F.col(f"{m}_rate") - F.col(f"statewide_{m}_rate")).alias(f"{m}_gap") for m in ms],
        *[wilson_lower(f"{m}_rate", "rows", zz).alias(f"{m}_lower") for m in ms],
    )
