"""Grouped counts and rates: the aggregation core of every report.

Every report measure follows from **cells**: one row per (group, stratum) with a row
count and a pass count per measure. Building cells is the only shuffle fed by cohort
rows, and Spark's partial (map-side) aggregation collapses each task's rows to at most
one row per cell first, so a district holding a large share of all rows costs no more
than any other. Everything after the cells works on small, already aggregated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes, passes
from cohort_rates.functions.stats import safe_ratio
from cohort_rates.spec import DISTRICT_SPEC, ReportSpec


def stratum_cells(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """Rows and passes per (by..., group, stratum); nulls are values of their own.

    Columns: by..., group, stratum, rows, <measure>_passes.
    """
    return cohort.groupBy(*by, spec.group_col, spec.stratum_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_passes") for m in spec.measures],
    )


def group_totals(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (enrolment), repeats counted."""
    return cohort.groupBy(*by, spec.group_col).agg(F.count(F.lit(1)).alias("total"))


def group_pass_counts(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Passing rows per group and measure."""
    return cohort.groupBy(*by, spec.group_col).agg(
        *[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_count") for m in spec.measures]
    )


def group_counts_and_rates(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """total, <m>_count and <m>_rate per group; the denominator is every cohort row."""
    agg = cohort.groupBy(*by, spec.group_col).agg(
        F.count(F.lit(1)).alias("total"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_count") for m in spec.measures],
    )
    return agg.withColumns(
        {f"{m.name}_rate": safe_ratio(f"{m.name}_count", "total") for m in spec.measures}
    )


def group_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """<m>_rate per group: passing rows over all rows, tested or not."""
    rates = group_counts_and_rates(cohort, spec, by)
    return rates.select(*by, spec.group_col, *[f"{m.name}_rate" for m in spec.measures])


def rates_tested_only(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """<m>_tested (rows with a level) and <m>_rate over tested rows only, per group.

    Out-of-range levels are tested and fail; each measure uses its own level. The rate
    is null when nothing was tested.
    """
    agg = cohort.groupBy(*by, spec.group_col).agg(
        *[F.count(m.level_col).alias(f"{m.name}_tested") for m in spec.measures],
        *[count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k") for m in spec.measures],
    )
    return agg.select(
        *by,
        spec.group_col,
        *[F.col(f"{m.name}_tested") for m in spec.measures],
        *[safe_ratio(f"_{m.name}_k", f"{m.name}_tested").alias(f"{m.name}_rate") for m in spec.measures],
    )


def null_policy_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Rates under the two null policies, with a null flag for a missing level.

    <m>_rate_skip is the mean of non-null flags (null if all are null);
    <m>_rate_strict is the mean of all flags when none is null, else null.
    """
    aggs = []
    for m in spec.measures:
        flag = passes(m.level_col, spec.passing_levels).cast("int")
        aggs += [
            F.avg(flag).alias(f"_{m.name}_mean"),
            F.count(m.level_col).alias(f"_{m.name}_n"),
        ]
    agg = cohort.groupBy(*by, spec.group_col).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    out = [*by, spec.group_col]
    out += [F.col(f"_{m.name}_mean").alias(f"{m.name}_rate_skip") for m in spec.measures]
    out += [
        F.when(F.col(f"_{m.name}_n") == F.col("_rows"), F.col(f"_{m.name}_mean")).alias(f"{m.name}_rate_strict")
        for m in spec.measures
    ]
    return agg.select(*out)


def group_student_counts(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, student_col: str = "student_key"
) -> DataFrame:
    """rows, distinct students and surplus (rows - students) per group.

    Distinct students are counted in two aggregation steps, first over (group, student)
    pairs and then per group, so neither step gathers one group's keys in one task.
    """
    g = spec.group_col
    pairs = cohort.groupBy(g, student_col).agg(F.count(F.lit(1)).alias("_n"))
    per_group = pairs.groupBy(g).agg(
        F.sum("_n").alias("rows"),
        F.count(student_col).alias("students"),
    )
    return per_group.withColumn("surplus", F.col("rows") - F.col("students"))
