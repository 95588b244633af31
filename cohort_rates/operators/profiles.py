"""Data-quality profiles of the raw tables: what the report silently counts or drops.

These look at every outcome row, whatever its status, so that dirty labels, codes,
levels, repeats and late loads are visible before a report is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.functions.flags import passes, period_start_year, well_formed_period
from cohort_rates.functions.stats import safe_ratio
from cohort_rates.operators.cohort import category_of, status_kept
from cohort_rates.spec import DISTRICT_SPEC, OUTCOME_ALL_COLUMNS, ReportSpec


def available_periods(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Each stored period label with its row count, cohort row count and well-formedness."""
    p = spec.period_col
    agg = outcomes.groupBy(p).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status_kept(spec)).alias("cohort_rows"),
    )
    return agg.select(p, "rows", "cohort_rows", well_formed_period(p).alias("well_formed"))


def disability_code_profile(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Rows per (period, raw code) over all rows, with the report category of the code."""
    agg = outcomes.groupBy(spec.period_col, spec.stratum_col).agg(F.count(F.lit(1)).alias("rows"))
    return agg.select(spec.period_col, spec.stratum_col, category_of(spec).alias("category"), "rows")


def level_value_profile(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Rows per (period, measure, level value), with whether the level passes.

    Rows are first reduced per (period, level, level, ...) combination, so the unpivot
    works on a small aggregate rather than on every row.
    """
    p = spec.period_col
    levels = [m.level_col for m in spec.measures]
    combos = outcomes.groupBy(p, *levels).agg(F.count(F.lit(1)).alias("_n"))
    stacked = None
    for m in spec.measures:
        part = combos.select(p, F.lit(m.name).alias("measure"), F.col(m.level_col).alias("level"), "_n")
        stacked = part if stacked is None else stacked.unionByName(part)
    agg = stacked.groupBy(p, "measure", "level").agg(F.sum("_n").cast("long").alias("rows"))
    return agg.select(
        p,
        "measure",
        "level",
        "rows",
        F.coalesce(passes("level", spec.passing_levels), F.lit(False)).alias("passes"),
    )


def repeated_outcome_rows(outcomes: DataFrame, columns=OUTCOME_ALL_COLUMNS) -> DataFrame:
    """Distinct full rows that occur more than once, with their number of copies.

    Grouping treats nulls as equal; partial aggregation makes this one shuffle of
    distinct rows per task.
    """
    cols = list(columns)
    return (
        outcomes.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*cols, "copies")
    )


def late_arrivals(outcomes: DataFrame, lag_days: int = 180, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Rows, late rows (loaded more than `lag_days` after the test) and undated rows,
    per (period, district) over all rows."""
    late = F.col("loaded_at") > F.col("test_date") + F.make_dt_interval(F.lit(int(lag_days)))
    return outcomes.groupBy(spec.period_col, spec.group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.col("test_date").isNull()).alias("undated"),
    )


def district_rate_trend(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Per district and well-formed period: rates, the rates of the calendar period
    before (start year one less) and the change.

    The window is partitioned by district and holds one row per period, so it stays
    small for any district; a range frame of exactly one year back finds the previous
    calendar period even when a year is missing in between.
    """
    from cohort_rates.functions.flags import count_passes

    p = spec.period_col
    g = spec.group_col
    kept = outcomes.where(F.coalesce(well_formed_period(p), F.lit(False)) & status_kept(spec)).where(
        F.col(g).isNotNull()
    )
    per = kept.groupBy(g, p).agg(
        F.count(F.lit(1)).alias("_n"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k") for m in spec.measures],
    )
    per = per.withColumn("_year", period_start_year(p)).withColumns(
        {f"{m.name}_rate": safe_ratio(f"_{m.name}_k", "_n") for m in spec.measures}
    )
    w = Window.partitionBy(g).orderBy("_year").rangeBetween(-1, -1)
    out = [g, p]
    for m in spec.measures:
        prev = F.first(f"{m.name}_rate").over(w)
        per = per.withColumn(f"prev_{m.name}_rate", prev)
        per = per.withColumn(f"{m.name}_change", F.col(f"{m.name}_rate") - F.col(f"prev_{m.name}_rate"))
        out += [f"{m.name}_rate", f"prev_{m.name}_rate", f"{m.name}_change"]
    return per.select(*out)


TRANSITIONS = (("fail_fail", 0, 0), ("fail_pass", 0, 1), ("pass_fail", 1, 0), ("pass_pass", 1, 1))


def pass_transitions(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC, student_col: str = "student_key") -> DataFrame:
    """Pass status of the same students in consecutive periods, counted per period pair
    and measure.

    A student passes a measure in a well-formed period when any of their cohort rows of
    that period passes (repeated rows and several sittings count once). Students with
    cohort rows in a period and in the calendar period one year later are counted in
    the four cells fail_fail, fail_pass, pass_fail and pass_pass; keep_rate is the share
    of passing students who pass again, rise_rate the share of failing students who
    pass the next year.

    Rows are first reduced to one per (student, period) with partial aggregation, so a
    student with very many rows still yields one row per period; the window that finds
    the previous period is partitioned by student and holds at most one row per period.
    """
    from cohort_rates.functions.flags import pass_flag

    p = spec.period_col
    kept = outcomes.where(F.coalesce(well_formed_period(p), F.lit(False)) & status_kept(spec))
    per = kept.groupBy(student_col, p).agg(
        *[F.max(pass_flag(m.level_col, spec.passing_levels)).alias(f"_{m.name}") for m in spec.measures]
    ).withColumn("_year", period_start_year(p))
    w = Window.partitionBy(student_col).orderBy("_year").rangeBetween(-1, -1)
    paired = per.select(
        F.first(p).over(w).alias("from_period"),
        F.col(p).alias("to_period"),
        *[F.first(f"_{m.name}").over(w).alias(f"_{m.name}_before") for m in spec.measures],
        *[F.col(f"_{m.name}").alias(f"_{m.name}_after") for m in spec.measures],
    ).where(F.col("from_period").isNotNull())
    long = paired.select(
        "from_period",
        "to_period",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m.name).alias("measure"),
                        F.col(f"_{m.name}_before").alias("before"),
                        F.col(f"_{m.name}_after").alias("after"),
                    )
                    for m in spec.measures
                ]
            )
        ),
    )
    counted = long.groupBy("from_period", "to_period", "measure").agg(
        F.count(F.lit(1)).alias("students"),
        *[
            F.count_if((F.col("before") == b) & (F.col("after") == a)).alias(name)
            for name, b, a in TRANSITIONS
        ],
    )
    return counted.select(
        "from_period",
        "to_period",
        "measure",
        "students",
        *[name for name, _, _ in TRANSITIONS],
        safe_ratio("pass_pass", F.col("pass_fail") + F.col("pass_pass")).alias("keep_rate"),
        safe_ratio("fail_pass", F.col("fail_fail") + F.col("fail_pass")).alias("rise_rate"),
    ).orderBy("from_period", "measure")
