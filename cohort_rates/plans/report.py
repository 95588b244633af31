"""The district report and its variants, each as one lazy Spark plan.

Shape of the plan (per period, or per period and group when `by` is given):

1. scan outcomes with the period and status filters pushed into the reader;
2. aggregate to (group, stratum) cells with partial aggregation before the shuffle;
3. aggregate cells per stratum and hand the rates back to the cells (a small join);
4. aggregate cells per group in one pass: totals, pass counts, expected-rate sums and
   the 3 x 8 category columns, all as plain or conditional sums;
5. join the directory (agencies that occur in the facts), add the Wilson bounds,
   order the columns and sort by district key.

Three aggregations and two joins in all, every one over aggregated data except the
first; a report written as one aggregate and one merge per measure would need dozens.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.sqltext import ident
from cohort_rates.functions.stats import safe_ratio, safe_ratio_sql, wilson_lower, wilson_lower_sql
from cohort_rates.operators.breakdown import breakdown_aggs_sql, breakdown_columns
from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.directory import directory, name_groups
from cohort_rates.operators.rates import stratum_cells
from cohort_rates.operators.small_side import materialize
from cohort_rates.sources.tables import require_columns
from cohort_rates.spec import DEFAULT_Z, DISTRICT_SPEC, OUTCOME_COLUMNS, ReportSpec


class Report(NamedTuple):
    report: DataFrame
    directory: DataFrame


def measure_columns(spec: ReportSpec = DISTRICT_SPEC) -> list[str]:
    """Report columns after the key and name, in output order."""
    ms = [m.name for m in spec.measures]
    return (
        ["total"]
        + [f"{m}_count" for m in ms]
        + [f"{m}_rate" for m in ms]
        + [f"{m}_expected" for m in ms]
        + breakdown_columns(spec)
        + [f"{m}_lower" for m in ms]
    )


def measures_from_cells(
    cells: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    by: Sequence[str] = (),
    z: float | None = None,
    breakdown: bool = True,
    drop_null_group: bool = False,
) -> DataFrame:
    """Every per-group measure of the report from (by..., group, stratum) cells.

    Columns: by..., group, total, <m>_count, <m>_rate, <m>_expected, [breakdown], <m>_lower.

    With `drop_null_group` the null group is left out after aggregation, by a HAVING
    on an aggregate (count of the key) rather than a filter on the key: a filter on
    the key would be pushed below the aggregation into the per-group branch only, the
    two branches over the cells would then differ and the outcomes would be read twice.
    The null group's rows still count in the stratum rates.

    Written as one SQL statement over the cells: the per-stratum rates, their null-safe
    join back to the cells and the fused per-group aggregation. Spark analyses one
    statement instead of a dozen chained DataFrame steps, which keeps the cost of
    building the plan low; the plan itself is the same.
    """
    zz = spec.z if z is None else z
    q = ident
    ms = [m.name for m in spec.measures]
    keys = [q(b) for b in by]
    stratum, group = q(spec.stratum_col), q(spec.group_col)
    rows = q("rows")
    strata_keys = ", ".join([*keys, stratum])
    strata = (
        f"SELECT {strata_keys}, sum({rows}) AS _rows, "
        + ", ".join(f"sum({q(m + '_passes')}) AS {q('_' + m + '_k')}" for m in ms)
        + f" FROM {{cells}} GROUP BY {strata_keys}"
    )
    stratum_rates = ", ".join(
        f"{safe_ratio_sql('s.' + q('_' + m + '_k'), 's._rows')} AS {q('stratum_' + m + '_rate')}" for m in ms
    )
    on = " AND ".join(f"c.{k} <=> s.{k}" for k in [stratum, *keys])
    rated = f"SELECT c.*, {stratum_rates} FROM {{cells}} c JOIN ({strata}) s ON {on}"
    group_keys = ", ".join([*keys, group])
    aggs = [f"CAST(sum({rows}) AS BIGINT) AS total"]
    aggs += [f"CAST(sum({q(m + '_passes')}) AS BIGINT) AS {q(m + '_count')}" for m in ms]
    aggs += [
        f"sum(CAST({rows} * {q('stratum_' + m + '_rate')} AS DECIMAL(38,18))) AS {q('_' + m + '_e')}" for m in ms
    ]
    if breakdown:
        aggs += breakdown_aggs_sql(spec)
    having = f" HAVING count({group}) > 0" if drop_null_group else ""
    per_group = f"SELECT {group_keys}, {', '.join(aggs)} FROM ({rated}) GROUP BY {group_keys}{having}"
    outs = [group_keys, "total"]
    outs += [q(m + "_count") for m in ms]
    outs += [f"{safe_ratio_sql(q(m + '_count'), 'total')} AS {q(m + '_rate')}" for m in ms]
    outs += [f"{safe_ratio_sql(q('_' + m + '_e'), 'total')} AS {q(m + '_expected')}" for m in ms]
    if breakdown:
        outs += [q(c) for c in breakdown_columns(spec)]
    outs += [
        f"{wilson_lower_sql(safe_ratio_sql(q(m + '_count'), 'total'), 'total', zz)} AS {q(m + '_lower')}" for m in ms
    ]
    statement = f"SELECT {', '.join(outs)} FROM ({per_group})"
    return cells.sparkSession.sql(statement, cells=cells)


def group_measures(
    cohort: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    by: Sequence[str] = (),
    z: float | None = None,
    breakdown: bool = True,
    drop_null_group: bool = False,
) -> DataFrame:
    """Every per-group measure of the report from one cohort, via its cells."""
    return measures_from_cells(stratum_cells(cohort, spec, by), spec, by, z, breakdown, drop_null_group)


def report_from_cells(
    cells: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    z: float = DEFAULT_Z,
) -> DataFrame:
    """The named, sorted district report from the cells of one period's cohort."""
    measures = measures_from_cells(cells, spec, z=z)
    report = name_groups(directory(agencies, facts), measures, key=spec.group_col).select(
        spec.group_col, "agency_name", *measure_columns(spec)
    )
    return report.orderBy(F.col(spec.group_col).asc_nulls_first())


def build_report(
    outcomes: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    period: str,
    spec: ReportSpec = DISTRICT_SPEC,
    z: float = DEFAULT_Z,
    materialize_cells: bool = False,
) -> Report:
    """The district report for one period and the directory returned beside it.

    One row per directory row whose district has cohort rows; a repeated agency key
    repeats its row. Sorted by district key, nulls first. A period without cohort rows
    gives an empty report with every column.

    With `materialize_cells` the (district, code) cells are checkpointed first. Use it
    when only some report columns are read: Spark then prunes the unused pass counts
    from one of the two branches over the cells, the branches no longer match, and
    without the checkpoint the outcomes would be read twice.
    """
    require_columns(outcomes, OUTCOME_COLUMNS + (spec.status_col,), "outcomes")
    cohort = select_cohort(
        outcomes, period, spec, columns=(spec.group_col, spec.stratum_col, *spec.level_cols)
    )
    cells = stratum_cells(cohort, spec)
    if materialize_cells:
        cells = materialize(cells)
    report = report_from_cells(cells, agencies, facts, spec, z)
    dir_df = directory(agencies, facts)
    return Report(report, dir_df.orderBy(F.col(spec.group_col).asc_nulls_first()))


def build_report_all_periods(
    outcomes: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    z: float = DEFAULT_Z,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """The district report of every non-null period (or of `periods`), in one job.

    The period is one more grouping key: stratum rates are taken within each period's
    cohort, the directory is the same for all. school_year is the first column.
    """
    require_columns(outcomes, OUTCOME_COLUMNS + (spec.status_col,), "outcomes")
    p = spec.period_col
    base = outcomes.where(F.col(p).isNotNull())
    if periods is not None:
        base = base.where(F.col(p).isin(*list(periods)))
    cohort = select_cohort(base, None, spec, columns=(p, spec.group_col, spec.stratum_col, *spec.level_cols))
    measures = group_measures(cohort, spec, by=(p,), z=z)
    dir_df = directory(agencies, facts)
    return name_groups(dir_df, measures, key=spec.group_col).select(
        p, spec.group_col, "agency_name", *measure_columns(spec)
    )


def school_report(outcomes: DataFrame, period: str, spec: ReportSpec | None = None, z: float = DEFAULT_Z) -> DataFrame:
    """Counts, rates, expected rates and bounds per non-null school.

    Stratum rates still come from the whole cohort, null schools included.
    """
    sp = spec or DISTRICT_SPEC.with_group("school_key")
    cohort = select_cohort(outcomes, period, sp, columns=(sp.group_col, sp.stratum_col, *sp.level_cols))
    return group_measures(cohort, sp, z=z, breakdown=False, drop_null_group=True)


def statewide_summary(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC, z: float = DEFAULT_Z) -> DataFrame:
    """One row per non-null period: cohort size, pass counts, rates and Wilson bounds."""
    from cohort_rates.functions.flags import count_passes

    p = spec.period_col
    cohort = select_cohort(
        outcomes.where(F.col(p).isNotNull()), None, spec, columns=(p, *spec.level_cols)
    )
    agg = cohort.groupBy(p).agg(
        F.count(F.lit(1)).alias("total"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_count") for m in spec.measures],
    )
    ms = spec.measures
    return agg.select(
        p,
        "total",
        *[f"{m.name}_count" for m in ms],
        *[safe_ratio(f"{m.name}_count", "total").alias(f"{m.name}_rate") for m in ms],
    ).withColumns({f"{m.name}_lower": wilson_lower(f"{m.name}_rate", "total", z) for m in ms})
