"""Row-level steps that select the cohort and flag passing rows.

All of these are narrow transformations (no shuffle). The period and status filters
are plain comparisons with a literal, so Spark pushes them into the Parquet or JDBC
scan; the period is always bound as a value, never pasted into query text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.flags import pass_flag, pass_flag_keep_null
from cohort_rates.sources.tables import require_columns
from cohort_rates.spec import DISTRICT_SPEC, OUTCOME_COLUMNS, ReportSpec


def period_is(period: str, spec: ReportSpec = DISTRICT_SPEC) -> Column:
    """Exact match of the period label; a null label never matches."""
    return F.col(spec.period_col) == F.lit(period)


def status_kept(spec: ReportSpec = DISTRICT_SPEC) -> Column:
    """True unless the status equals the excluded value exactly; null status is kept."""
    s = F.col(spec.status_col)
    return s.isNull() | (s != F.lit(spec.excluded_status))


def period_filter(outcomes: DataFrame, period: str, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Outcome rows of one period, all columns unchanged."""
    require_columns(outcomes, (spec.period_col,), "outcomes")
    return outcomes.where(period_is(period, spec))


def status_exclusion(outcomes: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Drop rows whose status is exactly the excluded value; keep rows without status."""
    require_columns(outcomes, (spec.status_col,), "outcomes")
    return outcomes.where(status_kept(spec))


def select_cohort(
    outcomes: DataFrame,
    period: str | None,
    spec: ReportSpec = DISTRICT_SPEC,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Cohort rows of `period` (or of every period when None) with `columns` kept.

    The status column is read for the filter and not returned. Repeated rows stay.
    """
    cols = list(columns) if columns is not None else list(OUTCOME_COLUMNS)
    require_columns(outcomes, set(cols) | {spec.period_col, spec.status_col}, "outcomes")
    df = outcomes
    if period is not None:
        df = df.where(period_is(period, spec))
    return df.where(status_kept(spec)).select(*cols)


def with_weight(df: DataFrame, name: str = "weight") -> DataFrame:
    """Add a unit weight; summing it counts rows."""
    return df.withColumn(name, F.lit(1))


def with_flags(df: DataFrame, spec: ReportSpec = DISTRICT_SPEC, keep_null: bool = False) -> DataFrame:
    """Add a `<measure>_pass` column per measure.

    By default a missing or out-of-range level fails (0), so rates cover every cohort
    row. With `keep_null` a missing level gives a null flag, so rates that skip nulls
    cover tested rows only.
    """
    make = pass_flag_keep_null if keep_null else pass_flag
    return df.withColumns(
        {f"{m.name}_pass": make(m.level_col, spec.passing_levels) for m in spec.measures}
    )


def cohort_flags(outcomes: DataFrame, period: str, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """The cohort of one period with a unit weight and a 0/1 pass flag per measure."""
    cohort = select_cohort(outcomes, period, spec)
    return with_flags(with_weight(cohort), spec)


def in_codes(codes: Iterable[str], spec: ReportSpec = DISTRICT_SPEC) -> Column:
    """Exact membership of the stratum code in `codes`; a null code is in none."""
    return F.coalesce(F.col(spec.stratum_col).isin(*list(codes)), F.lit(False))


def category_filter(cohort: DataFrame, code: str, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Rows whose code equals `code` exactly (case and blanks count)."""
    return cohort.where(F.col(spec.stratum_col) == F.lit(code))


def category_set_filter(
    cohort: DataFrame, codes: Iterable[str] | None = None, spec: ReportSpec = DISTRICT_SPEC
) -> DataFrame:
    """Rows whose code is one of `codes` exactly; defaults to the pooled MISC set."""
    chosen = tuple(codes) if codes is not None else spec.codes_of("MISC")
    return cohort.where(in_codes(chosen, spec))


def category_of(spec: ReportSpec = DISTRICT_SPEC, other: str | None = None) -> Column:
    """The report category of the row's code, or `other` when it is in none."""
    found = F.lit(other)
    for name, codes in reversed(spec.categories):
        found = F.when(F.col(spec.stratum_col).isin(*codes), F.lit(name)).otherwise(found)
    return found
