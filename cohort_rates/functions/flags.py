"""Column expressions for pass flags and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_rates.functions.sqltext import ident, in_list
from cohort_rates.spec import PASSING_LEVELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes(level: str | Column, passing_levels=PASSING_LEVELS) -> Column:
    """True for a passing level, false for any other level, null for a null level."""
    return _col(level).isin(*passing_levels)


def pass_flag_sql(level: str, passing_levels=PASSING_LEVELS) -> str:
    """SQL text of `pass_flag` for a column name."""
    return f"CASE WHEN {ident(level)} IN ({in_list(passing_levels)}) THEN 1 ELSE 0 END"


def pass_flag(level: str | Column, passing_levels=PASSING_LEVELS) -> Column:
    """1 for a passing level; 0 for every other level, null and out-of-range included."""
    if isinstance(level, str):
        return F.expr(pass_flag_sql(level, passing_levels))
    return F.when(passes(level, passing_levels), F.lit(1)).otherwise(F.lit(0))


def pass_flag_keep_null(level: str | Column, passing_levels=PASSING_LEVELS) -> Column:
    """1 for a passing level, 0 for another level, null when the level is missing."""
    return passes(level, passing_levels).cast("int")


def count_passes(level: str | Column, passing_levels=PASSING_LEVELS) -> Column:
    """Aggregate: number of rows with a passing level (a bigint, 0 when none).

    Written as a sum of 0/1 flags so that two branches of a plan that aggregate the same
    cohort canonicalise to the same shuffle, which Spark then runs once and reuses.
    """
    if isinstance(level, str):
        return F.expr(f"CAST(coalesce(sum({pass_flag_sql(level, passing_levels)}), 0) AS BIGINT)")
    return F.coalesce(F.sum(pass_flag(level, passing_levels)), F.lit(0)).cast("long")


def well_formed_period(label: str | Column) -> Column:
    """True for a label `YYYY-YY` whose last two digits are those of YYYY+1.

    Null for a null label; false for blanks around it, other lengths or a wrong year.
    """
    lab = _col(label)
    shape = lab.rlike(r"\A[0-9]{4}-[0-9]{2}\z")
    start = F.substring(lab, 1, 4).try_cast("int")
    end = F.substring(lab, 6, 2).try_cast("int")
    return F.when(lab.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(shape & (F.pmod(start + 1, F.lit(100)) == end), F.lit(False))
    )


def period_start_year(label: str | Column) -> Column:
    """First calendar year of a well-formed period label, else null."""
    lab = _col(label)
    return F.when(well_formed_period(lab), F.substring(lab, 1, 4).try_cast("int"))
