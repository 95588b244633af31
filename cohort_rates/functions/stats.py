"""Scalar statistics as Spark column expressions: Wilson bounds, ratios and bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_rates.functions.sqltext import ident, literal
from cohort_rates.spec import DEFAULT_Z


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wilson_lower(rate: str | Column, n: str | Column, z: float = DEFAULT_Z) -> Column:
    """Lower limit of the Wilson score interval, without continuity correction.

    n/(n+z^2) * (p + z^2/(2n) - z*sqrt(p(1-p)/n + z^2/(4n^2))), after E. B. Wilson,
    "Probable inference, the law of succession, and statistical inference" (1927).
    Exactly 0 when p is 0 (the formula leaves rounding residue there); null when n is 0
    or either input is null. n is cast to double so that n^2 cannot overflow.
    """
    if isinstance(rate, str) and isinstance(n, str):
        return F.expr(wilson_lower_sql(ident(rate), ident(n), z))
    p = _col(rate).cast("double")
    nd = _col(n).cast("double")
    z2 = float(z) * float(z)
    bound = (nd / (nd + F.lit(z2))) * (
        p
        + F.lit(z2) / (F.lit(2.0) * nd)
        - F.lit(float(z)) * F.sqrt(p * (F.lit(1.0) - p) / nd + F.lit(z2) / (F.lit(4.0) * nd * nd))
    )
    return (
        F.when(nd.isNull() | p.isNull() | (nd <= 0), F.lit(None).cast("double"))
        .when(p == 0, F.lit(0.0))
        .otherwise(F.greatest(bound, F.lit(0.0)))
    )


def wilson_lower_sql(rate: str, n: str, z: float = DEFAULT_Z) -> str:
    """SQL text of `wilson_lower` over two SQL expressions."""
    p = f"CAST({rate} AS DOUBLE)"
    nd = f"CAST({n} AS DOUBLE)"
    z1 = literal(float(z))
    z2 = literal(float(z) * float(z))
    bound = (
        f"({nd} / ({nd} + {z2})) * ({p} + {z2} / (2.0D * {nd}) - {z1} * "
        f"sqrt({p} * (1.0D - {p}) / {nd} + {z2} / (4.0D * {nd} * {nd})))"
    )
    return (
        f"CASE WHEN {nd} IS NULL OR {p} IS NULL OR {nd} <= 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {p} = 0 THEN 0.0D ELSE greatest({bound}, 0.0D) END"
    )


def safe_ratio_sql(num: str, den: str) -> str:
    """SQL text of `safe_ratio` over two SQL expressions."""
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(safe_ratio_sql(ident(num), ident(den)))
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def equal_bin(value: str | Column, bins: int) -> Column:
    """Bin 1..B of a value in [0, 1], bins closed on the right, 0 in bin 1.

    Bin i holds values above (i-1)/B and at most i/B. Computed as ceil(v*B) clipped
    to [1, B]; values exactly on an edge are snapped first so that binary rounding
    of v*B (0.3*10 = 3.0000000000000004) cannot push them into the next bin.
    """
    v = _col(value).cast("double") * F.lit(float(bins))
    snapped = F.when(F.abs(v - F.round(v)) < F.lit(1e-9), F.round(v)).otherwise(v)
    return F.least(F.greatest(F.ceil(snapped), F.lit(1)), F.lit(bins)).cast("int")


def equal_bin_of_counts(k: str | Column, n: str | Column, bins: int) -> Column:
    """Bin 1..B of the share k/n, computed exactly in integers.

    ceil(k*B/n) = (k*B + n - 1) div n, clipped below at 1 so that a share of 0 is in
    bin 1; null when n is 0 or null.
    """
    kk = _col(k).cast("long")
    nn = _col(n).cast("long")
    above = kk * F.lit(bins) + nn - F.lit(1)
    whole = F.call_function("div", above, F.when(nn > 0, nn))
    return F.when(nn > 0, F.least(F.greatest(whole, F.lit(1)), F.lit(bins)).cast("int"))


def exact_sum(value: str | Column) -> Column:
    """Aggregate: the sum of a double column, independent of summation order.

    Each value is rounded once to 18 decimal places and the sum is taken in decimal
    arithmetic, which is exact, so the result does not depend on how rows are spread
    over tasks. Values up to 1e20 in magnitude fit.
    """
    return F.sum(_col(value).cast("decimal(38,18)"))

