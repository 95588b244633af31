"""Views derived from a finished report: histograms, cutoff flags, rankings, quantiles.

The report holds one row per district, so everything here works on small data; each
function still takes the report as a lazy DataFrame so it fuses into the report's plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_rates.functions.stats import equal_bin_of_counts, safe_ratio


def _bins(spark: SparkSession, bins: int) -> DataFrame:
    """The B bins of [0, 1] with their edges."""
    return spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("id") / F.lit(float(bins))).alias("upper"),
    )


def share_histogram(report: DataFrame, numerator: str, denominator: str = "total", bins: int = 10) -> DataFrame:
    """Report rows counted by the share numerator/denominator in B equal bins on [0, 1].

    Bin i holds shares above (i-1)/B and at most i/B; bin 1 also holds 0. Shares are
    binned exactly from the integer counts. Empty bins are listed with 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    counted = (
        report.select(equal_bin_of_counts(numerator, denominator, bins).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("districts"))
    )
    spark = report.sparkSession
    return (
        _bins(spark, bins)
        .join(counted, on="bin", how="left")
        .select("bin", "lower", "upper", F.coalesce("districts", F.lit(0)).cast("long").alias("districts"))
    )


def cutoff_flags(report: DataFrame, rate_col: str = "math_rate", cutoff: float = 0.01) -> DataFrame:
    """Each report row with whether its rate lies strictly above the cutoff."""
    return report.select(
        "district_key",
        "agency_name",
        rate_col,
        F.coalesce(F.col(rate_col) > F.lit(float(cutoff)), F.lit(False)).alias("above_cutoff"),
    )


def top_by_lower_bound(report: DataFrame, k: int = 10, measure: str = "math") -> DataFrame:
    """The k report rows with the highest lower bound of `measure`, ranked 1..k.

    Ties go to the larger total, then the smaller key, then the name (null first).
    `orderBy(...).limit(k)` runs as a per-partition top-k with a final merge, so only
    k rows per task move.
    """
    order = [
        F.col(f"{measure}_lower").desc_nulls_last(),
        F.col("total").desc(),
        F.col("district_key").asc_nulls_first(),
        F.col("agency_name").asc_nulls_first(),
    ]
    top = report.orderBy(*order).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        "district_key",
        "agency_name",
        "total",
        F.col(f"{measure}_rate").alias("rate"),
        F.col(f"{measure}_lower").alias("lower"),
    )


def rate_quantiles(
    report: DataFrame,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    measures: Sequence[str] = ("math", "reading"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of the report's rates, one row per probability.

    `percentile_approx` keeps a bounded sketch per task and merges them, so the rank
    error is at most n/accuracy; each value is a rate of some report row.
    """
    qs = [float(q) for q in probabilities]
    qarr = F.array(*[F.lit(q) for q in qs])
    agg = report.agg(
        F.count(F.lit(1)).alias("districts"),
        *[F.percentile_approx(f"{m}_rate", qarr, accuracy).alias(f"_{m}") for m in measures],
    )
    zipped = agg.select(
        "districts",
        F.posexplode(qarr).alias("_i", "q"),
        *[F.col(f"_{m}") for m in measures],
    )
    return zipped.select(
        "q",
        F.col("districts").cast("long"),
        *[F.element_at(F.col(f"_{m}"), F.col("_i") + 1).alias(f"{m}_quantile") for m in measures],
    )


def observed_to_expected(report: DataFrame, measures: Sequence[str] = ("math", "reading")) -> DataFrame:
    """Observed over expected rate per report row; null when the expected rate is 0."""
    return report.select(
        "district_key",
        "agency_name",
        "total",
        *[safe_ratio(f"{m}_rate", f"{m}_expected").alias(f"{m}_ratio") for m in measures],
    )
