"""Estimates around the report's counts: approximate distinct students, sampled rates,
bootstrap intervals and shrunken (empirical Bayes) rates.

All of them first reduce the cohort to per-group counts with Spark aggregations;
whatever runs in Python afterwards (the bootstrap draws) works on one row per group,
in parallel over Spark partitions, never on raw rows or on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.functions.stats import safe_ratio
from cohort_rates.operators.small_side import materialize
from cohort_rates.spec import DISTRICT_SPEC, ReportSpec


def _group_counts(cohort: DataFrame, spec: ReportSpec) -> DataFrame:
    return cohort.groupBy(spec.group_col).agg(
        F.count(F.lit(1)).alias("total"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"{m.name}_count") for m in spec.measures],
    )


def approx_distinct_students(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, student_col: str = "student_key", log_entries: int = 14
) -> DataFrame:
    """rows and an estimate of distinct students per group, in one pass.

    Each group keeps a theta sketch of up to 2**log_entries students, merged across tasks.
    The sketch is exact while all students fit; beyond that its standard error is below 1%.
    The estimate never exceeds the row count.
    """
    students = F.expr(f"theta_sketch_estimate(theta_sketch_agg({student_col}, {int(log_entries)}))")
    counts = cohort.groupBy(spec.group_col).agg(F.count(F.lit(1)).alias("rows"), students.alias("_students"))
    return counts.select(
        spec.group_col, "rows", F.least(F.round("_students").cast("long"), F.col("rows")).alias("students_estimate")
    )


def sampled_group_rates(
    cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Pass rates per group estimated from a Bernoulli sample of cohort rows.

    Each row is kept with probability `fraction` (decided inside its task, so the
    sample is as parallel as the scan). Returns the sample size, the total scaled back
    up (rows / fraction), the sampled rates and their binomial standard errors.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = cohort.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    counts = sample.groupBy(spec.group_col).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        *[count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k") for m in spec.measures],
    )
    cols = [spec.group_col, "sampled_rows", (F.col("sampled_rows") / F.lit(float(fraction))).alias("estimated_total")]
    for m in spec.measures:
        p = safe_ratio(f"_{m.name}_k", "sampled_rows")
        cols += [
            p.alias(f"{m.name}_rate"),
            F.sqrt(p * (F.lit(1.0) - p) / F.col("sampled_rows").cast("double")).alias(f"{m.name}_se"),
        ]
    return counts.select(*cols)


def _bootstrap_batches(
    batches: Iterator[pd.DataFrame], key: str, measures: list[str], replicates: int, alpha: float, seed: int
) -> Iterator[pd.DataFrame]:
    """Percentile intervals of resampled rates, one group per row.

    The key comes as text: pandas would turn whole numbers beside a null into floats.
    Resampling n rows with replacement from a group with k passes gives a pass count
    distributed Binomial(n, k/n), so drawing that count is the same bootstrap as
    resampling the rows themselves, at the cost of one draw per replicate.
    """
    for pdf in batches:
        out = {key: pdf[key].to_numpy(), "total": pdf["total"].to_numpy()}
        lows = {m: np.empty(len(pdf)) for m in measures}
        highs = {m: np.empty(len(pdf)) for m in measures}
        for i, (k, n) in enumerate(zip(pdf[key].tolist(), pdf["total"].tolist())):
            number = 0 if k is None else int(k)
            entropy = [seed, int(k is not None), number & 0xFFFFFFFF, (number >> 32) & 0xFFFFFFFF]
            rng = np.random.default_rng(np.random.SeedSequence(entropy))
            for m in measures:
                p = float(pdf[f"{m}_count"].iat[i]) / n
                draws = rng.binomial(int(n), p, size=replicates) / n
                lows[m][i], highs[m][i] = np.quantile(draws, [alpha / 2, 1 - alpha / 2])
        for m in measures:
            out[f"{m}_rate"] = pdf[f"{m}_count"].to_numpy() / pdf["total"].to_numpy()
            out[f"{m}_low"] = lows[m]
            out[f"{m}_high"] = highs[m]
        out["replicates"] = np.full(len(pdf), replicates, dtype="int32")
        yield pd.DataFrame(out)


def bootstrap_rate_intervals(
    cohort: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Percentile bootstrap intervals for each group's pass rates.

    Counts per group come from one Spark aggregation; the resampling then runs per
    group in `mapInPandas`, seeded by the group key so results do not depend on how
    groups are spread over tasks.
    """
    g = spec.group_col
    measures = [m.name for m in spec.measures]
    counts = _group_counts(cohort, spec)
    key_type = counts.schema[g].dataType.simpleString()
    fields = [f"{g} string", "total bigint"]
    for m in measures:
        fields += [f"{m}_rate double", f"{m}_low double", f"{m}_high double"]
    fields.append("replicates int")
    alpha = 1.0 - float(confidence)
    found = counts.withColumn(g, F.col(g).cast("string")).mapInPandas(
        lambda it: _bootstrap_batches(it, g, measures, int(replicates), alpha, int(seed)), ", ".join(fields)
    )
    return found.withColumn(g, F.col(g).cast(key_type))


def fit_beta_priors(counts: DataFrame, count_cols: list[str], total_col: str = "total") -> list[tuple[float, float]]:
    """A method-of-moments Beta(alpha, beta) prior of the group rates for each count column.

    With mu the pooled rate and s2 the size-weighted variance of group rates over D
    groups and N rows, a beta-binomial model gives s2 = mu(1-mu)(D/N + (1-D/N)/(M+1))
    with M = alpha + beta; solving for M fits the prior. Only one aggregate row reaches
    the driver, for all columns together.
    """
    sums = [F.sum(total_col).alias("n"), F.count(F.lit(1)).alias("d")]
    for c in count_cols:
        p = F.col(c) / F.col(total_col)
        sums += [F.sum(c).alias(f"k_{c}"), F.sum(F.col(total_col) * p * p).alias(f"npp_{c}")]
    row = counts.agg(*sums).first()
    return [_beta_prior(*(float(row[x] or 0) for x in ("n", f"k_{c}", "d", f"npp_{c}"))) for c in count_cols]


def _beta_prior(n: float, k: float, d: float, npp: float) -> tuple[float, float]:
    if n <= 0:
        return 1.0, 1.0
    mu = k / n
    s2 = npp / n - mu * mu
    base = mu * (1 - mu)
    if base <= 0 or d >= n:
        return max(mu, 1e-9) * 1e9, max(1 - mu, 1e-9) * 1e9
    inv = (s2 / base - d / n) / (1 - d / n)
    inv = min(max(inv, 1e-9), 1 - 1e-9)
    m = 1.0 / inv - 1.0
    return mu * m, (1 - mu) * m


def shrunk_group_rates(cohort: DataFrame, spec: ReportSpec = DISTRICT_SPEC) -> DataFrame:
    """Observed rates and empirical-Bayes rates shrunk toward the pooled rate.

    Each measure gets its own Beta prior fitted over the groups; the shrunk rate is the
    posterior mean (k + alpha) / (n + alpha + beta), so small groups move most.
    """
    counts = materialize(_group_counts(cohort, spec).where(F.col(spec.group_col).isNotNull()))
    cols = [spec.group_col, "total"]
    priors = fit_beta_priors(counts, [f"{m.name}_count" for m in spec.measures])
    for m, (a, b) in zip(spec.measures, priors):
        cols += [
            safe_ratio(f"{m.name}_count", "total").alias(f"{m.name}_rate"),
            ((F.col(f"{m.name}_count") + F.lit(a)) / (F.col("total") + F.lit(a + b))).alias(f"{m.name}_shrunk"),
            F.lit(a + b).alias(f"{m.name}_prior_weight"),
        ]
    return counts.select(*cols)
