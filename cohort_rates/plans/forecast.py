"""Forecasts of district pass rates for the coming period, beside what came of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.functions.stats import safe_ratio
from cohort_rates.operators.small_side import materialize
from cohort_rates.plans.studies import LEVELS, _label, _yearly


def _history(cells: DataFrame, key: list[str], periods: int, decay: float) -> DataFrame:
    """Rows and passes per key and year: those of the year itself, and of the `periods` before it.

    A period counts `decay` times as much as the one after it. With a decay of 3/4 all sums
    are exact, so they don't depend on the order of the rows.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("back")
    placed = cells.select("*", back).withColumn("year", F.col("year") + F.col("back"))
    weight = F.when(F.col("back") > 0, F.pow(F.lit(decay), F.col("back") - 1))
    sums = [F.max(F.col("back") == 1).alias("follows")]
    for c in ("n", *LEVELS):
        sums += [F.sum(F.when(F.col("back") == 0, F.col(c))).alias(c), F.sum(F.col(c) * weight).alias(f"past_{c}")]
    return placed.groupBy(*key, "year").agg(*sums)


def pass_rate_forecast(
    spark: SparkSession, tables_dir: str, periods: int = 6, decay: float = 0.75, state_rows: int = 30
) -> DataFrame:
    """Each district's forecast and actual pass rates, for every period after one with rows.

    The forecast is the district's rate over the `periods` before, recent ones counting most,
    drawn towards the state's as if `state_rows` more students had passed at that rate: the
    less a district has shown, the more it is taken for an average one. Rows of the period
    itself or later have no influence. The period after the latest has no actual rate yet.
    """
    passes = [count_passes(level).alias(m) for m, level in LEVELS.items()]
    cells = materialize(_yearly(spark, tables_dir).groupBy("district_key", "year").agg(F.count("*").alias("n"), *passes))
    districts = _history(cells.where("district_key is not null"), ["district_key"], periods, decay).where("follows")
    state = cells.groupBy("year").agg(*[F.sum(c).alias(c) for c in ("n", *LEVELS)])
    state = _history(state, [], periods, decay).select("year", *[F.col(f"past_{c}").alias(f"state_{c}") for c in ("n", *LEVELS)])
    columns = ["district_key", _label("year").alias("school_year")]
    for m in LEVELS:
        drawn = F.col(f"past_{m}") + state_rows * F.col(f"state_{m}") / F.col("state_n")
        columns += [(drawn / (F.col("past_n") + state_rows)).alias(f"{m}_forecast"), safe_ratio(m, "n").alias(f"{m}_rate")]
    return districts.join(state, "year").select(*columns)
