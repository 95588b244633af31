"""The district directory: agencies that count as districts, and joins against it.

An agency counts as a district when its key occurs in the fact table in any year. The
directory is a left semi join, which never multiplies agency rows however often a key
repeats in the facts, and which a null fact key never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.sources.tables import require_columns


def distinct_keys(facts: DataFrame, key: str = "district_key") -> DataFrame:
    """Distinct non-null district keys of the fact table, over all years."""
    require_columns(facts, (key,), "facts")
    return facts.select(key).where(F.col(key).isNotNull()).distinct()


def directory(agencies: DataFrame, facts: DataFrame, fact_key: str = "district_key") -> DataFrame:
    """Agencies whose key occurs among the fact keys, as (district_key, agency_name).

    A repeated agency key keeps all its rows; rows are not sorted here.
    """
    require_columns(agencies, ("agency_key", "agency_name"), "agencies")
    # The fact keys are made distinct first: facts repeat a district key in many rows,
    # and without the distinct every repeat of one key would be shuffled to the single
    # task that joins that key (the right side of a semi join cannot be split for
    # skew). Partial aggregation folds the repeats within each task, and the distinct
    # keys, one row per district, are small enough for adaptive execution to broadcast.
    keys = distinct_keys(facts, fact_key).select(F.col(fact_key).alias("_fact_key"))
    return (
        agencies.select("agency_key", "agency_name")
        .join(keys, F.col("agency_key") == F.col("_fact_key"), "left_semi")
        .withColumnRenamed("agency_key", "district_key")
    )


def sort_by_key(df: DataFrame, key: str = "district_key") -> DataFrame:
    """Ascending by key, nulls first (the visible order of report outputs)."""
    return df.orderBy(F.col(key).asc_nulls_first())


def district_directory(agencies: DataFrame, facts: DataFrame) -> DataFrame:
    """The directory sorted by district key, as returned beside the report."""
    return sort_by_key(directory(agencies, facts))


def name_groups(directory_df: DataFrame, measures: DataFrame, key: str = "district_key") -> DataFrame:
    """Inner join of the directory with per-group measures on the key.

    Groups without a directory row, the null group, and directory rows without
    measures all drop out; a key repeated in the directory repeats its row.

    The directory side is restricted to non-null keys and the match is written
    null-safe. Both give the plain inner join's rows, but no `key IS NOT NULL` filter
    is inferred onto `measures`: that keeps the measures plan identical to the other
    branches built from the same cohort, so Spark scans and shuffles the cohort once.
    """
    dir_side = directory_df.where(F.col(key).isNotNull()).withColumnRenamed(key, "_dir_key")
    joined = dir_side.join(measures, F.col("_dir_key").eqNullSafe(measures[key]), "inner")
    return joined.drop("_dir_key")


def unmatched_districts(cohort_totals: DataFrame, directory_df: DataFrame, key: str = "district_key") -> DataFrame:
    """Districts the report drops, labelled by side.

    `cohort_totals` holds (key, total) per cohort district. Rows: cohort districts with
    no directory row ('cohort_only', their rows), directory keys with no cohort rows
    ('directory_only', 0) and the null district ('null_district', its rows).
    """
    listed = directory_df.where(F.col(key).isNotNull()).select(F.col(key).alias("_listed")).distinct()
    both = cohort_totals.join(listed, F.col(key) == F.col("_listed"), "full_outer")
    side = (
        F.when(F.col("total").isNull(), "directory_only").when(F.col(key).isNull(), "null_district").otherwise("cohort_only")
    )
    return both.where(F.col(key).isNull() | F.col("_listed").isNull()).select(
        F.coalesce(key, "_listed").alias(key), side.alias("side"), F.coalesce("total", F.lit(0)).cast("long").alias("rows")
    )


def fill_zero(df: DataFrame, text: bool = False) -> DataFrame:
    """Replace nulls with 0 in numeric columns (and with "0" in text ones if asked)."""
    out = df.fillna(0)
    return out.fillna("0") if text else out
