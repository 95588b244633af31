"""Readers for the report's input tables.

Each table is read lazily, so a later `select` and `where` prune columns and push
filters into the Parquet scan. Required columns are checked against the file schema
(metadata only, no job) so that a missing column fails at once instead of turning
into a column of nulls.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohort_rates.spec import OUTCOME_COLUMNS

AGENCY_COLUMNS = ("agency_key", "agency_name")


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Return `df` unchanged if it has every column in `columns`, else raise."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir` (one Parquet file or folder per table)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_columns(read_table(spark, tables_dir, "outcomes"), OUTCOME_COLUMNS, "outcomes")


def read_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_columns(read_table(spark, tables_dir, "agencies"), AGENCY_COLUMNS, "agencies")


def read_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_columns(read_table(spark, tables_dir, "facts"), ("district_key",), "facts")


def outcomes_scan(outcomes: DataFrame) -> DataFrame:
    """The seven outcome columns a report reads, for every row, unchanged."""
    require_columns(outcomes, OUTCOME_COLUMNS, "outcomes")
    return outcomes.select(*OUTCOME_COLUMNS)


def agency_scan(agencies: DataFrame) -> DataFrame:
    """Key and name of every agency row, repeated keys kept."""
    require_columns(agencies, AGENCY_COLUMNS, "agencies")
    return agencies.select(*AGENCY_COLUMNS)
