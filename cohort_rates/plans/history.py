"""Persisted reports: the report with its directory, a history by period, resumable runs.

All tables are Parquet folders partitioned by `school_year`. Replacing a period uses
Spark's dynamic partition overwrite, which rewrites only the partitions present in the
data being written and commits them through a staging folder, so other periods are
never touched and a failed write leaves the previous version in place. Every period written
also gets one row without a total, so a period whose report has become empty is replaced
too; readers skip those rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_rates.plans.report import Report, build_report_all_periods
from cohort_rates.spec import DEFAULT_Z, DISTRICT_SPEC

PERIOD = DISTRICT_SPEC.period_col
DONE_FOLDER = "_periods_done"


def write_report(result: Report, out_dir: str) -> None:
    """Write the report and the directory beside it, each sorted by district key.

    A global sort writes range-partitioned files in key order, so reading the files in
    name order gives the sorted rows.
    """
    result.report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    result.directory.write.mode("overwrite").parquet(os.path.join(out_dir, "directory"))


def write_by_period(df: DataFrame, path: str, replace_periods_only: bool = True) -> None:
    """Write a table partitioned by period.

    With `replace_periods_only`, only the periods present in `df` are replaced and all
    other periods already at `path` stay as they are.
    """
    writer = df.write.mode("overwrite").partitionBy(PERIOD)
    if replace_periods_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_by_period(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a period-partitioned table with the period as a string column first."""
    df = spark.read.schema(schema).parquet(path).where(F.col("total").isNotNull())
    label = F.coalesce(PERIOD, F.lit("")).alias(PERIOD)  # an empty label is stored as null; no null is ever written
    return df.select(label, *[c for c in df.columns if c != PERIOD])


def with_period_rows(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """`reports` and one row without a total for each period of `labels`."""
    return reports.unionByName(labels.select(PERIOD).distinct(), allowMissingColumns=True)


def _report_schema(report_df: DataFrame) -> T.StructType:
    return report_df.schema


def merge_report_history(
    outcomes: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    history_path: str,
    periods: Sequence[str] | None = None,
    z: float = DEFAULT_Z,
) -> DataFrame:
    """Compute the report of `periods` (all non-null periods when None) and merge it
    into the history table at `history_path`, replacing those periods' rows.

    All requested periods are computed in one job and written in one dynamic
    overwrite. Running a period again replaces its rows, never duplicates them.
    Returns the history table as now stored.
    """
    if isinstance(periods, str):
        raise TypeError("periods must be a list of labels, not one text")
    spark = outcomes.sparkSession
    reports = build_report_all_periods(outcomes, agencies, facts, z=z, periods=periods)
    schema = _report_schema(reports)
    if periods is None:
        labels = outcomes.select(PERIOD).where(F.col(PERIOD).isNotNull())
    else:
        labels = spark.createDataFrame([(p,) for p in periods], f"{PERIOD} string")
    write_by_period(with_period_rows(reports, labels), history_path)
    return read_by_period(spark, history_path, schema)


def _done_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(PERIOD, T.StringType()), T.StructField("completed_at", T.TimestampNTZType())]
    )


def completed_periods(spark: SparkSession, out_path: str) -> set[str]:
    """Periods whose report has been fully written by a resumable run."""
    done = os.path.join(out_path, DONE_FOLDER)
    try:
        rows = spark.read.schema(_done_schema()).parquet(done).select(PERIOD).distinct().collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r[PERIOD] for r in rows}


def read_completed_reports(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The rows of completed periods only; a partly written period stays invisible."""
    done = spark.read.schema(_done_schema()).parquet(os.path.join(out_path, DONE_FOLDER)).select(PERIOD).distinct()
    reports = read_by_period(spark, out_path, schema)
    return reports.join(done, on=PERIOD, how="left_semi")


def build_reports_resumably(
    outcomes: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    out_path: str,
    z: float = DEFAULT_Z,
    periods_per_job: int = 4,
    on_committed: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Write the report of every non-null period to `out_path`, resuming after a stop.

    Periods are written in groups of `periods_per_job`; after a group's write has
    committed, its periods are appended to a completion log beside the table. A
    restart skips logged periods and rewrites any other (a partly written period is
    simply replaced), and a run over a complete table changes nothing. The list of
    period labels is the only thing collected to the driver. When the outcomes are
    stored partitioned by period, each group reads only its own partitions.
    """
    spark = outcomes.sparkSession
    labels = sorted(
        r[PERIOD] for r in outcomes.select(PERIOD).where(F.col(PERIOD).isNotNull()).distinct().collect()
    )
    done = completed_periods(spark, out_path)
    todo = [p for p in labels if p not in done]
    schema = build_report_all_periods(outcomes, agencies, facts, z=z, periods=labels[:1] or [""]).schema
    for start in range(0, len(todo), max(1, periods_per_job)):
        group = todo[start : start + max(1, periods_per_job)]
        reports = build_report_all_periods(outcomes, agencies, facts, z=z, periods=group)
        labels_df = spark.createDataFrame([(p,) for p in group], f"{PERIOD} string")
        write_by_period(with_period_rows(reports, labels_df), out_path)
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(p, stamp) for p in group], _done_schema()).write.mode("append").parquet(
            os.path.join(out_path, DONE_FOLDER)
        )
        if on_committed is not None:
            on_committed(group)
    if not labels:
        return spark.createDataFrame([], schema)
    return read_completed_reports(spark, out_path, schema)
