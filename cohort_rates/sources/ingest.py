"""Load raw outcome files into a table partitioned by period, quarantining bad labels.

Files are read under a declared schema, so types never depend on inference; the files'
own column list is checked first (a metadata read), because a declared schema would
otherwise turn a missing column into nulls without a word. Rows with a null or
malformed period label cannot be placed in a period partition: they go, with a reason,
to a quarantine table and nowhere else. Levels, codes and statuses are not cleaned.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_rates.functions.flags import well_formed_period
from cohort_rates.sources.tables import MissingColumnsError
from cohort_rates.spec import OUTCOME_ALL_COLUMNS

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("school_year", T.StringType()),
        T.StructField("student_key", T.LongType()),
        T.StructField("district_key", T.LongType()),
        T.StructField("school_key", T.LongType()),
        T.StructField("reading_level", T.IntegerType()),
        T.StructField("disability_code", T.StringType()),
        T.StructField("math_level", T.IntegerType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("test_date", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


class Ingested(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def read_outcome_files(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read outcome files under the declared schema, failing when a column is missing."""
    found = spark.read.format(fmt).options(**options).load(path).columns
    missing = [c for c in OUTCOME_ALL_COLUMNS if c not in found]
    if missing:
        raise MissingColumnsError(f"outcome files at {path} lack columns: {', '.join(missing)}")
    return spark.read.format(fmt).options(**options).schema(OUTCOME_SCHEMA).load(path)


def period_label_problem(label: str | Column = "school_year") -> Column:
    """Why a period label is unusable, or null when it is well formed."""
    lab = F.col(label) if isinstance(label, str) else label
    return (
        F.when(lab.isNull(), F.lit("missing period label"))
        .when(lab != F.trim(lab), F.lit("blanks around period label"))
        .when(~lab.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), F.lit("period label not in YYYY-YY form"))
        .when(~well_formed_period(lab), F.lit("second year does not follow the first"))
    )


def split_by_period_label(rows: DataFrame) -> Ingested:
    """Rows with a well-formed label, and all others with their reason."""
    tagged = rows.withColumn("_problem", period_label_problem("school_year"))
    accepted = tagged.where(F.col("_problem").isNull()).drop("_problem")
    quarantined = tagged.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return Ingested(accepted, quarantined)


def ingest_outcomes(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
    load_id: str | None = None,
    **options,
) -> Ingested:
    """Load files at `source_path` into `target_path`, partitioned by load and period.

    A load is named by `load_id`, or else by its source path. Loading it again replaces
    its own rows, accepted and rejected; the rows of other loads stay, whichever periods
    they hold. Large periods are spread over several files and small ones share a task.
    Returns both tables with the rows of all loads.
    """
    load = f"load={load_id or hashlib.sha256(source_path.encode()).hexdigest()[:16]}"
    split = split_by_period_label(read_outcome_files(spark, source_path, fmt, **options))
    balanced = split.accepted.hint("rebalance", "school_year")
    balanced.write.mode("overwrite").partitionBy("school_year").parquet(f"{target_path}/{load}")
    split.quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/{load}")
    accepted = spark.read.schema(_stored(OUTCOME_SCHEMA)).parquet(target_path).select(*OUTCOME_ALL_COLUMNS)
    rejected = spark.read.schema(_stored(split.quarantined.schema)).parquet(quarantine_path)
    return Ingested(accepted, rejected.select(*split.quarantined.columns))


def _stored(schema: T.StructType) -> T.StructType:
    """`schema` with the column that names the load."""
    return T.StructType([*schema.fields, T.StructField("load", T.StringType())])
