"""Keep the district report and the stratum rates current while outcome rows stream in.

Every report measure follows from (period, district, code) cells of row and pass
counts, and cells add up. So the stream needs no state store and no watermark: each
micro-batch reduces its own rows to partial cells and writes them to a cells log,
partitioned by batch id. The report is then read off the sum of the log.

* Late rows count in full: a row adds to the cells of its period whenever it arrives.
* Exactly once: the stream's checkpoint records which input has been committed, and a
  batch that is replayed after a failure rewrites its own `batch_id` partition
  (dynamic partition overwrite), so no batch is ever counted twice.
* Size: the log holds at most one row per cell per batch; `compact_cells_log` folds
  every batch so far into a snapshot of summed cells, and readers given the snapshot
  folder take the newest snapshot plus only the batches logged after it (the batch id
  partitions let Spark skip the folded ones). Compacting again with no new batches
  rewrites the same snapshot, so it is safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.rates import stratum_cells
from cohort_rates.operators.standardize import stratum_rates_from_cells
from cohort_rates.plans.report import report_from_cells
from cohort_rates.spec import DEFAULT_Z, DISTRICT_SPEC, OUTCOME_COLUMNS, ReportSpec

BATCH_COL = "batch_id"
SNAPSHOT_COL = "through_batch"


def cells_schema(spec: ReportSpec = DISTRICT_SPEC) -> T.StructType:
    """Schema of the cells log (the batch id is its partition column)."""
    fields = [
        T.StructField(spec.period_col, T.StringType()),
        T.StructField(spec.group_col, T.LongType()),
        T.StructField(spec.stratum_col, T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
    fields += [T.StructField(f"{m.name}_passes", T.LongType()) for m in spec.measures]
    fields.append(T.StructField(BATCH_COL, T.LongType()))
    return T.StructType(fields)


def batch_cells(batch: DataFrame, spec: ReportSpec = DISTRICT_SPEC, period: str | None = None) -> DataFrame:
    """Partial cells of one batch of outcome rows (cohort rows only)."""
    cohort = select_cohort(
        batch.where(F.col(spec.period_col).isNotNull()),
        period,
        spec,
        columns=(spec.period_col, spec.group_col, spec.stratum_col, *spec.level_cols),
    )
    return stratum_cells(cohort, spec, by=(spec.period_col,))


def start_cells_log(
    outcome_stream: DataFrame,
    log_path: str,
    checkpoint_path: str,
    period: str | None = None,
    spec: ReportSpec = DISTRICT_SPEC,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that appends each micro-batch's partial cells to the log.

    With `available_now` the query processes everything available and stops (a
    scheduled job); otherwise it runs continuously every `processing_time`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cells = batch_cells(batch, spec, period).withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        (
            cells.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(log_path)
        )

    writer = outcome_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _sum_cells(cells: DataFrame, spec: ReportSpec) -> DataFrame:
    keys = [spec.period_col, spec.group_col, spec.stratum_col]
    return cells.groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("rows"),
        *[F.sum(f"{m.name}_passes").cast("long").alias(f"{m.name}_passes") for m in spec.measures],
    )


def _snapshot_schema(spec: ReportSpec) -> T.StructType:
    fields = [f for f in cells_schema(spec).fields if f.name != BATCH_COL]
    return T.StructType(fields + [T.StructField(SNAPSHOT_COL, T.LongType())])


def _newest_snapshot(spark: SparkSession, snapshot_root: str, spec: ReportSpec) -> tuple[DataFrame, int] | None:
    """The newest snapshot's cells and the last batch it holds, or None if there is none."""
    try:
        snaps = spark.read.schema(_snapshot_schema(spec)).parquet(snapshot_root)
        last = snaps.agg(F.max(SNAPSHOT_COL)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if last is None:
        return None
    return snaps.where(F.col(SNAPSHOT_COL) == F.lit(last)).drop(SNAPSHOT_COL), int(last)


def read_cells(
    spark: SparkSession,
    log_path: str,
    period: str | None = None,
    spec: ReportSpec = DISTRICT_SPEC,
    snapshot_root: str | None = None,
) -> DataFrame:
    """Cells summed over all committed batches, for one period or all of them.

    With `snapshot_root`, the newest snapshot there stands for the batches it folded
    and only later batches are read from the log.
    """
    log = spark.read.schema(cells_schema(spec)).parquet(log_path)
    newest = _newest_snapshot(spark, snapshot_root, spec) if snapshot_root is not None else None
    if newest is None:
        cells = log.drop(BATCH_COL)
    else:
        snap, last = newest
        cells = snap.unionByName(log.where(F.col(BATCH_COL) > F.lit(last)).drop(BATCH_COL))
    if period is not None:
        cells = cells.where(F.col(spec.period_col) == F.lit(period))
    return _sum_cells(cells, spec)


def compact_cells_log(
    spark: SparkSession, log_path: str, snapshot_root: str, spec: ReportSpec = DISTRICT_SPEC
) -> int | None:
    """Fold all committed batches into a snapshot under `snapshot_root`; return the last
    batch id folded (None when the log is empty).

    The snapshot is the partition `through_batch=<id>`, written by dynamic partition
    overwrite: older snapshots and the log are left as they are, and compacting twice
    with no new batches rewrites the same partition with the same rows.
    """
    log = spark.read.schema(cells_schema(spec)).parquet(log_path)
    last = log.agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return None
    # Only batches up to `last` are folded, so a batch the stream commits meanwhile stays
    # in the log for readers to add, never in the snapshot as well.
    upto = log.where(F.col(BATCH_COL) <= F.lit(int(last)))
    newest = _newest_snapshot(spark, snapshot_root, spec)
    if newest is None:
        cells = upto.drop(BATCH_COL)
    else:
        snap, previous = newest
        cells = snap.unionByName(upto.where(F.col(BATCH_COL) > F.lit(previous)).drop(BATCH_COL))
    folded = _sum_cells(cells, spec)
    (
        folded.withColumn(SNAPSHOT_COL, F.lit(int(last)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COL)
        .parquet(snapshot_root)
    )
    return int(last)


def streamed_district_report(
    spark: SparkSession,
    log_path: str,
    agencies: DataFrame,
    facts: DataFrame,
    period: str,
    spec: ReportSpec = DISTRICT_SPEC,
    z: float = DEFAULT_Z,
    snapshot_root: str | None = None,
) -> DataFrame:
    """The district report of `period` over every row the stream has committed."""
    cells = read_cells(spark, log_path, period, spec, snapshot_root).drop(spec.period_col)
    return report_from_cells(cells, agencies, facts, spec, z)


def streamed_stratum_rates(
    spark: SparkSession,
    log_path: str,
    period: str,
    spec: ReportSpec = DISTRICT_SPEC,
    snapshot_root: str | None = None,
) -> DataFrame:
    """Cohort-wide rows and pass rates per code of `period` over the committed rows."""
    cells = read_cells(spark, log_path, period, spec, snapshot_root).drop(spec.period_col)
    return stratum_rates_from_cells(cells, spec)


def outcome_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of outcome files (Parquet) arriving under `path` (a folder or glob)."""
    missing = [c for c in OUTCOME_COLUMNS if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"stream schema lacks {', '.join(missing)}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)
