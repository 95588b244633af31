"""The stream-fed report on files the test writes: restart, late rows, repeats, compaction."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import types as T

from cohort_rates.plans.report import build_report
from cohort_rates.sources.ingest import OUTCOME_SCHEMA
from cohort_rates.streaming.report_stream import (
    compact_cells_log,
    outcome_stream,
    start_cells_log,
    streamed_district_report,
    streamed_stratum_rates,
)
from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.standardize import stratum_rates

T0 = dt.datetime(2013, 4, 1, 9, 0)


def _rows(start_key, n, loaded_days, period="2012-13"):
    out = []
    for i in range(n):
        key = start_key + i
        out.append(
            (
                period,
                key,
                10 + key % 3,
                100 + key % 5,
                key % 5,
                ["CD", "A", None, "LD", "ld", "H"][key % 6],
                (key * 7) % 6,
                [None, "OK", "DSK", "dsk"][key % 4],
                T0,
                T0 + dt.timedelta(days=loaded_days),
            )
        )
    return out


def _same(a, b):
    def key(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)

    assert key(a) == key(b)


def test_stream_survives_restart_and_counts_late_and_repeated_rows(spark, scratch):
    work = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    landing, log, ckpt = (os.path.join(work, x) for x in ("landing", "log", "ckpt"))
    first = _rows(0, 40, 10)
    late = _rows(100, 20, 700)  # loaded long after the test
    repeats = first[:5]
    spark.createDataFrame(first, OUTCOME_SCHEMA).write.parquet(os.path.join(landing, "a"))
    stream = outcome_stream(spark, os.path.join(landing, "*"), OUTCOME_SCHEMA, files_per_batch=1)
    start_cells_log(stream, log, ckpt, period="2012-13").awaitTermination()
    spark.createDataFrame(late + repeats, OUTCOME_SCHEMA).write.parquet(os.path.join(landing, "b"))
    stream = outcome_stream(spark, os.path.join(landing, "*"), OUTCOME_SCHEMA, files_per_batch=1)
    start_cells_log(stream, log, ckpt, period="2012-13").awaitTermination()
    # a restart with nothing new must change nothing
    stream = outcome_stream(spark, os.path.join(landing, "*"), OUTCOME_SCHEMA, files_per_batch=1)
    start_cells_log(stream, log, ckpt, period="2012-13").awaitTermination()

    everything = spark.createDataFrame(first + late + repeats, OUTCOME_SCHEMA)
    agencies = spark.createDataFrame([(10, "Ten"), (11, "Eleven"), (12, None)], "agency_key bigint, agency_name string")
    facts = spark.createDataFrame([(10,), (11,), (12,)], "district_key bigint")
    want = build_report(everything, agencies, facts, "2012-13").report
    got = streamed_district_report(spark, log, agencies, facts, "2012-13")
    _same(got, want)
    want_rates = stratum_rates(select_cohort(everything, "2012-13"))
    _same(streamed_stratum_rates(spark, log, "2012-13"), want_rates)

    # compaction: the snapshot stands for the batches it folded, later batches add to it,
    # and compacting again without new batches changes nothing
    snapshot = os.path.join(work, "snapshot")
    folded = compact_cells_log(spark, log, snapshot)
    assert folded is not None
    _same(streamed_district_report(spark, log, agencies, facts, "2012-13", snapshot_root=snapshot), want)
    more = _rows(200, 12, 400)
    spark.createDataFrame(more, OUTCOME_SCHEMA).write.parquet(os.path.join(landing, "c"))
    stream = outcome_stream(spark, os.path.join(landing, "*"), OUTCOME_SCHEMA, files_per_batch=1)
    start_cells_log(stream, log, ckpt, period="2012-13").awaitTermination()
    everything = spark.createDataFrame(first + late + repeats + more, OUTCOME_SCHEMA)
    want = build_report(everything, agencies, facts, "2012-13").report
    _same(streamed_district_report(spark, log, agencies, facts, "2012-13", snapshot_root=snapshot), want)
    assert compact_cells_log(spark, log, snapshot) > folded
    assert compact_cells_log(spark, log, snapshot) > folded
    _same(streamed_district_report(spark, log, agencies, facts, "2012-13", snapshot_root=snapshot), want)
    _same(streamed_district_report(spark, log, agencies, facts, "2012-13"), want)
    want_rates = stratum_rates(select_cohort(everything, "2012-13"))
    _same(streamed_stratum_rates(spark, log, "2012-13", snapshot_root=snapshot), want_rates)


def test_outcome_stream_rejects_schema_without_report_columns(spark):
    schema = T.StructType([T.StructField("school_year", T.StringType())])
    try:
        outcome_stream(spark, "/nonexistent", schema)
    except ValueError as err:
        assert "student_key" in str(err)
    else:
        raise AssertionError("expected a ValueError")
