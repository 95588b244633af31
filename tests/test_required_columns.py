"""The report and its jobs fail on input that lacks a required column instead of guessing."""

from __future__ import annotations

import os
import uuid

import pytest

from cohort_rates.plans import jobs
from cohort_rates.plans.report import build_report
from cohort_rates.sources.tables import MissingColumnsError, table_path
from tests.test_golden import OUTCOME_SCHEMA, OUTCOMES


def test_report_rejects_outcomes_without_a_level_column(spark):
    outcomes = spark.createDataFrame(OUTCOMES, OUTCOME_SCHEMA).drop("math_level")
    agencies = spark.createDataFrame([(10, "Alder")], "agency_key bigint, agency_name string")
    facts = spark.createDataFrame([(10,)], "district_key bigint")
    with pytest.raises(MissingColumnsError, match="math_level"):
        build_report(outcomes, agencies, facts, "2012-13")


@pytest.mark.parametrize("table, column", [("outcomes", "status_code"), ("agencies", "agency_name"), ("facts", "district_key")])
def test_report_job_rejects_stored_tables_without_a_column(spark, small_dir, scratch, table, column):
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    for name in ("outcomes", "agencies", "facts"):
        df = spark.read.parquet(table_path(small_dir, name))
        if name == table:
            df = df.drop(column)
        df.write.parquet(table_path(folder, name))
    with pytest.raises(MissingColumnsError, match=column):
        jobs.district_report(spark, folder)
