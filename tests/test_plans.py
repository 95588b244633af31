"""Physical plans: one scan of the outcomes, filters at the reader, no Python in the hot path."""

from __future__ import annotations

from cohort_rates.plans import jobs


def _plan(df) -> str:
    """The final physical plan after adaptive execution has run."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.toString()


def _outcome_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "status_code" in line]


def test_report_scans_outcomes_once_with_pushed_filters(spark, small_dir):
    plan = _plan(jobs.district_report(spark, small_dir))
    scans = _outcome_scans(plan)
    assert len(scans) == 1, scans
    assert "EqualTo(school_year,2012-13)" in scans[0]
    assert "IsNull(status_code)" in scans[0]
    assert "ReusedExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.district_report(spark, small_dir))
    scan = _outcome_scans(plan)[0]
    assert "student_key" not in scan and "loaded_at" not in scan and "school_key" not in scan


def test_all_periods_report_scans_outcomes_once(spark, small_dir):
    plan = _plan(jobs.district_report_all_periods(spark, small_dir))
    scans = _outcome_scans(plan)
    assert len(scans) == 1, scans


def test_row_level_rates_join_never_shuffles_the_rows(spark, small_dir):
    plan = _plan(jobs.cohort_with_stratum_rates(spark, small_dir))
    assert len(_outcome_scans(plan)) == 1
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_distinct_student_estimate_reads_the_cohort_once_after_materializing_sketches(spark, small_dir):
    plan = _plan(jobs.approx_distinct_students(spark, small_dir))
    assert len(_outcome_scans(plan)) == 1
    assert "HyperLogLogPlusPlus" not in plan and "approx_count_distinct" not in plan


def test_period_comparison_scans_outcomes_once(spark, small_dir):
    plan = _plan(jobs.district_report_compare_years(spark, small_dir))
    scans = _outcome_scans(plan)
    assert len(scans) == 1, scans
    assert "In(school_year" in scans[0] or "school_year IN" in scans[0]


def test_school_and_gap_queries_scan_outcomes_once(spark, small_dir):
    for job in (
        jobs.school_report,
        jobs.school_directory_report,
        jobs.expected_gap_scores,
        jobs.school_gap_scores,
        jobs.district_category_gaps,
    ):
        plan = _plan(job(spark, small_dir))
        assert len(_outcome_scans(plan)) == 1, job.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
