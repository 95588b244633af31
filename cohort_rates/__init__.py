"""Stratified rate reporting on Spark.

From row-level outcome records (student assessment results) the package selects a
cohort, turns proficiency levels into pass flags and reports per group its size, pass
counts and rates, the rates expected from its mix of strata (indirect standardisation),
a breakdown by category and Wilson-score lower bounds. Every step is a DataFrame
operator built from Spark's own expressions, so Catalyst plans the whole report as one
job with filters pushed to the scan and partial aggregation before every shuffle.
"""

from cohort_rates.spec import DEFAULT_PERIOD, DEFAULT_Z, DISTRICT_SPEC, SCHOOL_SPEC, ReportSpec

__all__ = ["DEFAULT_PERIOD", "DEFAULT_Z", "DISTRICT_SPEC", "SCHOOL_SPEC", "ReportSpec"]
